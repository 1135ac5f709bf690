"""Tests for column conversion, schema alignment and casting. Malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Row

from tableferry import LoadError
from tableferry.functions.conversions import (
    LEGACY_DATE_TEMPLATE,
    render_template,
    parse_outer_cast,
)
from tableferry.operators.columns import (
    align_columns,
    assignment_cast,
    convert_columns,
    get_overflow_flags,
    templates_from_comments,
)
from tableferry.operators.frames import as_schema, create_literal_df
from tests.workbench import collect_sorted_rows

INVALID_CAST = object()

CAST_CASES = {
    ("int", "smallint"): [(32767, 32767), (-32768, -32768), (32768, INVALID_CAST)],
    ("smallint", "bigint"): [(-7, -7)],
    ("int", "decimal(3,1)"): [(99, Decimal("99.0")), (100, INVALID_CAST)],
    ("decimal(6,1)", "smallint"): [
        (Decimal("2.5"), 3),
        (Decimal("-2.5"), -3),
        (Decimal("32767.5"), INVALID_CAST),
    ],
    ("decimal(5,3)", "decimal(4,2)"): [
        (Decimal("-0.005"), Decimal("-0.01")),
        (Decimal("99.995"), INVALID_CAST),
    ],
    ("double", "int"): [
        (2.5, 2),
        (3.5, 4),
        (-0.4, 0),
        (3e9, INVALID_CAST),
        (float("nan"), INVALID_CAST),
    ],
    ("double", "bigint"): [
        (-(2.0**63), -(2**63)),
        (2.0**63, INVALID_CAST),
        (float("-inf"), INVALID_CAST),
    ],
    ("double", "float"): [
        (0.5, 0.5),
        (float("inf"), float("inf")),
        (1e300, INVALID_CAST),
    ],
    ("string", "varchar(2)"): [
        ("🌿é", "🌿é"),
        ("a ", "a "),
        ("ab  ", "ab"),
        ("ab\t", INVALID_CAST),
    ],
    ("string", "char(3)"): [("a", "a  "), ("abcd", INVALID_CAST)],
    ("int", "varchar(2)"): [(-1, "-1"), (100, INVALID_CAST)],
    ("string", "boolean"): [
        (" Yes\n", True),
        ("OF", False),
        ("o", INVALID_CAST),
        ("", INVALID_CAST),
    ],
    ("int", "boolean"): [(0, False), (-7, True)],
    ("string", "date"): [
        *(
            (text, date(2024, 2, 29))
            for text in ("2024-02-29", " 2024-2-29\n", "2024-02-29 9:30")
        ),
        *(
            (text, INVALID_CAST)
            for text in ("2023-02-29", "2024", "2024-03", "240305", "")
        ),
        *(
            (text, INVALID_CAST)
            for text in ("2024-03-05 junk", "2024-03-05T", "2024-03-05 25:00")
        ),
    ],
    ("string", "timestamp_ntz"): [
        ("2024-03-05T06:07:08.5", datetime(2024, 3, 5, 6, 7, 8, 500_000)),
        ("2024-03-05", datetime(2024, 3, 5)),
        *(
            (text, INVALID_CAST)
            for text in ("2024", "2024-03-05 06", "06:07:08", "2024-03-05 06:07 x")
        ),
    ],
    ("array<int>", "array<tinyint>"): [
        ([1, None], [1, None]),
        ([], []),
        ([1, 200], INVALID_CAST),
    ],
    ("map<string,int>", "map<string,tinyint>"): [
        ({"a": 1}, {"a": 1}),
        ({"a": 200}, INVALID_CAST),
    ],
    ("map<int,int>", "map<tinyint,int>"): [
        ({1: 200}, {1: 200}),
        ({200: 1}, INVALID_CAST),
    ],
    ("struct<a:int,b:int>", "struct<b:tinyint,c:string>"): [
        ({"a": 1, "b": 2}, Row(b=2, c=None)),
        ({"a": 1, "b": None}, Row(b=None, c=None)),
        ({"a": 1, "b": 200}, INVALID_CAST),
    ],
}


@pytest.mark.parametrize(("source", "target"), CAST_CASES)
def test_assignment_cast_follows_database_insert_semantics(spark, source, target):
    cases = [*CAST_CASES[source, target], (None, None)]
    df = create_literal_df(spark, [(value,) for value, _ in cases], f"value {source}")
    cast_df = assignment_cast(df, as_schema(f"value {target}"))
    results = cast_df.select("value", *get_overflow_flags(cast_df).values()).collect()
    for (value, *flags), (_, expected) in zip(results, cases, strict=True):
        assert (value, any(flags)) == (
            (None, True) if expected is INVALID_CAST else (expected, False)
        )


def test_columns_are_matched_by_exact_name(spark):
    df = create_literal_df(spark, [(1, "a", "b")], "id int, name string, extra string")
    aligned_df = align_columns(df, as_schema("Name string, id int"))
    assert (aligned_df.columns, collect_sorted_rows(aligned_df)) == (
        ["Name", "id"],
        [(None, 1)],
    )


def test_column_resolution_is_case_sensitive(spark):
    df = spark.range(1).selectExpr("1 AS id", "2 AS Id")
    assert collect_sorted_rows(align_columns(df, as_schema("Id int"))) == [(2,)]
    assert collect_sorted_rows(convert_columns(df, {"Id": "%s * 10 + id"})) == [(1, 21)]


@pytest.mark.parametrize(
    ("template", "parts"),
    [
        ("CAST(nullif(%I, ') AS x') AS date)", ("nullif(%I, ') AS x')", "date")),
        (
            " cast(CAST(%s AS int) as decimal(4, 2)) ",
            ("CAST(%s AS int)", "decimal(4, 2)"),
        ),
        ("trim(%I)::date", ("trim(%I)", "date")),
        ("%s::int", ("%s", "int")),
        ("CAST(%s AS int) + CAST(b AS int)", None),
        ("abs(a) + trim(%s)::int", None),
        ("try_cast(%s AS int)", None),
    ],
)
def test_parse_outer_cast_requires_a_single_top_level_cast(template, parts):
    assert parse_outer_cast(template) == parts


def test_missing_required_column_raises(spark):
    with pytest.raises(LoadError, match="name"):
        align_columns(spark.range(1), as_schema("id bigint, name string NOT NULL"))


def test_templates_are_evaluated_against_the_original_row(spark):
    df = create_literal_df(spark, [(1, 20)], "a int, b int")
    assert collect_sorted_rows(convert_columns(df, {"a": "%s + b", "b": "%I - a"})) == [
        (21, 19)
    ]


def test_template_for_unknown_column_raises(spark):
    with pytest.raises(LoadError, match="ID"):
        convert_columns(spark.range(1), {"ID": "%s"})


def test_placeholders_render_as_quoted_column_name():
    assert (
        render_template("%I %% 2 + %s + %1$I", "a`b") == "`a``b` % 2 + `a``b` + `a``b`"
    )


def test_only_comments_with_a_placeholder_are_templates(spark):
    schema = as_schema(
        "a int COMMENT '%s <> 0', b int COMMENT 'about 5%% of it', c int"
    )
    assert templates_from_comments(schema) == {"a": "%s <> 0"}


def test_legacy_date_template_requires_strict_format(spark):
    expected_dates = {
        "0000-00-00": date(1970, 1, 1),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    malformed_dates = [
        "0000-01-01",
        "2023-02-29",
        "2024-1-1",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-1-1 x",
    ]
    df = create_literal_df(
        spark, [(text,) for text in (*expected_dates, *malformed_dates)], "day string"
    )
    converted_rows = convert_columns(df, {"day": LEGACY_DATE_TEMPLATE}).collect()
    assert [row.day for row in converted_rows] == [
        *expected_dates.values(),
        *[None] * len(malformed_dates),
    ]
