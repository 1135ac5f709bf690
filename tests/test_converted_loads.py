"""Tests for loads with conversion templates and quarantines. Malformed values are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableferry import Check, FileSource, FrameSource, JobsFailed, Rule, Unique
from tableferry.functions.conversions import (
    BOOLEAN_TEMPLATE,
    FALSE_LITERALS,
    TRUE_LITERALS,
)
from tableferry.queries.data import create_table_source
from tableferry.queries.loads import boolean_columns_load
from tests.workbench import collect_sorted_rows

FLAG_TEMPLATES = dict.fromkeys(("is_active", "paperless"), BOOLEAN_TEMPLATE)


def test_boolean_template_parses_all_literals_and_integers(bench):
    valid_cases = [
        *((f" {literal.upper()}\t", 2, True, True) for literal in TRUE_LITERALS),
        *((f"{literal}\r\n", 0, False, False) for literal in FALSE_LITERALS),
        (None, None, None, None),
    ]
    invalid_values = ["", "2", "o", "true\x0b", "yes please"]
    rows = [row[:2] for row in valid_cases] + [(text, 1) for text in invalid_values]
    bench.source(
        "old", "is_active string, paperless int", rows, templates=FLAG_TEMPLATES
    )
    target = bench.target("new", "is_active boolean, paperless boolean")
    quarantine = bench.target("aside", "is_active string, reason string")
    bench.load([Rule("old", "new", quarantine="aside")])
    assert BOOLEAN_TEMPLATE.count("%") == BOOLEAN_TEMPLATE.count("%s") == 1
    assert collect_sorted_rows(target.read()) == [
        row[2:] for row in reversed(valid_cases)
    ]
    assert collect_sorted_rows(quarantine.read()) == [
        (text, "is_active_converts") for text in invalid_values
    ]


def test_boolean_template_matches_load_without_template(bench, sample_tables):
    expected_df = boolean_columns_load(bench.spark, sample_tables)
    source = create_table_source(
        sample_tables, "src_accounts", templates=FLAG_TEMPLATES
    )
    bench.tables.sources["old"] = source
    target = bench.target("new", expected_df.schema)
    bench.target("aside", "account_id bigint, reason string")
    bench.load([Rule("old", "new", quarantine="aside")])
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(expected_df)


def test_quarantine_reason_never_overwrites_source_column(bench):
    bench.source("old", "id int, reason string", [(1, "sale"), (-2, "refund")])
    bench.target("new", "id int, reason string", Check("positive", "id > 0"))
    quarantine = bench.target("aside", "id int, reason string, broken string")
    rule = Rule("old", "new", quarantine="aside")
    with pytest.raises(JobsFailed, match="name_clash"):
        bench.load([rule])
    bench.load([replace(rule, reason_column="broken")])
    assert collect_sorted_rows(quarantine.read()) == [(-2, "refund", "positive")]


@pytest.mark.parametrize("is_file", [False, True])
def test_load_treats_column_names_as_case_sensitive(bench, tmp_path, is_file):
    pq.write_table(
        pa.table({"id": [1, 2, 3], "Id": [10, 20, 30]}), tmp_path / "old.parquet"
    )
    source_df = bench.spark.range(1, 4).selectExpr("id", "10 * id AS Id")
    source = FileSource(tmp_path / "old.parquet") if is_file else FrameSource(source_df)
    bench.tables.sources["old"] = replace(source, templates={"Id": "%s + 1"})
    one_column_target = bench.target("one", "Id int")
    two_column_target = bench.target("both", "Id int, id int", Unique("pk", ["id"]))
    bench.load(
        [Rule("old", "one"), Rule("old", "both", "id", shards=2, condition="Id > 10")]
    )
    assert collect_sorted_rows(one_column_target.read()) == [(11,), (21,), (31,)]
    assert collect_sorted_rows(two_column_target.read(), "id", "Id") == [
        (2, 21),
        (3, 31),
    ]
    assert bench.spark.conf.get("spark.sql.caseSensitive") == "false"
