"""Tests for validating rows against constraints and listing or counting violations."""

from __future__ import annotations

import pytest

from tableferry import Check, ForeignKey, NotNull, Unique
from tableferry.operators import violations
from tableferry.operators.constraints import (
    VIOLATION_COLUMN,
    ValidationContext,
    with_first_violation,
)
from tableferry.operators.frames import create_literal_df
from tests.workbench import keys, collect_sorted_rows


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")


def test_first_violation_is_reported_and_null_check_result_passes(spark):
    rows = [(1, None, -1), (2, "", -1), (3, "", None)]
    df = create_literal_df(spark, rows, "id int, a string, b int")
    validated_df = with_first_violation(
        df, [NotNull("no_a", "a"), Check("negative_b", "b >= 0")]
    )
    assert collect_sorted_rows(validated_df, "id", VIOLATION_COLUMN) == [
        (1, "no_a"),
        (2, "negative_b"),
        (3, None),
    ]


def test_unique_constraint_keeps_lowest_valid_row(spark, either_join):
    rows = [(-1, 7), (2, 7), (3, 7), (4, None), (5, None), (6, 8), (7, 9)]
    df = create_literal_df(spark, rows, "id int, code int")
    constraints = [
        Check("negative", "id > 0"),
        Unique("again", ["code"], keep_lowest=["id"]),
    ]
    context = ValidationContext(
        stored=create_literal_df(spark, keys(9, 9, None), "code int")
    )
    invalid_df = with_first_violation(df, constraints, context).filter(
        f"{VIOLATION_COLUMN} IS NOT NULL"
    )
    assert collect_sorted_rows(invalid_df, "id", VIOLATION_COLUMN) == [
        (-1, "negative"),
        (3, "again"),
        (7, "again"),
    ]


@pytest.mark.parametrize(
    ("breaks_ties", "passing"), [(False, keys(2)), (True, keys(1, 2))]
)
def test_one_exact_duplicate_passes_only_with_tie_breaking(
    spark, either_join, breaks_ties, passing
):
    df = create_literal_df(spark, keys([1] * 30, 2), "id int")
    validated_df = with_first_violation(
        df, [Unique("again", ["id"])], ValidationContext(breaks_ties=breaks_ties)
    )
    assert validated_df.count() == 31
    assert (
        collect_sorted_rows(validated_df.filter(f"{VIOLATION_COLUMN} IS NULL"), "id")
        == passing
    )


def test_composite_foreign_key_passes_if_any_column_is_null(spark, either_join):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, None), (None, "z"), (3, "c")]
    child_df = create_literal_df(spark, rows, "x int, y string")
    parent_df = create_literal_df(
        spark, [(1, "a"), (1, "a"), (3, "C")], "id bigint, code string"
    )
    parent_source_df = create_literal_df(spark, [(3, "c")], "id bigint, code string")
    foreign_key = ForeignKey("orphan", ["x", "y"], "parent", ["id", "code"])
    orphans_df = violations.foreign_key_violations(
        child_df, foreign_key, parent_df, parent_source_df
    )
    assert collect_sorted_rows(orphans_df) == [
        (1, "b", False),
        (1, "b", False),
        (3, "c", True),
    ]


def test_violations_are_counted_independently_per_constraint(spark):
    df = create_literal_df(spark, keys(None, None, -1, -1, 2, 3), "id int")
    existing_df = create_literal_df(spark, keys(3), "id int")
    constraints = [
        Check("positive", "id > 0"),
        Unique("unique", ["id"]),
        ForeignKey("known", ["id"], "parent", ["id"]),
    ]
    context = ValidationContext(stored=existing_df, parents={"parent": existing_df})
    assert collect_sorted_rows(
        violations.count_violations(df, constraints, "id", context)
    ) == [
        ("known", 6, 3, -1),
        ("positive", 6, 2, -1),
        ("unique", 6, 3, -1),
    ]
