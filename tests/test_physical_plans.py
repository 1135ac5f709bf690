"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from tableferry.queries import get_builtin_jobs
from tests.workbench import get_query_plan

JOBS = get_builtin_jobs()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("align_columns", 0),
        ("assignment_cast", 0),
        ("convert_columns", 0),
        ("foreign_key_violations", 0),
        ("keyset_page", 0),
        ("not_null_violations", 0),
        ("pending_rows", 0),
        ("check_violations", 1),
        ("job_attempts", 1),
        ("range_checksum_audit", 1),
        ("stage_report", 1),
        ("straggler_shards", 1),
    ],
)
def test_plan_has_no_unnecessary_shuffles(spark, sample_tables, name, n_shuffles):
    plan = get_query_plan(JOBS[name](spark, sample_tables))
    assert count_shuffles(plan) == n_shuffles
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_pending_rows_pushes_down_filters_and_prunes_columns(spark, sample_tables):
    plan = get_query_plan(JOBS["pending_rows"](spark, sample_tables))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThanOrEqual(posting_id" in pushed_filters
        and "EqualTo(channel,fee)" in pushed_filters
    )
    assert (
        "ReadSchema: struct<posting_id:bigint,amount:decimal(14,2),channel:string>"
        in plan
    )


def test_keyset_page_pushes_down_closed_key_range(spark, sample_tables):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", get_query_plan(JOBS["keyset_page"](spark, sample_tables))
    )
    assert (
        "GreaterThanOrEqual(posting_id" in pushed_filters
        and "LessThanOrEqual(posting_id" in pushed_filters
    )
