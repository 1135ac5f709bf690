"""Tests for the cost of grouping batches into Spark writes, and that results are unaffected."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from tableferry import CatalogTarget, Check, FileSource, FrameSource, Rule, Unique
from tableferry.loading import copier
from tableferry.loading.drill import interrupt_before_step
from tableferry.paths import generate_unique_name
from tableferry.settings import ROWS_PER_WRITE
from tests.workbench import keys, get_query_plan, collect_sorted_rows

SCHEMA = "id int, code int, rank int"
RULE = Rule("old", "new", key="id", shards=2, batch_size=1)


@pytest.fixture(params=[2, 1000], ids=["turn_by_turn", "all_at_once"])
def either_grouping(request, configure) -> None:
    configure(ROWS_PER_WRITE.name, request.param)


@pytest.fixture
def write_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every attempted Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    ("constraints", "loaded"),
    [
        ([Unique("again", ["code"])], keys(1, 2, 3, 5)),
        ([Unique("again", ["code"], keep_lowest=["rank"])], keys(1, 2, 3, 6)),
        ([Unique("again", ["code"]), Check("is_low", "rank < 9")], keys(2, 3, 4, 5)),
    ],
)
def test_quarantines_same_rows_in_any_grouping(
    bench, either_grouping, constraints, loaded
):
    bench.source(
        "old",
        SCHEMA,
        [(1, 7, 9), (2, 8, 0), (3, 9, 0), (4, 7, 0), (5, 6, 1), (6, 6, 0)],
    )
    target = bench.target("new", SCHEMA, *constraints)
    quarantine = bench.target("aside", "id int, reason string")
    bench.load([replace(RULE, quarantine="aside")])
    assert collect_sorted_rows(target.read(), "id") == loaded
    assert sorted(collect_sorted_rows(quarantine.read(), "id") + loaded) == keys(
        range(1, 7)
    )


def test_failed_shard_does_not_reserve_unique_values_in_any_grouping(
    bench, either_grouping
):
    bench.source("old", SCHEMA, [(1, 1, 9), (2, 2, 0), (3, 7, 0), (4, 4, 0), (6, 7, 0)])
    target = bench.target(
        "new", SCHEMA, Check("is_low", "rank < 9"), Unique("again", ["code"])
    )
    stage = bench.run(bench.plan([RULE]).stage_id)
    assert [job.error_code for job in stage.jobs] == [None, "check_failed"]
    assert collect_sorted_rows(target.read(), "id") == keys(2, 4, 6)


@pytest.mark.parametrize(
    ("key", "is_shuffled"), [("id", False), ("id * 7 % 2000", True)]
)
def test_multi_batch_write_shuffles_only_unclustered_keys(
    bench, write_plans, key, is_shuffled
):
    source_df = bench.spark.range(2000, numPartitions=4).selectExpr(f"{key} + 1 AS id")
    bench.tables.sources["old"] = FrameSource(source_df)
    target = bench.target("new", "id bigint")
    stage = bench.load([replace(RULE, shards=4, batch_size=10)])
    assert sum(job.batch_no for job in stage.jobs) == 200
    assert ["Exchange" in plan for plan in write_plans] == [is_shuffled]
    assert collect_sorted_rows(target.read()) == keys(range(1, 2001))


def test_single_write_detects_all_cast_failures(bench, write_plans):
    bad_row_keys = range(30, 128, 10)
    # The malformed dates are synthetic test data.
    rows = [
        (key, "junk" if key in bad_row_keys else "2024-01-01") for key in range(1, 129)
    ]
    bench.source(
        "old", "id int, day string", rows, templates={"day": "CAST(trim(%I) AS date)"}
    )
    bench.target("new", "id int, day date")
    stage = bench.run(bench.plan([replace(RULE, shards=8, batch_size=2)]).stage_id)
    assert [job.error_code for job in stage.jobs] == ["bad_value", None] * 4
    assert [job.lastseq for job in stage.jobs[::2]] == [32, 42, 44, 14]
    assert len(write_plans) == 1


def test_failed_write_is_retried_on_half_the_key_range(bench, write_plans, tmp_path):
    bench.spark.range(1, 17).selectExpr("id", "id AS n").write.parquet(
        str(tmp_path / "old")
    )
    bench.tables.sources["old"] = FileSource(
        tmp_path / "old", templates={"n": "1 div (%s - 16)"}
    )
    target = bench.target("new", "id int, n int")
    bench.run(bench.plan([replace(RULE, batch_size=2)]).stage_id)
    assert collect_sorted_rows(target.read(), "id") == keys(range(1, 14), 15)
    assert "LessThanOrEqual(id,8)" in write_plans[2]


def test_catalog_target_is_counted_once_per_write_and_not_after_truncate(
    bench, monkeypatch
):
    table_name = generate_unique_name("new")
    read_calls = []
    original_read = CatalogTarget.read
    bench.spark.sql(f"CREATE TABLE {table_name} (id int) USING parquet")
    bench.tables.targets["new"] = CatalogTarget(bench.spark, table_name)
    monkeypatch.setattr(
        CatalogTarget,
        "read",
        lambda target: read_calls.append(target) or original_read(target),
    )

    bench.source("old", "id int", keys(range(1, 5)))
    bench.load([RULE])
    assert len(read_calls) == 0
    bench.spark.sql(f"INSERT INTO {table_name} VALUES (8), (10)")
    bench.source("old", "id int", keys(5, 6, 7, 10))
    job_ids = bench.plan([replace(RULE, truncate=False)]).job_ids
    assert interrupt_before_step(bench, job_ids, "batch", 2) and len(read_calls) == 1
    bench.copy(*job_ids)
    assert collect_sorted_rows(bench.spark.table(table_name)) == keys(
        range(1, 9), 10, 10
    )


def test_rules_share_source_row_count_until_files_change(bench, tmp_path, monkeypatch):
    def append_source_rows(start_id: int) -> None:
        bench.spark.range(start_id, start_id + 5).write.parquet(
            str(tmp_path / "old"), mode="append"
        )

    monkeypatch.setattr(
        copier, "shard_sizes", shard_sizes_spy := Mock(wraps=copier.shard_sizes)
    )
    append_source_rows(1)
    bench.tables.sources["old"] = FileSource(tmp_path / "old")
    odd_target = bench.target("odd", "id bigint")
    full_target = bench.target("whole", "id bigint")
    bench.target("broken", "id bigint")
    rules = [
        Rule("old", "broken", condition="colour = 'red'"),
        Rule("old", "odd", key="id", shards=3, condition="id % 2 = 1 OR id < 0"),
        Rule("old", "whole"),
    ]
    stage = bench.run(bench.plan(rules).stage_id)
    assert [job.rows_total for job in stage.jobs] == [
        None,
        1,
        1,
        1,
        5,
    ] and not shard_sizes_spy.called

    original_empty = full_target.empty
    monkeypatch.setattr(
        full_target, "empty", lambda: append_source_rows(6) or original_empty()
    )
    bench.load(rules[1:])
    assert (
        collect_sorted_rows(odd_target.read()),
        collect_sorted_rows(full_target.read()),
    ) == (keys(1, 3, 5), keys(range(1, 11)))
    assert shard_sizes_spy.call_count == 1
