"""Test exactly-once loading after a crash at any step and with concurrent workers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tableferry import (
    CatalogTarget,
    Check,
    FerryError,
    FrameSource,
    InvalidRule,
    JobsFailed,
    Migration,
    Rule,
    Unique,
)
from tableferry.history.merge import apply_job_deltas, aggregate_job_deltas
from tableferry.loading.drill import interrupt_before_step
from tableferry.loading.workers import watch_load
from tableferry.paths import generate_unique_name
from tableferry.settings import TRUNCATE_WAIT_SECONDS
from tests.workbench import keys, collect_sorted_rows

ROWS = keys(range(1, 12), 4, 4, 9)
RULE = Rule("old", "new", key="id", shards=2, batch_size=3)


def simulate_crash(
    migration: Migration, job_ids: list[int], step: str, occurrence: int = 1
) -> None:
    assert interrupt_before_step(migration, job_ids, step, occurrence)


def get_catalog_target(bench) -> CatalogTarget:
    table = generate_unique_name("new")
    bench.spark.sql(f"CREATE TABLE {table} (id int) USING parquet")
    bench.tables.targets["new"] = CatalogTarget(bench.spark, table)
    return bench.tables.targets["new"]


@pytest.mark.parametrize(
    ("step", "occurrence"),
    [
        ("start", 2),
        ("emptied", 1),
        ("count", 2),
        ("queue_batches", 2),
        ("open_batch", 2),
        ("batch", 1),
        ("batch", 4),
        ("complete", 2),
    ],
)
def test_full_refresh_resumes_after_crash_at_any_step(bench, step, occurrence):
    target = bench.target("new", "id int")
    bench.source("old", "id int", keys(99))
    bench.load([Rule("old", "new")])
    bench.source("old", "id int", ROWS)
    job_ids = bench.plan([RULE]).job_ids

    simulate_crash(bench, job_ids, step, occurrence)
    jobs = bench.copy(*job_ids)

    assert collect_sorted_rows(target.read()) == sorted(ROWS)
    assert [(job.rows_done, job.rows_total) for job in jobs] == [(7, 7), (7, 7)]
    assert [job.lastseq for job in jobs] == [10, 11]


@pytest.mark.parametrize("rule", [RULE, Rule("old", "new", truncate=False)])
def test_resume_detects_open_batch_already_written_to_catalog_table(bench, rule):
    bench.source("old", "id int", ROWS)
    target = get_catalog_target(bench)
    job_ids = bench.plan([rule]).job_ids
    simulate_crash(bench, job_ids, "batch")
    assert sum(job.rows_done for job in bench.copy(*job_ids)) == len(ROWS)
    assert collect_sorted_rows(target.read()) == sorted(ROWS)


def test_resume_retries_unwritten_open_batch(bench, monkeypatch):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    bench.source("old", "id int", keys(range(1, 8)))
    target = bench.target("new", "id int", Unique("pk", ["id"]))
    job_ids = bench.plan([RULE]).job_ids
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(target, "append_staged", raise_interrupt)
        bench.copy(*job_ids)
    assert bench.ledger.job(job_ids[0]).open_batch is not None
    bench.copy(*job_ids)
    assert collect_sorted_rows(target.read()) == keys(range(1, 8))


def test_partially_written_batch_fails_job(bench):
    bench.source("old", "id int", keys(1, 2, 3))
    target = get_catalog_target(bench)
    job_ids = bench.plan([Rule("old", "new", key="id")]).job_ids
    simulate_crash(bench, job_ids, "batch")
    bench.spark.sql(f"INSERT OVERWRITE {target.table} VALUES (1)")
    with pytest.raises(JobsFailed, match="partial_batch"):
        bench.copy(*job_ids)
    target.empty()
    bench.copy(*job_ids)
    assert collect_sorted_rows(target.read()) == keys(1, 2, 3)


def test_rows_are_quarantined_exactly_once_after_crash(bench):
    bench.source("old", "id int", ROWS)
    target = bench.target("new", "id int", Check("is_lucky", "id <> 4"))
    quarantine = bench.target("aside", "id int, reason string")
    job_ids = bench.plan(
        [Rule("old", "new", "id", batch_size=3, quarantine="aside")]
    ).job_ids
    simulate_crash(bench, job_ids, "batch", 2)
    bench.copy(*job_ids)
    assert collect_sorted_rows(quarantine.read(), "id") == keys(4, 4, 4)
    assert collect_sorted_rows(target.read()) == sorted(
        row for row in ROWS if row != (4,)
    )


@pytest.mark.parametrize("batch_size", [None, 500], ids=["unshuffled", "shuffled"])
def test_task_retries_do_not_affect_rows_or_counts(bench, batch_size):
    @F.udf("bigint")
    def fail_first_attempt(key):
        if key % 10_000 == 9_000 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a loss made up for the test")
        return key

    range_df = bench.spark.range(20_000, numPartitions=2)
    df = range_df.selectExpr("id * 7919 % 20000 + 1 AS id")
    bench.tables.sources["old"] = FrameSource(
        df.withColumn("copy", fail_first_attempt("id"))
    )
    target = bench.target("new", "id int, copy int")
    stage = bench.load([Rule("old", "new", key="id", shards=2, batch_size=batch_size)])
    assert [job.rows_done for job in stage.jobs] == [10_000, 10_000]
    assert collect_sorted_rows(target.read(), "copy") == collect_sorted_rows(df)


@pytest.mark.parametrize("step", ["emptied", "batch"])
def test_incremental_plan_is_rejected_after_interrupted_commit(bench, step):
    bench.source("old", "id int", ROWS)
    bench.target("new", "id int")
    simulate_crash(bench, bench.plan([RULE]).job_ids, step)
    with pytest.raises(InvalidRule, match="stopped during a commit"):
        bench.plan([replace(RULE, truncate=False)])


def test_shard_cannot_write_before_target_is_truncated(bench, configure):
    configure(TRUNCATE_WAIT_SECONDS.name, 0)
    bench.source("old", "id int", ROWS)
    target = bench.target("new", "id int")
    first_job_id, second_job_id = bench.plan([RULE]).job_ids
    simulate_crash(bench, [first_job_id], "emptied")
    with pytest.raises(JobsFailed, match="not_emptied"):
        bench.copy(second_job_id)
    bench.copy(first_job_id, second_job_id)
    assert collect_sorted_rows(target.read()) == sorted(ROWS)


def test_stale_worker_cannot_commit_after_job_takeover(bench):
    bench.source("old", "id int")
    bench.target("new", "id int")
    (stale_job,) = bench.plan([Rule("old", "new")]).jobs
    bench.copy(stale_job.job_id)
    with pytest.raises(FerryError, match="taken over"):
        bench.ledger.commit(stale_job, "start")


def test_concurrent_plans_get_unique_stage_and_job_ids(bench):
    with ThreadPoolExecutor(4) as pool:
        stages = list(
            pool.map(lambda _: bench.ledger.open_stage([RULE], {}), range(10))
        )
    assert sorted(stage.stage_id for stage in stages) == list(range(1, 11))
    assert [job.job_id for job in bench.ledger.jobs(range(1, 21))] == list(range(1, 21))


def test_commit_log_replay_matches_saved_job_state(bench):
    bench.source("old", "id int", ROWS)
    bench.target("new", "id int", Check("is_lucky", "id <> 9"))
    stage = bench.plan([RULE])
    simulate_crash(bench, stage.job_ids, "batch", 2)
    bench.run(stage.stage_id)
    replayed_df = apply_job_deltas(
        bench.audit.planned_jobs(), aggregate_job_deltas(bench.audit.commits())
    )
    columns = ("job_id", "job_state", "lastseq", "rows_done", "rows_total", "elapsed_s")
    assert collect_sorted_rows(replayed_df, *columns) == collect_sorted_rows(
        bench.audit.jobs(), *columns
    )


def test_independent_workers_keep_up_with_growing_source(bench):
    def grow_source():
        for size in (10, 20, 30):
            bench.source("old", "id int", keys(range(1, size + 1)))
            yield

    bench.source("old", "id int")
    target = bench.target("new", "id int")
    stage = bench.plan([Rule("old", "new", key="id", shards=3)])
    reports = [report.first() for report in watch_load(bench, stage, grow_source())]

    assert collect_sorted_rows(target.read()) == keys(range(1, 31))
    assert (reports[0].job_state, reports[0].rows_done) == ("pending", 0)
    assert (reports[-1].job_state, reports[-1].rows_total) == ("completed", 30)
    row_counts = [report.rows_done for report in reports]
    assert (
        row_counts == sorted(row_counts)
        and 0 < row_counts[1] <= 10
        and row_counts[-1] == 30
    )
