"""Test exactly-once stream processing across restarts and micro-batch replays."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tableferry import Check, FileSource, ForeignKey, Rule
from tableferry.operators.frames import create_literal_df
from tableferry.queries.data import SCHEMAS
from tableferry.streaming.live_table import LiveTable
from tableferry.streaming.loads import stream_load
from tableferry.streaming.monitors import (
    ProgressMonitor,
    StallMonitor,
    ThroughputMonitor,
)
from tableferry.targets import FolderTarget
from tests.workbench import keys, get_query_plan, collect_sorted_rows

# This hour falls in the daylight saving time gap of the session time zone.
HOUR = datetime(2024, 3, 10, 2)


class FileStreamHarness:
    """Writes batches to an input directory and restarts a streaming query to process each one."""

    def __init__(self, spark, folder: Path, schema: str, start: Callable):
        self._spark, self._start = spark, start
        self._source = FileSource(folder / "inbox", schema=schema)

    def deliver(self, rows: list[tuple]) -> None:
        batch_df = create_literal_df(self._spark, rows, self._source.schema)
        batch_df.write.parquet(str(self._source.path), mode="append")
        self.catch_up()

    def catch_up(self) -> None:
        stream_df = self._source.stream(self._spark)
        self._start(stream_df, trigger={"availableNow": True}).awaitTermination()

    def deliver_twice(self, rows: list[tuple]) -> None:
        """Crash right after the micro-batch's first write, then restart to replay it."""
        original_append = FolderTarget.append

        def append_and_crash(*args):
            original_append(*args)
            raise RuntimeError("a crash made up for the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(FolderTarget, "append", append_and_crash)
            self.deliver(rows)
        self.catch_up()


def commit(
    commit_id: int, job_id: int, step: str, minutes: float, n_rows=None
) -> tuple:
    committed_at = HOUR + timedelta(minutes=minutes)
    return commit_id, job_id, step, committed_at, n_rows, None, None, None, None


def test_stream_filters_transforms_and_keeps_late_and_duplicate_rows(bench, tmp_path):
    target = bench.target("new", "id int")
    settings = {"condition": "id > 0", "templates": {"id": "%s * 10"}}
    start = partial(
        stream_load, target=target, checkpoint=tmp_path / "checkpoint", **settings
    )
    harness = FileStreamHarness(bench.spark, tmp_path, "id int", start)
    harness.deliver_twice(keys(5, 5, -1, None))
    harness.deliver(keys(1, 5))
    assert collect_sorted_rows(target.read()) == keys(10, 50, 50, 50)


def test_stream_deduplicates_keys_within_batch_and_against_target(bench, tmp_path):
    bench.source("old", "id int", keys(1))
    target = bench.target("new", "id int")
    bench.load([Rule("old", "new")])
    start = partial(
        stream_load, target=target, checkpoint=tmp_path / "point", skip_repeats_of="id"
    )
    harness = FileStreamHarness(bench.spark, tmp_path, "id int", start)
    for batch in (keys(1, 2, 2, None), keys(2), keys(None), keys(2, 3)):
        harness.deliver(batch)
    assert collect_sorted_rows(target.read()) == keys(None, None, 1, 2, 3)


def test_crash_between_quarantine_and_target_writes_adds_no_duplicates(bench, tmp_path):
    target = bench.target(
        "new", "id int", ForeignKey("orphan", ["id"], "known", ["id"])
    )
    quarantine = bench.target("aside", "id int, reason string")
    settings = {"parents": {"known": bench.spark.range(3)}, "quarantine": quarantine}
    start = partial(
        stream_load, target=target, checkpoint=tmp_path / "checkpoint", **settings
    )
    FileStreamHarness(bench.spark, tmp_path, "id int", start).deliver_twice(
        keys(1, 7, 7, None)
    )
    assert collect_sorted_rows(target.read()) == keys(None, 1)
    assert collect_sorted_rows(quarantine.read()) == [(7, "orphan")] * 2


def test_invalid_row_fails_stream_without_quarantine(bench, tmp_path):
    target = bench.target("new", "id int", Check("is_small", "id < 5"))
    start = partial(stream_load, target=target, checkpoint=tmp_path / "checkpoint")
    with pytest.raises(StreamingQueryException, match="is_small"):
        FileStreamHarness(bench.spark, tmp_path, "id int", start).deliver(keys(1, 7))
    assert collect_sorted_rows(target.read()) == []


def test_hourly_totals_count_late_and_duplicate_commits_once(spark, tmp_path):
    monitor = ThroughputMonitor(spark, tmp_path / "monitor")
    harness = FileStreamHarness(
        spark, tmp_path, SCHEMAS["copy_commits"], monitor.follow
    )
    first_commit = commit(5, 1, "batch", 0, 100)
    harness.deliver_twice([first_commit, first_commit, commit(9, 1, "complete", 60)])
    harness.deliver(
        [first_commit, commit(1, 2, "batch", 59.99), commit(2, 2, "fail", 59.99)]
    )
    assert collect_sorted_rows(monitor.read()) == [
        (HOUR, 2, 100, 0, 1),
        (HOUR.replace(hour=3), 0, 0, 1, 0),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_commits_are_partially_deduplicated_before_stateful_operator(spark, tmp_path):
    unique_commits = [commit(5, 1, "batch", 0, 100), commit(6, 1, "batch", 1, 7)]
    duplicates_df = create_literal_df(
        spark, unique_commits, SCHEMAS["copy_commits"]
    ).selectExpr("*", "explode(sequence(1, IF(commit_id = 5, 50000, 1))) AS copy_no")
    duplicates_df.drop("copy_no").write.parquet(str(tmp_path / "inbox"))
    stream_df = FileSource(tmp_path / "inbox", schema=SCHEMAS["copy_commits"]).stream(
        spark
    )
    monitor = ThroughputMonitor(spark, tmp_path / "monitor")
    query = monitor.follow(stream_df, {"availableNow": True})
    query.awaitTermination()
    operators = {op.operatorName: op for op in query.recentProgress[0].stateOperators}
    assert operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 50
    assert collect_sorted_rows(monitor.read()) == [(HOUR, 2, 107, 0, 0)]


def test_progress_uses_commit_order_not_arrival_order(spark, tmp_path):
    schema = (
        "job_id long, stage_id long, target_id long, rows_done long, rows_total long"
    )
    planned_jobs = [(1, 1, 1, 0, None), (2, 1, 1, 5, 20), (3, 1, 2, 0, None)]
    jobs_df = create_literal_df(spark, planned_jobs, schema).selectExpr(
        "*", "'pending' AS job_state"
    )
    monitor = ProgressMonitor(spark, tmp_path / "monitor", jobs_df)
    harness = FileStreamHarness(
        spark, tmp_path, SCHEMAS["copy_commits"], monitor.follow
    )

    harness.deliver([commit(4, 1, "fail", 4), commit(9, 77, "start", 9)])
    assert collect_sorted_rows(monitor.read()) == [
        (1, 1, "failed", 5, 20, Decimal("0.25"))
    ]
    late_commits = [
        commit(1, 1, "start", 1),
        commit(2, 1, "count", 2, 10),
        commit(3, 1, "batch", 3, 5),
    ]
    harness.deliver_twice(late_commits)
    assert collect_sorted_rows(monitor.read()) == [
        (1, 1, "failed", 10, 30, Decimal("0.33"))
    ]


def test_job_is_stalled_until_next_commit(spark, tmp_path):
    monitor = StallMonitor(spark, tmp_path / "monitor")
    harness = FileStreamHarness(
        spark, tmp_path, SCHEMAS["copy_commits"], monitor.follow
    )
    harness.deliver([commit(1, 1, "start", 0), commit(8, 2, "complete", 60)])
    assert collect_sorted_rows(monitor.read()) == []
    harness.deliver([commit(9, 3, "fail", 61), commit(2, 2, "start", 0)])
    assert collect_sorted_rows(monitor.read()) == [(1, "start", HOUR, 3660)]
    harness.deliver([commit(4, 1, "count", 30), commit(3, 4, "batch", -1)])
    assert collect_sorted_rows(monitor.read(), "job_id", "silent_s") == [(4, 3720)]


def test_live_table_keeps_latest_values_across_compactions(spark, tmp_path):
    schema = "id int, value int"
    table = LiveTable(spark, tmp_path / "table", schema, ["id"], compact_every=2)
    for batch_id, rows in enumerate(
        [[(1, 1), (2, 1)], [(1, 2)], [(3, 3)], [(1, None)]]
    ):
        table.upsert(create_literal_df(spark, rows, schema), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, None), (2, 1), (3, 3)]


def test_live_table_filters_keys_before_aggregating(spark, tmp_path):
    schema = "id int, value int"
    table = LiveTable(spark, tmp_path / "live", schema, ["id"])
    for batch_id, rows in enumerate(([(1, 10), (2, 20)], [(1, 11), (3, 30)])):
        table.upsert(create_literal_df(spark, rows, schema), batch_id)
    filtered_df = table.read(create_literal_df(spark, keys(1, 1, 2, 9), "id int"))
    plan = get_query_plan(filtered_df)
    assert plan.index("Aggregate") < plan.index("LeftSemi")
    assert collect_sorted_rows(filtered_df) == [(1, 11), (2, 20)]
