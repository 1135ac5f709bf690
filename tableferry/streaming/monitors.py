"""Live monitors for running loads, built on the stream of job commits.

Commits may arrive late, out of order or duplicated. The delay is unbounded, so no watermark is
used to drop late data. Each monitor stores its checkpoint and tables under one directory.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.progress import overall_state, progress
from tableferry.functions.times import epoch_micros, hour_start
from tableferry.history.merge import aggregate_job_deltas
from tableferry.history.report import LOAD_KEY_COLUMNS
from tableferry.operators.skew import lookup_join, deduplicate_within_batches
from tableferry.paths import SharedPath
from tableferry.streaming.live_table import LiveTable
from tableferry.streaming.runner import Trigger, start_stream
from tableferry.targets.folder import FolderTarget
from tableferry.workspace import save


class ThroughputMonitor:
    """Track hourly counts of batches, copied rows, completions and failures."""

    _HOURS = """hour_start timestamp_ntz, n_batches bigint, rows_copied bigint, n_completed bigint,
        n_failed bigint"""

    def __init__(self, spark: SparkSession, path: object):
        self._folder = SharedPath(spark, path)
        self._hours = LiveTable(
            spark, self._folder / "hours", self._HOURS, ["hour_start"]
        )

    def follow(
        self, commits: DataFrame, trigger: Trigger | None = None
    ) -> StreamingQuery:
        hourly_metrics = (
            _deduplicate_commits(commits)
            .groupBy(hour_start(F.col("committed_at")).alias("hour_start"))
            .agg(
                F.expr("count_if(step = 'batch') AS n_batches"),
                F.expr("nvl(sum(IF(step = 'batch', n_rows, NULL)), 0) AS rows_copied"),
                F.expr("count_if(step = 'complete') AS n_completed"),
                F.expr("count_if(step = 'fail') AS n_failed"),
            )
        )
        return start_stream(
            hourly_metrics, self._hours.upsert, self._folder / "checkpoint", trigger
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class ProgressMonitor:
    """Track state, row counts and progress for each stage and target with at least one commit.

    ``jobs`` is a snapshot of all jobs before the stream started; other jobs' commits are ignored.
    """

    _EFFECTS = "job_id bigint, rows_copied bigint, rows_counted bigint, state string"

    def __init__(self, spark: SparkSession, path: object, jobs: DataFrame):
        self._folder = SharedPath(spark, path)
        self._jobs = jobs
        self._effects = LiveTable(
            spark, self._folder / "jobs", self._EFFECTS, ["job_id"]
        )
        schema = _aggregate_progress(jobs, self._effects.read()).schema
        self._loads = LiveTable(spark, self._folder / "loads", schema, LOAD_KEY_COLUMNS)

    def follow(
        self, commits: DataFrame, trigger: Trigger | None = None
    ) -> StreamingQuery:
        job_deltas = aggregate_job_deltas(
            _deduplicate_commits(commits, "job_id", "last_key", "elapsed_s")
        ).select("job_id", "rows_copied", "rows_counted", "last_state.state")
        return start_stream(
            job_deltas, self._update, self._folder / "checkpoint", trigger
        )

    def read(self) -> DataFrame:
        return self._loads.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute progress only for loads with an updated job."""
        self._effects.upsert(batch_df, batch_id)
        updated_jobs = self._jobs.join(
            self._effects.changed_by(batch_id), "job_id", "left_semi"
        )
        affected_jobs = lookup_join(
            self._jobs,
            updated_jobs.select(LOAD_KEY_COLUMNS).distinct(),
            LOAD_KEY_COLUMNS,
            "left_semi",
        )
        self._loads.upsert(
            _aggregate_progress(affected_jobs, self._effects.read(affected_jobs)),
            batch_id,
        )


class StallMonitor:
    """Detect unfinished jobs that have not committed for longer than ``stall_timeout``.

    Inactivity is measured in event time, against the latest commit timestamp across all jobs.
    The streaming state holds one row per job.
    """

    _WATCHED = """job_id bigint, last_step string, last_commit_at timestamp_ntz,
        latest_micros bigint, silent_s bigint, is_stalled boolean"""

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        stall_timeout: timedelta = timedelta(hours=1),
    ):
        self._folder = SharedPath(spark, path)
        self._patience_micros = stall_timeout // timedelta(microseconds=1)
        self._watched = FolderTarget(
            spark, self._folder / "jobs", self._WATCHED
        ).create()

    def follow(
        self, commits: DataFrame, trigger: Trigger | None = None
    ) -> StreamingQuery:
        latest_commits = commits.groupBy("job_id").agg(
            F.max_by("step", "commit_id").alias("last_step"),
            F.max_by("committed_at", "commit_id").alias("last_commit_at"),
            epoch_micros(F.max("committed_at")).alias("latest_micros"),
        )
        return start_stream(
            latest_commits, self._update, self._folder / "checkpoint", trigger
        )

    def read(self) -> DataFrame:
        stalled_jobs = self._watched.read().filter("is_stalled")
        return stalled_jobs.select("job_id", "last_step", "last_commit_at", "silent_s")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Retain unfinished jobs and those at the latest event time, and recompute inactivity."""
        max_event_time = F.max("latest_micros")
        changes = save(batch_df, clock=max_event_time)
        previous_jobs = self._watched.read().select(batch_df.columns)
        if changes.n_rows == 0:
            return
        event_time_micros = previous_jobs.agg(
            F.greatest(max_event_time, F.lit(changes.metrics["clock"]))
        ).first()[0]
        is_unfinished = F.expr("last_step NOT IN ('complete', 'fail')")
        tracked_jobs = (
            previous_jobs.join(changes.rows, "job_id", "left_anti")
            .unionByName(changes.rows)
            .filter(is_unfinished | (F.col("latest_micros") == event_time_micros))
            .withColumn(
                "silence", event_time_micros - epoch_micros(F.col("last_commit_at"))
            )
            .withColumn("silent_s", F.expr("silence div 1000000"))
            .withColumn(
                "is_stalled", is_unfinished & (F.col("silence") > self._patience_micros)
            )
        )
        self._watched.replace(tracked_jobs, F.lit(f"delivery_{batch_id}"))


def _deduplicate_commits(commits: DataFrame, *extra_columns: str) -> DataFrame:
    projected_df = commits.select(
        "commit_id", "step", "committed_at", "n_rows", *extra_columns
    )
    return deduplicate_within_batches(projected_df, "commit_id").dropDuplicates(
        ["commit_id"]
    )


def _aggregate_progress(jobs: DataFrame, job_deltas: DataFrame) -> DataFrame:
    return (
        jobs.join(job_deltas, "job_id", "left")
        .groupBy(*LOAD_KEY_COLUMNS)
        .agg(
            overall_state("nvl(state, job_state)").alias("job_state"),
            F.expr("sum(rows_done + nvl(rows_copied, 0)) AS rows_done"),
            F.expr("sum(nvl(rows_total, 0) + nvl(rows_counted, 0)) AS rows_total"),
        )
        .withColumn("progress", progress("rows_done", "rows_total"))
    )
