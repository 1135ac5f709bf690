"""Look up incremental load cursors and resumable jobs from earlier stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.progress import COMPLETED
from tableferry.operators.skew import lookup_join


def get_max_cursors(jobs: DataFrame) -> DataFrame:
    """Return the maximum ``lastseq`` per target and shard, across all stages and job states."""
    return jobs.groupBy("target_id", "shard").agg(F.max("lastseq").alias("lastseq"))


def get_shard_cursors(
    jobs: DataFrame, n_shards: int, default: int | None = 0
) -> dict[int, int | None]:
    """Return the maximum cursor for each of ``n_shards`` shards, given the jobs of one target."""
    shard_jobs = jobs.filter(F.col("shard").between(0, n_shards - 1))
    cursors = dict(shard_jobs.groupBy("shard").agg(F.max("lastseq")).collect())
    return {shard: cursors.get(shard, default) for shard in range(n_shards)}


def high_watermark(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each shard's maximum cursor, both overall and since the target's last full refresh.

    ``is_stale`` is true when the overall cursor is higher: a stage starting from it would skip rows
    that the refresh removed.
    """
    last_refreshes = (
        jobs.join(tasks.filter("truncate_first"), "job_id", "left_semi")
        .groupBy("target_id")
        .agg(F.max("stage_id").alias("refreshed_in"))
    )
    cursor_since_refresh = F.expr("IF(stage_id < refreshed_in, NULL, lastseq)")
    return (
        lookup_join(jobs, last_refreshes, ["target_id"])
        .groupBy("target_id", "shard")
        .agg(
            F.max("lastseq").alias("lastseq"),
            F.coalesce(F.max(cursor_since_refresh), F.lit(0)).alias("since_refresh"),
        )
        .withColumn("is_stale", F.expr("lastseq > since_refresh"))
    )


def resume_worklist(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the unfinished jobs of each target's latest stage, joined to their rule snapshots."""
    latest_stages = jobs.groupBy("target_id").agg(F.max("stage_id").alias("stage_id"))
    unfinished_jobs = jobs.filter(F.col("job_state") != COMPLETED)
    rules = tasks.select(
        "job_id", "source_id", "key_column", "row_filter", "batch_size"
    )
    return (
        lookup_join(
            unfinished_jobs, latest_stages, ["stage_id", "target_id"], "left_semi"
        )
        .join(rules, "job_id")
        .selectExpr(
            "job_id",
            "stage_id",
            "target_id",
            "shard",
            "job_state",
            "lastseq",
            *rules.columns[1:],
            "IF(rows_total < rows_done, 0, rows_total - rows_done) AS rows_left",
        )
    )
