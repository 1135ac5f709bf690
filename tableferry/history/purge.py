"""Purge old stages while retaining the cursors that incremental loads still depend on."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.operators.skew import skew_join
from tableferry.paths import SharedPath
from tableferry.workspace import save, write_tables


def purge_history(
    stages: DataFrame,
    jobs: DataFrame,
    tasks: DataFrame,
    cutoff: datetime,
    output: object,
) -> DataFrame:
    """Purge old stages and write the retained ``stages``, ``jobs`` and ``tasks`` under ``output``.

    A stage created before ``cutoff`` is removed along with its jobs and tasks, unless one of its
    jobs holds a shard's maximum cursor. Returns one row per stage with ``purged``, ``jobs_removed``
    and ``tasks_removed``.
    """
    protected_stages = (
        jobs.filter("lastseq > 0")
        .groupBy("target_id", "shard")
        .agg(F.expr("max(struct(lastseq, job_id, stage_id)).stage_id AS stage_id"))
        .select("stage_id")
        .distinct()
    )
    expired_stages = stages.filter(f"created_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'")
    purgeable_stages = expired_stages.join(protected_stages, "stage_id", "left_anti")
    purge_flags = save(purgeable_stages.selectExpr("stage_id", "true AS purged")).rows
    flagged_stages = stages.join(purge_flags, "stage_id", "left").fillna(
        {"purged": False}
    )
    flagged_jobs = skew_join(jobs, purge_flags, ["stage_id"]).fillna({"purged": False})
    removed_jobs = flagged_jobs.filter("purged").select("job_id", "stage_id")

    retained_tables = {
        "stages": flagged_stages.filter("NOT purged").select(stages.columns),
        "jobs": flagged_jobs.filter("NOT purged").select(jobs.columns),
        "tasks": tasks.join(removed_jobs, "job_id", "left_anti").select(tasks.columns),
    }
    write_tables(retained_tables, SharedPath(stages.sparkSession, output))

    removed_counts = (
        removed_jobs.join(
            tasks.selectExpr("job_id", "true AS has_task"), "job_id", "left"
        )
        .groupBy("stage_id")
        .agg(
            F.count("*").alias("jobs_removed"),
            F.count("has_task").alias("tasks_removed"),
        )
    )
    return (
        flagged_stages.select("stage_id", "purged")
        .join(removed_counts, "stage_id", "left")
        .fillna(0)
    )
