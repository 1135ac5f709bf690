"""Progress reports for stages and targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.progress import (
    COMPLETED,
    estimated_finish,
    estimated_seconds,
    job_rate,
    overall_state,
    progress,
)
from tableferry.operators.running import after, before, compute_running_totals
from tableferry.operators.skew import lookup_join

LOAD_KEY_COLUMNS = ["stage_id", "target_id"]


def stage_report(
    jobs: DataFrame, stages: DataFrame | None = None, **extra_aggs: Column
) -> DataFrame:
    """Return one progress row per stage and target, filtered to ``stages`` if given.

    Shards run in parallel, so ``elapsed_s`` is that of the slowest shard and their rates are summed.
    ``eti_s`` is the estimated duration of the whole load and ``eta`` its estimated finish time.
    ``extra_aggs`` are additional aggregates over the jobs.
    """
    loads = jobs.groupBy(*LOAD_KEY_COLUMNS).agg(
        F.min("started_at").alias("job_start"),
        overall_state("job_state").alias("job_state"),
        F.sum("rows_done").alias("rows_done"),
        F.sum("rows_total").alias("rows_total"),
        F.max("elapsed_s").alias("elapsed_s"),
        F.sum(job_rate("rows_done", "elapsed_s")).cast("decimal(28,2)").alias("rate"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    if stages is not None:
        loads = loads.join(stages, "stage_id", "left_semi")
    return loads.withColumns(
        {
            "progress": progress("rows_done", "rows_total"),
            "eti_s": estimated_seconds("rows_total", "rate"),
        }
    ).withColumn("eta", estimated_finish("job_start", "eti_s"))


def stage_summary(jobs: DataFrame) -> DataFrame:
    """Count the jobs and distinct targets in each stage."""
    loads = jobs.groupBy(*LOAD_KEY_COLUMNS).count()
    return loads.groupBy("stage_id").agg(
        F.sum("count").alias("n_jobs"), F.count("*").alias("n_targets")
    )


def latest_target_status(jobs: DataFrame) -> DataFrame:
    """Return each target's latest stage and state, and its stage count since the last completed load."""
    loads = jobs.groupBy(*LOAD_KEY_COLUMNS).agg(
        overall_state("job_state").alias("job_state"),
        F.sum("rows_done").alias("rows_done"),
    )
    last_completed = (
        loads.filter(F.col("job_state") == COMPLETED)
        .groupBy("target_id")
        .agg(F.max("stage_id").alias("last_completed_stage"))
    )
    return (
        lookup_join(loads, last_completed, ["target_id"])
        .filter("last_completed_stage IS NULL OR stage_id >= last_completed_stage")
        .groupBy("target_id", "last_completed_stage")
        .agg(
            F.max(F.struct("stage_id", "job_state", "rows_done")).alias("latest"),
            F.count_if(F.col("job_state") != COMPLETED).alias("stages_behind"),
        )
        .select("target_id", "latest.*", "last_completed_stage", "stages_behind")
    )


def straggler_shards(jobs: DataFrame) -> DataFrame:
    """Return the slowest shard of each load that has multiple completed shards.

    ``slowdown`` is its duration divided by the exact median, and ``row_share`` is its fraction of
    the rows, which shows whether data skew is the cause. The median is computed from running counts
    to avoid collecting all of a load's jobs in one task.
    """
    timed_jobs = jobs.filter(f"job_state = '{COMPLETED}' AND elapsed_s > 0")
    job_columns = ("job_id", "shard", "elapsed_s", "rows_done")
    duration_counts = compute_running_totals(
        timed_jobs.withColumn("micros", F.expr("CAST(elapsed_s * 1000000 AS bigint)")),
        by=LOAD_KEY_COLUMNS,
        order="micros",
        measures=[
            F.count("*").alias("n_jobs"),
            F.sum("rows_done").alias("n_rows"),
            *(F.min_by(name, "job_id").alias(name) for name in job_columns),
        ],
        faster=before("sum", "n_jobs"),
        slower=after("sum", "n_jobs"),
    )
    median = F.expr("avg(IF(abs(faster - slower) <= n_jobs, micros, NULL))")
    return (
        duration_counts.groupBy(*LOAD_KEY_COLUMNS)
        .agg(
            F.sum("n_jobs").alias("n_jobs"),
            *(
                F.max_by(name, "micros").alias(name)
                for name in ("job_id", "shard", "elapsed_s")
            ),
            (F.max("micros") / median).alias("slowdown"),
            F.expr("try_divide(max_by(rows_done, micros), sum(n_rows)) AS row_share"),
        )
        .filter("n_jobs > 1")
    )
