"""Job run metrics derived from the commit log: outcomes, concurrency, recovery and throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.times import epoch_micros, from_epoch_micros, seconds_between
from tableferry.operators.running import (
    RunningAggregate,
    after,
    before,
    compute_running_totals,
)

_IS_START_SQL = "IF(step = 'start', 1L, 0L)"
_PERCENTILE_ACCURACY = 10_000


def deduplicate_commits(commits: DataFrame, *columns: str) -> DataFrame:
    """Return one row per commit, with ``commit_id`` and the given columns.

    Duplicates are identical, so partial aggregation collapses them before the shuffle.
    """
    return commits.select("commit_id", *columns).distinct()


def summarize_job_runs(commits: DataFrame) -> DataFrame:
    """Return one row per run, defined as a ``start`` and the job's commits up to its next ``start``.

    A run that ends with neither ``complete`` nor ``fail`` is ``interrupted`` if the job has a later
    run, and ``open`` otherwise.
    """
    run_commits = _assign_run_numbers(
        commits, "n_rows", later_calls=after("sum", _IS_START_SQL)
    )
    return run_commits.groupBy("job_id", "call_no").agg(
        F.min_by("committed_at", "commit_id").alias("started_at"),
        F.max_by("committed_at", "commit_id").alias("ended_at"),
        F.expr("count_if(step = 'batch') AS n_batches"),
        F.expr("coalesce(sum(n_rows) FILTER (WHERE step = 'batch'), 0) AS rows_copied"),
        F.expr("""CASE WHEN max_by(step = 'complete', commit_id) THEN 'completed'
                    WHEN max_by(step = 'fail', commit_id) THEN 'failed'
                    WHEN max(later_calls) > 0 THEN 'interrupted'
                    ELSE 'open' END AS outcome"""),
    )


def peak_concurrency(commits: DataFrame) -> DataFrame:
    """Return the number of runs started, the peak concurrency and its timestamp for each day.

    Uses a running sum of start and end counts per timestamp, which avoids a self-join of the runs.
    """
    runs = (
        _assign_run_numbers(commits)
        .groupBy("job_id", "call_no")
        .agg(
            epoch_micros(F.min_by("committed_at", "commit_id")).alias("start"),
            epoch_micros(F.max("committed_at")).alias("end"),
        )
    )
    timeline = compute_running_totals(
        runs.selectExpr("stack(2, start, 1, 0, end, 0, 1) AS (micros, starts, ends)"),
        by=[],
        order="micros",
        measures=[F.sum("starts").alias("starts"), F.sum("ends").alias("ends")],
        spread_like=commits.select(epoch_micros(F.col("committed_at")).alias("micros")),
        running=before("sum", "starts - ends"),
    )
    return (
        timeline.filter("starts > 0")
        .withColumn("instant", from_epoch_micros(F.col("micros")))
        .groupBy(F.col("instant").cast("date").alias("run_day"))
        .agg(
            F.sum("starts").alias("n_calls"),
            F.expr("max(running + starts) AS peak"),
            F.expr("min(struct(-(running + starts), instant)).instant AS peak_at"),
        )
    )


def summarize_failure_recovery(commits: DataFrame) -> DataFrame:
    """Return failure counts and the time until the job's next completion, per error code."""
    terminal_commits = commits.filter("step IN ('fail', 'complete')")
    with_recovery = compute_running_totals(
        terminal_commits.select(
            "commit_id", "job_id", "step", "committed_at", "error_code"
        ),
        by=["job_id"],
        order="commit_id",
        recovery=after(
            "min", "IF(step = 'complete', struct(commit_id, committed_at), NULL)"
        ),
    )
    recovery_seconds = seconds_between(
        F.col("committed_at"), F.col("recovery.committed_at")
    )
    per_job = (
        with_recovery.filter("step = 'fail'")
        .groupBy(F.expr("coalesce(error_code, 'unknown') AS error_code"), "job_id")
        .agg(
            F.count("*").alias("n_failures"),
            F.count(recovery_seconds).alias("n_recovered"),
            F.sum(recovery_seconds).alias("total_s"),
            F.max(recovery_seconds).alias("longest_s"),
        )
    )
    return per_job.groupBy("error_code").agg(
        F.sum("n_failures").alias("n_failures"),
        F.count("*").alias("n_jobs"),
        F.sum("n_recovered").alias("n_recovered"),
        F.expr(
            "try_divide(CAST(sum(total_s) AS double), sum(n_recovered)) AS mean_recovery_s"
        ),
        F.expr("CAST(max(longest_s) AS double) AS max_recovery_s"),
    )


def rate_percentiles(commits: DataFrame) -> DataFrame:
    """Return approximate rows-per-second percentiles, with batch sizes bucketed by powers of ten."""
    timed_batches = commits.filter("step = 'batch' AND n_rows > 0 AND elapsed_s > 0")
    # Count digits because a logarithm is not exact for every bigint.
    size_class_sql = (
        "CAST(rpad('1', length(CAST(n_rows AS string)), '0') AS bigint) AS size_class"
    )
    rate = F.expr("n_rows / CAST(elapsed_s AS double)")
    return (
        deduplicate_commits(timed_batches, "n_rows", "elapsed_s")
        .groupBy(F.expr(size_class_sql))
        .agg(
            F.count("*").alias("n_batches"),
            F.percentile_approx(rate, [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY).alias("p"),
        )
        .selectExpr(
            "size_class", "n_batches", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90"
        )
    )


def _assign_run_numbers(
    commits: DataFrame, *columns: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add the run number as ``call_no``, dropping commits before the job's first ``start``."""
    with_run_counts = compute_running_totals(
        commits.select("commit_id", "job_id", "step", "committed_at", *columns),
        by=["job_id"],
        order="commit_id",
        earlier_calls=before("sum", _IS_START_SQL),
        **aggregates,
    )
    numbered = with_run_counts.selectExpr(
        "*", f"CAST(earlier_calls + {_IS_START_SQL} AS int) AS call_no"
    )
    return numbered.filter("call_no > 0")
