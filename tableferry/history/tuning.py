"""Recommend a shard count, batch size and priority for each rule based on its load history.

A shard's expected duration is its share of the copy time, plus a fixed overhead per commit, plus
the time to recopy half a batch after each failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.progress import COMPLETED, FAILED
from tableferry.history.calls import deduplicate_commits
from tableferry.workspace import save, run_concurrently

# Only compare loads that match on these columns: full refreshes don't predict incremental sizes.
_LOAD_PROFILE_COLUMNS = ["source_id", "target_id", "truncate_first"]

_FALLBACK_COMMIT_SECONDS = 0.01
_SMALLEST_BATCH = 1_000
_LARGEST_BATCH = 1_000_000_000


def recommend_settings(
    rules: DataFrame,
    jobs: DataFrame,
    tasks: DataFrame,
    commits: DataFrame,
    goal_s: float = 60,
    max_shards: int = 16,
) -> DataFrame:
    """Return one row per rule with its current and recommended settings and expected durations.

    * Shards: increased until a typical load finishes within ``goal_s``. Multiple shards require a
      key column, and an incremental rule keeps its shard count while its last stage is unfinished.
    * Batch size: the number of rows copied in the optimal checkpoint interval,
      ``sqrt(2 * commit overhead * mean time between failures)`` (Young, 1974). The current size is
      kept unless the new one is faster.
    * Priority: longer loads run first to avoid stragglers at the end of a stage.

    ``needed_shards`` is the required shard count regardless of ``max_shards``, and ``bounded_by``
    lists the shard and batch size limits that the optimal settings violate. ``basis`` gives the
    reason when fewer shards are recommended than needed. ``attainable_s`` is the duration without
    any of these limits: it shows which rules would benefit from a key column, and which from more
    workers.
    """
    history, commit_s = run_concurrently(
        rules.sparkSession,
        lambda: save(
            _aggregate_load_history(jobs, tasks),
            between_failures_s=F.expr("nvl(sum(worked_s) / (sum(n_failures) + 1), 0)"),
        ),
        lambda: _estimate_commit_overhead(commits),
    )
    derived_columns = {
        "commit_s": f"{commit_s}D",
        # Smooth short histories by counting the global mean as one extra failure interval.
        "between_failures_s": (
            f"(worked_s + {history.metrics['between_failures_s']}D) / (n_failures + 1)"
        ),
        "copy_s": "greatest(typical_work_s - typical_commits * commit_s, typical_work_s / 10)",
        "sound_shards": "IF(key_column IS NULL, 1, greatest(shards, 1))",
        "sound_batch": "IF(key_column IS NOT NULL AND batch_size > 0, batch_size, NULL)",
        "needed_shards": f"ceil(copy_s / {goal_s}D)",
        "best_shards": "greatest(needed_shards, sound_shards)",
        "allowed_shards": f"int(least(best_shards, greatest({max_shards}, sound_shards)))",
        "basis": """CASE WHEN copy_s IS NULL THEN 'no_history'
                         WHEN key_column IS NULL THEN 'no_key'
                         WHEN NOT truncate_first AND NOT is_finished THEN 'unfinished_stage'
                         WHEN allowed_shards < best_shards THEN 'max_shards'
                         ELSE 'history' END""",
        "interval_rows": "typical_rows / copy_s * sqrt(2 * commit_s * between_failures_s)",
        "best_batch": f"""IF(interval_rows < {_SMALLEST_BATCH},
            greatest(floor(interval_rows), 1), round(interval_rows, -3))""",
        "allowed_batch": f"int(least(greatest(best_batch, {_SMALLEST_BATCH}), {_LARGEST_BATCH}))",
        "bounded_by": """nullif(concat_ws(',', IF(allowed_shards < best_shards, 'max_shards', NULL),
            IF(allowed_batch > best_batch, 'smallest_batch', NULL),
            IF(allowed_batch < best_batch, 'largest_batch', NULL)), '')""",
        "advised_shards": "IF(basis IN ('history', 'max_shards'), allowed_shards, sound_shards)",
        "advised_batch_size": f"""IF(key_column IS NOT NULL
            AND {_expected_seconds_sql("advised_shards", "allowed_batch")}
              < {_expected_seconds_sql("advised_shards", "sound_batch")}, allowed_batch, sound_batch)""",
        "expected_s": _expected_seconds_sql("sound_shards", "sound_batch"),
        "advised_s": _expected_seconds_sql("advised_shards", "advised_batch_size"),
        "attainable_s": f"least({_expected_seconds_sql('best_shards', 'best_batch')}, advised_s)",
        "advised_priority": "CAST(nvl(100 - 10 * log10(1 + advised_s), priority) AS decimal(8,2))",
    }
    return (
        rules.join(history.rows, _LOAD_PROFILE_COLUMNS, "left")
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in derived_columns.items()))
        .select(
            *("source_id", "target_id", "basis", "bounded_by", "n_loads"),
            *(
                "shards",
                "needed_shards",
                "advised_shards",
                "batch_size",
                "advised_batch_size",
            ),
            *(
                "priority",
                "advised_priority",
                "expected_s",
                "advised_s",
                "attainable_s",
            ),
        )
        .fillna({"n_loads": 0})
    )


def _expected_seconds_sql(shards: str, batch_size: str) -> str:
    """Build the SQL expression for a typical load's expected duration with the given settings."""
    n_batches = f"greatest(typical_rows / {shards} / {batch_size}, 1)"
    baseline_s = f"(copy_s / {shards} + {n_batches} * commit_s)"
    return f"{baseline_s} * (1 + {baseline_s} / {n_batches} / (2 * between_failures_s))"


def _aggregate_load_history(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    loads = (
        jobs.join(
            tasks.select("job_id", "source_id", "truncate_first", "batch_size"),
            "job_id",
        )
        .groupBy(*_LOAD_PROFILE_COLUMNS, "stage_id")
        .agg(
            F.expr(f"bool_and(job_state = '{COMPLETED}') AS is_complete"),
            F.expr(f"count_if(job_state = '{FAILED}') AS n_failures"),
            F.expr("sum(rows_done) AS n_rows"),
            F.expr("sum(greatest(try_divide(rows_done, batch_size), 1)) AS n_commits"),
            F.expr("CAST(nvl(sum(elapsed_s), 0) AS double) AS work_s"),
        )
    )
    completed_filter = "FILTER (WHERE is_complete AND work_s > 0)"
    return loads.groupBy(*_LOAD_PROFILE_COLUMNS).agg(
        F.expr(f"count(*) {completed_filter} AS n_loads"),
        F.expr(f"avg(n_rows) {completed_filter} AS typical_rows"),
        F.expr(f"avg(n_commits) {completed_filter} AS typical_commits"),
        F.expr(f"avg(work_s) {completed_filter} AS typical_work_s"),
        F.expr("sum(work_s) AS worked_s"),
        F.expr("sum(n_failures) AS n_failures"),
        F.expr("max_by(is_complete, stage_id) AS is_finished"),
    )


def _estimate_commit_overhead(commits: DataFrame) -> float:
    """Estimate the fixed per-batch overhead as the 1st percentile of all batch durations."""
    batches = deduplicate_commits(
        commits.filter("step = 'batch' AND elapsed_s > 0"), "elapsed_s"
    )
    p1_seconds = batches.agg(
        F.percentile_approx("elapsed_s", 0.01, accuracy=1000)
    ).first()[0]
    return float(p1_seconds or _FALLBACK_COMMIT_SECONDS)
