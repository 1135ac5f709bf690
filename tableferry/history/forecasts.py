"""Forecast job duration and failure risk from earlier stages.

Both depend mostly on the target, and targets in the same database behave similarly, so both models
use hierarchical means. A target's mean is shrunk towards its database's mean, more strongly when it
has little history, and the database's mean is shrunk towards the fleet's. Training takes only a few
aggregations over the earlier jobs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.progress import COMPLETED, FAILED
from tableferry.operators.skew import lookup_join, skew_join
from tableferry.plans.validation import filter_active_columns
from tableferry.workspace import save

# Candidate fixed costs of a count or batch step, in rows that could be copied in the same time.
_OVERHEAD_CANDIDATES = (0, 30, 100, 300, 1_000, 3_000, 10_000)

# Prior weight of the fleet mean in a database's mean, as a number of targets.
_FLEET_WEIGHT = 10
# Bounds on the prior weight of the database mean in a target's mean, as a number of jobs.
_LEAST_PRIOR_JOBS, _MOST_PRIOR_JOBS = 0.1, 100.0


def forecast_durations(
    jobs: DataFrame,
    stages: DataFrame,
    tasks: DataFrame,
    tables: DataFrame,
    columns: DataFrame,
    split_at: datetime,
) -> DataFrame:
    """Predict the duration (``predicted_s``) of timed jobs in stages created at or after ``split_at``.

    Duration is modelled as effective rows times a cost per row. Effective rows are the row count
    plus an overhead per count and batch step. The cost grows with table width and is otherwise
    specific to the target.
    """
    timed_jobs = jobs.filter(
        f"job_state = '{COMPLETED}' AND elapsed_s > 0 AND rows_total > 0"
    )
    column_counts = (
        filter_active_columns(columns)
        .groupBy(F.col("rel_id").alias("target_id"))
        .count()
    )
    examples = save(
        lookup_join(
            _add_train_test_split(timed_jobs, stages, tables, split_at),
            column_counts,
            ["target_id"],
        )
        .join(
            tasks.filter("batch_size > 0").select("job_id", "batch_size"),
            "job_id",
            "left",
        )
        .selectExpr(
            *("job_id", "target_id", "db_id", "is_training", "elapsed_s", "rows_total"),
            "1 + nvl(ceil(rows_total / batch_size), 1) AS n_steps",
            "ln(1 + nvl(count, 0)) AS log_width",
        )
    ).rows

    overhead, width_exponent = _fit_work_model(examples.filter("is_training"))
    log_work = _log_effective_rows(F.lit(overhead)) + width_exponent * F.col(
        "log_width"
    )
    scored = _add_hierarchical_means(
        examples.withColumn("label", F.log("elapsed_s") - log_work)
    )
    prediction = F.exp(log_work + F.col("mean"))
    return scored.select("job_id", "elapsed_s", prediction.alias("predicted_s"))


def forecast_failures(
    jobs: DataFrame, stages: DataFrame, tables: DataFrame, split_at: datetime
) -> DataFrame:
    """Score the failure ``risk`` of completed or failed jobs in stages created at or after ``split_at``.

    The only features are the job's target and database, both known at planning time.
    """
    terminal_jobs = jobs.filter(F.col("job_state").isin(COMPLETED, FAILED))
    examples = _add_train_test_split(
        terminal_jobs, stages, tables, split_at
    ).withColumn("failed", F.col("job_state") == FAILED)
    scored = _add_hierarchical_means(
        examples.withColumn("label", F.col("failed").cast("double"))
    )
    return scored.selectExpr("job_id", "failed", "least(mean, 1) AS risk")


def _add_train_test_split(
    jobs: DataFrame, stages: DataFrame, tables: DataFrame, split_at: datetime
) -> DataFrame:
    """Add ``is_training`` and ``db_id``, dropping jobs whose stage has no ``created_at``."""
    stage_splits = stages.filter("created_at IS NOT NULL").selectExpr(
        "stage_id",
        f"created_at < TIMESTAMP_NTZ '{split_at.isoformat()}' AS is_training",
    )
    databases = tables.selectExpr("rel_id AS target_id", "db_id")
    return skew_join(
        skew_join(jobs, stage_splits, ["stage_id"], "inner"), databases, ["target_id"]
    )


def _log_effective_rows(overhead: Column) -> Column:
    return F.log(F.col("rows_total") + overhead.cast("double") * F.col("n_steps"))


def _fit_work_model(train_df: DataFrame) -> tuple[int, float]:
    """Return the overhead that minimises within-target log cost variance, and its width exponent."""
    log_cost = F.log("elapsed_s") - _log_effective_rows(F.col("overhead"))
    fits = (
        train_df.withColumn("overhead", F.explode(F.lit(list(_OVERHEAD_CANDIDATES))))
        .groupBy("overhead", "target_id", "log_width")
        .agg(
            (F.var_pop(log_cost) * F.count("*")).alias("scatter"),
            F.avg(log_cost).alias("cost"),
        )
        .groupBy("overhead")
        .agg(
            F.sum("scatter").alias("scatter"),
            F.regr_slope("cost", "log_width").alias("power"),
        )
        .collect()
    )
    if not fits:
        return 0, 0.0
    best_fit = min(fits, key=lambda fit: (fit.scatter, fit.overhead))
    return best_fit.overhead, min(max(best_fit.power or 0.0, 0.0), 1.0)


def _add_hierarchical_means(examples: DataFrame) -> DataFrame:
    """Return the test examples with the smoothed label ``mean`` estimated from the training set."""
    target_stats = save(
        examples.filter("is_training")
        .groupBy("target_id", F.col("db_id").alias("own_db_id"))
        .agg(
            F.count("*").alias("n_jobs"),
            F.avg("label").alias("own_mean"),
            F.var_pop("label").alias("own_variance"),
        ),
        fleet_mean=F.expr("nvl(avg(own_mean), 0)"),
        between=F.expr("nvl(var_pop(own_mean), 0)"),
        within=F.expr(
            "nvl(try_divide(sum(own_variance * n_jobs), sum(n_jobs - 1)), 0)"
        ),
        noise_share=F.expr("nvl(avg(1 / n_jobs), 0)"),
    )
    fleet_mean = target_stats.metrics["fleet_mean"]
    prior_weight = _estimate_prior_weight(target_stats.metrics)
    smoothed_mean = (F.sum("own_mean") + _FLEET_WEIGHT * fleet_mean) / (
        F.count("*") + _FLEET_WEIGHT
    )
    db_means = target_stats.rows.groupBy(F.col("own_db_id").alias("db_id")).agg(
        smoothed_mean.alias("db_mean")
    )

    test_df = skew_join(
        examples.filter("NOT is_training"), target_stats.rows, ["target_id"]
    )
    with_means = lookup_join(test_df, db_means, ["db_id"]).fillna(
        {"n_jobs": 0, "own_mean": 0.0, "db_mean": fleet_mean}
    )
    weighted_sum = F.expr("n_jobs * own_mean") + prior_weight * F.col("db_mean")
    return with_means.withColumn(
        "mean", weighted_sum / (F.col("n_jobs") + prior_weight)
    )


def _estimate_prior_weight(metrics: dict) -> float:
    """Estimate the ratio of within-target to between-target variance by the method of moments."""
    between_variance = metrics["between"] - metrics["within"] * metrics["noise_share"]
    if between_variance <= 0:
        return _MOST_PRIOR_JOBS
    return min(
        max(metrics["within"] / between_variance, _LEAST_PRIOR_JOBS), _MOST_PRIOR_JOBS
    )
