"""Plan one stage from a fleet-wide rules table, as a Spark job."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.progress import PENDING
from tableferry.history.cursors import get_max_cursors
from tableferry.operators.ordering import with_row_number
from tableferry.operators.skew import skew_join
from tableferry.paths import SharedPath
from tableferry.plans.validation import RULE, with_rule_problems
from tableferry.workspace import save, run_concurrently, write_tables

_JOB_COLUMNS = (
    "job_id",
    "stage_id",
    "target_id",
    "shard",
    "start_cursor AS lastseq",
    "0L AS rows_done",
    "CAST(NULL AS bigint) AS rows_total",
    "CAST(NULL AS decimal(18,6)) AS elapsed_s",
    "CAST(NULL AS timestamp_ntz) AS started_at",
    "job_state",
)
_TASK_COLUMNS = (
    "job_id",
    "source_id",
    "target_id",
    "key_column",
    "truncate_first",
    "row_filter",
    "batch_size",
    "shards",
    "shard",
)


class StagePlan(NamedTuple):
    """The planned jobs with their rules, and the ``rejected`` rules with their ``problems``."""

    stage_id: int
    jobs: DataFrame
    rejected: DataFrame


def plan_stage(
    rules_df: DataFrame,
    jobs_df: DataFrame,
    output_path: object,
    stages_df: DataFrame | None = None,
) -> StagePlan:
    """Plan a pending job per valid rule and shard, continuing from ``jobs_df`` and ``stages_df``.

    The directory ``output_path`` is created atomically, with the tables ``stages``, ``jobs``,
    ``tasks`` and ``rejected``. ``run_rank`` orders the jobs by priority and filter, and job IDs are
    assigned in that order.
    """
    spark = rules_df.sparkSession
    (stage_id, last_job_id), validated_df = run_concurrently(
        spark,
        lambda: _get_next_ids(jobs_df, stages_df),
        lambda: with_rule_problems(rules_df),
    )
    rejected_df = validated_df.filter("size(problems) > 0").select(*RULE, "problems")
    valid_rules_df = validated_df.filter("size(problems) = 0").drop("problems")
    planned_df = save(
        _with_run_order(_expand_rules_to_jobs(valid_rules_df, jobs_df), valid_rules_df)
        .withColumn("job_id", F.col("position") + last_job_id)
        .selectExpr(
            "* EXCEPT (position)",
            f"{stage_id}L AS stage_id",
            f"'{PENDING}' AS job_state",
        )
    ).rows

    utc_now_expr = "convert_timezone('UTC', localtimestamp())"
    stage_query = f"SELECT {stage_id}L AS stage_id, {utc_now_expr} AS created_at"
    tables = {
        "stages": spark.sql(stage_query),
        "jobs": planned_df.selectExpr(*_JOB_COLUMNS),
        "tasks": planned_df.select(*_TASK_COLUMNS),
        "rejected": rejected_df,
    }
    write_tables(tables, SharedPath(spark, output_path))
    return StagePlan(stage_id, planned_df, rejected_df)


def _get_next_ids(jobs_df: DataFrame, stages_df: DataFrame | None) -> tuple[int, int]:
    used_ids_df = jobs_df.select("stage_id", "job_id")
    if stages_df is not None:
        used_ids_df = used_ids_df.unionByName(
            stages_df.select("stage_id"), allowMissingColumns=True
        )
    return used_ids_df.selectExpr(
        "nvl(max(stage_id), 0) + 1", "nvl(max(job_id), 0)"
    ).first()


def _expand_rules_to_jobs(
    rules_df: DataFrame, previous_jobs_df: DataFrame
) -> DataFrame:
    return (
        rules_df.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
        .join(get_max_cursors(previous_jobs_df), ["target_id", "shard"], "left")
        .withColumn("start_cursor", F.expr("IF(truncate_first, 0, nvl(lastseq, 0))"))
        .drop("lastseq")
    )


def _with_run_order(jobs_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add a unique 1-based ``position`` and a dense ``run_rank`` by priority and filter."""
    sort_key = F.expr(
        "struct(priority, row_filter IS NULL AS is_unfiltered, row_filter) AS turn"
    )
    ranks_df, numbered_jobs_df = run_concurrently(
        rules_df.sparkSession,
        lambda: save(
            with_row_number(rules_df.select(sort_key).distinct(), ["turn"], "run_rank")
        ).rows,
        lambda: with_row_number(
            jobs_df.select("*", sort_key), ["turn", "target_id", "shard"], "position"
        ),
    )
    return skew_join(numbered_jobs_df, ranks_df, ["turn"]).drop("turn")
