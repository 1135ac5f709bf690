"""Reconstruct the configuration change history from rule snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.operators.running import before, compute_running_totals

_TRACKED_SETTINGS = ("shards", "truncate_first", "batch_size", "row_filter")

# Separates a job's shard predicate from its rule's row filter.
_FILTER_SEPARATOR = " AND "


def find_rule_changes(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the old and new value of each setting that changed since the target's previous stage.

    If ``tasks`` has no ``shard`` column, a sharded job's filter starts with its shard predicate,
    which is stripped before comparing.
    """
    setting_exprs = {name: f"min_by({name}, job_id)" for name in _TRACKED_SETTINGS} | {
        "shards": "count(*)"
    }
    if "shard" not in tasks.columns:
        full_filter = setting_exprs["row_filter"]
        rule_filter = f"substring({full_filter}, nullif(instr({full_filter}, '{_FILTER_SEPARATOR}'), 0) + {len(_FILTER_SEPARATOR)})"
        setting_exprs["row_filter"] = f"IF(count(*) > 1, {rule_filter}, {full_filter})"
    with_previous = compute_running_totals(
        jobs.select("job_id", "target_id", "stage_id").join(
            tasks.drop("target_id"), "job_id"
        ),
        by=["target_id"],
        order="stage_id",
        measures=[
            F.expr(f"CAST({sql} AS string) AS {name}")
            for name, sql in setting_exprs.items()
        ],
        spread_like=jobs,
        previous=before("max", f"struct(stage_id, {', '.join(_TRACKED_SETTINGS)})"),
    )
    stack_args = ", ".join(
        f"'{name}', previous.{name}, {name}" for name in _TRACKED_SETTINGS
    )
    return (
        with_previous.filter("previous IS NOT NULL")
        .selectExpr(
            "target_id",
            "stage_id",
            "previous.stage_id AS previous_stage_id",
            f"stack({len(_TRACKED_SETTINGS)}, {stack_args}) AS (setting, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
