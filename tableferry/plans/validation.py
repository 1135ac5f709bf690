"""Validate a table of copy rules against the catalog before any job runs.

The catalog consists of ``tables`` (one row per relation) and ``columns``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.skew import lookup_join, skew_join

RULE = ["source_id", "target_id"]
_SOURCE_KEY_COLUMNS = ["source_id", "key_column"]

# Rule checks need only the rules table; catalog checks also need table and column metadata.
_RULE_CHECKS = {
    "shared_target": "is_shared",
    "bad_shards": "shards < 1",
    "bad_batch_size": "batch_size < 1",
    "needs_key": "key_column IS NULL AND (shards > 1 OR batch_size IS NOT NULL)",
}
_CATALOG_CHECKS = {
    "unknown_source": "has_source IS NULL",
    "unknown_target": "has_target IS NULL",
    "unknown_key": "has_source AND key_column IS NOT NULL AND key_is_integer IS NULL",
    "key_not_integer": "has_source AND NOT key_is_integer",
}


def filter_active_columns(columns_df: DataFrame) -> DataFrame:
    """Return the catalog columns, excluding system and dropped columns."""
    return columns_df.filter("column_no > 0 AND NOT is_dropped")


def with_rule_problems(rules_df: DataFrame) -> DataFrame:
    """Add a ``problems`` array of the validation errors detectable without the catalog."""
    return (
        _with_shared_target_flag(rules_df)
        .withColumn("problems", _build_problems_array(_RULE_CHECKS))
        .drop("is_shared")
    )


def validate_rules(
    rules_df: DataFrame, tables_df: DataFrame, columns_df: DataFrame
) -> DataFrame:
    """Return one row per rule and failed check, with the check name in ``problem``."""
    keys_df = filter_active_columns(columns_df).selectExpr(
        "rel_id AS source_id",
        "column_name AS key_column",
        "(data_type IN ('smallint', 'integer', 'bigint')) IS TRUE AS key_is_integer",
    )
    sources_df = tables_df.selectExpr("rel_id AS source_id", "true AS has_source")
    targets_df = tables_df.selectExpr("rel_id AS target_id", "true AS has_target")
    joined_df = skew_join(_with_shared_target_flag(rules_df), sources_df, ["source_id"])
    joined_df = skew_join(joined_df, targets_df, ["target_id"])
    rule_keys_df = keys_df.join(
        rules_df.select(_SOURCE_KEY_COLUMNS).distinct(),
        _SOURCE_KEY_COLUMNS,
        "left_semi",
    )
    joined_df = lookup_join(joined_df, rule_keys_df, _SOURCE_KEY_COLUMNS)
    problems = _build_problems_array(_RULE_CHECKS | _CATALOG_CHECKS)
    return joined_df.select(*RULE, F.explode(problems).alias("problem"))


def column_mapping(rules_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return the source-to-target ``mapping`` type for each rule and column name in either table.

    Source and target metadata are combined with a single catalog join and a single aggregation.
    """
    unpivot_expr = "stack(2, source_id, true, target_id, false) AS (rel_id, gives)"
    rule_tables_df = rules_df.selectExpr(*RULE, unpivot_expr)
    column_metadata = F.struct(
        "column_no", "data_type", "is_required", "column_comment"
    )
    return (
        skew_join(
            rule_tables_df, filter_active_columns(columns_df), ["rel_id"], "inner"
        )
        .groupBy(*RULE, "column_name")
        .agg(
            F.max(F.when(F.col("gives"), column_metadata)).alias("source"),
            F.max(F.when(~F.col("gives"), column_metadata)).alias("target"),
        )
        .selectExpr(
            *RULE,
            "column_name",
            "target.column_no AS target_no",
            "source.data_type AS source_type",
            "target.data_type AS target_type",
            """CASE WHEN target IS NULL THEN 'source_only'
                    WHEN source IS NULL AND target.is_required THEN 'missing_required'
                    WHEN source IS NULL THEN 'missing_optional'
                    WHEN source.column_comment IS NOT NULL THEN 'template'
                    WHEN source.data_type IS DISTINCT FROM target.data_type THEN 'coerced'
                    ELSE 'direct' END AS mapping""",
        )
    )


def _with_shared_target_flag(rules_df: DataFrame) -> DataFrame:
    shared_targets_df = rules_df.groupBy("target_id").count().filter("count > 1")
    return lookup_join(
        rules_df,
        shared_targets_df.selectExpr("target_id", "true AS is_shared"),
        ["target_id"],
    )


def _build_problems_array(checks: dict[str, str]) -> Column:
    elements_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return F.expr(f"array_compact(array({elements_sql}))")
