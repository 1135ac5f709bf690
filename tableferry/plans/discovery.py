"""Derive rules and conversion templates from the catalog instead of writing them by hand.

A relation's kind is ``r`` for an ordinary table, ``f`` for a foreign table and ``v`` for a view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.conversions import BOOLEAN_TEMPLATE
from tableferry.operators.skew import lookup_join
from tableferry.plans.validation import RULE, filter_active_columns

TARGET_SCHEMA = "public"

_TABLE_JOIN_KEY = ["db_id", "table_name"]
_KEY_OPTION = "key=true"
_DEFAULT_SETTINGS = (
    "CAST(1 AS decimal(8,2)) AS priority",
    "1 AS shards",
    "true AS truncate_first",
)


def match_table_pairs(
    tables_df: DataFrame, target_schema: str = TARGET_SCHEMA
) -> DataFrame:
    """Match each foreign table to the same-named ordinary table in its database's target schema.

    Names are unique within a schema, so a foreign table has at most one such target.
    """
    sources_df = tables_df.filter("rel_kind = 'f'").selectExpr(
        *_TABLE_JOIN_KEY, "rel_id AS source_id"
    )
    return sources_df.join(
        _select_target_tables(tables_df.filter("rel_kind = 'r'"), target_schema),
        _TABLE_JOIN_KEY,
    ).select(RULE)


def rules_from_table_names(tables_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Derive a keyless rule per table pair; ``is_new`` flags pairs missing from ``rules_df``."""
    return _with_is_new_flag(
        match_table_pairs(tables_df).selectExpr(*RULE, *_DEFAULT_SETTINGS), rules_df
    )


def rules_from_primary_keys(
    tables_df: DataFrame, columns_df: DataFrame, keys_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Derive a keyed rule for each table pair whose target has a single-column primary key."""
    single_column_keys_df = (
        get_primary_key_columns(columns_df, keys_df)
        .groupBy(F.col("rel_id").alias("target_id"))
        .agg(F.count("*").alias("n_columns"), F.min("column_name").alias("key_column"))
        .filter("n_columns = 1")
    )
    keyed_rules_df = (
        match_table_pairs(tables_df)
        .join(single_column_keys_df, "target_id")
        .select(*RULE, "key_column")
    )
    return _with_is_new_flag(keyed_rules_df, rules_df)


def rules_from_key_options(
    tables_df: DataFrame, columns_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Return each foreign table column marked as a key, and whether it yields a rule.

    ``verdict`` is ``no_target``, ``composite``, ``configured`` or ``new``.
    """
    key_columns_df = (
        filter_active_columns(columns_df)
        .filter(F.array_contains("wrapper_options", _KEY_OPTION))
        .selectExpr("rel_id AS source_id", "column_name AS key_column")
    )
    sources_df = (
        key_columns_df.groupBy("source_id")
        .agg(F.expr("count(*) > 1 AS is_composite"))
        .join(
            tables_df.filter("rel_kind = 'f'").selectExpr(
                *_TABLE_JOIN_KEY, "rel_id AS source_id"
            ),
            "source_id",
        )
        .join(_select_target_tables(tables_df, TARGET_SCHEMA), _TABLE_JOIN_KEY, "left")
    )
    return lookup_join(
        key_columns_df, _with_is_new_flag(sources_df, rules_df), ["source_id"], "inner"
    ).selectExpr(
        "source_id",
        "key_column",
        "target_id",
        """CASE WHEN target_id IS NULL THEN 'no_target'
                WHEN is_composite THEN 'composite'
                WHEN is_new THEN 'new'
                ELSE 'configured' END AS verdict""",
    )


def add_rules(rules_df: DataFrame, new_rules_df: DataFrame) -> DataFrame:
    """Append new rules with default settings, keeping their key column if they have one."""
    provided_cols = [
        name for name in (*RULE, "key_column") if name in new_rules_df.columns
    ]
    return rules_df.unionByName(
        new_rules_df.selectExpr(*provided_cols, *_DEFAULT_SETTINGS),
        allowMissingColumns=True,
    )


def get_primary_key_columns(columns_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the catalog columns that are part of their table's primary key."""
    pk_columns_df = keys_df.filter("key_kind = 'p'").selectExpr(
        "rel_id", "explode(column_nos) AS column_no"
    )
    return columns_df.join(pk_columns_df, ["rel_id", "column_no"], "left_semi")


def propose_boolean_templates(tables_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Propose a conversion template for each source column that maps to a boolean target column."""
    active_columns_df = filter_active_columns(columns_df)
    boolean_columns_df = active_columns_df.filter("data_type = 'boolean'").selectExpr(
        "rel_id AS target_id", "column_name"
    )
    source_columns_df = active_columns_df.selectExpr(
        "rel_id AS source_id",
        "column_name",
        "data_type AS source_type",
        "column_comment AS old_comment",
    )
    return (
        lookup_join(
            source_columns_df, match_table_pairs(tables_df), ["source_id"], "inner"
        )
        .join(boolean_columns_df, ["target_id", "column_name"], "left_semi")
        .select("source_id", "column_name", "target_id", "source_type", "old_comment")
        .withColumn("new_comment", F.lit(BOOLEAN_TEMPLATE))
    )


def propose_key_options(
    tables_df: DataFrame, columns_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Propose ``wrapper_options`` with the key option for source columns that map to a primary key.

    The option lets a connector fetch a batch through the remote index. Any existing value of the
    option is replaced, and ``is_new`` flags columns that were not already marked as a key.
    """
    pk_columns_df = get_primary_key_columns(columns_df, keys_df).selectExpr(
        "rel_id AS target_id", "column_name"
    )
    other_options = "filter(nvl(wrapper_options, array()), option -> NOT startswith(option, 'key='))"
    source_columns_df = filter_active_columns(columns_df).withColumnRenamed(
        "rel_id", "source_id"
    )
    return (
        lookup_join(
            source_columns_df, match_table_pairs(tables_df), ["source_id"], "inner"
        )
        .join(pk_columns_df, ["target_id", "column_name"], "left_semi")
        .selectExpr(
            "source_id",
            "column_name",
            "target_id",
            f"array_contains(wrapper_options, '{_KEY_OPTION}') IS NOT TRUE AS is_new",
            f"array_append({other_options}, '{_KEY_OPTION}') AS wrapper_options",
        )
    )


def update_columns(
    columns_df: DataFrame, changes_df: DataFrame, **assignments: str
) -> DataFrame:
    """Return the column catalog with ``changes_df`` applied to the source columns.

    ``assignments`` maps each attribute to the column of ``changes_df`` that holds its new value.
    """
    new_values = F.struct(
        *(F.col(value_col).alias(name) for name, value_col in assignments.items())
    ).alias("new")
    updates_df = changes_df.select(
        F.col("source_id").alias("rel_id"), "column_name", new_values
    )
    return (
        columns_df.join(updates_df, ["rel_id", "column_name"], "left")
        .withColumns({name: F.coalesce(f"new.{name}", name) for name in assignments})
        .select(columns_df.columns)
    )


def _select_target_tables(tables_df: DataFrame, target_schema: str) -> DataFrame:
    targets_df = tables_df.filter(F.col("schema_name") == target_schema)
    return targets_df.selectExpr(*_TABLE_JOIN_KEY, "rel_id AS target_id")


def _with_is_new_flag(pairs_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    existing_df = rules_df.selectExpr(*RULE, "false AS is_new")
    return pairs_df.join(existing_df, RULE, "left").fillna({"is_new": True})
