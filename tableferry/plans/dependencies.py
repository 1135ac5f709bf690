"""Derive load order and table groups from the catalog's foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.graphs.components import connected_components, simplify_edges
from tableferry.graphs.dependents import find_dependents
from tableferry.graphs.layers import compute_layers
from tableferry.operators.skew import lookup_join, skew_join


def load_waves(tables_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Assign each ordinary table a ``wave`` so that it loads after all the tables it references.

    A table that is part of a dependency cycle (``on_circle``), or depends on such a table, has no
    wave until a foreign key is dropped.
    """
    ordinary_df = _select_ordinary_tables(tables_df)
    layers_df = compute_layers(
        _get_edges_between_tables(ordinary_df, keys_df)
    ).withColumnRenamed("node", "rel_id")
    return ordinary_df.join(layers_df, "rel_id", "left").selectExpr(
        "rel_id",
        "IF(on_circle IS NULL, 0, wave) AS wave",
        "on_circle IS TRUE AS on_circle",
    )


def migration_groups(tables_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Group ordinary tables connected by foreign keys, using the lowest table ID as group ID."""
    ordinary_df = _select_ordinary_tables(tables_df)
    components_df = connected_components(
        simplify_edges(_get_edges_between_tables(ordinary_df, keys_df))
    )
    sizes_df = components_df.groupBy("component").agg(F.count("*").alias("n_tables"))
    groups_df = lookup_join(components_df, sizes_df, ["component"]).withColumnRenamed(
        "node", "rel_id"
    )
    return ordinary_df.join(groups_df, "rel_id", "left").selectExpr(
        "rel_id", "nvl(component, rel_id) AS group_id", "nvl(n_tables, 1) AS group_size"
    )


def refresh_closure(rules_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """For each target that a rule truncates, find the dependent tables that block truncation."""
    truncated_df = (
        rules_df.filter("truncate_first").selectExpr("target_id AS start").distinct()
    )
    refreshed_df = truncated_df.selectExpr("start AS node", "true AS is_refreshed")
    return skew_join(
        find_dependents(_get_foreign_key_edges(keys_df), truncated_df),
        refreshed_df,
        ["node"],
    ).selectExpr(
        "start AS target_id",
        "node AS dependent_id",
        "hops",
        "is_refreshed IS TRUE AS is_refreshed",
    )


def _select_ordinary_tables(tables_df: DataFrame) -> DataFrame:
    return tables_df.filter("rel_kind = 'r'").select("rel_id")


def _get_foreign_key_edges(keys_df: DataFrame) -> DataFrame:
    return keys_df.filter("key_kind = 'f'").selectExpr(
        "rel_id AS src", "ref_rel_id AS dst"
    )


def _get_edges_between_tables(tables_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    edges_df = skew_join(
        _get_foreign_key_edges(keys_df), tables_df.toDF("src"), ["src"], "left_semi"
    )
    return skew_join(edges_df, tables_df.toDF("dst"), ["dst"], "left_semi")
