"""Compute connected components and partition a graph by component."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.graphs import walks
from tableferry.operators.skew import lookup_join, skew_join
from tableferry.settings import GRAPH_EDGES, SHUFFLE_PARTITIONS
from tableferry.workspace import Saved, save


class ComponentSplit(NamedTuple):
    """A graph's edges, split by component size with each component kept intact.

    ``small`` holds the components that a single task can traverse, with ``n_edges`` and a ``bundle``
    ID that groups them into task-sized buckets. ``large`` holds the rest, or None if there are none.
    """

    small: DataFrame
    large: DataFrame | None


def simplify_edges(edges: DataFrame) -> Saved:
    """Drop self-loops, duplicate edges and edges with a null endpoint, and set ``length`` to 1."""
    distinct_edges = edges.select("src", "dst").filter("src <> dst").distinct()
    return save(distinct_edges.withColumn("length", F.expr("1L")))


def connected_components(edges: Saved) -> DataFrame:
    """Label each ``node`` that has an edge with the minimum node ID in its ``component``.

    In each iteration, tasks contract their batches of edges into stars. Only the roots of stars that
    share a node carry over, so even long chains converge in a few iterations. Range partitioning on
    both endpoints co-locates nearby IDs while still splitting the edges of high-degree nodes.
    """
    levels, remaining_edges = [], edges.rows
    while not levels or levels[-1].metrics["n_shared"]:
        symmetric_edges = remaining_edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        )
        sorted_edges = symmetric_edges.orderBy("src", "dst")
        stars = save(
            sorted_edges.mapInArrow(walks.shrink_to_stars, "node bigint, root bigint")
        ).rows
        min_roots = stars.groupBy("node").agg(
            F.min("root").alias("component"),
            F.expr("min(root) < max(root) AS is_shared"),
        )
        levels.append(save(min_roots, n_shared=F.count_if("is_shared")))
        if levels[-1].metrics["n_shared"]:
            root_edges = skew_join(stars, levels[-1].rows, ["node"]).selectExpr(
                "root AS src", "component AS dst"
            )
            remaining_edges = simplify_edges(root_edges).rows

    labels = levels.pop().rows.select("node", "component")
    for level in reversed(levels):
        label_mapping = labels.selectExpr("node AS component", "component AS merged")
        labels = lookup_join(level.rows, label_mapping, ["component"]).selectExpr(
            "node", "nvl(merged, component) AS component"
        )
    return labels


def split_components_by_size(edges: Saved) -> ComponentSplit:
    """Count the edges in each component and separate the components too large for a single task."""
    spark = edges.rows.sparkSession
    max_edges = GRAPH_EDGES.of(spark)
    components = connected_components(edges).withColumnRenamed("node", "src")
    labelled_edges = lookup_join(edges.rows, components, ["src"], "inner")
    component_sizes = save(
        labelled_edges.groupBy("component").agg(F.count("*").alias("n_edges")),
        n_large=F.count_if(F.col("n_edges") > max_edges),
    )
    edges_with_size = skew_join(
        labelled_edges, component_sizes.rows, ["component"], "inner"
    )
    num_buckets = max(SHUFFLE_PARTITIONS.of(spark), edges.n_rows // max_edges)
    small_df = edges_with_size.filter(F.col("n_edges") <= max_edges).selectExpr(
        *edges.rows.columns,
        "n_edges",
        f"pmod(xxhash64(component), {num_buckets}) AS bundle",
    )
    large_df = edges_with_size.filter(F.col("n_edges") > max_edges).select(
        edges.rows.columns
    )
    return ComponentSplit(
        small_df, large_df if component_sizes.metrics["n_large"] else None
    )
