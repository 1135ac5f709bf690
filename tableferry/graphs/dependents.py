"""Find everything that refers to given nodes, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.graphs import walks
from tableferry.graphs.chains import find_degree_one_nodes, contract_chains
from tableferry.graphs.components import split_components_by_size, simplify_edges
from tableferry.operators.skew import lookup_join, skew_join
from tableferry.settings import SHUFFLE_PARTITIONS
from tableferry.workspace import read_saved_results, save

# The starts within a component are shared among one more task for each so many of its edges.
_EDGES_PER_SLICE = 2_000


def find_dependents(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Per distinct ``start``, each other ``node`` that leads to it, in the fewest ``hops``.

    Small components are searched inside tasks and large ones by joins.
    """
    small, large = split_components_by_size(simplify_edges(edges))
    most_shares = SHUFFLE_PARTITIONS.of(edges.sparkSession)
    shares = f"least(n_edges div {_EDGES_PER_SLICE} + 1, {most_shares})"
    searched = (
        skew_join(small, starts.selectExpr("start AS dst", "true AS is_start"), ["dst"])
        .selectExpr("*", f"explode(sequence(0L, {shares} - 1)) AS share")
        .withColumn(
            "is_start",
            F.expr(f"(is_start AND pmod(hash(dst), {shares}) = share) IS TRUE"),
        )
        .groupBy("bundle", "share")
        .applyInArrow(walks.spread_backwards, "start bigint, node bigint, hops int")
    )
    return (
        searched
        if large is None
        else searched.unionByName(_search_by_joins(large, starts))
    )


def _search_by_joins(large: DataFrame, starts: DataFrame) -> DataFrame:
    """Each pass follows only the edges to nodes that the last has reached or brought nearer.

    A node with a single way on reaches a start only by that way, so such nodes take no pass at all.
    """
    edges = save(large)
    passing = find_degree_one_nodes(edges.rows, "src").subtract(starts.select("start"))
    shortened, skipped = contract_chains(
        edges, lookup_join(edges.rows, passing, ["src"], "left_semi")
    )
    incoming = shortened.rows.withColumnRenamed("dst", "node")
    steps = [save(starts.selectExpr("start", "start AS node", "0 AS hops"))]
    while steps[-1].n_rows:
        further = skew_join(incoming, steps[-1].rows, ["node"], "inner")
        offers = _min_hops(
            further.selectExpr("start", "src AS node", "int(hops + length) AS hops")
        )
        known = _min_hops(read_saved_results(steps)).withColumnRenamed("hops", "known")
        compared = offers.join(known, ["start", "node"], "left")
        steps.append(
            save(compared.filter("known IS NULL OR hops < known").drop("known"))
        )
    found = _min_hops(read_saved_results(steps))
    if skipped is not None:
        behind = lookup_join(
            skipped, found.withColumnRenamed("node", "root"), ["root"], "inner"
        )
        found = found.union(behind.selectExpr("start", "node", "int(hops + depth)"))
    return found.filter("hops > 0")


def _min_hops(ways: DataFrame) -> DataFrame:
    return ways.groupBy("start", "node").agg(F.min("hops").alias("hops"))
