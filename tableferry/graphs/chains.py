"""Contract non-branching paths in a graph so that their length does not add iterations."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tableferry.graphs.ancestry import CIRCLE, resolve_ancestry
from tableferry.operators.frames import union_all
from tableferry.operators.skew import skew_join
from tableferry.workspace import Saved, save


class ContractedGraph(NamedTuple):
    """The remaining ``edges`` and the contracted nodes (``skipped``, None if there are none).

    Each contracted ``node`` reaches its ``root`` at distance ``depth``. If it leads into a cycle of
    contracted nodes, both are null and its incoming edges are dropped.
    """

    edges: Saved
    skipped: DataFrame | None


def find_degree_one_nodes(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Return the nodes that appear in ``endpoint_col`` of exactly one edge."""
    return edges.groupBy(endpoint_col).count().filter("count = 1").select(endpoint_col)


def contract_chains(edges: Saved, chain_edges: DataFrame) -> ContractedGraph:
    """Contract the source nodes of ``chain_edges``, each of which must have out-degree 1.

    An edge into a contracted node is redirected to the end of its chain, and the distance skipped
    is added to its ``length``.
    """
    saved_chains = save(chain_edges)
    if saved_chains.n_rows == 0:
        return ContractedGraph(edges, None)
    chain_ends = saved_chains.rows.selectExpr("dst AS src").subtract(
        saved_chains.rows.select("src")
    )
    ancestry_df = resolve_ancestry(
        union_all([saved_chains.rows, chain_ends]), "src", "dst", "length"
    )
    contracted_nodes = save(ancestry_df.filter("root IS DISTINCT FROM node")).rows
    remaining_edges = skew_join(
        edges.rows, saved_chains.rows.select("src"), ["src"], "left_anti"
    )
    redirected_edges = (
        skew_join(
            remaining_edges, contracted_nodes.withColumnRenamed("node", "dst"), ["dst"]
        )
        .filter(f"fate IS DISTINCT FROM '{CIRCLE}'")
        .selectExpr("src", "nvl(root, dst) AS dst", "length + nvl(depth, 0) AS length")
    )
    return ContractedGraph(save(redirected_edges), contracted_nodes)
