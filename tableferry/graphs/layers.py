"""Arrange a graph in waves, so that every node comes after all the nodes it refers to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.graphs import walks
from tableferry.graphs.chains import find_degree_one_nodes, contract_chains
from tableferry.graphs.components import split_components_by_size, simplify_edges
from tableferry.operators.frames import union_all
from tableferry.operators.skew import lookup_join, skew_join
from tableferry.workspace import Saved, read_saved_results, save


def compute_layers(edges: DataFrame) -> DataFrame:
    """``wave`` and ``on_circle`` for every ``node`` that refers to another; the rest are in wave 0.

    A node's wave is one more than the highest among those it refers to. It has none if it lies on a
    circle or leads to one. Small components are walked inside tasks. In large ones, chains are
    shortened and the rest is trimmed by joins, until they fall apart into small ones or until only
    circles hold them together.
    """
    return _assign_layers(simplify_edges(edges))


def _assign_layers(edges: Saved) -> DataFrame:
    small, large = split_components_by_size(edges)
    walked = (
        small.groupBy("bundle")
        .applyInArrow(walks.layer, "node bigint, wave int, on_circle boolean")
        .filter("wave IS NULL OR wave > 0")
    )
    return (
        walked
        if large is None
        else walked.unionByName(_layers_by_chain_contraction(save(large)))
    )


def _layers_by_chain_contraction(edges: Saved) -> DataFrame:
    """Of nodes in a row with one edge in and one out, the last stands for all of them."""
    inner = save(
        find_degree_one_nodes(edges.rows, "src").intersect(
            find_degree_one_nodes(edges.rows, "dst")
        )
    ).rows
    leaving = skew_join(edges.rows, inner, ["src"], "left_semi")
    shortened, skipped = contract_chains(
        edges, skew_join(leaving, inner.toDF("dst"), ["dst"], "left_semi")
    )
    known = _layers_by_trimming(shortened)
    if skipped is None:
        return known
    roots = known.withColumnRenamed("node", "root")
    return known.unionByName(
        lookup_join(skipped, roots, ["root"]).selectExpr(
            "node",
            "int(wave + depth) AS wave",
            "root IS NULL OR on_circle AS on_circle",
        )
    )


def _layers_by_trimming(edges: Saved) -> DataFrame:
    """No wave depends on that of an unreferred node, so those nodes are set aside until last."""
    steps = _trim_dead_ends(edges, ["src"], down_to=edges.n_rows * 3 // 4)
    if steps[-1].n_rows == edges.n_rows:
        return _layers_with_cycles(edges)
    known = [save(_assign_layers(steps[-1]))]
    wave = F.expr(
        "IF(bool_or(is_stuck), NULL, int(max(nvl(wave, 0) + length))) AS wave"
    )
    for step in reversed(steps[:-1]):
        set_aside = lookup_join(
            step.rows, _find_continuation_nodes(step.rows, "src"), ["src"], "left_anti"
        )
        parents = read_saved_results(known).selectExpr(
            "node AS dst", "wave", "wave IS NULL AS is_stuck"
        )
        by_node = skew_join(set_aside, parents, ["dst"]).groupBy(
            F.col("src").alias("node")
        )
        known.append(save(by_node.agg(wave, F.lit(False).alias("on_circle"))))
    return read_saved_results(known)


def _layers_with_cycles(edges: Saved) -> DataFrame:
    """Trimming dead ends leaves the circles and all that leads to them. The rest has no circle."""
    stuck = _trim_dead_ends(edges, ["dst"])[-1]
    facts = [
        stuck.rows.selectExpr("src AS node", "false AS on_circle"),
        _find_cycle_nodes(stuck).selectExpr("node", "true AS on_circle"),
    ]
    no_wave = F.expr("int(NULL) AS wave"), F.expr("bool_or(on_circle) AS on_circle")
    waveless = union_all(facts).groupBy("node").agg(*no_wave)
    if stuck.n_rows == edges.n_rows:
        return waveless
    below = lookup_join(
        edges.rows, stuck.rows.select("src").distinct(), ["src"], "left_anti"
    )
    return waveless.unionByName(_assign_layers(save(below)))


def _trim_dead_ends(edges: Saved, ends: Sequence[str], down_to: int = 0) -> list[Saved]:
    """Turn by turn, drop the edges that no other continues at these ends, until none goes."""
    steps = [edges]
    while steps[-1].n_rows > down_to and (
        len(steps) == 1 or steps[-1].n_rows < steps[-2].n_rows
    ):
        kept = steps[-1].rows
        for end in ends:
            kept = lookup_join(
                kept, _find_continuation_nodes(steps[-1].rows, end), [end], "left_semi"
            )
        steps.append(save(kept.select("src", "dst", "length")))
    return steps


def _find_continuation_nodes(edges: DataFrame, end: str) -> DataFrame:
    """The nodes at which an edge's ``end`` meets the opposite end of another."""
    return edges.select(F.col("dst" if end == "src" else "src").alias(end)).distinct()


def _find_cycle_nodes(edges: Saved) -> DataFrame:
    """Colour each node by the lowest node it reaches and the lowest that reaches it.

    An edge between different colours is on no circle. An edge whose colour is one node twice is on
    a circle through that node. The other edges are trimmed and coloured again.
    """
    found = [edges.rows.selectExpr("src AS node").limit(0)]
    while (core := _trim_dead_ends(edges, ["src", "dst"])[-1]).n_rows:
        ahead = _find_min_reachable(core.rows).withColumnRenamed("lowest", "ahead")
        behind = _find_min_reachable(core.rows.selectExpr("dst AS src", "src AS dst"))
        colours = ahead.join(behind, "node").selectExpr(
            "node", "struct(ahead, lowest) AS colour"
        )
        coloured = core.rows
        for end in ("src", "dst"):
            coloured = lookup_join(coloured, colours.toDF(end, f"{end}_colour"), [end])
        alike = coloured.filter("src_colour = dst_colour")
        is_settled = F.expr("src_colour.ahead = src_colour.lowest")
        found.append(save(alike.filter(is_settled).selectExpr("src AS node")).rows)
        edges = save(alike.filter(~is_settled).select("src", "dst", "length"))
    return union_all(found)


def _find_min_reachable(edges: DataFrame) -> DataFrame:
    """The lowest node within reach of each node. Also asking that node shortens long ways."""
    labels = save(edges.selectExpr("src AS node", "src AS lowest").distinct())
    while labels.metrics.get("n_changed", 1):
        shortcuts = labels.rows.selectExpr(
            "node AS src", "lowest AS node", "lowest AS previous"
        )
        asking = union_all([edges.selectExpr("src", "dst AS node"), shortcuts])
        answers = skew_join(asking, labels.rows, ["node"], "inner")
        labels = save(
            answers.groupBy(F.col("src").alias("node")).agg(
                F.min("lowest").alias("lowest"),
                F.expr("min(lowest) < min(previous) AS changed"),
            ),
            n_changed=F.count_if("changed"),
        )
    return labels.rows.select("node", "lowest")
