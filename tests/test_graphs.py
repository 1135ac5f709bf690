"""Test graph operators against reference traversals, in both task-local and join-based modes."""

from __future__ import annotations

import random
from functools import cache

import pytest

from tableferry import workspace
from tableferry.graphs.ancestry import resolve_ancestry
from tableferry.graphs.components import connected_components, simplify_edges
from tableferry.graphs.dependents import find_dependents
from tableferry.graphs.layers import compute_layers
from tableferry.operators.frames import create_literal_df
from tableferry.settings import GRAPH_EDGES
from tests.workbench import keys, collect_sorted_rows

EDGES = [
    # A diamond with a transitive edge, a duplicate edge and a self-loop.
    *((2, 1), (3, 1), (4, 2), (4, 3), (4, 1), (4, 2), (2, 2)),
    # Two cycles connected through a node, with one incoming and one outgoing edge.
    *(
        (11, 12),
        (12, 11),
        (12, 10),
        (10, 13),
        (13, 14),
        (14, 15),
        (15, 13),
        (16, 11),
        (15, 4),
    ),
    # Small components.
    *((20, 21), (21, 20), (-30, -31), (40, 40)),
]


@pytest.fixture(params=["in_tasks", "by_joins"])
def edges(request, spark, configure):
    if request.param == "by_joins":
        configure(GRAPH_EDGES.name, 2)
    return create_literal_df(spark, [*EDGES, (5, None)], "src bigint, dst bigint")


def compute_hop_distances(start: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in (dst for src, dst in edges if src == node and dst not in hops):
            hops[neighbor] = hops[node] + 1
            queue.append(neighbor)
    return hops


def test_computes_layers_and_detects_cycles(edges):
    parents = {
        node: {dst for src, dst in EDGES if src == node != dst} for node, _ in EDGES
    }
    cycle_nodes = {
        n
        for n in parents
        if any(n in compute_hop_distances(parent, EDGES) for parent in parents[n])
    }

    @cache
    def get_layer(node: int) -> int | None:
        if cycle_nodes.intersection(compute_hop_distances(node, EDGES)):
            return None
        return max(
            (get_layer(parent) + 1 for parent in parents.get(node, ())), default=0
        )

    expected = [
        (node, get_layer(node), node in cycle_nodes)
        for node in sorted(parents)
        if parents[node]
    ]
    assert collect_sorted_rows(compute_layers(edges)) == expected


def test_finds_dependents_with_shortest_distance(spark, edges):
    start_nodes = (1, 13, 20, 40, 99)
    reversed_edges = [(dst, src) for src, dst in EDGES]
    expected = [
        (start, node, hops)
        for start in start_nodes
        for node, hops in sorted(compute_hop_distances(start, reversed_edges).items())
        if node != start
    ]
    dependents_df = find_dependents(
        edges, create_literal_df(spark, keys(start_nodes), "start bigint")
    )
    assert collect_sorted_rows(dependents_df) == expected


def test_traverses_long_chain_in_large_component_in_few_iterations(spark, configure):
    configure(GRAPH_EDGES.name, 2)
    chain_df = spark.range(1, 300).selectExpr("id AS src", "id - 1 AS dst")
    dependents_df = find_dependents(
        chain_df, create_literal_df(spark, keys(0, 290), "start bigint")
    )
    expected = [
        (start, node, node - start)
        for start in (0, 290)
        for node in range(start + 1, 300)
    ]
    assert collect_sorted_rows(dependents_df) == expected
    assert len({path.rpartition("/")[0] for path in dependents_df.inputFiles()}) < 20


@pytest.fixture
def saved_sizes(monkeypatch) -> list[int]:
    """Record the row count of every intermediate result."""
    row_counts, saved_cls = [], workspace.Saved

    def record_row_count(*args) -> workspace.Saved:
        row_counts.append(saved_cls(*args).n_rows)
        return saved_cls(*args)

    monkeypatch.setattr(workspace, "Saved", record_row_count)
    return row_counts


def test_hub_node_does_not_cause_join_explosion(spark, configure, saved_sizes):
    configure(GRAPH_EDGES.name, 2)
    hub_edges_df = spark.range(1, 1001).selectExpr(
        "stack(2, id, 0L, 0L, -id) AS (src, dst)"
    )
    dependents_df = find_dependents(
        hub_edges_df, create_literal_df(spark, keys(-1), "start bigint")
    )
    assert collect_sorted_rows(dependents_df) == [
        (-1, 0, 1),
        *((-1, node, 2) for node in range(1, 1001)),
    ]
    assert max(saved_sizes) < 5000


def test_layers_long_chain_upstream_of_cycle_in_few_iterations(
    spark, configure, saved_sizes
):
    configure(GRAPH_EDGES.name, 4)
    cycle_edges = [(2000 + node, 2000 + (node + 1) % 5) for node in range(5)]
    edge_rows = [
        *((node + 1, node) for node in range(1001)),
        (1001, 1002),
        (1002, 1001),
        *cycle_edges,
    ]
    layers_df = compute_layers(
        create_literal_df(spark, edge_rows, "src bigint, dst bigint")
    )
    cycle_rows = [(node, None, True) for node in (1001, 1002, *range(2000, 2005))]
    assert collect_sorted_rows(layers_df) == [
        *((node, node, False) for node in range(1, 1001)),
        *cycle_rows,
    ]
    assert len(saved_sizes) < 60


def test_finds_connected_components_spanning_multiple_tasks(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 300)
    chain_nodes = nodes[:100]
    star_nodes = nodes[100:200]
    sparse_nodes = nodes[200:]
    edge_rows = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((node, star_nodes[0]) for node in star_nodes[1:]),
    ]
    edge_rows += [tuple(rng.sample(sparse_nodes, 2)) for _ in range(50)]

    undirected_edges = edge_rows + [(dst, src) for src, dst in edge_rows]
    expected = sorted(
        {
            (node, min(compute_hop_distances(node, undirected_edges)))
            for node, _ in undirected_edges
        }
    )
    edges_df = simplify_edges(
        create_literal_df(spark, edge_rows, "src bigint, dst bigint")
    )
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_resolves_ancestry_for_long_chains_orphans_and_cycles(spark):
    chain_rows = [(0, None), *((node, node - 1) for node in range(1, 200))]
    special_case_rows = [
        (-1, -1),
        (-2, -1),
        (300, 999),
        (301, 300),
        (400, 401),
        (401, 400),
        (402, 400),
    ]
    hierarchy_df = create_literal_df(
        spark, chain_rows + special_case_rows, "id int, parent int"
    )
    assert collect_sorted_rows(resolve_ancestry(hierarchy_df, "id", "parent")) == [
        (-2, "rooted", -1, 1),
        (-1, "rooted", -1, 0),
        *((node, "rooted", 0, node) for node in range(200)),
        *((node, "orphan", None, None) for node in (300, 301)),
        *((node, "circle", None, None) for node in (400, 401, 402)),
    ]
