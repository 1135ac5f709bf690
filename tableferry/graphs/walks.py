"""In-memory graph algorithms that run within a single Spark task on a bounded subgraph."""

import sys
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shrink_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum node of its connected component within each batch of edges."""
    for batch in batches:
        endpoints = np.concatenate([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        nodes, indexes = np.unique(endpoints, return_inverse=True)
        edges = indexes.reshape(2, -1)
        root = np.arange(len(nodes))
        while np.any(root[edges[0]] != root[edges[1]]):
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while np.any(root != root[root]):
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})


def layer(edges: pa.Table) -> pa.Table:
    """Return each node's topological layer (null if it has none) and whether it is on a cycle."""
    parents = _build_adjacency_list(edges, "src", "dst")
    sorter = TopologicalSorter(parents)
    with suppress(CycleError):
        sorter.prepare()
    layers = {}
    lengths = _build_adjacency_list(edges, "src", "length")
    while ready := sorter.get_ready():
        for node in ready:
            parent_edges = zip(parents.get(node, ()), lengths.get(node, ()))
            layers[node] = max(
                (layers[parent] + length for parent, length in parent_edges), default=0
            )
        sorter.done(*ready)
    children = _build_adjacency_list(edges, "dst", "src")
    cycle_nodes = _find_cycle_nodes(parents, children, parents.keys() - layers.keys())
    nodes = list(parents.keys() | layers.keys())
    return pa.table(
        {
            "node": pa.array(nodes, pa.int64()),
            "wave": pa.array([layers.get(node) for node in nodes], pa.int32()),
            "on_circle": [node in cycle_nodes for node in nodes],
        }
    )


def spread_backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a reverse BFS from each ``dst`` flagged ``is_start``, yielding nodes and distances."""
    edges = pa.Table.from_batches(list(batches))
    children = _build_adjacency_list(edges, "dst", "src")
    distances = []
    for start in set(edges["dst"].filter(edges["is_start"]).to_pylist()):
        hops, queue = {start: 0}, [start]
        for node in queue:
            for child in children.get(node, ()):
                if child not in hops:
                    hops[child] = hops[node] + 1
                    queue.append(child)
        distances += [(start, node, hops[node]) for node in queue[1:]]
        if len(distances) >= edges.num_rows:
            yield _build_distance_batch(distances)
            distances = []
    if distances:
        yield _build_distance_batch(distances)


def _build_distance_batch(distances: list[tuple[int, int, int]]) -> pa.RecordBatch:
    starts, nodes, hops = np.array(distances, dtype=np.int64).T
    return pa.record_batch(
        {"start": starts, "node": nodes, "hops": hops.astype(np.int32)}
    )


def _build_adjacency_list(
    edges: pa.Table, key_col: str, value_col: str
) -> dict[int, list[int]]:
    adjacency = defaultdict(list)
    for node, value in zip(edges[key_col].to_pylist(), edges[value_col].to_pylist()):
        adjacency[node].append(value)
    return dict(adjacency)


def _find_cycle_nodes(forward: dict, backward: dict, candidates: set[int]) -> set[int]:
    """Return the nodes in multi-node strongly connected components, using Kosaraju's algorithm."""
    unvisited = set(candidates)
    postorder = [
        node
        for start in candidates
        for node in _dfs_postorder(start, forward, unvisited)
    ]
    unvisited = set(candidates)
    components = (
        _dfs_postorder(start, backward, unvisited) for start in reversed(postorder)
    )
    return {
        node for component in components if len(component) > 1 for node in component
    }


def _dfs_postorder(start: int, neighbours: dict, unvisited: set[int]) -> list[int]:
    """Return the reachable unvisited nodes in DFS postorder, removing them from ``unvisited``."""
    postorder, stack = [], [(start, False)]
    while stack:
        node, is_finished = stack.pop()
        if is_finished:
            postorder.append(node)
        elif node in unvisited:
            unvisited.remove(node)
            stack.append((node, True))
            stack.extend((neighbour, False) for neighbour in neighbours.get(node, ()))
    return postorder
