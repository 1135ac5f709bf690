"""Resolve parent-child hierarchies in a self-referencing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import quote
from tableferry.operators.skew import skew_join
from tableferry.workspace import Saved, read_saved_results, save

ROOTED = "rooted"
ORPHAN = "orphan"
CIRCLE = "circle"


def resolve_ancestry(
    df: DataFrame, key: str, parent_key: str, length_col: str | None = None
) -> DataFrame:
    """Return each unique key as ``node``, with its status (``fate``) and, if rooted, ``root`` and ``depth``.

    A root has no parent or is its own parent. The status is ``orphan`` if the chain reaches a missing
    key and ``circle`` if it runs into a cycle. Edge length is 1 unless ``length_col`` is given.
    Pointer jumping doubles the distance covered in each iteration, so a chain of a million rows
    takes twenty iterations. Only unresolved rows are rewritten.
    """
    is_root = f"({quote(parent_key)} <> {quote(key)}) IS NOT TRUE"
    initial_df = df.selectExpr(
        f"CAST({quote(key)} AS bigint) AS node",
        f"CAST(nvl({quote(parent_key)}, {quote(key)}) AS bigint) AS ancestor",
        f"IF({is_root}, 0L, {quote(length_col) if length_col else 1}) AS depth",
        f"IF({is_root}, '{ROOTED}', NULL) AS fate",
    )
    # Each iteration resolves at least one node on an acyclic chain, so no progress means only cycles remain.
    iterations = [_checkpoint_state(initial_df)]
    n_unresolved = None
    while iterations[-1].metrics["n_open"] not in (0, n_unresolved):
        n_unresolved = iterations[-1].metrics["n_open"]
        iterations.append(_checkpoint_state(_jump_pointers(iterations)))
    return _merge_iterations(iterations).selectExpr(
        "node",
        f"nvl(fate, '{CIRCLE}') AS fate",
        f"IF(fate = '{ROOTED}', ancestor, NULL) AS root",
        f"IF(fate = '{ROOTED}', depth, NULL) AS depth",
    )


def _merge_iterations(iterations: list[Saved]) -> DataFrame:
    resolved_df = read_saved_results(iterations).filter("fate IS NOT NULL")
    return resolved_df.unionByName(iterations[-1].rows.filter("fate IS NULL"))


def _jump_pointers(iterations: list[Saved]) -> DataFrame:
    ancestor_state_sql = "struct(ancestor, depth, fate) AS above"
    ancestors_df = _merge_iterations(iterations).selectExpr(
        "node AS ancestor", ancestor_state_sql
    )
    joined_df = skew_join(
        iterations[-1].rows.filter("fate IS NULL"), ancestors_df, ["ancestor"]
    )
    return joined_df.selectExpr(
        "node",
        "above.ancestor",
        "depth + above.depth AS depth",
        f"IF(above IS NULL, '{ORPHAN}', above.fate) AS fate",
    )


def _checkpoint_state(state_df: DataFrame) -> Saved:
    return save(state_df, n_open=F.expr("count_if(fate IS NULL)"))
