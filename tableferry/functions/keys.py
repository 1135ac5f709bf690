"""Shard assignment and range predicates for integer keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.names import quote

MIN_KEY = -(2**63)
MAX_KEY = 2**63 - 1


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the key's shard, using ``pmod`` so that negative keys also map to a valid shard."""
    return F.expr(shard_sql(key, num_shards))


def shard_value(key: str, num_shards: int, values: Mapping[int, int | None]) -> Column:
    """Look up the key's shard in ``values``; null if there is no entry."""
    return F.expr(shard_value_sql(key, num_shards, values))


def is_above_cursor(
    key: str, num_shards: int, cursors: Mapping[int, int | None]
) -> Column:
    """Check that the key is in a listed shard and above its cursor; None means no lower bound."""
    lower_bounds = {
        shard: MIN_KEY if cursor is None else cursor + 1
        for shard, cursor in cursors.items()
        if cursor != MAX_KEY
    }
    return _shard_bounds_predicate(
        key, num_shards, ">=", lower_bounds, min(lower_bounds.values(), default=MAX_KEY)
    )


def is_within_upper_bound(
    key: str, num_shards: int, upper_bounds: Mapping[int, int]
) -> Column:
    """Check that the key is in a listed shard and does not exceed that shard's upper bound."""
    return _shard_bounds_predicate(
        key, num_shards, "<=", upper_bounds, max(upper_bounds.values(), default=MIN_KEY)
    )


def _shard_bounds_predicate(
    key: str, num_shards: int, op: str, bounds: Mapping[int, int], global_bound: int
) -> Column:
    """Compare the key to its shard's bound, applying the global bound separately for predicate pushdown."""
    condition = f"{quote(key)} {op} {global_bound}L"
    if len(bounds) < num_shards or set(bounds.values()) != {global_bound}:
        condition += (
            f" AND {quote(key)} {op} {shard_value_sql(key, num_shards, bounds)}"
        )
    return F.expr(condition)


def shard_sql(key: str, num_shards: int) -> str:
    return f"CAST(pmod({quote(key)}, {num_shards}) AS int)"


def shard_value_sql(key: str, num_shards: int, values: Mapping[int, int | None]) -> str:
    return f"get({array_sql(map(values.get, range(num_shards)))}, {shard_sql(key, num_shards)})"


def array_sql(values: Iterable[int | None]) -> str:
    items = ", ".join("NULL" if value is None else f"{value}L" for value in values)
    return f"CAST(array({items}) AS array<bigint>)"
