"""Shard key ranges, and helpers to assign rows to ranges without a range join."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.keys import (
    is_above_cursor,
    array_sql,
    shard_sql,
    shard_value_sql,
    is_within_upper_bound,
)
from tableferry.functions.names import quote
from tableferry.operators.slicing import ShardSelection

_BOUNDARIES_COLUMN = "_ferry_cuts"


class KeyRange(NamedTuple):
    """An inclusive key range in a shard and its row count. Bounds are None if there is no key."""

    shard: int
    n_rows: int
    first_key: int | None
    last_key: int | None

    @property
    def is_one_key(self) -> bool:
        return self.first_key == self.last_key


def build_key_span_filter(
    ranges: Sequence[KeyRange], selection: ShardSelection
) -> Column:
    """Build a filter spanning each shard's first to last range. ``ranges`` must be ascending."""
    if selection.key is None:
        return F.lit(True)
    lower_bounds = {r.shard: r.first_key - 1 for r in reversed(ranges)}
    upper_bounds = {r.shard: r.last_key for r in ranges}
    key, n_shards = selection.key, selection.shards
    return is_above_cursor(key, n_shards, lower_bounds) & is_within_upper_bound(
        key, n_shards, upper_bounds
    )


def with_range_index(
    df: DataFrame,
    output_col: str,
    ranges: Sequence[KeyRange],
    selection: ShardSelection,
) -> DataFrame:
    """Add ``output_col`` with the index of each row's range in ``ranges``.

    ``ranges`` must be sorted by shard and key. A key between two ranges goes to the higher one.
    """
    if len(ranges) == 1:
        return df.withColumn(output_col, F.lit(0))
    offsets, upper_bounds = {}, defaultdict(list)
    for index, key_range in enumerate(ranges):
        offsets.setdefault(key_range.shard, index)
        upper_bounds[key_range.shard].append(key_range.last_key)
    key, n_shards = selection.key, selection.shards
    boundary_arrays = ", ".join(
        array_sql(upper_bounds[shard][:-1]) for shard in range(n_shards)
    )
    boundaries_sql = f"get(array({boundary_arrays}), {shard_sql(key, n_shards)})"
    max_boundaries = max(map(len, upper_bounds.values())) - 1
    return _binary_search_boundaries(
        df,
        output_col,
        key,
        boundaries_sql,
        max_boundaries,
        shard_value_sql(key, n_shards, offsets),
    )


def with_bucket_index(
    df: DataFrame, output_col: str, key: str, boundaries: Sequence[int]
) -> DataFrame:
    """Add ``output_col`` with the number of ascending ``boundaries`` that are less than the key."""
    return _binary_search_boundaries(
        df, output_col, key, array_sql(boundaries), len(boundaries)
    )


def _binary_search_boundaries(
    df: DataFrame,
    output_col: str,
    key: str,
    boundaries_sql: str,
    n_boundaries: int,
    offset_sql: str = "0",
) -> DataFrame:
    """Count boundaries below the key with a binary search unrolled over decreasing powers of two.

    Each step is a separate column, so the search is code-generated and the expressions stay small.
    """
    steps = {_BOUNDARIES_COLUMN: boundaries_sql}
    index_sql = "0"
    for bit in reversed(range(n_boundaries.bit_length())):
        is_below = (
            f"get({_BOUNDARIES_COLUMN}, {index_sql} + {2**bit - 1}) < {quote(key)}"
        )
        steps[f"{_BOUNDARIES_COLUMN}_{bit}"] = (
            f"{index_sql} + IF({is_below}, {2**bit}, 0)"
        )
        index_sql = f"{_BOUNDARIES_COLUMN}_{bit}"
    step_exprs = (f"{sql} AS {alias}" for alias, sql in steps.items())
    result_expr = f"CAST({offset_sql} + {index_sql} AS int) AS {quote(output_col)}"
    return df.selectExpr("*", *step_exprs, result_expr).drop(*steps)
