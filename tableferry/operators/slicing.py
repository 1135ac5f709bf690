"""Select and count the rows that a load still has to copy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from tableferry.errors import LoadError, failing_as
from tableferry.functions.keys import is_above_cursor, shard_for_key
from tableferry.functions.names import column
from tableferry.operators.frames import create_literal_df


@dataclass(frozen=True)
class ShardSelection:
    """Selects the rows that match ``condition`` and whose key is above their shard's cursor.

    Only the shards listed in ``cursors`` are selected, and a cursor of None matches every key. Rows
    with a null key belong to no shard; set ``with_null_keys`` to include them.
    """

    key: str | None = None
    shards: int = 1
    cursors: Mapping[int, int | None] = field(default_factory=lambda: {0: None})
    condition: str | None = None
    with_null_keys: bool = False

    @classmethod
    def above(
        cls, key: str, cursor: int | None, shards: int = 1, condition: str | None = None
    ) -> ShardSelection:
        """Select all shards, starting from the same cursor."""
        return cls(key, shards, dict.fromkeys(range(shards), cursor), condition)

    @property
    def shard(self) -> Column:
        """The row's shard number, or 0 if there is no key column."""
        return (
            F.lit(0) if self.key is None else shard_for_key(self.key, self.shards)
        ).alias("shard")

    @property
    def key_value(self) -> Column:
        """The row's key as a bigint, or null if there is no key column."""
        return (F.lit(None) if self.key is None else column(self.key)).cast("bigint")

    @property
    def predicate(self) -> Column:
        """The filter condition that matches the selected rows."""
        is_selected = F.lit(True)
        if self.key is not None:
            is_selected = is_above_cursor(self.key, self.shards, self.cursors)
            if self.with_null_keys:
                is_selected |= column(self.key).isNull()
        return (
            is_selected
            if self.condition is None
            else is_selected & F.expr(self.condition)
        )


def pending_rows(source_df: DataFrame, selection: ShardSelection) -> DataFrame:
    """Select rows with one filter and no join, pushing the lowest cursor down to the scan."""
    if selection.key is not None:
        require_integer_key(source_df, selection.key)
    with failing_as("bad_filter"):
        return source_df.filter(selection.predicate)


def shard_sizes(
    pending: DataFrame, selection: ShardSelection, **measures: Column
) -> DataFrame:
    """Compute ``n_pending``, ``lowest_key``, ``highest_key`` and measures per non-empty shard."""
    return pending.groupBy(selection.shard).agg(
        F.count("*").alias("n_pending"),
        F.min(selection.key_value).alias("lowest_key"),
        F.max(selection.key_value).alias("highest_key"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def count_pending_rows(
    source_df: DataFrame, selection: ShardSelection, **measures: Column
) -> DataFrame:
    """Return the backlog and ``start_cursor`` of every selected shard, including empty ones."""
    shards_df = create_literal_df(
        source_df.sparkSession,
        selection.cursors.items(),
        "shard int, start_cursor bigint",
    )
    sizes_df = shard_sizes(pending_rows(source_df, selection), selection, **measures)
    return shards_df.join(sizes_df, "shard", "left").fillna({"n_pending": 0})


def estimate_pending(
    source_df: DataFrame,
    selection: ShardSelection,
    one_in: int,
    seed: int | None = None,
) -> DataFrame:
    """Estimate each shard's backlog by sampling rows with probability 1/``one_in``.

    Filtering before sampling gives the same distribution and allows predicate pushdown.
    """
    sample_df = pending_rows(source_df, selection).sample(
        fraction=1 / one_in, seed=seed
    )
    unfiltered_selection = ShardSelection(
        selection.key, selection.shards, dict.fromkeys(selection.cursors)
    )
    return count_pending_rows(sample_df, unfiltered_selection).selectExpr(
        "shard", "n_pending AS n_sampled", f"n_pending * {one_in} AS est_rows"
    )


def is_integer(data_type: DataType) -> bool:
    return (
        isinstance(data_type, IntegralType)
        or isinstance(data_type, DecimalType)
        and data_type.scale == 0
    )


def require_integer_key(source_df: DataFrame, key: str) -> None:
    """Raise ``LoadError`` unless ``key`` is an integer column of the source, usable as a cursor."""
    if key not in source_df.columns:
        raise LoadError("bad_key", f"the source has no column {key!r}")
    if not is_integer(key_type := source_df.schema[key].dataType):
        raise LoadError(
            "bad_key", f"the key {key!r} is {key_type.simpleString()}, not an integer"
        )
