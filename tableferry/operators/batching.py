"""Paginate shards in key order. Rows with equal keys always stay together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.keys import shard_value, is_within_upper_bound
from tableferry.operators.running import rank_within_groups
from tableferry.operators.slicing import ShardSelection, pending_rows
from tableferry.settings import WINDOW_LIMIT_ROWS


def compute_key_positions(
    pending_df: DataFrame, selection: ShardSelection
) -> DataFrame:
    """Return ``shard``, ``key``, ``n_rows`` and ``rows_before`` for each key.

    ``rows_before`` counts the rows with lower keys in the same shard. Only keys are shuffled, and
    no single task sorts an entire shard.
    """
    keys_df = pending_df.select(selection.shard, selection.key_value.alias("key"))
    return rank_within_groups(keys_df, by=["shard"], order="key")


def batch_boundaries(
    source_df: DataFrame, selection: ShardSelection, size: int
) -> DataFrame:
    """Compute key ranges at fixed row offsets, assigning each key to the batch of its first row.

    Returns ``shard``, ``batch_no`` (from 1), ``first_key``, ``last_key`` and ``n_rows``.
    """
    return (
        compute_key_positions(pending_rows(source_df, selection), selection)
        .groupBy("shard", F.expr(f"rows_before div {size} + 1").alias("batch_no"))
        .agg(
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def keyset_page(
    source_df: DataFrame, selection: ShardSelection, size: int
) -> DataFrame:
    """Return each shard's next ``size`` rows, including ties, with a ``next_cursor`` column.

    Each page's upper bound is computed from the keys alone. The rows are then fetched with a key
    range filter that is pushed down to the scan, so they are never shuffled.
    """
    pending_df = pending_rows(source_df, selection)
    if size < WINDOW_LIMIT_ROWS.of(source_df.sparkSession):
        # Below this threshold, Spark keeps only each task's lowest keys before the shuffle.
        row_number = F.row_number().over(Window.partitionBy("shard").orderBy("key"))
        keys_df = pending_df.select(selection.shard, selection.key_value.alias("key"))
        page_keys_df = keys_df.withColumn("place", row_number).filter(
            F.col("place") <= size
        )
    else:
        page_keys_df = compute_key_positions(pending_df, selection).filter(
            F.col("rows_before") < size
        )
    upper_bounds = dict(page_keys_df.groupBy("shard").agg(F.max("key")).collect())
    next_cursor = shard_value(selection.key, selection.shards, upper_bounds)
    page_df = pending_df.filter(
        is_within_upper_bound(selection.key, selection.shards, upper_bounds)
    )
    return page_df.select(selection.shard, "*", next_cursor.alias("next_cursor"))
