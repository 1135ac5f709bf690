"""Skew detection and skew-tolerant joins."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.names import quote
from tableferry.settings import GROUP_ROWS, SHUFFLE_PARTITIONS
from tableferry.workspace import save

_SALT_COLUMN = "_ferry_salt"
_FEWEST_PARTS, _MOST_PARTS = 64, 8192
_SMALLEST_SKETCH, _LARGEST_SKETCH = 8192, 65535
_MAX_MERGE_TASKS = 256
_MIN_ROW_BYTES = 16
# Maximum total number of ranges across all skewed groups.
_MAX_RANGES = 250_000


class SkewProfile(NamedTuple):
    """The distribution of rows across groups and across an integer column.

    ``is_heavy`` is true for rows in groups that would overload a task, and None if there is no such
    group. ``cuts`` are boundaries that split the integer column into ranges of roughly equal size
    where possible. ``has_heavy_ties`` indicates that a single value fills an entire range.
    """

    is_heavy: Column | None
    cuts: list[int]
    has_heavy_ties: bool


def get_sketch_merge_key(spark: SparkSession) -> Column:
    """Return a grouping key for merging per-task sketches in parallel before the final merge."""
    return F.expr(
        f"spark_partition_id() % {min(SHUFFLE_PARTITIONS.of(spark), _MAX_MERGE_TASKS)}"
    )


def estimate_quantiles(
    df: DataFrame, exprs: Sequence[str], n_buckets: int
) -> tuple[int, list[list[int]]]:
    """Return the row count and ``n_buckets - 1`` evenly spaced quantiles per bigint SQL expression.

    Uses mergeable sketches in a single pass, so no input rows are shuffled. Each quantile is a
    value from the data, with a rank error typically within 0.04%. An expression with no non-null
    values has no quantiles.
    """
    sketch_size = min(max(8 * n_buckets, _SMALLEST_SKETCH), _LARGEST_SKETCH)
    ranks = ", ".join(f"{bucket / n_buckets}D" for bucket in range(1, n_buckets + 1))
    partial_aggs = ["count(*) AS n_rows"]
    final_aggs = ["nvl(sum(n_rows), 0)"]
    for i, expr in enumerate(exprs):
        partial_aggs.append(f"count({expr}) AS n_{i}")
        partial_aggs.append(
            f"kll_sketch_agg_bigint({expr}, {sketch_size}) AS sketch_{i}"
        )
        merged_sketch = f"kll_merge_agg_bigint(sketch_{i}, {sketch_size})"
        quantiles_expr = (
            f"kll_sketch_get_quantile_bigint({merged_sketch}, array({ranks}))"
        )
        final_aggs.append(f"IF(sum(n_{i}) > 0, {quantiles_expr}, array()) AS cuts_{i}")
    sketches_df = df.groupBy(get_sketch_merge_key(df.sparkSession)).agg(
        *map(F.expr, partial_aggs)
    )
    n_rows, *upper_bounds = sketches_df.selectExpr(*final_aggs).first()
    return n_rows, [bounds[:-1] for bounds in upper_bounds]


def measure_skew(
    df: DataFrame, by: Sequence[str], order: str | None = None
) -> SkewProfile:
    """Find skewed groups and, if ``order`` is given, its range boundaries in a single pass.

    A group larger than about one shuffle partition appears as a repeated value in the quantiles of
    the group hashes. This also bounds the number of skewed groups.
    """
    spark = df.sparkSession
    n_buckets = min(max(2 * SHUFFLE_PARTITIONS.of(spark), _FEWEST_PARTS), _MOST_PARTS)
    group_hash = f"xxhash64({', '.join(map(quote, by)) or 0})"
    exprs = (
        [group_hash]
        if order is None
        else [group_hash, f"CAST({quote(order)} AS bigint)"]
    )
    n_rows, (hash_quantiles, *order_quantiles) = estimate_quantiles(
        df, exprs, n_buckets
    )
    bounds = order_quantiles[0] if order_quantiles else []
    max_group_rows = GROUP_ROWS.of(spark)
    skewed_hashes = [
        f"{hash_value}L"
        for hash_value, count in Counter(hash_quantiles).items()
        if count > 1 and n_rows * count / n_buckets > max_group_rows
    ]
    return SkewProfile(
        is_heavy=(
            F.expr(f"{group_hash} IN ({', '.join(skewed_hashes)})")
            if skewed_hashes
            else None
        ),
        cuts=sorted(
            set(
                bounds[
                    :: math.ceil(max(len(skewed_hashes), 1) * n_buckets / _MAX_RANGES)
                ]
            )
        ),
        has_heavy_ties=len(set(bounds)) < len(bounds),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within Spark's broadcast threshold by both file size and row count.

    Compression can pack a row into a single byte, so rows are counted unless the files are tiny.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    size_bytes = int(str(plan.stats().sizeInBytes()))
    threshold = plan.conf().autoBroadcastJoinThreshold()
    max_rows = threshold // _MIN_ROW_BYTES
    return size_bytes <= max_rows or (
        size_bytes <= threshold and df.count() <= max_rows
    )


def skew_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) join that tolerates key skew in ``left_df``.

    Broadcasts ``right_df`` if it is small enough, and otherwise falls back to :func:`salted_join`.
    """
    if not fits_broadcast(right_df):
        return salted_join(left_df, right_df, on, how)
    _require_same_types(left_df, right_df, on)
    return left_df.join(F.broadcast(right_df), list(on), how)


def salted_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with a salt that distributes each skewed key across all shuffle partitions.

    Only the ``right_df`` rows with skewed keys are replicated for each salt value.
    """
    _require_same_types(left_df, right_df, on)
    is_skewed = measure_skew(left_df, on).is_heavy
    if is_skewed is None:
        return left_df.join(right_df, list(on), how)
    n_salts = SHUFFLE_PARTITIONS.of(left_df.sparkSession)
    # Unlike a random salt, the partition ID stays the same when a task is retried.
    salt = F.when(is_skewed, F.spark_partition_id() % n_salts).otherwise(0)
    max_salt = F.when(is_skewed, n_salts - 1).otherwise(0)
    replicated_df = right_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return (
        left_df.withColumn(_SALT_COLUMN, salt)
        .join(replicated_df, [*on, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a :func:`skew_join` to a derived table that may be far smaller than its inputs.

    Materializing the lookup table gives accurate size statistics, which often allows a broadcast
    and avoids shuffling ``df``.
    """
    return skew_join(
        df, lookup_df if fits_broadcast(lookup_df) else save(lookup_df).rows, on, how
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``, including the null key, within each Arrow batch.

    Streaming ``dropDuplicates`` does no map-side aggregation. After this step, even a hot key with
    a third of all rows sends only one row per batch to the task that holds its state.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return df.mapInArrow(deduplicate, df.schema)


def _require_same_types(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> None:
    left_types, right_types = (
        [df.schema[name].dataType.simpleString() for name in on]
        for df in (left_df, right_df)
    )
    if left_types != right_types:
        raise ValueError(
            f"the columns {list(on)} must have the same types on both sides"
        )
