"""Write globally sorted rows and number them by their stored position."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.functions.keys import MIN_KEY, array_sql
from tableferry.functions.names import column, columns, quote
from tableferry.operators.frames import create_literal_df, union_all
from tableferry.operators.ranges import with_bucket_index
from tableferry.operators.skew import measure_skew, estimate_quantiles, skew_join
from tableferry.operators.slicing import require_integer_key
from tableferry.settings import SHUFFLE_PARTITIONS
from tableferry.workspace import new_working_path

_TIE_BREAK = "_ferry_tie_break"
_RANGE = "_ferry_range"
_FILE, _OFFSET = "_ferry_file", "_ferry_offset"


def partition_by_key(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Range-partition rows so that keys ascend across partitions for each ``within`` group.

    A hot key too large for one task is salted across adjacent partitions dedicated to that key.
    """
    require_integer_key(df, key)
    is_hot_key = measure_skew(df, [key]).is_heavy
    if is_hot_key is None:
        return df.repartitionByRange(*columns([*within, key]))
    n_partitions = SHUFFLE_PARTITIONS.of(df.sparkSession)
    key_sql = f"bigint({quote(key)})"
    regular_df = df.filter(~is_hot_key)
    hot_df = df.filter(is_hot_key)
    # Safe to collect: there are no more hot keys than the quantiles used to detect them.
    hot_counts = dict(hot_df.groupBy(F.expr(key_sql)).count().collect())
    n_regular, (regular_boundaries,) = estimate_quantiles(
        regular_df, [key_sql], n_partitions
    )
    hot_boundaries = (
        max(k - step, MIN_KEY) for k in hot_counts.keys() - {None} for step in (0, 1)
    )
    boundaries = sorted({*regular_boundaries, *hot_boundaries})

    # Null keys get their own range. Every other range is identified by its upper boundary.
    rows_per_partition = (n_regular + sum(hot_counts.values())) / n_partitions
    salt_counts = [
        math.ceil(hot_counts.get(end, 0) / rows_per_partition) or 1
        for end in (None, *boundaries)
    ] + [1]
    range_index = f"IF({key_sql} IS NULL, 0, {_RANGE} + 1)"
    offsets = accumulate(salt_counts, initial=0)
    offset = f"{array_sql(offsets)}[{range_index}]"
    n_salts = f"{array_sql(salt_counts)}[{range_index}]"
    # Salt with the round-robin partition ID: unlike a random number, it is stable on task retry.
    salted_df = hot_df.repartition(n_partitions).withColumn(
        _TIE_BREAK, F.spark_partition_id()
    )
    partition_id = F.expr(f"int({offset} + nvl({_TIE_BREAK}, 0) % {n_salts})")
    bucketed_df = with_bucket_index(
        union_all([regular_df, salted_df]), _RANGE, key, boundaries
    )
    return bucketed_df.repartitionById(sum(salt_counts), partition_id).drop(
        _TIE_BREAK, _RANGE
    )


def write_key_ordered(df: DataFrame, key: str, path: object) -> None:
    """Write Parquet files sorted by an integer ``key``, within files and in file name order.

    Two files share a key only if both contain nothing but that hot key, so a key range scan can
    skip all other files.
    """
    partition_by_key(df, key).sortWithinPartitions(column(key)).write.parquet(str(path))


def get_file_key_ranges(
    scan_df: DataFrame, key: str, *partition_columns: str
) -> DataFrame:
    """Return the key range, ``n_rows`` and partition columns of each ``file`` in a scan."""
    return scan_df.groupBy(
        *partition_columns, F.col("_metadata.file_path").alias("file")
    ).agg(
        F.min(column(key)).alias("first_key"),
        F.max(column(key)).alias("last_key"),
        F.count("*").alias("n_rows"),
    )


def read_key_range(
    file_ranges_df: DataFrame,
    schema: StructType,
    key: str,
    min_key: int | None,
    max_key: int | None,
) -> DataFrame:
    """Read an inclusive key range, pruning files with the output of :func:`get_file_key_ranges`."""
    overlapping_df = file_ranges_df.filter(
        (F.col("first_key") <= max_key) & (F.col("last_key") >= min_key)
    )
    files = [unquote(row.file) for row in overlapping_df.select("file").collect()]
    scan_df = file_ranges_df.sparkSession.read.schema(schema).parquet(*files)
    return scan_df.filter(column(key).between(min_key, max_key))


def read_with_row_number(
    spark: SparkSession, path: object, schema: StructType, output_col: str = "row_no"
) -> DataFrame:
    """Read the output of a single write, numbering rows from 1 by file name and row position.

    Only per-file row counts are collected to the driver: one row per write task.
    """
    scan_df = spark.read.schema(schema).parquet(str(path))
    indexed_df = scan_df.selectExpr(
        f"_metadata.row_index AS {output_col}", f"_metadata.file_name AS {_FILE}", "*"
    )
    file_counts = indexed_df.groupBy(_FILE).count().collect()
    rows_per_file = dict(
        sorted(file_counts, key=lambda row: (len(row[_FILE]), row[_FILE]))
    )
    file_offsets = zip(rows_per_file, accumulate(rows_per_file.values(), initial=0))
    offsets_df = create_literal_df(
        spark, file_offsets, f"{_FILE} string, {_OFFSET} bigint"
    )
    return (
        skew_join(indexed_df, offsets_df, [_FILE], "inner")
        .select(columns([*indexed_df.columns, _OFFSET]))
        .withColumn(output_col, F.expr(f"{_OFFSET} + {output_col} + 1"))
        .drop(_FILE, _OFFSET)
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1 in the given order, with a distributed sort and no global window."""
    spark = df.sparkSession
    staging_path = new_working_path(spark, "sorted")
    df.orderBy(*order).write.parquet(str(staging_path))
    return read_with_row_number(spark, staging_path, df.schema, output_col)
