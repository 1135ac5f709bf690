"""Profile sources before migration: candidate keys, narrowest types, shard balance, key ranges."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tableferry.functions.names import column, quote
from tableferry.operators.frames import create_literal_df, union_all
from tableferry.operators.ranges import with_bucket_index
from tableferry.operators.skew import estimate_quantiles, get_sketch_merge_key

# Target database integer types and their bit widths, narrowest first.
_INTEGER_BITS = {"smallint": 16, "integer": 32, "bigint": 64}

_KEY_CANDIDATE_TYPES = (IntegralType, StringType, TimestampType, TimestampNTZType)
_LIKELY_KEY_PERCENT = 90
# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_PRECISION_BITS = 14


def discover_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check which integer columns are unique and non-null, and choose the first in each table.

    Returns ``table_name``, ``column_name``, ``n_rows``, ``n_nulls``, ``n_distinct``,
    ``is_candidate`` and ``is_chosen``. The counts are exact. All tables share one shuffle, with
    each block of 64 consecutive values packed into a 64-bit bitmap.
    """
    value_dfs, column_entries = [
        _create_empty_df(tables, "column_id int, value bigint")
    ], []
    for table_name, df in tables.items():
        if fields := _get_fields_by_type(df, IntegralType):
            values = F.array(*(column(field.name).cast("bigint") for field in fields))
            unpivoted_df = df.select(F.posexplode(values).alias("place", "value"))
            value_dfs.append(
                unpivoted_df.selectExpr(
                    f"place + {len(column_entries)} AS column_id", "value"
                )
            )
            column_entries += [
                (i, table_name, field.name)
                for i, field in enumerate(fields, len(column_entries))
            ]
    counts_df = (
        union_all(value_dfs)
        .groupBy("column_id", F.expr("shiftright(value, 6) AS word_no"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("bit_or(shiftleft(1L, int(value & 63))) AS word"),
        )
        .groupBy("column_id")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(IF(word_no IS NULL, n_rows, 0)) AS n_nulls"),
            F.expr("sum(bit_count(word)) AS n_distinct"),
        )
    )
    schema = "column_id int, table_name string, column_name string"
    first_candidate = F.expr("min(IF(is_candidate, column_id, NULL))").over(
        Window.partitionBy("table_name")
    )
    return (
        create_literal_df(_get_session(tables), column_entries, schema)
        .join(counts_df, "column_id", "left")
        .fillna(0)
        .withColumn("is_candidate", F.expr("n_rows > 0 AND n_distinct = n_rows"))
        .withColumn("is_chosen", F.col("column_id").eqNullSafe(first_candidate))
        .drop("column_id")
    )


def estimate_key_candidates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the cardinality of every integer, string and timestamp column in one scan.

    ``likely_key`` flags non-null, nearly unique columns for a follow-up exact check.
    """

    def build_agg_exprs(field: StructField, position: int) -> list[str]:
        name = quote(field.name)
        # Hash the values first: the HLL sketch rejects timestamps and skips empty strings.
        sketch = f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {_SKETCH_PRECISION_BITS})"
        return [
            "count(*) AS n_rows",
            f"count({name}) AS n_values",
            f"{sketch} AS sketch",
        ]

    spark = _get_session(tables)
    schema = "n_rows bigint, n_values bigint, sketch binary"
    column_entries = (
        (name, field.name)
        for name in tables
        for field in _get_fields_by_type(tables[name], _KEY_CANDIDATE_TYPES)
    )
    all_columns_df = create_literal_df(
        spark, column_entries, "table_name string, column_name string"
    )
    sketches_df = _aggregate_per_column(
        tables,
        _KEY_CANDIDATE_TYPES,
        build_agg_exprs,
        schema,
        by=[get_sketch_merge_key(spark)],
    )
    estimate_sql = "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n_values))"
    likely_key_sql = f"n_nulls = 0 AND n_rows > 0 AND est_distinct * 100 >= n_rows * {_LIKELY_KEY_PERCENT}"
    return (
        union_all([all_columns_df, sketches_df])
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_rows - n_values) AS n_nulls"),
            F.expr(f"{estimate_sql} AS est_distinct"),
        )
        .fillna(0)
        .withColumn("likely_key", F.expr(likely_key_sql))
    )


def profile_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile integer and string columns: null count, min/max value or length, narrowest type."""

    def build_agg_exprs(field: StructField, position: int) -> list[str]:
        name = quote(field.name)
        is_text = isinstance(field.dataType, StringType)
        value_or_length = f"CAST({f'length({name})' if is_text else name} AS bigint)"
        return [
            f"count(*) - count({name}) AS n_nulls",
            f"min({value_or_length}) AS lowest",
            f"max({value_or_length}) AS highest",
            f"{is_text} AS is_text",
        ]

    narrowest_type = F.when(F.expr("highest IS NULL"), None).when(
        F.col("is_text"), F.expr("concat('varchar(', greatest(highest, 1), ')')")
    )
    for type_name, bits in _INTEGER_BITS.items():
        in_range_sql = (
            f"lowest >= {-(2 ** (bits - 1))}L AND highest <= {2 ** (bits - 1) - 1}L"
        )
        narrowest_type = narrowest_type.when(F.expr(in_range_sql), type_name)
    schema = "n_nulls bigint, lowest bigint, highest bigint, is_text boolean"
    profile_df = _aggregate_per_column(
        tables, (IntegralType, StringType), build_agg_exprs, schema
    )
    return profile_df.withColumn("fitting_type", narrowest_type).drop("is_text")


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's 1-based position, table ``n_rows`` and non-null count ``n_filled``."""

    def build_agg_exprs(field: StructField, position: int) -> list[str]:
        return [
            f"{position} AS column_no",
            "count(*) AS n_rows",
            f"count({quote(field.name)}) AS n_filled",
        ]

    schema = "column_no int, n_rows bigint, n_filled bigint"
    return _aggregate_per_column(tables, DataType, build_agg_exprs, schema)


def compute_shard_balance(
    df: DataFrame, keys: Sequence[str], shard_counts: Sequence[int]
) -> DataFrame:
    """Compute the row distribution for each candidate key and shard count in one scan.

    Returns one row per ``key_column``, ``shards`` and ``shard``, with ``n_rows``, ``n_keys`` and
    ``top_key_rows`` (the row count of the most frequent key). Shard -1 holds the null keys.
    """
    key_values = F.posexplode(F.array(*(column(key).cast("bigint") for key in keys)))
    shard_stats_df = (
        df.select(key_values.alias("key_no", "key"))
        .groupBy("key_no", "key")
        .count()
        .withColumn("shards", F.explode(F.lit(list(shard_counts))))
        .groupBy("key_no", "shards", F.expr("int(nvl(pmod(key, shards), -1)) AS shard"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("key").alias("n_keys"),
            F.expr("max(IF(key IS NULL, 0, count)) AS top_key_rows"),
        )
    )
    all_shards = (
        (key_index, key, n_shards, shard)
        for key_index, key in enumerate(keys)
        for n_shards in shard_counts
        for shard in range(-1, n_shards)
    )
    schema = "key_no int, key_column string, shards int, shard int"
    return (
        create_literal_df(df.sparkSession, all_shards, schema)
        .join(shard_stats_df, ["key_no", "shards", "shard"], "left")
        .select("key_column", "shards", "shard", "n_rows", "n_keys", "top_key_rows")
        .fillna(0)
    )


def compute_key_ranges(df: DataFrame, key: str, n_ranges: int) -> DataFrame:
    """Return consecutive key ranges of similar size: ``range_no``, ``upper_key`` and ``n_rows``.

    Boundaries are approximate quantiles, while row counts are exact. A key that spans several
    ranges is counted in the first and leaves the others empty.
    """
    keys_df = df.select(column(key).cast("bigint").alias("key")).filter(
        "key IS NOT NULL"
    )
    n_keys, (boundaries,) = estimate_quantiles(keys_df, ["key"], n_ranges)
    numbered_boundaries = enumerate([*boundaries, None] if n_keys else [], start=1)
    range_stats_df = (
        with_bucket_index(keys_df, "cuts_below", "key", boundaries)
        .groupBy(F.expr("cuts_below + 1 AS range_no"))
        .agg(F.count("*").alias("n_rows"), F.max("key").alias("highest"))
    )
    # The last range is empty if the last boundary is already the maximum key.
    upper_key = F.coalesce("cut", "highest", F.lit(max(boundaries, default=None)))
    return (
        create_literal_df(
            df.sparkSession, numbered_boundaries, "range_no int, cut bigint"
        )
        .join(range_stats_df, "range_no", "left")
        .select(
            "range_no", upper_key.alias("upper_key"), F.expr("nvl(n_rows, 0) AS n_rows")
        )
    )


def _aggregate_per_column(
    tables: Mapping[str, DataFrame],
    data_types: type | tuple[type, ...],
    build_agg_exprs: Callable[[StructField, int], list[str]],
    agg_schema: str,
    by: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each table in one pass and unpivot to one row per column of the given types."""
    profile_dfs = [
        _create_empty_df(tables, f"table_name string, column_name string, {agg_schema}")
    ]
    for table_name, df in tables.items():
        column_stats = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                *map(F.expr, build_agg_exprs(field, position)),
            )
            for position, field in enumerate(df.schema, start=1)
            if isinstance(field.dataType, data_types)
        ]
        if column_stats:
            aggregated_df = df.groupBy(*by).agg(F.array(*column_stats).alias("entries"))
            table_name_expr = F.lit(table_name).alias("table_name")
            profile_dfs.append(
                aggregated_df.select(table_name_expr, F.inline("entries"))
            )
    return union_all(profile_dfs)


def _get_fields_by_type(
    df: DataFrame, data_types: type | tuple[type, ...]
) -> list[StructField]:
    return [field for field in df.schema if isinstance(field.dataType, data_types)]


def _create_empty_df(tables: Mapping[str, DataFrame], schema: str) -> DataFrame:
    return create_literal_df(_get_session(tables), [], schema)


def _get_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    if not tables:
        raise ValueError("there are no tables to profile")
    return next(iter(tables.values())).sparkSession
