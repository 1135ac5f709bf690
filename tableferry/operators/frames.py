"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.paths import generate_unique_name

_CASE_SENSITIVE_CONF = "spark.sql.caseSensitive"


def as_schema(schema: StructType | str) -> StructType:
    """Return a StructType from a schema object or a DDL string such as ``id bigint NOT NULL``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results whose size is known to the optimizer."""
    struct = as_schema(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def has_case_collision(names: Iterable[str]) -> bool:
    """Return whether any two names differ only by case."""
    distinct = set(names)
    return len({name.lower() for name in distinct}) < len(distinct)


def get_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return ``spark`` if it is case-sensitive, otherwise a case-sensitive clone."""
    if spark.conf.get(_CASE_SENSITIVE_CONF).lower() == "true":
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(_CASE_SENSITIVE_CONF, "true")
    return cloned_session


def ensure_case_sensitivity(
    df: DataFrame, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Move ``df`` to a case-sensitive session if its columns or ``required_columns`` need one."""
    if not (has_case_collision(df.columns) or has_case_collision(required_columns)):
        return df
    # A union inherits the session of its left side, which is empty here and gets optimized away.
    return (
        get_case_sensitive_session(df.sparkSession)
        .createDataFrame([], df.schema)
        .limit(0)
        .union(df)
    )


def create_snapshot_reader(spark: SparkSession) -> DataFrameReader:
    """Create a reader for a directory that may gain files between reads.

    Spark treats two reads of a directory as the same data, even if files were added in between,
    and reuses shuffle output or cached results. A unique option value per read prevents this.
    """
    return spark.read.option("snapshot", generate_unique_name("read"))
