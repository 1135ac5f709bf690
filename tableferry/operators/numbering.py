"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.names import columns
from tableferry.operators.skew import lookup_join
from tableferry.workspace import save

_TASK = "_ferry_task"
_PLACE = "_ferry_place"
_SHIFT = "_ferry_shift"


def with_group_row_index(
    df: DataFrame, output_col: str, *, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 0-based row index, sorted by ``order``, within each group of non-null ``by`` keys.

    A range-partitioned sort spreads each group, including ties, across partitions. Each partition
    numbers its own rows, so the window processes only one count per partition and group. The
    sorted rows are materialized so that a task retry cannot change the numbering.
    """
    sorted_df = df.withColumn(_TASK, F.spark_partition_id()).orderBy(*by, *order, _TASK)
    id_columns = {
        _TASK: F.spark_partition_id(),
        _PLACE: F.monotonically_increasing_id(),
    }
    indexed_df = save(sorted_df.withColumns(id_columns)).rows
    join_keys = [*by, _TASK]
    running_count = F.sum(F.count("*")).over(Window.partitionBy(*by).orderBy(_TASK))
    offsets_df = indexed_df.groupBy(*join_keys).agg(
        (running_count - 1 - F.max(_PLACE)).alias(_SHIFT)
    )
    row_index = (F.col(_PLACE) + F.col(_SHIFT)).alias(output_col)
    return lookup_join(indexed_df, offsets_df, join_keys, "inner").select(
        *columns(df.columns), row_index
    )
