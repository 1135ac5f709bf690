"""Stage multiple batches with one scan and one Spark write, so each can be committed separately."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.keys import array_sql
from tableferry.functions.names import columns
from tableferry.operators.constraints import VIOLATION_COLUMN
from tableferry.operators.numbering import with_group_row_index
from tableferry.operators.ordering import partition_by_key
from tableferry.operators.ranges import (
    KeyRange,
    build_key_span_filter,
    with_range_index,
)
from tableferry.operators.slicing import ShardSelection
from tableferry.paths import SharedPath
from tableferry.settings import FILES_PER_TASK
from tableferry.workspace import observe

# Helper columns: the row's batch index across the whole write (SLOT), its batch index within its
# shard (TURN), and its source key (KEY).
SLOT, TURN, KEY = HELPERS = ("_ferry_slot", "_ferry_turn", "_ferry_key")
_ROW_NO_COLUMN = "_ferry_row_no"


class StagedBatch(NamedTuple):
    """A batch's staging folder, row count and violated constraints."""

    folder: SharedPath
    n_rows: int
    verdicts: list[str]


def get_batch_indexes_in_shard(batches: Sequence[KeyRange]) -> list[int]:
    """Return each batch's zero-based index in its shard. Input must be sorted by shard and key."""
    return [
        index
        for _, group in groupby(batches, attrgetter("shard"))
        for index, _ in enumerate(group)
    ]


def select_batch_rows(
    pending_df: DataFrame, batches: Sequence[KeyRange], selection: ShardSelection
) -> DataFrame:
    """Select the batches' rows and add helper columns. Batches must be sorted by shard and key."""
    df = pending_df.filter(build_key_span_filter(batches, selection)).withColumn(
        KEY, selection.key_value
    )
    index_in_shard = F.expr(
        f"get({array_sql(get_batch_indexes_in_shard(batches))}, {SLOT})"
    )
    return with_range_index(df, SLOT, batches, selection).withColumn(
        TURN, index_in_shard
    )


def stage_batches(
    df: DataFrame,
    column_names: Sequence[str],
    expected_batches: Sequence[KeyRange],
    folder: SharedPath,
    ordered: bool = False,
    rows_per_file: int | None = None,
) -> list[StagedBatch]:
    """Write the given columns to one folder per batch, sorted by key if ``ordered`` is set.

    Without ``ordered`` or ``rows_per_file``, rows are shuffled only if tasks span enough batches to
    produce many small files. Row counts and constraint violations are observed during the write. If
    the total differs from that of ``expected_batches``, counts are read from the Parquet footers.
    """
    if rows_per_file:
        numbered_df = with_group_row_index(df, _ROW_NO_COLUMN, by=[SLOT], order=[KEY])
        df = numbered_df.repartitionByRange(
            SLOT, F.expr(f"{_ROW_NO_COLUMN} div {rows_per_file}")
        )
    elif ordered:
        df = partition_by_key(df, KEY, within=[SLOT])
    elif _is_scattered_across_tasks(df, len(expected_batches)):
        df = df.hint("rebalance", SLOT)
    violation_sql = (
        VIOLATION_COLUMN if VIOLATION_COLUMN in df.columns else "CAST(NULL AS string)"
    )
    batch_violation_sql = f"IF({violation_sql} IS NULL, NULL, named_struct('slot', {SLOT}, 'verdict', {violation_sql}))"
    observed_df, observation = observe(
        df, faults=F.expr(f"collect_set({batch_violation_sql})")
    )
    if ordered:
        observed_df = observed_df.sortWithinPartitions(SLOT, KEY)
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    if len(expected_batches) == 1:
        writer = observed_df.select(columns(column_names)).write
        path = folder / f"{SLOT}=0"
    else:
        writer = observed_df.select(*columns(column_names), SLOT).write.partitionBy(
            SLOT
        )
        path = folder
    writer.options(**options).parquet(str(path))

    metrics = observation.get
    row_counts = (
        [metrics["n_rows"]]
        if len(expected_batches) == 1
        else [batch.n_rows for batch in expected_batches]
    )
    if sum(row_counts) != metrics["n_rows"]:
        written_df = df.sparkSession.read.schema(f"{SLOT} int").parquet(str(folder))
        counts_by_batch = dict(written_df.groupBy(SLOT).count().collect())
        row_counts = [
            counts_by_batch.get(index, 0) for index in range(len(expected_batches))
        ]
    staged_batches = [
        StagedBatch(folder / f"{SLOT}={index}", n_rows, [])
        for index, n_rows in enumerate(row_counts)
    ]
    for index, constraint_name in metrics["faults"]:
        staged_batches[index].verdicts.append(constraint_name)
    return staged_batches


def _is_scattered_across_tasks(df: DataFrame, n_batches: int) -> bool:
    """Return whether batches would be split into many files. False for a key-clustered source."""
    if n_batches <= FILES_PER_TASK:
        return False
    task_batches_df = df.select(F.spark_partition_id().alias("task"), SLOT).distinct()
    n_files, n_tasks = task_batches_df.agg(
        F.count("*"), F.count_distinct("task")
    ).first()
    return n_files > n_batches + FILES_PER_TASK * n_tasks
