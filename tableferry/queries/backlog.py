"""Jobs that inspect, batch and write the backlog of the incremental postings load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.history.cursors import get_max_cursors, get_shard_cursors
from tableferry.operators import batching, ordering, slicing
from tableferry.operators.slicing import ShardSelection
from tableferry.queries.data import read_table, read_tables
from tableferry.workspace import output_folder

_TARGET_NAME = "ledger_postings"
_KEY = "posting_id"
_SHARDS = 4
_PAGE_SIZE = 200

_PENDING_SQL = f"""
WITH cursors AS (
    SELECT shard, coalesce(max(lastseq), 0) AS start_cursor
    FROM (SELECT CAST(unnest(range({_SHARDS})) AS int) AS shard)
    LEFT JOIN (SELECT * FROM copy_jobs WHERE target_id IN (
        SELECT rel_id FROM catalog_tables WHERE table_name = '{_TARGET_NAME}')) USING (shard)
    GROUP BY shard
), pending AS (
    SELECT src_postings.*, shard FROM src_postings
    JOIN cursors ON shard = (posting_id % {_SHARDS} + {_SHARDS}) % {_SHARDS}
    WHERE posting_id > start_cursor
)
"""


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits and fees whose key is above their shard's saved cursor."""
    selection = _build_pending_selection(
        spark, data_dir, "amount >= 0 OR channel = 'fee'"
    )
    pending_df = slicing.pending_rows(
        read_table(spark, data_dir, "src_postings"), selection
    )
    return pending_df.select("posting_id", "amount", "channel", selection.shard)


PENDING_ROWS_SQL = f"""{_PENDING_SQL}
SELECT posting_id, amount, channel, shard FROM pending WHERE amount >= 0 OR channel = 'fee'
"""


def pending_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pending postings and their earliest arrival time for each shard."""
    backlog_df = slicing.count_pending_rows(
        read_table(spark, data_dir, "src_postings"),
        _build_pending_selection(spark, data_dir),
        oldest_arrival=F.min("arrived_at"),
    )
    return backlog_df.drop("lowest_key")


PENDING_COUNT_SQL = f"""{_PENDING_SQL}
SELECT shard, start_cursor, count(posting_id) AS n_pending, max(posting_id) AS highest_key,
       min(arrived_at) AS oldest_arrival
FROM cursors LEFT JOIN pending USING (shard) GROUP BY ALL
"""


def keyset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page of postings for each shard, with the cursor to resume from."""
    postings_df = read_table(spark, data_dir, "src_postings").select(
        _KEY, "account_id", "amount"
    )
    return batching.keyset_page(
        postings_df, _build_pending_selection(spark, data_dir), _PAGE_SIZE
    )


KEYSET_PAGE_SQL = f"""{_PENDING_SQL}
SELECT shard, posting_id, account_id, amount,
       max(posting_id) OVER (PARTITION BY shard) AS next_cursor
FROM (SELECT * FROM pending
      QUALIFY rank() OVER (PARTITION BY shard ORDER BY posting_id) <= {_PAGE_SIZE})
"""


def batch_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the postings into two shards and compute page-sized key ranges for each."""
    postings_df = read_table(spark, data_dir, "src_postings")
    return batching.batch_boundaries(
        postings_df, ShardSelection.above(_KEY, 0, shards=2), _PAGE_SIZE
    )


BATCH_BOUNDARIES_SQL = f"""
SELECT shard, batch_no, min(posting_id) AS first_key, max(posting_id) AS last_key,
       count(*) AS n_rows
FROM (SELECT posting_id, CAST(posting_id % 2 AS int) AS shard,
             (rank() OVER (PARTITION BY posting_id % 2 ORDER BY posting_id) - 1)
                 // {_PAGE_SIZE} + 1 AS batch_no
      FROM src_postings WHERE posting_id > 0)
GROUP BY ALL
"""


def key_ordered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings sorted by key and read them back with row numbers in storage order."""
    postings_df = read_table(spark, data_dir, "src_postings").select(
        _KEY, "account_id", "amount"
    )
    output_dir = output_folder(spark, "ordered_postings")
    ordering.write_key_ordered(postings_df, _KEY, output_dir)
    return ordering.read_with_row_number(spark, output_dir, postings_df.schema)


KEY_ORDERED_WRITE_SQL = """
SELECT row_number() OVER (ORDER BY posting_id) AS row_no, posting_id, account_id, amount
FROM src_postings
"""


def approx_load_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of credits per shard in an initial load from a 5% sample."""
    selection = ShardSelection.above(_KEY, 0, _SHARDS, "amount >= 0")
    postings_df = read_table(spark, data_dir, "src_postings")
    return slicing.estimate_pending(postings_df, selection, one_in=20, seed=1)


def _build_pending_selection(
    spark: SparkSession, data_dir: str, condition: str | None = None
) -> ShardSelection:
    jobs_df, tables_df = read_tables(spark, data_dir, "copy_jobs", "catalog_tables")
    targets_df = tables_df.filter(F.col("table_name") == _TARGET_NAME).selectExpr(
        "rel_id AS target_id"
    )
    cursors = get_shard_cursors(
        get_max_cursors(jobs_df).join(targets_df, "target_id", "left_semi"), _SHARDS
    )
    return ShardSelection(_KEY, _SHARDS, cursors, condition)
