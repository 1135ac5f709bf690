"""Cursor-based loads: batched, resumed by rerunning jobs, or incremental across stages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry.functions.keys import shard_for_key
from tableferry.operators.frames import create_literal_df, union_all
from tableferry.operators.ordering import get_file_key_ranges, read_key_range
from tableferry.plans.rule import Rule
from tableferry.queries.data import POSTINGS_SCHEMA, BillingMigration, read_table
from tableferry.targets.folder import LOAD_BATCH, LOAD_ID
from tableferry.workspace import save


def build_batches_with_ties_sql(key: str, n_batches: int) -> str:
    """Build DuckDB ``WITH RECURSIVE`` CTEs that split postings into ``batches`` by key."""
    return f"""
    positions AS (
        SELECT {key} AS key, CAST(sum(count(*)) OVER (ORDER BY {key}) AS bigint) AS through
        FROM src_postings WHERE {key} > 0 GROUP BY {key}
    ), cuts(batch_no, start, through) AS (
        SELECT 0, CAST(0 AS bigint), CAST(0 AS bigint)
        UNION ALL
        SELECT batch_no + 1, cuts.through,
               (SELECT coalesce(min(p.through) FILTER (p.through >= cuts.through + size),
                                max(p.through)) FROM positions p)
        FROM cuts, (SELECT ceil(count(*) / {n_batches}) AS size FROM src_postings)
        WHERE cuts.through < (SELECT max(through) FROM positions)
    ), batches AS (
        SELECT batch_no, min(key) AS first_key, max(key) AS lastseq,
               cuts.through - start AS n_rows, cuts.through AS rows_done
        FROM cuts JOIN positions p ON p.through > start AND p.through <= cuts.through
        GROUP BY batch_no, start, cuts.through
    )
    """


def batched_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts in key-ordered batches across two shards and return per-batch progress."""
    migration = BillingMigration(spark, data_dir)
    migration.add_target("accounts", "account_id bigint, holder_name string, age int")
    batch_size = migration.batch_size_for("src_accounts", 8)
    migration.load(
        [
            Rule(
                "src_accounts",
                "accounts",
                "account_id",
                shards=2,
                batch_size=batch_size,
            )
        ]
    )
    batches = migration.audit.batches()
    return batches.select(
        "shard", "batch_no", "n_rows", "lastseq", "rows_done", "rows_total"
    )


BATCHED_LOAD_SQL = """
WITH placed AS (
    SELECT account_id, CAST(account_id % 2 AS int) AS shard,
           row_number() OVER (PARTITION BY account_id % 2 ORDER BY account_id) AS place,
           count(*) OVER (PARTITION BY account_id % 2) AS rows_total,
           (SELECT (count(*) + 7) // 8 FROM src_accounts) AS size
    FROM src_accounts WHERE account_id > 0
)
SELECT shard, CAST((place - 1) // size + 1 AS int) AS batch_no, count(*) AS n_rows,
       max(account_id) AS lastseq, max(place) AS rows_done, rows_total
FROM placed GROUP BY ALL
"""


def ordered_batched_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write batches as sorted, equal-sized files and report which a June key range scan reads."""
    migration = BillingMigration(spark, data_dir)
    postings = migration.add_target("postings", POSTINGS_SCHEMA)
    key = "posting_id"
    june_key = F.when(F.col("booked_on").startswith("2024-06-"), F.col(key))
    source_df = read_table(spark, data_dir, "src_postings")
    n_rows, *key_range = source_df.agg(
        F.count("*"), F.min(june_key), F.max(june_key)
    ).first()
    batch_size, rows_per_file = (max(1, -(-n_rows // n_parts)) for n_parts in (20, 64))
    rule_options = {
        "batch_size": batch_size,
        "ordered": True,
        "rows_per_file": rows_per_file,
    }
    migration.load([Rule("src_postings", "postings", key, **rule_options)])

    file_ranges = save(
        get_file_key_ranges(postings.read_labelled(), key, LOAD_BATCH)
    ).rows
    matched_df = read_key_range(file_ranges, postings.schema, key, *key_range)
    files_read = (
        (file.rpartition(LOAD_ID)[2], True) for file in matched_df.inputFiles()
    )
    match_counts = get_file_key_ranges(matched_df, key).selectExpr(
        "file", "n_rows AS rows_found"
    )
    batch_window = Window.partitionBy(LOAD_BATCH).orderBy("file")
    return (
        file_ranges.join(match_counts, "file", "left")
        .withColumn("file", F.substring_index("file", LOAD_ID, -1))
        .join(
            create_literal_df(spark, files_read, "file string, opened boolean"),
            "file",
            "left",
        )
        .fillna({"opened": False, "rows_found": 0})
        .select(
            F.col(LOAD_BATCH).cast("int").alias("batch_no"),
            F.row_number().over(batch_window).alias("file_no"),
            *("first_key", "last_key", "n_rows", "opened", "rows_found"),
        )
    )


ORDERED_BATCHED_LOAD_SQL = f"""
WITH RECURSIVE {build_batches_with_ties_sql("posting_id", 20)}, sizes AS (
    SELECT (count(*) + 63) // 64 AS file_size,
           min(posting_id) FILTER (booked_on ^@ '2024-06-') AS lowest,
           max(posting_id) FILTER (booked_on ^@ '2024-06-') AS highest
    FROM src_postings
), placed AS (
    SELECT batch_no, posting_id, sizes.*,
           row_number() OVER (PARTITION BY batch_no ORDER BY posting_id) - 1 AS place
    FROM src_postings JOIN batches ON posting_id BETWEEN first_key AND lastseq, sizes
)
SELECT batch_no, CAST(place // file_size + 1 AS int) AS file_no, min(posting_id) AS first_key,
       max(posting_id) AS last_key, count(*) AS n_rows,
       (min(posting_id) <= highest AND max(posting_id) >= lowest) IS TRUE AS opened,
       count(*) FILTER (posting_id BETWEEN lowest AND highest) AS rows_found
FROM placed GROUP BY batch_no, file_no, lowest, highest
"""


def repeated_key_batched_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch postings by account ID, a key with many duplicates, and return per-batch progress."""
    migration = BillingMigration(spark, data_dir)
    migration.add_target("postings", POSTINGS_SCHEMA)
    batch_size = migration.batch_size_for("src_postings", 12)
    migration.load(
        [Rule("src_postings", "postings", key="account_id", batch_size=batch_size)]
    )
    batches = migration.audit.batches()
    return batches.select("batch_no", "first_key", "lastseq", "n_rows", "rows_done")


REPEATED_KEY_BATCHED_LOAD_SQL = f"""
WITH RECURSIVE {build_batches_with_ties_sql("account_id", 12)} SELECT * FROM batches
"""


def catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same refresh jobs once at mid-year and twice at year-end, returning their counters."""
    migration = BillingMigration(spark, data_dir)
    postings = migration.add_target("postings", POSTINGS_SCHEMA)
    stage = migration.plan(
        [Rule("src_postings", "postings", key="posting_id", shards=2)]
    )
    progress, snapshots = [], []
    for as_of_date in ("2024-07-01", None, None):
        migration.see_source_as_of("src_postings", as_of_date)
        jobs = migration.copy(*stage.job_ids)
        progress += [
            (j.call_no, j.shard, j.lastseq, j.rows_done, j.rows_total) for j in jobs
        ]
        snapshots.append(postings.read().withColumn("call_no", F.lit(jobs[0].call_no)))

    shard = shard_for_key("posting_id", 2).alias("shard")
    counts = (
        union_all(snapshots)
        .groupBy("call_no", shard)
        .agg(F.count("*").alias("target_rows"))
    )
    schema = (
        "call_no int, shard int, lastseq bigint, rows_done bigint, rows_total bigint"
    )
    return (
        create_literal_df(spark, progress, schema)
        .join(counts, ["call_no", "shard"], "left")
        .fillna(0)
    )


CATCH_UP_LOAD_SQL = """
WITH keyed AS (
    SELECT posting_id, posting_id % 2 AS shard, arrived_at < '2024-07-01' AS is_early
    FROM src_postings WHERE posting_id > 0
), copied AS (
    SELECT *, CASE WHEN is_early THEN 1 ELSE 2 END AS copied_by FROM keyed
    QUALIFY is_early
         OR posting_id > coalesce(max(posting_id) FILTER (is_early) OVER (PARTITION BY shard), 0)
)
SELECT call_no, calls.shard, coalesce(max(posting_id), 0) AS lastseq,
       count(posting_id) AS rows_done, count(posting_id) AS rows_total,
       count(posting_id) AS target_rows
FROM (VALUES (1, 0), (1, 1), (2, 0), (2, 1), (3, 0), (3, 1)) calls(call_no, shard)
LEFT JOIN copied ON copied.shard = calls.shard AND copied_by <= call_no
GROUP BY ALL
"""


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings one quarter per stage, starting each from the previous stage's cursors."""
    migration = BillingMigration(spark, data_dir)
    postings = migration.add_target("postings", POSTINGS_SCHEMA)
    rule = Rule("src_postings", "postings", key="posting_id", shards=4, truncate=False)
    for as_of_date in ("2024-04-01", "2024-07-01", "2024-10-01", None):
        migration.see_source_as_of("src_postings", as_of_date)
        migration.load([rule])
    lineage_df = migration.audit.trace(postings)
    return lineage_df.selectExpr(
        *postings.schema.names, "CAST(stage_id AS int) AS stage_no"
    )


INCREMENTAL_LOAD_SQL = """
SELECT posting_id, account_id, amount,
       CASE WHEN arrived_at < '2024-04-01' THEN 1 WHEN arrived_at < '2024-07-01' THEN 2
            WHEN arrived_at < '2024-10-01' THEN 3 ELSE 4 END AS stage_no
FROM src_postings WHERE posting_id > 0
QUALIFY posting_id > coalesce(max(posting_id) OVER (
    PARTITION BY posting_id % 4 ORDER BY stage_no
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
"""


def resharded_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings with two shards up to mid-year, then continue with three."""
    migration = BillingMigration(spark, data_dir)
    postings = migration.add_target("postings", POSTINGS_SCHEMA)
    rule = Rule("src_postings", "postings", key="posting_id", truncate=False)
    for as_of_date, shards in (("2024-07-01", 2), (None, 3)):
        migration.see_source_as_of("src_postings", as_of_date)
        migration.load([replace(rule, shards=shards)])
    lineage_df = migration.audit.trace(postings)
    return lineage_df.selectExpr(
        *postings.schema.names, "CAST(stage_id AS int) AS stage_no", "shard"
    )


RESHARDED_INCREMENTAL_LOAD_SQL = """
WITH early AS (SELECT * FROM src_postings WHERE posting_id > 0 AND arrived_at < '2024-07-01')
SELECT posting_id, account_id, amount, 1 AS stage_no, CAST(posting_id % 2 AS int) AS shard
FROM early
UNION ALL
SELECT posting_id, account_id, amount, 2, CAST(posting_id % 3 AS int)
FROM src_postings WHERE posting_id > (SELECT coalesce(max(posting_id), 0) FROM early)
"""
