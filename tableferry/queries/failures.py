"""Jobs that exercise load failure handling: rollback, failure isolation and recovery."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType

from tableferry.errors import FerryError, JobsFailed
from tableferry.functions.keys import shard_for_key
from tableferry.history.calls import summarize_job_runs
from tableferry.loading.drill import interrupt_before_step
from tableferry.operators.constraints import ForeignKey, NotNull
from tableferry.operators.frames import as_schema, union_all
from tableferry.plans.rule import Rule
from tableferry.queries.data import POSTINGS_SCHEMA, SCHEMAS, BillingMigration
from tableferry.queries.increments import build_batches_with_ties_sql

_NULL_ON_OVERFLOW_TEMPLATE = "try_cast(%I AS smallint)"

_UNITS_OVERFLOW_SQL = "units NOT BETWEEN -32768 AND 32767"
_FIRST_OVERFLOW_SQL = f"""
(SELECT min(posting_id) FROM src_postings WHERE posting_id > 0 AND {_UNITS_OVERFLOW_SQL})
"""


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a batched refresh at its two critical steps, then resume it to completion.

    Each run recovers its state from the ledger and the target alone, as a new process would.
    """
    migration = BillingMigration(spark, data_dir)
    target = migration.add_target("postings", f"{POSTINGS_SCHEMA}, memo string")
    batch_size = migration.batch_size_for("src_postings", 8)
    rule = Rule(
        "src_postings", "postings", key="posting_id", shards=2, batch_size=batch_size
    )
    job_ids = migration.plan([rule]).job_ids
    interrupt_before_step(migration, job_ids, "open_batch", occurrence=2)
    interrupt_before_step(migration, job_ids, "batch")
    ledger_row_count = sum(job.rows_done for job in migration.copy(*job_ids))
    target_df = target.read()
    if ledger_row_count != target_df.count():
        raise FerryError(
            f"the ledger counts {ledger_row_count} rows, which the target does not hold"
        )
    return target_df


RESUME_INTERRUPTED_LOAD_SQL = """
SELECT posting_id, account_id, amount, memo FROM src_postings WHERE posting_id > 0
"""


def failed_batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``units`` as smallint until a batch overflows, and return the committed rows."""
    migration = BillingMigration(spark, data_dir)
    target = migration.add_target("units", "posting_id bigint, units smallint")
    batch_size = migration.batch_size_for("src_postings", 10)
    stage = migration.plan(
        [Rule("src_postings", "units", key="posting_id", batch_size=batch_size)]
    )
    try:
        (job,) = migration.copy(*stage.job_ids)
    except JobsFailed as exc:
        (job,) = exc.jobs
    return migration.audit.trace(target).select(
        "posting_id",
        "units",
        "batch_no",
        F.lit(job.job_state).alias("job_state"),
        F.lit(job.lastseq).cast("bigint").alias("lastseq"),
    )


FAILED_BATCH_ROLLBACK_SQL = f"""
WITH RECURSIVE {build_batches_with_ties_sql("posting_id", 10)}
SELECT posting_id, CAST(units AS smallint) AS units, batch_no,
       CASE WHEN {_FIRST_OVERFLOW_SQL} IS NULL THEN 'completed' ELSE 'failed' END AS job_state,
       max(posting_id) OVER () AS lastseq
FROM src_postings JOIN batches ON posting_id BETWEEN first_key AND batches.lastseq
WHERE (batches.lastseq >= {_FIRST_OVERFLOW_SQL}) IS NOT TRUE
"""


def retry_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry a failed job after adding a template that converts overflowing ``units`` to null."""
    migration = BillingMigration(spark, data_dir)
    target = migration.add_target(
        "units", "posting_id bigint, amount decimal(14,2), units smallint"
    )
    batch_size = migration.batch_size_for("src_postings", 6)
    stage = migration.plan(
        [Rule("src_postings", "units", key="posting_id", batch_size=batch_size)]
    )
    with suppress(JobsFailed):
        migration.copy(*stage.job_ids)
    migration.set_templates("src_postings", units=_NULL_ON_OVERFLOW_TEMPLATE)
    migration.copy(*stage.job_ids)
    return migration.audit.trace(target).select(*target.schema.names, "call_no")


RETRY_AFTER_REPAIR_SQL = f"""
WITH RECURSIVE {build_batches_with_ties_sql("posting_id", 6)}
SELECT posting_id, amount, try_cast(units AS smallint) AS units,
       CASE WHEN lastseq >= {_FIRST_OVERFLOW_SQL} THEN 2 ELSE 1 END AS call_no
FROM src_postings JOIN batches ON posting_id BETWEEN first_key AND lastseq
"""


def shard_failure_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``units`` as smallint in four shards; only the shards that overflow fail."""
    migration = BillingMigration(spark, data_dir)
    target = migration.add_target(
        "units", "posting_id bigint, account_id bigint, units smallint"
    )
    stage = migration.plan([Rule("src_postings", "units", key="posting_id", shards=4)])
    migration.run(stage.stage_id)
    target_state_df = migration.report().selectExpr(
        "target_id", "job_state AS target_state"
    )
    row_counts_df = (
        target.read().groupBy(shard_for_key("posting_id", 4).alias("shard")).count()
    )
    jobs_df = (
        migration.audit.jobs()
        .join(target_state_df, "target_id")
        .join(row_counts_df, "shard", "left")
    )
    return jobs_df.selectExpr(
        "shard",
        "job_state",
        "rows_total",
        "nvl(count, 0) AS rows_done",
        "lastseq",
        "target_state",
    )


SHARD_FAILURE_ISOLATION_SQL = f"""
WITH shards AS (
    SELECT shard, count(posting_id) AS rows_total, coalesce(max(posting_id), 0) AS highest,
           count(*) FILTER ({_UNITS_OVERFLOW_SQL}) > 0 AS fails
    FROM (VALUES (0), (1), (2), (3)) numbers(shard)
    LEFT JOIN src_postings ON posting_id > 0 AND posting_id % 4 = shard
    GROUP BY shard
)
SELECT shard, IF(fails, 'failed', 'completed') AS job_state, rows_total,
       IF(fails, 0, rows_total) AS rows_done, IF(fails, 0, highest) AS lastseq,
       IF(bool_or(fails) OVER (), 'failed', 'completed') AS target_state
FROM shards
"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the shards that overflowed, then reconstruct the run history from the load's ledger."""
    migration = BillingMigration(spark, data_dir)
    migration.add_target("units", "posting_id bigint, units smallint")
    stage = migration.plan([Rule("src_postings", "units", key="posting_id", shards=4)])
    failed_jobs = migration.run(stage.stage_id).failed_jobs
    migration.set_templates("src_postings", units=_NULL_ON_OVERFLOW_TEMPLATE)
    migration.copy(*(job.job_id for job in failed_jobs))
    job_shards_df = migration.audit.planned_jobs().select("job_id", "shard")
    runs_df = summarize_job_runs(migration.audit.commits()).join(
        job_shards_df, "job_id"
    )
    return runs_df.select("shard", "call_no", "n_batches", "rows_copied", "outcome")


LOAD_AUDIT_SQL = f"""
WITH shards AS ({SHARD_FAILURE_ISOLATION_SQL})
SELECT shard, 1 AS call_no, CAST(rows_done > 0 AS bigint) AS n_batches, rows_done AS rows_copied,
       job_state AS outcome
FROM shards
UNION ALL
SELECT shard, 2, 1, rows_total, 'completed' FROM shards WHERE job_state = 'failed'
"""


def table_failure_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load five tables in priority order, three of which can fail for different reasons."""
    migration = BillingMigration(spark, data_dir)
    narrow_age_schema = as_schema(SCHEMAS["src_accounts"])
    narrow_age_schema["age"].dataType = ShortType()
    migration.add_target(
        "names", SCHEMAS["src_accounts"], [NotNull("has_name", "holder_name")]
    )
    migration.add_target("ages", narrow_age_schema)
    migration.add_target("review", SCHEMAS["src_logins"])
    migration.add_target("postings", SCHEMAS["src_postings"])
    migration.add_target("logins", SCHEMAS["src_logins"])
    rules = [
        Rule("src_accounts", "names", key="account_id", priority=100),
        Rule("src_accounts", "ages", key="account_id", priority=1),
        Rule("src_logins", "review", priority=2, condition="reviewed_by IS NULL"),
        Rule("src_postings", "postings", key="posting_id", priority=20),
        Rule("src_logins", "logins", priority=200),
    ]
    migration.run(migration.plan(rules).stage_id, workers=len(rules))
    run_order_window = Window.partitionBy("stage_id").orderBy("started_at", "job_id")
    row_counts_df = union_all(
        target.read().select(
            F.lit(name).alias("target_id"), F.count("*").alias("n_stored")
        )
        for name, target in migration.tables.targets.items()
    )
    return row_counts_df.join(migration.audit.jobs(), "target_id").select(
        F.col("target_id").alias("target_name"),
        F.row_number().over(run_order_window).alias("run_order"),
        "job_state",
        "rows_total",
        F.col("n_stored").alias("rows_done"),
        F.col("error_code").alias("error_kind"),
    )


TABLE_FAILURE_ISOLATION_SQL = """
WITH outcomes(target_name, run_order, rows_total, error_kind) AS (
    SELECT 'ages', 1, count(*), IF(bool_or(age NOT BETWEEN -32768 AND 32767), 'overflow', NULL)
    FROM src_accounts WHERE account_id > 0
    UNION ALL SELECT 'review', 2, NULL, 'bad_filter'
    UNION ALL SELECT 'postings', 3, count(*), NULL FROM src_postings WHERE posting_id > 0
    UNION ALL SELECT 'names', 4, count(*), IF(bool_or(holder_name IS NULL), 'missing_value', NULL)
    FROM src_accounts WHERE account_id > 0
    UNION ALL SELECT 'logins', 5, count(*), NULL FROM src_logins
)
SELECT target_name, run_order, IF(error_kind IS NULL, 'completed', 'failed') AS job_state,
       rows_total, IF(error_kind IS NULL, rows_total, 0) AS rows_done, error_kind
FROM outcomes
"""


def referenced_parent_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to refresh the accounts before and after dropping a foreign key that references them."""
    migration = BillingMigration(spark, data_dir)
    accounts_target = migration.add_stale_accounts("accounts")
    foreign_key = ForeignKey(
        "posting_has_account", ["account_id"], "accounts", ["account_id"]
    )
    postings_target = migration.add_target("postings", POSTINGS_SCHEMA, [foreign_key])

    def refresh_accounts() -> DataFrame:
        stage = migration.plan([Rule("src_accounts", "accounts", key="account_id")])
        (job,) = migration.run(stage.stage_id).jobs
        return accounts_target.read().select(
            F.lit(stage.stage_id).alias("stage_no"),
            F.lit(job.job_state).alias("job_state"),
            F.lit(job.rows_total).cast("bigint").alias("rows_total"),
            F.lit(job.rows_done).cast("bigint").alias("rows_done"),
            F.count("*").alias("target_rows"),
            F.max("account_id").alias("highest_key"),
        )

    failed_refresh_df = refresh_accounts()
    postings_target.drop_constraint(foreign_key.name)
    return union_all([failed_refresh_df, refresh_accounts()])


REFERENCED_PARENT_REFRESH_SQL = """
SELECT 1 AS stage_no, 'failed' AS job_state, NULL AS rows_total, 0 AS rows_done,
       count(*) AS target_rows, max(account_id) AS highest_key
FROM dst_accounts
UNION ALL
SELECT 2, 'completed', count(*), count(*), count(*), max(account_id)
FROM src_accounts WHERE account_id > 0
"""
