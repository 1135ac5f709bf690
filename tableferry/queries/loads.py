"""Loads with one batch per shard: refreshes and appends, with optional filters or conversions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.conversions import (
    LEGACY_DATE_TEMPLATE,
    valid_boolean_condition,
)
from tableferry.functions.keys import shard_for_key, shard_value
from tableferry.operators.constraints import Check
from tableferry.operators.frames import union_all
from tableferry.plans.rule import Rule
from tableferry.queries.data import (
    ACCOUNTS_SCHEMA,
    POSTINGS_SCHEMA,
    SCHEMAS,
    BillingMigration,
)

BOOKED_DATE_SQL = """
CASE WHEN booked_on = '0000-00-00' THEN DATE '1970-01-01'
     WHEN regexp_full_match(booked_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND booked_on >= '0001'
     THEN try_cast(booked_on AS date) END
"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite stale accounts with current ones. Rerunning the jobs is idempotent."""
    migration = BillingMigration(spark, data_dir)
    accounts = migration.add_stale_accounts("accounts")
    stage = migration.load(
        [Rule("src_accounts", "accounts", key="account_id", shards=2)]
    )
    migration.copy(*stage.job_ids)
    return accounts.read()


FULL_REFRESH_SQL = """
SELECT account_id, holder_name, credit_limit, branch_no FROM src_accounts WHERE account_id > 0
"""


def keyless_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the keyless logins table, then refresh it with only retried or failed logins."""
    migration = BillingMigration(spark, data_dir)
    logins = migration.add_target("logins", SCHEMAS["src_logins"])
    rule = Rule("src_logins", "logins")
    migration.load([rule])
    migration.load([replace(rule, condition="attempts > 1 OR outcome <> 'ok'")])
    return logins.read()


KEYLESS_REFRESH_SQL = """
SELECT account_id, logged_at, terminal, outcome, attempts
FROM src_logins WHERE attempts > 1 OR outcome <> 'ok'
"""


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all current accounts to the target, leaving its stale rows unchanged."""
    migration = BillingMigration(spark, data_dir)
    accounts = migration.add_stale_accounts("accounts")
    migration.load([Rule("src_accounts", "accounts", truncate=False)])
    return accounts.read()


APPEND_LOAD_SQL = """
SELECT account_id, holder_name, credit_limit, branch_no FROM dst_accounts
UNION ALL
SELECT account_id, holder_name, credit_limit, branch_no FROM src_accounts
"""


def filtered_sharded_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load credits in two shards into a target whose check constraint rejects negative amounts."""
    migration = BillingMigration(spark, data_dir)
    is_credit = "amount >= 0"
    credits = migration.add_target(
        "credits", POSTINGS_SCHEMA, [Check("is_credit", is_credit)]
    )
    migration.load(
        [Rule("src_postings", "credits", "posting_id", shards=2, condition=is_credit)]
    )
    return credits.read().withColumn("shard", shard_for_key("posting_id", 2))


FILTERED_SHARDED_LOAD_SQL = """
SELECT posting_id, account_id, amount, CAST(posting_id % 2 AS int) AS shard
FROM src_postings WHERE posting_id > 0 AND amount >= 0
"""


def converted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings, parsing legacy date strings and reordering columns to match the target."""
    migration = BillingMigration(spark, data_dir)
    migration.set_templates("src_postings", booked_on=LEGACY_DATE_TEMPLATE)
    schema = "posting_id bigint, memo string, booked_on date, amount decimal(14,2)"
    postings = migration.add_target("postings", schema)
    migration.load([Rule("src_postings", "postings")])
    return postings.read()


CONVERTED_LOAD_SQL = f"""
SELECT posting_id, memo, {BOOKED_DATE_SQL} AS booked_on, amount FROM src_postings
"""


def boolean_columns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load account flags as booleans, skipping rows where ``is_active`` cannot be parsed."""
    migration = BillingMigration(spark, data_dir)
    flags = migration.add_target(
        "flags", "account_id bigint, is_active boolean, paperless boolean"
    )
    migration.load(
        [Rule("src_accounts", "flags", condition=valid_boolean_condition("is_active"))]
    )
    return flags.read()


BOOLEAN_COLUMNS_LOAD_SQL = """
WITH spelled AS (
    SELECT *, lower(trim(is_active, ' ' || chr(9) || chr(10) || chr(13))) AS word FROM src_accounts
), read AS (
    SELECT account_id, word, paperless <> 0 AS paperless,
           CASE WHEN word = '' THEN NULL
                WHEN word IN ('1', 'on') OR prefix('true', word) OR prefix('yes', word) THEN true
                WHEN word IN ('0', 'of', 'off') OR prefix('false', word) OR prefix('no', word)
                THEN false END AS flag
    FROM spelled
)
SELECT account_id, flag AS is_active, paperless FROM read WHERE word IS NULL OR flag IS NOT NULL
"""


def whole_key_range_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts without a starting cursor so that zero and negative IDs are included."""
    migration = BillingMigration(spark, data_dir)
    accounts = migration.add_target("accounts", ACCOUNTS_SCHEMA)
    rule = Rule(
        "src_accounts", "accounts", key="account_id", shards=3, start_after=None
    )
    cursors = {job.shard: job.lastseq for job in migration.load([rule]).jobs}
    return accounts.read().withColumns(
        {
            "shard": shard_for_key(rule.key, rule.shards),
            "lastseq": shard_value(rule.key, rule.shards, cursors),
        }
    )


WHOLE_KEY_RANGE_LOAD_SQL = """
SELECT *, max(account_id) OVER (PARTITION BY shard) AS lastseq
FROM (SELECT account_id, holder_name, credit_limit, branch_no,
             CAST((account_id % 3 + 3) % 3 AS int) AS shard
      FROM src_accounts)
"""


def fan_out_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out postings to the recent, history and debits targets in a single stage."""
    migration = BillingMigration(spark, data_dir)
    is_recent = "arrived_at >= TIMESTAMP_NTZ '2024-10-01'"
    target_specs = {
        "recent": (POSTINGS_SCHEMA, is_recent),
        "history": ("posting_id bigint, amount decimal(14,2)", f"NOT {is_recent}"),
        "debits": (POSTINGS_SCHEMA, "amount < 0"),
    }
    targets = {
        name: migration.add_target(name, schema)
        for name, (schema, _) in target_specs.items()
    }
    rules = [
        Rule("src_postings", name, key="posting_id", condition=condition)
        for name, (_, condition) in target_specs.items()
    ]
    migration.load(rules, workers=len(rules))
    return union_all(
        target.read().select(F.lit(name).alias("target_name"), "*")
        for name, target in targets.items()
    )


FAN_OUT_LOAD_SQL = """
WITH keyed AS (SELECT * FROM src_postings WHERE posting_id > 0)
SELECT 'recent' AS target_name, posting_id, account_id, amount
FROM keyed WHERE arrived_at >= '2024-10-01'
UNION ALL SELECT 'history', posting_id, NULL, amount FROM keyed WHERE arrived_at < '2024-10-01'
UNION ALL SELECT 'debits', posting_id, account_id, amount FROM keyed WHERE amount < 0
"""
