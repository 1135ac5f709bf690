"""Jobs that detect and repair drift from cursor-based loads: late rows, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.keys import MIN_KEY
from tableferry.loading import repair
from tableferry.operators import reconcile
from tableferry.operators.frames import union_all
from tableferry.plans.rule import Rule
from tableferry.queries.data import BillingMigration, read_table, read_tables
from tableferry.targets.folder import LOAD_ID

_ACCOUNTS_RULE = Rule("src_accounts", "accounts", key="account_id")
_KEY_COLUMNS_BY_TABLE = {"src_accounts": "account_id", "src_postings": "posting_id"}
_RANGE_WIDTH = 100
_CURSOR_SQL = "(SELECT coalesce(max(account_id), 0) FROM dst_accounts)"


def missed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account and posting keys that a nightly incremental load would miss."""
    arrivals_df = union_all(
        read_table(spark, data_dir, table).selectExpr(
            f"'{table}' AS table_name",
            f"{key} AS key_value",
            "date(arrived_at) AS arrived_on",
        )
        for table, key in _KEY_COLUMNS_BY_TABLE.items()
    )
    return reconcile.find_keys_missed_by_nightly_load(arrivals_df)


MISSED_ROWS_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{table}' AS table_name, {key} AS key_value,
               CAST(arrived_at AS date) AS arrived_on,
               greatest(0, max({key}) OVER (
                   ORDER BY CAST(arrived_at AS date) - DATE '1970-01-01'
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS cursor_met,
               IF({key} <= 0, 'not_positive', 'late') AS reason
        FROM {table} QUALIFY {key} <= cursor_met"""
    for table, key in _KEY_COLUMNS_BY_TABLE.items()
)


def missed_rows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stale target with missing accounts whose key is at or below its cursor."""
    migration = BillingMigration(spark, data_dir)
    target = migration.add_stale_accounts("accounts")
    backfill_result = repair.backfill(migration, _ACCOUNTS_RULE)
    is_backfilled = (F.col(LOAD_ID) == backfill_result.load_id).alias("backfilled")
    return target.read_labelled().select(*target.schema.names, is_backfilled)


MISSED_ROWS_BACKFILL_SQL = f"""
SELECT account_id, holder_name, credit_limit, branch_no, false AS backfilled FROM dst_accounts
UNION ALL
SELECT account_id, holder_name, credit_limit, branch_no, true FROM src_accounts
WHERE account_id <= {_CURSOR_SQL} AND account_id NOT IN (SELECT account_id FROM dst_accounts)
"""


def source_target_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that differ between source and target, with the type of difference."""
    source_df, target_df = read_tables(spark, data_dir, "src_accounts", "dst_accounts")
    return reconcile.diff_tables(source_df, target_df, "account_id")


SOURCE_TARGET_DIFF_SQL = f"""
SELECT account_id, 'changed' AS difference,
       concat_ws(',', IF(s.branch_no IS DISTINCT FROM t.branch_no, 'branch_no', NULL),
                 IF(s.credit_limit IS DISTINCT FROM t.credit_limit, 'credit_limit', NULL),
                 IF(s.holder_name IS DISTINCT FROM t.holder_name, 'holder_name', NULL))
           AS changed_columns
FROM src_accounts s JOIN dst_accounts t USING (account_id) WHERE changed_columns <> ''
UNION ALL
SELECT account_id, 'deleted', NULL FROM dst_accounts ANTI JOIN src_accounts USING (account_id)
UNION ALL
SELECT account_id, IF(account_id > {_CURSOR_SQL}, 'pending', 'missed'), NULL
FROM src_accounts ANTI JOIN dst_accounts USING (account_id)
"""


def range_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target checksums for each account ID range, without a join."""
    source_df, target_df = read_tables(spark, data_dir, "src_accounts", "dst_accounts")
    return reconcile.compare_range_checksums(
        source_df, target_df, "account_id", _RANGE_WIDTH
    )


RANGE_CHECKSUM_AUDIT_SQL = f"""
WITH compared AS (
    SELECT CAST(account_id AS hugeint) AS id, s.account_id AS in_source, t.account_id AS in_target,
           difference
    FROM src_accounts s FULL JOIN dst_accounts t USING (account_id)
    LEFT JOIN ({SOURCE_TARGET_DIFF_SQL}) USING (account_id)
)
SELECT CAST(greatest(id - (id % {_RANGE_WIDTH} + {_RANGE_WIDTH}) % {_RANGE_WIDTH}, {MIN_KEY})
            AS bigint) AS range_start,
       count(in_source) AS n_source, count(in_target) AS n_target, count(difference) = 0 AS is_equal
FROM compared GROUP BY range_start
"""


def drift_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source accounts into the stale target and return each row with its merge action."""
    migration = BillingMigration(spark, data_dir)
    target = migration.add_stale_accounts("accounts")
    repair.merge(migration, _ACCOUNTS_RULE)
    return target.read_labelled().selectExpr(
        *target.schema.names, f"{LOAD_ID} AS merge_action"
    )


DRIFT_REPAIR_MERGE_SQL = f"""
SELECT account_id, holder_name, credit_limit, branch_no,
       CASE WHEN difference IS NULL THEN 'kept' WHEN difference = 'changed' THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM src_accounts LEFT JOIN ({SOURCE_TARGET_DIFF_SQL}) USING (account_id)
"""
