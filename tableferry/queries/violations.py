"""Queries that find billing source rows that would violate target constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators import violations
from tableferry.operators.columns import assignment_cast
from tableferry.operators.constraints import (
    Check,
    Fits,
    ForeignKey,
    NotNull,
    ValidationContext,
    Unique,
)
from tableferry.operators.frames import as_schema, union_all
from tableferry.queries.data import read_table, read_tables

_REQUIRED_COLUMNS = ("holder_name", "age", "branch_no", "address", "tag_list")
_CHECKS = {
    "amount_not_negative": "amount >= 0",
    "units_positive": "units > 0",
    "known_channel": "channel IN ('card', 'web', 'wire', 'desk', 'fee')",
}
_ACCOUNT_FOREIGN_KEY = ForeignKey(
    "account_exists", ["account_id"], "accounts", ["account_id"]
)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null value in an account's required columns."""
    accounts = read_table(spark, data_dir, "src_accounts")
    violations_df = violations.find_row_violations(
        accounts, [NotNull(name, name) for name in _REQUIRED_COLUMNS]
    )
    return violations_df.selectExpr("account_id", "constraint_name AS column_name")


NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT account_id, '{name}' AS column_name FROM src_accounts WHERE {name} IS NULL"
    for name in _REQUIRED_COLUMNS
)


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for which a CHECK constraint is false, by posting ID and constraint."""
    postings = read_table(spark, data_dir, "src_postings")
    return (
        violations.find_row_violations(
            postings, [Check(*check) for check in _CHECKS.items()]
        )
        .groupBy("posting_id", F.col("constraint_name").alias("check_name"))
        .agg(F.count("*").alias("n_rows"))
    )


CHECK_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT posting_id, '{name}' AS check_name, count(*) AS n_rows
        FROM src_postings WHERE NOT ({condition}) GROUP BY posting_id"""
    for name, condition in _CHECKS.items()
)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account IDs, member numbers and posting IDs that a load would duplicate."""
    accounts, postings, target_accounts = read_tables(
        spark, data_dir, "src_accounts", "src_postings", "dst_accounts"
    )
    unique_checks = [
        (accounts, Unique("accounts_pk", ["account_id"]), target_accounts),
        (accounts, Unique("accounts_member", ["member_no"]), None),
        (postings, Unique("postings_pk", ["posting_id"]), None),
    ]
    return union_all(
        violations.find_unique_violations(source_df, constraint, target_df).select(
            F.lit(constraint.name).alias("constraint_name"),
            F.col(constraint.columns[0]).alias("key_value"),
            "n_incoming",
            "in_target",
        )
        for source_df, constraint, target_df in unique_checks
    )


UNIQUE_VIOLATIONS_SQL = """
SELECT * FROM (
    SELECT 'accounts_pk' AS constraint_name, account_id AS key_value, count(*) AS n_incoming,
           account_id IN (SELECT account_id FROM dst_accounts) AS in_target
    FROM src_accounts GROUP BY account_id
    UNION ALL
    SELECT 'accounts_member', member_no, count(*), false FROM src_accounts GROUP BY member_no
    UNION ALL
    SELECT 'postings_pk', posting_id, count(*), false FROM src_postings GROUP BY posting_id
) WHERE key_value IS NOT NULL AND (n_incoming > 1 OR in_target)
"""


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose account is not in the target, flagging whether it is in the source."""
    postings, target_accounts, source_accounts = read_tables(
        spark, data_dir, "src_postings", "dst_accounts", "src_accounts"
    )
    orphans = violations.foreign_key_violations(
        postings,
        _ACCOUNT_FOREIGN_KEY,
        parent=target_accounts,
        parent_source=source_accounts,
    )
    return orphans.select("posting_id", "account_id", "in_source")


FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT posting_id, account_id, account_id IN (SELECT account_id FROM src_accounts) AS in_source
FROM src_postings
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM dst_accounts)
"""


def preflight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that would violate each target constraint, without loading them."""
    postings, accounts = read_tables(spark, data_dir, "src_postings", "src_accounts")
    constraints = [
        NotNull("amount_required", "amount"),
        Check("amount_not_negative", "amount >= 0"),
        Fits("units_fit", "units"),
        Fits("memo_fits", "memo"),
        Unique("posting_unique", ["posting_id"]),
        _ACCOUNT_FOREIGN_KEY,
    ]
    coerced = assignment_cast(postings, as_schema("units smallint, memo varchar(200)"))
    context = ValidationContext(parents={"accounts": accounts})
    return violations.count_violations(coerced, constraints, "posting_id", context)


PREFLIGHT_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS constraint_name, count(*) AS n_checked,
               count(*) FILTER (is_broken) AS n_violations,
               min(posting_id) FILTER (is_broken) AS first_key
        FROM (SELECT posting_id, {violation_condition} AS is_broken FROM src_postings)"""
    for name, violation_condition in {
        "amount_required": "amount IS NULL",
        "amount_not_negative": "amount < 0",
        "units_fit": "units NOT BETWEEN -32768 AND 32767",
        "memo_fits": "length(rtrim(memo, ' ')) > 200",
        "posting_unique": "count(*) OVER (PARTITION BY posting_id) > 1",
        "account_exists": """account_id IS NOT NULL
            AND account_id NOT IN (SELECT account_id FROM src_accounts)""",
    }.items()
)
