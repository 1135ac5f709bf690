"""Loads that enforce target constraints by quarantining invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.graphs.ancestry import ROOTED
from tableferry.loading.fitting import REASON_COLUMN, build_quarantine_schema
from tableferry.loading.hierarchy import load_hierarchy
from tableferry.operators.constraints import Check, Fits, ForeignKey, NotNull, Unique
from tableferry.operators.frames import create_literal_df, union_all
from tableferry.plans.rule import Rule
from tableferry.queries.data import SCHEMAS, BillingMigration, read_table


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid accounts, quarantine the rest and return each account's validation result."""
    migration = BillingMigration(spark, data_dir)
    members = migration.add_target(
        "members",
        """account_id bigint, member_no bigint, holder_name string NOT NULL, age smallint,
        credit_limit decimal(14,4)""",
        [
            NotNull("missing_name", "holder_name"),
            Fits("age_overflow", "age"),
            Check("negative_limit", "credit_limit >= 0"),
            Unique("repeated_member", ["member_no"], keep_lowest=["account_id"]),
        ],
    )
    rejects = migration.add_target(
        "rejects", build_quarantine_schema(SCHEMAS["src_accounts"])
    )
    migration.load([Rule("src_accounts", "members", quarantine="rejects")])
    combined_df = union_all([members.read(), rejects.read()])
    return combined_df.selectExpr(
        "account_id", "member_no", f"nvl({REASON_COLUMN}, 'loaded') AS verdict"
    )


QUARANTINE_LOAD_SQL = """
WITH judged AS (
    SELECT account_id, member_no,
           CASE WHEN holder_name IS NULL THEN 'missing_name'
                WHEN age NOT BETWEEN -32768 AND 32767 THEN 'age_overflow'
                WHEN credit_limit < 0 THEN 'negative_limit' END AS fault
    FROM src_accounts
)
SELECT account_id, member_no,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN member_no IS NOT NULL
             AND account_id > min(account_id) OVER (PARTITION BY member_no, fault)
            THEN 'repeated_member' ELSE 'loaded' END AS verdict
FROM judged
"""


def parent_child_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts with a non-negative limit, then postings and logins, quarantining orphans."""
    migration = BillingMigration(spark, data_dir)
    migration.add_target("accounts", SCHEMAS["src_accounts"])
    account_fk = ForeignKey("orphan", ["account_id"], "accounts", ["account_id"])
    # A table referenced by a foreign key cannot be truncated, and this one is already empty.
    rules = [
        Rule("src_accounts", "accounts", truncate=False, condition="credit_limit >= 0")
    ]
    for source, target in (("src_postings", "postings"), ("src_logins", "logins")):
        migration.add_target(target, SCHEMAS[source], [account_fk])
        migration.add_target(
            f"orphaned_{target}", build_quarantine_schema(SCHEMAS[source])
        )
        rules.append(Rule(source, target, priority=2, quarantine=f"orphaned_{target}"))
    migration.load(rules, workers=2)

    def tag_rows(df: DataFrame, rule: Rule, is_stored: bool) -> DataFrame:
        account_expr = "account_id" if is_stored else "NULL AS account_id"
        target_name_expr = f"'{rule.target}' AS target_name"
        return df.selectExpr(
            target_name_expr, account_expr, f"{is_stored} AS is_stored"
        )

    source_dfs = [
        tag_rows(read_table(spark, data_dir, rule.source), rule, False)
        for rule in rules
    ]
    target_dfs = [
        tag_rows(migration.tables.target(rule.target).read(), rule, True)
        for rule in rules
    ]
    counts = (
        union_all(source_dfs + target_dfs)
        .groupBy("target_name")
        .agg(
            F.expr("count_if(NOT is_stored) AS n_source"),
            F.expr("count_if(is_stored) AS n_loaded"),
            F.expr("count_if(NOT is_stored) - count_if(is_stored) AS n_left_out"),
            F.expr("count(DISTINCT account_id) AS n_accounts"),
        )
    )
    target_names = create_literal_df(
        spark, [(rule.target,) for rule in rules], "target_name string"
    )
    return target_names.join(counts, "target_name", "left").fillna(0)


PARENT_CHILD_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{target}' AS target_name, count(*) AS n_source,
               count(*) FILTER (is_loaded) AS n_loaded, n_source - n_loaded AS n_left_out,
               count(DISTINCT account_id) FILTER (is_loaded) AS n_accounts
        FROM (SELECT account_id, account_id IS NULL OR account_id IN (
                  SELECT account_id FROM src_accounts WHERE credit_limit >= 0) AS is_loaded
              FROM src_{target})""" for target in ("accounts", "postings", "logins")
)


def self_reference_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts whose parent chain reaches a root and quarantine the rest."""
    migration = BillingMigration(spark, data_dir)
    schema = "account_id bigint, parent_id bigint, holder_name string"
    migration.add_target("accounts", schema)
    migration.add_target("unrooted", build_quarantine_schema(schema))
    ancestry = load_hierarchy(
        migration,
        "src_accounts",
        "accounts",
        "unrooted",
        key="account_id",
        parent="parent_id",
    )
    return ancestry.selectExpr(
        "node AS account_id",
        f"IF(fate = '{ROOTED}', 'loaded', fate) AS verdict",
        "root AS root_id",
        "CAST(depth AS int) AS wave",
    )


SELF_REFERENCE_LOAD_SQL = """
WITH RECURSIVE descent(account_id, verdict, root_id, wave) AS (
    (SELECT account_id, 'loaded', account_id, 0 FROM src_accounts
     WHERE coalesce(parent_id, account_id) = account_id
     UNION ALL
     SELECT account_id, 'orphan', NULL, NULL FROM src_accounts
     WHERE parent_id NOT IN (SELECT account_id FROM src_accounts))
    UNION ALL
    SELECT child.account_id, verdict, root_id, wave + 1
    FROM src_accounts child JOIN descent ON child.parent_id = descent.account_id
    WHERE child.parent_id <> child.account_id
)
SELECT account_id, coalesce(verdict, 'circle') AS verdict, root_id, wave
FROM src_accounts LEFT JOIN descent USING (account_id)
"""
