"""Source profiling queries for choosing keys, shard counts, key ranges and target types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import profiling
from tableferry.queries.data import (
    BILLING_SOURCES,
    read_with_inferred_schemas,
    read_table,
)

_KEYLESS_TABLES = (*BILLING_SOURCES, "orders", "lineitem")


def _build_unpivot_sql(tables: tuple[str, ...]) -> str:
    """Build DuckDB SQL that unpivots tables to string values with their column position and type."""
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, name AS column_name, cid, type, found, cell
        FROM (SELECT CAST(COLUMNS(*) AS varchar) FROM {table})
             UNPIVOT INCLUDE NULLS (cell FOR found IN (COLUMNS(*)))
        RIGHT JOIN pragma_table_info('{table}') ON name = found
        """ for table in tables)


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find integer candidate keys in five tables that have no declared key."""
    return profiling.discover_keys(
        read_with_inferred_schemas(spark, data_dir, _KEYLESS_TABLES)
    )


KEY_DISCOVERY_SQL = f"""
WITH counted AS (
    SELECT table_name, column_name, cid, count(found) AS n_rows, n_rows - count(cell) AS n_nulls,
           count(DISTINCT cell) AS n_distinct, n_rows > 0 AND n_distinct = n_rows AS is_candidate
    FROM ({_build_unpivot_sql(_KEYLESS_TABLES)})
    WHERE type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')
    GROUP BY ALL
)
SELECT * EXCLUDE (cid),
       cid IS NOT DISTINCT FROM min(cid) FILTER (is_candidate) OVER (PARTITION BY table_name)
           AS is_chosen
FROM counted
"""


def column_fit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the narrowest target type for each integer and string column in the billing sources."""
    return profiling.profile_column_types(
        read_with_inferred_schemas(spark, data_dir, BILLING_SOURCES)
    )


COLUMN_FIT_PROFILE_SQL = f"""
WITH sizes AS (
    SELECT *, CASE WHEN type = 'VARCHAR' THEN length(cell) ELSE CAST(cell AS bigint) END AS size
    FROM ({_build_unpivot_sql(BILLING_SOURCES)})
    WHERE type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'VARCHAR')
)
SELECT table_name, column_name, count(found) - count(size) AS n_nulls, min(size) AS lowest,
       max(size) AS highest,
       CASE WHEN highest IS NULL THEN NULL
            WHEN type = 'VARCHAR' THEN 'varchar(' || greatest(highest, 1) || ')'
            WHEN lowest >= -32768 AND highest <= 32767 THEN 'smallint'
            WHEN lowest >= -2147483648 AND highest <= 2147483647 THEN 'integer'
            ELSE 'bigint' END AS fitting_type
FROM sizes GROUP BY table_name, column_name, type
"""


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew when postings are split by posting ID or account ID into 2, 4 or 16 shards."""
    postings = read_table(spark, data_dir, "src_postings")
    return profiling.compute_shard_balance(
        postings, ["posting_id", "account_id"], [2, 4, 16]
    )


SHARD_BALANCE_SQL = """
WITH keys AS (
    SELECT 'posting_id' AS key_column, posting_id AS key, count(*) AS n FROM src_postings GROUP BY 2
    UNION ALL SELECT 'account_id', account_id, count(*) FROM src_postings GROUP BY 2
), every_shard AS (
    SELECT *, CAST(unnest(range(-1, shards)) AS int) AS shard
    FROM (SELECT *, unnest([2, 4, 16]) AS shards
          FROM (VALUES ('posting_id'), ('account_id')) names(key_column))
)
SELECT e.key_column, shards, shard, CAST(coalesce(sum(n), 0) AS bigint) AS n_rows,
       count(key) AS n_keys, coalesce(max(n) FILTER (key IS NOT NULL), 0) AS top_key_rows
FROM every_shard e
LEFT JOIN keys ON keys.key_column = e.key_column
              AND coalesce((key % shards + shards) % shards, -1) = shard
GROUP BY ALL
"""


def approx_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posting IDs into 16 ranges with approximately equal row counts."""
    return profiling.compute_key_ranges(
        read_table(spark, data_dir, "src_postings"), "posting_id", 16
    )


def approx_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candidate keys for the billing sources without shuffling column values."""
    return profiling.estimate_key_candidates(
        read_with_inferred_schemas(spark, data_dir, BILLING_SOURCES)
    )
