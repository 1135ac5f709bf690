"""Jobs that derive load order, refresh blockers and table groups from the fleet's foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.plans import dependencies
from tableferry.queries.data import read_tables

_EDGES_SQL = """
WITH RECURSIVE ordinary AS (
    SELECT rel_id FROM catalog_tables WHERE rel_kind = 'r'
), edges AS (
    SELECT DISTINCT rel_id AS child, ref_rel_id AS parent FROM catalog_keys
    WHERE key_kind = 'f' AND rel_id <> ref_rel_id
      AND rel_id IN (FROM ordinary) AND ref_rel_id IN (FROM ordinary)
)
"""


def load_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table a load wave so that it loads after all the tables it references."""
    return dependencies.load_waves(
        *read_tables(spark, data_dir, "catalog_tables", "catalog_keys")
    )


LOAD_WAVES_SQL = f"""{_EDGES_SQL}, reach(child, ancestor) AS (
    FROM edges
    UNION
    SELECT reach.child, parent FROM reach JOIN edges ON edges.child = ancestor
), circling AS (
    SELECT child FROM reach WHERE child = ancestor
), stuck AS (
    SELECT child FROM reach WHERE ancestor IN (FROM circling)
), depths(rel_id, depth) AS (
    SELECT rel_id, 0 FROM ordinary WHERE rel_id NOT IN (FROM stuck)
    UNION
    SELECT child, depth + 1 FROM depths JOIN edges ON parent = rel_id
    WHERE child NOT IN (FROM stuck)
)
SELECT rel_id, max(depth) AS wave, rel_id IN (FROM circling) AS on_circle
FROM ordinary LEFT JOIN depths USING (rel_id) GROUP BY rel_id
"""


def refresh_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive dependents that block truncating each full-refresh target."""
    return dependencies.refresh_closure(
        *read_tables(spark, data_dir, "copy_rules", "catalog_keys")
    )


REFRESH_CLOSURE_SQL = """
WITH RECURSIVE emptied AS (
    SELECT DISTINCT target_id FROM copy_rules WHERE truncate_first
), chains(target_id, dependent_id, visited) AS (
    SELECT target_id, target_id, [target_id] FROM emptied
    UNION
    SELECT target_id, rel_id, list_append(visited, rel_id)
    FROM chains JOIN catalog_keys ON key_kind = 'f' AND ref_rel_id = dependent_id
    WHERE NOT list_contains(visited, rel_id)
)
SELECT target_id, dependent_id, CAST(min(len(visited)) - 1 AS int) AS hops,
       dependent_id IN (FROM emptied) AS is_refreshed
FROM chains WHERE dependent_id <> target_id GROUP BY target_id, dependent_id
"""


def migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the foreign key graph; each can run as its own stage."""
    tables_df, keys_df = read_tables(spark, data_dir, "catalog_tables", "catalog_keys")
    return dependencies.migration_groups(tables_df, keys_df)


MIGRATION_GROUPS_SQL = f"""{_EDGES_SQL}, links(one, other) AS (
    FROM edges UNION SELECT parent, child FROM edges
), linked(rel_id, fellow) AS (
    SELECT rel_id, rel_id FROM ordinary
    UNION
    SELECT rel_id, other FROM linked JOIN links ON one = fellow
)
SELECT rel_id, min(fellow) AS group_id, count(*) AS group_size FROM linked GROUP BY rel_id
"""
