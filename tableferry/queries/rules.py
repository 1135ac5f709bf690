"""Queries that generate and validate the fleet's configuration using catalog metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.conversions import BOOLEAN_TEMPLATE
from tableferry.plans import discovery, validation
from tableferry.queries.data import read_tables
from tableferry.workspace import output_folder, save

_CATALOG_SQL = """
WITH pairs AS (
    SELECT s.rel_id AS source_id, t.rel_id AS target_id
    FROM catalog_tables s JOIN catalog_tables t USING (db_id, table_name)
    WHERE s.rel_kind = 'f' AND t.rel_kind = 'r' AND t.schema_name = 'public'
), live AS (
    SELECT * FROM catalog_columns WHERE column_no > 0 AND NOT is_dropped
)
"""
_IS_NEW_SQL = """
NOT EXISTS (FROM copy_rules r WHERE r.source_id = p.source_id AND r.target_id = p.target_id)
"""


def rules_from_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a keyless rule for each target that has a foreign table of the same name."""
    tables, rules = read_tables(spark, data_dir, "catalog_tables", "copy_rules")
    return _write_accepted_rules(
        rules, discovery.rules_from_table_names(tables, rules), "is_new"
    )


RULES_FROM_TABLE_NAMES_SQL = f"""{_CATALOG_SQL}
SELECT *, CAST(1 AS decimal(8,2)) AS priority, 1 AS shards, true AS truncate_first,
       {_IS_NEW_SQL} AS is_new
FROM pairs p
"""


def rules_from_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a keyed rule for each name-matched target that has a single-column primary key."""
    tables, columns, keys, rules = read_tables(
        spark,
        data_dir,
        "catalog_tables",
        "catalog_columns",
        "catalog_keys",
        "copy_rules",
    )
    proposals = discovery.rules_from_primary_keys(tables, columns, keys, rules)
    return _write_accepted_rules(rules, proposals, "is_new")


RULES_FROM_PRIMARY_KEYS_SQL = f"""{_CATALOG_SQL}
SELECT source_id, target_id, key_column, {_IS_NEW_SQL} AS is_new
FROM pairs p JOIN (
    SELECT rel_id AS target_id, min(column_name) AS key_column FROM catalog_columns c
    WHERE EXISTS (FROM catalog_keys k WHERE k.rel_id = c.rel_id AND key_kind = 'p'
                  AND list_contains(column_nos, column_no))
    GROUP BY rel_id HAVING count(*) = 1
) USING (target_id)
"""


def rules_from_key_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a keyed rule for each foreign table that marks a single column as its key."""
    tables, columns, rules = read_tables(
        spark, data_dir, "catalog_tables", "catalog_columns", "copy_rules"
    )
    proposals = discovery.rules_from_key_options(tables, columns, rules)
    return _write_accepted_rules(rules, proposals, "verdict = 'new'")


RULES_FROM_KEY_OPTIONS_SQL = f"""{_CATALOG_SQL}
SELECT source_id, key_column, target_id,
       CASE WHEN target_id IS NULL THEN 'no_target'
            WHEN count(*) OVER (PARTITION BY source_id) > 1 THEN 'composite'
            WHEN {_IS_NEW_SQL} THEN 'new' ELSE 'configured' END AS verdict
FROM (
    SELECT s.rel_id AS source_id, column_name AS key_column, t.rel_id AS target_id
    FROM live JOIN catalog_tables s USING (rel_id)
    LEFT JOIN catalog_tables t
        ON t.db_id = s.db_id AND t.table_name = s.table_name AND t.schema_name = 'public'
    WHERE s.rel_kind = 'f' AND list_contains(wrapper_options, 'key=true')
) p
"""


def boolean_template_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a column catalog with conversion templates on source columns that map to booleans."""
    tables, columns = read_tables(spark, data_dir, "catalog_tables", "catalog_columns")
    templates = save(discovery.propose_boolean_templates(tables, columns)).rows
    catalog = discovery.update_columns(columns, templates, column_comment="new_comment")
    catalog.write.parquet(str(output_folder(spark, "catalog_columns")))
    return templates


BOOLEAN_TEMPLATE_ASSIGNMENT_SQL = f"""{_CATALOG_SQL}
SELECT source_id, s.column_name, target_id, s.data_type AS source_type,
       s.column_comment AS old_comment, $${BOOLEAN_TEMPLATE}$$ AS new_comment
FROM pairs
JOIN live t ON t.rel_id = target_id AND t.data_type = 'boolean'
JOIN live s ON s.rel_id = source_id AND s.column_name = t.column_name
"""


def key_option_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a column catalog with ``key=true`` on source columns that map to a primary key."""
    names = ("catalog_tables", "catalog_columns", "catalog_keys")
    tables, columns, keys = read_tables(spark, data_dir, *names)
    key_options = save(discovery.propose_key_options(tables, columns, keys)).rows
    changes = key_options.filter("is_new")
    catalog = discovery.update_columns(
        columns, changes, wrapper_options="wrapper_options"
    )
    catalog.write.parquet(str(output_folder(spark, "catalog_columns")))
    return key_options.withColumn(
        "wrapper_options", F.array_join("wrapper_options", ",")
    )


KEY_OPTION_ASSIGNMENT_SQL = f"""{_CATALOG_SQL}
SELECT source_id, column_name, target_id,
       list_contains(s.wrapper_options, 'key=true') IS NOT TRUE AS is_new,
       array_to_string(list_concat([o FOR o IN s.wrapper_options IF NOT prefix(o, 'key=')],
                                   ['key=true']), ',') AS wrapper_options
FROM pairs JOIN live s ON s.rel_id = source_id
WHERE EXISTS (FROM catalog_columns t JOIN catalog_keys k USING (rel_id)
              WHERE t.rel_id = target_id AND t.column_name = s.column_name AND key_kind = 'p'
                AND list_contains(column_nos, t.column_no))
"""


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fleet's rules against the catalog and return one row per error."""
    input_dfs = read_tables(
        spark, data_dir, "copy_rules", "catalog_tables", "catalog_columns"
    )
    return validation.validate_rules(*input_dfs)


RULE_VALIDATION_SQL = f"""{_CATALOG_SQL}
SELECT source_id, target_id, problem FROM (
    SELECT source_id, target_id,
           source_id NOT IN (SELECT rel_id FROM catalog_tables) AS unknown_source,
           target_id NOT IN (SELECT rel_id FROM catalog_tables) AS unknown_target,
           count(*) OVER (PARTITION BY target_id) > 1 AS shared_target,
           shards < 1 AS bad_shards,
           batch_size < 1 AS bad_batch_size,
           key_column IS NULL AND (shards > 1 OR batch_size IS NOT NULL) AS needs_key,
           s.rel_id IS NOT NULL AND key_column IS NOT NULL AND column_name IS NULL AS unknown_key,
           column_name IS NOT NULL
               AND coalesce(data_type, '') NOT IN ('smallint', 'integer', 'bigint')
               AS key_not_integer
    FROM copy_rules
    LEFT JOIN catalog_tables s ON s.rel_id = source_id
    LEFT JOIN live ON live.rel_id = s.rel_id AND column_name = key_column
) UNPIVOT (applies FOR problem IN (COLUMNS(* EXCLUDE (source_id, target_id))))
WHERE applies
"""


def column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's source-to-target column mapping, including any schema drift."""
    return validation.column_mapping(
        *read_tables(spark, data_dir, "copy_rules", "catalog_columns")
    )


COLUMN_MAPPING_SQL = f"""{_CATALOG_SQL}
SELECT source_id, target_id, column_name, t.column_no AS target_no, s.data_type AS source_type,
       t.data_type AS target_type,
       CASE WHEN t.rel_id IS NULL THEN 'source_only'
            WHEN s.rel_id IS NULL THEN IF(t.is_required, 'missing_required', 'missing_optional')
            WHEN s.column_comment IS NOT NULL THEN 'template'
            WHEN s.data_type IS DISTINCT FROM t.data_type THEN 'coerced'
            ELSE 'direct' END AS mapping
FROM (SELECT source_id, target_id, live.* FROM copy_rules JOIN live ON rel_id = source_id) s
FULL JOIN (SELECT source_id, target_id, live.* FROM copy_rules JOIN live ON rel_id = target_id) t
    USING (source_id, target_id, column_name)
"""


def _write_accepted_rules(
    rules: DataFrame, proposals: DataFrame, condition: str
) -> DataFrame:
    """Write the existing rules plus proposals matching ``condition``, and return all proposals."""
    proposals = save(proposals).rows
    updated_rules = discovery.add_rules(rules, proposals.filter(condition))
    updated_rules.write.parquet(str(output_folder(rules.sparkSession, "copy_rules")))
    return proposals
