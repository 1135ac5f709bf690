"""Load a whole namespace of the Spark catalog without hand-written rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tableferry.functions.names import quote
from tableferry.loading.job import Stage
from tableferry.loading.ledger import Ledger
from tableferry.loading.migration import Migration
from tableferry.operators.profiling import discover_keys
from tableferry.plans.rule import Rule
from tableferry.sources.catalog import CatalogSource
from tableferry.targets.catalog import CatalogTarget


def list_tables(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Map the name of each permanent table in a namespace to its qualified SQL identifier."""
    rows = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:name)", args={"name": namespace}
    ).collect()
    names = sorted(row.tableName for row in rows if not row.isTemporary)
    return {name: f"{namespace}.{quote(name)}" for name in names}


def get_declared_keys(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Return the key column of each table that has exactly one column with ``key`` metadata."""
    keys_by_table = {
        name: [
            field.name
            for field in spark.table(table).schema
            if field.metadata.get("key")
        ]
        for name, table in list_tables(spark, namespace).items()
    }
    return {name: keys[0] for name, keys in keys_by_table.items() if len(keys) == 1}


def discover_namespace_keys(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Return the first unique, non-null integer column of each table that has one."""
    tables = {
        name: spark.table(table)
        for name, table in list_tables(spark, namespace).items()
    }
    if not tables:
        return {}
    keys_df = (
        discover_keys(tables).filter("is_chosen").select("table_name", "column_name")
    )
    return dict(keys_df.collect())


def mirror_namespace(
    ledger: Ledger,
    source_namespace: str,
    target_namespace: str,
    keys: Mapping[str, str] | None = None,
    comments_are_templates: bool = False,
    workers: int = 4,
) -> Stage:
    """Fully refresh every target table from the source table of the same name, in one stage.

    Tables that exist in only one namespace are skipped. All rows are copied with or without a key,
    but a table listed in ``keys`` can later be loaded incrementally by rerunning its job.
    """
    spark = ledger.spark
    source_tables = list_tables(spark, source_namespace)
    target_tables = list_tables(spark, target_namespace)
    common_names = [name for name in target_tables if name in source_tables]
    sources = {
        name: CatalogSource(
            source_tables[name], comments_are_templates=comments_are_templates
        )
        for name in common_names
    }
    targets = {name: CatalogTarget(spark, target_tables[name]) for name in common_names}
    rules = [
        Rule(name, name, key=(keys or {}).get(name), start_after=None)
        for name in common_names
    ]
    return Migration(ledger, sources, targets).load(rules, workers=workers)
