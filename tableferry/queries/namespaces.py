"""Loads between tables registered in Spark catalog namespaces."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.loading import mirror
from tableferry.loading.ledger import Ledger
from tableferry.loading.migration import Migration
from tableferry.operators.profiling import describe_columns
from tableferry.paths import SharedPath, generate_unique_name
from tableferry.plans.rule import Rule
from tableferry.queries.data import (
    BILLING_SOURCES,
    read_with_inferred_schemas,
    read_table,
    create_table_source,
)
from tableferry.sources import CatalogSource
from tableferry.targets import CatalogTarget
from tableferry.workspace import output_folder

_MIRRORED_TABLES = (*BILLING_SOURCES, "orders", "lineitem")


def nested_values_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the accounts' array, struct, long text and score columns between catalog tables."""
    folder = output_folder(spark, "named_tables")
    df = read_table(spark, data_dir, "src_accounts")
    details_df = df.select(
        "account_id", "tag_list", "address", "notes", "risk_score", "arrived_at"
    )
    source_ns = _create_source_namespace(
        spark, folder, data_dir, {"src_accounts": df.schema}
    )
    target_ns = _create_target_namespace(
        spark, folder, {"account_details": details_df.schema}
    )
    target = CatalogTarget(spark, f"{target_ns}.account_details")
    sources = {"accounts": CatalogSource(f"{source_ns}.src_accounts")}
    migration = Migration(
        Ledger(spark, folder / "ledger"), sources, {"details": target}
    )
    migration.load([Rule("accounts", "details")])
    return target.read()


NESTED_VALUES_LOAD_SQL = """
SELECT account_id, tag_list, address, notes, risk_score, arrived_at FROM src_accounts
"""


def mirror_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror a namespace into one with reversed column order and profile the target columns."""
    folder = output_folder(spark, "mirror")
    source_dfs = read_with_inferred_schemas(
        spark, data_dir, (*_MIRRORED_TABLES, "nation")
    )
    source_schemas = {name: df.schema for name, df in source_dfs.items()}
    stale_df = read_table(spark, data_dir, "dst_accounts")
    target_schemas = {
        name: StructType(source_schemas[name].fields[::-1]) for name in _MIRRORED_TABLES
    }
    source_ns = _create_source_namespace(spark, folder, data_dir, source_schemas)
    target_ns = _create_target_namespace(
        spark, folder, {**target_schemas, "dst_accounts": stale_df.schema}
    )
    stale_df.write.insertInto(f"{target_ns}.dst_accounts")

    mirror.mirror_namespace(
        Ledger(spark, folder / "ledger"),
        source_ns,
        target_ns,
        workers=len(target_schemas),
    )
    target_tables = mirror.list_tables(spark, target_ns)
    return describe_columns(
        {name: spark.table(table) for name, table in target_tables.items()}
    )


MIRROR_NAMESPACE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name,
           CAST(row_number() OVER (ORDER BY cid {order}) AS int) AS column_no,
           (SELECT count(*) FROM {table}) AS n_rows, n_filled
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE n_filled)
    JOIN pragma_table_info('{table}') ON name = column_name
    """
    for table, order in {
        **dict.fromkeys(_MIRRORED_TABLES, "DESC"),
        "dst_accounts": "ASC",
    }.items()
)


def _create_source_namespace(
    spark: SparkSession,
    folder: SharedPath,
    data_dir: str,
    schemas: Mapping[str, StructType],
) -> str:
    """Create a namespace of external tables over files in ``data_dir`` and return its name."""
    namespace = _create_namespace(spark, folder, "legacy")
    for name, schema in schemas.items():
        location = SharedPath(spark, create_table_source(data_dir, name).path).uri
        spark.catalog.createTable(f"{namespace}.{name}", location, "parquet", schema)
    return namespace


def _create_target_namespace(
    spark: SparkSession, folder: SharedPath, schemas: Mapping[str, StructType]
) -> str:
    """Create a namespace of empty tables and return its name."""
    namespace = _create_namespace(spark, folder, "public")
    for name, schema in schemas.items():
        spark.catalog.createTable(
            f"{namespace}.{name}", source="parquet", schema=schema
        )
    return namespace


def _create_namespace(spark: SparkSession, folder: SharedPath, label: str) -> str:
    name = generate_unique_name(label)
    spark.sql(
        f"CREATE NAMESPACE {name} LOCATION :uri", args={"uri": (folder / label).uri}
    )
    return name
