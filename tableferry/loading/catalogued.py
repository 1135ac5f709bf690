"""Build the sources and targets of stored rules from catalog schemas and conversion templates."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from tableferry.functions.casts import storage_type
from tableferry.loading.tables import TableRegistry
from tableferry.operators.columns import is_template
from tableferry.paths import SharedPath
from tableferry.plans.declared_keys import build_declared_constraints
from tableferry.plans.validation import filter_active_columns
from tableferry.sources.base import Source
from tableferry.targets.folder import FolderTarget
from tableferry.workspace import run_concurrently

# Spark types for the catalog's non-parameterized type names.
_SIMPLE_TYPES = {
    "smallint": ShortType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "double precision": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "text": StringType(),
    "text[]": ArrayType(StringType()),
}


class Catalog(NamedTuple):
    """Table metadata for a database fleet, with optional column and key metadata.

    If ``columns`` is set, targets use the catalog's schema and sources use its templates; otherwise
    a target inherits its source's schema. If ``keys`` is also set, targets enforce their declared
    key constraints.
    """

    tables: DataFrame
    columns: DataFrame | None = None
    keys: DataFrame | None = None


def target_name(transfer: Row) -> str:
    """Return the target name for a stored rule or task, which is also its folder name."""
    return f"{transfer.target_id}_from_{transfer.source_id}"


def open_tables(
    transfers: DataFrame,
    catalog: Catalog,
    sources: Mapping[str, Source],
    folder: SharedPath,
) -> tuple[list[Row], TableRegistry]:
    """Return the rules or tasks whose source is in ``sources``, and a registry of their tables.

    Missing targets are created in ``folder``. Only the metadata for these transfers is collected to
    the driver. A column comment is treated as a template only if it references its column.
    """
    spark = transfers.sparkSession
    source_tables = catalog.tables.filter(F.col("table_name").isin(list(sources)))
    source_names = source_tables.selectExpr("rel_id AS source_id", "table_name")
    transfers = transfers.join(source_names, "source_id")
    rows, columns = run_concurrently(
        spark, transfers.collect, lambda: _get_catalog_columns(transfers, catalog)
    )
    keys_by_target = defaultdict(list)
    if catalog.keys is not None:
        target_names = {row.target_id: target_name(row) for row in rows}
        keys_by_target = build_declared_constraints(
            catalog.keys, catalog.columns, target_names
        )

    tables = TableRegistry({}, {})
    get_schema = cache(lambda name: sources[name].read(spark).schema)
    for row in rows:
        source, schema = sources[row.table_name], storage_type(
            get_schema(row.table_name)
        )
        if catalog.columns is not None:
            templates = {
                column.column_name: column.column_comment
                for column in columns[row.source_id]
                if is_template(column.column_comment or "")
                and column.column_name in schema.names
            }
            source = replace(source, templates=templates)
            schema = _build_target_schema(columns[row.target_id], schema)
        constraints = [key.constraint for key in keys_by_target[row.target_id]]
        target = FolderTarget(spark, folder / target_name(row), schema, constraints)
        tables.sources[str(row.source_id)] = source
        tables.targets[target_name(row)] = target.create()
    return rows, tables


def parse_catalog_type(name: str | None) -> DataType | None:
    """Return the Spark type for a catalog type name, or None if it cannot be resolved."""
    if numeric := re.fullmatch(r"numeric\((\d+), ?(\d+)\)", name or ""):
        return DecimalType(int(numeric[1]), int(numeric[2]))
    if varchar := re.fullmatch(r"varchar\((\d+)\)", name or ""):
        return VarcharType(int(varchar[1]))
    return _SIMPLE_TYPES.get(name)


def _get_catalog_columns(
    transfers: DataFrame, catalog: Catalog
) -> dict[int, list[Row]]:
    columns_by_table = defaultdict(list)
    if catalog.columns is not None:
        rel_ids = transfers.selectExpr("explode(array(source_id, target_id)) AS rel_id")
        active_columns = filter_active_columns(catalog.columns).join(
            rel_ids, "rel_id", "left_semi"
        )
        for row in sorted(active_columns.collect(), key=lambda row: row.column_no):
            columns_by_table[row.rel_id].append(row)
    return columns_by_table


def _build_target_schema(columns: list[Row], source_schema: StructType) -> StructType:
    """Build a schema from catalog columns, using source types for unresolved ones like records."""
    source_types = {field.name: field.dataType for field in source_schema}
    schema = StructType()
    for column in columns:
        dtype = parse_catalog_type(column.data_type) or source_types.get(
            column.column_name, StringType()
        )
        schema.add(column.column_name, dtype, nullable=not column.is_required)
    return schema
