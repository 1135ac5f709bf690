"""Sources backed by Spark catalog tables or views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import UnknownTable
from tableferry.sources.base import Source


@dataclass(frozen=True)
class CatalogSource(Source):
    """A catalog table identified by name, such as ``legacy.accounts``."""

    table: str

    def read(self, spark: SparkSession) -> DataFrame:
        if not spark.catalog.tableExists(self.table):
            raise UnknownTable(f"source {self.table} does not exist")
        # Spark caches a table's file listing, and other writers may have added files since.
        spark.catalog.refreshTable(self.table)
        return spark.table(self.table)
