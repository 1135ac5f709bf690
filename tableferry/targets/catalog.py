"""Targets backed by Spark catalog tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.functions.casts import declared_schema
from tableferry.functions.keys import array_sql
from tableferry.functions.names import columns, quote
from tableferry.operators.constraints import Constraint
from tableferry.operators.ranges import (
    KeyRange,
    build_key_span_filter,
    with_range_index,
)
from tableferry.operators.slicing import ShardSelection
from tableferry.targets.base import BatchLabel, Target
from tableferry.workspace import observe

_POSITION_COLUMN = "_ferry_position"


class CatalogTarget(Target):
    """A named catalog table. The catalog handles truncation and commits each insert."""

    def __init__(
        self, spark: SparkSession, table: str, constraints: Iterable[Constraint] = ()
    ):
        super().__init__(spark, constraints)
        self.table = table

    @property
    def schema(self) -> StructType:
        return declared_schema(self.spark.table(self.table).schema)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.table)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def empty(self) -> None:
        self.spark.sql("TRUNCATE TABLE IDENTIFIER(:table)", args={"table": self.table})

    def append(self, rows: DataFrame, label: BatchLabel) -> int:
        observed_df, observation = observe(rows.select(columns(self.schema.names)))
        observed_df.write.insertInto(self.table)
        return observation.get["n_rows"]

    def counts_near(
        self, ranges: Sequence[KeyRange], selection: ShardSelection
    ) -> dict[KeyRange, int]:
        span_df = self.read().filter(build_key_span_filter(ranges, selection))
        first_key_sql = f"get({array_sql(key_range.first_key for key_range in ranges)}, {_POSITION_COLUMN})"
        indexed_df = with_range_index(span_df, _POSITION_COLUMN, ranges, selection)
        in_range_df = indexed_df.filter(f"{quote(selection.key)} >= {first_key_sql}")
        counts = dict(in_range_df.groupBy(_POSITION_COLUMN).count().collect())
        return {
            key_range: counts.get(index, 0) for index, key_range in enumerate(ranges)
        }
