"""Base interface for load targets."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.functions.casts import storage_type
from tableferry.operators.constraints import Constraint, ForeignKey
from tableferry.operators.ranges import KeyRange, build_key_span_filter
from tableferry.operators.slicing import ShardSelection
from tableferry.paths import SharedPath
from tableferry.workspace import get_shared_root


class BatchLabel(NamedTuple):
    """Uniquely identifies a batch across all writes to a target."""

    load_id: str
    batch_no: int


class Target(ABC):
    """An existing destination table that defines column order, types and constraints."""

    # Whether staged files are committed to the target as is, without being rewritten.
    takes_over_files: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, constraints: Iterable[Constraint] = ()):
        self.spark = spark
        self.constraints = list(constraints)

    @property
    @abstractmethod
    def schema(self) -> StructType:
        """The declared schema, including string length limits and nullability."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists. A load never creates it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the committed rows."""

    @abstractmethod
    def empty(self) -> None:
        """Truncate the table, preserving its definition."""

    @abstractmethod
    def append(self, df: DataFrame, label: BatchLabel) -> int:
        """Append ``df`` atomically and return the number of rows written."""

    def staging_area(self) -> SharedPath:
        """Return the directory where batches are staged as Parquet before being committed."""
        return get_shared_root(self.spark)

    def append_staged(self, batch_dir: SharedPath, label: BatchLabel) -> None:
        """Commit a batch that was written to the staging area."""
        self.append(
            self.spark.read.schema(storage_type(self.schema)).parquet(str(batch_dir)),
            label,
        )

    def count_near(
        self, label: BatchLabel, key_range: KeyRange, selection: ShardSelection
    ) -> int:
        """Return a row count that increases by the batch's size when this batch is committed.

        Comparing the counts before a commit and after a crash shows whether the commit succeeded.
        """
        return self.read().filter(build_key_span_filter([key_range], selection)).count()

    def counts_near(
        self, key_ranges: Sequence[KeyRange], selection: ShardSelection
    ) -> dict[KeyRange, int]:
        """Return :meth:`count_near` results for the key ranges that are cheaper to count in bulk."""
        return {}

    def drop_constraint(self, name: str) -> None:
        self.constraints = [
            constraint for constraint in self.constraints if constraint.name != name
        ]

    @property
    def parents(self) -> set[str]:
        """The names of the targets referenced by this target's foreign keys."""
        return {
            constraint.parent
            for constraint in self.constraints
            if isinstance(constraint, ForeignKey)
        }
