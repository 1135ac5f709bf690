"""Targets backed by Parquet folders."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import UnknownTable
from tableferry.functions.casts import storage_type
from tableferry.functions.names import columns
from tableferry.operators.constraints import Constraint
from tableferry.operators.frames import (
    as_schema,
    get_case_sensitive_session,
    has_case_collision,
    create_snapshot_reader,
)
from tableferry.operators.ranges import KeyRange
from tableferry.operators.slicing import ShardSelection
from tableferry.paths import SharedPath
from tableferry.targets.base import BatchLabel, Target
from tableferry.workspace import observe

# Partition columns identifying the load and batch that wrote each row.
LOAD_ID, LOAD_BATCH = "ferry_load", "ferry_batch"

_VERSION_PATTERN = re.compile(r"v(\d+)")


class FolderTarget(Target):
    """Standard partitioned Parquet: ``path/v000002/ferry_load=.../ferry_batch=.../part-...``.

    The latest version folder holds the current data. A batch is committed by renaming its folder
    into place, and truncating or overwriting the target creates a new version. Committed data is
    never deleted, so concurrent readers are unaffected. :meth:`old_versions` lists the folders
    that the owner may clean up.
    """

    takes_over_files = True

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        schema: StructType | str,
        constraints: Iterable[Constraint] = (),
    ):
        self.path = SharedPath(spark, path)
        self._schema = as_schema(schema)
        case_sensitive = has_case_collision(self._schema.names)
        super().__init__(
            get_case_sensitive_session(spark) if case_sensitive else spark, constraints
        )

    @property
    def schema(self) -> StructType:
        return self._schema

    def create(self) -> FolderTarget:
        """Create the target if it does not exist. Existing rows are preserved."""
        if not self.exists():
            self._next_version().make_folder()
        return self

    def exists(self) -> bool:
        return self._version_no() > 0

    def current_version(self) -> SharedPath:
        """Return the current version's folder, which any Parquet reader can open."""
        if (version_no := self._version_no()) == 0:
            raise UnknownTable(f"target {self.path} does not exist")
        return self._version(version_no)

    def old_versions(self) -> list[SharedPath]:
        """Return the version folders superseded by a truncate or overwrite."""
        return [self._version(version_no) for version_no in self._version_nos()[:-1]]

    def read(self) -> DataFrame:
        return self.read_labelled().drop(LOAD_ID, LOAD_BATCH)

    def read_labelled(self) -> DataFrame:
        """Read a snapshot that includes the batch label columns. Later loads are not visible."""
        schema = (
            storage_type(self.schema).add(LOAD_ID, "string").add(LOAD_BATCH, "long")
        )
        return (
            create_snapshot_reader(self.spark)
            .schema(schema)
            .parquet(str(self.current_version()))
        )

    def read_batch(self, label: BatchLabel) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it has not been committed."""
        schema = storage_type(self.schema)
        folder = self._batch_folder(label)
        if not folder.exists():
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(str(folder))

    def empty(self) -> None:
        if self.current_version().names():
            self._next_version().make_folder()

    def holds(self, label: BatchLabel) -> bool:
        return self._batch_folder(label).exists()

    def append(self, rows: DataFrame, label: BatchLabel) -> int:
        observed_df, observation = observe(rows.select(columns(self.schema.names)))
        with self.path.draft_folder() as staging_dir:
            observed_df.write.parquet(str(staging_dir / "rows"))
            if n_rows := observation.get["n_rows"]:
                self.append_staged(staging_dir / "rows", label)
        return n_rows

    def replace(self, rows: DataFrame, load_id: Column) -> None:
        """Atomically overwrite the target. ``rows`` may be derived from its current data."""
        labelled_df = rows.select(
            *columns(self.schema.names),
            load_id.alias(LOAD_ID),
            F.lit(1).alias(LOAD_BATCH),
        )
        version_dir = self._next_version()
        with self.path.draft_folder() as staging_dir:
            labelled_df.write.partitionBy(LOAD_ID, LOAD_BATCH).parquet(
                str(staging_dir / "rows")
            )
            (staging_dir / "rows").move_to(version_dir)

    def staging_area(self) -> SharedPath:
        return self.path

    def append_staged(self, folder: SharedPath, label: BatchLabel) -> None:
        folder.move_to(self._batch_folder(label))

    def count_near(
        self, label: BatchLabel, key_range: KeyRange, selection: ShardSelection
    ) -> int:
        return self.read_batch(label).count() if self.holds(label) else 0

    def _batch_folder(self, label: BatchLabel) -> SharedPath:
        return (
            self.current_version()
            / f"{LOAD_ID}={label.load_id}/{LOAD_BATCH}={label.batch_no}"
        )

    def _version_nos(self) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, self.path.names())
        return sorted(int(match[1]) for match in matches if match)

    def _version_no(self) -> int:
        return max(self._version_nos(), default=0)

    def _version(self, version_no: int) -> SharedPath:
        return self.path / f"v{version_no:06d}"

    def _next_version(self) -> SharedPath:
        return self._version(self._version_no() + 1)
