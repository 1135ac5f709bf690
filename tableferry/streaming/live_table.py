"""A keyed table that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.targets.base import BatchLabel
from tableferry.targets.folder import LOAD_BATCH, FolderTarget


class LiveTable:
    """A merge-on-read table: micro-batches append changed rows and reads take the latest per key.

    Compaction runs every ``compact_every`` micro-batches, leaving superseded rows in an older
    version of the directory. The table is owned by a single stream and its checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: int = 100,
    ):
        self._changes = FolderTarget(spark, path, schema).create()
        self._key = list(key)
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or update the rows in ``df``. Idempotent for a given ``batch_id``."""
        if self._changes.holds(_build_batch_label(batch_id)):
            # Spark commits streaming state only when the micro-batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        if batch_id > 0 and batch_id % self._compact_every == 0:
            self._changes.replace(self.read(), F.lit("compacted"))
        self._changes.append(df, _build_batch_label(batch_id))

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a micro-batch that has not yet been compacted."""
        return self._changes.read_batch(_build_batch_label(batch_id))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtering to ``keys_df`` before aggregating."""
        changes = self._changes.read_labelled()
        if keys_df is not None:
            changes = changes.join(keys_df, self._key, "left_semi")
        value_columns = (
            name for name in self._changes.schema.names if name not in self._key
        )
        latest_values = (
            F.max_by(name, LOAD_BATCH).alias(name) for name in value_columns
        )
        return changes.groupBy(*self._key).agg(*latest_values)


def _build_batch_label(batch_id: int) -> BatchLabel:
    return BatchLabel("changes", batch_id + 1)
