"""Start a streaming query that passes each micro-batch to a callback."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableferry.settings import SHUFFLE_PARTITIONS, by_default
from tableferry.workspace import is_local, tidy

Trigger = Mapping[str, object]

# These streams have no watermark to evict state, so store it on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


def start_stream(
    df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: object,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` with each micro-batch's new or updated rows and ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tidy():
            on_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    spark = df.sparkSession
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # Every shuffle partition opens a state store, and streams never coalesce small partitions.
        settings[SHUFFLE_PARTITIONS.name] = str(spark.sparkContext.defaultParallelism)
    # A query copies the session's settings when it starts.
    with _SETTINGS_LOCK, by_default(spark, settings):
        return writer.start(checkpointLocation=str(checkpoint))
