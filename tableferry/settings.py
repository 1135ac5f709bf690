"""Tuning limits read from the Spark session. They affect query plans, never results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# Batch writes skip the shuffle if doing so creates at most this many extra files per task.
FILES_PER_TASK = 16


class IntSetting(NamedTuple):
    """An integer setting, configurable with ``spark.conf.set(name, value)``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum rows in a group processed by a single task; larger groups are split.
GROUP_ROWS = IntSetting("spark.tableferry.groupRows", 50_000)

# Maximum edges in a connected component traversed by a single task.
GRAPH_EDGES = IntSetting("spark.tableferry.graphEdges", 200_000)

# Approximate rows per task from each side of an all-pairs string comparison.
TILE_ROWS = IntSetting("spark.tableferry.tileRows", 512)

# Each Spark write stages about this many rows across its batches, or 1/16 of the load if larger.
# This bounds both the work lost in a crash and the number of source scans.
ROWS_PER_WRITE = IntSetting("spark.tableferry.rowsPerWrite", 1_000_000_000)

# How long a worker waits for another worker to finish truncating their shared target.
TRUNCATE_WAIT_SECONDS = IntSetting("spark.tableferry.emptyingWaitSeconds", 600)

SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
WINDOW_LIMIT_ROWS = IntSetting("spark.sql.optimizer.windowGroupLimitThreshold", 1000)


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
