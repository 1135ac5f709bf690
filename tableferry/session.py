"""SparkSession builders with the recommended configuration for this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tableferry.settings import FILES_PER_TASK

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A template that cannot convert a value must fail its batch instead of returning null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Concurrent writers let a task write several batches without first sorting by batch.
    "spark.sql.maxConcurrentOutputFileWriters": str(FILES_PER_TASK + 1),
    # A stage reuses the same few query plans across many tables and job runs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each column expression is costly for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Short jobs on small tables run faster by reusing small allocations than by making large ones.
_LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Xmn384m -XX:MetaspaceSize=256m",
    "spark.buffer.pageSize": "2m",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session whose master and resources come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName("tableferry")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with one shuffle partition per core."""
    resources = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**_LOCAL_SETTINGS, **resources, **(settings or {})})
