"""Working folders and intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import logging
import re
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import FerryError
from tableferry.paths import SharedPath, generate_unique_name

_MOST_THREADS = 32

_log = logging.getLogger("tableferry")
_temp_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("drafts", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_root(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise FerryError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableferry-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


def require_shared_storage(spark: SparkSession, folder: SharedPath) -> None:
    """On a cluster, raise if tasks cannot see a probe file in a locally mounted ``folder``."""
    if is_local(spark) or folder.mounted is None:
        return
    with folder.draft_folder() as temp_dir:
        (temp_dir / "probe").create_text("")
        probe = (temp_dir / "probe").mounted
        n_tasks = spark.sparkContext.defaultParallelism

        def check_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (pa.record_batch({"is_seen": [probe.exists()]}) for _ in batches)

        visibility_df = spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
            check_probe, "is_seen boolean"
        )
        n_failed = visibility_df.filter("NOT is_seen").count()
    if n_failed:
        raise FerryError(
            f"{folder} is not shared: {n_failed} of {n_tasks} tasks cannot see it"
        )


def new_working_path(spark: SparkSession, label: str) -> SharedPath:
    """Return a unique path in the shared checkpoint directory."""
    return get_shared_root(spark) / generate_unique_name(label)


def output_folder(spark: SparkSession, label: str) -> SharedPath:
    """Log and return a new working path for results that outlive the job."""
    folder = new_working_path(spark, label)
    _log.info("writing to %s", folder)
    return folder


class Saved(NamedTuple):
    """A materialized intermediate result that survives executor loss."""

    rows: DataFrame
    folder: SharedPath
    metrics: dict

    @property
    def n_rows(self) -> int:
        return self.metrics["n_rows"]


def save(rows: DataFrame, **metrics: Column) -> Saved:
    """Write ``rows`` to shared storage, computing the row count and ``metrics`` in the same pass."""
    spark = rows.sparkSession
    if (cleanup_stack := _temp_cleanup_stack.get()) is None:
        folder = new_working_path(spark, "step")
    else:
        folder = (
            cleanup_stack.enter_context(get_shared_root(spark).draft_folder()) / "step"
        )
    observed_df, observation = observe(rows, **metrics)
    observed_df.write.parquet(str(folder))
    return Saved(
        spark.read.schema(rows.schema).parquet(str(folder)), folder, observation.get
    )


@contextmanager
def tidy() -> Iterator[None]:
    """On successful exit, delete the intermediate results that this thread saved in the block.

    Results saved outside such a block are kept, because a returned DataFrame may still read them.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _temp_cleanup_stack.reset, _temp_cleanup_stack.set(cleanup_stack)
        )
        yield


def read_saved_results(results: Sequence[Saved]) -> DataFrame:
    """Read saved results that share a schema in a single scan."""
    first_df = results[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(str(r.folder) for r in results)
    )


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``n_rows`` and ``metrics`` during the next action."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return (
        rows.observe(observation, F.expr("count(*) AS n_rows"), *metric_exprs),
        observation,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run a few independent Spark actions concurrently and return their results."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(min(len(actions), _MOST_THREADS)) as pool:
        futures = [pool.submit(with_session(action)) for action in actions]
    return [future.result() for future in futures]


def write_tables(tables: Mapping[str, DataFrame], folder: SharedPath) -> None:
    """Atomically write a set of related tables to a new folder."""
    spark = next(iter(tables.values())).sparkSession
    with folder.parent.draft_folder() as staging_dir:
        paths = {name: str(staging_dir / "tables" / name) for name in tables}
        run_concurrently(
            spark,
            *(partial(tables[name].write.parquet, paths[name]) for name in tables),
        )
        (staging_dir / "tables").move_to(folder)
