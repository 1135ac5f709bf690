"""Keep a stage's shards in sync with a growing source, using one worker per shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from tableferry.loading.job import Stage
from tableferry.loading.migration import Migration


def watch_load(
    migration: Migration, stage: Stage, triggers: Iterable[object]
) -> Iterator[DataFrame]:
    """Yield live progress reports while independent workers copy new source rows.

    Each item of ``triggers`` signals that the source may have grown. Every idle worker then reruns
    its job, and a report is yielded as soon as one run finishes, while the others continue. The
    first report precedes all runs, and the last follows a final run of every job. Workers share
    only the ledger. If any worker fails, the generator raises ``JobsFailed``.
    """
    with_session = inheritable_thread_target(migration.ledger.spark)
    futures: dict[int, Future] = {}

    def submit_job(job_id: int) -> None:
        if job_id in futures:
            futures[job_id].result()
        futures[job_id] = pool.submit(with_session(migration.copy), job_id)

    yield migration.report(stage.stage_id)
    with ThreadPoolExecutor(max(1, len(stage.jobs))) as pool:
        for _ in triggers:
            for job_id in stage.job_ids:
                if job_id not in futures or futures[job_id].done():
                    submit_job(job_id)
            wait(futures.values(), return_when=FIRST_COMPLETED)
            yield migration.report(stage.stage_id)
        for job_id in stage.job_ids:
            submit_job(job_id)
        for future in futures.values():
            future.result()
    yield migration.report(stage.stage_id)
