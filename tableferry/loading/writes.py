"""Record writes other than batch copies as stages, so all writes share one history and report."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from tableferry.errors import SPARK_ERRORS, LoadError, as_load_error
from tableferry.loading.job import Job, PreparedBatch
from tableferry.loading.ledger import Ledger
from tableferry.loading.progress import ProgressTracker
from tableferry.plans.rule import Rule


class WriteRecorder:
    """Tracks the jobs of a backfill, merge, stream or hierarchy load. Shard 0 counts all rows."""

    def __init__(self, ledger: Ledger, jobs: Sequence[Job]):
        self._progress = ProgressTracker(ledger, jobs)
        self._began = time.monotonic()

    @classmethod
    def open(cls, ledger: Ledger, rule: Rule, operation: str) -> WriteRecorder:
        stage = ledger.open_stage(
            [replace(rule.runnable, truncate=False)], {}, operation
        )
        return cls(ledger, stage.jobs)

    @property
    def job(self) -> Job:
        return self._progress[0]

    @contextmanager
    def running(self) -> Iterator[WriteRecorder]:
        """Record the block as a job run, marking it completed or failed on exit."""
        self._progress.start()
        self._began = time.monotonic()
        try:
            yield self
        except (LoadError, *SPARK_ERRORS) as error:
            self._progress.fail(self._progress.running_shards, as_load_error(error))
            raise
        self._progress.complete()

    @contextmanager
    def emptying(self) -> Iterator[None]:
        """Record that the block truncates the target, which invalidates all earlier cursors."""
        with self._progress.emptying(0):
            yield
        self._progress.note_emptied()

    def add(
        self,
        rows_inserted: int,
        rows_updated: int = 0,
        rows_deleted: int = 0,
        rows_set_aside: int = 0,
        batch_no: int = 1,
        cursor: int | None = None,
    ) -> None:
        """Record a committed batch. If ``cursor`` is given, mark every shard as loaded up to it."""
        self._progress.add_changes(0, rows_updated, rows_deleted)
        for job in self._progress.jobs:
            n_rows, n_quarantined = (
                (rows_inserted, rows_set_aside) if job.shard == 0 else (0, 0)
            )
            last_key = max({job.lastseq, cursor} - {None}, default=None)
            batch = PreparedBatch(
                batch_no, n_rows, None, last_key, 0, n_set_aside=n_quarantined
            )
            self._progress.count(job.shard, n_rows + n_quarantined, seconds=0)
            self._progress.close_batch(
                job.shard, batch, n_rows, time.monotonic() - self._began
            )
