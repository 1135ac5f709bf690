"""Track job state transitions within a run, committing each one to the ledger as it happens."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from tableferry.errors import SPARK_ERRORS, LoadError
from tableferry.functions.progress import COMPLETED, FAILED, RUNNING
from tableferry.loading.job import Job, PreparedBatch
from tableferry.loading.ledger import Ledger, utc_now

_log = logging.getLogger("tableferry")


class ProgressTracker:
    """Tracks the jobs that run together for one target and stage, indexed by shard."""

    def __init__(self, ledger: Ledger, jobs: Iterable[Job]):
        self._ledger = ledger
        self._jobs = {job.shard: job for job in jobs}

    def __getitem__(self, shard: int) -> Job:
        return self._jobs[shard]

    @property
    def jobs(self) -> list[Job]:
        return list(self._jobs.values())

    @property
    def running_shards(self) -> list[int]:
        return [shard for shard, job in self._jobs.items() if job.job_state == RUNNING]

    def start(self) -> None:
        now = utc_now()
        for job in self.jobs:
            started_job = replace(
                job,
                job_state=RUNNING,
                started_at=job.started_at or now,
                call_no=job.call_no + 1,
                error_code=None,
                error_text=None,
            )
            self._save(started_job, "start")

    @contextmanager
    def emptying(self, shard: int) -> Iterator[None]:
        """Record that the block truncates the target, which invalidates all earlier cursors."""
        previous_state = self[shard].emptying
        self._save(replace(self[shard], emptying="begun"), "empty")
        try:
            yield
        except (LoadError, *SPARK_ERRORS):
            self._jobs[shard] = replace(self[shard], emptying=previous_state)
            raise

    def note_emptied(self) -> None:
        """Mark the truncation as complete. This is persisted with the job's next step."""
        for job in self.jobs:
            if job.emptying is not None:
                self._jobs[job.shard] = replace(job, emptying="done")

    def count(self, shard: int, n_pending: int, seconds: float) -> None:
        """Update the row total without double-counting rows left pending by an earlier run."""
        job, seconds = self[shard], round(seconds, 6)
        total = job.rows_done + job.rows_set_aside + n_pending
        updated_job = replace(
            job, rows_total=total, elapsed_s=_add_elapsed_seconds(job, seconds)
        )
        self._save(
            updated_job,
            "count",
            n_rows=total - (job.rows_total or 0),
            elapsed_s=seconds,
        )

    def queue_batches(self, shard: int, queue_file: str) -> None:
        self._save(replace(self[shard], queue_file=queue_file), "queue_batches")

    def open_batch(self, shard: int, batch: PreparedBatch) -> None:
        self._save(replace(self[shard], open_batch=batch), "open_batch")

    def close_batch(
        self, shard: int, batch: PreparedBatch, n_rows: int, seconds: float
    ) -> None:
        """Record a batch as committed to the target and advance the cursor past it."""
        job = self[shard]
        seconds = round(batch.seconds + seconds, 6)
        updated_job = replace(
            job,
            lastseq=job.lastseq if batch.last_key is None else batch.last_key,
            rows_done=job.rows_done + n_rows,
            rows_set_aside=job.rows_set_aside + batch.n_set_aside,
            elapsed_s=_add_elapsed_seconds(job, seconds),
            batch_no=batch.batch_no,
            open_batch=None,
        )
        self._save(
            updated_job,
            "batch",
            n_rows=n_rows,
            first_key=batch.first_key,
            last_key=batch.last_key,
            elapsed_s=seconds,
            load_id=job.next_label.load_id,
        )

    def add_changes(self, shard: int, rows_updated: int, rows_deleted: int) -> None:
        """Add to the updated and deleted row counts. This is persisted with the job's next step."""
        job = self[shard]
        self._jobs[shard] = replace(
            job,
            rows_updated=job.rows_updated + rows_updated,
            rows_deleted=job.rows_deleted + rows_deleted,
        )

    def forget_batch(self, shard: int) -> None:
        """Discard an open batch that never reached the target. Its rows remain pending."""
        self._jobs[shard] = replace(self[shard], open_batch=None)

    def fail(self, shards: Iterable[int], error: LoadError) -> None:
        failure_fields = {
            "job_state": FAILED,
            "error_code": error.code,
            "error_text": str(error),
        }
        for shard in sorted(set(shards).intersection(self.running_shards)):
            self._save(replace(self[shard], **failure_fields), "fail")
            _log.warning("%s", self[shard].describe())

    @contextmanager
    def failing_alone(self, shard: int) -> Iterator[None]:
        """Fail only this shard if the block raises a ``LoadError``, so the others can continue."""
        try:
            yield
        except LoadError as error:
            self.fail([shard], error)

    def complete(self) -> None:
        for shard in self.running_shards:
            self._save(replace(self[shard], job_state=COMPLETED), "complete")

    def _save(self, job: Job, step: str, **details: object) -> None:
        self._jobs[job.shard] = self._ledger.commit(job, step, **details)
        if step in ("count", "batch"):
            _log.info(
                "%s: %s of %s rows", job.describe(), job.rows_done, job.rows_total
            )


def _add_elapsed_seconds(job: Job, seconds: float) -> float:
    return round((job.elapsed_s or 0) + seconds, 6)
