"""Run a target's jobs: truncate if needed, count pending rows, copy batches, record progress."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tableferry.errors import SPARK_ERRORS, LoadError, UnknownTable, as_load_error
from tableferry.loading.committer import Committer
from tableferry.loading.counting import SharedBacklogCounter
from tableferry.loading.job import Job
from tableferry.loading.ledger import Ledger
from tableferry.loading.progress import ProgressTracker
from tableferry.loading.tables import TableRegistry
from tableferry.loading.writer import BatchWriter
from tableferry.operators.cutting import BatchSplitter
from tableferry.operators.ranges import KeyRange
from tableferry.operators.slicing import ShardSelection, shard_sizes
from tableferry.settings import TRUNCATE_WAIT_SECONDS, ROWS_PER_WRITE
from tableferry.targets.base import Target
from tableferry.workspace import tidy

_POLL_SECONDS = 0.1
_WRITES_PER_CALL = 16
_MOST_BATCHES_PER_WRITE = 16_384

_log = logging.getLogger("tableferry")


class TableCopy:
    """Copies a table's shards together. They share every scan and write, but fail independently."""

    def __init__(self, ledger: Ledger, tables: TableRegistry, jobs: Sequence[Job]):
        self.rule = jobs[0].rule.runnable
        self._spark = ledger.spark
        self._ledger = ledger
        self._tables = tables
        self._progress = ProgressTracker(ledger, jobs)
        self._shared_count: SharedBacklogCounter | None = None

    def count_with(self, counter: SharedBacklogCounter) -> None:
        """Register with a backlog counter shared by other loads of the same source."""
        if not self.rule.problems:
            self._shared_count = counter
            counter.expect(self._selection(job.shard for job in self._progress.jobs))

    def start(self) -> None:
        """Record the jobs as running."""
        self._progress.start()

    def finish(self) -> list[Job]:
        """Run the copy and return the jobs, each recorded as completed or failed."""
        try:
            with tidy():
                self._copy()
        except (LoadError, UnknownTable, *SPARK_ERRORS) as error:
            self._progress.fail(self._progress.running_shards, as_load_error(error))
        self._progress.complete()
        return self._progress.jobs

    def _copy(self) -> None:
        rule = self.rule
        tables = self._tables
        start_time = time.monotonic()
        if rule.problems:
            raise LoadError("bad_rule", f"the rule has the problems {rule.problems}")
        quarantine = tables.quarantine(rule)
        mapping = tables.fitting(rule)
        writer = BatchWriter(self._progress, self._selection(()), mapping, quarantine)

        writer.committer.recover()
        if rule.truncate:
            self._empty_once(mapping.target, writer.committer)
            self._progress.note_emptied()
        # Without a cursor, a second copy would duplicate every row.
        already_copied = rule.key is None and any(
            job.batch_no > 0 for job in self._progress.jobs
        )
        if already_copied or not self._progress.running_shards:
            return

        selection = self._selection(self._progress.running_shards)
        projection = None if quarantine else mapping.target.schema.names
        pending_df = tables.source(rule.source).select(
            self._spark, selection, projection
        )
        backlog = self._count(pending_df, selection, start_time)
        splitter = BatchSplitter(pending_df, selection, backlog, rule.batch_size)
        max_batches = self._batches_per_write(
            sum(key_range.n_rows for key_range in backlog)
        )
        while batches := splitter.take(self._progress.running_shards, max_batches):
            writer.write(pending_df, batches)

    def _selection(self, shards: Iterable[int]) -> ShardSelection:
        rule = self.rule
        cursors = {shard: self._progress[shard].lastseq for shard in shards}
        return ShardSelection(
            rule.key, rule.shards, cursors, rule.condition, rule.start_after is None
        )

    def _batches_per_write(self, n_pending: int) -> int:
        n_rows = max(ROWS_PER_WRITE.of(self._spark), n_pending // _WRITES_PER_CALL, 1)
        return min(
            math.ceil(n_rows / (self.rule.batch_size or n_rows)),
            _MOST_BATCHES_PER_WRITE,
        )

    def _empty_once(self, target: Target, committer: Committer) -> None:
        """Truncate the target once per load. The first job claims it, and other workers wait."""
        job = self._progress.jobs[0]
        if self._ledger.is_emptied(job):
            return
        self._tables.require_unreferenced(self.rule.target)
        # Open the source first so the target is not truncated if the source cannot be read.
        self._tables.source(self.rule.source).read(self._spark)
        owner_id = self._ledger.claim_emptying(job)
        shard_by_job_id = {
            shard_job.job_id: shard_job.shard for shard_job in self._progress.jobs
        }
        if owner_id not in shard_by_job_id:
            self._wait_until_emptied(job, owner_id)
            return
        _log.info("emptying %s", self.rule.target)
        with self._progress.emptying(shard_by_job_id[owner_id]):
            target.empty()
        self._ledger.mark_emptied(job)
        committer.note_emptied()

    def _wait_until_emptied(self, job: Job, owner_id: int) -> None:
        deadline = time.monotonic() + TRUNCATE_WAIT_SECONDS.of(self._spark)
        while not self._ledger.is_emptied(job):
            should_abort = (
                time.monotonic() > deadline or self._ledger.job(owner_id).has_failed
            )
            if should_abort and not self._ledger.is_emptied(job):
                raise LoadError(
                    "not_emptied",
                    f"job {owner_id} has yet to empty the target; call it",
                )
            time.sleep(_POLL_SECONDS)

    def _count(
        self, pending_df: DataFrame, selection: ShardSelection, start_time: float
    ) -> list[KeyRange]:
        """Count each shard's backlog. Its maximum key bounds this run even if the source grows."""
        key_ranges = None
        if self._shared_count is not None:
            source = self._tables.source(self.rule.source)
            key_ranges = self._shared_count.backlog(source, selection, pending_df)
        if key_ranges is None:
            key_ranges = [
                KeyRange(*row) for row in shard_sizes(pending_df, selection).collect()
            ]
        backlog = {key_range.shard: key_range for key_range in key_ranges}
        if None in backlog:
            n_rows = backlog[None].n_rows
            raise LoadError(
                "null_key", f"{n_rows} rows have no value in {selection.key!r}"
            )
        seconds = time.monotonic() - start_time
        for shard in self._progress.running_shards:
            self._progress.count(
                shard, backlog[shard].n_rows if shard in backlog else 0, seconds
            )
        return list(backlog.values())
