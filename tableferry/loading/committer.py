"""Commit each batch exactly once, without a transaction spanning the target and the ledger.

A batch is first recorded as open in the ledger, then appended atomically to the target, and finally
recorded as done. Crash recovery checks the target to see whether the open batch was written.
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame

from tableferry.errors import SPARK_ERRORS, LoadError, as_load_error
from tableferry.loading.job import PreparedBatch
from tableferry.loading.progress import ProgressTracker
from tableferry.operators.ranges import KeyRange
from tableferry.operators.slicing import ShardSelection
from tableferry.paths import SharedPath
from tableferry.targets.base import Target
from tableferry.targets.folder import FolderTarget
from tableferry.workspace import run_concurrently

# Up to this many batches per shard, committing sequentially is faster than starting threads.
_SHORT_QUEUE_LENGTH = 4


class Committer:
    """Commit batches to a target.

    ``target_selection`` specifies the key and shards used to locate a batch's rows in the target.
    """

    def __init__(
        self,
        progress: ProgressTracker,
        target: Target,
        quarantine: FolderTarget | None,
        target_selection: ShardSelection,
    ):
        self._progress = progress
        self._in_target = target_selection
        self._target = target
        self._quarantine = quarantine
        self._has_emptied, self._counted = False, {}

    def note_emptied(self) -> None:
        """Record that this call truncated the target, so no batch's key range has existing rows."""
        self._has_emptied = True

    def recover(self) -> None:
        """Resolve an interrupted call's open batch, then commit its remaining staged batches."""
        for shard in self._progress.running_shards:
            with self._progress.failing_alone(shard):
                self._settle(shard)
                for batch in self._saved_queue(shard):
                    self.commit(shard, batch)

    def save_queues(
        self, queues: Mapping[int, Sequence[PreparedBatch]], staging_dir: SharedPath
    ) -> None:
        """Write batch manifests next to the staged files so that a restart can reuse the files."""
        if any(len(queue) > 1 for queue in queues.values()):
            for shard, queue in queues.items():
                queue_file = staging_dir / f"queue_{shard}.json"
                queue_file.create_text(json.dumps([asdict(batch) for batch in queue]))
                self._progress.queue_batches(shard, str(queue_file))

    def commit_queues(self, queues: Mapping[int, Sequence[PreparedBatch]]) -> None:
        """Commit each shard's staged batches in order.

        Shards run concurrently if the queues are long and the target commits by renaming files.
        """

        def commit_queue(shard: int) -> None:
            with self._progress.failing_alone(shard):
                for batch in queues[shard]:
                    self.commit(shard, batch)

        ranges = [
            _get_key_range(shard, batch)
            for shard, queue in queues.items()
            for batch in queue
        ]
        if ranges and self._in_target.key is not None and not self._has_emptied:
            self._counted = self._target.counts_near(ranges, self._in_target)
        if (
            self._target.takes_over_files
            and len(ranges) > len(queues) * _SHORT_QUEUE_LENGTH
        ):
            run_concurrently(
                self._target.spark, *(partial(commit_queue, shard) for shard in queues)
            )
        else:
            for shard in queues:
                commit_queue(shard)

    def commit(
        self, shard: int, batch: PreparedBatch, rows: DataFrame | None = None
    ) -> None:
        """Commit one batch from ``rows`` if given, otherwise from its staged files."""
        start_time = time.monotonic()
        label = self._progress[shard].next_label
        try:
            batch_with_baseline = replace(
                batch, count_before=self._count_before(shard, batch)
            )
            self._progress.open_batch(shard, batch_with_baseline)
            n_rows = batch.n_rows if rows is None else self._target.append(rows, label)
            if rows is None and n_rows > 0:
                self._target.append_staged(self._path(batch.folder), label)
        except (LoadError, *SPARK_ERRORS) as error:
            # If checking the target also fails, the batch stays open for the next call to recover.
            with suppress(LoadError, *SPARK_ERRORS):
                self._settle(shard)
            raise as_load_error(error) from error
        self._close(shard, n_rows, time.monotonic() - start_time)

    def _saved_queue(self, shard: int) -> list[PreparedBatch]:
        job = self._progress[shard]
        if (
            job.queue_file is None
            or not (queue_file := self._path(job.queue_file)).exists()
        ):
            return []
        queue = (
            PreparedBatch(**record) for record in json.loads(queue_file.read_text())
        )
        return [batch for batch in queue if batch.batch_no > job.batch_no]

    def _settle(self, shard: int) -> None:
        """Close the open batch if fully written, discard it if unwritten, and raise otherwise."""
        if (batch := self._progress[shard].open_batch) is None:
            return
        n_written = self._count(shard, batch) - batch.count_before
        if n_written == batch.n_rows:
            self._close(shard, n_written, seconds=0)
        elif n_written == 0:
            self._progress.forget_batch(shard)
        else:
            raise LoadError(
                "partial_batch",
                f"the target has gained {n_written} rows during a batch of {batch.n_rows} with the"
                f" keys {batch.first_key} to {batch.last_key}; remove them or plan a refresh",
            )

    def _close(self, shard: int, n_rows: int, seconds: float) -> None:
        batch = self._progress[shard].open_batch
        label = self._progress[shard].next_label
        if batch.n_set_aside > 0 and not self._quarantine.holds(label):
            self._quarantine.append_staged(self._path(batch.set_aside_folder), label)
        self._progress.close_batch(shard, batch, n_rows, seconds)

    def _count_before(self, shard: int, batch: PreparedBatch) -> int:
        is_count_batch_scoped = (
            self._in_target.key is not None or batch.first_key is None
        )
        if self._has_emptied and is_count_batch_scoped:
            return 0
        cached_count = self._counted.pop(_get_key_range(shard, batch), None)
        return self._count(shard, batch) if cached_count is None else cached_count

    def _count(self, shard: int, batch: PreparedBatch) -> int:
        label = self._progress[shard].next_label
        return self._target.count_near(
            label, _get_key_range(shard, batch), self._in_target
        )

    def _path(self, path: str) -> SharedPath:
        return SharedPath(self._target.spark, path)


def _get_key_range(shard: int, batch: PreparedBatch) -> KeyRange:
    return KeyRange(shard, batch.n_rows, batch.first_key, batch.last_key)
