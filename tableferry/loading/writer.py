"""Write batches to a target, isolating each failure to the batch and shard that caused it."""

from __future__ import annotations

import time
from collections import Counter, defaultdict
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from tableferry.errors import SPARK_ERRORS, LoadError, as_load_error
from tableferry.functions.names import columns
from tableferry.loading.committer import Committer
from tableferry.loading.fitting import ValidatedRows, TargetMapping
from tableferry.loading.job import PreparedBatch
from tableferry.loading.progress import ProgressTracker
from tableferry.loading.staging import (
    SLOT,
    StagedBatch,
    select_batch_rows,
    stage_batches,
    get_batch_indexes_in_shard,
)
from tableferry.operators.constraints import VIOLATION_COLUMN, RowConstraint
from tableferry.operators.ranges import KeyRange, build_key_span_filter
from tableferry.operators.slicing import ShardSelection
from tableferry.paths import SharedPath
from tableferry.targets.folder import FolderTarget


class BatchWriter:
    """Stages multiple batches with one Spark write, then commits them in key order per shard."""

    def __init__(
        self,
        progress: ProgressTracker,
        selection: ShardSelection,
        mapping: TargetMapping,
        quarantine: FolderTarget | None,
    ):
        self._progress = progress
        self._selection = selection
        self._fitting = mapping
        self._target = mapping.target
        self._quarantine = quarantine
        self._in_target = (
            selection if mapping.keeps(selection.key) else ShardSelection()
        )
        self._rule = rule = progress.jobs[0].rule.runnable
        self._contested = mapping.contested(selection.key)
        self._needs_staging = (
            self._target.takes_over_files or rule.ordered or bool(quarantine)
        )
        self.committer = Committer(progress, self._target, quarantine, self._in_target)

    def write(self, pending_df: DataFrame, batches: Sequence[KeyRange]) -> None:
        """Commit the batches. If one fails, fail its shard and skip that shard's later batches.

        The result is equivalent to writing in rounds, where each round takes the next batch of
        every shard, so it does not depend on how many batches are staged at once.

        If a row causes the write itself to raise (e.g. in a template), the batches are bisected
        until the failing one is isolated. A self-referencing table is written one batch at a time,
        so that no row depends on a parent row in a later batch.
        """
        pending_groups = [batches]
        while pending_groups:
            running_shards = set(self._progress.running_shards)
            if group := [
                batch for batch in pending_groups.pop() if batch.shard in running_shards
            ]:
                pending_groups += reversed(self._attempt(pending_df, group))

    def _attempt(
        self, pending_df: DataFrame, batches: list[KeyRange]
    ) -> list[list[KeyRange]]:
        """Process as many batches as one write allows, and return the rest as groups to retry."""
        if len(batches) > 1 and self._fitting.refers_to_itself:
            return _split_batches_in_half(batches)
        try:
            return self._write_together(pending_df, batches)
        except SPARK_ERRORS as spark_error:
            error = as_load_error(spark_error)
            if len(batches) > 1 and error.is_caused_by_rows:
                return _split_batches_in_half(batches)
            self._progress.fail((batch.shard for batch in batches), error)
            return []

    def _write_together(
        self, pending_df: DataFrame, batches: list[KeyRange]
    ) -> list[list[KeyRange]]:
        start_time = time.monotonic()
        key = self._in_target.key
        rounds = get_batch_indexes_in_shard(batches)
        key_scope = (
            None
            if key is None
            else (key, build_key_span_filter(batches, self._in_target))
        )
        validated = self._fitting.apply(
            select_batch_rows(pending_df, batches, self._selection), key_scope
        )
        if len(batches) == 1 and not self._needs_staging:
            self._write_directly(validated, batches[0], time.monotonic() - start_time)
            return []
        if max(rounds) > 0 and self._may_set_winners_aside(validated):
            return _split_batches_in_half(batches)
        with ExitStack() as exit_stack:
            staging_folder = exit_stack.enter_context(
                self._target.staging_area().draft_folder()
            )
            staged_batches = self._stage(validated, batches, staging_folder, exit_stack)
            # A row in a later round may be flagged as a duplicate of one that is never committed.
            failed_rounds = (
                round_no
                for round_no, (staged, _) in zip(rounds, staged_batches)
                if staged.verdicts
            )
            last_round = (
                min(failed_rounds, default=max(rounds))
                if self._contested
                else max(rounds)
            )
            resolved_batches = [
                pair
                for round_no, *pair in zip(rounds, batches, staged_batches)
                if round_no <= last_round
            ]
            queues, errors = self._queue_up(
                validated, resolved_batches, time.monotonic() - start_time
            )
            # Validation results that depend on other tables may be stale after a restart.
            if all(
                isinstance(constraint, RowConstraint)
                for constraint in validated.constraints
            ):
                self.committer.save_queues(queues, staging_folder)
            self.committer.commit_queues(queues)
            for shard, error in errors.items():
                self._progress.fail([shard], error)
        return [
            [batch for round_no, batch in zip(rounds, batches) if round_no > last_round]
        ]

    def _may_set_winners_aside(self, validated: ValidatedRows) -> bool:
        """Return whether a row may be flagged as a duplicate of one a later constraint rejects."""
        constraint_names = [constraint.name for constraint in validated.constraints]
        nonfinal_unique_positions = [
            constraint_names.index(c.name)
            for c in self._contested
            if c.name != constraint_names[-1]
        ]
        if self._quarantine is None or not nonfinal_unique_positions:
            return False
        violations = (
            validated.rows.select(VIOLATION_COLUMN).dropna().distinct().collect()
        )
        *earlier_positions, _ = sorted(
            constraint_names.index(name) for (name,) in violations
        ) or [None]
        return not set(nonfinal_unique_positions).isdisjoint(earlier_positions)

    def _write_directly(
        self, validated: ValidatedRows, batch: KeyRange, seconds: float
    ) -> None:
        batch_no = self._progress[batch.shard].batch_no + 1
        prepared = PreparedBatch(
            batch_no, batch.n_rows, batch.first_key, batch.last_key, seconds
        )
        df = validated.guarded().select(columns(self._target.schema.names))
        try:
            self.committer.commit(batch.shard, prepared, df)
        except LoadError as error:
            self._progress.fail([batch.shard], validated.explain(error))

    def _stage(
        self,
        validated: ValidatedRows,
        batches: Sequence[KeyRange],
        staging_folder: SharedPath,
        exit_stack: ExitStack,
    ) -> list[tuple[StagedBatch, StagedBatch | None]]:
        """Stage the rows and return a (target, quarantine) pair for each batch."""
        df, quarantine_batches = validated.rows, [None] * len(batches)
        if (quarantine := self._quarantine) is not None:
            invalid_df = validated.set_aside(quarantine.schema, [SLOT])
            folder = (
                exit_stack.enter_context(quarantine.staging_area().draft_folder())
                / "batches"
            )
            empty_batches = [batch._replace(n_rows=0) for batch in batches]
            quarantine_batches = stage_batches(
                invalid_df, quarantine.schema.names, empty_batches, folder
            )
            df = validated.accepted()
            batches = [
                batch._replace(n_rows=batch.n_rows - quarantined.n_rows)
                for batch, quarantined in zip(batches, quarantine_batches)
            ]
        column_names = self._target.schema.names
        layout = (self._rule.ordered, self._rule.rows_per_file)
        target_batches = stage_batches(
            df, column_names, batches, staging_folder / "batches", *layout
        )
        return list(zip(target_batches, quarantine_batches))

    def _queue_up(
        self,
        validated: ValidatedRows,
        staged_batches: list[tuple[KeyRange, tuple[StagedBatch, StagedBatch | None]]],
        seconds: float,
    ) -> tuple[dict[int, list[PreparedBatch]], dict[int, LoadError]]:
        """Return, per shard, the batches before the first constraint violation and its error."""
        queues, errors = defaultdict(list), {}
        batch_counts = Counter(batch.shard for batch, _ in staged_batches)
        for (shard, _, first_key, last_key), (staged, quarantined) in staged_batches:
            if staged.verdicts:
                errors.setdefault(shard, validated.error_for(staged.verdicts))
            if shard not in errors:
                prepared = PreparedBatch(
                    batch_no=self._progress[shard].batch_no + len(queues[shard]) + 1,
                    n_rows=staged.n_rows,
                    first_key=first_key,
                    last_key=last_key,
                    seconds=seconds / batch_counts[shard],
                    folder=str(staged.folder),
                    n_set_aside=quarantined.n_rows if quarantined else 0,
                    set_aside_folder=str(quarantined.folder) if quarantined else None,
                )
                queues[shard].append(prepared)
        return queues, errors


def _split_batches_in_half(batches: list[KeyRange]) -> list[list[KeyRange]]:
    """Bisect by round so each half scans only its own keys, or by shard if there is one round."""
    rounds = get_batch_indexes_in_shard(batches)
    positions = rounds if max(rounds) > 0 else range(len(batches))
    halves, midpoint = [[], []], max(positions) / 2
    for position, batch in zip(positions, batches):
        halves[position > midpoint].append(batch)
    return halves
