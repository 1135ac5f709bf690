"""Detect and repair drift between a source and its target that a key cursor would miss.

Each function compares the full target with the full output of its keyed rule. Cursors never
determine what is updated or deleted; they only identify the rows a later run or stage will copy.
If the ledger has no saved cursor, the target's maximum key is used.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import InvalidRule
from tableferry.functions.keys import is_above_cursor
from tableferry.functions.names import column
from tableferry.loading.fitting import TargetMapping
from tableferry.loading.job import BACKFILL, COPY, MERGE
from tableferry.loading.ledger import Ledger
from tableferry.loading.migration import Migration
from tableferry.loading.writes import WriteRecorder
from tableferry.operators.constraints import find_duplicate_keys
from tableferry.operators.frames import union_all
from tableferry.operators.reconcile import (
    highest_key,
    compute_merge_actions,
    find_missing_rows,
    compare_range_checksums,
)
from tableferry.operators.slicing import ShardSelection
from tableferry.plans.rule import Rule
from tableferry.targets.base import BatchLabel
from tableferry.workspace import observe

_ACTION_COLUMN = "_ferry_action"
_CHANGE_ACTIONS = ("inserted", "updated", "deleted")


def verify(migration: Migration, rule: Rule, width: int) -> DataFrame:
    """Compare the target with its source in ranges of ``width`` keys, without modifying either.

    ``n_pending`` counts the source rows above the cursors. ``has_drifted`` is true if a range
    differs in any way other than the target missing exactly those rows.
    """
    source_df, mapping = _read_source_with_mapping(
        migration, rule, replaces_content=True
    )
    target_df = mapping.target.read()
    is_pending = _is_pending(migration, rule)
    return compare_range_checksums(
        mapping.checked(source_df), target_df, rule.key, width, is_pending
    )


def backfill(migration: Migration, rule: Rule) -> BatchLabel:
    """Append the source rows at or below the cursors that are missing from the target.

    Existing rows are unchanged, and higher keys are left to the next incremental load. Returns the
    label of the batch that holds the appended rows.
    """
    source_df, mapping = _read_source_with_mapping(migration, rule)
    eligible_df = source_df.filter(~_is_pending(migration, rule))
    with WriteRecorder.open(migration.ledger, rule, BACKFILL).running() as recorder:
        label = recorder.job.next_label
        missing_df = find_missing_rows(eligible_df, mapping.target.read(), rule.key)
        recorder.add(mapping.target.append(mapping.checked(missing_df), label))
    return label


def merge(migration: Migration, rule: Rule) -> dict[str, int]:
    """Sync a folder target with its full source by inserting, updating and deleting by unique key.

    All cursors of the target then advance past the source's maximum key, so no later run or stage
    copies a merged row again. The target is never empty during the merge, and keeps its previous
    contents if the merge is interrupted. If the rule has a quarantine, a row that violates a
    constraint leaves the target unchanged for that key. Each row's load id becomes ``inserted``,
    ``updated`` or ``kept``. Returns the inserted, updated and deleted row counts.
    """
    target = migration.tables.folder_target(rule.target)
    source_df, mapping = _read_source_with_mapping(
        migration, rule, replaces_content=True
    )
    duplicate_dfs = (
        find_duplicate_keys(df, [rule.key], stored=None)
        for df in (source_df, target.read())
    )
    if not union_all(duplicate_dfs).isEmpty():
        raise InvalidRule(f"cannot merge into {rule.target!r} on a key that repeats")
    with WriteRecorder.open(migration.ledger, rule, MERGE).running() as recorder:
        desired_df = mapping.checked(source_df)
        if mapping.sets_aside:
            rejected_keys_df = source_df.select(column(rule.key)).subtract(
                desired_df.select(column(rule.key))
            )
            desired_df = desired_df.unionByName(
                target.read().join(rejected_keys_df, rule.key, "left_semi")
            )
        is_retained = F.col(_ACTION_COLUMN) != "deleted"
        merged_df, observation = observe(
            compute_merge_actions(desired_df, target.read(), rule.key, _ACTION_COLUMN),
            highest_key=F.max(F.when(is_retained, column(rule.key).cast("bigint"))),
            **{
                action: F.count_if(F.col(_ACTION_COLUMN) == action)
                for action in _CHANGE_ACTIONS
            },
        )
        target.replace(merged_df.filter(is_retained), F.col(_ACTION_COLUMN))
        counts = {
            f"rows_{action}": observation.get[action] for action in _CHANGE_ACTIONS
        }
        if (max_key := observation.get["highest_key"]) is not None:
            _advance_cursors(migration.ledger, rule, max_key)
        recorder.add(**counts, cursor=max_key)
    return counts


def _read_source_with_mapping(
    migration: Migration, rule: Rule, **options: bool
) -> tuple[DataFrame, TargetMapping]:
    """Return all of the rule's source rows and the source-to-target mapping."""
    tables = migration.tables
    mapping = tables.fitting(rule, **options)
    if not mapping.keeps(rule.key):
        raise InvalidRule(
            f"the rule for {rule.target!r} has no key that is stored unchanged"
        )
    selection = ShardSelection.above(rule.key, None, rule.shards, rule.condition)
    full_selection = replace(selection, with_null_keys=True)
    return (
        tables.source(rule.source).select(migration.ledger.spark, full_selection),
        mapping,
    )


def _is_pending(migration: Migration, rule: Rule) -> Column:
    """Return a predicate matching the rows that the next incremental load will copy."""
    saved_cursors = migration.cursors([rule])[rule.target]
    target = migration.tables.target(rule.target)
    default_cursor = (
        rule.start_after if saved_cursors else int(highest_key(target.read(), rule.key))
    )
    cursors = {
        shard: saved_cursors.get(shard, default_cursor) for shard in range(rule.shards)
    }
    return is_above_cursor(rule.key, rule.shards, cursors).eqNullSafe(True)


def _advance_cursors(ledger: Ledger, rule: Rule, max_key: int) -> None:
    """Advance the cursors of the target's copy jobs so that a rerun resumes after ``max_key``."""
    for job in ledger.history(rule.target):
        will_truncate = job.rule.truncate and not ledger.is_emptied(job)
        if job.operation == COPY and job.rule.key == rule.key and not will_truncate:
            lastseq = max_key if job.lastseq is None else max(job.lastseq, max_key)
            if (
                updated_job := replace(
                    job, lastseq=lastseq, open_batch=None, queue_file=None
                )
            ) != job:
                ledger.commit(updated_job, "skip")
