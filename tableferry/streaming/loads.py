"""Streaming loads into a target. There is no key cursor, so late-arriving rows are also loaded."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.errors import InvalidRule
from tableferry.functions.names import column
from tableferry.loading.fitting import REASON_COLUMN, TargetMapping
from tableferry.loading.job import STREAM
from tableferry.loading.ledger import Ledger
from tableferry.loading.migration import Migration
from tableferry.loading.writes import WriteRecorder
from tableferry.operators.skew import fits_broadcast
from tableferry.paths import SharedPath, generate_unique_name
from tableferry.plans.rule import Rule
from tableferry.sources.files import FileSource
from tableferry.streaming.runner import Trigger, start_stream
from tableferry.targets.base import BatchLabel, Target
from tableferry.targets.folder import FolderTarget


def stream_rule(
    migration: Migration,
    rule: Rule,
    skip_repeats: bool = False,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Run a rule on a file stream using :func:`stream_load`. The target is never truncated.

    The checkpoint is stored with the ledger, which records the stream as a single stage across
    restarts, with one batch per micro-batch. ``skip_repeats`` deduplicates on the rule's key.
    """
    tables = migration.tables
    source = tables.source(rule.source)
    target = tables.folder_target(rule.target)
    if not isinstance(source, FileSource) or source.schema is None:
        raise InvalidRule(
            f"source {rule.source!r} must be files with a declared schema"
        )
    mapping = tables.fitting(rule)
    if skip_repeats and not mapping.keeps(rule.key):
        raise InvalidRule(
            f"the rule for {rule.target!r} has no key that is stored unchanged"
        )
    checkpoint = migration.ledger.path / "streams" / rule.target
    return stream_load(
        source.stream(migration.ledger.spark),
        target,
        checkpoint,
        condition=rule.condition,
        templates=mapping.templates,
        parents=mapping.parents,
        quarantine=tables.quarantine(rule),
        reason_column=rule.reason_column,
        skip_repeats_of=rule.key if skip_repeats else None,
        trigger=trigger,
        record=_get_stream_recorder(migration.ledger, rule, checkpoint),
    )


def stream_load(
    stream: DataFrame,
    target: FolderTarget,
    checkpoint: object,
    *,
    condition: str | None = None,
    templates: Mapping[str, str] | None = None,
    parents: Mapping[str, Target | DataFrame] | None = None,
    quarantine: FolderTarget | None = None,
    reason_column: str = REASON_COLUMN,
    skip_repeats_of: str | None = None,
    trigger: Trigger | None = None,
    record: WriteRecorder | None = None,
) -> StreamingQuery:
    """Filter, convert and validate each micro-batch, and append it to ``target`` exactly once.

    Rows that violate a constraint go to ``quarantine``, or fail the stream if none is configured.
    ``parents`` holds the tables referenced by the target's foreign keys. If provided, ``record``
    counts each micro-batch once, even if it is replayed after a crash.

    ``skip_repeats_of`` names a column to deduplicate on, with no time limit. Keys are checked
    against the target itself, which avoids unbounded streaming state and also detects duplicates
    of rows written by batch loads.
    """
    checkpoint_dir = SharedPath(stream.sparkSession, checkpoint)
    (checkpoint_dir / "load_id").create_text(generate_unique_name("stream"))
    load_id = (checkpoint_dir / "load_id").read_text()
    mapping = TargetMapping(
        target,
        templates or {},
        parents or {},
        quarantine is not None,
        reason_column=reason_column,
    )

    def write_batch(batch_df: DataFrame, label: BatchLabel) -> tuple[int, int]:
        """Write the batch idempotently and return the loaded and quarantined row counts."""
        is_quarantined = quarantine is not None and quarantine.holds(label)
        n_quarantined = quarantine.read_batch(label).count() if is_quarantined else 0
        if target.holds(label):
            return target.read_batch(label).count(), n_quarantined
        if skip_repeats_of is not None:
            batch_df = select_new_rows(batch_df, target.read(), skip_repeats_of)
        if quarantine is None:
            return target.append(mapping.checked(batch_df), label), 0
        mapped_batch = mapping.apply(batch_df)
        if not is_quarantined:
            n_quarantined = quarantine.append(
                mapped_batch.set_aside(quarantine.schema), label
            )
        return target.append(mapped_batch.accepted(), label), n_quarantined

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = BatchLabel(load_id, batch_id + 1)
        if record is None:
            write_batch(batch_df, label)
        elif record.job.batch_no < label.batch_no:
            with record.running():
                n_loaded, n_quarantined = write_batch(batch_df, label)
                record.add(
                    n_loaded, rows_set_aside=n_quarantined, batch_no=label.batch_no
                )

    filtered_stream = stream if condition is None else stream.filter(condition)
    return start_stream(filtered_stream, process_batch, checkpoint_dir, trigger)


def select_new_rows(batch_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key not already in the target, plus all rows with a null key.

    The target scan is limited to the micro-batch's key range. For small batches, the keys are
    also broadcast to filter that scan and avoid shuffling the target's keys.
    """
    key_col = column(key)
    min_key, max_key, n_non_null_keys, n_rows = batch_df.agg(
        F.min(key_col), F.max(key_col), F.count(key_col), F.count("*")
    ).first()
    existing_keys = target_df.filter(key_col.between(min_key, max_key)).select(key_col)
    if fits_broadcast(batch_keys := batch_df.select(key_col)):
        existing_keys = existing_keys.join(F.broadcast(batch_keys), key, "left_semi")
    new_df = (
        batch_df.filter(key_col.isNotNull())
        .dropDuplicates([key])
        .join(existing_keys, key, "left_anti")
    )
    return (
        new_df
        if n_non_null_keys == n_rows
        else new_df.unionByName(batch_df.filter(key_col.isNull()))
    )


def _get_stream_recorder(
    ledger: Ledger, rule: Rule, checkpoint: SharedPath
) -> WriteRecorder:
    """Return the recorder for the stream's job, which is marked completed between micro-batches."""
    if not (job_id_path := checkpoint / "job_id").exists():
        new_recorder = WriteRecorder.open(ledger, replace(rule, shards=1), STREAM)
        job_id_path.create_text(str(new_recorder.job.job_id))
    with WriteRecorder(
        ledger, [ledger.job(int(job_id_path.read_text()))]
    ).running() as recorder:
        return recorder
