"""Run jobs from an existing job table by id and track their progress."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tableferry.errors import UnknownJob
from tableferry.history.merge import aggregate_job_deltas, get_updated_jobs
from tableferry.history.report import LOAD_KEY_COLUMNS
from tableferry.loading.audit import Audit
from tableferry.loading.catalogued import Catalog, open_tables, target_name
from tableferry.loading.job import Job
from tableferry.loading.ledger import Ledger
from tableferry.loading.migration import Migration
from tableferry.operators.frames import create_literal_df
from tableferry.paths import SharedPath
from tableferry.plans.rule import Rule
from tableferry.sources.base import Source


class StoredJobs:
    """Runs the ``jobs`` and ``tasks`` snapshots stored by ``plan_stage`` or a legacy system.

    Both tables are treated as read-only and must not change once the jobs are imported. Progress
    is saved in the ledger, and :meth:`records` applies it on top of the stored records.
    """

    def __init__(
        self,
        ledger: Ledger,
        jobs: DataFrame,
        tasks: DataFrame,
        catalog: Catalog,
        sources: Mapping[str, Source],
        target_folder: SharedPath,
    ):
        self._ledger = ledger
        self._jobs = jobs
        self._tasks = tasks
        self._catalog = catalog
        self._sources = sources
        self._target_folder = target_folder

    def call(self, *job_ids: int, workers: int = 1) -> list[Job]:
        """Run each job from its saved cursor using its rule snapshot, and return its final state.

        The whole request is rejected if any id lacks a job, a task or a known source. A full
        refresh truncates its target only if none of its jobs has started before.
        """
        jobs_ledger = _get_stored_jobs_ledger(self._ledger)
        job_ids_df = create_literal_df(
            jobs_ledger.spark, ((job_id,) for job_id in job_ids), "job_id bigint"
        )
        requested_df = self._jobs.join(job_ids_df, "job_id", "left_semi")
        loads_df = (
            self._jobs.join(requested_df, LOAD_KEY_COLUMNS, "left_semi")
            .groupBy(LOAD_KEY_COLUMNS)
            .agg(F.expr("count(started_at) > 0 AS had_started"))
        )
        job_tasks_df = requested_df.join(loads_df, LOAD_KEY_COLUMNS).join(
            self._tasks.drop("target_id", "shard"), "job_id"
        )
        rows, tables = open_tables(
            job_tasks_df, self._catalog, self._sources, self._target_folder
        )
        if unknown_ids := sorted(set(job_ids) - {row.job_id for row in rows}):
            raise UnknownJob(f"jobs {unknown_ids} not found")
        jobs = (jobs_ledger.last_saved(row.job_id) or _row_to_job(row) for row in rows)
        return Migration(jobs_ledger, *tables).call(
            sorted(jobs, key=lambda job: job.job_id), workers
        )

    def records(self) -> DataFrame:
        """Return the full job table with the progress of all runs so far applied."""
        return apply_saved_progress(self._jobs, self._ledger)


def apply_saved_progress(jobs: DataFrame, ledger: Ledger) -> DataFrame:
    """Return ``jobs`` updated with the progress that :class:`StoredJobs` saved in this ledger."""
    jobs_ledger = _get_stored_jobs_ledger(ledger)
    if not jobs_ledger.path.exists():
        return jobs
    return get_updated_jobs(jobs, aggregate_job_deltas(Audit(jobs_ledger).commits()))


def _get_stored_jobs_ledger(ledger: Ledger) -> Ledger:
    """Return a separate ledger for stored jobs, whose ids could collide with the main ledger's."""
    return Ledger(ledger.spark, ledger.path / "stored_jobs")


def _row_to_job(row: Row) -> Job:
    """Build a job from a row. A task with no shard count has the shard predicate in its filter."""
    runs_alone = "shards" not in row
    is_batched = row.key_column is not None and (row.batch_size or 0) > 0
    rule = Rule(
        source=str(row.source_id),
        target=target_name(row),
        key=row.key_column,
        shards=1 if runs_alone else row.shards,
        truncate=row.truncate_first and not row.had_started,
        condition=row.row_filter,
        batch_size=row.batch_size if is_batched else None,
    )
    token = f"stored{row.stage_id}_{rule.target}"
    shard = 0 if runs_alone else row.shard
    return Job(
        row.job_id, row.stage_id, token, shard, rule, row.lastseq, runs_alone=runs_alone
    )
