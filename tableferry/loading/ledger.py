"""A durable, append-only log of stages and jobs, stored as small JSON files.

``stages/<stage>.json`` holds a stage's planned jobs. ``commits/<job>/<n>.json`` holds one step of a
job and the job's state after that step. ``targets/<target>/<stage>.json`` indexes the planned jobs
by target, so one target's history can be read without scanning the others. These files are the only
state that workers share, and :class:`~tableferry.loading.audit.Audit` reads them as tables.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import SparkSession

from tableferry.errors import FerryError, UnknownJob
from tableferry.loading.job import COPY, Job, Stage
from tableferry.paths import SharedPath, generate_unique_name
from tableferry.plans.rule import Rule
from tableferry.workspace import require_shared_storage

_KEYLESS_RULE_MESSAGE = (
    "the rule has no key, so shard 0 copies all rows in one unsorted batch"
)


def utc_now() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")


class Ledger:
    """Reads and writes individual stage and job records."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self._stages, self._indexed = self.path / "stages", self.path / "indexed"

    def last_stage_id(self) -> int:
        """Return the id of the latest stage, or 0 if there is none."""
        return _find_last_record_number(self._stages)

    def last_copy_stage_id(self) -> int:
        """Return the id of the latest stage containing only copy jobs, or 0 if there is none."""
        for stage_id in range(self.last_stage_id(), 0, -1):
            planned_jobs = map(Job.from_record, self._planned(stage_id)["jobs"])
            if all(job.operation == COPY for job in planned_jobs):
                return stage_id
        return 0

    def open_stage(
        self,
        rules: Sequence[Rule],
        cursors: Mapping[str, Mapping[int, int]],
        operation: str = COPY,
        after_job_id: int = 0,
    ) -> Stage:
        """Record the next stage with a pending job per rule and shard, numbered in execution order.

        ``cursors`` overrides the rule's starting cursor per target and shard. A rule with no shards
        still gets one job so that its failure can be recorded. New job ids are greater than both
        the ledger's existing ids and ``after_job_id``.
        """
        require_shared_storage(self.spark, self.path)
        while True:
            stage = Stage(self.last_stage_id() + 1, [])
            last_job_id = (
                self._planned(stage.stage_id - 1)["last_job_id"]
                if stage.stage_id > 1
                else 0
            )
            job_id = max(last_job_id, after_job_id)
            for rule in sorted(rules, key=lambda rule: rule.running_order):
                job_fields = {
                    "stage_id": stage.stage_id,
                    "load_token": generate_unique_name(f"stage{stage.stage_id}"),
                    "rule": rule,
                    "operation": operation,
                    "note": None if rule.runnable == rule else _KEYLESS_RULE_MESSAGE,
                }
                for shard in range(max(rule.shards, 1)):
                    job_id += 1
                    cursor = cursors.get(rule.target, {}).get(shard, rule.start_after)
                    stage.jobs.append(
                        Job(job_id, shard=shard, lastseq=cursor, **job_fields)
                    )
            record = {
                "stage_id": stage.stage_id,
                "created_at": utc_now(),
                "last_job_id": job_id,
                "jobs": [job.to_record() for job in stage.jobs],
            }
            # If a concurrent planner has taken this stage id, retry with the next one.
            if _create_record(_get_record_path(self._stages, stage.stage_id), record):
                self._index_stages()
                return stage

    def stage(self, stage_id: int) -> Stage:
        """Return a stage with the current state of its jobs."""
        return Stage(
            stage_id, [self._current(job) for job in self._planned(stage_id)["jobs"]]
        )

    def job(self, job_id: int) -> Job:
        """Return the current state of a job."""
        return self.jobs([job_id])[0]

    def jobs(self, job_ids: Iterable[int]) -> list[Job]:
        """Return the current state of the given jobs, in execution order."""
        stage_ids = range(1, self.last_stage_id() + 1)
        get_plan = cache(self._planned)

        def get_planned_job(job_id: int) -> Job:
            index = bisect_left(
                stage_ids,
                job_id,
                key=lambda stage_id: get_plan(stage_id)["last_job_id"],
            )
            records = (
                get_plan(stage_ids[index])["jobs"] if index < len(stage_ids) else []
            )
            if not records or job_id < records[0]["job_id"]:
                raise UnknownJob(f"job {job_id} not found")
            return Job.from_record(records[job_id - records[0]["job_id"]])

        return [
            self.last_saved(job_id) or get_planned_job(job_id)
            for job_id in sorted(set(job_ids))
        ]

    def last_saved(self, job_id: int) -> Job | None:
        """Return a job's last committed state, or None if it has never run."""
        commit_path = self._latest_commit(job_id)
        return commit_path and Job.from_record(_read(commit_path)["job"])

    def history(self, target: str) -> list[Job]:
        """Return the current state of jobs that may have written the target's rows, oldest first.

        Excludes jobs before the last truncation and full refreshes that have not truncated yet.
        Reads one record per stage and job, regardless of the number of batches.
        """
        self._index_stages()
        folder, jobs = self._loads_of(target), []
        for name in reversed(folder.names()):
            load_jobs = [self._current(job) for job in _read(folder / name)]
            if any(job.emptying for job in load_jobs):
                return load_jobs + jobs
            jobs = jobs if load_jobs[0].rule.truncate else load_jobs + jobs
        return jobs

    def latest_commits(self, stage_id: int) -> list[SharedPath]:
        """Return the latest commit path for each job in the stage that has one."""
        paths = (
            self._latest_commit(job["job_id"])
            for job in self._planned(stage_id)["jobs"]
        )
        return list(filter(None, paths))

    def locate(self, stage_id: int | None) -> tuple[list[SharedPath], list[SharedPath]]:
        """Return the plan and commit paths of a stage, or of all stages if ``stage_id`` is None."""
        if stage_id is None:
            return [self._stages], [self.path / "commits"]
        commit_folders = [
            self._commits(job["job_id"]) for job in self._planned(stage_id)["jobs"]
        ]
        return [_get_record_path(self._stages, stage_id)], commit_folders

    def commit(self, job: Job, step: str, **details: object) -> Job:
        """Persist a step together with the job's new state, and return the saved job."""
        saved = replace(job, commit_no=job.commit_no + 1)
        record = {
            "step": step,
            "committed_at": utc_now(),
            **details,
            "job": saved.to_record(),
        }
        if not _create_record(
            _get_record_path(self._commits(job.job_id), saved.commit_no), record
        ):
            raise FerryError(f"job {job.job_id} has been taken over by another worker")
        return saved

    def claim_emptying(self, job: Job) -> int:
        """Try to claim the load's truncation, and return the id of the first job to claim it."""
        marker_path = self.path / "marks" / f"{job.load_token}.emptying"
        return (
            job.job_id
            if _create_record(marker_path, job.job_id)
            else _read(marker_path)
        )

    def mark_emptied(self, job: Job) -> None:
        _create_record(self.path / "marks" / f"{job.load_token}.emptied", utc_now())

    def is_emptied(self, job: Job) -> bool:
        return (self.path / "marks" / f"{job.load_token}.emptied").exists()

    def _index_stages(self) -> None:
        """Index new stages by target. After a crash, the next caller completes the index."""
        for stage_id in range(
            _find_last_record_number(self._indexed) + 1, self.last_stage_id() + 1
        ):
            jobs_by_target = defaultdict(list)
            for job in self._planned(stage_id)["jobs"]:
                jobs_by_target[job["rule"]["target"]].append(job)
            for target, jobs in jobs_by_target.items():
                _create_record(_get_record_path(self._loads_of(target), stage_id), jobs)
            _create_record(_get_record_path(self._indexed, stage_id), utc_now())

    def _loads_of(self, target: str) -> SharedPath:
        return self.path / "targets" / hashlib.sha256(target.encode()).hexdigest()[:32]

    def _current(self, planned_record: dict) -> Job:
        return self.last_saved(planned_record["job_id"]) or Job.from_record(
            planned_record
        )

    def _latest_commit(self, job_id: int) -> SharedPath | None:
        folder = self._commits(job_id)
        commit_no = _find_last_record_number(folder)
        return _get_record_path(folder, commit_no) if commit_no else None

    def _commits(self, job_id: int) -> SharedPath:
        return self.path / "commits" / job_id

    def _planned(self, stage_id: int) -> dict:
        if not (plan_path := _get_record_path(self._stages, stage_id)).exists():
            raise UnknownJob(f"stage {stage_id} not found")
        return _read(plan_path)


def _get_record_path(folder: SharedPath, number: int) -> SharedPath:
    return folder / f"{number:09d}.json"


def _find_last_record_number(folder: SharedPath) -> int:
    """Binary search for the last record to avoid a listing. Numbers are contiguous from 1."""
    upper_bound = 1
    while _get_record_path(folder, upper_bound).exists():
        upper_bound *= 8
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda n: not _get_record_path(folder, n).exists(),
    )


def _create_record(path: SharedPath, record: object) -> bool:
    return path.create_text(json.dumps(record) + "\n")


def _read(path: SharedPath):
    return json.loads(path.read_text())
