"""Determine the starting cursors for the shards of a new stage."""

from __future__ import annotations

from collections.abc import Sequence

from tableferry.errors import InvalidRule
from tableferry.functions.progress import COMPLETED
from tableferry.loading.job import COPY, MERGE, Job
from tableferry.plans.rule import Rule


def get_inherited_cursors(history: Sequence[Job], rule: Rule) -> dict[int, int]:
    """Return the cursor, if any, that each shard inherits from the target's ``history``.

    If the shard count has changed, the old cursors do not map to the new shards, so every shard
    starts at the highest cursor.

    Raises ``InvalidRule`` if rows could be skipped or duplicated: when resharding before the last
    stage that ran has completed, changing the key, or following an interrupted commit or merge.
    """
    jobs = [job for job in history if job.operation in (COPY, MERGE)]
    _require_last_merge_completed(jobs, rule.target)
    started_jobs = [
        job for job in jobs if job.rule.key is not None and job.rows_total is not None
    ]
    if not started_jobs:
        return {}
    last_job = started_jobs[-1]
    if last_job.rule.key != rule.key:
        raise InvalidRule(
            f"{rule.target}: its cursors belong to another key, {last_job.rule.key!r}"
        )
    matching = [
        job
        for job in jobs
        if (job.rule.key, job.rule.shards) == (rule.key, last_job.rule.shards)
    ]
    cursors = dict(
        sorted((job.shard, job.lastseq) for job in matching if job.lastseq is not None)
    )
    if last_job.rule.shards == rule.shards:
        return cursors
    if any(
        job.job_state != COMPLETED
        for job in matching
        if job.stage_id == last_job.stage_id
    ):
        raise InvalidRule(
            f"{rule.target}: complete stage {last_job.stage_id} before changing the number of shards"
        )
    return dict.fromkeys(range(rule.shards), max(cursors.values())) if cursors else {}


def _require_last_merge_completed(jobs: Sequence[Job], target: str) -> None:
    if in_doubt_ids := [job.job_id for job in jobs if job.is_in_doubt]:
        raise InvalidRule(
            f"{target}: jobs {in_doubt_ids} stopped during a commit; call them first"
        )
    merges = [job for job in jobs if job.operation == MERGE and not job.has_failed]
    if merges and merges[-1].job_state != COMPLETED:
        raise InvalidRule(
            f"{target}: its last merge has not ended; merge it again first"
        )
