"""Handle requests to load targets by name."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from tableferry.errors import UnknownTable
from tableferry.functions.progress import STATES
from tableferry.loading.migration import Migration
from tableferry.plans.rule import Rule


class TargetOutcome(NamedTuple):
    """The load result for one target: ``completed``, ``failed``, ``no_rule`` or ``rejected``."""

    target: str
    outcome: str
    rows_done: int


def run_targets(
    migration: Migration,
    rules: Sequence[Rule],
    target_names: Sequence[str] = (),
    workers: int = 1,
) -> list[TargetOutcome]:
    """Load the named targets as one stage, defaulting to every target that has a rule.

    Target names are deduplicated. If any table does not exist, nothing is planned or loaded.
    """
    requested_targets = list(
        dict.fromkeys(target_names or (rule.target for rule in rules))
    )
    try:
        stage = migration.plan(rules, only=target_names)
    except UnknownTable:
        return [TargetOutcome(name, "rejected", 0) for name in requested_targets]
    jobs = migration.run(stage.stage_id, workers).jobs

    def get_outcome(name: str) -> TargetOutcome:
        target_jobs = [job for job in jobs if job.rule.target == name]
        state = min(
            (job.job_state for job in target_jobs), key=STATES.index, default="no_rule"
        )
        return TargetOutcome(name, state, sum(job.rows_done for job in target_jobs))

    return [get_outcome(name) for name in requested_targets]
