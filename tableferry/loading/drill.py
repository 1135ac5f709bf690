"""Fault injection for recovery testing: simulate a process crash at a chosen step of a load."""

from __future__ import annotations

from collections.abc import Sequence

from tableferry.loading.job import Job
from tableferry.loading.ledger import Ledger
from tableferry.loading.migration import Migration


def interrupt_before_step(
    migration: Migration, job_ids: Sequence[int], step: str, occurrence: int = 1
) -> bool:
    """Run the jobs, stopping just before the given occurrence of ``step`` is saved to the ledger.

    ``batch`` stops after a write but before it is recorded, ``open_batch`` between two batches, and
    ``emptied`` right after the target is truncated. Returns whether the run was interrupted.
    """
    crashing_migration = Migration(
        _FaultInjectingLedger(migration.ledger, step, occurrence), *migration.tables
    )
    try:
        crashing_migration.copy(*job_ids)
    except _SimulatedCrash:
        return True
    return False


class _SimulatedCrash(BaseException):
    """Simulates a process crash. As a ``BaseException``, loads neither catch nor record it."""


class _FaultInjectingLedger(Ledger):
    def __init__(self, ledger: Ledger, step: str, occurrence: int):
        super().__init__(ledger.spark, ledger.path)
        self._step, self._countdown = step, occurrence

    def commit(self, job: Job, step: str, **details: object) -> Job:
        self._reach(step)
        return super().commit(job, step, **details)

    def mark_emptied(self, job: Job) -> None:
        self._reach("emptied")
        super().mark_emptied(job)

    def _reach(self, step: str) -> None:
        if step == self._step:
            self._countdown -= 1
            if self._countdown == 0:
                raise _SimulatedCrash
