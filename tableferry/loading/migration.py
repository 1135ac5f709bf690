"""The entry point for loading: plan a stage from rules, run it, resume it, and report on it."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import InvalidRule, JobsFailed, UnknownJob
from tableferry.history.report import stage_report
from tableferry.loading.audit import Audit
from tableferry.loading.copier import TableCopy
from tableferry.loading.counting import SharedBacklogCounter
from tableferry.loading.cursors import get_inherited_cursors
from tableferry.loading.job import COPY, Job, Stage
from tableferry.loading.ledger import Ledger
from tableferry.loading.tables import TableRegistry
from tableferry.plans.rule import Rule
from tableferry.sources.base import Source
from tableferry.targets.base import Target


class Migration:
    """Copies named sources into named targets and keeps all of its state in ``ledger``.

    Any process that builds a migration over the same ledger and tables can run or resume its jobs.
    """

    def __init__(
        self,
        ledger: Ledger,
        sources: Mapping[str, Source],
        targets: Mapping[str, Target],
    ):
        self.ledger = ledger
        self.audit = Audit(ledger)
        self.tables = TableRegistry(dict(sources), dict(targets))

    def plan(self, rules: Iterable[Rule], only: Iterable[str] = ()) -> Stage:
        """Record a pending stage with a job per rule and shard, without moving any data.

        ``only`` restricts the stage to the named targets. A target without a rule produces no jobs.
        An unknown target or an invalid rule fails the whole request.
        """
        requested_targets = {name: self.tables.target(name) for name in only}
        selected = [
            rule
            for rule in rules
            if not requested_targets or rule.target in requested_targets
        ]
        self._validate(selected)
        incremental = [
            rule for rule in selected if not rule.truncate and rule.key is not None
        ]
        return self.ledger.open_stage(selected, self.cursors(incremental))

    def cursors(self, rules: Sequence[Rule]) -> dict[str, dict[int, int]]:
        """Return any cursors these rules inherit from earlier stages, by target and shard."""
        history = self.ledger.history
        return {
            rule.target: get_inherited_cursors(history(rule.target), rule)
            for rule in rules
        }

    def run(self, stage_id: int, workers: int = 1) -> Stage:
        """Run every job in a stage. Failures are recorded and do not stop the other tables.

        Tables start in priority order, up to ``workers`` at a time. A table also waits for any
        previously started tables that its foreign keys reference.
        """
        return Stage(stage_id, self.call(self.ledger.stage(stage_id).jobs, workers))

    def copy(self, *job_ids: int, workers: int = 1) -> list[Job]:
        """Run the given jobs, and raise ``JobsFailed`` if any of them fails.

        A rerun continues from the job's cursor and never truncates the target again, so it can
        resume after a crash, retry after a failure, or load new rows incrementally.
        """
        jobs = self.call(self.ledger.jobs(job_ids), workers)
        if failed := [job for job in jobs if job.has_failed]:
            raise JobsFailed(failed)
        return jobs

    def load(
        self, rules: Iterable[Rule], only: Iterable[str] = (), workers: int = 1
    ) -> Stage:
        """Plan a stage and run it. Raises ``JobsFailed`` at the end if any job has failed."""
        stage = self.run(self.plan(rules, only).stage_id, workers)
        if stage.failed_jobs:
            raise JobsFailed(stage.failed_jobs)
        return stage

    def report(self, stage_id: int | None = None) -> DataFrame:
        """Report state, volume, throughput, progress and ETA per target, for one or all stages.

        Backfills, merges, streams and hierarchy loads are also stages, identified by ``operation``.
        """
        change_aggs = {name: F.sum(name) for name in ("rows_updated", "rows_deleted")}
        jobs_df = Audit(self.ledger, stage_id).jobs()
        return stage_report(jobs_df, operation=F.max("operation"), **change_aggs)

    def call(self, jobs: Sequence[Job], workers: int = 1) -> list[Job]:
        """Run the jobs in order and return their final states, including failures."""
        jobs_by_load = defaultdict(list)
        for job in jobs:
            if job.operation != COPY:
                raise UnknownJob(
                    f"job {job.job_id} records a {job.operation} and cannot be called"
                )
            jobs_by_load[job.job_id if job.runs_alone else job.load_token].append(job)
        copies = [
            TableCopy(self.ledger, self.tables, load_jobs)
            for load_jobs in jobs_by_load.values()
        ]
        self._share_counts(copies)
        if workers > 1 and len(copies) > 1:
            return self._call_concurrently(copies, workers)
        finished = []
        for table_copy in copies:
            table_copy.start()
            finished += table_copy.finish()
        return finished

    def _validate(self, rules: Sequence[Rule]) -> None:
        target_counts = Counter(rule.target for rule in rules)
        for rule in rules:
            self.tables.source(rule.source)
            self.tables.target(rule.target)
            self.tables.quarantine(rule)
            if problems := rule.problems + ["shared_target"] * (
                target_counts[rule.target] > 1
            ):
                raise InvalidRule(
                    f"the rule for {rule.target!r} has the problems {problems}"
                )

    def _share_counts(self, copies: Sequence[TableCopy]) -> None:
        copies_by_source = defaultdict(list)
        for table_copy in copies:
            source = self.tables.sources.get(table_copy.rule.source)
            if source is not None and source.files_id is not None:
                copies_by_source[source.files_id].append(table_copy)
        for source_copies in (
            group for group in copies_by_source.values() if len(group) > 1
        ):
            counter = SharedBacklogCounter()
            for table_copy in source_copies:
                table_copy.count_with(counter)

    def _call_concurrently(
        self, copies: Sequence[TableCopy], workers: int
    ) -> list[Job]:
        inherit_session = inheritable_thread_target(self.ledger.spark)
        target_by_future: dict[Future, str] = {}
        with ThreadPoolExecutor(workers) as pool:
            for table_copy in copies:
                name = table_copy.rule.target
                parents = (
                    self.tables.targets[name].parents
                    if name in self.tables.targets
                    else ()
                )
                wait(
                    [
                        future
                        for future, target in target_by_future.items()
                        if target in parents
                    ]
                )
                running = [future for future in target_by_future if not future.done()]
                if len(running) >= workers:
                    wait(running, return_when=FIRST_COMPLETED)
                table_copy.start()
                target_by_future[pool.submit(inherit_session(table_copy.finish))] = name
        return [job for future in target_by_future for job in future.result()]
