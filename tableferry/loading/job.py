"""The persisted state of one shard of one target in one stage."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import NamedTuple

from tableferry.functions.progress import FAILED, PENDING
from tableferry.plans.rule import Rule
from tableferry.targets.base import BatchLabel

# Job operation types. Only copy jobs are planned in advance and run by id.
COPY = "copy"
BACKFILL = "backfill"
MERGE = "merge"
STREAM = "stream"
HIERARCHY = "hierarchy"


@dataclass(frozen=True)
class PreparedBatch:
    """A batch that is ready to commit, with its preparation time in ``seconds``.

    ``count_before`` is the target's ``count_near`` just before the commit.
    """

    batch_no: int
    n_rows: int
    first_key: int | None
    last_key: int | None
    seconds: float
    folder: str | None = None
    n_set_aside: int = 0
    set_aside_folder: str | None = None
    count_before: int = 0


@dataclass(frozen=True)
class Job:
    """A shard's progress, with a snapshot of the rule taken when the stage was planned.

    ``lastseq`` is the cursor: the highest key copied or inherited. ``load_token`` is shared by the
    jobs of one target in one stage and is unique across ledgers. For the job that truncates the
    target, ``emptying`` becomes ``begun`` and then ``done``. ``open_batch`` is the batch being
    committed, and ``queue_file`` lists the staged batches queued after it.

    ``rows_done`` counts inserted rows. ``note`` describes any part of the rule that could not be
    applied. ``runs_alone`` means the job's own filter selects its shard, so it shares no scans.
    """

    job_id: int
    stage_id: int
    load_token: str
    shard: int
    rule: Rule
    lastseq: int | None
    job_state: str = PENDING
    rows_done: int = 0
    rows_set_aside: int = 0
    rows_total: int | None = None
    elapsed_s: float | None = None
    started_at: str | None = None
    call_no: int = 0
    batch_no: int = 0
    commit_no: int = 0
    error_code: str | None = None
    error_text: str | None = None
    emptying: str | None = None
    open_batch: PreparedBatch | None = None
    queue_file: str | None = None
    operation: str = COPY
    rows_updated: int = 0
    rows_deleted: int = 0
    note: str | None = None
    runs_alone: bool = False

    @classmethod
    def from_record(cls, record: dict) -> Job:
        open_batch = record["open_batch"] and PreparedBatch(**record["open_batch"])
        return cls(
            **{**record, "rule": Rule(**record["rule"]), "open_batch": open_batch}
        )

    def to_record(self) -> dict:
        return asdict(self)

    @property
    def has_failed(self) -> bool:
        return self.job_state == FAILED

    @property
    def is_in_doubt(self) -> bool:
        """Whether the target may have changes that the job has not recorded."""
        return self.emptying == "begun" or self.open_batch is not None

    @property
    def next_label(self) -> BatchLabel:
        suffix = f"job{self.job_id}" if self.runs_alone else self.shard
        return BatchLabel(f"{self.load_token}_{suffix}", self.batch_no + 1)

    def describe(self) -> str:
        text = f"job {self.job_id} ({self.rule.target}, shard {self.shard}) {self.job_state}"
        return (
            f"{text} with {self.error_code}: {self.error_text}"
            if self.has_failed
            else text
        )


class Stage(NamedTuple):
    """One planned run, with its jobs in execution order."""

    stage_id: int
    jobs: list[Job]

    @property
    def job_ids(self) -> list[int]:
        return [job.job_id for job in self.jobs]

    @property
    def failed_jobs(self) -> list[Job]:
        return [job for job in self.jobs if job.has_failed]
