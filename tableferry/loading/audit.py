"""Expose a ledger as DataFrames in the schema that :mod:`tableferry.history` analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.loading.job import COPY
from tableferry.loading.ledger import Ledger
from tableferry.operators.frames import create_literal_df, create_snapshot_reader
from tableferry.operators.skew import lookup_join
from tableferry.paths import SharedPath
from tableferry.targets.folder import LOAD_BATCH, LOAD_ID, FolderTarget

_RULE_TYPE = """struct<source: string, target: string, key: string, priority: double, shards: int,
    truncate: boolean, condition: string, batch_size: bigint>"""
_JOB_TYPE = f"""struct<commit_no: bigint, job_id: bigint, stage_id: bigint, load_token: string,
    shard: int, rule: {_RULE_TYPE}, lastseq: bigint, job_state: string, rows_done: bigint,
    rows_set_aside: bigint, rows_total: bigint, elapsed_s: decimal(18,6),
    started_at: timestamp_ntz, call_no: int, batch_no: int, error_code: string,
    error_text: string, operation: string, rows_updated: bigint, rows_deleted: bigint,
    note: string>"""
_STAGE_SCHEMA = f"stage_id bigint, created_at timestamp_ntz, jobs array<{_JOB_TYPE}>"
_COMMIT_SCHEMA = f"""step string, committed_at timestamp_ntz, n_rows bigint, first_key bigint,
    last_key bigint, elapsed_s decimal(18,6), load_id string, job {_JOB_TYPE}"""

# All other steps exist only for crash recovery.
_PUBLIC_STEPS = ("start", "count", "batch", "complete", "fail")

# Commit ids are ordered within a job and unique across jobs.
_COMMITS_PER_JOB = 10**9


class Audit:
    """Query the ledger. Each DataFrame is a snapshot taken at call time, even during a load.

    If ``stage_id`` is given, only that stage's records are read, regardless of history size.
    """

    def __init__(self, ledger: Ledger, stage_id: int | None = None):
        self._ledger, self._stage_id = ledger, stage_id
        self._plans, self._commits = ledger.locate(stage_id)

    def stages(self) -> DataFrame:
        return self._read(self._plans, _STAGE_SCHEMA).select("stage_id", "created_at")

    def tasks(self) -> DataFrame:
        """Return each job's rule as captured at planning time."""
        return self._planned().selectExpr(
            "job.job_id",
            "job.rule.source AS source_id",
            "job.rule.target AS target_id",
            "job.rule.key AS key_column",
            "job.rule.truncate AS truncate_first",
            "job.rule.condition AS row_filter",
            "job.rule.batch_size",
            "job.rule.shards",
            "job.shard",
        )

    def jobs(self) -> DataFrame:
        """Return each job's cursor, counters, state and last error.

        For a single stage, only the latest commit of each job is read.
        """
        all_stages = self._stage_id is None
        paths = (
            self._commits if all_stages else self._ledger.latest_commits(self._stage_id)
        )
        versions = self._planned().unionByName(
            self._read(paths, _COMMIT_SCHEMA).select("job")
        )
        # Include the target in the grouping key so that filters on it are pushed down to the scan.
        by_job = versions.groupBy(
            "job.job_id", F.col("job.rule.target").alias("target_id")
        )
        return _flatten_job_columns(
            by_job.agg(F.max_by("job", "job.commit_no").alias("job"))
        )

    def planned_jobs(self) -> DataFrame:
        """Return the initial state of each job, before its first commit."""
        return _flatten_job_columns(
            self._planned().selectExpr("job", "job.rule.target AS target_id")
        )

    def commits(self) -> DataFrame:
        """Return every job's ``start``, ``count``, ``batch``, ``complete`` and ``fail`` commits."""
        steps = self._read(self._commits, _COMMIT_SCHEMA).filter(
            F.col("step").isin(*_PUBLIC_STEPS)
        )
        return steps.selectExpr(
            f"job.job_id * {_COMMITS_PER_JOB} + job.commit_no AS commit_id",
            "job.job_id",
            "step",
            "committed_at",
            "n_rows",
            "last_key",
            "elapsed_s",
            "job.error_code",
            "job.error_text",
        )

    def batches(self) -> DataFrame:
        """Return each committed batch with the progress checkpointed after it."""
        steps = self._read(self._commits, _COMMIT_SCHEMA).filter("step = 'batch'")
        return steps.selectExpr(
            "job.job_id",
            "job.stage_id",
            "job.rule.target AS target_id",
            "job.shard",
            "job.call_no",
            "job.batch_no",
            "load_id",
            "n_rows",
            "first_key",
            "job.lastseq",
            "job.rows_done",
            "job.rows_total",
        )

    def other_writes(self) -> DataFrame:
        """Return the affected row counts of each backfill, merge, stream and hierarchy write."""
        writes = self.jobs().filter(f"operation <> '{COPY}' AND shard = 0")
        return writes.selectExpr(
            *("stage_id", "target_id", "operation", "job_state", "started_at"),
            *(
                "rows_done AS rows_inserted",
                "rows_updated",
                "rows_deleted",
                "rows_set_aside",
            ),
        )

    def trace(self, target: FolderTarget) -> DataFrame:
        """Return a target's rows with their load lineage: job, stage, shard, call and batch."""
        lineage = self.batches().selectExpr(
            f"load_id AS {LOAD_ID}",
            f"CAST(batch_no AS bigint) AS {LOAD_BATCH}",
            "job_id",
            "stage_id",
            "shard",
            "call_no",
            "batch_no",
        )
        join_keys = [LOAD_ID, LOAD_BATCH]
        return lookup_join(target.read_labelled(), lineage, join_keys).drop(*join_keys)

    def _planned(self) -> DataFrame:
        return self._read(self._plans, _STAGE_SCHEMA).selectExpr("explode(jobs) AS job")

    def _read(self, paths: list[SharedPath], schema: str) -> DataFrame:
        spark = self._ledger.spark
        if not (existing_paths := [str(path) for path in paths if path.exists()]):
            return create_literal_df(spark, [], schema)
        reader = create_snapshot_reader(spark)
        return reader.json(
            existing_paths, schema, recursiveFileLookup=True, mode="FAILFAST"
        )


def _flatten_job_columns(jobs: DataFrame) -> DataFrame:
    return jobs.selectExpr(
        "job.*",
        "target_id",
        "job.rule.key AS key_column",
        "job.rule.shards",
        "job.rule.truncate AS truncate_first",
    ).drop("rule", "load_token", "commit_no")
