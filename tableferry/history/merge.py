"""Incrementally merge a commit log with late and duplicate records into a stored job table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.progress import STATE_AFTER_STEP, latest_state
from tableferry.history.calls import deduplicate_commits
from tableferry.operators.frames import union_all
from tableferry.operators.skew import lookup_join
from tableferry.paths import SharedPath
from tableferry.workspace import observe, run_concurrently

# These version columns track which commits set each job's state, cursor and start time. Late
# commits are compared against them, so the result does not depend on which merge includes a commit.
_MERGE_FUNCTIONS = {
    "last_state": "greatest",
    "last_cursor": "greatest",
    "first_start": "least",
}

_DELTA_INPUT_COLUMNS = (
    "job_id",
    "step",
    "committed_at",
    "n_rows",
    "last_key",
    "elapsed_s",
)


def aggregate_job_deltas(commits: DataFrame) -> DataFrame:
    """Aggregate deduplicated commits into one delta per job, using order-independent aggregates."""

    def commit_id_when(condition: Column) -> Column:
        return F.when(condition, F.col("commit_id"))

    def with_version(commit_id: Column, value: Column) -> Column:
        return F.when(
            commit_id.isNotNull(), F.struct(commit_id.alias("commit_id"), value)
        )

    state_ids = commit_id_when(F.col("step").isin(*STATE_AFTER_STEP))
    cursor_ids = commit_id_when(F.expr("step = 'batch' AND last_key IS NOT NULL"))
    start_ids = commit_id_when(F.expr("step IN ('start', 'fail')"))
    version_cols = {
        "last_state": with_version(
            F.max(state_ids), latest_state("step", "commit_id").alias("state")
        ),
        "last_cursor": with_version(
            F.max(cursor_ids), F.max_by("last_key", cursor_ids).alias("last_key")
        ),
        "first_start": with_version(
            F.min(start_ids), F.min_by("committed_at", start_ids).alias("started_at")
        ),
    }
    return commits.groupBy("job_id").agg(
        F.expr("sum(IF(step = 'batch', nvl(n_rows, 0), NULL)) AS rows_copied"),
        F.expr("sum(IF(step = 'count', nvl(n_rows, 0), NULL)) AS rows_counted"),
        F.expr(
            "sum(IF(step IN ('count', 'batch'), nvl(elapsed_s, 0), NULL)) AS seconds"
        ),
        *(value.alias(name) for name, value in version_cols.items()),
    )


def apply_job_deltas(jobs: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the deltas to the jobs, including the version columns in the result."""
    is_first_merge = "first_start" not in jobs.columns
    merged = jobs.join(
        deltas.select("job_id", F.struct("*").alias("new")), "job_id", "left"
    )
    version_exprs = {
        name: f"new.{name}" if is_first_merge else f"{merge_func}({name}, new.{name})"
        for name, merge_func in _MERGE_FUNCTIONS.items()
    }
    # Never overwrite a start time that the job had before any merge.
    can_update_start = "started_at IS NULL" + (
        "" if is_first_merge else " OR first_start IS NOT NULL"
    )
    version_exprs["first_start"] = (
        f"IF({can_update_start}, {version_exprs['first_start']}, NULL)"
    )
    value_exprs = {
        "job_state": "nvl(last_state.state, job_state)",
        "lastseq": "nvl(last_cursor.last_key, lastseq)",
        "started_at": "nvl(first_start.started_at, started_at)",
        "rows_done": _add_to_total_sql("rows_done", "new.rows_copied"),
        "rows_total": _add_to_total_sql("rows_total", "new.rows_counted"),
        "elapsed_s": f"CAST({_add_to_total_sql('elapsed_s', 'new.seconds')} AS decimal(18,6))",
    }
    for exprs in (version_exprs, value_exprs):
        merged = merged.withColumns({name: F.expr(sql) for name, sql in exprs.items()})
    return merged.drop("new")


def get_updated_jobs(jobs: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the deltas to the jobs, returning only the original columns."""
    return apply_job_deltas(jobs, deltas).select(jobs.columns)


class JobTable:
    """A job table built by merging commits into the ``planned`` jobs, which may grow over time.

    Each merge atomically adds a folder holding the new commits (``seen``), the merged ``jobs``, and
    the orphan commits whose job is unknown (``set_aside``). The first merge that finds such a job
    among the planned jobs inserts it and applies its pending commits.
    """

    def __init__(self, spark: SparkSession, path: object, planned: DataFrame):
        self._spark = spark
        self._path = SharedPath(spark, path)
        self._planned = planned

    def jobs(self) -> DataFrame:
        return self._latest_jobs().drop(*_MERGE_FUNCTIONS)

    def set_aside(self) -> DataFrame | None:
        """Return the commits whose job is still unknown, or None if nothing has been merged yet."""
        if not self._merges():
            return None
        orphans = self._strays()
        return _find_orphan_commits(orphans, orphans, self._latest_jobs())

    def merge(self, commits: DataFrame) -> int:
        """Insert new jobs, apply previously unseen commits, and return the number of those commits."""
        merges, new_jobs = self._merges(), None
        if merges:
            seen_ids = self._spark.read.schema("commit_id bigint").parquet(
                *_get_merge_paths(merges, "seen")
            )
            commits = commits.join(seen_ids, "commit_id", "left_anti")
            new_jobs = self._planned.join(self._latest_jobs(), "job_id", "left_anti")
            new_jobs = None if new_jobs.isEmpty() else new_jobs
        with self._path.draft_folder() as staging_dir:
            merge_dir = staging_dir / "merge"
            observed, observation = observe(
                deduplicate_commits(commits, *_DELTA_INPUT_COLUMNS)
            )
            observed.write.parquet(str(merge_dir / "seen"))
            if (n_new_commits := observation.get["n_rows"]) or new_jobs is not None:
                new_commits = self._spark.read.schema(observed.schema).parquet(
                    str(merge_dir / "seen")
                )
                self._apply(new_commits, commits, new_jobs, merge_dir)
                merge_dir.move_to(self._path / f"merge_{len(merges) + 1:09d}")
        return n_new_commits

    def _apply(
        self,
        new_commits: DataFrame,
        raw_commits: DataFrame,
        new_jobs: DataFrame | None,
        merge_dir: SharedPath,
    ) -> None:
        jobs = self._latest_jobs()
        commits_to_apply = new_commits
        if new_jobs is not None:
            pending = lookup_join(
                self._strays(), new_jobs.select("job_id"), ["job_id"], "left_semi"
            )
            jobs = union_all([jobs, new_jobs])
            commits_to_apply = new_commits.union(pending.select(new_commits.columns))
        merged = apply_job_deltas(jobs, aggregate_job_deltas(commits_to_apply))
        find_orphans = partial(_find_orphan_commits, raw_commits, new_commits, jobs)
        run_concurrently(
            self._spark,
            lambda: merged.write.parquet(str(merge_dir / "jobs")),
            lambda: find_orphans().write.parquet(str(merge_dir / "set_aside")),
        )

    def _strays(self) -> DataFrame:
        return self._spark.read.parquet(*_get_merge_paths(self._merges(), "set_aside"))

    def _merges(self) -> list[SharedPath]:
        return [self._path / name for name in self._path.names()]

    def _latest_jobs(self) -> DataFrame:
        merges = self._merges()
        return (
            self._spark.read.parquet(str(merges[-1] / "jobs"))
            if merges
            else self._planned
        )


def _find_orphan_commits(
    commits: DataFrame, among: DataFrame, jobs: DataFrame
) -> DataFrame:
    unknown_job_ids = (
        among.select("job_id").distinct().join(jobs, "job_id", "left_anti")
    )
    return (
        lookup_join(commits, unknown_job_ids, ["job_id"], "left_semi")
        .select(commits.columns)
        .distinct()
    )


def _get_merge_paths(merges: list[SharedPath], name: str) -> list[str]:
    return [str(merge / name) for merge in merges]


def _add_to_total_sql(total: str, delta: str) -> str:
    """Build SQL that adds ``delta`` to ``total``. A null delta preserves the total, even if null."""
    return f"IF({delta} IS NULL, {total}, nvl({total}, 0) + {delta})"
