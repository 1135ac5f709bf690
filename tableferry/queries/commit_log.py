"""Jobs that analyze the fleet's commit log and merge it into the job table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.history import calls
from tableferry.history.merge import JobTable
from tableferry.queries.data import read_table, read_tables
from tableferry.workspace import output_folder

_CALLS_SQL = """
WITH steps AS (
    SELECT *, CAST(count(*) FILTER (step = 'start')
                   OVER (PARTITION BY job_id ORDER BY commit_id) AS int) AS call_no
    FROM (SELECT DISTINCT * FROM copy_commits)
), calls AS (
    SELECT job_id, call_no, arg_min(committed_at, commit_id) AS started_at,
           arg_max(committed_at, commit_id) AS ended_at, max(committed_at) AS latest_at,
           arg_max(step, commit_id) AS last_step, count(*) FILTER (step = 'batch') AS n_batches,
           CAST(coalesce(sum(n_rows) FILTER (step = 'batch'), 0) AS bigint) AS rows_copied
    FROM steps WHERE call_no > 0 GROUP BY job_id, call_no
)
"""


def job_record_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the commit log into a job table that tracks applied commits.

    Commits for unknown jobs are quarantined.
    """
    jobs_df, commits_df = read_tables(spark, data_dir, "copy_jobs", "copy_commits")
    job_table = JobTable(spark, output_folder(spark, "job_table"), jobs_df)
    job_table.merge(commits_df)
    return job_table.jobs()


JOB_RECORD_MERGE_SQL = """
WITH effects AS (
    SELECT job_id,
           arg_max(last_key, commit_id) FILTER (step = 'batch' AND last_key IS NOT NULL) AS cursor,
           sum(coalesce(n_rows, 0)) FILTER (step = 'batch') AS copied,
           sum(coalesce(n_rows, 0)) FILTER (step = 'count') AS counted,
           sum(coalesce(elapsed_s, 0)) FILTER (step IN ('count', 'batch')) AS worked,
           arg_min(committed_at, commit_id) FILTER (step IN ('start', 'fail')) AS first_start,
           arg_max(step, commit_id) FILTER (step IN ('start', 'complete', 'fail')) AS last_step
    FROM (SELECT DISTINCT * FROM copy_commits) GROUP BY job_id
)
SELECT job_id, stage_id, target_id, shard, coalesce(cursor, lastseq) AS lastseq,
       CAST(rows_done + coalesce(copied, 0) AS bigint) AS rows_done,
       CAST(coalesce(rows_total + counted, rows_total, counted) AS bigint) AS rows_total,
       CAST(coalesce(elapsed_s + worked, elapsed_s, worked) AS decimal(18,6)) AS elapsed_s,
       coalesce(started_at, first_start) AS started_at,
       CASE last_step WHEN 'start' THEN 'running' WHEN 'complete' THEN 'completed'
                      WHEN 'fail' THEN 'failed' ELSE job_state END AS job_state
FROM copy_jobs LEFT JOIN effects USING (job_id)
"""


def job_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job run, with its batch count, rows copied and outcome."""
    return calls.summarize_job_runs(read_table(spark, data_dir, "copy_commits"))


JOB_ATTEMPTS_SQL = f"""{_CALLS_SQL}
SELECT job_id, call_no, started_at, ended_at, n_batches, rows_copied,
       CASE WHEN last_step = 'complete' THEN 'completed' WHEN last_step = 'fail' THEN 'failed'
            WHEN call_no < max(call_no) OVER (PARTITION BY job_id) THEN 'interrupted'
            ELSE 'open' END AS outcome
FROM calls
"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent job runs per day, for sizing the worker pool."""
    return calls.peak_concurrency(read_table(spark, data_dir, "copy_commits"))


PEAK_CONCURRENCY_SQL = f"""{_CALLS_SQL}, counted AS (
    SELECT own.started_at, count(*) AS concurrency
    FROM calls own JOIN calls other ON own.started_at BETWEEN other.started_at AND other.latest_at
    GROUP BY own.job_id, own.call_no, own.started_at
)
SELECT CAST(started_at AS date) AS run_day, count(*) AS n_calls, max(concurrency) AS peak,
       first(started_at ORDER BY concurrency DESC, started_at) AS peak_at
FROM counted GROUP BY run_day
"""


def failure_recovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures by error code, with recovery counts and time to recovery."""
    return calls.summarize_failure_recovery(read_table(spark, data_dir, "copy_commits"))


FAILURE_RECOVERY_SUMMARY_SQL = """
WITH failures AS (
    SELECT f.job_id, coalesce(f.error_code, 'unknown') AS error_code,
           (arg_min(epoch_us(c.committed_at), c.commit_id) - epoch_us(f.committed_at)) / 1e6 AS took
    FROM copy_commits f
    LEFT JOIN copy_commits c
        ON c.job_id = f.job_id AND c.step = 'complete' AND c.commit_id > f.commit_id
    WHERE f.step = 'fail'
    GROUP BY f.commit_id, f.job_id, f.error_code, f.committed_at
)
SELECT error_code, count(*) AS n_failures, count(DISTINCT job_id) AS n_jobs,
       count(took) AS n_recovered, avg(took) AS mean_recovery_s, max(took) AS max_recovery_s
FROM failures GROUP BY error_code
"""


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of copy throughput by batch size."""
    return calls.rate_percentiles(read_table(spark, data_dir, "copy_commits"))
