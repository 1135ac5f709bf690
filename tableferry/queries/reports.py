"""Reports on the fleet's stages, jobs and rule snapshots, plus history retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableferry.history import changes, cursors, purge, report
from tableferry.queries.data import read_table, read_tables
from tableferry.workspace import output_folder

_PURGE_CUTOFF = datetime(2024, 7, 1)

OVERALL_STATE_SQL = """
CASE WHEN bool_or(job_state = 'running') THEN 'running'
     WHEN bool_or(job_state = 'failed') THEN 'failed'
     WHEN bool_or(job_state = 'pending') THEN 'pending' ELSE 'completed' END
"""


def stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report state, row counts, throughput, progress and ETA for each stage and target."""
    return report.stage_report(
        *read_tables(spark, data_dir, "copy_jobs", "copy_stages")
    )


STAGE_REPORT_SQL = f"""
WITH timed AS (
    SELECT *, nullif(CAST(CAST(elapsed_s AS decimal(30,6)) * 1000000 AS hugeint), 0) AS micros
    FROM copy_jobs SEMI JOIN copy_stages USING (stage_id)
), loads AS (
    SELECT stage_id, target_id, min(started_at) AS job_start, {OVERALL_STATE_SQL} AS state,
           sum(rows_done) AS done, sum(rows_total) AS total, max(elapsed_s) AS elapsed_s,
           sum((CAST(rows_done AS hugeint) * 200000000 + micros) // (2 * micros)) AS hundredths
    FROM timed GROUP BY stage_id, target_id
)
SELECT stage_id, target_id, job_start, state AS job_state, CAST(done AS bigint) AS rows_done,
       CAST(total AS bigint) AS rows_total, elapsed_s,
       CAST(CAST(hundredths AS decimal(28,0)) * 0.01 AS decimal(28,2)) AS rate,
       CAST(CAST(done * 100 // nullif(total, 0) AS decimal(22,0)) * 0.01 AS decimal(22,2))
           AS progress,
       try_cast(total * 100 // nullif(hundredths * 36, 0) * 36 AS bigint) AS eti_s,
       CASE WHEN eti_s < date_diff('second', job_start, TIMESTAMP '10000-01-01')
            THEN job_start + to_microseconds(eti_s * 1000000) END AS eta
FROM loads
"""


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs and targets in each stage."""
    return report.stage_summary(read_table(spark, data_dir, "copy_jobs"))


STAGE_SUMMARY_SQL = """
SELECT stage_id, count(*) AS n_jobs, count(DISTINCT target_id) AS n_targets
FROM copy_jobs GROUP BY stage_id
"""


def latest_target_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's latest status and the number of stages since its last completed load."""
    return report.latest_target_status(read_table(spark, data_dir, "copy_jobs"))


LATEST_TARGET_STATUS_SQL = f"""
WITH loads AS (
    SELECT target_id, stage_id, {OVERALL_STATE_SQL} AS state, sum(rows_done) AS done
    FROM copy_jobs GROUP BY target_id, stage_id
), dated AS (
    SELECT *,
           max(stage_id) FILTER (state = 'completed') OVER (PARTITION BY target_id) AS complete_in
    FROM loads
)
SELECT target_id, max(stage_id) AS stage_id, arg_max(state, stage_id) AS job_state,
       CAST(arg_max(done, stage_id) AS bigint) AS rows_done, complete_in AS last_completed_stage,
       count(*) FILTER (complete_in IS NULL OR stage_id > complete_in) AS stages_behind
FROM dated GROUP BY target_id, complete_in
"""


def straggler_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slowest completed shard of each sharded load."""
    return report.straggler_shards(read_table(spark, data_dir, "copy_jobs"))


STRAGGLER_SHARDS_SQL = """
SELECT stage_id, target_id, count(*) OVER load AS n_jobs, job_id, shard, elapsed_s,
       elapsed_s / median(CAST(elapsed_s AS double)) OVER load AS slowdown,
       rows_done / nullif(sum(rows_done) OVER load, 0) AS row_share
FROM copy_jobs WHERE job_state = 'completed' AND elapsed_s > 0
WINDOW load AS (PARTITION BY stage_id, target_id)
QUALIFY n_jobs > 1
    AND row_number() OVER (PARTITION BY stage_id, target_id ORDER BY elapsed_s DESC, job_id) = 1
"""


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor each shard would resume from and whether a refresh has made it stale."""
    return cursors.high_watermark(
        *read_tables(spark, data_dir, "copy_jobs", "copy_tasks")
    )


HIGH_WATERMARK_SQL = """
WITH dated AS (
    SELECT j.*,
           max(stage_id) FILTER (truncate_first) OVER (PARTITION BY j.target_id) AS refreshed_in
    FROM copy_jobs j LEFT JOIN copy_tasks USING (job_id)
)
SELECT target_id, shard, max(lastseq) AS lastseq,
       coalesce(max(lastseq) FILTER (refreshed_in IS NULL OR stage_id >= refreshed_in), 0)
           AS since_refresh,
       max(lastseq) > since_refresh AS is_stale
FROM dated GROUP BY target_id, shard
"""


def resume_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incomplete jobs to resume after an outage."""
    return cursors.resume_worklist(
        *read_tables(spark, data_dir, "copy_jobs", "copy_tasks")
    )


RESUME_WORKLIST_SQL = """
SELECT job_id, stage_id, j.target_id, shard, job_state, lastseq, source_id, key_column, row_filter,
       batch_size,
       CASE WHEN rows_total IS NOT NULL THEN greatest(rows_total - rows_done, 0) END AS rows_left
FROM (FROM copy_jobs QUALIFY stage_id = max(stage_id) OVER (PARTITION BY target_id)) j
JOIN copy_tasks USING (job_id)
WHERE job_state <> 'completed'
"""


def rule_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rule settings that changed between consecutive stages of each target."""
    return changes.find_rule_changes(
        *read_tables(spark, data_dir, "copy_jobs", "copy_tasks")
    )


RULE_CHANGE_HISTORY_SQL = """
WITH loads AS (
    SELECT j.target_id, stage_id, truncate_first, batch_size, row_filter,
           count(*) OVER (PARTITION BY j.target_id, stage_id) AS n_jobs
    FROM copy_jobs j JOIN copy_tasks USING (job_id)
    QUALIFY job_id = min(job_id) OVER (PARTITION BY j.target_id, stage_id)
), settings AS (
    SELECT target_id, stage_id,
           unnest(['shards', 'truncate_first', 'batch_size', 'row_filter']) AS setting,
           unnest([CAST(n_jobs AS varchar), CAST(truncate_first AS varchar),
                   CAST(batch_size AS varchar),
                   CASE WHEN n_jobs = 1 THEN row_filter WHEN contains(row_filter, ' AND ')
                        THEN substr(row_filter, strpos(row_filter, ' AND ') + 5) END]) AS new_value
    FROM loads
)
SELECT target_id, stage_id, lag(stage_id) OVER history AS previous_stage_id, setting,
       lag(new_value) OVER history AS old_value, new_value
FROM settings
WINDOW history AS (PARTITION BY target_id, setting ORDER BY stage_id)
QUALIFY previous_stage_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""


def history_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the history, dropping stages before the cutoff that hold no active cursor."""
    history = read_tables(spark, data_dir, "copy_stages", "copy_jobs", "copy_tasks")
    return purge.purge_history(
        *history, _PURGE_CUTOFF, output_folder(spark, "purged_history")
    )


HISTORY_PURGE_SQL = f"""
WITH holders AS (
    SELECT stage_id FROM copy_jobs WHERE lastseq > 0
    QUALIFY row_number() OVER (PARTITION BY target_id, shard ORDER BY lastseq DESC, job_id DESC) = 1
), judged AS (
    SELECT stage_id,
           (created_at < '{_PURGE_CUTOFF}') IS TRUE AND stage_id NOT IN (FROM holders) AS purged
    FROM copy_stages
)
SELECT stage_id, purged, count(j.job_id) FILTER (purged) AS jobs_removed,
       count(t.job_id) FILTER (purged) AS tasks_removed
FROM judged LEFT JOIN copy_jobs j USING (stage_id) LEFT JOIN copy_tasks t ON t.job_id = j.job_id
GROUP BY stage_id, purged
"""
