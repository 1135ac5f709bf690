"""Test stage report calculations and the output of the run history jobs."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tableferry.functions.progress import job_rate
from tableferry.history.cursors import get_max_cursors
from tableferry.history.merge import JobTable
from tableferry.history.purge import purge_history
from tableferry.history.report import stage_report
from tableferry.operators.frames import create_literal_df
from tableferry.queries.commit_log import JOB_RECORD_MERGE_SQL
from tableferry.queries.data import read_tables
from tests.comparing import assert_matches_sql
from tests.workbench import collect_sorted_rows

START = datetime(2024, 1, 1)


def test_report_sums_rates_and_truncates_progress_and_eta(spark):
    jobs = [
        ("a", 500, 500, 100, START, "completed"),
        ("a", 80, 1500, 30, START + timedelta(seconds=10), "running"),
        ("a", 0, None, None, START + timedelta(seconds=20), "failed"),
        ("b", 0, None, None, None, "pending"),
        ("c", 0, 0, 2, START, "completed"),
        ("d", 5, 1, 0, START, "failed"),
    ]
    schema = """stage_id int, target_id string, rows_done bigint, rows_total bigint,
        elapsed_s decimal(18,6), started_at timestamp_ntz, job_state string"""
    report_df = stage_report(
        create_literal_df(spark, [(1, *job) for job in jobs], schema)
    )
    eta = START + timedelta(seconds=252)
    assert collect_sorted_rows(report_df.drop("stage_id", "job_start")) == [
        ("a", "running", 580, 2000, 100, Decimal("7.67"), Decimal("0.29"), 252, eta),
        ("b", "pending", 0, None, None, None, None, None, None),
        ("c", "completed", 0, 0, 2, 0, None, None, None),
        ("d", "failed", 5, 1, 0, None, 5, None, None),
    ]


@pytest.mark.parametrize(
    ("n_rows", "seconds", "rate"),
    [
        (1, "8", "0.13"),
        (-1, "8", "-0.13"),
        (1, "200.000001", "0.00"),
        (1_000_000_000, "200000000000.000001", "0.00"),
        (2**63 - 1, "0.000001", f"{2**63 - 1}000000"),
    ],
)
def test_job_rate_avoids_double_rounding_and_precision_loss(
    spark, n_rows, seconds, rate
):
    job_df = create_literal_df(
        spark, [(n_rows, Decimal(seconds))], "n_rows bigint, s decimal(18,6)"
    )
    assert job_df.select(job_rate("n_rows", "s")).first()[0] == Decimal(rate)


def test_merging_late_and_overlapping_commits_matches_single_merge(
    spark, awkward_tables, tmp_path
):
    jobs_df, commits_df = read_tables(
        spark, awkward_tables, "copy_jobs", "copy_commits"
    )
    table = JobTable(spark, tmp_path / "jobs", jobs_df)
    for batch_filter in ("commit_id > 3000", "commit_id % 2 = 0", "commit_id < 4000"):
        assert table.merge(commits_df.filter(batch_filter)) > 0
    assert table.merge(commits_df) == 0

    assert_matches_sql(table.jobs(), JOB_RECORD_MERGE_SQL, awkward_tables)
    unmatched_sql = (
        "SELECT DISTINCT * FROM copy_commits ANTI JOIN copy_jobs USING (job_id)"
    )
    assert_matches_sql(table.set_aside(), unmatched_sql, awkward_tables)


def test_unmatched_commits_are_applied_once_when_their_job_arrives(
    spark, awkward_tables, tmp_path
):
    jobs_df, commits_df = read_tables(
        spark, awkward_tables, "copy_jobs", "copy_commits"
    )
    JobTable(spark, tmp_path / "jobs", jobs_df.filter("job_id % 3 > 0")).merge(
        commits_df
    )
    table = JobTable(spark, tmp_path / "jobs", jobs_df)
    assert [table.merge(commits_df) for _ in range(2)] == [0, 0]

    assert_matches_sql(table.jobs(), JOB_RECORD_MERGE_SQL, awkward_tables)
    assert table.set_aside().join(jobs_df, "job_id").isEmpty()


def test_purge_writes_retained_rows_and_preserves_cursors(
    spark, sample_tables, tmp_path
):
    history_dfs = read_tables(
        spark, sample_tables, "copy_stages", "copy_jobs", "copy_tasks"
    )
    result_df = purge_history(*history_dfs, datetime(2024, 7, 1), tmp_path / "rest")
    retained_dfs = [
        spark.read.parquet(f"{tmp_path}/rest/{name}")
        for name in ("stages", "jobs", "tasks")
    ]

    removed_counts_df = result_df.selectExpr(
        "count_if(purged)", "sum(jobs_removed)", "sum(tasks_removed)"
    )
    for before_df, after_df, n_removed in zip(
        history_dfs, retained_dfs, removed_counts_df.first()
    ):
        assert before_df.count() - after_df.count() == n_removed > 0
        assert after_df.exceptAll(before_df).isEmpty()
    cursor_dfs = [
        get_max_cursors(jobs_df).filter("lastseq > 0")
        for jobs_df in (history_dfs[1], retained_dfs[1])
    ]
    assert collect_sorted_rows(cursor_dfs[0]) == collect_sorted_rows(cursor_dfs[1])
