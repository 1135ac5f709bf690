"""Test that every built-in job with a reference SQL query matches the DuckDB result."""

from __future__ import annotations

import inspect

import pytest

from tableferry.queries import get_builtin_jobs
from tests.comparing import assert_matches_sql

JOBS = get_builtin_jobs()
SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}

# Jobs whose query plan depends on table size or data skew.
ADAPTIVE_JOBS = (
    "batch_boundaries",
    "boolean_template_assignment",
    "column_mapping",
    "failure_recovery_summary",
    "foreign_key_violations",
    "high_watermark",
    "history_purge",
    "job_attempts",
    "key_ordered_write",
    "latest_target_status",
    "load_waves",
    "migration_groups",
    "missed_rows_audit",
    "ordered_batched_load",
    "peak_concurrency",
    "plan_stage",
    "quarantine_load",
    "refresh_closure",
    "resume_worklist",
    "retry_after_repair",
    "rule_change_history",
    "rule_validation",
    "rules_from_key_options",
    "self_reference_load",
    "straggler_shards",
)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, name, data_dir):
    assert_matches_sql(JOBS[name](spark, data_dir), SQL_BY_JOB[name], data_dir)


@pytest.mark.parametrize("name", ADAPTIVE_JOBS)
def test_large_table_plan_matches_reference_sql(
    spark, name, awkward_tables, as_if_huge
):
    assert_matches_sql(
        JOBS[name](spark, awkward_tables), SQL_BY_JOB[name], awkward_tables
    )
