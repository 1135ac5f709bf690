"""Test that stored rules and stored jobs share cursors across runs without duplicating rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tableferry import FolderTarget, FrameSource, InvalidConfig, UnknownJob
from tableferry.loading.catalogued import Catalog
from tableferry.loading.configured import Configuration, run_configured_stage
from tableferry.loading.stored import StoredJobs
from tableferry.operators.frames import create_literal_df
from tableferry.plans.stage import plan_stage
from tableferry.queries.data import SCHEMAS
from tableferry.queries.stages import nightly_stage_cycle, stored_jobs_run
from tableferry.targets import BatchLabel
from tests.comparing import run_sql
from tests.workbench import keys, collect_sorted_rows

SOURCE_ID, STARTED = 1, datetime(2024, 5, 6)
INCREMENTAL_RULE_ROW = (SOURCE_ID, 10, "id", Decimal(1), 2, False, None, 2)


class MigrationFixture:
    """A source of sequential IDs, with catalog tables describing it and its targets."""

    def __init__(self, bench):
        self.spark = bench.spark
        self.ledger = bench.ledger
        self.folder = bench.ledger.path.parent / "targets"
        self.tables = self.table(
            "catalog_tables", (SOURCE_ID, 1, "legacy", "numbers", "f")
        )
        comment = "handed out by the old system"
        self.columns = self.table(
            "catalog_columns",
            *(
                (rel_id, 1, "id", "bigint", False, False, None, comment)
                for rel_id in (1, 10, 11)
            ),
        )

    def table(self, name: str, *rows: tuple):
        return create_literal_df(self.spark, rows, SCHEMAS[name])

    def sources(self, max_id: int) -> dict:
        return {"numbers": FrameSource(self.spark.range(1, max_id + 1))}

    def target(self, target_id: int = 10) -> FolderTarget:
        return FolderTarget(
            self.spark, self.folder / f"{target_id}_from_1", "id bigint"
        ).create()

    def run(self, max_id: int, *rules: tuple, jobs=(), declared=None) -> list[tuple]:
        control_dfs = self.table("copy_rules", *rules), self.table("copy_jobs", *jobs)
        keys_df = None if declared is None else self.table("catalog_keys", *declared)
        configuration = Configuration(*control_dfs, self.tables, self.columns, keys_df)
        result_df = run_configured_stage(
            self.ledger, configuration, self.sources(max_id), self.folder
        )
        return collect_sorted_rows(result_df, "target_id", "job_state", "rows_done")

    def take_over(self, jobs, tasks, max_id: int) -> StoredJobs:
        catalog = Catalog(self.tables)
        return StoredJobs(
            self.ledger, jobs, tasks, catalog, self.sources(max_id), self.folder
        )


@pytest.fixture
def fleet(bench) -> MigrationFixture:
    return MigrationFixture(bench)


def make_job_row(job_id: int, shard: int, lastseq: int) -> tuple:
    return job_id, 7, 10, shard, lastseq, 1, 5, Decimal(1), STARTED, "failed"


def test_subsequent_stages_load_only_new_rows(fleet):
    jobs = [make_job_row(500, 0, 2), make_job_row(501, 1, 3)]
    results = [
        fleet.run(max_id, INCREMENTAL_RULE_ROW, jobs=jobs) for max_id in (6, 6, 9)
    ]
    assert results == [[(10, "completed", n_rows)] for n_rows in (3, 0, 3)]
    assert collect_sorted_rows(fleet.target().read()) == keys(range(4, 10))
    assert fleet.ledger.stage(1).job_ids == [502, 503]
    with pytest.raises(UnknownJob):
        fleet.ledger.job(501)


def test_full_refresh_invalidates_stored_cursors(fleet):
    jobs = [make_job_row(500, 0, 90), make_job_row(501, 1, 91)]
    fleet.run(2, (*INCREMENTAL_RULE_ROW[:5], True, None, None), jobs=jobs)
    fleet.run(5, INCREMENTAL_RULE_ROW, jobs=jobs)
    assert collect_sorted_rows(fleet.target().read()) == keys(range(1, 6))


def test_keyless_rule_is_recorded_as_configured_with_note(fleet):
    keyless_rule = (SOURCE_ID, 10, None, Decimal(1), 3, True, None, 2)
    assert fleet.run(5, keyless_rule) == [(10, "completed", 5)]
    jobs = fleet.ledger.stage(1).jobs
    assert [(job.rule.shards, job.rule.batch_size) for job in jobs] == [(3, 2)] * 3
    assert [job.rows_done for job in jobs] == [5, 0, 0] and "no key" in jobs[0].note


def test_key_constraints_are_enforced_when_provided(fleet):
    parent_rule = (SOURCE_ID, 10, None, Decimal(1), 1, False, "id < 4", None)
    child_rule = (SOURCE_ID, 11, None, Decimal(2), 1, False, None, None)
    constraints = [
        (1, 10, "p", [1], None),
        (2, 11, "f", [1], 10),
        (3, 11, "u", [1, 9], None),
    ]
    assert fleet.run(3, parent_rule, child_rule, declared=constraints) == [
        (10, "completed", 3),
        (11, "completed", 3),
    ]
    fleet.run(4, parent_rule, child_rule, declared=constraints)
    assert [job.error_code for job in fleet.ledger.stage(2).jobs] == [
        "duplicate_key",
        "orphan",
    ]
    assert (
        collect_sorted_rows(fleet.target(10).read())
        == collect_sorted_rows(fleet.target(11).read())
        == keys(1, 2, 3)
    )
    with pytest.raises(InvalidConfig, match="key 2"):
        fleet.run(4, child_rule, declared=constraints)


def test_stored_plan_jobs_run_by_id_and_truncate_target_once(fleet, tmp_path):
    fleet.target().append(fleet.spark.range(99, 100), BatchLabel("earlier", 1))
    rules_df = fleet.table(
        "copy_rules", (*INCREMENTAL_RULE_ROW[:5], True, "id <> 3", 2)
    )
    plan_stage(
        rules_df, fleet.table("copy_jobs", make_job_row(500, 0, 2)), tmp_path / "plan"
    )
    plan_dfs = [
        fleet.spark.read.parquet(f"{tmp_path}/plan/{name}")
        for name in ("jobs", "tasks")
    ]

    for job_id, max_id in ((502, 6), (501, 6), (502, 7)):
        stored_jobs = fleet.take_over(*plan_dfs, max_id)
        stored_jobs.call(job_id)
    assert collect_sorted_rows(fleet.target().read()) == keys(1, 2, 4, 5, 6, 7)
    assert collect_sorted_rows(
        stored_jobs.records(), "job_id", "lastseq", "rows_done", "rows_total"
    ) == [
        (501, 6, 3, 3),
        (502, 7, 3, 3),
    ]
    with pytest.raises(UnknownJob, match="500"):
        stored_jobs.call(500, 501)


def test_next_stage_resumes_from_cursor_of_executed_stored_job(fleet):
    jobs = [make_job_row(500, 0, 2), make_job_row(501, 1, 3)]
    tasks = [
        (500 + shard, 1, 10, "id", False, f"id % 2 = {shard}", 1) for shard in (0, 1)
    ]
    stored_jobs = fleet.take_over(
        fleet.table("copy_jobs", *jobs), fleet.table("copy_tasks", *tasks), 8
    )
    stored_jobs.call(501)
    unchanged_job, executed_job = collect_sorted_rows(stored_jobs.records())
    assert unchanged_job == jobs[0]
    assert (executed_job[4:7], executed_job[8:]) == ((7, 3, 7), (STARTED, "completed"))
    fleet.run(9, INCREMENTAL_RULE_ROW, jobs=jobs)
    assert collect_sorted_rows(fleet.target().read()) == keys(range(4, 10))


def query_expected_count_and_cursor(
    data_dir: str, task: dict, condition: str
) -> tuple[int, int]:
    """Return the number of rows a rule or task selects above ``lastseq``, and the new cursor."""
    key = task["key_column"] or "NULL"
    sql = f"""SELECT count(*) AS n_rows, coalesce(max({key}), {task["lastseq"]}) AS cursor
        FROM {task["table_name"]} WHERE ({task["row_filter"] or "true"}) AND {condition}
            AND coalesce({key} > {task["lastseq"]}, true)"""
    return tuple(run_sql(sql, data_dir).to_pylist()[0].values())


def test_nightly_stage_cycle_matches_reference_per_shard(spark, sample_tables):
    shards_sql = """SELECT *, (SELECT coalesce(max(lastseq), 0) FROM copy_jobs j
                           WHERE (j.target_id, j.shard) = (r.target_id, r.shard)) AS lastseq
        FROM (SELECT *, unnest(range(shards)) AS shard
              FROM copy_rules JOIN catalog_tables ON rel_id = source_id
              WHERE table_name IN ('src_accounts', 'src_postings')) r"""
    expected = []
    for task in run_sql(shards_sql, sample_tables).to_pylist():
        n_stored = 0
        shard_filter = f"{task['key_column']} % {task['shards']} = {task['shard']}"
        for night, arrival_filter in enumerate(
            ("arrived_at < '2024-12-01'", "true", "true"), start=1
        ):
            if task["truncate_first"]:
                n_stored = task["lastseq"] = 0
            n_rows, cursor = query_expected_count_and_cursor(
                sample_tables, task, f"{shard_filter} AND {arrival_filter}"
            )
            n_stored += n_rows
            row_key = (night, task["target_id"], task["shard"])
            expected.append(
                (*row_key, task["lastseq"], cursor, n_rows, n_stored, "completed")
            )
            task["lastseq"] = cursor

    actual = collect_sorted_rows(nightly_stage_cycle(spark, sample_tables))
    assert [row[:3] + row[4:] for row in actual] == sorted(expected)
    max_stored_job_id = run_sql("SELECT max(job_id) FROM copy_jobs", sample_tables)[0][
        0
    ].as_py()
    assert len({row[3] for row in actual if row[3] > max_stored_job_id}) == len(actual)


def test_resuming_unfinished_jobs_matches_reference_per_job(spark, sample_tables):
    unfinished_sql = """
        FROM (FROM copy_jobs QUALIFY stage_id = max(stage_id) OVER (PARTITION BY target_id))
        JOIN copy_tasks USING (job_id, target_id) JOIN catalog_tables ON rel_id = source_id
        WHERE job_state <> 'completed' AND table_name LIKE 'src%'"""
    expected = []
    for task in run_sql(unfinished_sql, sample_tables).to_pylist():
        row_key = task["job_id"], task["target_id"], task["shard"]
        rows_done = task["rows_done"]
        rows_total = task["rows_total"]
        if "reviewed_by" in (task["row_filter"] or ""):
            expected.append(
                (*row_key, "failed", 0, task["lastseq"], rows_done, rows_total)
            )
        else:
            n_rows, cursor = query_expected_count_and_cursor(
                sample_tables, task, "true"
            )
            counters = n_rows, cursor, rows_done + n_rows, (rows_total or 0) + n_rows
            expected.append((*row_key, "completed", *counters))
    assert collect_sorted_rows(stored_jobs_run(spark, sample_tables)) == sorted(
        expected
    )


@pytest.mark.parametrize("job", [nightly_stage_cycle, stored_jobs_run])
def test_returns_empty_result_without_rules_or_jobs(spark, empty_tables, job):
    assert job(spark, empty_tables).isEmpty()
