"""Test job planning and execution through the public API."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tableferry import (
    Check,
    FolderTarget,
    ForeignKey,
    InvalidRule,
    JobsFailed,
    LoadError,
    Rule,
    Unique,
    UnknownJob,
    UnknownTable,
)
from tableferry.history.report import stage_summary
from tableferry.paths import SharedPath
from tableferry.settings import ROWS_PER_WRITE
from tests.workbench import keys, collect_sorted_rows


def get_job_failures(run_jobs) -> list[tuple]:
    with pytest.raises(JobsFailed) as exc_info:
        run_jobs()
    return [(job.rule.target, job.shard, job.error_code) for job in exc_info.value.jobs]


class TestPlanning:
    def test_jobs_are_ordered_by_priority_then_condition(self, bench):
        bench.source("old", "id int")
        rules = [
            Rule("old", "last", priority=10),
            Rule("old", "unfiltered", priority=2),
            Rule("old", "filtered", priority=2, condition="id > 0"),
            Rule("old", "first", key="id", shards=2, priority=1.5),
        ]
        for rule in rules:
            bench.target(rule.target, "id int")
        planned_jobs = [
            (job.job_id, job.rule.target, job.shard) for job in bench.plan(rules).jobs
        ]
        assert planned_jobs == [
            (1, "first", 0),
            (2, "first", 1),
            (3, "filtered", 0),
            (4, "unfiltered", 0),
            (5, "last", 0),
        ]

    def test_planning_does_not_copy_data(self, bench):
        bench.source("old", "id int", keys(1, 2))
        target = bench.target("new", "id int")
        bench.plan([Rule("old", "new", key="id", shards=2)])
        assert collect_sorted_rows(target.read()) == []
        assert collect_sorted_rows(
            bench.report(), "target_id", "job_state", "rows_done", "job_start"
        ) == [("new", "pending", 0, None)]

    def test_edited_rule_affects_only_later_stages(self, bench):
        bench.source("old", "id int")
        bench.target("small", "id int")
        bench.target("large", "id int")
        rules = [
            Rule("old", "small", key="id", priority=2),
            Rule("old", "large", key="id", shards=2),
        ]
        bench.plan(rules)
        assert bench.plan([replace(rule, shards=1) for rule in rules]).job_ids == [4, 5]
        assert collect_sorted_rows(stage_summary(bench.audit.jobs())) == [
            (1, 3, 2),
            (2, 2, 2),
        ]
        assert collect_sorted_rows(bench.report(2), "stage_id", "target_id") == [
            (2, "large"),
            (2, "small"),
        ]
        assert bench.ledger.job(2).rule == rules[1]

    def test_incremental_rule_can_be_resharded_before_first_run(self, bench):
        bench.source("old", "id int")
        bench.target("new", "id int")
        rule = Rule("old", "new", key="id", shards=2, truncate=False)
        bench.plan([rule])
        assert [job.lastseq for job in bench.plan([replace(rule, shards=1)]).jobs] == [
            0
        ]

    def test_selected_targets_must_exist_but_do_not_require_a_rule(self, bench):
        bench.target("spare", "id int")
        assert bench.plan([], only=["spare"]).jobs == []
        with pytest.raises(UnknownTable):
            bench.plan([], only=["spare", "nowhere"])
        assert bench.ledger.last_stage_id() == 1

    def test_load_does_not_create_missing_target(self, bench, tmp_path):
        bench.source("old", "id int")
        bench.tables.targets["new"] = FolderTarget(
            bench.spark, tmp_path / "new", "id int"
        )
        with pytest.raises(UnknownTable):
            bench.load([Rule("old", "new")])
        bench.target("other", "id int")
        with pytest.raises(UnknownTable):
            bench.plan([Rule("old", "other", quarantine="new")])

    @pytest.mark.parametrize("job_id", [-1, 0, 2, 100])
    def test_rejects_unknown_job(self, bench, job_id):
        bench.source("old", "id int")
        bench.target("new", "id int")
        bench.plan([])
        bench.plan([Rule("old", "new")])
        with pytest.raises(UnknownJob, match=f"job {job_id} not found"):
            bench.copy(job_id)

    def test_rejects_unknown_stage(self, bench):
        with pytest.raises(UnknownJob):
            bench.run(1)

    @pytest.mark.parametrize(
        "settings",
        [
            {"key": "id", "shards": 0},
            {"key": "id", "batch_size": 0},
            {"shards": 2},
            {"batch_size": 5},
            {"ordered": True},
        ],
    )
    def test_rejects_invalid_rule(self, bench, settings):
        bench.source("old", "id int")
        bench.target("new", "id int")
        with pytest.raises(InvalidRule):
            bench.plan([Rule("old", "new", **settings)])

    def test_rejects_multiple_rules_for_same_target(self, bench):
        bench.source("old", "id int")
        bench.source("older", "id int")
        bench.target("new", "id int")
        with pytest.raises(InvalidRule, match="shared_target"):
            bench.plan([Rule("old", "new"), Rule("older", "new")])


class TestCopying:
    def test_condition_is_applied_to_every_shard(self, bench):
        schema = "id int NOT NULL, value smallint NOT NULL"
        bench.source("old", schema, [(key, key - 100) for key in range(1, 200)])
        target = bench.target(
            "new", schema, Unique("pk", ["id"]), Check("plus", "value >= 0")
        )
        stage = bench.plan(
            [Rule("old", "new", key="id", shards=2, condition="value >= 0")]
        )
        for job_id in reversed(stage.job_ids):
            bench.copy(job_id)
        assert collect_sorted_rows(target.read(), "id") == keys(range(100, 200))

    def test_or_condition_does_not_bypass_shard_or_cursor_filter(self, bench):
        bench.source("old", "id int", keys(range(1, 10)))
        target = bench.target("new", "id int")
        stage = bench.load(
            [Rule("old", "new", key="id", shards=2, condition="id < 3 OR id > 7")]
        )
        bench.copy(*stage.job_ids)
        assert collect_sorted_rows(target.read()) == keys(1, 2, 8, 9)

    def test_sharded_batches_resume_after_source_grows(self, bench):
        def populate_source(n_rows: int) -> None:
            rows = [(key, key, f"name{key}") for key in range(1, n_rows + 1)]
            bench.source("old", "id int, age int, name string", rows)

        target = bench.target(
            "new", "id int NOT NULL, name string NOT NULL, age smallint NOT NULL"
        )
        populate_source(1000)
        stage = bench.load(
            [Rule("old", "new", "id", shards=2, truncate=False, batch_size=200)]
        )
        populate_source(2000)
        jobs = bench.copy(*stage.job_ids)

        assert collect_sorted_rows(bench.audit.batches(), "shard", "lastseq") == [
            *((0, cursor) for cursor in (400, 800, 1000, 1400, 1800, 2000)),
            *((1, cursor) for cursor in (399, 799, 999, 1399, 1799, 1999)),
        ]
        assert [(job.rows_done, job.rows_total) for job in jobs] == [(1000, 1000)] * 2
        assert [job.started_at for job in jobs] == [
            job.started_at for job in stage.jobs
        ]
        assert all(
            job.elapsed_s > first_run.elapsed_s > 0
            for job, first_run in zip(jobs, stage.jobs)
        )
        assert collect_sorted_rows(
            bench.report(), "job_state", "rows_done", "rows_total", "progress"
        ) == [("completed", 2000, 2000, 1)]
        assert collect_sorted_rows(target.read()) == [
            (key, f"name{key}", key) for key in range(1, 2001)
        ]

    @pytest.mark.parametrize(
        ("shards", "batch_size"), [(1, None), (1, 3), (5, 2), (40, None)]
    )
    def test_result_is_independent_of_shard_count_and_batch_size(
        self, bench, shards, batch_size
    ):
        rows = keys(range(-6, 30), [7] * 9, 2**40)
        bench.source("old", "id bigint", rows)
        target = bench.target("new", "id bigint")
        rule = Rule(
            "old", "new", "id", shards=shards, batch_size=batch_size, start_after=None
        )
        assert sum(job.rows_done for job in bench.load([rule]).jobs) == len(rows)
        assert collect_sorted_rows(target.read()) == sorted(rows)

    def test_large_load_is_committed_in_multiple_writes(self, bench, configure):
        configure(ROWS_PER_WRITE.name, 8)
        bench.source("old", "id int", keys(range(1, 21)))
        target = bench.target("new", "id int", Unique("pk", ["id"]))
        bench.load([Rule("old", "new", key="id", batch_size=4)])
        assert collect_sorted_rows(target.read()) == keys(range(1, 21))

    @pytest.mark.parametrize("shards", [1, 2])
    def test_ordered_load_writes_each_shard_in_key_order(
        self, bench, as_if_huge, shards
    ):
        rows = keys(range(60, 0, -1), [7] * 30)
        bench.source("old", "id int", rows)
        target = bench.target("new", "id int")
        stage = bench.load([Rule("old", "new", key="id", shards=shards, ordered=True)])
        files = sorted(Path(str(target.current_version())).rglob("part-*"))
        written_keys = [
            key
            for file in files
            for key in pq.ParquetFile(file).read()["id"].to_pylist()
        ]
        assert keys(written_keys) == sorted(
            rows, key=lambda row: (row[0] % shards, row)
        )
        assert sum(job.rows_done for job in stage.jobs) == len(rows)

    def test_full_refresh_truncates_target_once_per_stage(self, bench):
        bench.source("old", "id smallint", keys(range(1, 101)))
        target = bench.target("new", "id smallint", Unique("pk", ["id"]))
        bench.load([Rule("old", "new")])
        stage = bench.load([Rule("old", "new", key="id", condition="id > 90")])
        (job,) = bench.copy(*stage.job_ids)
        assert (job.lastseq, job.rows_done, job.rows_total) == (100, 10, 10)
        assert collect_sorted_rows(target.read()) == keys(range(91, 101))
        assert len(target.old_versions()) == 1

    def test_keyless_job_rerun_is_idempotent(self, bench):
        bench.source("old", "id int", keys(1, 1, None))
        target = bench.target("new", "id int")
        bench.copy(*bench.load([Rule("old", "new", truncate=False)]).job_ids)
        assert collect_sorted_rows(target.read()) == keys(None, 1, 1)

    def test_empty_run_does_not_block_next_run(self, bench):
        bench.source("old", "id int")
        target = bench.target("new", "id int")
        stage = bench.load([Rule("old", "new", key="id")])
        bench.source("old", "id int", keys(5))
        bench.copy(*stage.job_ids)
        assert collect_sorted_rows(target.read()) == keys(5)

    def test_template_converts_column_when_target_column_order_differs(self, bench):
        template = "REPLACE(%I, '0000-00-00', '1970-01-01')::date"
        schema = "id smallint, name string, date string"
        bench.source(
            "old", schema, [(1, "foo", "0000-00-00")], templates={"date": template}
        )
        target = bench.target("new", "id smallint, date date, name varchar(10)")
        bench.load([Rule("old", "new")])
        assert collect_sorted_rows(target.read()) == [(1, date(1970, 1, 1), "foo")]

    def test_cursor_tracks_source_key_before_conversion(self, bench):
        bench.source("old", "id int", keys(1, 2, 3), templates={"id": "-%s"})
        target = bench.target("new", "id int", Unique("pk", ["id"]))
        (job,) = bench.load([Rule("old", "new", key="id", batch_size=2)]).jobs
        assert (job.lastseq, collect_sorted_rows(target.read())) == (
            3,
            keys(-3, -2, -1),
        )

    def test_identifiers_support_reserved_words_and_special_characters(self, bench):
        schema = "`order.no` int, `limit` int, `a``b c` string, shard int, count int"
        rows = [(key, key, "text", 9, 9) for key in range(1, 8)]
        bench.source(
            "Old Table", schema, rows, templates={"a`b c": "upper(%I)"}, snapshot=True
        )
        target_schema = schema.replace("int", "smallint")
        target = bench.target(
            "New Table", target_schema, Unique("pk", ["order.no", "limit"])
        )
        rule = Rule("Old Table", "New Table", "order.no", shards=2, batch_size=2)
        bench.load([replace(rule, condition="`limit` > 1")])
        assert target.read().columns == ["order.no", "limit", "a`b c", "shard", "count"]
        assert collect_sorted_rows(target.read()) == [
            (key, key, "TEXT", 9, 9) for key in range(2, 8)
        ]

    def test_default_cursor_skips_null_and_non_positive_keys(self, bench):
        bench.source("old", "id int", keys(None, -1, 0, 1))
        target = bench.target("new", "id int")
        bench.load([Rule("old", "new", key="id")])
        assert collect_sorted_rows(target.read()) == keys(1)

    def test_null_key_fails_load_without_cursor(self, bench):
        bench.source("old", "id int", keys(None, -1, 0, 1))
        bench.target("new", "id int")
        rule = Rule("old", "new", key="id", start_after=None)
        assert get_job_failures(lambda: bench.load([rule])) == [("new", 0, "null_key")]


class TestIncrements:
    RULE = Rule("old", "new", key="id", truncate=False)

    def load(self, bench, rows, **overrides):
        bench.source("old", "id int", rows)
        return bench.load([replace(self.RULE, **overrides)])

    def test_full_refresh_invalidates_previous_cursors(self, bench):
        target = bench.target("new", "id int")
        self.load(bench, keys(1, 50))
        self.load(bench, keys(1, 2), truncate=True)
        self.load(bench, keys(1, 2, 3))
        assert collect_sorted_rows(target.read()) == keys(1, 2, 3)

    def test_pending_full_refresh_preserves_cursors(self, bench):
        target = bench.target("new", "id int")
        self.load(bench, keys(1, 2))
        bench.plan([replace(self.RULE, truncate=True)])
        self.load(bench, keys(1, 2, 3))
        assert collect_sorted_rows(target.read()) == keys(1, 2, 3)

    def test_full_refresh_failing_after_truncate_invalidates_previous_cursors(
        self, bench
    ):
        target = bench.target("new", "id int")
        self.load(bench, keys(1, 2))
        get_job_failures(
            lambda: self.load(bench, keys(1, 2), truncate=True, condition="must fail")
        )
        self.load(bench, keys(1, 2, 3))
        assert collect_sorted_rows(target.read()) == keys(1, 2, 3)

    def test_full_refresh_failing_to_truncate_preserves_cursors(
        self, bench, monkeypatch
    ):
        def raise_load_error():
            raise LoadError("error", "a refusal made up for the test")

        target = bench.target("new", "id int")
        self.load(bench, keys(1, 2))
        monkeypatch.setattr(target, "empty", raise_load_error)
        get_job_failures(lambda: self.load(bench, keys(1, 2), truncate=True))
        self.load(bench, keys(1, 2, 3))
        assert collect_sorted_rows(target.read()) == keys(1, 2, 3)

    def test_rejects_resharding_after_incomplete_full_refresh(self, bench):
        bench.source("old", "id int", keys(1, 2, 3, 4))
        bench.target("new", "id int")
        bench.copy(bench.plan([Rule("old", "new", key="id", shards=2)]).job_ids[0])
        with pytest.raises(InvalidRule, match="before changing the number of shards"):
            self.load(bench, keys(1, 2, 3, 4), shards=3)

    def test_rejects_cursor_reuse_with_different_key_column(self, bench):
        bench.source("old", "id int, serial int", [(1, 100)])
        bench.target("new", "id int")
        bench.load([replace(self.RULE, key="serial")])
        with pytest.raises(InvalidRule, match="another key"):
            bench.plan([self.RULE])

    def test_new_stage_resumes_after_last_committed_batch_of_failed_stage(self, bench):
        target = bench.target("new", "id int", Check("is_lucky", "id <> 3"))
        get_job_failures(lambda: self.load(bench, keys(1, 2, 3, 4), batch_size=2))
        self.load(bench, keys(1, 2, 4))
        assert collect_sorted_rows(target.read()) == keys(1, 2, 4)

    def test_rejects_resharding_with_lagging_shards(self, bench):
        bench.target("new", "id int", Check("is_lucky", "id <> 3"))
        get_job_failures(lambda: self.load(bench, keys(1, 2, 3, 4), shards=2))
        with pytest.raises(InvalidRule, match="before changing the number of shards"):
            self.load(bench, keys(1, 2, 4), shards=3)

    def test_planning_does_not_read_other_targets_or_batch_history(
        self, bench, monkeypatch
    ):
        bench.target("new", "id int")
        bench.target("other", "id int")
        self.load(bench, keys(range(1, 31)), batch_size=2)
        self.load(bench, keys(range(1, 31)), batch_size=2, target="other")
        read_text, read_paths = SharedPath.read_text, []
        monkeypatch.setattr(
            SharedPath,
            "read_text",
            lambda path: read_paths.append(path) or read_text(path),
        )
        monkeypatch.setattr(bench, "audit", None)
        assert (bench.cursors([self.RULE]), len(read_paths)) == ({"new": {0: 30}}, 2)
        assert len(bench.report(2).inputFiles()) == 2

    def test_shard_count_can_increase_and_decrease(self, bench):
        target = bench.target("new", "id int")
        for end_key, shards in ((5, 2), (12, 3), (15, 2)):
            self.load(bench, keys(range(1, end_key)), shards=shards)
        assert collect_sorted_rows(target.read()) == keys(range(1, 15))


class TestFailures:
    def test_failures_are_isolated_per_table_and_write_no_rows(self, bench):
        bench.source("old", "id int, age int, name string", [(1, 32768, None)])
        bench.target("names", "id int, name string NOT NULL")
        bench.target("ages", "id int, age smallint NOT NULL")
        bench.target("ids", "id int")
        rules = [
            Rule("old", "names", key="id", priority=100),
            Rule("old", "ages", key="id", truncate=False),
            Rule("old", "ids", key="id", priority=200),
        ]
        assert get_job_failures(lambda: bench.load(rules)) == [
            ("ages", 0, "overflow"),
            ("names", 0, "missing_value"),
        ]
        assert collect_sorted_rows(
            bench.audit.jobs(), "job_id", "lastseq", "rows_done", "job_state"
        ) == [
            (1, 0, 0, "failed"),
            (2, 0, 0, "failed"),
            (3, 1, 1, "completed"),
        ]
        row_counts = {
            name: target.read().count() for name, target in bench.tables.targets.items()
        }
        assert row_counts == {"names": 0, "ages": 0, "ids": 1}

    @pytest.mark.parametrize(
        ("settings", "code"),
        [
            ({"condition": "must fail"}, "bad_filter"),
            ({"condition": "id >"}, "bad_filter"),
            ({"key": "ID"}, "bad_key"),
            ({"key": "name"}, "bad_key"),
        ],
    )
    def test_invalid_filter_or_key_fails_with_null_rows_total(
        self, bench, settings, code
    ):
        bench.source("old", "id int, name string")
        bench.target("new", "id int")
        rule = Rule("old", "new", **settings)
        assert get_job_failures(lambda: bench.load([rule])) == [("new", 0, code)]
        assert collect_sorted_rows(
            bench.report(), "job_state", "rows_done", "rows_total"
        ) == [("failed", 0, None)]

    @pytest.mark.parametrize(
        ("layout", "templates", "code"),
        [
            ("id int, name string NOT NULL", {}, "missing_column"),
            ("id int", {"id": "ask before use"}, "bad_template"),
            ("id array<int>", {}, "bad_type"),
        ],
    )
    def test_fails_when_source_cannot_be_converted_to_target_schema(
        self, bench, layout, templates, code
    ):
        bench.source("old", "id int", keys(1), templates=templates)
        bench.target("new", layout)
        assert get_job_failures(lambda: bench.load([Rule("old", "new")])) == [
            ("new", 0, code)
        ]

    def test_template_error_fails_only_affected_batch_and_shard(self, bench):
        rows = [(key, "junk" if key == 6 else "2024-01-01") for key in range(1, 11)]
        source_options = {"templates": {"day": "CAST(%I AS date)"}, "snapshot": True}
        bench.source("old", "id int, day string", rows, **source_options)
        target = bench.target("new", "id int, day date")
        rule = Rule("old", "new", key="id", shards=2, batch_size=2)
        assert get_job_failures(lambda: bench.load([rule])) == [("new", 0, "bad_value")]
        assert collect_sorted_rows(target.read(), "id") == keys(1, 2, 3, 4, 5, 7, 9)

    def test_duplicate_key_across_batches_fails_later_batch(self, bench):
        bench.source(
            "old", "id int, code int", [(1, 7), (2, 8), (3, 9), (4, 7), (5, 1)]
        )
        target = bench.target("new", "id int, code int", Unique("one_code", ["code"]))
        rule = Rule("old", "new", key="id", batch_size=2)
        assert get_job_failures(lambda: bench.load([rule])) == [
            ("new", 0, "duplicate_key")
        ]
        assert collect_sorted_rows(target.read(), "id") == keys(1, 2)

    def test_retry_does_not_double_count_rows(self, bench):
        bench.source("old", "id int", keys(1, 2, 3, 4))
        target = bench.target("new", "id int", Check("is_lucky", "id <> 3"))
        stage = bench.plan([Rule("old", "new", key="id", batch_size=2)])
        get_job_failures(lambda: bench.copy(*stage.job_ids))
        target.drop_constraint("is_lucky")
        (job,) = bench.copy(*stage.job_ids)
        assert (job.rows_done, job.rows_total, job.error_code) == (4, 4, None)

    def test_referenced_target_is_not_truncated_even_on_retry(self, bench):
        bench.source("old", "id int", keys(1))
        parent = bench.target("parent", "id int")
        bench.load([Rule("old", "parent")])
        bench.target(
            "child", "parent_id int", ForeignKey("fk", ["parent_id"], "parent", ["id"])
        )
        stage = bench.plan([Rule("old", "parent", key="id")])
        for _ in range(2):
            assert get_job_failures(lambda: bench.copy(*stage.job_ids)) == [
                ("parent", 0, "referenced")
            ]
        assert collect_sorted_rows(parent.read()) == keys(1)

    def test_self_referencing_table_allows_full_refresh(self, bench):
        bench.source("old", "id int, boss int", [(1, 2), (2, None)])
        target = bench.target(
            "new", "id int, boss int", ForeignKey("fk", ["boss"], "new", ["id"])
        )
        bench.load([Rule("old", "new", key="id")])
        assert collect_sorted_rows(target.read()) == [(1, 2), (2, None)]

    def test_reference_to_parent_in_later_batch_violates_foreign_key(self, bench):
        bench.source(
            "old", "id int, boss int", [(1, None), (2, 1), (3, 5), (4, 1), (5, None)]
        )
        target = bench.target(
            "new", "id int, boss int", ForeignKey("fk", ["boss"], "new", ["id"])
        )
        rule = Rule("old", "new", key="id", batch_size=2)
        assert get_job_failures(lambda: bench.load([rule])) == [("new", 0, "orphan")]
        assert collect_sorted_rows(target.read(), "id") == keys(1, 2)

    def test_quarantines_raw_rows_with_rejection_reason_per_batch(self, bench):
        rows = [(1, 10), (2, 40_000), (3, -1), (4, -2), (5, 50), (5, 50), (6, None)]
        bench.source("old", "id int, age int", rows)
        constraints = Check("negative", "age >= 0"), Unique("again", ["id"])
        target = bench.target("new", "id int, age smallint", *constraints)
        quarantine = bench.target("aside", "id int, age int, reason string")
        rule = Rule("old", "new", key="id", batch_size=2, quarantine="aside")
        (job,) = bench.load([rule]).jobs
        assert collect_sorted_rows(target.read()) == [(1, 10), (5, 50), (6, None)]
        assert collect_sorted_rows(quarantine.read()) == [
            (2, 40_000, "age_fits"),
            (3, -1, "negative"),
            (4, -2, "negative"),
            (5, 50, "again"),
        ]
        assert (job.rows_done, job.rows_set_aside, job.rows_total) == (3, 4, 7)
        batches = collect_sorted_rows(bench.audit.batches(), "lastseq", "n_rows")
        assert batches == [(2, 1), (4, 0), (5, 1), (6, 1)]
