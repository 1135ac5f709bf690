"""Test target verification, backfill and merge, and loading of self-referencing tables."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tableferry import (
    Check,
    FileSource,
    ForeignKey,
    InvalidRule,
    NotNull,
    Rule,
    Unique,
    UnknownJob,
)
from tableferry.errors import SPARK_ERRORS
from tableferry.loading.drill import interrupt_before_step
from tableferry.loading.hierarchy import load_hierarchy
from tableferry.loading.repair import backfill, merge, verify
from tableferry.loading.writes import WriteRecorder
from tableferry.operators.frames import create_literal_df
from tableferry.operators.reconcile import compare_range_checksums
from tableferry.streaming.loads import stream_rule
from tests.workbench import keys, collect_sorted_rows

RULE = Rule("old", "new", key="id", truncate=False)
SCHEMA = "id int, name string"
STALE_ROWS = [(1, "same"), (2, "old"), (3, None), (5, "gone")]
CURRENT_ROWS = [
    (-1, "missed"),
    (1, "same"),
    (2, None),
    (3, None),
    (4, "missed"),
    (6, "new"),
]


@pytest.fixture
def stale(bench):
    bench.source("old", SCHEMA, STALE_ROWS)
    target = bench.target("new", SCHEMA)
    bench.load([Rule("old", "new")])
    bench.source("old", SCHEMA, CURRENT_ROWS)
    return target


def test_backfill_is_idempotent(bench, stale):
    for _ in range(2):
        backfill(bench, RULE)
    assert collect_sorted_rows(stale.read()) == sorted(
        [*STALE_ROWS, (-1, "missed"), (4, "missed")]
    )
    assert collect_sorted_rows(bench.audit.other_writes(), "rows_inserted") == [
        (0,),
        (2,),
    ]


def test_merge_is_idempotent(bench, stale):
    change_counts = [list(merge(bench, RULE).values()) for _ in range(2)]
    assert change_counts == [[3, 1, 1], [0, 0, 0]]
    assert collect_sorted_rows(stale.read()) == CURRENT_ROWS


def test_failed_merge_leaves_target_unchanged(bench, stale):
    stale.constraints.append(Check("is_small", "id < 6"))
    with pytest.raises(SPARK_ERRORS, match="is_small"):
        merge(bench, RULE)
    assert collect_sorted_rows(stale.read()) == STALE_ROWS


@pytest.mark.parametrize("mend", [backfill, merge])
def test_repair_applies_filter_and_next_stage_adds_no_duplicates(bench, mend):
    def set_source_ids(*ids: int) -> None:
        bench.source("old", "id int", keys(ids))

    rule = replace(RULE, shards=2, condition="id <> 6")
    target = bench.target("new", "id bigint")
    set_source_ids(1, 2, 10)
    bench.load([rule])
    set_source_ids(1, 2, 3, 4, 6, 10, 12)
    expected_ranges = [(0, 4, 2, False, 1, True), (10, 2, 1, False, 1, False)]
    assert collect_sorted_rows(verify(bench, rule, width=10)) == expected_ranges
    mend(bench, rule)
    assert verify(bench, rule, width=10).filter("has_drifted").isEmpty()
    bench.load([rule])
    assert collect_sorted_rows(target.read()) == keys(1, 2, 3, 4, 10, 12)


def test_merge_after_failed_incremental_load_keeps_all_source_rows(bench, stale):
    stale.constraints.append(Unique("pk", ["id"]))
    failed_stage = bench.run(bench.plan([RULE]).stage_id)
    assert [(job.error_code, job.lastseq) for job in failed_stage.jobs] == [
        ("duplicate_key", 0)
    ]
    assert collect_sorted_rows(verify(bench, RULE, width=10))[-1] == (
        0,
        5,
        4,
        False,
        5,
        True,
    )

    assert list(merge(bench, RULE).values()) == [3, 1, 1]
    assert (
        verify(bench, RULE, width=10).filter("NOT is_equal OR n_pending > 0").isEmpty()
    )
    bench.copy(*failed_stage.job_ids)
    bench.load([RULE])
    assert collect_sorted_rows(stale.read()) == CURRENT_ROWS


@pytest.mark.parametrize(("step", "occurrence"), [("emptied", 1), ("batch", 2)])
def test_full_refresh_resumed_after_merge_loads_rows_exactly_once(
    bench, step, occurrence
):
    bench.source("old", "id int", keys(range(1, 11)))
    target = bench.target("new", "id int")
    refresh_rule = Rule("old", "new", key="id", shards=2, batch_size=2)
    job_ids = bench.plan([refresh_rule]).job_ids
    assert interrupt_before_step(bench, job_ids, step, occurrence)
    merge(bench, refresh_rule)
    assert collect_sorted_rows(target.read()) == keys(range(1, 11))
    bench.source("old", "id int", keys(range(1, 13)))
    bench.copy(*job_ids)
    bench.load([replace(RULE, shards=3)])
    assert collect_sorted_rows(target.read()) == keys(range(1, 13))


def test_merge_preserves_streamed_rows_and_report_lists_all_writes(bench, tmp_path):
    def append_source_rows(start: int) -> None:
        bench.spark.range(start, start + 10).write.parquet(
            str(tmp_path / "old"), mode="append"
        )

    bench.tables.sources["old"] = FileSource(tmp_path / "old", schema="id bigint")
    target = bench.target("new", "id bigint")
    append_source_rows(1)
    bench.load([RULE])
    for start in (11, 21):
        append_source_rows(start)
        stream_rule(bench, RULE, True, {"availableNow": True}).awaitTermination()
    backfill(bench, RULE)
    merge(bench, RULE)
    bench.load([RULE])

    assert collect_sorted_rows(target.read()) == keys(range(1, 31))
    report_df = bench.report().filter(
        "job_state = 'completed' AND rows_updated + rows_deleted = 0"
    )
    assert collect_sorted_rows(report_df, "stage_id", "operation", "rows_done") == [
        (1, "copy", 10),
        (2, "stream", 20),
        (3, "backfill", 0),
        (4, "merge", 0),
        (5, "copy", 0),
    ]
    with pytest.raises(UnknownJob, match="cannot be called"):
        bench.run(4)


def test_merge_keeps_existing_row_when_update_is_quarantined(bench, stale):
    stale.constraints.append(NotNull("has_name", "name"))
    bench.target("aside", "id int, reason string")
    merge(bench, replace(RULE, quarantine="aside"))
    assert collect_sorted_rows(stale.read().filter("id IN (2, 3, 5)")) == [
        (2, "old"),
        (3, None),
    ]


def test_incremental_plan_is_rejected_after_interrupted_merge(
    bench, stale, monkeypatch
):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(WriteRecorder, "add", raise_interrupt)
        merge(bench, RULE)
    with pytest.raises(InvalidRule, match="merge it again"):
        bench.plan([RULE])
    merge(bench, RULE)
    bench.load([RULE])
    assert collect_sorted_rows(stale.read()) == CURRENT_ROWS


def test_merge_rejects_duplicate_keys(bench, stale):
    bench.source("old", SCHEMA, [*CURRENT_ROWS, (1, "again")])
    with pytest.raises(InvalidRule, match="repeats"):
        merge(bench, RULE)


def test_checksums_detect_moved_nulls_and_changes_in_duplicates_and_nested_values(
    spark,
):
    schema = "id int, a int, b int, tags array<string>, marks map<string,int>"
    cases = {
        -10: ([(None, 1, None, {"x": 1})], [(None, 1, None, {"x": 1})]),
        0: ([(None, 1, None, None)], [(1, None, None, None)]),
        10: ([(1, 1, None, None)] * 2, [(2, 2, None, None)] * 2),
        20: ([(1, 1, [None, "x"], None)], [(1, 1, ["x", None], None)]),
        30: ([(1, 1, [], {"x": None})], [(1, 1, [], {})]),
        40: ([], [(None, None, None, None)]),
    }
    source_df, target_df = (
        create_literal_df(
            spark,
            [(key + 3, *row) for key in cases for row in cases[key][side]],
            schema,
        )
        for side in (0, 1)
    )
    assert collect_sorted_rows(
        compare_range_checksums(source_df, target_df, "id", 10)
    ) == [
        (key, len(left), len(right), left == right)
        for key, (left, right) in cases.items()
    ]


def test_hierarchy_load_quarantines_orphans_and_cycles_and_is_idempotent(bench):
    schema = "id int, boss int"
    bench.source(
        "old", schema, [(1, None), (2, 3), (3, 1), (4, 99), (5, 4), (6, 7), (7, 6)]
    )
    staff = bench.target("staff", schema, ForeignKey("fk", ["boss"], "staff", ["id"]))
    quarantine = bench.target("aside", "id int, reason string")
    for _ in range(2):
        load_hierarchy(bench, "old", "staff", "aside", key="id", parent="boss")
    assert collect_sorted_rows(staff.read()) == [(1, None), (2, 3), (3, 1)]
    assert collect_sorted_rows(quarantine.read()) == [
        (4, "orphan"),
        (5, "orphan"),
        (6, "circle"),
        (7, "circle"),
    ]
    assert (
        collect_sorted_rows(
            bench.audit.other_writes(), "rows_inserted", "rows_set_aside"
        )
        == [(3, 4)] * 2
    )
