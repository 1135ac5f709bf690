"""Tests for stages that read their rules, schemas, templates and cursors from metadata tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tableferry import FrameSource
from tableferry.loading.configured import Configuration, run_configured_stage
from tableferry.operators.frames import create_literal_df
from tableferry.queries.data import SCHEMAS
from tableferry.queries.stages import configured_stage_run
from tests.comparing import run_sql
from tests.workbench import collect_sorted_rows

# For each sample target: the key column, the filtered source and the rule's failure condition.
SAMPLE_RULES = {
    "account_ages": (
        "account_id",
        "src_accounts WHERE key > 0",
        "age > 32767 OR age < -32768",
    ),
    "account_master": ("account_id", "src_accounts WHERE key > 0", "branch_no > 32767"),
    "account_names": (
        "account_id",
        "src_accounts WHERE key > 0",
        "holder_name IS NULL",
    ),
    "ledger_fees": (
        "posting_id",
        "src_postings WHERE channel = 'fee' AND amount <> 0",
        "false",
    ),
    "ledger_postings": (
        "posting_id",
        """src_postings WHERE posting_id > (
            SELECT coalesce(max(lastseq), 0)
            FROM copy_jobs JOIN catalog_tables ON rel_id = target_id
            WHERE table_name = 'ledger_postings' AND shard = posting_id % 4)""",
        "try_cast(nullif(booked_on, '0000-00-00') AS date) IS NULL AND booked_on <> '0000-00-00'",
    ),
    "login_history": (
        "NULL",
        "src_logins WHERE outcome <> 'ok' OR attempts > 1",
        "length(rtrim(outcome)) > 12",
    ),
    "login_review": ("NULL", "src_logins", "true"),
}


def test_sample_rule_results_match_reference_sql(spark, sample_tables):
    reference_sql = " UNION ALL ".join(
        f"""SELECT source_id, target_id, IF(fails, 'failed', 'completed') AS job_state,
                   IF(fails, NULL, n_rows) AS rows_done, IF(fails, NULL, highest) AS highest_key
            FROM copy_rules JOIN catalog_tables ON rel_id = target_id AND table_name = '{target}',
                 (SELECT count(*) AS n_rows, max(key) AS highest, bool_or({failure_condition}) AS fails
                  FROM (SELECT *, CAST({key} AS bigint) AS key FROM {source_sql}))"""
        for target, (key, source_sql, failure_condition) in SAMPLE_RULES.items()
    )
    expected_rows = [
        tuple(row.values()) for row in run_sql(reference_sql, sample_tables).to_pylist()
    ]
    assert collect_sorted_rows(configured_stage_run(spark, sample_tables)) == sorted(
        expected_rows
    )


def test_invalid_rules_fail_without_affecting_other_rules(spark, bench):
    sales_rows = [
        (-1, "2024-01-01", Decimal(1)),
        (1, "0000-00-00", Decimal("2.345")),
        (2, "2024-01-02", None),
        (3, "2024-01-03", Decimal(500)),
        (3, "2024-01-03", Decimal(500)),
    ]
    source = FrameSource(
        create_literal_df(
            spark, sales_rows, "id bigint, day string, price decimal(9,3)"
        )
    )
    id_schema = [("id", "bigint", True)]
    keyed_rule = ("id", 1, True, None, None)
    # Per target: its columns, then the rule's key, shards, truncate flag, filter and batch size.
    targets = {
        10: ([("price", "numeric(5,2)", False), ("day", "date", False)], keyed_rule),
        11: (id_schema, ("id", 2, False, None, 1)),
        12: (id_schema, (None, 1, True, "price > 2 OR id < 0", None)),
        13: (id_schema, ("id", 1, True, "id > 99", None)),
        20: (id_schema, ("id", 0, True, None, None)),
        21: (id_schema, ("id", 1, True, None, 0)),
        22: (id_schema, ("id", 1, True, "colour = 'red'", None)),
        23: (id_schema, ("number", 1, True, None, None)),
        24: ([("price", "numeric(4,2)", False)], keyed_rule),
        25: ([("price", "numeric(9,3)", True)], keyed_rule),
        26: ([("colour", "text", True)], keyed_rule),
    }
    template = "CAST(NULLIF(%I, '0000-00-00') AS date)"
    columns = [
        (1, 1, "day", "text", False, False, None, template),
        (10, -1, "row_address", "bigint", True, False, None, None),
        (10, 9, "gone", None, True, True, None, None),
    ]
    rules = [(2, 99, None, Decimal(1), 1, True, None, None)]
    for target_id, (schema, (key, *settings)) in targets.items():
        rules.append((1, target_id, key, Decimal(-target_id), *settings))
        columns += [
            (target_id, ordinal, *field, False, None, None)
            for ordinal, field in enumerate(schema, 1)
        ]
    jobs = [(1, 1, target, 1, 1, 0, None, None, None, "failed") for target in (10, 11)]
    tables = [(1, 1, "legacy", "sales", "f"), (2, 1, "legacy", "elsewhere", "f")]
    rows_by_table = {
        "copy_rules": rules,
        "copy_jobs": jobs,
        "catalog_tables": tables,
        "catalog_columns": columns,
    }
    configuration = Configuration(
        *(
            create_literal_df(spark, rows_by_table[name], SCHEMAS[name])
            for name in rows_by_table
        )
    )

    targets_dir = bench.ledger.path.parent / "targets"
    results_df = run_configured_stage(
        bench.ledger, configuration, {"sales": source}, targets_dir
    )

    assert collect_sorted_rows(results_df.drop("source_id")) == [
        (10, "completed", 4, 3),
        (11, "completed", 3, 3),
        (12, "completed", 4, None),
        (13, "completed", 0, None),
        *((target_id, "failed", None, None) for target_id in range(20, 27)),
    ]
    converted_df = spark.read.parquet(str(targets_dir / "10_from_1" / "v000001"))
    assert collect_sorted_rows(converted_df, "price", "day")[:2] == [
        (None, date(2024, 1, 2)),
        (Decimal("2.35"), None),
    ]
    jobs_in_start_order = sorted(
        bench.ledger.stage(1).jobs, key=lambda job: job.started_at
    )
    assert [job.rule.priority for job in jobs_in_start_order] == sorted(
        job.rule.priority for job in jobs_in_start_order
    )
