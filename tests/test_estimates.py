"""Tests comparing approximations and model predictions with exact values and held-out outcomes."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableferry.history import forecasts
from tableferry.history.report import stage_report
from tableferry.history.tuning import recommend_settings
from tableferry.operators.frames import create_literal_df
from tableferry.operators.profiling import compute_key_ranges
from tableferry.queries import backlog, commit_log, outlook, profiles
from tableferry.queries.data import BILLING_SOURCES, SCHEMAS, read_tables
from tests.comparing import run_sql
from tests.workbench import keys, collect_sorted_rows


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_key_ranges_are_balanced_with_exact_row_counts(spark, data_dir):
    ids = [
        key
        for (key,) in query_exact_rows(
            "SELECT posting_id FROM src_postings ORDER BY 1", data_dir
        )
    ]
    ranges = collect_sorted_rows(profiles.approx_key_ranges(spark, data_dir))
    cumulative_rows = 0
    assert [range_no for range_no, *_ in ranges] == (list(range(1, 17)) if ids else [])
    for range_no, upper_key, n_rows in ranges:
        n_below = bisect_left(ids, upper_key)
        n_at_or_below = bisect_right(ids, upper_key)
        assert n_below < n_at_or_below == cumulative_rows + n_rows
        assert (
            n_below / len(ids) - 0.002
            <= range_no / 16
            <= n_at_or_below / len(ids) + 0.002
        )
        cumulative_rows = n_at_or_below
    assert cumulative_rows == len(ids)


def test_key_ranges_end_at_max_key_when_it_spans_multiple_ranges(spark):
    df = create_literal_df(spark, keys(None, 1, [9] * 7), "id int")
    assert collect_sorted_rows(compute_key_ranges(df, "id", 3)) == [
        (1, 9, 8),
        (2, 9, 0),
        (3, 9, 0),
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    type_checks = (pa.types.is_integer, pa.types.is_string, pa.types.is_timestamp)
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet") for name in BILLING_SOURCES
    }
    estimates = collect_sorted_rows(profiles.approx_key_candidates(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (name, field.name)
        for name, table in tables.items()
        for field in table.schema
        if any(is_type(field.type) for is_type in type_checks)
    )
    for table_name, column_name, n_rows, n_nulls, estimate, likely_key in estimates:
        values = tables[table_name][column_name]
        assert (n_rows, n_nulls) == (len(values), values.null_count)
        assert estimate == pytest.approx(
            len(values.drop_null().unique()), rel=0.05, abs=2
        )
        assert likely_key == (n_nulls == 0 < n_rows and estimate * 10 >= n_rows * 9)


def test_sampling_estimates_shard_sizes(spark, data_dir):
    sql = "SELECT posting_id % 4, count(*) FROM src_postings WHERE posting_id > 0 AND amount >= 0"
    exact_sizes = defaultdict(int, query_exact_rows(f"{sql} GROUP BY 1", data_dir))
    estimates = collect_sorted_rows(backlog.approx_load_size(spark, data_dir))
    assert [shard for shard, *_ in estimates] == [0, 1, 2, 3]
    for shard, n_sampled, est_rows in estimates:
        assert est_rows == 20 * n_sampled
        assert abs(est_rows - exact_sizes[shard]) <= 100 + 22 * math.sqrt(
            exact_sizes[shard]
        )


def test_rate_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """SELECT DISTINCT commit_id, n_rows, n_rows / CAST(elapsed_s AS double) AS rate
        FROM copy_commits WHERE step = 'batch' AND n_rows > 0 AND elapsed_s > 0 ORDER BY rate"""
    rates_by_size = defaultdict(list)
    for _, n_rows, rate in query_exact_rows(sql, data_dir):
        rates_by_size[10 ** (len(str(n_rows)) - 1)].append(rate)
    results = collect_sorted_rows(commit_log.approx_rate_percentiles(spark, data_dir))
    assert [row[:2] for row in results] == sorted(
        (size, len(rates)) for size, rates in rates_by_size.items()
    )
    for size_class, n_batches, *percentiles in results:
        for quantile, value in zip((0.1, 0.5, 0.9), percentiles):
            lower_bound = rates_by_size[size_class][
                max(math.floor((quantile - 0.01) * n_batches), 1) - 1
            ]
            upper_bound = rates_by_size[size_class][
                math.ceil((quantile + 0.01) * n_batches) - 1
            ]
            assert lower_bound * (1 - 1e-12) <= value <= upper_bound * (1 + 1e-12)


def test_duration_forecast_beats_constant_cost_per_row_baseline(spark, sample_tables):
    (baseline,) = query_exact_rows(
        f"""WITH timed AS (
            SELECT elapsed_s / rows_total AS cost,
                   created_at < '{outlook.TRAINING_CUTOFF}' AS is_early
            FROM copy_jobs JOIN copy_stages USING (stage_id)
            WHERE job_state = 'completed' AND elapsed_s > 0 AND rows_total > 0)
        SELECT count(*), avg(abs(ln((SELECT median(cost) FROM timed WHERE is_early) / cost)))
        FROM timed WHERE NOT is_early""",
        sample_tables,
    )
    predictions = outlook.duration_forecast(spark, sample_tables).toPandas()
    errors = np.abs(
        np.log(predictions["predicted_s"] / predictions["elapsed_s"].astype(float))
    )
    assert len(errors) == baseline[0] and np.isfinite(errors).all()
    assert errors.mean() <= 0.75 * baseline[1]


@pytest.mark.parametrize(("size", "least_auc"), [("sf0.01", 0.65), ("sf0.1", 0.75)])
def test_failure_risk_meets_minimum_auc(spark, sample_tables, size, least_auc):
    scores = outlook.failure_risk(
        spark, str(Path(sample_tables).with_name(size))
    ).toPandas()
    n_failed = scores["failed"].sum()
    n_completed = (~scores["failed"]).sum()
    u_statistic = (
        scores["risk"].rank()[scores["failed"]].sum() - n_failed * (n_failed + 1) / 2
    )
    assert scores["risk"].between(0, 1).all()
    assert u_statistic / (n_failed * n_completed) >= least_auc


def test_forecasts_have_no_label_leakage(spark, sample_tables):
    table_names = (
        "copy_jobs",
        "copy_stages",
        "copy_tasks",
        "catalog_tables",
        "catalog_columns",
    )
    jobs_df, stages_df, tasks_df, tables_df, columns_df = read_tables(
        spark, sample_tables, *table_names
    )
    cutoff = outlook.TRAINING_CUTOFF

    def replace_holdout_values(column_name: str, value_sql: str):
        replacement = F.expr(
            f"IF(created_at >= TIMESTAMP_NTZ '{cutoff}', {value_sql}, {column_name})"
        )
        return (
            jobs_df.join(stages_df, "stage_id")
            .withColumn(column_name, replacement)
            .select(jobs_df.columns)
        )

    def predict_durations(history_df) -> list[float]:
        forecast_df = forecasts.forecast_durations(
            history_df, stages_df, tasks_df, tables_df, columns_df, cutoff
        )
        return [
            seconds
            for _, seconds in collect_sorted_rows(forecast_df, "job_id", "predicted_s")
        ]

    def predict_risks(history_df) -> list[float]:
        forecast_df = forecasts.forecast_failures(
            history_df, stages_df, tables_df, cutoff
        )
        return [risk for _, risk in collect_sorted_rows(forecast_df, "job_id", "risk")]

    assert predict_durations(
        replace_holdout_values("elapsed_s", "elapsed_s * 9")
    ) == pytest.approx(predict_durations(jobs_df))
    all_failed_sql = "replace(job_state, 'completed', 'failed')"
    assert predict_risks(
        replace_holdout_values("job_state", all_failed_sql)
    ) == pytest.approx(predict_risks(jobs_df))


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_forecasts_stay_in_range_on_edge_case_history(spark, data_dir):
    durations = outlook.duration_forecast(spark, data_dir).collect()
    assert all(0 < row.predicted_s < math.inf for row in durations)
    assert all(
        0 <= row.risk <= 1 for row in outlook.failure_risk(spark, data_dir).collect()
    )


def test_every_rule_gets_valid_recommended_settings(spark, data_dir):
    advice_df = outlook.load_tuning_advice(spark, data_dir)
    rules = query_exact_rows(
        "SELECT source_id, target_id FROM copy_rules ORDER BY ALL", data_dir
    )
    assert collect_sorted_rows(advice_df, "source_id", "target_id") == rules
    for row in advice_df.collect():
        assert row.advised_shards >= 1 and row.advised_priority is not None
        assert row.advised_batch_size is None or row.advised_batch_size >= 1
        assert (
            row.basis == "no_history"
            or row.attainable_s <= row.advised_s <= row.expected_s
        )


def test_tuning_duration_estimates_beat_baseline_on_holdout_stages(
    spark, sample_tables
):
    table_names = (
        "copy_rules",
        "copy_jobs",
        "copy_tasks",
        "copy_commits",
        "copy_stages",
    )
    rules_df, jobs_df, tasks_df, commits_df, stages_df = read_tables(
        spark, sample_tables, *table_names
    )
    train_stages_df = stages_df.where(
        f"created_at < TIMESTAMP_NTZ '{outlook.TRAINING_CUTOFF}'"
    )
    advice_df = recommend_settings(
        rules_df,
        jobs_df.join(train_stages_df, "stage_id", "left_semi"),
        tasks_df,
        commits_df,
    )
    holdout_df = stage_report(jobs_df.join(train_stages_df, "stage_id", "left_anti"))
    has_durations = (
        "job_state = 'completed' AND elapsed_s > 0 AND expected_s IS NOT NULL"
    )
    durations_df = holdout_df.join(advice_df, "target_id").where(has_durations)
    log_durations = durations_df.selectExpr(
        "ln(elapsed_s) AS actual", "ln(expected_s) AS expected"
    ).toPandas()

    best_constant_error = (
        (log_durations["actual"] - log_durations["actual"].median()).abs().mean()
    )
    assert (
        log_durations["actual"] - log_durations["expected"]
    ).abs().mean() < 0.5 * best_constant_error


def test_recommends_more_shards_batching_and_earlier_start_for_slow_load(spark):
    history = {
        "slow": ("id", 600),
        "quick": ("id", 1),
        "keyless": (None, 600),
        "new": ("id", None),
    }
    rules, jobs, tasks = [], [], []
    for i, (key, seconds) in enumerate(history.values()):
        rules.append((i, i, key, Decimal(1), 1, True, None, None))
        if seconds is not None:
            n_rows = seconds * 1000
            jobs.append((i, 1, i, 0, 0, n_rows, n_rows, seconds, None, "completed"))
            tasks.append((i, i, i, key, True, None, None))
    tables = {
        "copy_rules": rules,
        "copy_jobs": jobs,
        "copy_tasks": tasks,
        "copy_commits": [],
    }
    dfs = [
        create_literal_df(spark, rows, SCHEMAS[name]) for name, rows in tables.items()
    ]
    slow, quick, keyless, new = (
        recommend_settings(*dfs, goal_s=60).orderBy("target_id").collect()
    )

    assert (slow.advised_shards, slow.advised_s) == (10, pytest.approx(60, rel=0.01))
    assert (
        keyless.attainable_s
        == slow.advised_s
        < 600
        < slow.expected_s
        == keyless.advised_s
    )
    assert 1000 <= slow.advised_batch_size < 60_000
    assert keyless.advised_priority < slow.advised_priority < quick.advised_priority
    assert [
        (row.advised_shards, row.advised_batch_size) for row in (quick, keyless, new)
    ] == [(1, None)] * 3
    assert (keyless.basis, new.basis) == ("no_key", "no_history")

    capped = (
        recommend_settings(*dfs, goal_s=60, max_shards=4).orderBy("target_id").first()
    )
    assert (capped.needed_shards, capped.advised_shards) == (10, 4)
    assert (capped.basis, capped.bounded_by, slow.bounded_by) == (
        "max_shards",
        "max_shards",
        None,
    )
    assert capped.attainable_s == slow.advised_s < capped.advised_s
