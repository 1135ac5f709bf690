"""Test the tables written by stage planning and rule discovery, beyond the rows they return."""

from __future__ import annotations

import pytest

from tableferry.functions.conversions import BOOLEAN_TEMPLATE
from tableferry.plans import discovery
from tableferry.plans.stage import plan_stage
from tableferry.queries import get_builtin_jobs
from tableferry.queries.data import read_table, read_tables
from tests.workbench import collect_sorted_rows

CATALOG_TABLES = ("catalog_tables", "catalog_columns", "catalog_keys")


def test_persisted_stage_plan_extends_run_history(spark, awkward_tables, tmp_path):
    table_names = ("copy_rules", "copy_jobs", "copy_stages")
    rules_df, jobs_df, stages_df = read_tables(spark, awkward_tables, *table_names)
    plan = plan_stage(rules_df, jobs_df, tmp_path / "plan", stages_df)
    plan_dfs = {
        name: spark.read.parquet(f"{tmp_path}/plan/{name}")
        for name in ("stages", "jobs", "tasks", "rejected")
    }

    (stage,) = plan_dfs["stages"].collect()
    assert (
        stage.stage_id
        == plan.stage_id
        > max(row.stage_id for row in stages_df.collect())
    )
    assert stage.created_at is not None
    assert plan_dfs["jobs"].dtypes == jobs_df.dtypes
    assert collect_sorted_rows(
        plan_dfs["jobs"], "job_id", "shard"
    ) == collect_sorted_rows(plan_dfs["tasks"], "job_id", "shard")
    accepted_df = plan_dfs["tasks"].select("source_id", "target_id").distinct()
    all_rules_df = accepted_df.unionByName(plan_dfs["rejected"].drop("problems"))
    assert collect_sorted_rows(all_rules_df) == collect_sorted_rows(
        rules_df, "source_id", "target_id"
    )


def test_discovered_rules_are_added_once_with_default_settings(spark, sample_tables):
    *catalog_dfs, rules_df = read_tables(
        spark, sample_tables, *CATALOG_TABLES, "copy_rules"
    )
    new_rules_df = discovery.rules_from_primary_keys(*catalog_dfs, rules_df).filter(
        "is_new"
    )
    updated_df = discovery.add_rules(rules_df, new_rules_df)

    assert (
        updated_df.dtypes == rules_df.dtypes
        and rules_df.exceptAll(updated_df).isEmpty()
    )
    defaults = (1, 1, True, None, None)
    expected = [
        (*row, *defaults) for row in collect_sorted_rows(new_rules_df.drop("is_new"))
    ]
    assert expected and collect_sorted_rows(updated_df.exceptAll(rules_df)) == expected
    assert (
        discovery.rules_from_primary_keys(*catalog_dfs, updated_df)
        .filter("is_new")
        .isEmpty()
    )


def test_templates_replace_only_matching_column_comments(spark, sample_tables):
    tables_df, columns_df, _ = read_tables(spark, sample_tables, *CATALOG_TABLES)
    templates_df = discovery.propose_boolean_templates(tables_df, columns_df)
    updated_df = discovery.update_columns(
        columns_df, templates_df, column_comment="new_comment"
    )

    changes = collect_sorted_rows(
        updated_df.exceptAll(columns_df), "rel_id", "column_name", "column_comment"
    )
    expected_columns = collect_sorted_rows(templates_df, "source_id", "column_name")
    assert changes and changes == [
        (*column, BOOLEAN_TEMPLATE) for column in expected_columns
    ]
    assert (
        columns_df.drop("column_comment")
        .exceptAll(updated_df.drop("column_comment"))
        .isEmpty()
    )


def test_rule_discovery_finds_assigned_key_options(spark, sample_tables):
    tables_df, columns_df, keys_df, rules_df = read_tables(
        spark, sample_tables, *CATALOG_TABLES, "copy_rules"
    )
    key_options_df = discovery.propose_key_options(tables_df, columns_df, keys_df)
    updated_df = discovery.update_columns(
        columns_df, key_options_df, wrapper_options="wrapper_options"
    )

    discovered_df = discovery.rules_from_key_options(tables_df, updated_df, rules_df)
    expected_keys = set(
        collect_sorted_rows(key_options_df.filter("is_new"), "source_id", "column_name")
    )
    assert expected_keys and expected_keys <= set(
        collect_sorted_rows(discovered_df, "source_id", "key_column")
    )
    assert (
        discovery.propose_key_options(tables_df, updated_df, keys_df)
        .filter("is_new")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "table", "is_change", "told", "stored"),
    [
        *(
            (
                job,
                "copy_rules",
                is_change,
                ("source_id", "target_id"),
                ("source_id", "target_id"),
            )
            for job, is_change in (
                ("rules_from_table_names", "is_new"),
                ("rules_from_primary_keys", "is_new"),
                ("rules_from_key_options", "verdict = 'new'"),
            )
        ),
        (
            "boolean_template_assignment",
            "catalog_columns",
            "true",
            ("source_id", "column_name", "new_comment"),
            ("rel_id", "column_name", "column_comment"),
        ),
        (
            "key_option_assignment",
            "catalog_columns",
            "is_new",
            ("source_id", "column_name", "wrapper_options"),
            ("rel_id", "column_name", "array_join(wrapper_options, ',')"),
        ),
    ],
)
def test_written_table_contains_exactly_the_reported_changes(
    spark, sample_tables, tmp_path, monkeypatch, job, table, is_change, told, stored
):
    monkeypatch.setattr(
        "tableferry.queries.rules.output_folder", lambda _, name: tmp_path / name
    )
    changes = collect_sorted_rows(
        get_builtin_jobs()[job](spark, sample_tables).filter(is_change), *told
    )
    before_df = read_table(spark, sample_tables, table)
    after_df = spark.read.parquet(str(tmp_path / table))
    assert (
        changes
        and collect_sorted_rows(after_df.exceptAll(before_df).selectExpr(*stored))
        == changes
    )
    assert after_df.count() - before_df.count() == (
        len(changes) if table == "copy_rules" else 0
    )
