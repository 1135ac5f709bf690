"""Plan and run stages from stored rules or for named targets, immediately or deferred."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.keys import shard_for_key
from tableferry.history.cursors import resume_worklist
from tableferry.loading.audit import Audit
from tableferry.loading.catalogued import Catalog
from tableferry.loading.configured import (
    Configuration,
    plan_configured_stage,
    run_configured_stage,
)
from tableferry.loading.ledger import Ledger
from tableferry.loading.requests import run_targets
from tableferry.loading.stored import StoredJobs
from tableferry.operators.frames import create_literal_df, union_all
from tableferry.plans import stage as planning
from tableferry.plans.rule import Rule
from tableferry.plans.validation import with_rule_problems
from tableferry.queries.data import (
    BILLING_SOURCES,
    POSTINGS_SCHEMA,
    SCHEMAS,
    BillingMigration,
    read_tables,
    create_table_source,
)
from tableferry.sources import FrameSource
from tableferry.workspace import output_folder, save

_KEYED_SOURCES = {"src_accounts": "account_id", "src_postings": "posting_id"}


def configured_stage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stored rule whose source is a billing table and return each rule's outcome."""
    output_dir = output_folder(spark, "configured_stage")
    config_dfs = read_tables(
        spark, data_dir, "copy_rules", "copy_jobs", "catalog_tables", "catalog_columns"
    )
    sources = {name: create_table_source(data_dir, name) for name in BILLING_SOURCES}
    ledger = Ledger(spark, output_dir / "ledger")
    return run_configured_stage(
        ledger, Configuration(*config_dfs), sources, output_dir / "targets"
    )


def nightly_stage_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate three nightly runs of the keyed billing rules with one ledger and growing sources."""
    output_dir = output_folder(spark, "nightly_stages")
    ledger = Ledger(spark, output_dir / "ledger")
    rules, jobs, tables = read_tables(
        spark, data_dir, "copy_rules", "copy_jobs", "catalog_tables"
    )
    source_keys = create_literal_df(
        spark, _KEYED_SOURCES.items(), "table_name string, key_column string"
    )
    source_keys = source_keys.join(
        tables.withColumnRenamed("rel_id", "source_id"), "table_name"
    )
    valid_rules = with_rule_problems(rules).filter("size(problems) = 0")
    selected_rules = save(
        valid_rules.join(source_keys, ["source_id", "key_column"], "left_semi")
    ).rows
    full_sources = {
        name: create_table_source(data_dir, name) for name in _KEYED_SOURCES
    }
    initial_sources = {
        name: FrameSource(
            source.read(spark).filter("arrived_at < TIMESTAMP_NTZ '2024-12-01'")
        )
        for name, source in full_sources.items()
    }

    target_snapshots = [
        create_literal_df(spark, [], "stage_id bigint, name string, shard int")
    ]
    for sources in (initial_sources, full_sources, full_sources):
        stage, migration, target_lookup = plan_configured_stage(
            ledger,
            Configuration(selected_rules, jobs, tables),
            sources,
            output_dir / "targets",
        )
        executed_jobs = migration.call(ledger.jobs(stage.job_ids), workers=4)
        for rule in {job.rule for job in executed_jobs}:
            group_columns = (
                F.lit(stage.stage_id),
                F.lit(rule.target),
                shard_for_key(rule.key, rule.shards),
            )
            target_df = migration.tables.target(rule.target).read()
            target_snapshots.append(
                target_df.select(*group_columns).toDF(*target_snapshots[0].columns)
            )

    audit = Audit(ledger)
    start_cursors = audit.planned_jobs().selectExpr("job_id", "lastseq AS start_cursor")
    return (
        audit.jobs()
        .withColumnRenamed("target_id", "name")
        .join(start_cursors, "job_id")
        .join(target_lookup.select("name", "target_id"), "name")
        .join(
            union_all(target_snapshots).groupBy(target_snapshots[0].columns).count(),
            target_snapshots[0].columns,
            "left",
        )
        .selectExpr(
            *(
                "int(stage_id) AS stage_no",
                "target_id",
                "shard",
                "job_id",
                "start_cursor",
            ),
            *("lastseq", "rows_done", "nvl(count, 0) AS target_rows", "job_state"),
        )
    )


def stored_jobs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the billing tables' unfinished stored jobs by ID and return their updated records."""
    output_dir = output_folder(spark, "stored_jobs")
    jobs, tasks, tables = read_tables(
        spark, data_dir, "copy_jobs", "copy_tasks", "catalog_tables"
    )
    sources = {name: create_table_source(data_dir, name) for name in BILLING_SOURCES}
    billing_source_ids = tables.filter(F.col("table_name").isin(*sources)).selectExpr(
        "rel_id AS source_id"
    )
    worklist = resume_worklist(
        jobs, tasks.join(billing_source_ids, "source_id", "left_semi")
    )

    ledger = Ledger(spark, output_dir / "ledger")
    stored_jobs = StoredJobs(
        ledger, jobs, tasks, Catalog(tables), sources, output_dir / "targets"
    )
    executed_jobs = stored_jobs.call(
        *(row.job_id for row in worklist.select("job_id").collect()), workers=4
    )
    added_row_counts = ((job.job_id, job.rows_done) for job in executed_jobs)
    return (
        stored_jobs.records()
        .join(
            create_literal_df(
                spark, added_row_counts, "job_id bigint, rows_added bigint"
            ),
            "job_id",
        )
        .select(
            *("job_id", "target_id", "shard", "job_state"),
            *("rows_added", "lastseq", "rows_done", "rows_total"),
        )
    )


def plan_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the next stage for all targets and return its pending jobs with rules and cursors."""
    rules, jobs, stages = read_tables(
        spark, data_dir, "copy_rules", "copy_jobs", "copy_stages"
    )
    plan = planning.plan_stage(rules, jobs, output_folder(spark, "stage_plan"), stages)
    return plan.jobs.select(
        *("target_id", "shard", "job_id", "run_rank", "source_id", "key_column"),
        *("truncate_first", "row_filter", "batch_size", "start_cursor", "job_state"),
    )


PLAN_STAGE_SQL = """
WITH sound AS (
    SELECT * FROM copy_rules
    QUALIFY count(*) OVER (PARTITION BY target_id) = 1 AND shards >= 1
        AND coalesce(batch_size, 1) >= 1
        AND (key_column IS NOT NULL OR shards = 1 AND batch_size IS NULL)
), planned AS (
    SELECT *, CAST(unnest(range(shards)) AS int) AS shard FROM sound
)
SELECT target_id, shard,
       (SELECT coalesce(max(job_id), 0) FROM copy_jobs)
           + row_number() OVER (ORDER BY priority, row_filter NULLS LAST, target_id, shard)
           AS job_id,
       dense_rank() OVER (ORDER BY priority, row_filter NULLS LAST) AS run_rank,
       source_id, key_column, truncate_first, row_filter, batch_size,
       IF(truncate_first, 0, coalesce(lastseq, 0)) AS start_cursor, 'pending' AS job_state
FROM planned
LEFT JOIN (SELECT target_id, shard, max(lastseq) AS lastseq FROM copy_jobs GROUP BY ALL)
    USING (target_id, shard)
"""


def named_targets_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three load requests: one with a duplicate target, one with an unknown one, one for all."""
    migration = BillingMigration(spark, data_dir)
    rules = [
        Rule("src_accounts", "accounts", key="account_id"),
        Rule("src_postings", "postings", key="posting_id"),
        Rule("src_logins", "logins"),
    ]
    for rule in rules:
        migration.add_target(rule.target, SCHEMAS[rule.source])
    migration.add_target("spare", POSTINGS_SCHEMA)
    requests = (["postings", "spare", "postings"], ["accounts", "nowhere"], [])
    outcomes = [
        (request_no, *outcome)
        for request_no, target_names in enumerate(requests, start=1)
        for outcome in run_targets(migration, rules, target_names, workers=len(rules))
    ]
    schema = "request_no int, target_name string, outcome string, rows_done bigint"
    return create_literal_df(spark, outcomes, schema)


NAMED_TARGETS_RUN_SQL = """
SELECT 1 AS request_no, 'postings' AS target_name, 'completed' AS outcome, count(*) AS rows_done
FROM src_postings WHERE posting_id > 0
UNION ALL VALUES (1, 'spare', 'no_rule', 0), (2, 'accounts', 'rejected', 0),
                 (2, 'nowhere', 'rejected', 0)
UNION ALL SELECT 3, 'accounts', 'completed', count(*) FROM src_accounts WHERE account_id > 0
UNION ALL SELECT 3, 'postings', 'completed', count(*) FROM src_postings WHERE posting_id > 0
UNION ALL SELECT 3, 'logins', 'completed', count(*) FROM src_logins
"""


def frozen_rule_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan stages before and after a rule edit, then run each with its own rule snapshot."""
    migration = BillingMigration(spark, data_dir)
    postings = migration.add_target("postings", POSTINGS_SCHEMA)
    rule = Rule(
        "src_postings", "postings", key="posting_id", shards=2, condition="amount >= 0"
    )
    edited_rule = replace(rule, shards=1, condition="amount < 0")
    count_dfs = []
    for stage in [migration.plan([rule]), migration.plan([edited_rule])]:
        migration.copy(*stage.job_ids)
        stage_id = F.lit(stage.stage_id).alias("stage_id")
        count_df = postings.read().select(stage_id, F.count("*").alias("target_rows"))
        count_dfs.append(count_df)
    jobs = migration.audit.jobs().join(union_all(count_dfs), "stage_id")
    return jobs.selectExpr(
        "CAST(stage_id AS int) AS stage_no",
        "shard",
        "rows_done",
        "lastseq",
        "target_rows",
    )


FROZEN_RULE_RUN_SQL = """
WITH copied AS (
    SELECT posting_id, IF(amount >= 0, 1, 2) AS stage_no,
           IF(amount >= 0, posting_id % 2, 0) AS shard
    FROM src_postings WHERE posting_id > 0 AND amount IS NOT NULL
)
SELECT jobs.stage_no, jobs.shard, count(posting_id) AS rows_done,
       coalesce(max(posting_id), 0) AS lastseq,
       CAST(sum(count(posting_id)) OVER (PARTITION BY jobs.stage_no) AS bigint) AS target_rows
FROM (VALUES (1, 0), (1, 1), (2, 0)) jobs(stage_no, shard)
LEFT JOIN copied ON copied.stage_no = jobs.stage_no AND copied.shard = jobs.shard
GROUP BY jobs.stage_no, jobs.shard
"""
