"""Run metadata-driven stages, reading rules, schemas, templates and initial cursors from tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tableferry.functions.progress import COMPLETED, overall_state
from tableferry.history.cursors import get_max_cursors
from tableferry.loading.audit import Audit
from tableferry.loading.catalogued import Catalog, open_tables, target_name
from tableferry.loading.cursors import get_inherited_cursors
from tableferry.loading.job import Stage
from tableferry.loading.ledger import Ledger
from tableferry.loading.migration import Migration
from tableferry.loading.stored import apply_saved_progress
from tableferry.operators.frames import create_literal_df
from tableferry.paths import SharedPath
from tableferry.plans.rule import Rule
from tableferry.sources.base import Source
from tableferry.workspace import run_concurrently


class Configuration(NamedTuple):
    """The stored ``rules``, historical ``jobs``, and metadata tables of a :class:`Catalog`."""

    rules: DataFrame
    jobs: DataFrame
    tables: DataFrame
    columns: DataFrame | None = None
    keys: DataFrame | None = None


class ConfiguredStage(NamedTuple):
    """A planned stage, the migration that runs its jobs, and the stored rule for each target."""

    stage: Stage
    migration: Migration
    rules: DataFrame


def plan_configured_stage(
    ledger: Ledger,
    configuration: Configuration,
    sources: Mapping[str, Source],
    target_folder: SharedPath,
) -> ConfiguredStage:
    """Record pending jobs for every rule whose source table is in ``sources``.

    The ledger extends the stored job history: new job ids start above the stored ones, and an
    incremental shard resumes from the higher of its stored and ledger cursors. Stored cursors are
    ignored once the ledger has recorded a truncation of the target.
    """
    rules, jobs, *catalog = configuration
    (rule_rows, tables), stored_cursors, last_job_id = run_concurrently(
        ledger.spark,
        lambda: open_tables(rules, Catalog(*catalog), sources, target_folder),
        lambda: _load_stored_cursors(ledger, configuration, list(sources)),
        lambda: jobs.agg(F.max("job_id")).first()[0] or 0,
    )
    stage_rules = [_rule(row) for row in rule_rows]
    cursors = {}
    for row, rule in zip(rule_rows, stage_rules):
        if not rule.truncate and rule.key is not None:
            history = ledger.history(rule.target)
            seeds = (
                {}
                if any(job.emptying for job in history)
                else stored_cursors[row.target_id]
            )
            candidate_cursors = [
                *seeds.items(),
                *get_inherited_cursors(history, rule).items(),
            ]
            cursors[rule.target] = dict(sorted(candidate_cursors))
    target_rules = create_literal_df(
        ledger.spark,
        (
            (target_name(row), row.source_id, row.target_id, row.key_column)
            for row in rule_rows
        ),
        "name string, source_id bigint, target_id bigint, key_column string",
    )
    stage = ledger.open_stage(stage_rules, cursors, after_job_id=last_job_id)
    return ConfiguredStage(stage, Migration(ledger, *tables), target_rules)


def run_configured_stage(
    ledger: Ledger,
    configuration: Configuration,
    sources: Mapping[str, Source],
    target_folder: SharedPath,
    workers: int = 4,
) -> DataFrame:
    """Plan a stage with :func:`plan_configured_stage` and run it, with one target per rule.

    A failed rule is recorded and reported without stopping the others. Returns each rule's
    ``job_state`` and, if it completed, ``rows_done`` and the ``highest_key`` loaded.
    """
    stage, migration, rules = plan_configured_stage(
        ledger, configuration, sources, target_folder
    )
    migration.run(stage.stage_id, workers)
    return _summarize_rule_outcomes(rules, Audit(ledger, stage.stage_id).jobs())


def _load_stored_cursors(
    ledger: Ledger, configuration: Configuration, table_names: list[str]
) -> dict[int, dict[int, int]]:
    """Return the highest stored cursor per incremental target and shard for these source tables."""
    source_tables = configuration.tables.filter(F.col("table_name").isin(table_names))
    incremental_rules = configuration.rules.filter("NOT truncate_first").join(
        source_tables.selectExpr("rel_id AS source_id"), "source_id", "left_semi"
    )
    jobs = configuration.jobs.join(incremental_rules, "target_id", "left_semi")
    cursors = defaultdict(dict)
    for row in get_max_cursors(apply_saved_progress(jobs, ledger)).collect():
        cursors[row.target_id][row.shard] = row.lastseq
    return cursors


def _rule(row: Row) -> Rule:
    return Rule(
        source=str(row.source_id),
        target=target_name(row),
        key=row.key_column,
        priority=float(row.priority),
        shards=row.shards,
        truncate=row.truncate_first,
        condition=row.row_filter,
        batch_size=row.batch_size,
    )


def _summarize_rule_outcomes(rules: DataFrame, jobs: DataFrame) -> DataFrame:
    totals = jobs.groupBy(F.col("target_id").alias("name")).agg(
        overall_state("job_state").alias("job_state"),
        F.sum("rows_done").alias("rows_done"),
        F.expr("max(lastseq) FILTER (WHERE rows_done > 0) AS highest_key"),
    )
    is_completed = f"job_state = '{COMPLETED}'"
    return rules.join(totals, "name").selectExpr(
        "source_id",
        "target_id",
        "job_state",
        f"IF({is_completed}, rows_done, NULL) AS rows_done",
        f"IF({is_completed} AND key_column IS NOT NULL, highest_key, NULL) AS highest_key",
    )
