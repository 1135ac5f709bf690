"""Load a self-referencing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column
from tableferry.graphs.ancestry import ROOTED, resolve_ancestry
from tableferry.loading.fitting import (
    REASON_COLUMN,
    TargetMapping,
    require_unique_reason_column,
)
from tableferry.loading.job import HIERARCHY
from tableferry.loading.migration import Migration
from tableferry.loading.writes import WriteRecorder
from tableferry.plans.rule import Rule
from tableferry.workspace import run_concurrently

_NODE, _FATE = "_ferry_node", "_ferry_fate"


def load_hierarchy(
    migration: Migration,
    source: str,
    target: str,
    quarantine: str,
    key: str,
    parent: str,
    reason_column: str = REASON_COLUMN,
) -> DataFrame:
    """Refresh ``target`` with the rows whose ancestry reaches a root, and quarantine the rest.

    Parents and children are committed as one batch, so the target never contains orphan rows,
    regardless of tree depth. Returns the ancestry computed by ``resolve_ancestry``.
    """
    tables = migration.tables
    tables.require_unreferenced(target)
    source_df = tables.source(source).read(migration.ledger.spark)
    require_unique_reason_column(reason_column, source_df.columns)
    ancestry_df = resolve_ancestry(source_df, key, parent)
    invalid_nodes_df = (
        ancestry_df.filter(F.col("fate") != ROOTED)
        .select("node", "fate")
        .toDF(_NODE, _FATE)
    )
    join_condition = column(key) == F.col(_NODE)
    rooted_df = source_df.join(invalid_nodes_df, join_condition, "left_anti")
    unrooted_df = source_df.join(invalid_nodes_df, join_condition).withColumn(
        reason_column, F.col(_FATE)
    )

    rule = Rule(source, target)
    target_mapping = tables.fitting(rule)
    quarantine_mapping = TargetMapping(tables.target(quarantine))
    with WriteRecorder.open(migration.ledger, rule, HIERARCHY).running() as recorder:
        label = recorder.job.next_label
        with recorder.emptying():
            target_mapping.target.empty()
        quarantine_mapping.target.empty()
        n_loaded, n_quarantined = run_concurrently(
            source_df.sparkSession,
            lambda: target_mapping.target.append(
                target_mapping.checked(rooted_df), label
            ),
            lambda: quarantine_mapping.target.append(
                quarantine_mapping.checked(unrooted_df), label
            ),
        )
        recorder.add(n_loaded, rows_set_aside=n_quarantined)
    return ancestry_df
