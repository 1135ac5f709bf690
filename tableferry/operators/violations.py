"""Find and count violations of a target's constraints without loading any data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns
from tableferry.operators.constraints import (
    Constraint,
    ForeignKey,
    RowConstraint,
    ValidationContext,
    Unique,
    find_duplicate_keys,
    get_join_key_names,
    find_orphan_keys,
    with_join_key,
    with_exists_flag,
)
from tableferry.operators.frames import union_all
from tableferry.operators.skew import skew_join
from tableferry.workspace import save


def find_row_violations(
    df: DataFrame, constraints: Sequence[RowConstraint]
) -> DataFrame:
    """Return each row once per violated constraint, with ``constraint_name``, in a single scan."""
    violated_names = F.array(*(F.when(c.is_broken(df), c.name) for c in constraints))
    return df.withColumn("constraint_name", F.explode(violated_names)).filter(
        "constraint_name IS NOT NULL"
    )


def find_unique_violations(
    incoming_df: DataFrame, constraint: Unique, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the keys that are duplicated in ``incoming_df`` or already in ``existing_df``.

    The result includes the columns ``n_incoming`` and ``in_target``.
    """
    original_names = dict(
        zip(get_join_key_names(constraint.columns), constraint.columns)
    )
    return find_duplicate_keys(
        incoming_df, constraint.columns, existing_df
    ).withColumnsRenamed(original_names)


def foreign_key_violations(
    child: DataFrame,
    foreign_key: ForeignKey,
    parent: DataFrame,
    parent_source: DataFrame | None = None,
) -> DataFrame:
    """Return orphaned child rows. ``in_source`` flags those that loading the parent would fix."""
    join_keys = get_join_key_names(foreign_key.columns)
    orphan_keys_df = with_exists_flag(
        find_orphan_keys(child, foreign_key, parent),
        parent_source,
        foreign_key.parent_columns,
        "in_source",
    )
    keyed_df = with_join_key(child, foreign_key.columns)
    return skew_join(keyed_df, save(orphan_keys_df).rows, join_keys, "inner").drop(
        *join_keys
    )


def count_violations(
    df: DataFrame,
    constraints: Sequence[Constraint],
    key: str,
    context: ValidationContext,
) -> DataFrame:
    """Return ``n_checked``, ``n_violations`` and the lowest violating key per ``constraint_name``.

    Constraints are evaluated independently. For a unique constraint, every row with a duplicated
    value counts as a violation.
    """
    row_constraints = [c for c in constraints if isinstance(c, RowConstraint)]
    count_dfs = [
        _aggregate_key_violations(df, c, key, context)
        for c in constraints
        if c not in row_constraints
    ]
    if row_constraints:
        predicates = {c.name: c.is_broken(df) for c in row_constraints}
        count_dfs.append(_aggregate_violations(df, predicates, F.lit(1), column(key)))
    return union_all(count_dfs)


def _aggregate_key_violations(
    df: DataFrame, constraint: Unique | ForeignKey, key: str, context: ValidationContext
) -> DataFrame:
    join_keys = get_join_key_names(constraint.columns)
    key_counts_df = (
        with_join_key(df, constraint.columns)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_rows"), F.min(column(key)).alias("lowest"))
    )
    if isinstance(constraint, Unique):
        key_counts_df = with_exists_flag(
            key_counts_df, context.stored, constraint.columns, "is_present"
        )
        is_violation = F.expr("n_rows > 1 OR is_present")
    else:
        parent = context.parents[constraint.parent]
        key_counts_df = with_exists_flag(
            key_counts_df, parent, constraint.parent_columns, "is_present"
        )
        is_violation = F.expr("NOT is_present")
    for key_col in columns(join_keys):
        is_violation = is_violation & key_col.isNotNull()
    return _aggregate_violations(
        key_counts_df, {constraint.name: is_violation}, F.col("n_rows"), F.col("lowest")
    )


def _aggregate_violations(
    df: DataFrame, predicates: dict[str, Column], weight: Column, key: Column
) -> DataFrame:
    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    results = (
        F.struct(
            F.lit(name).alias("constraint_name"),
            sum_or_zero(weight).alias("n_checked"),
            sum_or_zero(F.when(is_violation, weight)).alias("n_violations"),
            F.min(F.when(is_violation, key)).alias("first_key"),
        )
        for name, is_violation in predicates.items()
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
