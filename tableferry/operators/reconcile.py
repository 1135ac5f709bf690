"""Reconcile a target with its source on a unique key to find changes a key cursor cannot detect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from tableferry.functions.keys import MIN_KEY
from tableferry.functions.names import column, columns, concat_flagged_names, quote
from tableferry.operators.skew import lookup_join

_SOURCE = "_ferry_source"
_TARGET = "_ferry_target"
_MICROSECOND_TIMESTAMP_OPTIONS = dict.fromkeys(
    ("timestampFormat", "timestampNTZFormat"), "y-M-d H:m:s.SSSSSS"
)


def highest_key(df: DataFrame, key: str) -> int:
    """Return the cursor implied by a table's contents: its maximum key, or 0 if it is empty."""
    return df.agg(F.coalesce(F.max(column(key)), F.lit(0))).first()[0]


def diff_tables(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return keys that differ in the target's columns, with ``difference`` and ``changed_columns``.

    A key is ``changed``, ``deleted`` from the source, ``pending`` if the next incremental load
    will copy it, or ``missed`` if it is below the target's cursor and will never be copied.
    """
    value_columns = [name for name in target.columns if name != key]
    changed_columns = concat_flagged_names(_changes(value_columns))
    difference = (
        F.when(F.col(_SOURCE).isNull(), "deleted")
        .when(
            F.col(_TARGET).isNotNull(), F.when(changed_columns.isNotNull(), "changed")
        )
        .when(column(key) > highest_key(target, key), "pending")
        .otherwise("missed")
    )
    return (
        _join_source_and_target(source, target, key)
        .withColumn("difference", difference)
        .filter("difference IS NOT NULL")
        .select(
            column(key),
            "difference",
            F.when(F.expr("difference = 'changed'"), changed_columns).alias(
                "changed_columns"
            ),
        )
    )


def compare_range_checksums(
    source: DataFrame,
    target: DataFrame,
    key: str,
    width: int,
    is_pending: Column | None = None,
) -> DataFrame:
    """Compare two tables in ranges of ``width`` keys, using row counts and sums of row hashes.

    Returns ``range_start``, ``n_source``, ``n_target`` and ``is_equal``. Only aggregates are
    shuffled, so this is a cheap way to verify a large load and find the few ranges to inspect with
    :func:`diff_tables`. Duplicate keys are allowed. The source must have the target's columns with
    the same types.

    ``is_pending`` flags source rows that are not yet due for loading. Passing it adds their count
    as ``n_pending``, and ``has_drifted`` for ranges that differ both with and without those rows.
    """
    row_hash = F.xxhash64(
        *(expr for field in target.schema for expr in _build_hash_inputs(field))
    )
    range_start = F.expr(
        f"try_subtract(bigint({quote(key)}), pmod(bigint({quote(key)}), {width}L))"
    )
    # Clamp the start of the lowest range, which would otherwise underflow bigint.
    range_start = F.when(
        column(key).isNotNull(), F.coalesce(range_start, F.lit(MIN_KEY))
    )

    def select_signed_hashes(
        df: DataFrame, sign: int, is_excluded: Column | None
    ) -> DataFrame:
        due_sign = (
            F.lit(sign)
            if is_excluded is None
            else F.when(is_excluded, 0).otherwise(sign)
        )
        return df.select(
            range_start, F.lit(sign), due_sign, row_hash.cast("decimal(19,0)")
        )

    def build_match_sql(sign_col: str) -> str:
        return f"(sum({sign_col}) = 0 AND sum({sign_col} * hash) = 0)"

    agg_exprs = [
        "count_if(sign > 0) AS n_source",
        "count_if(sign < 0) AS n_target",
        f"{build_match_sql('sign')} AS is_equal",
    ]
    if is_pending is not None:
        agg_exprs.append("count_if(due_sign = 0) AS n_pending")
        agg_exprs.append(
            f"NOT ({build_match_sql('sign')} OR {build_match_sql('due_sign')}) AS has_drifted"
        )
    combined_df = select_signed_hashes(source, 1, is_pending).union(
        select_signed_hashes(target, -1, None)
    )
    hashes_df = combined_df.toDF("range_start", "sign", "due_sign", "hash")
    return hashes_df.groupBy("range_start").agg(*map(F.expr, agg_exprs))


def compute_merge_actions(
    source: DataFrame, target: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Return every key from either table with its source values and merge action.

    ``output_col`` holds the action: ``inserted``, ``updated``, ``kept`` or ``deleted``.
    """
    action = (
        F.when(F.col(_SOURCE).isNull(), "deleted")
        .when(F.col(_TARGET).isNull(), "inserted")
        .when(F.col(_SOURCE) == F.col(_TARGET), "kept")
        .otherwise("updated")
    )
    source_values = (
        column(key) if name == key else F.col(_SOURCE)[name].alias(name)
        for name in target.columns
    )
    return _join_source_and_target(source, target, key).select(
        *source_values, action.alias(output_col)
    )


def find_missing_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return source rows whose non-null key is missing from the target."""
    keyed_df = source.filter(column(key).isNotNull())
    return keyed_df.join(target.select(column(key)), key, "left_anti")


def find_keys_missed_by_nightly_load(arrivals_df: DataFrame) -> DataFrame:
    """Return keys that an end-of-day load skips because its cursor has already passed them.

    ``arrivals_df`` has ``table_name``, ``key_value`` and the date ``arrived_on``; the result adds
    ``cursor_met`` and ``reason``. Apart from one row per table and day, only missed keys are
    shuffled, and each window partition is bounded by the number of days.
    """
    day_keys = ["table_name", "arrived_on"]
    prior_days_window = (
        Window.partitionBy("table_name")
        .orderBy("arrived_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cursors_df = (
        arrivals_df.groupBy(*day_keys)
        .agg(F.max("key_value").alias("highest"))
        .select(
            *day_keys,
            F.greatest(F.max("highest").over(prior_days_window), F.lit(0)).alias(
                "cursor_met"
            ),
        )
    )
    return (
        lookup_join(arrivals_df, cursors_df, day_keys)
        .filter("key_value <= cursor_met")
        .select("table_name", "key_value", "arrived_on", "cursor_met")
        .distinct()
        .withColumn("reason", F.expr("IF(key_value <= 0, 'not_positive', 'late')"))
    )


def _build_hash_inputs(field: StructField) -> list[Column]:
    """Build hash inputs that encode nulls, including nested ones, since Spark's hash skips them."""
    value = column(field.name)
    if isinstance(field.dataType, AtomicType):
        return [value, value.isNull()]
    return [F.to_json(value, _MICROSECOND_TIMESTAMP_OPTIONS), value.isNull()]


def _join_source_and_target(
    source: DataFrame, target: DataFrame, key: str
) -> DataFrame:
    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(column(key), F.struct(*columns(target.columns)).alias(alias))

    return pack_as_struct(source, _SOURCE).join(
        pack_as_struct(target, _TARGET), key, "full"
    )


def _changes(column_names: Sequence[str]) -> dict[str, Column]:
    return {
        name: ~F.col(_SOURCE)[name].eqNullSafe(F.col(_TARGET)[name])
        for name in column_names
    }
