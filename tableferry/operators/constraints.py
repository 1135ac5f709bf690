"""Target table constraints, which Parquet does not enforce, and row validation against them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns, quote
from tableferry.operators.columns import get_overflow_flags, get_cast_error_flags
from tableferry.operators.skew import skew_join
from tableferry.workspace import save

# Holds the name of the first constraint a row violates, or null if the row is valid.
VIOLATION_COLUMN = "_ferry_verdict"

_FOUND, _ROW_ID = "_ferry_found", "_ferry_row_id"


@dataclass(frozen=True)
class ValidationContext:
    """Reference data and deduplication settings for validating incoming rows.

    ``stored`` holds the target's existing rows and ``parents`` the tables referenced by foreign
    keys. Incoming rows that share a unique key are ranked by the ``turn`` columns, as if earlier
    turns were already stored, and then by the ``arrival`` columns. The lowest row passes. If
    several tie for lowest, all are rejected, unless ``breaks_ties`` is set to keep exactly one.
    """

    stored: DataFrame | None = None
    parents: Mapping[str, DataFrame] = field(default_factory=dict)
    arrival: Sequence[str] = ()
    breaks_ties: bool = False
    turn: Sequence[str] = ()


class Constraint(ABC):
    """A target table constraint, identified by ``name``. ``code`` is its violation error code."""

    name: str
    code: ClassVar[str]

    @abstractmethod
    def mark(self, df: DataFrame, context: ValidationContext) -> DataFrame:
        """Flag violating rows with this constraint's name, preserving any earlier violation."""

    def _judge(self, df: DataFrame, is_violated: Column) -> DataFrame:
        return df.withColumn(
            VIOLATION_COLUMN,
            F.coalesce(VIOLATION_COLUMN, F.when(is_violated, self.name)),
        )


class RowConstraint(Constraint):
    """A constraint that is evaluated on each row independently."""

    @abstractmethod
    def is_broken(self, df: DataFrame) -> Column:
        """Return a predicate that is true for violating rows and false or null otherwise."""

    def mark(self, df: DataFrame, context: ValidationContext) -> DataFrame:
        return self._judge(df, self.is_broken(df))


@dataclass(frozen=True)
class NotNull(RowConstraint):
    """The column must not be null. Empty strings, arrays and structs are allowed."""

    name: str
    column: str
    code: ClassVar[str] = "missing_value"

    def is_broken(self, df: DataFrame) -> Column:
        return column(self.column).isNull() & ~get_overflow_flags(df).get(
            self.column, F.lit(False)
        )


@dataclass(frozen=True)
class Fits(RowConstraint):
    """The source value must not overflow the column type, as determined by ``assignment_cast``."""

    name: str
    column: str
    code: ClassVar[str] = "overflow"

    def is_broken(self, df: DataFrame) -> Column:
        return get_overflow_flags(df).get(self.column, F.lit(False))


@dataclass(frozen=True)
class CastConstraint(RowConstraint):
    """The cast in the column's template must succeed; see ``convert_and_flag``."""

    name: str
    column: str
    code: ClassVar[str] = "bad_value"

    def is_broken(self, df: DataFrame) -> Column:
        return get_cast_error_flags(df)[self.column]


@dataclass(frozen=True)
class Check(RowConstraint):
    """The SQL condition must not be false. Unlike in a filter, a null result passes."""

    name: str
    condition: str
    code: ClassVar[str] = "check_failed"

    def is_broken(self, df: DataFrame) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class Unique(Constraint):
    """The combination of these columns must be unique. Nulls are treated as distinct.

    Duplicates within a turn are ranked by the ``keep_lowest`` columns, then by arrival order.
    In a load, a turn consists of the next batch of each requested shard, and arrival order is
    key order. Rows that violate an earlier constraint are excluded from duplicate detection.
    """

    name: str
    columns: Sequence[str]
    keep_lowest: Sequence[str] = ()
    code: ClassVar[str] = "duplicate_key"

    def mark(self, df: DataFrame, context: ValidationContext) -> DataFrame:
        """Flag duplicates without shuffling full rows, ranking only rows with a duplicate key."""
        valid_df = df.filter(F.col(VIOLATION_COLUMN).isNull())
        duplicate_keys = save(
            find_duplicate_keys(valid_df, self.columns, context.stored)
        )
        if duplicate_keys.n_rows == 0:
            return df

        join_keys = get_join_key_names(self.columns)
        best = F.col(_FOUND)
        rank = F.struct(
            *columns([*context.turn, *self.keep_lowest, *context.arrival]) or [F.lit(0)]
        )
        candidates_df = with_join_key(valid_df, self.columns).select(
            *join_keys, rank.alias("rank")
        )
        best_ranks = save(
            skew_join(candidates_df, duplicate_keys.rows, join_keys, "inner")
            .groupBy(*join_keys, "in_target", "rank")
            .agg(F.expr("count(*) > 1 AND NOT in_target AS is_tied"))
            .groupBy(*join_keys)
            .agg(F.min(F.struct("in_target", "rank", "is_tied")).alias(_FOUND)),
            n_tied=F.count_if(best["is_tied"]),
        )
        joined_df = skew_join(
            with_join_key(df, self.columns), best_ranks.rows, join_keys
        )
        flagged_df = self._judge(joined_df, best["in_target"] | (rank != best["rank"]))
        if not (context.breaks_ties and best_ranks.metrics["n_tied"]):
            return self._judge(flagged_df, best["is_tied"]).drop(*join_keys, _FOUND)

        is_tied = F.col(VIOLATION_COLUMN).isNull() & best["is_tied"].eqNullSafe(True)
        resolved_df, tied_df = (
            flagged_df.filter(cond).drop(*join_keys, _FOUND)
            for cond in (~is_tied, is_tied)
        )
        return resolved_df.unionByName(self._pass_one_each(tied_df))

    def _pass_one_each(self, tied_df: DataFrame) -> DataFrame:
        """Break ties, even between identical rows, with a row ID materialized to keep it stable."""
        numbered_df = save(
            tied_df.withColumn(_ROW_ID, F.monotonically_increasing_id())
        ).rows
        return self.mark(numbered_df, ValidationContext(arrival=[_ROW_ID])).drop(
            _ROW_ID
        )


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """The columns must match a row of the target named ``parent``, unless one of them is null."""

    name: str
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]
    code: ClassVar[str] = "orphan"

    def mark(self, df: DataFrame, context: ValidationContext) -> DataFrame:
        orphan_keys_df = find_orphan_keys(df, self, context.parents[self.parent])
        orphans = save(orphan_keys_df.withColumn(_FOUND, F.lit(True)))
        if orphans.n_rows == 0:
            return df
        join_keys = get_join_key_names(self.columns)
        joined_df = skew_join(with_join_key(df, self.columns), orphans.rows, join_keys)
        return self._judge(joined_df, F.col(_FOUND)).drop(*join_keys, _FOUND)


def with_first_violation(
    df: DataFrame,
    constraints: Iterable[Constraint],
    context: ValidationContext | None = None,
) -> DataFrame:
    """Add :data:`VIOLATION_COLUMN`, evaluating the constraints in order."""
    validated_df = df.withColumn(VIOLATION_COLUMN, F.expr("CAST(NULL AS string)"))
    for constraint in constraints:
        validated_df = constraint.mark(validated_df, context or ValidationContext())
    return validated_df


def with_all_violations(
    df: DataFrame,
    constraints: Iterable[Constraint],
    context: ValidationContext,
    output_col: str,
) -> DataFrame:
    """Add an array column of all constraints a row violates, each evaluated independently."""
    result_df = df.withColumn(output_col, F.expr("CAST(array() AS array<string>)"))
    for constraint in constraints:
        flagged_df = with_first_violation(result_df, [constraint], context)
        result_df = flagged_df.withColumn(
            output_col,
            F.array_compact(F.array_append(output_col, F.col(VIOLATION_COLUMN))),
        )
    return result_df.drop(VIOLATION_COLUMN)


def find_duplicate_keys(
    incoming: DataFrame, key_columns: Sequence[str], stored: DataFrame | None
) -> DataFrame:
    """Return keys that repeat in ``incoming`` or already exist in ``stored``.

    The result includes the columns ``n_incoming`` and ``in_target``.
    """
    keyed_df = with_join_key(drop_null_keys(incoming, key_columns), key_columns)
    counts_df = keyed_df.groupBy(get_join_key_names(key_columns)).agg(
        F.count("*").alias("n_incoming")
    )
    flagged_df = with_exists_flag(counts_df, stored, key_columns, "in_target")
    return flagged_df.filter("n_incoming > 1 OR in_target")


def find_orphan_keys(
    child_df: DataFrame, foreign_key: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return child keys missing from the parent, deduplicated before the join to avoid skew."""
    child_keys_df = select_distinct_keys(child_df, foreign_key.columns)
    parent_keys_df = with_join_key(parent_df, foreign_key.parent_columns).select(
        child_keys_df.columns
    )
    return child_keys_df.join(parent_keys_df, child_keys_df.columns, "left_anti")


def with_exists_flag(
    keys_df: DataFrame,
    lookup_df: DataFrame | None,
    lookup_columns: Sequence[str],
    flag_col: str,
) -> DataFrame:
    """Add a flag to distinct keys indicating whether each exists in ``lookup_df``."""
    if lookup_df is None:
        return keys_df.withColumn(flag_col, F.lit(False))
    existing_df = select_distinct_keys(lookup_df, lookup_columns).withColumn(
        flag_col, F.lit(True)
    )
    return keys_df.join(existing_df, get_join_key_names(lookup_columns), "left").fillna(
        {flag_col: False}
    )


def get_join_key_names(key_columns: Sequence[str]) -> list[str]:
    """Return positional aliases for joining tables whose key columns have different names."""
    return [f"_ferry_on_{position}" for position in range(len(key_columns))]


def with_join_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        dict(zip(get_join_key_names(key_columns), columns(key_columns)))
    )


def drop_null_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(" AND ".join(f"{quote(name)} IS NOT NULL" for name in key_columns))


def select_distinct_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    keyed_df = with_join_key(drop_null_keys(df, key_columns), key_columns)
    return keyed_df.select(get_join_key_names(key_columns)).distinct()
