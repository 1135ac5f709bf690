"""Map source rows to a target's schema and validate them against its constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructType

from tableferry.errors import LoadError, failing_as
from tableferry.functions.casts import storage_type
from tableferry.functions.names import column, columns
from tableferry.loading.staging import HELPERS, KEY, TURN
from tableferry.operators.columns import (
    CAST_ERROR_FLAGS_COLUMN,
    align_columns,
    assignment_cast,
    convert_and_flag,
    get_overflow_flags,
    get_cast_error_flags,
)
from tableferry.operators.constraints import (
    VIOLATION_COLUMN,
    Constraint,
    CastConstraint,
    Fits,
    NotNull,
    ValidationContext,
    Unique,
    with_first_violation,
)
from tableferry.operators.frames import as_schema, ensure_case_sensitivity
from tableferry.targets.base import Target

# Default quarantine column for the name of the violated constraint. A rule can override it.
REASON_COLUMN = "reason"

_RAW_COLUMN = "_ferry_raw"


def build_quarantine_schema(
    source_schema: StructType | str, reason_column: str = REASON_COLUMN
) -> StructType:
    """Return a quarantine table schema with all source columns plus the reason column."""
    raw_schema = storage_type(as_schema(source_schema))
    require_unique_reason_column(reason_column, raw_schema.names)
    return raw_schema.add(reason_column, "string")


def require_unique_reason_column(
    reason_column: str, source_names: Iterable[str]
) -> None:
    """Raise ``LoadError`` if the quarantine reason column would overwrite a source column."""
    if reason_column.lower() in map(str.lower, source_names):
        raise LoadError(
            "name_clash",
            f"the source has a column {reason_column!r}; choose another reason_column",
        )


class ValidatedRows(NamedTuple):
    """Rows in the target schema, tagged with their first violation, and the constraints checked."""

    rows: DataFrame
    constraints: list[Constraint]
    reason_column: str

    def accepted(self) -> DataFrame:
        return self.rows.filter(F.col(VIOLATION_COLUMN).isNull())

    def set_aside(
        self, schema: StructType, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the invalid rows with their raw source values, in the quarantine schema."""
        invalid_df = self.rows.filter(F.col(VIOLATION_COLUMN).isNotNull())
        raw_df = invalid_df.select(
            f"{_RAW_COLUMN}.*",
            F.col(VIOLATION_COLUMN).alias(self.reason_column),
            *extra_cols,
        )
        return assignment_cast(align_columns(raw_df, schema, extra_cols), schema)

    def guarded(self) -> DataFrame:
        """Return the rows with a runtime check that fails the write on any invalid row."""
        if not self.constraints:
            return self.rows
        first_col = self.rows.columns[0]
        error_expr = F.raise_error(
            F.format_string(_format_violation_message("%s"), VIOLATION_COLUMN)
        )
        value = F.when(F.col(VIOLATION_COLUMN).isNull(), column(first_col)).otherwise(
            error_expr
        )
        return self.rows.withColumn(first_col, value)

    def error_for(self, violations: Sequence[str]) -> LoadError:
        """Return the error for the first constraint whose name is in ``violations``."""
        violated = next(c for c in self.constraints if c.name in violations)
        return LoadError(violated.code, _format_violation_message(violated.name))

    def explain(self, error: LoadError) -> LoadError:
        """Translate an error raised by :meth:`guarded` into one with its constraint's code."""
        violations = [
            c.name
            for c in self.constraints
            if _format_violation_message(c.name) in str(error)
        ]
        return self.error_for(violations) if violations else error


@dataclass(frozen=True)
class TargetMapping:
    """Converts and validates rows from one source for one target.

    ``parents`` holds the tables referenced by the target's foreign keys. With ``sets_aside``,
    exactly one row per duplicated unique value is accepted, since the rest are quarantined instead
    of failing the load. With ``replaces_content``, the target's existing rows are ignored.
    """

    target: Target
    templates: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, Target | DataFrame] = field(default_factory=dict)
    sets_aside: bool = False
    replaces_content: bool = False
    reason_column: str = REASON_COLUMN

    def __post_init__(self) -> None:
        # A row could pass its foreign key check against a parent quarantined in the same write.
        if self.sets_aside and self.refers_to_itself:
            raise LoadError(
                "bad_target", "the target refers to itself; use load_hierarchy"
            )

    @property
    def refers_to_itself(self) -> bool:
        return any(parent is self.target for parent in self.parents.values())

    def contested(self, key: str | None) -> list[Unique]:
        """Return the unique constraints on which rows from different batches can conflict."""
        unique_constraints = (
            c for c in self.target.constraints if isinstance(c, Unique)
        )
        return [
            c for c in unique_constraints if not (key in c.columns and self.keeps(key))
        ]

    def apply(
        self, df: DataFrame, key_scope: tuple[str, Column] | None = None
    ) -> ValidatedRows:
        """Apply templates to ``df``, align and cast it to the target schema, and validate it.

        Staging helper columns determine row order and are preserved. ``key_scope`` is a column and
        a predicate on it that every input row satisfies; it avoids scanning most of a large target.
        """
        schema = self.target.schema
        source_cols = [name for name in df.columns if name not in HELPERS]
        extra_cols = [name for name in df.columns if name in HELPERS]
        ordering = {"turn": [TURN], "arrival": [KEY]} if extra_cols else {}
        df = ensure_case_sensitivity(df, schema.names)
        if self.sets_aside:
            require_unique_reason_column(self.reason_column, source_cols)
            df = df.withColumn(_RAW_COLUMN, F.struct(*columns(source_cols)))
            extra_cols.append(_RAW_COLUMN)

        unused_cols = set(source_cols) - set(schema.names)
        with failing_as("bad_template"):
            templates = {
                name: text
                for name, text in self.templates.items()
                if name not in unused_cols
            }
            converted_df = convert_and_flag(df, templates)
        if CAST_ERROR_FLAGS_COLUMN in converted_df.columns:
            extra_cols.append(CAST_ERROR_FLAGS_COLUMN)
        with failing_as("bad_type"):
            cast_df = assignment_cast(
                align_columns(converted_df, schema, extra_cols), schema
            )
        constraints = self._constraints(cast_df)
        existing_df = self._stored(key_scope)
        parent_dfs = self._parent_rows(cast_df)
        context = ValidationContext(
            existing_df, parent_dfs, breaks_ties=self.sets_aside, **ordering
        )
        return ValidatedRows(
            with_first_violation(cast_df, constraints, context),
            constraints,
            self.reason_column,
        )

    def checked(self, df: DataFrame) -> DataFrame:
        """Return ``df`` in the target schema. Invalid rows are filtered out or fail the write."""
        validated = self.apply(df)
        valid_df = validated.accepted() if self.sets_aside else validated.guarded()
        return valid_df.select(columns(self.target.schema.names))

    def keeps(self, key: str | None) -> bool:
        """Return whether the target stores this integer source column unchanged."""
        schema = self.target.schema
        return (
            key in schema.names
            and key not in self.templates
            and isinstance(schema[key].dataType, (IntegralType, DecimalType))
        )

    def _constraints(self, cast_df: DataFrame) -> list[Constraint]:
        """Return schema-implied constraints not already declared, then the declared ones."""
        declared = self.target.constraints
        column_constraints = (c for c in declared if isinstance(c, (Fits, NotNull)))
        declared_checks = {(type(c), c.column) for c in column_constraints}
        implied = [
            CastConstraint(f"{name}_converts", name)
            for name in get_cast_error_flags(cast_df)
        ]
        implied += [Fits(f"{name}_fits", name) for name in get_overflow_flags(cast_df)]
        implied += [
            NotNull(f"{target_field.name}_required", target_field.name)
            for target_field in self.target.schema
            if not target_field.nullable
        ]
        return [
            c for c in implied if (type(c), c.column) not in declared_checks
        ] + declared

    def _stored(self, key_scope: tuple[str, Column] | None) -> DataFrame | None:
        unique_constraints = [
            c for c in self.target.constraints if isinstance(c, Unique)
        ]
        if self.replaces_content or not unique_constraints:
            return None
        if key_scope and all(key_scope[0] in c.columns for c in unique_constraints):
            return self.target.read().filter(key_scope[1])
        return self.target.read()

    def _parent_rows(self, incoming_df: DataFrame) -> dict[str, DataFrame]:
        """Return each parent table's rows, including incoming rows for a self-reference."""

        def read_parent(parent: Target | DataFrame) -> DataFrame:
            if parent is not self.target:
                return parent.read() if isinstance(parent, Target) else parent
            batch_df = incoming_df.select(columns(parent.schema.names))
            return (
                batch_df
                if self.replaces_content
                else batch_df.unionByName(parent.read())
            )

        return {name: read_parent(parent) for name, parent in self.parents.items()}


def _format_violation_message(constraint_name: str) -> str:
    return f"a row breaks the constraint '{constraint_name}'"
