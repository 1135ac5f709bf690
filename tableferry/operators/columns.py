"""Convert, align and cast source columns to match a target schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tableferry.errors import LoadError
from tableferry.functions.casts import coerce, storage_type
from tableferry.functions.conversions import (
    BOOLEAN_TEMPLATE,
    render_template,
    parse_outer_cast,
)
from tableferry.functions.names import column, columns, quote
from tableferry.operators.frames import ensure_case_sensitivity

# A struct with one flag per column whose values may overflow its target type.
OVERFLOW_FLAGS_COLUMN = "_ferry_misfits"
# A struct with one flag per column whose template has an outer cast that may fail.
CAST_ERROR_FLAGS_COLUMN = "_ferry_refused"


def convert_columns(
    df: DataFrame, templates: Mapping[str, str], *extra_columns: Column
) -> DataFrame:
    """Apply SQL templates to columns, where ``%I`` or ``%s`` is the column placeholder.

    All templates are applied in one projection, so they and ``extra_columns`` are evaluated against
    the unconverted row.
    """
    if unknown_columns := sorted(set(templates) - set(df.columns)):
        raise LoadError(
            "bad_template", f"the source has no columns {unknown_columns} to convert"
        )
    if not templates and not extra_columns:
        return df
    all_templates = dict.fromkeys(df.columns, "%I") | dict(templates)
    exprs = (
        F.expr(render_template(sql, name)).alias(name)
        for name, sql in all_templates.items()
    )
    return ensure_case_sensitivity(df).select(*exprs, *extra_columns)


def convert_and_flag(df: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Like :func:`convert_columns`, but flag values that fail an outer cast instead of raising.

    Those values become null, so one pass finds all invalid rows. See :func:`get_cast_error_flags`.
    """
    lenient_templates, flags = dict(templates), []
    for name, template in templates.items():
        if cast := parse_outer_cast(template):
            operand, data_type = cast
            lenient_templates[name] = f"try_cast({operand} AS {data_type})"
            cast_failed_sql = (
                f"({operand}) IS NOT NULL AND {lenient_templates[name]} IS NULL"
            )
            flags.append(F.expr(render_template(cast_failed_sql, name)).alias(name))
    return convert_columns(
        df,
        lenient_templates,
        *[F.struct(*flags).alias(CAST_ERROR_FLAGS_COLUMN)] if flags else [],
    )


def templates_from_comments(schema: StructType) -> dict[str, str]:
    """Extract templates from column comments, ignoring comments without a column placeholder."""
    comments = {field.name: field.metadata.get("comment") or "" for field in schema}
    return {name: text for name, text in comments.items() if is_template(text)}


def with_boolean_templates(df: DataFrame, target: StructType) -> DataFrame:
    """Set the boolean template as the comment of each column that is boolean in ``target``.

    Parquet and the catalog persist comments, so :func:`templates_from_comments` can read them back.
    """
    boolean_columns = {
        field.name for field in target if field.dataType == BooleanType()
    }
    annotated_columns = (
        (
            column(name).alias(name, metadata={"comment": BOOLEAN_TEMPLATE})
            if name in boolean_columns
            else column(name)
        )
        for name in df.columns
    )
    return ensure_case_sensitivity(df).select(*annotated_columns)


def is_template(comment: str) -> bool:
    """Return whether a comment contains a column placeholder."""
    return render_template(comment, "one") != render_template(comment, "another")


def align_columns(
    df: DataFrame, schema: StructType, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select columns by exact name in ``schema`` order, followed by ``passthrough_columns``.

    Missing nullable columns are filled with null. Missing required columns raise ``LoadError``.
    """
    source_columns = set(df.columns)
    if missing_columns := [
        f.name for f in schema if f.name not in source_columns and not f.nullable
    ]:
        raise LoadError(
            "missing_column", f"the source lacks the required columns {missing_columns}"
        )
    aligned_columns = (
        (
            quote(field.name)
            if field.name in source_columns
            else F.lit(None).cast(storage_type(field.dataType)).alias(field.name)
        )
        for field in schema
    )
    return ensure_case_sensitivity(df, schema.names).select(
        *aligned_columns, *columns(passthrough_columns)
    )


def assignment_cast(df: DataFrame, schema: StructType) -> DataFrame:
    """Coerce the columns named in ``schema`` to its types, as a database does on insert.

    A value that overflows its type becomes null and is flagged; see :func:`get_overflow_flags`.
    Every column whose target type is boolean is parsed as a legacy flag.
    """
    coercions = {
        field.name: coerce(
            column(field.name), df.schema[field.name].dataType, field.dataType
        )
        for field in schema
        if df.schema[field.name].dataType != field.dataType
    }
    exprs = {name: coerced.value for name, coerced in coercions.items()}
    flags = [
        c.misfit.alias(name) for name, c in coercions.items() if c.misfit is not None
    ]
    if flags:
        exprs[OVERFLOW_FLAGS_COLUMN] = F.struct(*flags)
    return df.withColumns(exprs) if exprs else df


def get_overflow_flags(df: DataFrame) -> dict[str, Column]:
    """Return the overflow flag for each column narrowed by :func:`assignment_cast`."""
    return _extract_flags(df, OVERFLOW_FLAGS_COLUMN)


def get_cast_error_flags(df: DataFrame) -> dict[str, Column]:
    """Return the cast error flag for each column cast by :func:`convert_and_flag`."""
    return _extract_flags(df, CAST_ERROR_FLAGS_COLUMN)


def _extract_flags(df: DataFrame, struct_column: str) -> dict[str, Column]:
    if struct_column not in df.columns:
        return {}
    return {
        name: F.col(struct_column)[name]
        for name in df.schema[struct_column].dataType.names
    }
