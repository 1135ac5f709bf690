"""Safe references to columns whose names are reserved words or contain spaces, dots or backticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote ``name`` as a single Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name; dots are not treated as struct access."""
    return F.expr(quote(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def concat_flagged_names(flags: dict[str, Column]) -> Column:
    """Return the names whose flag is true, sorted and comma-separated; null if there are none."""
    flagged_names = (F.when(flags[name], name) for name in sorted(flags))
    return F.nullif(F.concat_ws(",", *flagged_names), F.lit(""))
