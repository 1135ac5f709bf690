"""Test helpers for building small migrations and inspecting their output."""

from __future__ import annotations

import io
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tableferry import FolderTarget, FrameSource, Ledger, Migration
from tableferry.operators.constraints import Constraint
from tableferry.operators.frames import create_literal_df


class MigrationHarness(Migration):
    """A test migration that stores its ledger and targets under one directory."""

    def __init__(self, spark: SparkSession, folder: Path):
        super().__init__(Ledger(spark, folder / "ledger"), {}, {})
        self.spark, self.folder = spark, folder

    def source(
        self, name: str, schema: str, rows: Iterable[Sequence] = (), **settings
    ) -> None:
        self.tables.sources[name] = FrameSource(
            create_literal_df(self.spark, rows, schema), **settings
        )

    def target(self, name: str, schema: str, *constraints: Constraint) -> FolderTarget:
        target = FolderTarget(
            self.spark, self.folder / name, schema, constraints
        ).create()
        self.tables.targets[name] = target
        return target


def keys(*values: int | None | Iterable[int]) -> list[tuple]:
    """Build single-column rows from scalar values and iterables."""
    iterables = (value if isinstance(value, Iterable) else [value] for value in values)
    return [(key,) for iterable in iterables for key in iterable]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting the given columns."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
