"""Base interface for data sources."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.names import columns
from tableferry.operators.columns import templates_from_comments
from tableferry.operators.frames import ensure_case_sensitivity
from tableferry.operators.slicing import ShardSelection, pending_rows
from tableferry.workspace import save


@dataclass(frozen=True, kw_only=True)
class Source(ABC):
    """A source table, re-read on every job run.

    ``templates`` maps columns to SQL conversion expressions. With ``comments_are_templates``,
    column comments can also supply templates. With ``snapshot``, each run materializes its rows
    once in shared storage, then counts, batches and writes from that copy. Use it for a source
    that changes during a load or is expensive to read twice.
    """

    templates: Mapping[str, str] = field(default_factory=dict)
    comments_are_templates: bool = False
    snapshot: bool = False

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows. Raises ``UnknownTable`` if the source does not exist."""

    @property
    def files_id(self) -> str | None:
        """An ID shared by sources that read the same rows directly from files, otherwise None."""
        return None

    def conversions(self, spark: SparkSession) -> Mapping[str, str]:
        """Return conversion templates by column. Explicit templates override column comments."""
        if not self.comments_are_templates:
            return self.templates
        return {**templates_from_comments(self.read(spark).schema), **self.templates}

    def select(
        self,
        spark: SparkSession,
        selection: ShardSelection,
        target_columns: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the pending rows that one run must copy into ``target_columns``."""
        df = pending_rows(
            ensure_case_sensitivity(self._scan(spark, selection)), selection
        )
        if not self.snapshot:
            return df
        if target_columns is not None:
            templates = self.conversions(spark)
            explicit_columns = {selection.key, *target_columns, *templates}
            required_columns = [
                name
                for name in df.columns
                if name in explicit_columns
                or _is_referenced_in_templates(name, templates)
            ]
            df = df.select(columns(required_columns or df.columns))
        return save(df).rows

    def _scan(self, spark: SparkSession, selection: ShardSelection) -> DataFrame:
        """Return a superset of the selected rows. Subclasses may push down the selection."""
        return self.read(spark)


@dataclass(frozen=True)
class FrameSource(Source):
    """A source backed by an existing DataFrame."""

    rows: DataFrame

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rows


def _is_referenced_in_templates(column_name: str, templates: Mapping[str, str]) -> bool:
    """Check conservatively for a column reference: any whole-word match in a template counts."""
    pattern = re.compile(
        rf"(?<!\w){re.escape(column_name.replace('`', '``'))}(?!\w)", re.IGNORECASE
    )
    return any(map(pattern.search, templates.values()))
