"""Count the backlogs of several loads of one source in a single scan."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import SPARK_ERRORS, LoadError
from tableferry.operators.ranges import KeyRange
from tableferry.operators.slicing import ShardSelection, pending_rows
from tableferry.sources.base import Source

_MAX_LOADS_PER_SCAN = 32


class _CachedBacklog(NamedTuple):
    selection: ShardSelection
    files: set[str]
    backlog: list[KeyRange]


class SharedBacklogCounter:
    """Counts and caches the backlogs of registered loads when the first one is requested.

    A later load reuses a cached count only if its cursors and the source's input files are
    unchanged.
    """

    def __init__(self):
        self._expected: list[ShardSelection] = []
        self._counted: list[_CachedBacklog] = []
        self._lock = threading.Lock()

    def expect(self, selection: ShardSelection) -> None:
        self._expected.append(selection)

    def backlog(
        self, source: Source, selection: ShardSelection, pending_df: DataFrame
    ) -> list[KeyRange] | None:
        """Return each shard's backlog, or None if the caller must count ``pending_df`` itself."""
        with self._lock:
            if selection in self._expected and len(self._expected) > 1:
                # If one load's filter raises, fall back to separate counts so only that load fails.
                with suppress(*SPARK_ERRORS):
                    self._count(source.read(pending_df.sparkSession), selection)
        files = set(pending_df.inputFiles())
        matches = (cached for cached in self._counted if cached.selection == selection)
        return next(
            (cached.backlog for cached in matches if cached.files == files), None
        )

    def _count(self, source_df: DataFrame, requested: ShardSelection) -> None:
        self._expected.remove(requested)
        selections = [requested, *self._expected[: _MAX_LOADS_PER_SCAN - 1]]
        del self._expected[: _MAX_LOADS_PER_SCAN - 1]
        valid = [
            selection
            for selection in selections
            if _is_valid_selection(source_df, selection)
        ]
        backlogs = _count_backlogs(source_df, valid)
        files = set(source_df.inputFiles())
        self._counted += [
            _CachedBacklog(selection, files, backlogs[i])
            for i, selection in enumerate(valid)
        ]


def _is_valid_selection(source_df: DataFrame, selection: ShardSelection) -> bool:
    try:
        pending_rows(source_df, selection)
    except LoadError:
        return False
    return True


def _count_backlogs(
    source_df: DataFrame, selections: Sequence[ShardSelection]
) -> dict[int, list[KeyRange]]:
    matches_any, load_tags = F.lit(False), []
    for load_no, selection in enumerate(selections):
        tag = F.struct(
            F.lit(load_no).alias("load_no"),
            selection.shard,
            selection.key_value.alias("key"),
        )
        load_tags.append(F.when(selection.predicate, tag))
        matches_any |= selection.predicate
    shard_stats_df = (
        source_df.filter(matches_any)
        .select(F.inline(F.array(*load_tags)))
        .filter("load_no IS NOT NULL")
        .groupBy("load_no", "shard")
        .agg(F.count("*"), F.min("key"), F.max("key"))
    )
    backlogs = defaultdict(list)
    for load_no, *range_fields in shard_stats_df.collect():
        backlogs[load_no].append(KeyRange(*range_fields))
    return backlogs
