"""Find exact batch boundaries for a load without sorting or shuffling its keys.

Each shard's backlog is tracked as consecutive key ranges with exact row counts, starting with a
single range. While a boundary falls inside a multi-key range, one aggregation splits the ranges
expected to contain boundaries into much smaller subranges and counts their rows. A few such passes
over the key column resolve every boundary.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import accumulate, islice, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.keys import array_sql
from tableferry.functions.names import quote
from tableferry.operators.ranges import (
    KeyRange,
    build_key_span_filter,
    with_range_index,
)
from tableferry.operators.slicing import ShardSelection

# Per-pass limits: ranges to split, subranges per range, and total subranges.
_MOST_RANGES = 4096
_MOST_PIECES_EACH = 2048
_MOST_PIECES = 262_144
# Maximum number of ranges to push down to the scan as individual predicates.
_MOST_RANGES_PUSHED = 32

_POSITION = "_ferry_position"


class BatchSplitter:
    """Split shards into batches of ``size`` rows in key order, plus any ties on the last key.

    Without a size, each shard's ``backlog`` is a single batch.
    """

    def __init__(
        self,
        pending: DataFrame,
        selection: ShardSelection,
        backlog: Iterable[KeyRange],
        size: int | None,
    ):
        self._pending = pending
        self._selection = selection
        self._shards = {r.shard: _ShardBacklog(r, size) for r in sorted(backlog)}

    def take(self, shards: Collection[int], limit: int) -> list[KeyRange]:
        """Return the next batches for the given shards, ordered by shard and key.

        Returns at most ``limit`` batches, except that every non-empty shard gets at least one.
        """
        backlogs = [
            b for shard, b in self._shards.items() if shard in shards and b.ranges
        ]
        quota = max(1, limit // max(1, len(backlogs)))
        shard_batches = [[] for _ in backlogs]
        while True:
            coarse_ranges = []
            for backlog, batches in zip(backlogs, shard_batches):
                batches += islice(backlog.cut(), quota - len(batches))
                coarse_ranges += backlog.ranges_to_split(quota - len(batches))
            if not coarse_ranges:
                return [batch for batches in shard_batches for batch in batches]
            subranges = split_ranges(
                self._pending, self._selection, coarse_ranges[:_MOST_RANGES]
            )
            for backlog in backlogs:
                backlog.refine(subranges)


def split_ranges(
    pending: DataFrame, selection: ShardSelection, ranges: Sequence[KeyRange]
) -> dict[KeyRange, list[KeyRange]]:
    """Split each range into equal-width buckets and return their row counts and min/max keys."""
    key = quote(selection.key)
    keys_df = pending.filter(build_key_span_filter(ranges, selection)).select(key)
    if len(ranges) <= _MOST_RANGES_PUSHED:
        predicates = (f"{key} BETWEEN {r.first_key}L AND {r.last_key}L" for r in ranges)
        keys_df = keys_df.filter(" OR ".join(predicates))

    bucket_bits = min(_MOST_PIECES // len(ranges), _MOST_PIECES_EACH).bit_length() - 1
    width_bits = ((r.last_key - r.first_key).bit_length() for r in ranges)
    shift = f"int(get({array_sql(max(bits - bucket_bits, 0) for bits in width_bits)}, {_POSITION}))"
    first_key = f"get({array_sql(r.first_key for r in ranges)}, {_POSITION})"
    bucket_expr = F.expr(
        f"IF({key} >= {first_key}, shiftright(bigint({key}), {shift}), NULL)"
    )
    histogram_df = (
        with_range_index(keys_df, _POSITION, ranges, selection)
        .groupBy(_POSITION, bucket_expr)
        .agg(F.min(selection.key_value), F.max(selection.key_value), F.count("*"))
    )
    subranges = defaultdict(list)
    for index, bucket_id, min_key, max_key, n_rows in histogram_df.collect():
        if bucket_id is not None:
            subranges[index].append(
                KeyRange(ranges[index].shard, n_rows, min_key, max_key)
            )
    return {
        key_range: sorted(subranges[index], key=lambda subrange: subrange.first_key)
        for index, key_range in enumerate(ranges)
    }


class _ShardBacklog:
    """A shard's rows not yet assigned to a batch, tracked as ascending key ``ranges``."""

    def __init__(self, full_range: KeyRange, size: int | None):
        self.ranges = deque([full_range])
        self._size = size or full_range.n_rows
        self._n_batches = self._n_tied_rows = 0

    def cut(self) -> Iterator[KeyRange]:
        """Remove and yield batches while their exact boundaries are known."""
        while self.ranges:
            n_rows = 0
            for n_ranges, last in enumerate(self.ranges, start=1):
                n_rows += last.n_rows
                if n_rows >= self._size:
                    break
            if n_rows > self._size and not last.is_one_key:
                return
            first, *_ = (self.ranges.popleft() for _ in range(n_ranges))
            self._n_batches += 1
            self._n_tied_rows += max(n_rows - self._size, 0)
            yield KeyRange(first.shard, n_rows, first.first_key, last.last_key)

    def ranges_to_split(self, n_batches: int) -> list[KeyRange]:
        """Return the multi-key ranges likely to contain the next batch boundaries.

        Ties shift all later boundaries, so allow for twice the average ties per batch seen so far.
        """
        ranges = list(self.ranges)
        n_ties = 2 * self._n_tied_rows / max(self._n_batches, 1)
        end_indices = zip_longest(
            self._ends(ranges, 0), self._ends(ranges, n_ties), fillvalue=len(ranges)
        )
        candidates, next_index = [], 0
        for earliest, latest in islice(end_indices, n_batches):
            candidates += ranges[max(earliest, next_index) : latest + 1]
            next_index = latest + 1
        return [r for r in candidates if not r.is_one_key]

    def refine(self, subranges: dict[KeyRange, list[KeyRange]]) -> None:
        self.ranges = deque(
            subrange for r in self.ranges for subrange in subranges.get(r, [r])
        )

    def _ends(self, ranges: list[KeyRange], n_ties: float) -> Iterator[int]:
        """Yield the range index where each full batch ends, assuming ``n_ties`` extra tied rows."""
        cumulative_rows = list(accumulate(r.n_rows for r in ranges))
        end = self._size
        while (index := bisect_left(cumulative_rows, end)) < len(ranges):
            yield index
            overshoot = ranges[index].n_rows if ranges[index].is_one_key else n_ties
            end = min(end + overshoot, cumulative_rows[index]) + self._size
