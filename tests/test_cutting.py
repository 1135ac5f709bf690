"""Tests that count-based batch boundaries match a sequential scan of the sorted keys."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tableferry.functions.keys import MAX_KEY, MIN_KEY
from tableferry.operators import cutting
from tableferry.operators.batching import keyset_page
from tableferry.operators.frames import create_literal_df
from tableferry.operators.ranges import KeyRange, with_bucket_index
from tableferry.operators.slicing import ShardSelection, shard_sizes
from tableferry.settings import WINDOW_LIMIT_ROWS
from tests.workbench import keys, collect_sorted_rows

KEYS = st.one_of(
    st.integers(-5, 40), st.integers(0, 10**7), st.integers(MIN_KEY, MAX_KEY)
)


def collect_batch_ranges(
    values: list[int], n_shards: int, batch_size: int
) -> list[KeyRange]:
    batches = []
    for shard in range(n_shards):
        shard_keys = sorted(value for value in values if value % n_shards == shard)
        start = 0
        while start < len(shard_keys):
            end = bisect_right(
                shard_keys, shard_keys[min(start + batch_size, len(shard_keys)) - 1]
            )
            batches.append(
                KeyRange(shard, end - start, shard_keys[start], shard_keys[end - 1])
            )
            start = end
    return batches


def cut(
    spark, values: list[int], n_shards: int, batch_size: int, limit: int
) -> list[KeyRange]:
    df = create_literal_df(spark, keys(values), "id bigint").repartition(2)
    selection = ShardSelection.above("id", None, n_shards)
    backlog = [KeyRange(*row) for row in shard_sizes(df, selection).collect()]
    splitter = cutting.BatchSplitter(df, selection, backlog, batch_size)
    batches = []
    while next_batches := splitter.take(range(n_shards), limit):
        assert len(next_batches) <= max(limit, n_shards)
        batches += next_batches
    return sorted(batches, key=lambda batch: (batch.shard, batch.first_key))


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(KEYS, max_size=60),
    st.integers(1, 3),
    st.integers(1, 9),
    st.integers(1, 100),
)
@example([MIN_KEY, -1, 0, 0, 0, MAX_KEY - 1, MAX_KEY], 1, 1, 100)
def test_batch_ranges_match_sequential_scan(spark, values, n_shards, batch_size, limit):
    assert cut(spark, values, n_shards, batch_size, limit) == collect_batch_ranges(
        values, n_shards, batch_size
    )


@pytest.mark.parametrize("n_distinct", [50, 3_000, 10**12])
def test_many_batches_need_few_passes_despite_duplicate_keys(
    spark, monkeypatch, n_distinct
):
    rng = random.Random(n_distinct)
    split_calls = []
    original_split_ranges = cutting.split_ranges

    def split_ranges_spy(*args):
        split_calls.append(args)
        return original_split_ranges(*args)

    monkeypatch.setattr(cutting, "split_ranges", split_ranges_spy)
    values = [1_000_003 * rng.randrange(n_distinct) for _ in range(20_000)] + [
        17
    ] * 10_000
    assert cut(spark, values, 2, 60, limit=1000) == collect_batch_ranges(values, 2, 60)
    assert len(split_calls) <= 10


@pytest.mark.parametrize("n_cuts", [0, 1, 2, 7, 8, 100])
def test_bucket_index_matches_bisect_left(spark, n_cuts):
    boundaries = [3 * (i // 2) for i in range(n_cuts)]
    bucketed_df = with_bucket_index(spark.range(-2, 160), "range_no", "id", boundaries)
    assert collect_sorted_rows(bucketed_df) == [
        (key, bisect_left(boundaries, key)) for key in range(-2, 160)
    ]


@pytest.mark.parametrize("window_limit", [0, 1000], ids=["long_pages", "short_pages"])
def test_keyset_pagination_returns_each_row_exactly_once(
    spark, configure, window_limit
):
    configure(WINDOW_LIMIT_ROWS.name, window_limit)
    rows = keys(range(-3, 9), 2, 2, 2, 5)
    df = create_literal_df(spark, rows, "id int")
    cursors = {0: None, 1: None}
    fetched_rows = []
    while page := keyset_page(df, ShardSelection("id", 2, cursors), size=4).collect():
        fetched_rows += [(row.id,) for row in page]
        cursors = cursors | {row.shard: row.next_cursor for row in page}
    assert sorted(fetched_rows) == sorted(rows)
