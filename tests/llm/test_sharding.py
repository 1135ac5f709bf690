"""Test that rendezvous hashing respects shard weights and minimizes record reassignment."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableferry.llm.queries import document_shards
from tableferry.llm.sharding import assign_shards, equal_weights, rendezvous_shard
from tests.comparing import run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, uses_python_execution
from tests.workbench import collect_sorted_rows

N_KEYS = 40_000
WEIGHTS = {0: 1, 1: 1, 2: 2.5, 5: 0.5, 6: 0}


def count_shard_moves(spark, new_weights: dict[int, float]) -> Counter:
    shard_cols = (
        rendezvous_shard(F.col("id"), weights) for weights in (WEIGHTS, new_weights)
    )
    counts_df = (
        spark.range(N_KEYS)
        .select(*shard_cols)
        .toDF("old", "new")
        .groupBy("old", "new")
        .count()
    )
    return Counter({(old, new): n_keys for old, new, n_keys in counts_df.collect()})


def test_shard_sizes_are_proportional_to_weights(spark):
    shares = {
        old: n_keys / N_KEYS
        for (old, _), n_keys in count_shard_moves(spark, WEIGHTS).items()
    }
    assert shares == pytest.approx({0: 0.2, 1: 0.2, 2: 0.5, 5: 0.1}, abs=0.01)


@pytest.mark.parametrize(
    ("change", "side", "share"),
    [({9: 1}, 1, 1 / 6), ({5: 1.5}, 1, 0.15), ({1: 0}, 0, 0.2)],
)
def test_weight_change_only_moves_records_to_or_from_changed_shard(
    spark, change, side, share
):
    move_counts = {
        move: n
        for move, n in count_shard_moves(spark, WEIGHTS | change).items()
        if move[0] != move[1]
    }
    assert {move[side] for move in move_counts} == set(change)
    assert sum(move_counts.values()) / N_KEYS == pytest.approx(share, abs=0.01)


def test_slots_are_contiguous_with_null_keys_skew_and_column_name_collisions(
    spark, either_join
):
    docs_df = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS * 9), *[(7, "hot")] * 60, (None, "x" * 10**6)],
    )
    sharded_df = assign_shards(
        docs_df.withColumn("Slot", F.lit("old")), equal_weights(4)
    )
    assert sharded_df.columns == [
        *docs_df.columns,
        "shard",
        "slot",
    ] and not uses_python_execution(sharded_df)
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df
    )
    sizes = Counter(shard for (shard,) in collect_sorted_rows(sharded_df, "shard"))
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        (s, n) for s in sizes for n in range(sizes[s])
    ]
    assert sharded_df.select("doc_id", "shard").distinct().count() == 64


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), equal_weights(1)).isEmpty()


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.lit(1), weights)


def test_document_shards_query_returns_metadata_and_shard_for_every_document(
    spark, sample_tables
):
    docs = run_sql(
        "SELECT doc_id, encode(text) FROM documents ORDER BY 1", sample_tables
    )
    sharded_df = document_shards(spark, sample_tables)
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(content) + 16, zlib.crc32(content))
        for doc_id, content in zip(*docs.to_pydict().values())
    ]
    assert collect_sorted_rows(
        sharded_df.filter("shard <> grown_shard").select("grown_shard").distinct()
    ) == [(40,)]
    assert collect_sorted_rows(sharded_df.filter("slot = 0"), "shard") == [
        (shard,) for shard in range(40)
    ]
