"""Test source mixing against a sequential earliest-deadline-first reference scheduler."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tableferry import settings
from tableferry.llm.mixing import (
    mix_sources,
    build_mixing_schedule,
    compute_temperature_weights,
)
from tableferry.llm.queries import source_mix
from tests.llm.corpora import documents, uses_python_execution
from tests.workbench import keys, get_query_plan, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, text string"


def corpus(spark, source_sizes: dict[str | None, int]):
    sources = (source for source, size in source_sizes.items() for _ in range(size))
    return documents(
        spark, ((doc_id, source, None) for doc_id, source in enumerate(sources)), SCHEMA
    )


def allocate_slots_sequentially(shares: dict[str, Fraction], n_slots: int) -> list[str]:
    slot_counts, assignments = Counter(), []
    for slot in range(n_slots):
        eligible = (
            name for name in sorted(shares) if slot_counts[name] // shares[name] <= slot
        )
        assignments.append(
            min(
                eligible,
                key=lambda name: math.ceil((slot_counts[name] + 1) / shares[name]),
            )
        )
        slot_counts[assignments[-1]] += 1
    return assignments


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 0.5, "b": 0.3, "c": 0.2},
        {"hot": 90, **{f"small{i}": 1 for i in range(11)}},
    ],
    ids=["decimal", "one_heavy"],
)
def test_each_source_stays_within_one_block_of_target_share(spark, weights):
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    shares = {
        name: weight / sum(exact_weights.values())
        for name, weight in exact_weights.items()
    }
    docs_df = corpus(
        spark, {name: 3 * math.ceil(250 * share) for name, share in shares.items()}
    )
    schedule_df = build_mixing_schedule(docs_df, weights, block_docs=3)
    blocks_df = schedule_df.filter("coverage = 1").groupBy("slot", "source").count()
    slots, sources, block_sizes = zip(*collect_sorted_rows(blocks_df))

    assert (
        list(slots) == list(range(len(slots)))
        and len(slots) > 240
        and set(block_sizes) == {3}
    )
    assert list(sources) == allocate_slots_sequentially(shares, len(slots))
    for length in slots:
        assert all(
            abs(sources[:length].count(name) - shares[name] * length) < 1
            for name in shares
        )
    assert schedule_df.filter("slot < release OR slot >= deadline").isEmpty()
    assert not uses_python_execution(schedule_df)


def test_remaining_sources_stay_proportional_after_one_is_exhausted(spark, either_join):
    docs_df = corpus(spark, {None: 2, "b": 40, "c": 9, "unwanted": 5, "unlisted": 5})
    schedule_df = build_mixing_schedule(
        docs_df, {None: 2, "b": 2, "c": 1, "unwanted": 0}, block_docs=1
    )
    positions, sources, coverages = zip(
        *collect_sorted_rows(schedule_df, "position", "source", "coverage")
    )
    assert positions == tuple(range(51))
    assert Counter(sources[5:29]) == {"b": 16, "c": 8}
    assert list(dict.fromkeys(coverages)) == [1, 0.6, 0.4]


def test_mix_preserves_documents_and_follows_schedule_order(spark):
    rows = [
        (1, "a", ""),
        (1, "a", ""),
        (None, "a", "x" * 10**6),
        (2, None, None),
        (3, "a", "text"),
    ]
    docs_df = documents(spark, rows, SCHEMA)
    weights = {"a": 1, None: 1}
    schedule_df = build_mixing_schedule(docs_df.repartition(3), weights, block_docs=1)
    schedule_rows = collect_sorted_rows(schedule_df, "position", "doc_id")
    mixed_df = mix_sources(docs_df, weights, block_docs=1)
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(docs_df)
    assert list(dict.fromkeys(row.doc_id for row in mixed_df.collect())) == [
        doc_id for _, doc_id in schedule_rows
    ]


def test_large_mix_follows_schedule_order(spark, either_join):
    docs_df = corpus(
        spark, {"hot": 900, "small": 70, None: 200, "lone": 1, "unlisted": 9}
    )
    weights = {"hot": 5, "small": 2, None: 3, "lone": 1}
    options = {"block_docs": 3, "seed": 7}
    schedule_df = build_mixing_schedule(docs_df, weights, **options).filter(
        "coverage >= 0.5"
    )
    expected = [
        doc_id for _, doc_id in collect_sorted_rows(schedule_df, "position", "doc_id")
    ]
    mixed_df = mix_sources(docs_df, weights, least_coverage=0.5, **options)
    assert [row.doc_id for row in mixed_df.collect()] == expected and 500 < len(
        expected
    ) < 700


def test_texts_are_shuffled_only_once(spark, sample_tables):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    mixed_df = mix_sources(docs_df, compute_temperature_weights(docs_df))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", get_query_plan(mixed_df), re.MULTILINE))
        == 1
    )
    assert not uses_python_execution(mixed_df)


def test_hot_key_is_split_across_partitions_in_schedule_order(spark, configure):
    configure(settings.GROUP_ROWS.name, 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = spark.range(0, 3000, numPartitions=12).selectExpr(
        "IF(id % 10 = 0, id, NULL) AS doc_id", "IF(id % 20 = 0, 'a', 'b') AS source"
    )
    schedule_rows = collect_sorted_rows(
        build_mixing_schedule(docs_df, {"a": 1, "b": 1}), "position", "doc_id"
    )
    mixed_rows = (
        mix_sources(docs_df, {"a": 1, "b": 1})
        .select("doc_id", F.spark_partition_id())
        .collect()
    )
    expected = [
        doc_id
        for _, doc_id in schedule_rows
        for _ in range(2700 if doc_id is None else 1)
    ]
    assert [doc_id for doc_id, _ in mixed_rows] == expected
    assert max(Counter(partition_id for _, partition_id in mixed_rows).values()) < 1500


def test_requiring_full_coverage_preserves_target_weights(spark):
    docs_df = corpus(spark, {"hot": 300, "small": 20})
    mixed_df = mix_sources(
        docs_df, {"hot": 2, "small": 1}, least_coverage=1, block_docs=2
    )
    source_sizes = dict(collect_sorted_rows(mixed_df.groupBy("source").count()))
    assert source_sizes["small"] == 20 and 40 <= source_sizes["hot"] <= 44


def test_temperature_weights_scale_with_square_root_and_cover_all_sources(spark):
    weights = compute_temperature_weights(
        corpus(spark, {"hot": 400, "small": 81, None: 1})
    )
    assert weights == {"hot": 100, "small": 45, None: 5}


def test_empty_input_produces_empty_mix(spark):
    docs_df = corpus(spark, {})
    assert mix_sources(docs_df, compute_temperature_weights(docs_df)).isEmpty()
    assert build_mixing_schedule(docs_df, {"a": 1}).isEmpty()


@pytest.mark.parametrize(
    "weights", [{"a": -1}, {"a": math.pi, "b": 1}, {"a": 1, "b": 1e-9}]
)
def test_rejects_negative_or_long_period_weights(spark, weights):
    with pytest.raises(ValueError):
        build_mixing_schedule(corpus(spark, {"a": 1}), weights)


def test_source_mix_schedules_each_document_once(spark, sample_tables):
    schedule_df = source_mix(spark, sample_tables)
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    assert collect_sorted_rows(schedule_df, "doc_id", "source") == collect_sorted_rows(
        docs_df, "doc_id", "source"
    )
    assert collect_sorted_rows(schedule_df, "position") == keys(range(docs_df.count()))
