"""Test that semi and anti joins on IDs are exact and the Bloom filter prunes unmatched rows."""

from __future__ import annotations

import pytest

from tableferry.llm import corpus
from tableferry.workspace import save
from tests.llm.corpora import documents
from tests.workbench import keys, collect_sorted_rows

ROWS = [
    (None, "no id"),
    (7, "again"),
    *((doc_id, "text") for doc_id in range(-50, 300)),
]
LISTED_IDS = [None, 7, *range(0, 1000, 7)]


@pytest.mark.parametrize(
    "most_words", [1 << 21, 8, 1], ids=["sparse", "crowded", "useless"]
)
def test_bloom_filter_saturation_does_not_affect_results(
    spark, as_if_huge, monkeypatch, most_words
):
    monkeypatch.setattr(corpus, "_MOST_FILTER_WORDS", most_words)
    docs_df = documents(spark, ROWS)
    ids_df = documents(spark, keys(LISTED_IDS), "doc_id bigint")
    matched_rows = [row for row in ROWS if row[0] in LISTED_IDS[1:]]
    assert collect_sorted_rows(
        corpus.semi_join_ids(docs_df, "doc_id", ids_df)
    ) == collect_sorted_rows(documents(spark, matched_rows))
    unmatched_df = documents(spark, (row for row in ROWS if row not in matched_rows))
    assert collect_sorted_rows(
        corpus.anti_join_ids(docs_df, "doc_id", ids_df)
    ) == collect_sorted_rows(unmatched_df)


def test_bloom_filter_prunes_most_unmatched_rows(spark):
    saved_ids = save(spark.range(0, 100_000, 100).toDF("doc_id"))
    candidates_df, _ = corpus._split_by_bloom_filter(
        spark.range(100_000), "id", saved_ids
    )
    assert 1000 <= candidates_df.count() < 2500
