"""Test SimHash clustering against reference fingerprints and brute-force connected components."""

from __future__ import annotations

import pytest
import xxhash
from pyspark.sql import functions as F

from tableferry.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
    build_tile_pairs,
)
from tableferry.llm.queries import near_duplicates
from tableferry.operators.frames import create_literal_df
from tests.comparing import run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_word_edits,
    generate_text,
)
from tests.llm.test_fingerprints import distance, generate_fingerprint_clusters
from tests.workbench import collect_sorted_rows


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority = (2 * bits.count("1") > len(hash_bits) for bits in zip(*hash_bits))
    return int("0" + "".join("01"[is_set] for is_set in majority), 2)


def brute_force_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    components = {}
    for root_id in (
        doc_id for doc_id in sorted(fingerprints) if doc_id not in components
    ):
        components[root_id], queue = root_id, [root_id]
        for current_id in queue:
            for other_id, bits in fingerprints.items():
                if (
                    other_id not in components
                    and distance(fingerprints[current_id], bits) <= radius
                ):
                    components[other_id] = root_id
                    queue.append(other_id)
    return components


def test_fingerprints_match_reference_for_edge_case_short_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\x0bc\rD",
        "É é Z z",
        generate_text(1, 200_000),
    ]
    groups_df = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    fingerprints = [
        value % 2**64
        for _, value in collect_sorted_rows(groups_df, "doc_id", "fingerprint")
    ]
    assert fingerprints == list(map(plain_simhash, texts))
    assert collect_sorted_rows(groups_df.filter("component_id = 0"), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    "plan",
    [
        {},
        {"tile_rows": 5},
        {"sheet_rows": 4, "tile_rows": 5},
        {"radius": 0, "sheet_rows": 1},
    ],
    ids=["one_tile_per_count", "many_tiles", "many_sheets", "copies_only"],
)
def test_clusters_match_brute_force_for_any_tile_and_sheet_size(spark, plan):
    chain = [(1 << length) - 1 for length in range(0, 64, 3)]
    fingerprints = dict(
        enumerate(
            [*generate_fingerprint_clusters(1, [120, 30, 5, 2, 1, 1]), *chain, -1],
            start=-9,
        )
    )
    df = create_literal_df(
        spark, fingerprints.items(), "doc_id bigint, fingerprint bigint"
    )
    expected = brute_force_components(fingerprints, plan.get("radius", 3))
    assert (
        dict(
            collect_sorted_rows(
                cluster_fingerprints(df, **plan), "doc_id", "component_id"
            )
        )
        == expected
    )


def test_tiles_with_distant_popcounts_are_not_paired(spark):
    rows = (((1 << n_bits) - 1, n_bits) for n_bits in range(20))
    pairs_df = build_tile_pairs(
        create_literal_df(spark, rows, "fingerprint bigint, node bigint"), [0], 3, 8
    )
    actual = collect_sorted_rows(
        pairs_df.select(F.expr("partner[0].node"), F.expr("tile[0].node"))
    )
    assert actual == [
        (low, high) for low in range(20) for high in range(low, min(low + 4, 20))
    ]


def test_deduplication_keeps_one_document_per_group_with_all_columns(
    spark, either_join
):
    text = generate_text(1, 5000)
    other_text = generate_text(2, 100)
    expected = [(None, other_text), (1, None), (3, text), (7, other_text)]
    duplicates = [
        (None, other_text),
        (2, ""),
        (3, text),
        (4, apply_word_edits(text, 4000)),
        *[(5, text)] * 30,
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, duplicates + expected))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark, sample_tables):
    docs = run_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", sample_tables
    ).to_pylist()
    fingerprints = {doc["doc_id"]: plain_simhash(doc["text"]) for doc in docs}
    components = brute_force_components(fingerprints, 3)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(near_duplicates(spark, sample_tables)) == expected
