"""Test weighted SimHash, and check the block-table search against an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableferry.llm.fingerprints import (
    count_neighbours,
    find_near_fingerprint_pairs,
    simhash,
    table_masks,
    majority_vote_bits,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_word_edits,
    generate_text,
)
from tests.workbench import keys, collect_sorted_rows


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def generate_fingerprint_clusters(seed: int, sizes: list[int]) -> list[int]:
    """Generate signed fingerprints within a small Hamming distance of random cluster centres."""
    rng, fingerprints = random.Random(seed), []
    for size in sizes:
        centre = rng.getrandbits(64)
        bit_flips = (rng.sample(range(64), rng.randint(0, 4)) for _ in range(size))
        fingerprints += [
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        ]
    return fingerprints


@given(
    st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 2), st.integers(1, 3)))
)
def test_bit_is_set_by_strict_weighted_majority(votes):
    def is_set(text_index: int, bit: int) -> bool:
        return (
            sum(
                w if value >> bit & 1 else -w
                for value, i, w in votes
                if i == text_index
            )
            > 0
        )

    hashes, text_indices, weights = np.array(votes, np.uint64).reshape(-1, 3).T.copy()
    fingerprints = majority_vote_bits(
        hashes, text_indices.astype(int), 3, weights.astype(float)
    ).view(np.uint64)
    assert fingerprints.tolist() == [
        sum(is_set(i, bit) << bit for bit in range(64)) for i in range(3)
    ]


def test_simhash_reflects_edit_size_and_is_independent_of_batching(spark):
    text = generate_text(1, 2000)
    long_text = generate_text(2, 300_000)
    variants = [
        text.upper().replace(" ", " \n"),
        apply_word_edits(text, 400),
        apply_word_edits(text, 8),
        generate_text(3, 2000),
    ]
    texts = [text, *variants, f"{text} {'again ' * 5000}", long_text, *EDGE_CASE_TEXTS]
    docs_df = documents(spark, enumerate([*texts, *reversed(texts)]))
    fingerprints = [
        fp for _, fp in collect_sorted_rows(docs_df.select("doc_id", simhash("text")))
    ]

    reformatted, minor_edit, major_edit, unrelated, padded = (
        distance(fingerprints[0], fp) for fp in fingerprints[1:6]
    )
    assert reformatted == 0 and max(minor_edit, padded) <= 6 < major_edit < unrelated
    assert fingerprints == fingerprints[::-1]
    assert fingerprints[7:10] == [0, 0, 0] and len(set(fingerprints[9:14])) == 5


@pytest.mark.parametrize("n_fingerprints", [10, 10**7, 10**11])
def test_some_table_mask_matches_for_any_bit_flips_within_radius(n_fingerprints):
    masks = table_masks(3, n_fingerprints)
    assert 2 ** min(mask.bit_count() for mask in masks) > n_fingerprints / 100
    for bits in combinations(range(64), 3):
        assert any(all(not mask >> bit & 1 for bit in bits) for mask in masks)


@pytest.mark.parametrize(("radius", "cell_rows"), [(0, 512), (3, 512), (3, 7), (5, 20)])
def test_finds_each_pair_within_radius_exactly_once(spark, radius, cell_rows):
    fingerprints = [
        *generate_fingerprint_clusters(radius, [150, 20, 2, 1, 1]),
        0,
        0,
        -1,
        -(2**63),
    ]
    df = documents(spark, keys(None, fingerprints), "bits bigint")
    options = {"radius": radius, "cell_rows": cell_rows, "fingerprint_col": "bits"}

    pairs = (
        (a, b, distance(a, b)) for a, b in combinations(sorted(set(fingerprints)), 2)
    )
    expected_pairs = [pair for pair in pairs if pair[2] <= radius]
    assert (
        collect_sorted_rows(find_near_fingerprint_pairs(df, **options))
        == expected_pairs
    )
    match_counts = Counter(
        a for a in set(fingerprints) for b in fingerprints if distance(a, b) <= radius
    )
    assert collect_sorted_rows(count_neighbours(df, **options)) == sorted(
        (a, n - 1) for a, n in match_counts.items()
    )


def test_empty_input_has_no_neighbours(spark):
    df = documents(spark, []).withColumn("fingerprint", simhash("text"))
    assert find_near_fingerprint_pairs(df).isEmpty() and count_neighbours(df).isEmpty()
