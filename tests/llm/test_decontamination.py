"""Test the containment search against a brute-force comparison of all item-document pairs."""

from __future__ import annotations

import pytest
import regex

from tableferry.llm.decontamination import decontaminate, find_contamination
from tableferry.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_word_edits,
    generate_text,
    uses_python_execution,
)
from tests.workbench import collect_sorted_rows

ITEM_SCHEMA = "number bigint, text string"
ITEMS = [
    (size, generate_text(("item", size), size))
    for size in (3, 5, 6, 14, 19, 20, 37, 70, 300)
]


def brute_force_matches(
    docs: list[tuple], items: list[tuple], threshold: float
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def get_shingles(text: str | None, width: int) -> set[tuple]:
        tokens = tokenize(text)
        return set(zip(*(tokens[offset:] for offset in range(width))))

    matches = set()
    for item_id, item in items:
        width = min(len(tokenize(item)), 5)
        for doc_id, text in docs:
            item_shingles = get_shingles(item, width)
            n_shared = len(item_shingles & get_shingles(text, width))
            if (
                doc_id is not None
                and n_shared
                and n_shared / len(item_shingles) >= threshold
            ):
                matches.add(
                    (
                        doc_id,
                        item_id,
                        n_shared / len(item_shingles),
                        n_shared,
                        len(item_shingles),
                    )
                )
    return sorted(matches)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_matches_brute_force_across_item_and_document_sizes(
    spark, either_join, threshold
):
    leaks = []
    for size, item in ITEMS:
        lengths = range(size // 2, size, size // 40 + 1)
        prefixes = (" ".join(item.split()[:length]) for length in lengths)
        leaks += [
            item,
            item.upper().replace(" ", ",\n"),
            apply_word_edits(item, 30),
            *prefixes,
        ]
    texts = [
        f"{generate_text(i, i % 4 * 40)} {leak}. {generate_text(-i, 9)}"
        for i, leak in enumerate(leaks)
    ]
    docs = list(
        enumerate(
            [*texts, f"{generate_text(1, 30_000)} {ITEMS[3][1]}", generate_text(2, 500)]
        )
    )
    matches_df = find_contamination(
        documents(spark, docs),
        documents(spark, ITEMS, ITEM_SCHEMA),
        threshold=threshold,
        item_id_col="number",
    )
    assert collect_sorted_rows(matches_df) == brute_force_matches(
        docs, ITEMS, threshold
    )
    assert not uses_python_execution(matches_df)


def test_keeps_edge_case_and_duplicate_rows_unless_contaminated(spark):
    leak = ITEMS[4][1]
    expected_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, leak)]
    docs_df = documents(spark, [*expected_rows, (50, leak), (50, leak), (51, leak)])
    items_df = documents(
        spark, [(1, None), (2, " ?! "), (None, leak), (None, leak)], ITEM_SCHEMA
    )
    matches_df = find_contamination(docs_df, items_df, item_id_col="number")
    assert collect_sorted_rows(matches_df) == [
        (50, None, 1, 15, 15),
        (51, None, 1, 15, 15),
    ]
    decontaminated_df = decontaminate(docs_df, items_df, item_id_col="number")
    assert collect_sorted_rows(decontaminated_df) == collect_sorted_rows(
        documents(spark, expected_rows)
    )


def test_empty_documents_or_items_produce_no_matches(spark):
    docs_df = documents(spark, ITEMS)
    items_df = documents(spark, ITEMS, ITEM_SCHEMA)
    assert find_contamination(
        docs_df.limit(0), items_df, item_id_col="number"
    ).isEmpty()
    assert decontaminate(
        docs_df, items_df.limit(0), item_id_col="number"
    ).count() == len(ITEMS)


def test_benchmark_contamination_matches_reference_sql(spark, sample_tables):
    matches_df = benchmark_contamination(spark, sample_tables)
    assert_matches_sql(matches_df, BENCHMARK_CONTAMINATION_SQL, sample_tables)
