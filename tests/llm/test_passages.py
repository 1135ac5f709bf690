"""Test anchor chaining against the quadratic recurrence, and detection of injected passages."""

from __future__ import annotations

import random
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableferry import settings
from tableferry.llm import passages, text_pairs
from tableferry.llm.chaining import align, find_collinear_chains
from tableferry.llm.holders import find_candidate_spans
from tableferry.llm.likeness import MatchCriteria
from tableferry.llm.passage_tasks import compare_texts, word_codes
from tableferry.llm.passages import find_repeated_passages, remove_repeated_passages
from tableferry.llm.queries import repeated_passages
from tableferry.llm.rows import iter_rows
from tests.comparing import run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_word_edits,
    generate_text,
)
from tests.workbench import collect_sorted_rows

GAP_COST = 1 / 16
SIMILARITY_CONFIG = MatchCriteria(50, 0.8, 20)
WORD_LISTS = st.lists(st.integers(0, 2), min_size=1, max_size=40)


def embed_passage(seed: int, passage: str, before: int = 100, after: int = 100) -> str:
    return f"{generate_text(('before', seed), before)} {passage} {generate_text(('after', seed), after)}".strip()


def find_exact_repeats(docs: list[tuple], length: int = 50) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in a ``length``-gram shared with a lower doc ID."""
    first_doc_ids, repeated = {}, set()
    for doc_id, text in sorted(docs):
        words = text.lower().split()
        for start in range(len(words) - length + 1):
            ngram_hash = hash(tuple(words[start : start + length]))
            if first_doc_ids.setdefault(ngram_hash, doc_id) < doc_id:
                repeated.update((doc_id, pos) for pos in range(start, start + length))
    return repeated


def get_covered_words(matches: list[tuple]) -> set[tuple[int, int]]:
    return {
        (doc_id, pos)
        for doc_id, _, start, end, *_ in matches
        for pos in range(start, end)
    }


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_first_chain_is_optimal_and_chains_partition_anchors(anchors):
    best_scores = {}
    for x, y in sorted(anchors):
        predecessors = [(a, b) for a, b in best_scores if a < x and b < y]
        candidate_scores = (
            best_scores[a, b] - GAP_COST * (x - a + y - b) for a, b in predecessors
        )
        best_scores[x, y] = 1 + max([0, *candidate_scores])
    chains = list(find_collinear_chains(anchors, GAP_COST))
    total_gap = sum(chains[0][-1]) - sum(chains[0][0])
    assert len(chains[0]) - GAP_COST * total_gap == max(best_scores.values())
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(best_scores)
    assert all(
        a < x and b < y for chain in chains for (a, b), (x, y) in pairwise(chain)
    )


@given(
    WORD_LISTS, WORD_LISTS, st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)))
)
def test_aligned_runs_match_exactly_and_do_not_overlap(copy, source, anchors):
    runs = align(copy, source, sorted(anchors))
    assert all(n > 0 and copy[x : x + n] == source[y : y + n] for x, y, n in runs)
    assert all(left.x + left.length <= right.x for left, right in pairwise(runs))


def test_passages_have_exact_boundaries_and_respect_min_length(spark, either_join):
    passage = generate_text("passage", 50)
    short = generate_text("short", 49)
    texts = [
        embed_passage(0, f"{passage} x {generate_text(1, 60)} {short}"),
        embed_passage(1, short),
        generate_text(2, 300),
    ]
    texts += [
        f"{i} " * (i - 3) + passage.upper() + f" {i}" * (i % 2) for i in range(3, 40)
    ]
    matches = collect_sorted_rows(
        find_repeated_passages(documents(spark, enumerate(texts)))
    )
    assert matches == [(i, 0, i - 3, i + 47, 100, 150, 0, 1) for i in range(3, 40)]


def test_matches_span_small_edits_but_not_moved_or_heavily_edited_text(spark):
    first = generate_text("first", 300)
    second = generate_text("second", 120)
    texts = [
        embed_passage(0, f"{first} {second}"),
        embed_passage(1, apply_word_edits(first, 30)),
        f"{second} {first}",
        f"{first} {generate_text('own', 40)} {second}",
        apply_word_edits(first, 3),
    ]
    fuzzy_match, *other_matches = collect_sorted_rows(
        find_repeated_passages(documents(spark, enumerate(texts)))
    )
    assert fuzzy_match == (
        1,
        0,
        100,
        400,
        100,
        400,
        10,
        pytest.approx(0.967, abs=0.001),
    )
    assert [row[:6] for row in other_matches] == [
        (2, 0, 0, 120, 400, 520),
        (2, 0, 120, 420, 100, 400),
        (3, 0, 0, 300, 100, 400),
        (3, 0, 340, 460, 400, 520),
    ]


def test_finds_passage_when_earlier_documents_contain_all_its_fragments(spark):
    words = generate_text("passage", 60).split()
    texts = [embed_passage(i, " ".join(words[i * 10 : i * 10 + 40])) for i in range(3)]
    texts += [embed_passage(3, " ".join(words)), " ".join(words)]
    matches_df = find_repeated_passages(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(matches_df) == [(4, 3, 0, 60, 100, 160, 0, 1)]


def replace_random_words(
    words: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    """Replace ``n_edits`` random words, leaving the first and last three unchanged."""
    positions = rng.sample(range(3, len(words) - 3), n_edits)
    return ["changed" if pos in positions else word for pos, word in enumerate(words)]


def test_finds_all_short_passages_down_to_min_identity(spark):
    # The passages and edits are synthetic.
    rng, docs, expected = random.Random(1), [], []
    for length, interval, evenly_spaced in product(
        range(50, 101, 5), (5, 6, 8, 10), (True, False)
    ):
        doc_id = len(docs)
        words = [f"w{doc_id}.{pos}" for pos in range(length)]
        positions = range(interval - 1, length - 3, interval)
        evenly_edited = [
            "changed" if pos in positions else word for pos, word in enumerate(words)
        ]
        copy = (
            evenly_edited
            if evenly_spaced
            else replace_random_words(words, length // interval, rng)
        )
        docs += [
            (doc_id, embed_passage(doc_id, " ".join(words))),
            (doc_id + 1, " ".join(copy)),
        ]
        expected.append(
            (doc_id + 1, doc_id, 0, length, 100, 100 + length, copy.count("changed"))
        )
    matches = collect_sorted_rows(find_repeated_passages(documents(spark, docs)))
    assert [row[:7] for row in matches] == expected


def test_finds_passage_when_its_prefix_repeats_in_source(spark):
    docs, expected = [], []
    for doc_id, n_repeats in zip(range(0, 12, 2), (2, 2, 2, 3, 4, 9)):
        line = generate_text(("line", doc_id), 30)
        tail = generate_text(("more", doc_id), 25)
        docs += [
            (doc_id, f"{line} " * n_repeats + tail),
            (doc_id + 1, f"{line} {tail}"),
        ]
        expected.append(
            (doc_id + 1, doc_id, 0, 55, 30 * n_repeats - 30, 30 * n_repeats + 25, 0, 1)
        )
    prefix = generate_text("lead", 30)
    overlap = generate_text("both", 15)
    suffix = generate_text("rest", 40)
    docs += [
        (20, f"{prefix} {overlap} {generate_text('own', 8)} {overlap} {suffix}"),
        (21, f"{prefix} {overlap} {suffix}"),
    ]
    expected.append((21, 20, 30, 85, 53, 108, 0, 1))
    assert (
        collect_sorted_rows(find_repeated_passages(documents(spark, docs))) == expected
    )


@pytest.mark.parametrize("n_earlier", [3, 120])
def test_finds_edited_passage_when_earlier_documents_contain_its_fragments(
    spark, either_join, n_earlier
):
    # The passage and edit are synthetic.
    words = generate_text("passage", 60).split()
    texts = [
        embed_passage(i, " ".join(words[i % 3 * 10 :][:40])) for i in range(n_earlier)
    ]
    texts += [
        embed_passage(-1, " ".join(words)),
        " ".join([*words[:30], "changed", *words[31:]]),
    ]
    matches_df = find_repeated_passages(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(matches_df) == [
        (n_earlier + 1, n_earlier, 0, 60, 100, 160, 1, 59 / 60)
    ]


def test_periodic_text_is_covered_by_few_passages(spark):
    docs = list(enumerate("again " * length for length in (30, 200, 1000)))
    matches = collect_sorted_rows(find_repeated_passages(documents(spark, docs)))
    assert get_covered_words(matches) == find_exact_repeats(docs) and len(matches) <= 40


def passages_of_pair(source: tuple[int, str], copy: tuple[int, str]) -> list[tuple]:
    doc_ids, texts = zip(copy, source)
    columns = {
        "doc_id": [copy[0]] * 2,
        "holder": doc_ids,
        "codes": word_codes(pa.array(texts)),
    }
    return list(iter_rows(compare_texts(SIMILARITY_CONFIG, [pa.record_batch(columns)])))


def test_common_line_with_spurious_seed_matches_yields_few_comparisons(
    spark, monkeypatch
):
    line = generate_text("line", 12)
    phrases = [generate_text(("phrase", i), 3) for i in range(900)]
    texts = [
        embed_passage(i, phrase, 2, 2) + f" {generate_text(i, 60)}"
        for i, phrase in enumerate(phrases)
    ]
    texts += [f" own{i} ".join([line, *phrases[i::75]]) for i in range(75)]
    texts += [f" other{i} ".join([line, *phrases[i * 12 :][:12]]) for i in range(75)]
    pair_counts = []
    original_compare = passages._compare

    def count_and_compare(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_compare(pairs_df, *args)

    monkeypatch.setattr(passages, "_compare", count_and_compare)
    assert find_repeated_passages(documents(spark, enumerate(texts))).isEmpty()
    assert sum(pair_counts) < 150


def test_single_word_runs_below_min_length_are_not_aligned(monkeypatch):
    align_calls = []
    monkeypatch.setattr(
        text_pairs, "align", lambda *args: align_calls.append(args) or align(*args)
    )
    assert passages_of_pair((0, "again " * 45), (1, "again " * 600)) == []
    assert len(align_calls) == 0


@pytest.fixture
def compared_pairs(monkeypatch) -> list[tuple]:
    """Record the document pairs whose texts are compared during a search."""
    recorded, original_compare = [], passages._compare

    def record_and_compare(pairs_df, *args):
        recorded.extend(collect_sorted_rows(pairs_df))
        return original_compare(pairs_df, *args)

    monkeypatch.setattr(passages, "_compare", record_and_compare)
    return recorded


def test_tables_with_permuted_cells_are_not_compared(spark, compared_pairs):
    texts = [
        " | ".join(f"cell{i * step % 101}" for i in range(101)) for step in range(1, 90)
    ]
    assert find_repeated_passages(documents(spark, enumerate(texts))).isEmpty()
    assert compared_pairs == []


def test_source_with_widely_separated_common_lines_is_not_compared(
    spark, compared_pairs
):
    lines = [" ".join(f"w{i}.{pos}" for pos in range(15)) for i in range(12)]
    texts = [
        f"{lines[i % 6]} {generate_text(i, 22)} {lines[i % 6 + 6]}"
        for i in range(6 * 70)
    ]
    assert find_repeated_passages(
        documents(spark, enumerate([*texts, " ".join(lines)]))
    ).isEmpty()
    assert {source for doc_id, source in compared_pairs if doc_id == len(texts)} <= set(
        range(6)
    )


def test_sources_matching_only_already_covered_spans_are_not_compared(
    spark, compared_pairs
):
    first = "again " * 100
    line = " ".join(f"w{pos}" for pos in range(25))
    last = " more" * 100
    texts = [f"own{i} {run}" for run in (first, last) for i in range(70)]
    texts += [embed_passage(i, line) for i in range(70)] + [first + line + last]
    matches = collect_sorted_rows(
        find_repeated_passages(documents(spark, enumerate(texts)))
    )
    assert [row[:4] for row in matches[-2:]] == [(210, 0, 0, 100), (210, 70, 125, 225)]
    assert {source for doc_id, source in compared_pairs if doc_id == 210} == {
        0,
        70,
        140,
    }


def test_single_word_runs_are_aligned_unless_covered_by_lower_source_id(monkeypatch):
    align_calls = []
    monkeypatch.setattr(
        text_pairs, "align", lambda *args: align_calls.append(args) or align(*args)
    )
    texts = ["again " * 80 + "other " * 30 + "more " * 30, "again " * 80 + "more " * 30]
    copy, source = word_codes(pa.array(texts)).to_pylist()

    def find_matches(*sources: tuple) -> list[tuple]:
        rows = [(9, 9, copy, None, None), *((9, *source_row) for source_row in sources)]
        batch = pa.record_batch(
            [*zip(*rows)], ["doc_id", "holder", "codes", "start", "end"]
        )
        return [row[:4] for row in iter_rows(compare_texts(SIMILARITY_CONFIG, [batch]))]

    assert (
        find_matches((1, None, 0, 80), (2, source, None, None)) == []
        and align_calls == []
    )
    assert find_matches((2, source, None, None), (3, None, 0, 80)) == [(9, 2, 0, 80)]


def test_common_line_near_common_passage_avoids_all_pairs_comparison(
    spark, compared_pairs
):
    line = generate_text("line", 12)
    passage = generate_text("passage", 70)
    unique_fillers = [" ".join(f"w{i}.{pos}" for pos in range(25)) for i in range(100)]
    texts = [f"{line} {filler} {passage}" for filler in unique_fillers]
    matches = collect_sorted_rows(
        find_repeated_passages(documents(spark, enumerate(texts)))
    )
    assert matches == [(i, 0, 37, 107, 37, 107, 0, 1) for i in range(1, 100)]
    assert sorted(compared_pairs) == [(i, 0) for i in range(1, 100)]


def test_finds_high_id_sources_with_small_tiles(spark, configure):
    configure(settings.TILE_ROWS.name, 7)
    words = generate_text("passage", 60).split()
    texts = [embed_passage(i, " ".join(words[i % 2 * 20 :][:40])) for i in range(140)]
    texts += [f"own{i} {' '.join(words)}" for i in range(30)]
    matches = collect_sorted_rows(
        find_repeated_passages(documents(spark, enumerate(texts)))
    )
    assert matches == [(i, 140, 1, 61, 1, 61, 0, 1) for i in range(141, 170)]


def test_repeated_line_with_too_many_edits_is_not_aligned(monkeypatch):
    # The line and edits are synthetic.
    align_calls = []
    monkeypatch.setattr(
        text_pairs, "align", lambda *args: align_calls.append(args) or align(*args)
    )

    def repeat_line(*edit_positions: int) -> str:
        return (
            "".join(
                "changed " if pos in edit_positions else f"w{pos} " for pos in range(25)
            )
            * 20
        )

    assert (
        passages_of_pair((0, repeat_line()), (1, repeat_line(3, 4, 10, 11, 17, 18)))
        == []
    )
    assert len(align_calls) == 0
    matches = passages_of_pair((0, repeat_line()), (1, repeat_line(5, 10, 11, 17, 18)))
    assert matches == [(1, 0, 0, 500, 0, 500, 100, 0.8)]


@pytest.mark.parametrize(
    "likeness",
    [SIMILARITY_CONFIG, MatchCriteria(20, 0.6, 7), MatchCriteria(12, 0.9, 0)],
)
def test_every_passage_is_within_a_candidate_span(likeness):
    # The synthetic texts alternate identical segments with segments edited at a random rate.
    rng, n_matches = random.Random(4), 0
    for _ in range(300):
        copy, source = [], []
        for i in range(5):
            n_repeats, edit_rate = rng.choice([1, 1, 1, 30]), i % 2 * rng.random()
            for word in (
                100 * i + pos // n_repeats for pos in range(rng.randint(5, 50))
            ):
                source.append(word)
                copy += (
                    rng.choice([[], [999], [word, 999]])
                    if rng.random() < edit_rate
                    else [word]
                )

        def count_ngram_matches(n: int, copy=copy, source=source) -> np.ndarray:
            copy_ngrams, source_ngrams = (
                [*zip(*(text[offset:] for offset in range(n)))]
                for text in (copy, source)
            )
            return np.array([[source_ngrams.count(ngram) for ngram in copy_ngrams]])

        n, codes = likeness.seed_words, [
            np.array(text, np.uint32) for text in (copy, source)
        ]
        _, starts, ends = find_candidate_spans(
            codes[0],
            count_ngram_matches(1),
            count_ngram_matches(2) > 0,
            count_ngram_matches(n) > 0,
            likeness,
        )
        pair = (
            text_pairs.SeedIndexedText(text_codes.tobytes(), n) for text_codes in codes
        )
        covered_mask = np.zeros(len(copy), bool)
        for start, end, *_ in text_pairs.find_shared_passages(
            *pair, likeness, covered_mask
        ):
            assert ((starts <= start) & (end <= ends)).any()
            n_matches += 1
    assert n_matches > 100


@pytest.mark.parametrize("identity", [0.5, 0.7, 0.8, 0.9, 1])
def test_edit_bound_from_missing_seeds_never_prunes_valid_passages(identity):
    # The synthetic edits are substitutions or deletions of source words.
    rng = random.Random(3)
    criteria = MatchCriteria(50, identity, 20)
    for _ in range(2000):
        n_ops, n = rng.randrange(50, 120, 10), criteria.seed_words
        edits = rng.choices(
            rng.choice(["c", "d", "cd"]), k=round(n_ops * (1 - identity))
        )
        ops = rng.sample(edits + ["="] * (n_ops - len(edits)), n_ops)
        starts = [pos for pos, op in enumerate(ops) if op != "d"]
        seeds = np.flatnonzero([ops[pos : pos + n] == ["="] * n for pos in starts])
        if len(starts) >= 50:
            n_withheld = rng.randrange(5)
            known_seeds = np.delete(seeds, rng.sample(range(len(seeds)), n_withheld))
            assert criteria.allows(known_seeds, n_withheld)
            excess = criteria.excess_edits(known_seeds, len(starts))[seeds]
            assert (excess <= n_withheld * criteria.edits_per_seed).all()


def test_search_coverage_matches_brute_force(spark):
    # The lines and edits are synthetic, with a mix of rare and frequent lines.
    rng, docs = random.Random(2), []
    lines = [[f"w{i}.{pos}" for pos in range(rng.randint(12, 45))] for i in range(30)]
    for i in range(160):
        sampled_lines = rng.choices(lines, [1 / rank for rank in range(1, 31)], k=5)
        words = [
            word
            for line in sampled_lines
            for word in replace_random_words(line, rng.randint(0, 2), rng)
        ]
        docs.append(((i - 80) * 2**56, " ".join(words)))
    expected = [
        row for pair in combinations(docs, 2) for row in passages_of_pair(*pair)
    ]
    matches = collect_sorted_rows(find_repeated_passages(documents(spark, docs)))
    assert get_covered_words(matches) == get_covered_words(expected)


@given(st.sets(st.integers(0, 69)))
def test_seed_deficit_is_minimum_over_passages_covering_each_position(positions):
    min_deficits = np.full(70, np.inf)
    for first, last in combinations(range(70), 2):
        if (n_words := last + 3 - first) >= 50:
            deficit = 0.4 * n_words - 2 - sum(first <= pos <= last for pos in positions)
            min_deficits[first : last + 1] = np.minimum(
                min_deficits[first : last + 1], deficit
            )
    assert SIMILARITY_CONFIG.lacking(np.array([*positions], int), 70) == pytest.approx(
        min_deficits, abs=1e-3
    )


def test_removes_later_occurrences_and_preserves_other_text(spark):
    passage = generate_text("passage", 80)
    long_text = generate_text("long", 100_000)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        *[(10, f"{long_text} {passage}")] * 2,
    ]
    repeats = {11: (f" Keep this.\n{passage}\nAnd  this.", " Keep this.\nAnd  this.")}
    repeats |= {
        12: (long_text, ""),
        13: (f"{passage} {passage}", ""),
        14: ("again " * 1000, ""),
    }
    before, after = (
        [(doc_id, versions[i]) for doc_id, versions in repeats.items()] for i in (0, 1)
    )
    cleaned_df = remove_repeated_passages(documents(spark, unchanged + before))
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        documents(spark, unchanged + after)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_repeated_passages_query_covers_exact_repeats_with_few_extra_words(
    spark, sample_tables
):
    table = run_sql("SELECT doc_id, text FROM documents", sample_tables)
    docs = list(zip(*table.to_pydict().values()))
    covered = get_covered_words(
        collect_sorted_rows(repeated_passages(spark, sample_tables))
    )
    assert find_exact_repeats(docs) <= covered
    assert len(covered - find_exact_repeats(docs, length=4)) < 0.05 * len(covered)
