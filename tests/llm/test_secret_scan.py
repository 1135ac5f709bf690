"""Test pattern- and likelihood-based secret detection. All keys, tokens and passwords are fake."""

from __future__ import annotations

import math
import random
import string

import pytest

from tableferry.llm.secret_scan import find_secret_spans, train_secret_model
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.workbench import collect_sorted_rows

SCHEMA = "text string, is_random boolean"
WORDS = """get set user name request handler factory buffer stream index value parse response header
    config default manager service table column""".split()


def generate_labeled_samples(seed: int, n_per_class: int) -> list[tuple[str, bool]]:
    rng, samples = random.Random(seed), []
    for _ in range(n_per_class):
        words = rng.sample(WORDS, 4)
        samples.append(
            (rng.choice(["_".join(words), "".join(map(str.title, words))]), False)
        )
        samples.append(
            ("".join(rng.choices(string.ascii_letters + string.digits, k=24)), True)
        )
    return samples


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, True), ("", False), ("é🌿", False), ("unlabelled", None)]
    return train_secret_model(
        documents(spark, generate_labeled_samples(1, 2000) + edge_cases, SCHEMA)
    )


def collect_spans(spark, model, texts: list[str | None]) -> list[list[tuple]]:
    spans_df = documents(spark, enumerate(texts)).select(
        "doc_id", find_secret_spans(spark, model)
    )
    return [list(map(tuple, spans)) for _, spans in collect_sorted_rows(spans_df)]


def test_flags_held_out_random_strings_but_not_identifiers(spark, model):
    texts, labels = zip(*generate_labeled_samples(2, 300))
    actual = collect_spans(spark, model, [f"use {text} here" for text in texts])
    assert actual == [[("random", 4, 28)] if is_random else [] for is_random in labels]


def test_log_likelihood_ratio_uses_smoothed_counts(spark):
    model = train_secret_model(
        documents(spark, [("aab", True), ("b!", False)], SCHEMA), order=0
    )
    prior = 16 / 67
    expected = math.log(
        (2 + prior) / 19 * (1 + prior) / 19 / (prior / 17 * (1 + prior) / 17)
    )
    assert model.log_likelihood_ratio("ab") == pytest.approx(expected)
    assert model.log_likelihood_ratio("") == 0


def test_sample_weights_are_equivalent_to_repeated_rows(spark):
    rows = [("aab", True, 3), ("ba", False, 2), ("bb", False, None)]
    weighted_df = documents(spark, rows, f"{SCHEMA}, times int")
    repeated_df = documents(
        spark, [row[:2] for row in rows for _ in range(row[2] or 0)], SCHEMA
    )
    actual = train_secret_model(weighted_df, weight_col="times").log_ratios
    assert (actual == train_secret_model(repeated_df).log_ratios).all()


def test_known_patterns_match_independently_of_model(spark):
    hex_digits = "0123456789abcdef" * 2
    cases = {
        '🌿é Api_Key\' : "made.up=1" x': [("assign", 15, 24)],
        "password=short, passwd\t=notspaced, toKen=12345678": [("assign", 41, 49)],
        "secret=token: 12345678, toKen=12345678": [],
        f"token={hex_digits} {hex_digits[1:]} {hex_digits.upper()}": [
            ("assign", 6, 38),
            ("hex", 6, 38),
        ],
        "xAKIAMADEUP123456 AKIAMADEUP12345": [("access", 1, 17)],
    }
    empty_model = train_secret_model(documents(spark, [], SCHEMA))
    assert collect_spans(spark, empty_model, list(cases)) == list(cases.values())


def test_secret_at_end_of_long_text_is_reported_once(spark, model):
    long_text = generate_text(1, 300_000)
    key = generate_labeled_samples(3, 1)[1][0]
    actual = collect_spans(
        spark, model, [*EDGE_CASE_TEXTS, *[f"{long_text} secret={key} {key}=="] * 2]
    )
    offset = len(long_text) + 8
    spans = [("assign", offset, offset + 24), ("random", offset + 25, offset + 51)]
    assert actual == [*[[]] * len(EDGE_CASE_TEXTS), spans, spans]


def test_empty_input_returns_no_spans(spark, model):
    assert collect_spans(spark, model, []) == []
