"""Detect secrets using regex patterns and a likelihood-ratio test for random strings.

Two character-level Markov models are trained on labelled samples, one on random strings and one on
ordinary identifiers. A long token is flagged as a secret if its log-likelihood ratio is high.
Unlike an entropy check, this does not flag ``parseHttpResponseHeader`` and needs no known prefix.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.names import column
from tableferry.llm.corpus import valid_utf8_text

# Known secret formats, as (regex, capture group containing the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"

# The model alphabet: the start-of-token padding character, followed by the token characters.
_START, _TOKEN_CHARACTERS = "^", "A-Za-z0-9+/_-"
_ALPHABET = f"{_START}{string.ascii_letters}{string.digits}+/_-".encode()
_CHAR_CODE_TABLE = bytes.maketrans(_ALPHABET, bytes(range(len(_ALPHABET))))
# A context needs about this many observations to outweigh the next shorter (backoff) context.
_BACKOFF_COUNT = 16
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True, eq=False)
class SecretModel:
    """Log-likelihood ratios (random vs. identifier) for each context and next character."""

    log_ratios: np.ndarray

    def log_likelihood_ratio(self, token: str) -> float:
        ngram_size = self.log_ratios.ndim
        padded = _START * (ngram_size - 1) + re.sub(
            f"[^{_TOKEN_CHARACTERS}]", "", token
        )
        codes = np.frombuffer(padded.encode().translate(_CHAR_CODE_TABLE), np.uint8)
        if len(codes) < ngram_size:
            return 0.0
        return float(
            self.log_ratios[*sliding_window_view(codes, ngram_size).T].sum(dtype=float)
        )


def train_secret_model(
    samples: DataFrame,
    *,
    order: int = 2,
    text_col: str = "text",
    label_col: str = "is_random",
    weight_col: str | None = None,
) -> SecretModel:
    """Train a Markov model of the given ``order`` for each label from character n-gram counts.

    Rare contexts back off to shorter ones. Null labels, null texts and characters outside the token
    alphabet are ignored; duplicate samples count each time. A label with no samples gets a uniform
    model. The data collected to the driver is bounded by alphabet size, regardless of sample count.

    If ``weight_col`` is given, samples are weighted by it and those with null weights are skipped.
    """
    if order not in (0, 1, 2):
        raise ValueError("the order must be 0, 1 or 2")
    cleaned = F.regexp_replace(valid_utf8_text(text_col), f"[^{_TOKEN_CHARACTERS}]", "")
    padded = samples.select(
        column(label_col).cast("boolean").cast("int").alias("label"),
        F.concat(F.lit(_START * order), cleaned).cast("binary").alias("padded"),
        (column(weight_col) if weight_col else F.lit(1)).cast("double").alias("weight"),
    ).filter(f"label IS NOT NULL AND weight > 0 AND length(padded) > {order}")
    ngrams = (
        padded.withColumn(
            "start", F.expr(f"explode(sequence(1, length(padded) - {order}))")
        )
        .groupBy("label", F.expr(f"substring(padded, start, {order + 1}) AS gram"))
        .agg(F.sum("weight").alias("count"))
        .toArrow()
    )
    codes = np.frombuffer(
        b"".join(ngrams["gram"].to_pylist()).translate(_CHAR_CODE_TABLE), np.uint8
    )
    counts = np.zeros((2, *[len(_ALPHABET)] * (order + 1)))
    counts[ngrams["label"].to_numpy(), *codes.reshape(-1, order + 1).T] = ngrams[
        "count"
    ].to_numpy()
    identifier_probs, random_probs = map(_next_char_probabilities, counts)
    return SecretModel(np.log(random_probs / identifier_probs).astype(np.float32))


def find_secret_spans(
    spark: SparkSession,
    model: SecretModel,
    text_col: str = "text",
    *,
    min_length: int = 16,
    min_log_ratio: float = 20.0,
    whole_matches: bool = False,
) -> Column:
    """Return the ``kind``, ``start`` and exclusive ``end`` of each secret, in code points.

    Each of :data:`SECRET_PATTERNS` contributes its leftmost non-overlapping matches. A token of at
    least ``min_length`` characters that no match covers is added as :data:`RANDOM_KIND` if its
    log-likelihood ratio is at least ``min_log_ratio``. Spans are sorted by start, with ties in
    pattern order and random tokens last. The result depends only on the text, and is empty for null
    or empty text.

    An assignment's span covers only its value, or starts at the keyword with ``whole_matches``.
    """
    broadcast_ratios = spark.sparkContext.broadcast(model.log_ratios)
    token_pattern = f"[{_TOKEN_CHARACTERS}]{{{min_length},}}={{0,2}}"

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_secrets(batch: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(batch))]
        scorer = SecretModel(broadcast_ratios.value)
        for kind, (pattern, group, min_secret_length) in SECRET_PATTERNS.items():
            for row, matches in _find_matches(batch, pattern):
                valid_matches = (
                    match for match in matches if len(match[group]) >= min_secret_length
                )
                spans_by_row[row] += [
                    (kind, *m.span(0 if whole_matches else group))
                    for m in valid_matches
                ]
        for row, matches in _find_matches(batch, token_pattern):
            random_matches = (
                m for m in matches if scorer.log_likelihood_ratio(m[0]) >= min_log_ratio
            )
            spans_by_row[row] += [
                (RANDOM_KIND, *match.span()) for match in random_matches
            ]
        return pa.array(
            [list(_sort_and_filter_spans(spans)) for spans in spans_by_row], _SPANS_TYPE
        )

    return find_secrets(valid_utf8_text(text_col))


def _next_char_probabilities(counts: np.ndarray) -> np.ndarray:
    backoff_probs = (
        _next_char_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / len(counts)
    )
    totals = counts.sum(axis=-1, keepdims=True)
    return (counts + _BACKOFF_COUNT * backoff_probs) / (totals + _BACKOFF_COUNT)


def _find_matches(
    batch: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Prefilter to the few matching rows with Arrow, then locate the matches with ``re``."""
    for row in pc.indices_nonzero(pc.match_substring_regex(batch, pattern)).to_pylist():
        yield row, re.finditer(pattern, batch[row].as_py(), re.ASCII)


def _sort_and_filter_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
