"""Text quality classifier: a support vector machine over naive Bayes features (NBSVM).

Features are binary indicators of word n-grams and word-shape n-grams. Each is scaled by its
log-count ratio between good and bad texts, and the vector is L2-normalized so that long and short
texts carry equal weight. Counts use all labelled rows. The vocabulary and the linear hinge-loss
model, fitted by dual coordinate descent, use a sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.names import column
from tableferry.llm.corpus import (
    id_as_bigint,
    join_by_id,
    select_id_and_text,
    valid_utf8_text,
)
from tableferry.llm.words import TokenizedTexts, chunk_batches, chunk_slices, xxh64
from tableferry.workspace import save

_WORD_GRAMS, _SHAPE_GRAMS = (1, 2), (1, 2, 3)
# A word shape keeps punctuation and collapses each run of these character classes to one symbol.
_SHAPE_MARKS = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}
# N-gram hashes are truncated to this many bits so the text index fits in the same sort key.
_HASH_BITS = 48
# Sigmoid slope, chosen so that a text on the margin scores about 0.95 or 0.05.
_SCORE_SLOPE = 3.0


class Vocabulary:
    """Map n-gram hashes, given in descending order of frequency, to feature indices.

    Unknown n-grams are ignored rather than hashed onto known ones; otherwise a very long text would
    appear to have every feature. On a hash table collision, the rarer n-gram is dropped.
    """

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self._hashes = np.append(hashes, 0)
        self._slots = np.full(8 << self.size.bit_length(), self.size, np.int32)
        slots, first_indices = np.unique(
            hashes & len(self._slots) - 1, return_index=True
        )
        self._slots[slots] = first_indices

    def indicators(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, feature) pairs as two arrays, sorted by text index."""
        rows, hashes = _hash_ngrams(batch)
        features = self._slots[hashes & len(self._slots) - 1]
        is_known = (self._hashes[features] == hashes) & (features < self.size)
        return _distinct_pairs(rows[is_known], features[is_known])


class QualityModel(NamedTuple):
    """Model parameters: the hash, log-count ratio and weight of each feature, plus a bias."""

    hashes: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    n_features: int = 100_000,
    cost: float = 0.5,
    sample_rows: int = 20_000,
    sample_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a binary classifier on documents labelled 1 (good) or 0 (bad).

    The hash-based sample is limited to ``sample_rows`` texts and ``sample_bytes`` in total (plus
    one text). The features are the ``n_features`` n-grams with the highest document frequency in
    the sample, each occurring in at least two texts. A higher ``cost`` fits the labels more
    closely, including noisy ones.

    Null ids and labels other than 0 and 1 are ignored, an id with conflicting labels counts as bad,
    and null text is treated as empty. Duplicate rows all contribute to the counts but are sampled
    once. Other columns are not read. With no labels, every text scores 0.5.
    """
    doc_labels = (
        labels.select(
            id_as_bigint(id_col).alias("doc_id"),
            column(label_col).cast("int").alias("label"),
        )
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    examples = save(
        join_by_id(select_id_and_text(docs, id_col, text_col), doc_labels).selectExpr(
            "xxhash64(doc_id, text) AS draw",
            "label",
            "octet_length(text) AS size",
            "text",
        )
    ).rows
    sample = save(_sample_examples(examples, sample_rows, sample_bytes)).rows
    hashes = _most_common_ngrams(sample, n_features)
    ratios = _log_count_ratios(examples, hashes)
    featurize = partial(_list_features, hashes)
    training_data = sample.mapInArrow(
        featurize, "draw bigint, label int, features array<int>"
    ).toArrow()
    features = [row.values.to_numpy() for row in training_data["features"]]
    order = np.argsort(training_data["draw"].to_numpy())
    signs = 2.0 * training_data["label"].to_numpy()[order] - 1
    weights, bias = fit_hinge([features[row] for row in order], signs, ratios, cost)
    return QualityModel(hashes, ratios, weights, bias)


def quality_score(
    spark: SparkSession, model: QualityModel, text_col: str = "text"
) -> Column:
    """Score each full text from 0 to 1, where 0.5 or higher means it is classified as good.

    The score depends only on the text. Null and blank texts are scored from the model's bias.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def compute_margins(batch: pa.Array) -> pa.Array:
        hashes, ratios, weights, bias = broadcast_model.value
        vocabulary = Vocabulary(hashes)
        margins = np.zeros(len(batch))
        for chunk in chunk_slices(batch):
            rows, features = vocabulary.indicators(batch[chunk])
            values = ratios[features]
            n_texts = chunk.stop - chunk.start
            dot_products = np.bincount(rows, values * weights[features], n_texts)
            norms = np.sqrt(np.bincount(rows, values * values, n_texts))
            margins[chunk] = dot_products / np.where(norms > 0, norms, 1) + bias
        return pa.array(margins)

    return 1 / (1 + F.exp(-_SCORE_SLOPE * compute_margins(valid_utf8_text(text_col))))


def filter_by_quality_score(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return rows whose :func:`quality_score` is at least ``min_score``, keeping all columns."""
    return docs.filter(quality_score(docs.sparkSession, model, text_col) >= min_score)


def fit_hinge(
    rows: Sequence[np.ndarray],
    signs: np.ndarray,
    scales: np.ndarray,
    cost: float,
    *,
    tolerance: float = 0.05,
    most_passes: int = 30,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias of a linear SVM by dual coordinate descent (Hsieh et al., 2008).

    Each row lists its feature indices, whose values are taken from ``scales`` and L2-normalized.
    Each step solves exactly for one row's dual variable. Training stops when no projected gradient
    exceeds ``tolerance``, or after ``most_passes`` epochs.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(rows))
    norms = [float(np.linalg.norm(scales[features])) for features in rows]
    rng = np.random.default_rng(0)
    for _ in range(most_passes):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)):
            features, sign, dual = rows[row].astype(np.intp), signs[row], duals[row]
            values = scales[features] / (norms[row] or 1)
            gradient = sign * (weights[features] @ values + bias) - 1
            # The bias is treated as the weight of an extra feature with constant value 1.
            curvature = 2.0 if norms[row] else 1.0
            duals[row] = min(max(dual - gradient / curvature, 0.0), cost)
            if step := (duals[row] - dual) * sign:
                weights[features] += step * values
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= tolerance:
            break
    return weights, float(bias)


def _hash_ngrams(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word n-gram and word-shape n-gram."""
    words = TokenizedTexts(batch)
    unique_words, word_ids = words.vocabulary()
    shapes = unique_words
    for pattern, symbol in _SHAPE_MARKS.items():
        encoded = shapes.dictionary_encode()
        shapes = pc.replace_substring_regex(encoded.dictionary, pattern, symbol).take(
            encoded.indices
        )
    word_hashes = xxh64(pc.utf8_lower(unique_words))[word_ids]
    shape_hashes = xxh64(shapes, 1)[word_ids]
    text_indices = words.text_numbers()
    # Any word that repeats the previous word gets the same special shape.
    shape_hashes[1:][
        (word_ids[1:] == word_ids[:-1]) & (text_indices[1:] == text_indices[:-1])
    ] = 0

    ngrams = [words.grams(word_hashes, n) for n in _WORD_GRAMS]
    ngrams += [words.grams(shape_hashes, n) for n in _SHAPE_GRAMS]
    starts, hashes = map(np.concatenate, zip(*ngrams))
    return text_indices[starts], (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sorted_keys = np.sort(rows << _HASH_BITS | values)
    unique_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) > 0]
    return unique_keys >> _HASH_BITS, unique_keys & (1 << _HASH_BITS) - 1


def _sample_examples(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample the distinct examples with the lowest ``draw`` hashes, up to the row and byte limits."""
    candidates = (
        examples.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sizes = candidates["size"].to_numpy()
    sampled_hashes = candidates["draw"].to_numpy()[
        np.cumsum(sizes) - sizes <= max_bytes
    ]
    is_sampled = (
        F.col("draw") <= int(sampled_hashes[-1])
        if len(sampled_hashes)
        else F.lit(False)
    )
    return examples.filter(is_sampled).dropDuplicates(["draw"])


def _most_common_ngrams(sample: DataFrame, n_features: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            _, per_text_hashes = _distinct_pairs(*_hash_ngrams(chunk["text"]))
            hashes, counts = np.unique(per_text_hashes, return_counts=True)
            yield pa.record_batch({"hash": hashes, "n_texts": counts})

    partial_counts = sample.select("text").mapInArrow(
        count_ngrams, "hash bigint, n_texts bigint"
    )
    totals = (
        partial_counts.groupBy("hash")
        .agg(F.sum("n_texts").alias("n_texts"))
        .filter("n_texts > 1")
    )
    return (
        totals.orderBy(F.desc("n_texts"), "hash")
        .limit(n_features)
        .toArrow()["hash"]
        .to_numpy()
    )


def _log_count_ratios(examples: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's frequency in good texts to that in bad texts."""
    partial_counts = examples.select("label", "text").mapInArrow(
        partial(_count_features, hashes), "label bigint, feature bigint, n_texts bigint"
    )
    totals = partial_counts.groupBy("label", "feature").sum("n_texts").toArrow()
    labels, features, n_texts = (col.to_numpy() for col in totals.columns)
    counts = np.zeros((2, len(hashes)))
    counts[labels, features] = n_texts
    # Smooth in proportion to class size so rare features are not biased toward the majority class.
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    log_freq_bad, log_freq_good = np.log(counts / class_totals + 1 / class_totals.min())
    return log_freq_good - log_freq_bad


def _count_features(
    hashes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(hashes)
    counts = np.zeros((2, len(hashes)), np.int64)
    for chunk in chunk_batches(batches):
        rows, features = vocabulary.indicators(chunk["text"])
        np.add.at(
            counts.reshape(-1),
            chunk["label"].to_numpy()[rows] * len(hashes) + features,
            1,
        )
    labels, features = np.nonzero(counts)
    yield pa.record_batch(
        {"label": labels, "feature": features, "n_texts": counts[counts > 0]}
    )


def _list_features(
    hashes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(hashes)
    for chunk in chunk_batches(batches):
        rows, features = vocabulary.indicators(chunk["text"])
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
        feature_lists = pa.ListArray.from_arrays(offsets, features.astype(np.int32))
        yield chunk.select(["draw", "label"]).append_column("features", feature_lists)
