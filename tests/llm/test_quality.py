"""Test the quality classifier on held-out labels, and its solver against a grid search."""

from __future__ import annotations

from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest

from tableferry.llm import quality
from tableferry.llm.quality import (
    fit_hinge,
    filter_by_quality_score,
    quality_score,
    train_quality_model,
)
from tableferry.llm.queries import quality_scores
from tableferry.queries.data import read_tables
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.workbench import collect_sorted_rows

LABEL_SCHEMA = "doc_id int, quality int"


def generate_document_text(doc_id: int) -> str:
    """Generate synthetic text, using one of three low-quality variants for every fourth ID."""
    text = generate_text(doc_id, 20 + doc_id * 37 % 400)
    low_quality = (
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text.split()[0]} " * 50,
    )
    return text if doc_id % 4 else low_quality[doc_id % 3]


def corpus(spark, ids: range):
    return documents(
        spark, ((doc_id, generate_document_text(doc_id)) for doc_id in ids)
    )


def collect_scores(model, docs_df) -> list[float]:
    score_col = quality_score(docs_df.sparkSession, model)
    return [
        score for _, score in collect_sorted_rows(docs_df.select("doc_id", score_col))
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data with a few incorrect, missing, duplicate or conflicting labels."""
    labels = [
        (doc_id, int((doc_id % 4 > 0) != (doc_id % 41 == 0))) for doc_id in range(300)
    ]
    labels += [(None, 1), (1, None), (2, 7), (3, 1), (4, 1), (999, 0)]
    docs_df = corpus(spark, range(300)).union(
        documents(spark, [(5, None), (None, "x"), (6, "")])
    )
    return train_quality_model(docs_df, documents(spark, labels, LABEL_SCHEMA))


def test_filter_drops_only_low_quality_unseen_documents_and_keeps_all_columns(
    spark, model
):
    docs_df = corpus(spark, range(1000, 1200))
    assert collect_sorted_rows(
        filter_by_quality_score(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id % 4 > 0"))


def test_score_depends_only_on_full_text(spark, model):
    long_text = generate_text(1, 200_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} {generate_document_text(12)}"]
    scores = collect_scores(
        model, documents(spark, enumerate([*texts, *reversed(texts)]))
    )
    assert scores == scores[::-1] and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]
    assert scores[len(texts) - 2] > max(scores[len(texts) - 1], 0.5)


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rows = [
        np.array(indices, int) for indices in ([0], [0], [1], [0, 1], [0, 1], [1], [])
    ]
    signs = np.array([1, 1, -1, 1, -1, -1, 1.0])
    scales = np.array([2, -0.5])
    cost = 1.5
    feature_matrix = np.zeros((len(rows), 3))
    for row, features in zip(feature_matrix, rows):
        row[features], row[2] = (
            scales[features] / (np.linalg.norm(scales[features]) or 1),
            1,
        )

    def objective(weights: np.ndarray) -> np.ndarray:
        losses = np.maximum(1 - signs * (weights @ feature_matrix.T), 0)
        return (weights**2).sum(axis=-1) / 2 + cost * losses.sum(axis=-1)

    weights, bias = fit_hinge(
        rows, signs, scales, cost, tolerance=1e-9, most_passes=1000
    )
    grid = np.array(list(product(np.linspace(-2, 2, 41), repeat=3)))
    assert objective(np.append(weights, bias)) <= objective(grid).min() + 1e-6


@pytest.mark.parametrize("bound", [{"sample_rows": 7}, {"sample_bytes": 650}])
def test_sample_limit_applies_to_solver_but_not_feature_counts(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(quality, "fit_hinge", solver := Mock(wraps=fit_hinge))
    docs_df = documents(
        spark, ((doc_id % 50, f"{doc_id % 50:0100}") for doc_id in range(500))
    )
    labels_df = documents(
        spark, ((doc_id, doc_id % 2) for doc_id in range(50)), LABEL_SCHEMA
    )
    sampled_model = train_quality_model(docs_df, labels_df, **bound)
    full_model = train_quality_model(docs_df, labels_df)
    assert [len(call.args[0]) for call in solver.call_args_list] == [7, 50]
    assert np.array_equal(sampled_model.ratios, full_model.ratios)


@pytest.mark.parametrize(("labels", "lean"), [([], 0), ([(1, 1)], 1), ([(1, 0)], -1)])
def test_training_succeeds_with_zero_or_one_label(spark, labels, lean):
    docs_df = corpus(spark, range(1, 4))
    model = train_quality_model(docs_df, documents(spark, labels, LABEL_SCHEMA))
    assert {np.sign(score - 0.5) for score in collect_scores(model, docs_df)} == {lean}
    assert filter_by_quality_score(docs_df.limit(0), model).isEmpty()


def test_quality_scores_query_predicts_held_out_labels_without_leakage(
    spark, sample_tables, tmp_path
):
    docs_df, labels_df = read_tables(spark, sample_tables, "documents", "labels")
    scored_df = quality_scores(spark, sample_tables)
    labeled_df = scored_df.join(labels_df, "doc_id")
    positive_rates_df = (
        labeled_df.filter("held_out").groupBy("quality").avg("predicted")
    )
    assert dict(collect_sorted_rows(positive_rates_df)) == pytest.approx(
        {0: 0, 1: 1}, abs=0.1
    )

    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_df = labeled_df.selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
