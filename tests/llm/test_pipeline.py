"""Test the pipeline on a synthetic corpus, with each stage reading the previous stage's output."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_word_edits,
    generate_text,
)
from tests.llm.test_token_files import build_expected_token_rows
from tests.workbench import collect_sorted_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "number bigint, text string",
}


def write_tables(spark, data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        documents(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_pipeline_filters_deduplicates_decontaminates_mixes_and_tokenizes(
    spark, tmp_path
):
    benchmark_text = generate_text("item", 30)
    original = generate_text("original", 5000)
    clean = [(i, generate_text(i, 80), "small" if i < 60 else None) for i in range(120)]
    overrepresented = [(i, generate_text(i, 80), "hot") for i in range(200, 380)]
    low_quality = [
        (i, generate_text(i, 80).upper().replace(" ", "!! "), "hot")
        for i in range(400, 440)
    ]
    duplicates = [
        (500, original, None),
        (500, original, None),
        (501, apply_word_edits(original, 4000), "hot"),
    ]
    contaminated = (
        600,
        f"{generate_text(1, 200)} {benchmark_text} {generate_text(2, 200)}",
        "small",
    )
    rows = [*clean, *overrepresented, *low_quality, *duplicates, contaminated]
    labels = [(doc_id, int(not 400 <= doc_id < 440)) for doc_id, *_ in rows[::2]]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )

    valid_ids = [doc_id for doc_id, *_ in clean + overrepresented]
    assert ids_by_stage[:3] == [
        [*valid_ids, 500, 500, 501, 600],
        [*valid_ids, 500, 600],
        [*valid_ids, 500],
    ]
    assert {doc_id for doc_id, *_ in clean} < set(ids_by_stage[3]) < set(
        ids_by_stage[2]
    ) and ids_by_stage[3] == ids_by_stage[4]

    rows_by_id = {row[0]: row for row in rows}
    mixed_rows = [
        rows_by_id[doc_id]
        for _, doc_id in collect_sorted_rows(docs_df, "start", "doc_id")
    ]
    assert Counter(source for *_, source in mixed_rows[:32]) == {
        "hot": 16,
        "small": 8,
        None: 8,
    }
    expected = build_expected_token_rows([row[:2] for row in mixed_rows])
    assert collect_sorted_rows(docs_df) == sorted(
        (*row[:3], zlib.crc32(row[3])) for row in expected
    )


def test_pipeline_handles_edge_case_rows_without_labels_or_benchmark(spark, tmp_path):
    rows = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", None)
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    assert collect_sorted_rows(encoded_df, "doc_id") == [
        (None,),
        (0,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()
