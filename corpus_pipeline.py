"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes the session, the previous stage's output and the input table directory. Its output
is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by the next stage, so losing
an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.llm.decontamination import decontaminate
from tableferry.llm.mixing import mix_sources, compute_temperature_weights
from tableferry.llm.near_duplicates import drop_near_duplicates
from tableferry.llm.quality import filter_by_quality_score, train_quality_model
from tableferry.llm.queries import tokenize_and_verify
from tableferry.llm.token_files import stored_order
from tableferry.queries.data import read_table
from tableferry.workspace import output_folder, tidy


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return filter_by_quality_score(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources, weighting each by the square root of its size.

    Mixing stops once sources accounting for half of the total weight are exhausted. This drops the
    remainder of the large sources, which would otherwise dominate the end of training.
    """
    return mix_sources(docs, compute_temperature_weights(docs), least_coverage=0.5)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in mix order, then read them back and return a summary of each document."""
    return tokenize_and_verify(docs, stored_order())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return one row per document in the token files."""
    output_dir = output_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        with tidy():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(str(output_dir / stage_name))
        docs = spark.read.schema(result_df.schema).parquet(str(output_dir / stage_name))
    return docs
