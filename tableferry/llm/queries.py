"""Predefined jobs that apply the corpus operators to whole tables.

Each job takes a Spark session and a directory containing the Parquet tables ``documents`` (doc_id,
text, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``pages`` (page_id,
url, html). Output files are written to a new directory under ``spark.checkpoint.dir``, whose path
is logged. Constants ending in ``_SQL`` hold the equivalent DuckDB queries.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import FerryError
from tableferry.llm import warc
from tableferry.llm.corpus import text_or_empty
from tableferry.llm.decontamination import find_contamination
from tableferry.llm.fingerprints import as_hex
from tableferry.llm.mixing import build_mixing_schedule, compute_temperature_weights
from tableferry.llm.near_duplicates import find_near_duplicate_groups
from tableferry.llm.passages import find_repeated_passages
from tableferry.llm.quality import quality_score, train_quality_model
from tableferry.llm.sharding import assign_shards, equal_weights, rendezvous_shard
from tableferry.llm.token_files import read_token_files, write_token_files
from tableferry.queries.data import read_table, read_tables
from tableferry.workspace import output_folder

N_SHARDS = 40
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with their containment scores."""
    return find_contamination(*read_tables(spark, data_dir, "documents", "benchmark"))


BENCHMARK_CONTAMINATION_SQL = r"""
    WITH items AS (
        SELECT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words,
               least(len(words), 5) AS width
        FROM benchmark WHERE len(words) > 0),
    wanted AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS n_shingles
        FROM (SELECT item_id, unnest(list_distinct(
                  [array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)])) AS shingle
              FROM items)),
    held AS (
        SELECT doc_id, unnest(list_distinct(
            [array_to_string(words[i:i + width - 1], ' ')
             FOR i IN range(1, len(words) - width + 2)])) AS shingle
        FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words,
                     unnest((SELECT list(DISTINCT width) FROM items)) AS width
              FROM documents))
    SELECT doc_id, item_id, count(*) / n_shingles AS containment, count(*)::int AS n_shared,
           n_shingles::int AS n_shingles
    FROM held JOIN wanted USING (shingle)
    GROUP BY doc_id, item_id, n_shingles HAVING 5 * count(*) >= 4 * n_shingles"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards, and report its assignment after adding a shard."""
    content = text_or_empty("text").cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(F.col("doc_id"), equal_weights(N_SHARDS + 1))
    return assign_shards(records, equal_weights(N_SHARDS)).withColumn(
        "grown_shard", shard_after_resize
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, make them seekable, and read back each record's metadata."""
    output_dir = output_folder(spark, "archives")
    raw_dir = output_dir / "whole"
    seekable_dir = output_dir / "seekable"
    warc.write_archives(read_table(spark, data_dir, "pages"), raw_dir)
    if (
        failure := warc.normalise_archives(spark, raw_dir, seekable_dir)
        .dropna()
        .first()
    ):
        raise FerryError(f"{failure.archive} is damaged: {failure.error}")
    digest_expr = "IF(record_type = 'revisit', substring_index(stated_digest, ':', -1), sha1(payload))"
    return warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.expr(digest_expr).alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           IF(strlen(payload) >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
           IF(record_type = 'revisit', last_id, NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload,
                 max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
          FROM pages)"""


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in id order, and read back each document's metadata."""
    return tokenize_and_verify(read_table(spark, data_dir, "documents"))


def tokenize_and_verify(
    docs: DataFrame, order: Sequence[Column] = (), tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to token files, and read back each document's offset, length and checksum."""
    spark = docs.sparkSession
    output_dir = output_folder(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_token_files(docs, output_dir, tokenizer_path, end_id=END_ID, order=order)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mixing schedule of all documents, weighting sources by the square root of size."""
    docs = read_table(spark, data_dir, "documents")
    return build_mixing_schedule(docs, compute_temperature_weights(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using a classifier trained with a third of the labels held out."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_quality_model(docs.filter(~is_held_out), labels.filter(~is_held_out))
    scored = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score(spark, model).alias("score"),
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passages of at least 50 words that closely match an earlier document."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", as_hex(F.col("fingerprint")))
