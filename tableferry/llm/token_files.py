"""Read and write token ids as seekable zstandard files, with one independent frame per document.

Decompressed in name order, a folder's ``tokens-*.zst`` files form the whole corpus as little-endian
unsigned ids of 2 bytes, or 4 for a large vocabulary. Two small Parquet tables index them:
``documents`` maps each document to its file and frame, and ``files`` stores each file's starting
token offset. ``files`` is written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.llm.corpus import id_as_bigint, valid_utf8_text, semi_join_ids
from tableferry.llm.files import new_file, create_output_folder, open_file
from tableferry.llm.rows import to_record_batches, iter_rows
from tableferry.llm.seekable import FrameReader, FrameWriter
from tableferry.llm.tokenizing import Encoder
from tableferry.llm.words import chunk_batches
from tableferry.operators.running import before, compute_running_totals
from tableferry.operators.skew import skew_join
from tableferry.paths import SharedPath
from tableferry.settings import SHUFFLE_PARTITIONS

_DOCUMENTS = pa.schema(
    dict.fromkeys(["doc_id", "file_no", "frame", "n_tokens"], pa.int64())
)
_FILES = "file_no bigint, file_start bigint, id_bytes int"
_READ = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_FILES_PER_TASK = 1_000_000
_RUN_BYTES = 4 << 20

_EncodedDocument = tuple[int | None, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: object,
    tokenizer_path: str,
    *,
    end_id: int,
    order: Sequence[Column] = (),
    file_tokens: int = 1 << 28,
    level: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the result to a new ``folder``.

    Documents are sorted by ``order`` and then by ascending id, nulls first. Every row is written,
    including duplicates, and a null or empty text produces only the end id. A file is closed once it
    reaches ``file_tokens`` tokens. Other columns are ignored, and empty input produces empty tables.
    ``tokenizer_path`` is a ``tokenizers`` definition file that only the driver needs to access.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    id_bytes = 2 if max(Encoder(definition).highest_id, end_id) < 1 << 16 else 4
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})
    folder = create_output_folder(spark, folder)

    sort_keys = [
        *order,
        id_as_bigint(id_col),
        F.xxhash64(valid_utf8_text(text_col)),
        F.spark_partition_id(),
    ]
    keyed_df = docs.select(
        id_as_bigint(id_col).alias("doc_id"),
        valid_utf8_text(text_col).alias("text"),
        *(key.alias(f"key_{index}") for index, key in enumerate(sort_keys)),
    )
    sorted_df = keyed_df.orderBy(keyed_df.columns[2:]).select("doc_id", "text")
    encode = partial(_encode_documents, tokenizer_broadcast, end_id, id_bytes)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            _write_frames(encode(batches), folder_uri, file_tokens, level), _DOCUMENTS
        )

    folder_uri = folder.uri
    documents_df = sorted_df.mapInArrow(write_files, from_arrow_schema(_DOCUMENTS))
    documents_df.write.parquet(str(folder / "documents"))
    file_sizes_df = (
        _read_document_index(spark, folder)
        .groupBy("file_no")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    files_df = compute_running_totals(
        file_sizes_df, by=[], order="file_no", file_start=before("sum", "n_tokens")
    )
    files_df.withColumn("id_bytes", F.lit(id_bytes)).write.parquet(
        str(folder / "files")
    )


def read_token_files(
    spark: SparkSession, folder: object, wanted: DataFrame | None = None
) -> DataFrame:
    """Read all documents in a folder, or decompress only those whose ``doc_id`` is in ``wanted``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its ``n_tokens`` ids as
    little-endian unsigned 32-bit integers. A frame that fails its checksum raises an error.
    """
    folder = SharedPath(spark, folder)
    documents_df = _read_document_index(spark, folder)
    if wanted is not None:
        documents_df = semi_join_ids(
            documents_df,
            "doc_id",
            wanted.select(id_as_bigint("doc_id").alias("doc_id")),
        )
    files_df = spark.read.schema(_FILES).parquet(str(folder / "files"))
    return (
        skew_join(documents_df, files_df, ["file_no"], "inner")
        .repartitionByRange(SHUFFLE_PARTITIONS.of(spark), "file_no", "frame")
        .sortWithinPartitions("file_no", "frame")
        .select("file_no", "file_start", "id_bytes", "frame", "doc_id")
        .mapInArrow(partial(_read_files, folder.uri), from_arrow_schema(_READ))
    )


def stored_order() -> list[Column]:
    """Return an ``order`` that preserves the file and row order of a sorted Spark write."""
    file_name = F.input_file_name()
    return [
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def _read_document_index(spark: SparkSession, folder: SharedPath) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_DOCUMENTS)).parquet(
        str(folder / "documents")
    )


def _file_uri(folder_uri: str, file_no: int) -> str:
    return f"{folder_uri}/tokens-{file_no:014}.zst"


def _encode_documents(
    shared: Broadcast, end_id: int, id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_EncodedDocument]:
    # Workers reuse broadcast values across tasks, so storing the encoder here keeps its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    for chunk in chunk_batches(batches, _RUN_BYTES):
        encoded = shared.value["encoder"].encode(chunk["text"])
        end_offsets = encoded.offsets.to_numpy()[1:]
        token_ids = np.insert(
            encoded.values.to_numpy().astype(f"<u{id_bytes}"), end_offsets, end_id
        )
        yield from zip(
            chunk["doc_id"].to_pylist(),
            np.split(token_ids, end_offsets + np.arange(len(end_offsets)) + 1),
        )


def _write_frames(
    documents: Iterator[_EncodedDocument], folder_uri: str, file_tokens: int, level: int
) -> Iterator[tuple]:
    for file_no, first_doc in enumerate(
        documents, TaskContext.get().partitionId() * _FILES_PER_TASK
    ):
        with new_file(_file_uri(folder_uri, file_no)) as stream:
            writer, n_tokens = FrameWriter(stream, level), 0
            for frame_index, (doc_id, token_ids) in enumerate(
                chain([first_doc], documents)
            ):
                writer.append(token_ids.tobytes())
                yield doc_id, file_no, frame_index, len(token_ids)
                n_tokens += len(token_ids)
                if n_tokens >= file_tokens:
                    break
            writer.finish()


def _read_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_documents() -> Iterator[tuple]:
        for file_no, index_rows in groupby(iter_rows(batches), itemgetter(0)):
            with open_file(_file_uri(folder_uri, file_no)) as file:
                reader = FrameReader(file)
                for _, file_start, id_bytes, frame_index, doc_id in index_rows:
                    token_ids = np.frombuffer(reader.read(frame_index), f"<u{id_bytes}")
                    start = file_start + reader.starts[frame_index] // id_bytes
                    yield doc_id, start, len(token_ids), token_ids.astype(
                        "<u4"
                    ).tobytes()

    return to_record_batches(iter_documents(), _READ)
