"""Test that token files round-trip the tokenizer's exact IDs for each document."""

from __future__ import annotations

import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tableferry.llm import token_files, tokenizing
from tableferry.llm.queries import END_ID, TOKENIZER, tokenized_documents
from tableferry.llm.seekable import FrameReader, FrameWriter
from tableferry.llm.token_files import read_token_files, stored_order, write_token_files
from tests.comparing import run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.workbench import keys, collect_sorted_rows

WHITESPACE_PRESERVING_TOKENIZER = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85 ̸́'.,!<=>|0aAsStΣİß한🌿",
    "<|endoftext|>",
    "ll",
]


def get_tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name: str) -> tokenizing.Encoder:
    return tokenizing.Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )


def plain_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def build_expected_token_rows(
    docs: list[tuple], name: str = TOKENIZER, end_id: int = END_ID
) -> list[tuple]:
    token_arrays = [
        np.array([*plain_ids(text, name), end_id], "<u4") for _, text in docs
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc[0], start, len(tokens), tokens.tobytes())
        for doc, start, tokens in zip(docs, starts, token_arrays)
    ]


@pytest.mark.parametrize("name", [TOKENIZER, WHITESPACE_PRESERVING_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(name, texts):
    encoded = encoder(name).encode(pa.array(texts)).to_pylist()
    assert encoded == [plain_ids(text, name) for text in texts]


def test_word_is_cached_once_regardless_of_case_and_trailing_punctuation():
    stems = ["ferry", "überfahrt", "travesía"]
    punctuation = ["", ",", ".", "?!"]
    words = [stem + suffix for stem in stems for suffix in punctuation]
    text = " ".join(
        case(word) for word in words for case in (str.lower, str.title, str.upper)
    )
    fresh_encoder = tokenizing.Encoder(
        Path(get_tokenizer_path()).read_text(encoding="utf-8")
    )
    assert fresh_encoder.encode(pa.array([text])).to_pylist() == [plain_ids(text)]
    assert sorted(fresh_encoder._words.to_pylist()) == sorted(stems + punctuation)


def test_word_splitting_respects_tokenizer_boundaries():
    chars = [*map(chr, range(256)), *"İſΣ\u030c\u0338"]
    texts = [" ".join(f"{a}{b} J{a}{b} {a}s{b}." for b in chars) for a in chars]
    assert encoder(TOKENIZER).encode(pa.array(texts)).to_pylist() == [
        *map(plain_ids, texts)
    ]


def test_added_tokens_are_matched_within_words():
    extended_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    text = "Ferry etc. ferryboat, etc"
    extended_tokenizer.add_tokens(["etc.", "ryb"])
    encoded = tokenizing.Encoder(extended_tokenizer.to_str()).encode(pa.array([text]))
    assert encoded.to_pylist() == [
        extended_tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_KNOWN_WORDS", 40)
    for text in (generate_text(seed % 3, 600) for seed in range(5)):
        assert encoder(TOKENIZER).encode(pa.array([text])).to_pylist() == [
            plain_ids(text)
        ]


@pytest.mark.parametrize(
    ("name", "end_id"), [(TOKENIZER, END_ID), (WHITESPACE_PRESERVING_TOKENIZER, 70_000)]
)
def test_edge_case_long_and_duplicate_documents_round_trip_in_id_order(
    spark, tmp_path, name, end_id
):
    docs = [
        (None, "first"),
        (-5, generate_text(1, 60_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(9, "twice")] * 2,
    ]
    output_dir = tmp_path / "tokens"
    docs_df = documents(spark, reversed(docs))
    write_token_files(
        docs_df, output_dir, get_tokenizer_path(name), end_id=end_id, file_tokens=20
    )
    expected = build_expected_token_rows(docs, name, end_id)
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected

    files = sorted(output_dir.glob("*.zst"))
    compressed = b"".join(path.read_bytes() for path in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    stored_ids = np.frombuffer(decompressed, "<u2" if end_id == END_ID else "<u4")
    assert len(files) > 2 and stored_ids.astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )


def test_decompresses_only_requested_frames_and_detects_corruption(spark, tmp_path):
    docs = [(i, generate_text(i, 200)) for i in range(4)]
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, docs), output_dir, get_tokenizer_path(), end_id=END_ID
    )
    # Flip a bit to simulate corruption in the first frame.
    content = bytearray((first_file := min(output_dir.glob("*.zst"))).read_bytes())
    content[200] ^= 1
    first_file.write_bytes(content)
    requested_df = documents(spark, keys(None, 1, 1, 3, 99), "doc_id int")
    assert (
        collect_sorted_rows(read_token_files(spark, output_dir, requested_df))
        == build_expected_token_rows(docs)[1::2]
    )
    with pytest.raises(PythonException, match="frame 0 is damaged"):
        read_token_files(spark, output_dir).collect()


def test_rejects_checksum_mismatch_and_missing_seek_table():
    writer = FrameWriter(stream := pa.BufferOutputStream(), level=1)
    writer.append(b"abcd")
    writer.finish()
    content = stream.getvalue().to_pybytes()
    with pytest.raises(ValueError, match="checksum"):
        FrameReader(pa.BufferReader(content.replace(b"abcd", b"abce"))).read(0)
    for truncated in (content[:-1], content[-9:], b""):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(pa.BufferReader(truncated))


def test_task_retry_after_failure_between_files_writes_no_duplicates(
    spark, tmp_path, monkeypatch
):
    class FailOnceFrameWriter(FrameWriter):
        def append(self, content: bytes) -> None:
            if len(content) > 100 and TaskContext.get().attemptNumber() == 0:
                raise OSError("a loss made up for the test")
            super().append(content)

    monkeypatch.setattr(token_files, "FrameWriter", FailOnceFrameWriter)
    docs = [(1, "a b"), (2, generate_text(1, 100)), (3, "c")]
    output_dir = tmp_path / "tokens"
    docs_df = documents(spark, docs)
    write_token_files(
        docs_df, output_dir, get_tokenizer_path(), end_id=END_ID, file_tokens=1
    )
    assert collect_sorted_rows(
        read_token_files(spark, output_dir)
    ) == build_expected_token_rows(docs)
    assert len(list(output_dir.glob("*tokens*"))) == 3


def test_stored_order_preserves_input_sort_order(spark, tmp_path):
    docs = [(i * 7 % 30, f"text {i:02}") for i in range(30)]
    sorted_df = (
        documents(spark, docs)
        .repartitionByRange(4, "text")
        .sortWithinPartitions("text")
    )
    sorted_df.write.parquet(str(tmp_path / "sorted"))
    stored_df = spark.read.parquet(str(tmp_path / "sorted"))
    output_dir = tmp_path / "tokens"
    write_token_files(
        stored_df, output_dir, get_tokenizer_path(), end_id=END_ID, order=stored_order()
    )
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == sorted(
        build_expected_token_rows(docs)
    )


def test_empty_input_writes_readable_empty_output(spark, tmp_path):
    write_token_files(
        documents(spark, []), tmp_path / "tokens", get_tokenizer_path(), end_id=END_ID
    )
    assert read_token_files(spark, tmp_path / "tokens").isEmpty()


def test_tokenized_documents_query_matches_tokenizer(spark, sample_tables):
    table = run_sql("SELECT doc_id, text FROM documents ORDER BY doc_id", sample_tables)
    expected = build_expected_token_rows(list(zip(*table.to_pydict().values())))
    actual = collect_sorted_rows(tokenized_documents(spark, sample_tables))
    assert actual == [(*row[:3], zlib.crc32(row[3])) for row in expected]
