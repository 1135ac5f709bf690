"""Executor-side steps of the duplicate passage search, which run between its shuffles."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.likeness import MatchCriteria
from tableferry.llm.rows import to_record_batches, iter_rows
from tableferry.llm.text_pairs import SeedIndexedText, find_shared_passages
from tableferry.llm.words import TokenizedTexts, chunk_slices

PAIR_FIELDS = {"doc_id": pa.int64(), "source_doc_id": pa.int64()}
_METRIC_COLUMNS = [
    "start_word",
    "end_word",
    "source_start_word",
    "source_end_word",
    "n_edits",
]
PASSAGE_SCHEMA = pa.schema(
    {
        **PAIR_FIELDS,
        **dict.fromkeys(_METRIC_COLUMNS, pa.int32()),
        "identity": pa.float64(),
    }
)


def word_codes(batch: pa.Array) -> pa.Array:
    """Encode each text as a sequence of word codes, which are word hashes truncated to four bytes."""
    encoded_texts = []
    for chunk in chunk_slices(batch):
        words = TokenizedTexts(pc.utf8_lower(batch[chunk]))
        codes = words.hashes().astype(np.uint32)
        encoded_texts += [
            text_codes.tobytes() for text_codes in np.split(codes, words.offsets[1:-1])
        ]
    return pa.array(encoded_texts, pa.binary())


def compare_texts(
    likeness: MatchCriteria, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the passages that each document shares with its sources.

    A document's own text must come first, followed by its sources in ascending id order. A source
    that was already compared has no text, and appears once for each span that it covers.
    """
    seed_words = likeness.seed_words

    def find_passages(rows: Iterable[tuple]) -> Iterator[tuple]:
        targets = {}
        for doc_id, text_doc_id, codes, *span in rows:
            if codes is None:
                for _, is_covered in targets.values():
                    is_covered[slice(*span)] = True
                continue
            text = SeedIndexedText(codes, seed_words)
            if text_doc_id == doc_id:
                targets[codes] = text, np.zeros(len(text.words), bool)
                continue
            for target, is_covered in targets.values():
                for passage in find_shared_passages(target, text, likeness, is_covered):
                    is_covered[passage[0] : passage[1]] = True
                    yield doc_id, text_doc_id, *passage

    rows_by_doc = groupby(iter_rows(batches), itemgetter(0))
    return to_record_batches(
        (
            row
            for _, doc_rows in rows_by_doc
            for row in _drop_redundant_passages(find_passages(doc_rows))
        ),
        PASSAGE_SCHEMA,
    )


def telling_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop redundant passages without reducing word coverage. Rows must be grouped by document."""
    rows_by_doc = groupby(iter_rows(batches), itemgetter(0))
    return to_record_batches(
        (
            row
            for _, doc_rows in rows_by_doc
            for row in _drop_redundant_passages(doc_rows)
        ),
        PASSAGE_SCHEMA,
    )


def _drop_redundant_passages(passages: Iterable[tuple]) -> Iterator[tuple]:
    """Yield a document's passages that cover new words, in order of source id and start position."""
    sorted_passages = sorted(
        passages, key=lambda row: (row[1], row[2], -row[3], row[6], row[4:])
    )
    is_covered = np.zeros(max((row[3] for row in sorted_passages), default=0), bool)
    for row in sorted_passages:
        if not is_covered[row[2] : row[3]].all():
            is_covered[row[2] : row[3]] = True
            yield row


def cut_texts(batch: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = []
    for text, text_spans in zip(batch.to_pylist(), spans.to_pylist()):
        if text_spans:
            leading_whitespace, *tokens = re.split(
                r"(?<!\S)(?=\S)", text, flags=re.ASCII
            )
            for start, end in text_spans:
                tokens[start:end] = [""] * (end - start)
            text = leading_whitespace + "".join(tokens)
        cleaned_texts.append(text)
    return pa.array(cleaned_texts, pa.string())
