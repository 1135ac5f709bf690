"""Vectorized word splitting and n-gram hashing for batches of texts, using flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate chunk size, and the per-row overhead added to each text's size.
RUN_BYTES, _ROW_BYTES = 1 << 20, 256

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)


def chunk_slices(texts: pa.Array, chunk_bytes: int = RUN_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts of about ``chunk_bytes``, to bound intermediate array sizes."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = RUN_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`chunk_slices` to its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], chunk_bytes)
    )


def xxh64(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_FACTOR
    values = (values ^ (values >> np.uint64(27))) * _SECOND_FACTOR
    return values ^ (values >> np.uint64(31))


def is_new(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous one, including the first value."""
    changed = np.empty(len(values), bool)
    changed[:1], changed[1:] = True, values[1:] != values[:-1]
    return changed


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def ngram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` word codes in a text."""
    hashes = codes[: max(len(codes) - n + 1, 0)].astype(np.uint64)
    for shift in range(1, n):
        hashes = mix64(hashes) + codes[shift : shift + len(hashes)]
    return hashes


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        lengths = pc.binary_length(tokens.values).to_numpy()
        empty_indices = np.flatnonzero(lengths == 0)
        offsets = tokens.offsets.to_numpy()
        self.values = (
            tokens.values.filter(lengths > 0) if len(empty_indices) else tokens.values
        )
        self.offsets = offsets - np.searchsorted(empty_indices, offsets)
        self.counts = np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and the indices into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        vocab, indices = self.vocabulary()
        return xxh64(vocab)[indices]

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the start index of every n-gram that lies within a single text."""
        ends = np.repeat(self.offsets[1:], self.counts)
        return np.flatnonzero(np.arange(len(ends)) + n <= ends)

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram, given one hash per word."""
        starts = self.gram_starts(n)
        combined = np.full(max(len(hashes) - n + 1, 0), n, np.uint64)
        for shift in range(n):
            combined *= _GOLDEN_GAMMA
            combined += hashes[shift : shift + len(combined)]
        return starts, mix64(combined[starts])
