"""Find the seeds (word n-grams) each document shares with others, and the documents that share them.

There is one seed per word, so seeds pass through both shuffles (by seed, then by document) in
compressed blocks. This takes a few bytes per seed, compared with twenty for one row per seed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.llm.likeness import MatchCriteria
from tableferry.llm.rows import to_record_batches, iter_rows
from tableferry.llm.words import TokenizedTexts, chunk_batches, is_new, ranges, mix64
from tableferry.settings import SHUFFLE_PARTITIONS

# A seed's level is the bit length of its document frequency. Seeds below this level are rare.
FREQUENT_SEED_THRESHOLD = 7
# Bytes of input text per seed extraction chunk and per shuffle bucket, respectively.
_RUN_BYTES, _BUCKET_BYTES = 4 << 20, 6 << 20

_BLOCK_FIELDS = {"bucket": pa.int32(), "id_steps": pa.binary(), "places": pa.binary()}
_SEED_BLOCK_SCHEMA = pa.schema({**_BLOCK_FIELDS, "seeds": pa.binary()})
_DOCUMENT_BLOCK_SCHEMA = pa.schema(
    {
        **_BLOCK_FIELDS,
        **dict.fromkeys(["levels", "n_named", "steps", "frequent_seeds"], pa.binary()),
    }
)


class SharedSeeds(NamedTuple):
    """The ascending positions (``places``) of a document's shared seeds, with per-seed metadata.

    ``levels`` and ``seeds`` are set only for frequent seeds. ``named`` is a flattened list with
    ``n_named`` ascending ids per position, identifying earlier documents that contain the seed:
    all of them for a rare seed, and only the first for a frequent seed.
    """

    places: np.ndarray
    levels: np.ndarray
    seeds: np.ndarray
    n_named: np.ndarray
    named: np.ndarray


def find_shared_seeds(corpus: DataFrame, seed_words: int) -> DataFrame:
    """Return blocks of shared seeds, partitioned and sorted for :func:`iter_document_seeds`."""
    n_partitions = SHUFFLE_PARTITIONS.of(corpus.sparkSession)
    n_bytes = corpus.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    n_buckets = n_partitions * (n_bytes // (n_partitions * _BUCKET_BYTES) + 1)

    def shuffle_by_bucket(blocks_df: DataFrame) -> DataFrame:
        return blocks_df.repartitionById(n_partitions, "bucket").sortWithinPartitions(
            "bucket"
        )

    extract_seeds = partial(_extract_seed_blocks, seed_words, n_buckets)
    build_blocks = partial(_build_document_blocks, n_buckets)
    seeds_df = shuffle_by_bucket(
        corpus.mapInArrow(extract_seeds, from_arrow_schema(_SEED_BLOCK_SCHEMA))
    )
    return shuffle_by_bucket(
        seeds_df.mapInArrow(build_blocks, from_arrow_schema(_DOCUMENT_BLOCK_SCHEMA))
    )


def iter_document_seeds(
    batches: Iterable[pa.RecordBatch], criteria: MatchCriteria
) -> Iterator[tuple[int, SharedSeeds]]:
    """Yield each document's id and the shared seeds dense enough to form a passage or its source."""
    for (
        _,
        ids,
        positions,
        levels,
        source_counts,
        deltas,
        frequent_seeds,
    ) in _read_buckets(batches):
        seeds = np.zeros(len(ids), np.int64)
        offsets = np.cumsum(source_counts) - source_counts
        seeds[levels >= FREQUENT_SEED_THRESHOLD] = mix64(
            frequent_seeds.view(np.uint64)
        ).view(np.int64)
        source_ids = _delta_decode(deltas, offsets[source_counts > 0])
        dense_indices = _find_dense_seeds(ids, positions, criteria)
        for indices in (
            dense_indices[group] for group in group_indices_by_key(ids[dense_indices])
        ):
            doc_sources = source_ids[ranges(offsets[indices], source_counts[indices])]
            doc_seeds = SharedSeeds(
                positions[indices],
                levels[indices],
                seeds[indices],
                source_counts[indices],
                doc_sources,
            )
            yield int(ids[indices[0]]), doc_seeds


def group_indices_by_key(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of each distinct key, in ascending order."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(is_new(keys[order])).tolist()
    return (order[start:stop] for start, stop in pairwise([*starts, len(keys)]))


def _extract_seed_blocks(
    seed_words: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_seeds(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = TokenizedTexts(pc.utf8_lower(batch["text"]))
        starts, hashes = words.grams(words.hashes(), seed_words)
        rows = words.text_numbers()[starts]
        ids = batch["doc_id"].to_numpy()[rows]
        positions = starts - words.offsets[rows]
        # Truncate hashes to 32 bits: a collision within a bucket only costs an extra comparison.
        return (
            _hash_to_bucket(hashes, n_buckets),
            ids,
            positions,
            hashes.astype(np.uint32),
        )

    def iter_blocks() -> Iterator[tuple]:
        for chunk in chunk_batches(batches, _RUN_BYTES):
            buckets, *columns = extract_seeds(chunk)
            for indices in group_indices_by_key(buckets):
                yield _encode_block(
                    buckets[indices[0]], *(column[indices] for column in columns)
                )

    return to_record_batches(iter_blocks(), _SEED_BLOCK_SCHEMA)


def _build_document_blocks(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_blocks(
        bucket_id: int, ids: np.ndarray, positions: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple]:
        order = _argsort_by_seed_and_id(seeds, ids)
        is_new_seed = is_new(seeds[order])
        is_new_posting = is_new_seed | is_new(ids[order])
        postings = ids[order[is_new_posting]]
        posting_indices = np.cumsum(is_new_posting) - 1
        seed_indices = np.cumsum(is_new_seed) - 1
        seed_offsets = posting_indices[is_new_seed]
        levels, posting_starts, source_counts = np.empty((3, len(ids)), np.int32)
        levels[order] = np.frexp(np.diff(seed_offsets, append=len(postings)))[1][
            seed_indices
        ]
        posting_starts[order], source_counts[order] = (
            seed_offsets[seed_indices],
            posting_indices,
        )
        source_counts -= posting_starts
        source_counts[(levels >= FREQUENT_SEED_THRESHOLD) & (source_counts > 1)] = 1

        # Key a frequent seed by its bucket and its index in that bucket, which is shorter than its hash.
        keys = np.zeros(len(ids), np.int64)
        is_frequent = levels >= FREQUENT_SEED_THRESHOLD
        keys[is_frequent] = (
            np.unique(posting_starts[is_frequent], return_inverse=True)[1] << 32
            | bucket_id
        )

        shared_indices = np.flatnonzero(levels > 1)
        levels[~is_frequent] = 0
        buckets = _hash_to_bucket(mix64(ids[shared_indices].view(np.uint64)), n_buckets)
        for group in group_indices_by_key(buckets):
            indices = shared_indices[group]
            counts = source_counts[indices]
            offsets = (np.cumsum(counts) - counts)[counts > 0]
            deltas = _delta_encode(
                postings[ranges(posting_starts[indices], counts)], offsets
            )
            columns = (
                ids[indices],
                positions[indices],
                levels[indices],
                counts,
                deltas,
                keys[indices[is_frequent[indices]]],
            )
            yield _encode_block(buckets[group[0]], *columns)

    return to_record_batches(
        (row for bucket in _read_buckets(batches) for row in iter_blocks(*bucket)),
        _DOCUMENT_BLOCK_SCHEMA,
    )


def _find_dense_seeds(
    ids: np.ndarray, positions: np.ndarray, criteria: MatchCriteria
) -> np.ndarray:
    """Return the indices of dense seeds, concatenating documents with padding no passage can span."""
    order = np.argsort(ids, kind="stable")
    starts = np.flatnonzero(is_new(ids[order]))
    counts = np.diff(starts, append=len(ids))
    positions = positions[order]
    padding = criteria.most_words(counts)
    lengths = np.maximum.reduceat(positions, starts) + 1 + padding
    positions += np.repeat(np.cumsum(lengths + padding) - lengths, counts)
    position_order = np.argsort(positions, kind="stable")
    segments = criteria.stretches_among(positions[position_order], in_source=True)
    return order[
        np.concatenate([position_order[segment] for segment in segments or [slice(0)]])
    ]


def _argsort_by_seed_and_id(seeds: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the same order as ``lexsort`` by sorting packed keys, which is several times faster."""
    id_order = np.argsort(ids, kind="stable")
    keys = seeds[id_order].view(np.uint64) << np.uint64(32) | np.arange(
        len(ids), dtype=np.uint64
    )
    return id_order[np.sort(keys).astype(np.uint32)]


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )


def _delta_encode(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Delta-encode the ascending lists that start at ``offsets``, keeping each first value as is."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets] = values[offsets]
    return deltas


def _delta_decode(deltas: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Invert :func:`_delta_encode` in place."""
    deltas[offsets[1:]] -= np.add.reduceat(deltas, offsets)[:-1]
    return np.cumsum(deltas, out=deltas)


def _encode_block(bucket: int, ids: np.ndarray, *columns: np.ndarray) -> tuple:
    return int(bucket), *map(_compress_integers, [np.diff(ids, prepend=0), *columns])


def _compress_integers(numbers: np.ndarray) -> bytes:
    """Compress integers with zstandard, splitting them into byte planes for a better ratio."""
    unsigned = numbers.astype("<i8").view("<u8")
    width = max((int(unsigned.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = np.concatenate([unsigned.view(np.uint8)[byte::8] for byte in range(width)])
    return bytes([width]) + zstandard.compress(planes, 1)


def _decompress_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    numbers = np.zeros(planes.shape[1], "<i8")
    for byte, plane in enumerate(planes):
        numbers.view(np.uint8)[byte::8] = plane
    return numbers


def _read_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Decode and merge each bucket's blocks, yielding the bucket id, document ids and other columns."""
    for bucket_id, blocks in groupby(iter_rows(batches), itemgetter(0)):
        _, id_deltas, *columns = zip(*blocks)
        ids = np.concatenate(
            [np.cumsum(_decompress_integers(packed)) for packed in id_deltas]
        )
        yield [
            bucket_id,
            ids,
            *(
                np.concatenate([*map(_decompress_integers, column)])
                for column in columns
            ),
        ]
