"""SimHash fingerprints and exact Hamming-radius search using permuted block tables.

The 64 bits are split into blocks. Fingerprints that differ in at most ``radius`` bits differ in at
most ``radius`` blocks, so with one table per combination of leading blocks, such a pair shares a
bucket in at least one table. More blocks mean more tables but longer keys. The block count is
chosen to keep buckets small as the corpus grows, and never affects the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column
from tableferry.llm.corpus import valid_utf8_text
from tableferry.llm.words import TokenizedTexts, chunk_slices, mix64
from tableferry.operators.skew import lookup_join
from tableferry.workspace import Saved, save

FINGERPRINT_BITS = 64

# Lookup table from a byte value to its per-bit votes: +1 for a set bit, -1 for an unset bit.
_BYTE_TO_VOTES = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little") * 2.0
    - 1
)
# Term hashes are truncated to this many bits so the text index fits in the same 64-bit sort key.
_TERM_BITS = np.uint64(48)
# Weights are quantized to multiples of 1 / _WEIGHT_STEPS so that sums are order-independent.
_WEIGHT_STEPS = 64
_MAX_LEADING_BLOCKS = 3


def majority_vote_bits(
    hashes: np.ndarray,
    text_indices: np.ndarray,
    n_texts: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return the weighted bitwise majority of each text's hashes as an int64."""
    bin_offsets = text_indices * 256
    vote_totals = [
        np.bincount(bin_offsets + byte, weights, n_texts * 256).reshape(n_texts, 256)
        @ _BYTE_TO_VOTES
        for byte in hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(np.hstack(vote_totals) > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def block_masks(n_blocks: int) -> list[int]:
    """Return masks that split a fingerprint into contiguous blocks of nearly equal size."""
    boundaries = (FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1))
    return [(1 << stop) - (1 << start) for start, stop in pairwise(boundaries)]


def as_bigints(masks: list[int]) -> Column:
    """Reinterpret unsigned 64-bit masks as an array column of signed bigints."""
    signed = np.array(masks, np.uint64).view(np.int64)
    return F.expr(f"array({', '.join(f'{mask}L' for mask in signed)})")


def simhash(text_col: str, *, term_words: int = 2) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a bigint.

    Terms are n-grams of ``term_words`` lowercased words, or single words for shorter texts. Each
    distinct term is weighted by ``1 + ln(count)``, so a repeated phrase cannot dominate. Tied bits
    are 0, and null or blank texts have a fingerprint of 0. A fingerprint depends only on its own
    text.
    """
    if term_words < 1:
        raise ValueError("a term needs at least one word")

    @F.arrow_udf("bigint")
    def weighted_simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in chunk_slices(texts):
            fingerprints[chunk] = _compute_fingerprints(texts[chunk], term_words)
        return pa.array(fingerprints)

    return weighted_simhash(valid_utf8_text(text_col))


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for duplicates, about 0.5 for unrelated texts."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def find_near_fingerprint_pairs(
    rows: DataFrame,
    *,
    radius: int = 3,
    fingerprint_col: str = "fingerprint",
    cell_rows: int = 512,
) -> DataFrame:
    """Find all pairs of distinct fingerprints within Hamming distance ``radius``.

    Each pair is returned once as ``low``, ``high`` and ``distance``. Fingerprints are deduplicated,
    and nulls and other columns are ignored. Buckets larger than ``cell_rows`` are split across
    tasks without losing any pairs.
    """
    fingerprint_counts = _count_by_fingerprint(rows, fingerprint_col)
    masks = table_masks(radius, fingerprint_counts.n_rows)
    return _build_bucket_cells(fingerprint_counts.rows, masks, cell_rows).mapInArrow(
        partial(_list_pairs, masks, radius), "low bigint, high bigint, distance int"
    )


def count_neighbours(
    rows: DataFrame,
    *,
    radius: int = 3,
    fingerprint_col: str = "fingerprint",
    cell_rows: int = 512,
) -> DataFrame:
    """For each distinct ``fingerprint``, count the other rows within ``radius`` of a row with it.

    Runs the same search as :func:`find_near_fingerprint_pairs`, but tasks pre-aggregate their pairs
    for ``n_neighbours``, so output grows linearly with the size of a near-duplicate cluster.
    """
    fingerprint_counts = _count_by_fingerprint(rows, fingerprint_col)
    masks = table_masks(radius, fingerprint_counts.n_rows)
    near_counts = _build_bucket_cells(
        fingerprint_counts.rows, masks, cell_rows
    ).mapInArrow(
        partial(_count_pairs, masks, radius), "fingerprint bigint, n_rows bigint"
    )
    exact_counts = fingerprint_counts.rows.selectExpr(
        "fingerprint", "n_rows - 1 AS n_rows"
    )
    return (
        exact_counts.union(near_counts)
        .groupBy("fingerprint")
        .agg(F.sum("n_rows").alias("n_neighbours"))
    )


def table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return each table's bucket key mask, which selects the leading bits of its permutation."""
    if not 0 <= radius < FINGERPRINT_BITS // 4:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS // 4 - 1}")
    for n_leading in range(1, _MAX_LEADING_BLOCKS + 1):
        if n_fingerprints <= 16 * 2 ** (
            FINGERPRINT_BITS * n_leading // (radius + n_leading)
        ):
            break
    return [
        sum(blocks)
        for blocks in combinations(block_masks(radius + n_leading), n_leading)
    ]


def _compute_fingerprints(texts: pa.Array, term_words: int) -> np.ndarray:
    tokens = TokenizedTexts(pc.utf8_lower(texts))
    hashes = tokens.hashes()
    text_indices = tokens.text_numbers()
    starts, ngrams = tokens.grams(hashes, term_words)
    unigram_positions = np.flatnonzero(tokens.counts[text_indices] < term_words)
    term_text_indices = text_indices[
        np.concatenate([starts, unigram_positions])
    ].astype(np.uint64)
    term_mask = (np.uint64(1) << _TERM_BITS) - np.uint64(1)
    terms = np.concatenate([ngrams, hashes[unigram_positions]]) & term_mask
    keys, counts = np.unique(
        term_text_indices << _TERM_BITS | terms, return_counts=True
    )
    weights = np.rint(_WEIGHT_STEPS * (1 + np.log(counts)))
    return majority_vote_bits(
        mix64(keys & term_mask), (keys >> _TERM_BITS).astype(int), len(texts), weights
    )


def _count_by_fingerprint(rows: DataFrame, fingerprint_col: str) -> Saved:
    non_null = rows.select(
        column(fingerprint_col).cast("bigint").alias("fingerprint")
    ).dropna()
    return save(non_null.groupBy("fingerprint").agg(F.count("*").alias("n_rows")))


def _build_bucket_cells(
    fingerprint_counts: DataFrame, masks: list[int], cell_rows: int
) -> DataFrame:
    """Collect each bucket's ``members``, splitting skewed buckets into a cell per pair of parts."""
    bucket_cols = ["table_no", "key"]
    entries = fingerprint_counts.select(
        "*", F.posexplode(as_bigints(masks))
    ).selectExpr("pos AS table_no", "fingerprint & col AS key", "fingerprint", "n_rows")
    n_parts = F.ceil(F.count("*") / cell_rows).cast("int").alias("n_parts")
    skewed_buckets = entries.groupBy(*bucket_cols).agg(n_parts).filter("n_parts > 1")
    return (
        lookup_join(entries, skewed_buckets, bucket_cols)
        .fillna({"n_parts": 1})
        .withColumn("part", F.expr("int(pmod(xxhash64(fingerprint), n_parts))"))
        .withColumn("other", F.expr("explode(sequence(0, n_parts - 1))"))
        .groupBy(
            *bucket_cols,
            F.expr("least(part, other) AS a"),
            F.expr("greatest(part, other) AS b"),
        )
        .agg(F.expr("collect_list(struct(fingerprint, n_rows, part)) AS members"))
        .filter("size(members) > 1")
        .selectExpr("table_no", "a = b AS is_one_part", "members")
    )


def _find_close_pairs(
    cells: pa.RecordBatch, masks: list[int], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs within ``radius`` as indices into the cells' flattened members.

    To avoid duplicates, each pair is emitted by only one cell of the first table it collides in.
    """
    members = cells["members"].flatten()
    sizes = cells["members"].value_lengths().to_numpy()
    bits = members.field(0).to_numpy().view(np.uint64)
    parts = members.field(2).to_numpy()
    table_indices = np.repeat(cells["table_no"].to_numpy(), sizes)
    is_one_part = np.repeat(cells["is_one_part"].to_numpy(zero_copy_only=False), sizes)
    ends = np.repeat(np.cumsum(sizes), sizes)
    active = np.arange(len(bits))
    for offset in range(1, sizes.max(initial=0)):
        active = active[active + offset < ends[active]]
        left = active[np.bitwise_count(bits[active] ^ bits[active + offset]) <= radius]
        right = left + offset
        collisions = (bits[left] ^ bits[right])[:, None] & np.array(
            masks, np.uint64
        ) == 0
        is_first_collision = collisions.argmax(axis=1) == table_indices[left]
        should_emit = is_first_collision & (
            is_one_part[left] | (parts[left] != parts[right])
        )
        yield left[should_emit], right[should_emit]


def _list_pairs(
    masks: list[int], radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in batches:
        fingerprints = cells["members"].flatten().field(0).to_numpy()
        for pair_indices in _find_close_pairs(cells, masks, radius):
            low, high = np.sort(fingerprints[np.stack(pair_indices)], axis=0)
            distance = np.bitwise_count((low ^ high).view(np.uint64)).astype(np.int32)
            yield pa.record_batch({"low": low, "high": high, "distance": distance})


def _count_pairs(
    masks: list[int], radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in batches:
        members = cells["members"].flatten()
        fingerprints = members.field(0).to_numpy()
        n_rows = members.field(1).to_numpy()
        counts = np.zeros_like(n_rows)
        for left, right in _find_close_pairs(cells, masks, radius):
            counts[left] += n_rows[right]
            counts[right] += n_rows[left]
        yield pa.record_batch(
            {"fingerprint": fingerprints[counts > 0], "n_rows": counts[counts > 0]}
        )
