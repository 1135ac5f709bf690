"""Cluster near-duplicate documents with an exact, tiled comparison of their SimHash fingerprints.

Fingerprints are deduplicated, then partitioned into tiles that each have a single popcount. The
Hamming distance between two fingerprints is at least the difference of their popcounts, so tiles
whose popcounts differ by more than the radius are never paired. A task compares a pair of tiles
using XOR and bit counts, and emits a spanning forest rather than every edge.

On its own that takes quadratic time, so a large corpus is first bucketed by a subset of the
fingerprint bits, once for each of ``radius + 1`` disjoint bit masks. Fingerprints within the radius
agree on at least one mask and so share a bucket. The clusters are unchanged, and the work stays
linear until the masks run out of bits, at about four billion fingerprints with the defaults.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.graphs.components import connected_components, simplify_edges
from tableferry.graphs.walks import shrink_to_stars
from tableferry.llm.corpus import (
    id_as_bigint,
    text_or_empty,
    semi_join_ids,
    anti_join_ids,
)
from tableferry.llm.fingerprints import (
    FINGERPRINT_BITS,
    as_bigints,
    block_masks,
    majority_vote_bits,
)
from tableferry.llm.words import TokenizedTexts, chunk_slices, xxh64
from tableferry.operators.skew import lookup_join, skew_join
from tableferry.workspace import save

_SHINGLE_SEED = 42
# Comparisons per chunk, sized to keep the operands in the CPU cache.
_MAX_CHUNK_CELLS = 1 << 16
_BUCKET_COLUMNS = ["mask", "key"]


def shingle_simhash(text_col: str, *, shingle_words: int = 3) -> Column:
    """Return a bigint SimHash with the bits that are set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle's words are joined
    with spaces, and every occurrence counts. A text shorter than ``shingle_words`` is a single
    shingle; null or blank text yields 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def majority_simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in chunk_slices(texts):
            fingerprints[chunk] = _compute_fingerprints(texts[chunk], shingle_words)
        return pa.array(fingerprints)

    return majority_simhash(text_or_empty(text_col))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    **cluster_options: int,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, its cluster's lowest id.

    See :func:`shingle_simhash` for null, blank and short texts, and :func:`cluster_fingerprints`
    for null and duplicate ids and for ``cluster_options``. Other columns are ignored.
    """
    fingerprint = shingle_simhash(text_col, shingle_words=shingle_words).alias(
        "fingerprint"
    )
    fingerprinted = save(docs.select(id_as_bigint(id_col).alias("doc_id"), fingerprint))
    return cluster_fingerprints(fingerprinted.rows, **cluster_options)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **group_options: int,
) -> DataFrame:
    """Return ``docs``, with all columns, keeping the lowest id in each near-duplicate cluster.

    Rows with the same id and text are deduplicated. Null counts as a single id that is always kept.
    """
    groups = find_near_duplicate_groups(
        docs, id_col=id_col, text_col=text_col, **group_options
    )
    keep_flags = groups.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id = component_id) AS stays"),
        F.count("*").alias("n_repeats"),
    )
    flagged_ids = save(
        keep_flags.filter("NOT stays OR n_repeats > 1"),
        n_repeated=F.expr("count_if(stays IS NOT FALSE)"),
    )
    unique_docs = anti_join_ids(docs, id_col, flagged_ids.rows)
    if not flagged_ids.metrics["n_repeated"]:
        return unique_docs
    has_id = id_as_bigint(id_col).isNotNull()
    duplicate_id_docs = semi_join_ids(
        docs, id_col, flagged_ids.rows.filter("stays")
    ).union(docs.filter(~has_id))
    return unique_docs.filter(has_id).union(
        duplicate_id_docs.dropDuplicates([id_col, text_col])
    )


def cluster_fingerprints(
    rows: DataFrame, *, radius: int = 3, tile_rows: int = 8192, sheet_rows: int = 65_536
) -> DataFrame:
    """Label each ``doc_id`` and ``fingerprint`` with ``component_id``, the lowest id connected to it.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Every row is
    returned, including duplicates. A row with a null id adds no edges, and gets a component only if
    a row with the same fingerprint has one. ``tile_rows`` and ``sheet_rows`` are the target tile
    and bucket sizes; they affect the plan but never the result.
    """
    if not 0 <= radius < FINGERPRINT_BITS or min(tile_rows, sheet_rows) < 1:
        raise ValueError(
            f"the radius must be from 0 to {FINGERPRINT_BITS - 1}, and sizes at least 1"
        )
    rows = rows.select("doc_id", "fingerprint")
    distinct_fingerprints = save(
        rows.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    masks = _choose_bucket_masks(radius, distinct_fingerprints.n_rows // sheet_rows)
    edges = build_tile_pairs(
        distinct_fingerprints.rows, masks, radius, tile_rows
    ).mapInArrow(partial(_compare_tiles, radius), "node bigint, root bigint")
    components = connected_components(simplify_edges(edges.toDF("src", "dst")))
    labels = distinct_fingerprints.rows.join(components, "node", "left").selectExpr(
        "fingerprint", "nvl(component, node) AS component_id"
    )
    return lookup_join(rows, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def build_tile_pairs(
    distinct_fingerprints: DataFrame, masks: list[int], radius: int, tile_rows: int
) -> DataFrame:
    """Pair each ``tile`` with every ``partner`` in its bucket whose popcount is within ``radius``."""
    group_keys = [*_BUCKET_COLUMNS, "population"]
    bucketed = distinct_fingerprints.withColumn(
        "mask", F.explode(as_bigints(masks))
    ).withColumns(
        {"key": F.expr("fingerprint & mask"), "population": F.bit_count("fingerprint")}
    )
    n_parts = F.ceil(F.count("*") / tile_rows).alias("n_parts")
    tile_counts = save(bucketed.groupBy(*group_keys).agg(n_parts)).rows
    tiles = save(
        skew_join(bucketed, tile_counts, group_keys, "inner")
        .groupBy(*group_keys, F.expr("pmod(xxhash64(fingerprint), n_parts) AS part"))
        .agg(F.expr("collect_list(struct(fingerprint, node)) AS tile"))
    ).rows
    partners = tiles.selectExpr(
        *_BUCKET_COLUMNS,
        "tile AS partner",
        "struct(population, part) AS origin",
        f"explode(sequence(population, population + {radius})) AS population",
    )
    replicated_partners = (
        skew_join(partners, tile_counts, group_keys, "inner")
        .withColumn("part", F.expr("explode(sequence(0, n_parts - 1))"))
        .filter("origin <= struct(population, part)")
    )
    return replicated_partners.join(tiles.hint("merge"), [*group_keys, "part"]).select(
        "tile", "partner"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts(pc.ascii_lower(texts))
    space = pa.scalar(" ", words.values.type)
    starts = words.gram_starts(shingle_words)
    shifted_words = (
        words.values.take(starts + shift) for shift in range(shingle_words)
    )
    hashes = xxh64(pc.binary_join_element_wise(*shifted_words, space), _SHINGLE_SEED)
    fingerprints = majority_vote_bits(hashes, words.text_numbers()[starts], len(texts))
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    word_lists = pa.LargeListArray.from_arrays(words.offsets, words.values).take(
        short_indices
    )
    fingerprints[short_indices] = xxh64(
        pc.binary_join(word_lists, space), _SHINGLE_SEED
    ).view(np.int64)
    return fingerprints


def _choose_bucket_masks(radius: int, n_buckets: int) -> list[int]:
    """Return the bit masks to bucket by, or a single zero mask if bucketing saves no comparisons."""
    if n_buckets <= radius:
        return [0]
    n_bits = n_buckets.bit_length()
    return [block & ~(block << n_bits) for block in block_masks(radius + 1)]


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile, partner in zip(batch["tile"], batch["partner"]):
            if chunk_forests := list(
                shrink_to_stars(_find_tile_edges(tile.values, partner.values, radius))
            ):
                forest_edges = pa.concat_batches(chunk_forests).rename_columns(
                    ["src", "dst"]
                )
                yield from shrink_to_stars([forest_edges])


def _find_tile_edges(
    tile: pa.StructArray, partner: pa.StructArray, radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges between two tiles, processing the first tile in chunks."""
    (fingerprints, nodes), (partner_fingerprints, partner_nodes) = (
        (side.field(0).to_numpy().view(np.uint64), side.field(1).to_numpy())
        for side in (tile, partner)
    )
    chunk_size = max(_MAX_CHUNK_CELLS // len(partner), 1)
    for start in range(0, len(tile), chunk_size):
        distances = np.bitwise_count(
            fingerprints[start : start + chunk_size, None] ^ partner_fingerprints
        )
        if distances.min() <= radius:
            matches = np.flatnonzero((distances <= radius) & (distances > 0))
            if len(matches):
                rows, cols = np.divmod(matches, len(partner))
                yield pa.record_batch(
                    {"src": nodes[start + rows], "dst": partner_nodes[cols]}
                )
