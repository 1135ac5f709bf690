"""Filter candidate source documents for query spans with frequent seeds, using word n-grams.

A query span (``stretch``) is matched against the documents that contain its seeds (``holders``).
Spans with the same seeds have the same candidates, so both sides are partitioned into tiles. Each
text is shuffled once for hundreds of pairs, and only pairs that could add a passage are emitted.
"""

from __future__ import annotations

from collections import defaultdict, namedtuple
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.llm.chaining import find_alignment_barriers
from tableferry.llm.corpus import bloom_filter_by_keys
from tableferry.llm.likeness import MatchCriteria
from tableferry.llm.rows import to_record_batches, iter_rows
from tableferry.llm.stretches import SourceRequirements
from tableferry.llm.words import ngram_hashes, is_new, ranges, mix64
from tableferry.operators.skew import lookup_join, salted_join
from tableferry.settings import SHUFFLE_PARTITIONS, TILE_ROWS
from tableferry.workspace import save

# Target bytes of word codes per index, and the mask of the low bits that store a source's position.
_INDEX_BYTES = 2 << 20
_NUMBER_BITS = np.uint64((1 << 20) - 1)
# Matrix cells (words in the query span times candidate sources) evaluated per chunk.
_MAX_CELLS = 1 << 19

_QUERY_COLUMNS = ["wanted", "wanted_places", "n_wanted", "open_codes", "explained"]
_Member = namedtuple(
    "_Member", ["holder", "stretch_no", "codes", "seeds", "last_of", *_QUERY_COLUMNS]
)
_CANDIDATE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "stretch_no": pa.int32(), "source_doc_id": pa.int64()}
)


def find_candidate_sources(
    query_spans: DataFrame,
    postings: DataFrame,
    encoded_docs: DataFrame,
    max_sources: int,
    likeness: MatchCriteria,
) -> DataFrame:
    """Pair each query span with the sources worth aligning, among the first ``max_sources`` per seed.

    A null ``source_doc_id`` means that one of the seeds may occur in more earlier documents.
    """
    spark = query_spans.sparkSession
    members = save(
        _group_by_min_hash(query_spans, postings, max_sources, likeness.seed_words)
    ).rows
    tile_rows = TILE_ROWS.of(spark)
    grid_sizes = members.groupBy("family").agg(
        F.expr(f"ceil(count(stretch_no) / {tile_rows}) AS height"),
        F.expr(f"ceil(count_if(stretch_no IS NULL) / {tile_rows}) AS width"),
    )
    members_with_grid = lookup_join(
        members, grid_sizes.where("width > 0"), ["family"], "inner"
    )
    filtered_docs = bloom_filter_by_keys(
        encoded_docs, "holder", members.select("holder")
    )
    tile_ids_sql = """IF(stretch_no IS NULL,
        sequence(pmod(hash(holder), width), height * width - 1, width),
        transform(sequence(0, width - 1), no -> pmod(hash(holder), height) * width + no))"""
    return (
        salted_join(members_with_grid, filtered_docs.hint("merge"), ["holder"], "inner")
        .withColumn(
            "codes", F.expr("substring(codes, 4 * start_word + 1, 4 * n_words)")
        )
        .selectExpr("family", f"explode({tile_ids_sql}) AS tile", *_Member._fields)
        .repartition(SHUFFLE_PARTITIONS.of(spark), "family", "tile")
        .sortWithinPartitions("family", "tile", F.isnull("stretch_no"), "holder")
        .mapInArrow(
            partial(_screen_candidates, likeness), from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )


def _group_by_min_hash(
    query_spans: DataFrame, postings: DataFrame, max_sources: int, seed_words: int
) -> DataFrame:
    """Key query spans by their minimum seed hash (``family``) and add each group's distinct sources."""
    min_hash_sql = "array_min(transform(seeds, seed -> xxhash64(seed))) AS family"
    n_words_sql = (
        f"array_max(wanted_places) - wanted_places[0] + {seed_words} AS n_words"
    )
    span_exprs = "wanted_places[0] AS start_word", n_words_sql
    queries = query_spans.selectExpr(
        min_hash_sql,
        "doc_id AS holder",
        "stretch_no",
        "seeds",
        *span_exprs,
        *_QUERY_COLUMNS,
    )
    query_seeds = (
        queries.selectExpr("family", "explode(seeds) AS seed")
        .repartition("seed")
        .distinct()
    )
    rank = F.dense_rank().over(Window.partitionBy("seed").orderBy("holder"))
    top_postings = (
        postings.withColumn("rank", rank)
        .where(f"rank <= {max_sources}")
        .join(query_seeds, "seed")
    )
    sources = top_postings.groupBy("family", "holder").agg(
        F.expr("min(start_word) AS start_word"),
        F.expr("max(end_word) - min(start_word) AS n_words"),
        F.expr("collect_set(seed) AS seeds"),
        F.expr(f"collect_set(IF(rank = {max_sources}, seed, NULL)) AS last_of"),
    )
    return queries.unionByName(sources, allowMissingColumns=True)


def _screen_candidates(
    likeness: MatchCriteria, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter the candidate sources of each tile. A tile's query spans must precede its sources."""

    def screen_tile(members: Iterable[_Member]) -> Iterator[tuple]:
        queries = []
        for is_source, group in groupby(
            members, lambda member: member.stretch_no is None
        ):
            if not is_source:
                queries = list(group)
                continue
            for index in _build_indexes(group) if queries else ():
                for query in queries:
                    if len(index.earlier(query, index.lasts)):
                        yield query.holder, query.stretch_no, None
                    for source_id in _find_viable_sources(query, index, likeness):
                        yield query.holder, query.stretch_no, source_id

    tiles = groupby(iter_rows(batches), itemgetter(0, 1))
    rows = (
        candidate
        for _, tile in tiles
        for candidate in screen_tile(_Member(*row[2:]) for row in tile)
    )
    return to_record_batches(rows, _CANDIDATE_SCHEMA)


class _InvertedIndex:
    """Inverted index over a batch of source documents, keyed by seed and by word n-gram."""

    def __init__(self, sources: list[_Member]):
        self.ids = np.array([source.holder for source in sources])
        self.listing = defaultdict(list)
        self.lasts = defaultdict(list)
        for source_idx, source in enumerate(sources):
            for postings, seeds in (
                (self.listing, source.seeds),
                (self.lasts, source.last_of),
            ):
                for seed in seeds:
                    postings[seed].append(source_idx)
        self.listing = {
            seed: np.array(indices) for seed, indices in self.listing.items()
        }
        self._texts = [source.codes for source in sources]
        self._entries = {}

    def earlier(self, query: _Member, postings: dict) -> np.ndarray:
        """Return the indices of sources with a lower id that ``postings`` lists for any query seed."""
        has_seed = np.zeros(len(self.ids), bool)
        for seed in postings.keys() & query.seeds:
            has_seed[postings[seed]] = True
        return (has_seed & (self.ids < query.holder)).nonzero()[0]

    def counts(
        self, source_indices: np.ndarray, codes: np.ndarray, n: int
    ) -> np.ndarray:
        """Count how often each source contains each n-gram of ``codes``. May slightly overcount."""
        if n not in self._entries:
            words, word_sources = self._words
            keys = _ngram_keys(words, n)
            self._entries[n] = np.unique(
                keys | word_sources[: len(keys)], return_counts=True
            )
        entries, frequencies = self._entries[n]
        keys, inverse = np.unique(_ngram_keys(codes, n), return_inverse=True)
        starts = entries.searchsorted(keys)
        lengths = entries.searchsorted(keys | _NUMBER_BITS, "right") - starts
        matches = ranges(starts, lengths)
        counts = np.zeros((len(self.ids), len(keys)), np.int32)
        counts[
            entries[matches] & _NUMBER_BITS, np.arange(len(keys)).repeat(lengths)
        ] = frequencies[matches]
        return counts[source_indices].take(inverse, axis=1)

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        lengths = [len(codes) // 4 for codes in self._texts]
        word_sources = np.arange(len(lengths), dtype=np.uint64).repeat(lengths)
        return np.frombuffer(b"".join(self._texts), np.uint32), word_sources


def _ngram_keys(codes: np.ndarray, n: int) -> np.ndarray:
    return mix64(ngram_hashes(codes, n)) & ~_NUMBER_BITS


def _build_indexes(sources: Iterable[_Member]) -> Iterator[_InvertedIndex]:
    buffer, n_bytes = [], 0
    for source in sources:
        buffer.append(source)
        n_bytes += len(source.codes) + 4
        if n_bytes >= _INDEX_BYTES:
            yield _InvertedIndex(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield _InvertedIndex(buffer)


def _find_viable_sources(
    query: _Member, index: _InvertedIndex, likeness: MatchCriteria
) -> Iterator[int]:
    """Yield the ids of sources whose passages could cover a word that no lower-id source covers."""
    candidates = index.earlier(query, index.listing)
    n = likeness.seed_words
    codes = np.frombuffer(query.codes, np.uint32)
    if not len(candidates) or len(codes) < likeness.least_words:
        return
    seed_codes = np.array(query.wanted, np.int16)
    positions = np.array(query.wanted_places)
    requirements = SourceRequirements(
        likeness, seed_codes, positions, positions[:0], 0, query.explained
    )
    min_source_ids = requirements.lowest_sources[positions[0] :]
    positions = positions - positions[0]
    # The positions may come from a longer text with the same id.
    seed_codes = seed_codes[positions + n <= len(codes)]
    positions = positions[positions + n <= len(codes)]
    open_positions = (
        positions[np.isin(seed_codes, query.open_codes)]
        if query.open_codes
        else positions
    )
    chunk_size = _MAX_CELLS // len(codes) + 1
    for indices in (
        candidates[start : start + chunk_size]
        for start in range(0, len(candidates), chunk_size)
    ):
        has_seed = index.counts(indices, codes, n) > 0
        is_viable = has_seed[:, open_positions].any(axis=1) & (
            has_seed.sum(axis=1) >= likeness.least_seeds
        )
        if not is_viable.any():
            continue
        indices = indices[is_viable]
        has_seed = has_seed[is_viable]
        word_counts = index.counts(indices, codes, 1)
        has_bigram = index.counts(indices, codes, 2) > 0
        rows, starts, ends = find_candidate_spans(
            codes, word_counts, has_bigram, has_seed, likeness
        )
        bounds = np.column_stack([starts, ends]).ravel()
        max_source_ids = np.maximum.reduceat(np.append(min_source_ids, 0), bounds)[::2]
        for row in set(rows[index.ids[indices[rows]] <= max_source_ids].tolist()):
            source_id = int(index.ids[indices[row]])
            matched_codes = seed_codes[has_seed[row, positions]]
            if len(
                set(matched_codes.tolist())
            ) >= query.n_wanted and source_id <= requirements.highest_source(
                matched_codes
            ):
                yield source_id


def find_candidate_spans(
    codes: np.ndarray,
    word_counts: np.ndarray,
    has_bigram: np.ndarray,
    has_seed: np.ndarray,
    likeness: MatchCriteria,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the source row, start and end of every span of a text that could contain a passage.

    The matrices have one row per source and one column per position in the text. They record how
    often the source contains that word, and whether it contains the bigram and seed starting there.
    """
    n, (n_sources, n_words) = likeness.seed_words, word_counts.shape
    in_seed = np.zeros(word_counts.shape, bool)
    for shift in range(n):
        in_seed[:, shift : shift + has_seed.shape[1]] |= has_seed
    is_barrier = find_alignment_barriers(
        word_counts > 0, has_bigram, in_seed, likeness.most_gap
    )
    is_barrier[:, 0] = True
    seed_cells = np.flatnonzero(in_seed)
    bounds = np.append(
        seed_cells.searchsorted(np.flatnonzero(is_barrier)), len(seed_cells)
    )
    bounds = bounds[is_new(bounds)]
    rows, starts = np.divmod(seed_cells[bounds[:-1]], n_words)
    ends = seed_cells[bounds[1:] - 1] % n_words + 1

    # A run of one repeated word can match at most as many times as the source contains that word.
    positions = np.arange(n_words)
    run_offsets = positions - np.maximum.accumulate(positions * is_new(codes))
    cumulative_matches = np.zeros((n_sources, n_words + 1), np.int32)
    np.cumsum(run_offsets < word_counts, axis=1, out=cumulative_matches[:, 1:])
    max_matches = (
        cumulative_matches[rows, ends]
        - cumulative_matches[rows, starts - run_offsets[starts]]
    )
    is_viable = (ends - starts >= likeness.least_words) & (
        max_matches >= likeness.least_equal
    )
    return rows[is_viable], starts[is_viable], ends[is_viable]
