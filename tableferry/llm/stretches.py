"""Find document segments that may contain a duplicate passage, and their candidate sources."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tableferry.llm.likeness import MatchCriteria
from tableferry.llm.rows import to_record_batches, iter_rows
from tableferry.llm.shared_seeds import (
    FREQUENT_SEED_THRESHOLD,
    SharedSeeds,
    iter_document_seeds,
    group_indices_by_key,
)
from tableferry.llm.words import is_new

# A source listed at this many positions of a segment or more is evaluated on those exact positions.
_MANY_POSITIONS_THRESHOLD = 5
_ANY_SOURCE_ID = (1 << 63) - 1

SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "stretch_no": pa.int32(),
        "open_spans": pa.list_(pa.list_(pa.int32())),
        **dict.fromkeys(["first_sources", "sources", "seeds"], pa.list_(pa.int64())),
        "wanted": pa.list_(pa.int16()),
        "n_wanted": pa.int32(),
        "wanted_places": pa.list_(pa.int32()),
        "n_rare": pa.int32(),
        "known_places": pa.list_(pa.int32()),
        "held": pa.list_(pa.int16()),
        **dict.fromkeys(["start_word", "end_word"], pa.int32()),
    }
)
# The source id, start and end of each passage already matched in the document.
_EXPLAINED_FIELD = pa.field("explained", pa.list_(pa.list_(pa.int64())))
UNRESOLVED_SEGMENT_SCHEMA = pa.schema(
    [*SEGMENT_SCHEMA, _EXPLAINED_FIELD, ("open_codes", pa.list_(pa.int16()))]
)
REQUIREMENT_COLUMNS = ["wanted_places", "known_places", "n_rare", "explained"]


class Segment(NamedTuple):
    """Word spans to match, and their candidate source documents.

    The candidates are ``first_sources`` (each the first document to contain one of the seeds), the
    remaining ``sources``, and any document that also lists one of the frequent ``seeds``. A source's
    ``held`` codes must include at least ``n_wanted`` of ``wanted``, the short codes of the frequent
    seeds at ``wanted_places``. Apart from these, a passage can contain only the seeds at
    ``known_places``, or at most ``n_rare`` others. When used as a source for other segments that
    list its ``seeds``, the segment runs from ``start_word`` to ``end_word`` (exclusive).
    """

    open_spans: Sequence = ()
    first_sources: Sequence = ()
    sources: Sequence = ()
    seeds: Sequence = ()
    wanted: Sequence = ()
    n_wanted: int = 0
    wanted_places: Sequence = ()
    n_rare: int = 0
    known_places: Sequence = ()
    held: Sequence = ()
    start_word: int = 0
    end_word: int = 0


def find_stretches(
    likeness: MatchCriteria, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's segments. The first only lists the seed codes it contains as a source."""

    def iter_segments(doc_seeds: SharedSeeds) -> Iterator[Segment]:
        frequent_seeds = doc_seeds.seeds[doc_seeds.levels >= FREQUENT_SEED_THRESHOLD]
        yield Segment(
            held=_deduplicate_sorted(np.sort(frequent_seeds.astype(np.int16)))
        )
        yield from _rare_seed_segments(likeness, doc_seeds)
        yield from _frequent_seed_segments(likeness, doc_seeds)

    documents = iter_document_seeds(batches, likeness)
    rows = (
        (doc_id, index, *segment)
        for doc_id, doc_seeds in documents
        for index, segment in enumerate(iter_segments(doc_seeds))
    )
    return to_record_batches(rows, SEGMENT_SCHEMA)


def still_open(
    seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the segments whose ``open_spans`` contain a word that no ``explained`` passage covers.

    If ``open_codes`` is non-empty, only a source containing one of those codes can cover such a word.
    """
    for batch in batches:
        is_unresolved, unresolved_codes = [], []
        rows = iter_rows(
            [batch.select(["open_spans", "explained", "n_wanted", "n_rare"])]
        )
        for row_index, (spans, matched_passages, n_required, n_rare) in enumerate(rows):
            is_uncovered = np.ones(spans[-1][1], bool)
            for _, start, end in matched_passages or []:
                is_uncovered[start:end] = False
            uncovered_flags = is_uncovered.tobytes()
            is_unresolved.append(
                any(1 in uncovered_flags[start:end] for start, end in spans)
            )
            if is_unresolved[-1] and (n_rare or not n_required):
                unresolved_codes.append([])
            elif is_unresolved[-1]:
                wanted_codes, positions = (
                    batch[name][row_index].as_py()
                    for name in ("wanted", "wanted_places")
                )
                covered = {
                    pos
                    for pos in positions
                    if 1 not in uncovered_flags[pos : pos + seed_words]
                }
                # A passage can include an uncovered word between two covered seeds as an edit.
                has_interior_gap = (
                    covered and 1 in uncovered_flags[min(covered) : max(covered)]
                )
                codes = {
                    code
                    for code, pos in zip(wanted_codes, positions)
                    if pos not in covered
                }
                unresolved_codes.append([] if has_interior_gap else [*codes])
        unresolved_batch = batch.select(UNRESOLVED_SEGMENT_SCHEMA.names[:-1]).filter(
            pa.array(is_unresolved, pa.bool_())
        )
        yield pa.record_batch(
            [*unresolved_batch.columns, unresolved_codes], UNRESOLVED_SEGMENT_SCHEMA
        )


def fitting_sources(
    likeness: MatchCriteria, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep sources whose ``codes`` could form a passage with a word that no lower source id covers.

    Each segment's row, with all its wanted ``codes``, must directly precede its source rows.
    """
    for batch in batches:
        is_candidate = np.zeros(len(batch), bool)
        all_codes = batch["codes"].values.to_numpy()
        code_bounds = pairwise(batch["codes"].offsets.to_pylist())
        for row_index, source_id in enumerate(batch["source_doc_id"].to_pylist()):
            codes = all_codes[slice(*next(code_bounds))]
            if source_id is None:
                *positions, n_rare, matched_passages = (
                    batch[name][row_index] for name in REQUIREMENT_COLUMNS
                )
                positions = (scalar.values.to_numpy() for scalar in positions)
                requirements = SourceRequirements(
                    likeness,
                    codes,
                    *positions,
                    n_rare.as_py(),
                    matched_passages.as_py(),
                )
            else:
                is_candidate[row_index] = source_id <= requirements.highest_source(
                    codes
                )
        yield batch.select(["doc_id", "source_doc_id"]).filter(is_candidate)


class SourceRequirements:
    """A segment's remaining requirements for a source. Results are cached by the source's codes."""

    def __init__(
        self,
        likeness: MatchCriteria,
        wanted: np.ndarray,
        wanted_places: np.ndarray,
        known_places: np.ndarray,
        n_rare: int,
        matched_passages: list[list[int]] | None,
    ):
        self._likeness = likeness
        self._wanted = wanted
        self._n_rare = n_rare
        self._places = wanted_places
        self._known = known_places
        end = max(self._places[-1], self._known.max(initial=0)) + likeness.seed_words
        self.lowest_sources = np.full(end, _ANY_SOURCE_ID)
        self._verdicts = {}
        for source_id, start, stop in sorted(matched_passages or [], reverse=True):
            self.lowest_sources[start:stop] = source_id

    def highest_source(self, codes: np.ndarray) -> float:
        """Return an upper bound on the id of a source that can add coverage with only these codes."""
        if (key := codes.tobytes()) not in self._verdicts:
            is_present = np.zeros(1 << 16, bool)
            is_present[codes] = True
            self._verdicts[key] = self._judge(self._places[is_present[self._wanted]])
        return self._verdicts[key]

    def _judge(self, matched_positions: np.ndarray) -> float:
        likeness = self._likeness
        positions = np.sort(np.append(matched_positions, self._known))
        if self._n_rare:
            return (
                _ANY_SOURCE_ID
                if likeness.allows(positions, self._n_rare)
                else -math.inf
            )
        max_source_id = -math.inf
        for group in (
            positions[bounds] for bounds in likeness.stretches_among(positions)
        ):
            source_id = int(
                self.lowest_sources[group[0] : group[-1] + likeness.seed_words].max()
            )
            if source_id > max_source_id and likeness.allows(group):
                max_source_id = source_id
        return max_source_id


def _rare_seed_segments(
    likeness: MatchCriteria, doc_seeds: SharedSeeds
) -> Iterator[Segment]:
    """Yield segments for listed sources that could match, assuming they contain the frequent seeds."""
    offsets = np.append(0, doc_seeds.n_named.cumsum())
    for indices in _find_dense_seed_groups(likeness, doc_seeds, doc_seeds.n_named > 0):
        region = slice(indices[0], indices[-1] + 1)
        source_ids = doc_seeds.named[offsets[region.start] : offsets[region.stop]]
        yield from _group_sources_by_segment(
            likeness,
            SharedSeeds(*(column[region] for column in doc_seeds[:-1]), source_ids),
        )


def _group_sources_by_segment(
    likeness: MatchCriteria, region_seeds: SharedSeeds
) -> Iterator[Segment]:
    """Yield the segments of one dense region, grouping sources that match it in the same way."""
    positions, levels, seeds, source_counts, source_ids = region_seeds
    is_frequent = (levels >= FREQUENT_SEED_THRESHOLD) & (source_counts > 0)
    frequent_positions = positions[is_frequent]
    wanted_codes = seeds[is_frequent].astype(np.int16)
    frequent_layout = (
        frequent_positions - positions[0],
        positions[-1] + 1 - positions[0],
    )
    # Exit early: most regions are dense by chance, with no source listed often enough for a passage.
    min_hits = math.ceil(
        min(max(likeness.least_lacking(*frequent_layout), 1), len(source_ids))
    )
    sorted_ids = np.sort(source_ids)
    if not (
        sorted_ids[min_hits - 1 :] == sorted_ids[: len(sorted_ids) - min_hits + 1]
    ).any():
        return

    seed_indices = np.arange(len(positions)).repeat(source_counts)
    offsets = source_counts.cumsum() - source_counts
    first_ids = set(source_ids[offsets[source_counts > 0]].tolist())
    frequent_first_ids = source_ids[offsets[is_frequent]]
    seed_indices = seed_indices[source_ids.argsort(kind="stable")]
    starts = is_new(sorted_ids).nonzero()[0]
    counts = sorted_ids.searchsorted(sorted_ids[starts], "right") - starts

    has_many_hits = counts >= max(_MANY_POSITIONS_THRESHOLD, min_hits)
    sources_by_positions = {}
    for start, count in zip(
        starts[has_many_hits].tolist(), counts[has_many_hits].tolist()
    ):
        source_id = int(sorted_ids[start])
        known_positions = positions[seed_indices[start : start + count]]
        key = (
            known_positions.tobytes(),
            frequent_positions[frequent_first_ids < source_id].tobytes(),
        )
        sources_by_positions.setdefault(key, set()).add(source_id)
    for key, sources in sources_by_positions.items():
        known_positions, assumed_positions = (
            np.frombuffer(buffer, positions.dtype) for buffer in key
        )
        if spans := _find_dense_spans(
            likeness, np.sort(np.append(known_positions, assumed_positions)), positions
        ):
            segment = Segment(spans, [*sources & first_ids], [*sources - first_ids])
            window = slice(
                *frequent_positions.searchsorted([spans[0][0], spans[-1][1]])
            )
            if segment.sources and window.start < window.stop:
                segment = segment._replace(
                    wanted=wanted_codes[window],
                    wanted_places=frequent_positions[window].astype(np.int32),
                    known_places=known_positions.astype(np.int32),
                )
            yield segment

    if (
        min_hits >= _MANY_POSITIONS_THRESHOLD
        or len(wanted_codes) + _MANY_POSITIONS_THRESHOLD <= likeness.least_seeds
    ):
        return
    n_hits = counts.repeat(counts)
    has_few_hits = (
        (levels[seed_indices] < FREQUENT_SEED_THRESHOLD)
        & (n_hits < _MANY_POSITIONS_THRESHOLD)
        & (n_hits >= min_hits)
    )
    if has_few_hits.any():
        relative_positions = positions[seed_indices[has_few_hits]] - positions[0]
        n_hits = n_hits[has_few_hits]
        is_candidate = likeness.lacking(*frequent_layout)[relative_positions] <= n_hits
        if is_candidate.any():
            is_candidate &= (
                likeness.excess_edits(*frequent_layout)[relative_positions]
                <= n_hits * likeness.edits_per_seed
            )
        if sources := set(sorted_ids[has_few_hits][is_candidate].tolist()):
            spans = _positions_to_spans(positions, likeness.seed_words)
            n_rare = int(n_hits[is_candidate].max())
            n_required = _min_distinct_codes(
                wanted_codes, likeness.least_seeds - n_rare
            )
            requirements = (
                wanted_codes,
                n_required,
                frequent_positions.astype(np.int32),
                n_rare,
            )
            yield Segment(
                spans, [*sources & first_ids], [*sources - first_ids], (), *requirements
            )


def _frequent_seed_segments(
    likeness: MatchCriteria, doc_seeds: SharedSeeds
) -> Iterator[Segment]:
    """For each frequency level, yield segments where seeds at or above it could form a passage.

    A segment lists only the seeds at exactly that level. Both sides of a passage therefore list its
    rarest seed, while a frequent line is listed only among seeds that are at least as frequent. A
    segment that can only act as a source has no open spans.
    """
    positions, levels, seeds, source_counts, _ = doc_seeds
    for level in sorted(set(levels[levels >= FREQUENT_SEED_THRESHOLD].tolist())):
        dense_groups = _find_dense_seed_groups(
            likeness, doc_seeds, levels >= level, in_source=True
        )
        if not dense_groups:
            return
        for indices in dense_groups:
            level_seeds = indices[levels[indices] == level]
            duplicate_indices = indices[source_counts[indices] > 0]
            if not len(level_seeds):
                continue
            level_seeds, duplicate_positions = (
                _deduplicate_sorted(np.sort(seeds[level_seeds])),
                positions[duplicate_indices],
            )
            first, last = positions[indices[[0, -1]]].tolist()
            source_bounds = {
                "start_word": first,
                "end_word": last + likeness.seed_words,
            }
            if not (
                spans := _find_dense_spans(
                    likeness, duplicate_positions, positions[indices]
                )
            ):
                yield Segment(seeds=level_seeds, **source_bounds)
                continue
            wanted_codes = seeds[duplicate_indices].astype(np.int16)
            n_required = _min_distinct_codes(wanted_codes, likeness.least_seeds)
            positions_per_code = (
                (
                    duplicate_positions[group]
                    for group in group_indices_by_key(wanted_codes)
                )
                if n_required == 1
                else ()
            )
            if not any(map(likeness.stretches_among, positions_per_code)):
                n_required = max(n_required, 2)
            requirements = (
                wanted_codes,
                n_required,
                duplicate_positions.astype(np.int32),
            )
            yield Segment(spans, (), (), level_seeds, *requirements, **source_bounds)


def _find_dense_seed_groups(
    likeness: MatchCriteria,
    doc_seeds: SharedSeeds,
    mask: np.ndarray,
    in_source: bool = False,
) -> list[np.ndarray]:
    """Return the indices of the seeds selected by ``mask``, grouped by dense segment."""
    indices = mask.nonzero()[0]
    return [
        indices[bounds]
        for bounds in likeness.stretches_among(doc_seeds.places[indices], in_source)
    ]


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[is_new(sorted_values)]


def _find_dense_spans(
    likeness: MatchCriteria, match_positions: np.ndarray, positions: np.ndarray
) -> list[list[int]]:
    """Return the spans of the seeds at ``positions`` where ``match_positions`` could form a passage."""
    match_positions, seed_words = (
        _deduplicate_sorted(match_positions),
        likeness.seed_words,
    )

    def has_contiguous_run(group: np.ndarray) -> bool:
        shifted = group[likeness.least_words - seed_words :]
        return (
            shifted - group[: len(shifted)] == likeness.least_words - seed_words
        ).any()

    groups = (match_positions[bounds] for bounds in likeness.stretches(match_positions))
    valid_groups = (
        group for group in groups if has_contiguous_run(group) or likeness.allows(group)
    )
    intervals = ([group[0], group[-1] + 1] for group in valid_groups)
    return [
        span
        for interval in intervals
        for span in _positions_to_spans(
            positions[slice(*positions.searchsorted(interval))], seed_words
        )
    ]


def _positions_to_spans(positions: np.ndarray, seed_words: int) -> list[list[int]]:
    """Merge the seeds at these ascending positions into the word spans they cover."""
    gap_indices = np.flatnonzero(positions[1:] - positions[:-1] > seed_words)
    starts = [int(positions[0]), *positions[gap_indices + 1].tolist()]
    ends = [*positions[gap_indices].tolist(), int(positions[-1])]
    return [[start, end + seed_words] for start, end in zip(starts, ends)]


def _min_distinct_codes(codes: np.ndarray, n_positions: float) -> int:
    """Return the minimum number of distinct codes needed to cover ``n_positions`` positions."""
    cumulative_counts = np.sort(np.unique(codes, return_counts=True)[1])[::-1].cumsum()
    return (
        int(cumulative_counts.searchsorted(n_positions)) + 1 if n_positions > 0 else 0
    )
