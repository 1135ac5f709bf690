"""Find the passages shared by two texts, wherever their seeds occur in either text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import pairwise

import numpy as np

from tableferry.llm.chaining import (
    Point,
    align,
    bridge_gaps,
    find_collinear_chains,
    find_core_runs,
    lcs_length,
    extract_passages,
)
from tableferry.llm.likeness import MatchCriteria
from tableferry.llm.words import ngram_hashes, is_new

# One anchor aligns a whole run of matching words. Extra anchors at this stride weight it in a chain.
_STRIDE = 8
# A text is treated as periodic if its substrings occur this many times on average.
_PERIODS = 8


class SeedIndexedText:
    """A text's word codes, with its sorted ``seeds`` and their positions (``places``)."""

    def __init__(self, codes: bytes, seed_words: int):
        self.words = memoryview(codes).cast("I")
        self.codes = np.frombuffer(codes, np.uint32)
        self._seed_words = seed_words

    @cached_property
    def places(self) -> np.ndarray:
        return self._seeds_by_place.argsort(kind="stable")

    @cached_property
    def seeds(self) -> np.ndarray:
        return self._seeds_by_place[self.places]

    @cached_property
    def distinct_seeds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct seeds and, per position, the seed's index and count of earlier occurrences."""
        is_first = is_new(self.seeds)
        ranks = is_first.cumsum() - 1
        seed_indices, prior_counts = np.empty((2, len(ranks)), np.int64)
        seed_indices[self.places] = ranks
        prior_counts[self.places] = np.arange(len(ranks)) - is_first.nonzero()[0][ranks]
        return self.seeds[is_first], seed_indices, prior_counts

    @cached_property
    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and end of each run of consecutive identical words."""
        bounds = np.append(is_new(self.codes).nonzero()[0], len(self.codes))
        return bounds[:-1], bounds[1:]

    @cached_property
    def _seeds_by_place(self) -> np.ndarray:
        return ngram_hashes(self.codes, self._seed_words)


def find_shared_passages(
    copy: SeedIndexedText,
    source: SeedIndexedText,
    criteria: MatchCriteria,
    is_covered: np.ndarray,
) -> Iterator[tuple]:
    """Align two texts on their seeds and yield the :func:`extract_passages` results, which may overlap.

    A seed's n-th occurrence in the copy is first paired with its n-th in the source, which covers
    even periodic text in linear time. Seeds still unmatched are then tried against all occurrences.
    Alignment is skipped unless a passage could include a word of the copy that is not yet covered.
    """
    n_words = len(copy.words)
    if n_words >= criteria.least_words and np.array_equal(copy.codes, source.codes):
        if not is_covered.all():
            yield 0, n_words, 0, n_words, 0, 1.0
        return
    has_long_runs = 2 * len(copy.repeats[0]) < n_words
    if has_long_runs and not _may_extend_coverage(copy, source, criteria, is_covered):
        return
    matches = _SeedMatches(copy, source)
    seed_words = criteria.seed_words
    shared_positions = np.flatnonzero(matches.counts)
    segments = [
        shared_positions[bounds] for bounds in criteria.stretches(shared_positions)
    ]
    if all(
        is_covered[positions[0] : positions[-1] + seed_words].all()
        for positions in segments
    ):
        return
    if matches.n_paired() < criteria.least_seeds:
        return
    if matches.are_repetitive(shared_positions) and not _has_enough_word_overlap(
        copy, source, criteria
    ):
        return
    is_periodic = (
        matches.counts[shared_positions].sum() > _PERIODS * len(shared_positions)
        and not has_long_runs
    )
    if is_periodic and _all_windows_dissimilar(copy, source, criteria):
        return
    # Two views of one buffer: a NumPy array for bulk updates and a bytearray for small lookups.
    unmatched_flags = bytearray(len(matches.counts))
    is_unmatched = np.frombuffer(unmatched_flags, bool)
    is_unmatched[np.concatenate(segments)] = True

    def iter_candidate_chains() -> Iterator[list[Point]]:
        anchors = []
        for find_anchors in (matches.in_turn, matches.everywhere):
            if not is_unmatched.any():
                return
            anchors += find_anchors(np.flatnonzero(is_unmatched))
            yield from _split_chains_at_gaps(anchors, criteria)
        # Retry each anchor alone: a chain may have assigned a passage's start to too short a fragment.
        yield from ([anchor] for anchor in sorted(set(anchors)))

    seen_chains = set()
    visited_by_diagonal = defaultdict(int)
    for chain in map(tuple, iter_candidate_chains()):
        if chain in seen_chains or not any(
            1 in unmatched_flags[x : x + _STRIDE] for x, _ in chain
        ):
            continue
        seen_chains.add(chain)
        x, y = chain[0]
        # Each diagonal has a bitmask of the positions that would reproduce an earlier alignment.
        if len(chain) == 1 and visited_by_diagonal[x - y] >> x & 1:
            continue
        runs = align(copy.words, source.words, chain)
        for run in find_core_runs(runs) if len(chain) == 1 else ():
            visited_by_diagonal[run.x - run.y] |= ((1 << run.length) - 1) << run.x
        if runs and runs[-1].x + runs[-1].length - runs[0].x >= criteria.least_words:
            runs = bridge_gaps(copy.words, source.words, runs, criteria.most_gap)
            for passage in extract_passages(runs, *criteria):
                is_unmatched[passage[0] : passage[1] - seed_words + 1] = False
                yield passage


class _SeedMatches:
    """Maps each position in the copy to the source positions that have the same seed."""

    def __init__(self, copy: SeedIndexedText, source: SeedIndexedText):
        self._copy, self._source = copy, source
        seeds, seed_indices, self._turns = copy.distinct_seeds
        offsets = source.seeds.searchsorted(seeds)
        self._firsts = offsets[seed_indices]
        self.counts = (source.seeds.searchsorted(seeds, "right") - offsets)[
            seed_indices
        ]

    def n_paired(self) -> int:
        """Count the copy positions that can be paired one-to-one with source positions."""
        return np.count_nonzero(self._turns < self.counts)

    def are_repetitive(self, xs: np.ndarray) -> bool:
        """Check whether the seeds at ``xs`` mostly repeat in either text, which slows alignment."""
        return (self.counts[xs] + self._turns[xs]).sum() > 2 * len(xs)

    def in_turn(self, xs: np.ndarray) -> Iterator[Point]:
        """Yield anchors pairing each seed's n-th occurrences, wrapping around if the source has fewer."""
        ys = self._source.places[self._firsts[xs] + self._turns[xs] % self.counts[xs]]
        is_run_start = (np.diff(xs, prepend=-2) != 1) | (np.diff(ys, prepend=-2) != 1)
        is_anchor = is_run_start | (xs % _STRIDE == 0)
        return zip(xs[is_anchor].tolist(), ys[is_anchor].tolist())

    def everywhere(self, xs: np.ndarray) -> Iterator[Point]:
        """Yield anchors along every run of matching words that passes through a position in ``xs``."""
        copy_words = self._copy.words
        source_words = self._source.words

        @cache
        def group_by_previous_word(
            offset: int, count: int
        ) -> dict[int | None, list[int]]:
            groups = defaultdict(list)
            for y in self._source.places[offset : offset + count].tolist():
                groups[source_words[y - 1] if y else None].append(y)
            return groups

        for prev_x, x in pairwise([-2, *xs.tolist()]):
            for prev_word, ys in group_by_previous_word(
                self._firsts[x], self.counts[x]
            ).items():
                if (
                    prev_x != x - 1
                    or prev_word != copy_words[x - 1]
                    or x % _STRIDE == 0
                ):
                    yield from ((x, y) for y in ys)


def _may_extend_coverage(
    copy: SeedIndexedText,
    source: SeedIndexedText,
    criteria: MatchCriteria,
    is_covered: np.ndarray,
) -> bool:
    """Check whether the source has enough matching words for a passage with an uncovered word.

    This takes one step per run in the copy's ``repeats``, regardless of length, and needs no seeds.
    """
    (starts, ends), sorted_source_codes = copy.repeats, np.sort(source.codes)
    words = copy.codes[starts]
    source_counts = sorted_source_codes.searchsorted(
        words, "right"
    ) - sorted_source_codes.searchsorted(words)
    shared_runs = source_counts.nonzero()[0]
    starts, ends = starts[shared_runs], ends[shared_runs]
    match_counts = np.minimum(ends - starts, source_counts[shared_runs]).tolist()
    split_points = (starts[1:] - ends[:-1] > criteria.most_gap).nonzero()[0] + 1
    return any(
        sum(match_counts[first:stop]) >= criteria.least_equal
        and ends[stop - 1] - starts[first] >= criteria.least_words
        and not is_covered[starts[first] : ends[stop - 1]].all()
        for first, stop in pairwise([0, *split_points.tolist(), len(shared_runs)])
    )


def _has_enough_word_overlap(
    copy: SeedIndexedText, source: SeedIndexedText, criteria: MatchCriteria
) -> bool:
    """Check whether a region of each text shares enough words with the other, within the gap limit."""
    min_matches = criteria.least_equal

    def iter_shared_regions(
        words: np.ndarray, other_words: np.ndarray
    ) -> Iterator[np.ndarray]:
        other_words = np.sort(other_words)
        positions = (
            other_words.take(other_words.searchsorted(words), mode="clip") == words
        ).nonzero()[0]
        split_points = (
            positions[1:] - positions[:-1] > criteria.most_gap + 1
        ).nonzero()[0] + 1
        for start, stop in pairwise([0, *split_points.tolist(), len(positions)]):
            if stop - start >= min_matches:
                yield words[positions[start] : positions[stop - 1] + 1]

    def may_align(copy_region: list[int], source_region: list[int]) -> bool:
        if len(copy_region) < criteria.least_words:
            return False
        # A single repeated word aligns without edits, up to the length of the shorter side.
        if len({*copy_region, *source_region}) == 1:
            return len(source_region) >= criteria.least_words
        return lcs_length(copy_region, source_region) >= min_matches

    copy_codes = copy.codes
    source_codes = source.codes
    return any(
        may_align(copy_region.tolist(), source_region.tolist())
        for outer_region in iter_shared_regions(copy_codes, source_codes)
        for source_region in iter_shared_regions(source_codes, outer_region)
        for copy_region in iter_shared_regions(outer_region, source_region)
    )


def _all_windows_dissimilar(
    copy: SeedIndexedText, source: SeedIndexedText, criteria: MatchCriteria
) -> bool:
    """Check whether the copy has few distinct windows and none is similar enough to the source.

    Every passage contains a window under twice the minimum length that is at least as similar. A
    repeated line can therefore be ruled out once instead of being aligned at every occurrence.
    """
    min_words = criteria.least_words
    min_identity = criteria.least_identity
    codes = copy.codes
    windows = set()
    for start in range(len(codes) - min_words + 1):
        windows.add(codes[start : start + 2 * min_words - 1].tobytes())
        if len(windows) > min_words + len(codes) / _PERIODS:
            return False
    # Matches and edits are weighted so that an alignment at the minimum identity scores 0.
    gap_penalties = min_identity * np.arange(len(source.codes) + 1)
    for window in windows:
        words = np.frombuffer(window, np.uint32)
        scores = np.full(len(gap_penalties), 1e-6)
        for n_words, word in enumerate(words, 1):
            diagonal_scores = scores[:-1] + (source.codes == word)
            np.maximum(scores[1:], diagonal_scores, out=scores[1:])
            scores = (
                np.maximum.accumulate(scores + gap_penalties)
                - gap_penalties
                - min_identity
            )
            best_score = scores.max()
            if best_score >= 0 and n_words >= min_words:
                return False
            if best_score + (len(words) - n_words) * (1 - min_identity) < 0:
                break
    return True


def _split_chains_at_gaps(
    anchors: list[Point], criteria: MatchCriteria
) -> Iterator[list[Point]]:
    """Chain the anchors, splitting each chain at gaps wider than a passage allows."""
    max_distance = criteria.most_gap + criteria.seed_words + _STRIDE
    if all(
        0 < x - prev_x < max_distance and 0 < y - prev_y < max_distance
        for (prev_x, prev_y), (x, y) in pairwise(anchors)
    ):
        yield anchors
        return
    # An isolated anchor still chains to one less than a passage length ahead in both texts.
    for chain in find_collinear_chains(
        anchors, 0.5 / max(criteria.least_words, max_distance)
    ):
        distances = (
            max(x - prev_x, y - prev_y) for (prev_x, prev_y), (x, y) in pairwise(chain)
        )
        split_points = [
            index
            for index, distance in enumerate(distances, 1)
            if distance > max_distance
        ]
        yield from (
            chain[start:stop]
            for start, stop in pairwise([0, *split_points, len(chain)])
        )
