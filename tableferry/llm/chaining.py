"""Executor-side seed chaining and seed-and-extend alignment for pairs of texts."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

Point = tuple[int, int]

# Edit penalty (a match scores 1) and X-drop threshold (the maximum drop below the best score).
_EDIT_COST, _MOST_DROP = 2, 10
# An extension therefore stops unless the next match is within this many words in both texts.
_MAX_LOOKAHEAD = _MOST_DROP // _EDIT_COST + 1


class MatchRun(NamedTuple):
    """A run of ``length`` matching words, starting at ``x`` in the copy and ``y`` in the source."""

    x: int
    y: int
    length: int


class _PrefixMaxTree:
    """A Fenwick tree that answers prefix-maximum queries in logarithmic time."""

    def __init__(self, n_ranks: int):
        self._nodes = [(-math.inf, -1)] * (n_ranks + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        node = rank + 1
        while node < len(self._nodes) and self._nodes[node] < entry:
            self._nodes[node] = entry
            node += node & -node

    def best_below(self, rank: int) -> tuple[float, int]:
        best = self._nodes[0]
        while rank:
            best = max(best, self._nodes[rank])
            rank &= rank - 1
        return best


def find_collinear_chains(
    anchors: Sequence[Point], gap_cost: float
) -> Iterator[list[Point]]:
    """Partition the anchors into chains that increase in both texts, yielding the best first.

    A chain scores 1 per anchor, minus ``gap_cost`` per word that it advances in either text. This
    cost decomposes into one term per gap endpoint, so an anchor's best predecessor is a prefix
    maximum over the source positions of the anchors to its left.
    """
    sorted_anchors = sorted(set(anchors), key=lambda anchor: (anchor[0], -anchor[1]))
    ranks = {y: rank for rank, y in enumerate(sorted({y for _, y in sorted_anchors}))}
    tree = _PrefixMaxTree(len(ranks))
    scores = []
    predecessors = []
    for index, (x, y) in enumerate(sorted_anchors):
        prefix_max, predecessor = tree.best_below(ranks[y])
        prefix_score = prefix_max - gap_cost * (x + y)
        scores.append(1 + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else None)
        tree.offer(ranks[y], (scores[index] + gap_cost * (x + y), index))

    unassigned = set(range(len(sorted_anchors)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(sorted_anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    copy: Sequence[int], source: Sequence[int], chain: Sequence[Point]
) -> list[MatchRun]:
    """Return the match runs found by extending each uncovered anchor in both directions."""
    runs, aligned_end = [], 0
    for x, y in chain:
        if x >= aligned_end and x < len(copy) and y < len(source):
            backward_runs = _xdrop_extend(copy[aligned_end:x][::-1], source[:y][::-1])
            runs += [
                MatchRun(x - a - n, y - b - n, n) for a, b, n in reversed(backward_runs)
            ]
            runs += [
                MatchRun(x + a, y + b, n)
                for a, b, n in _xdrop_extend(copy[x:], source[y:])
            ]
            aligned_end = runs[-1].x + runs[-1].length if runs else 0
    return runs


def find_core_runs(alignment: list[MatchRun]) -> list[MatchRun]:
    """Return the runs from which the best-scoring extension reaches both ends of the alignment."""
    gap_costs = [
        _EDIT_COST * _count_gap_edits(left, right)
        for left, right in pairwise(alignment)
    ]

    def count_runs_reaching_start(runs: list[MatchRun], costs: list[float]) -> int:
        scores = accumulate(run.length - cost for run, cost in zip(runs, costs))
        return next(
            (count for count, score in enumerate(scores, 1) if score <= 0), len(runs)
        )

    start = len(alignment) - count_runs_reaching_start(alignment[::-1], gap_costs[::-1])
    return alignment[start : count_runs_reaching_start(alignment, gap_costs)]


def find_alignment_barriers(
    has_word: np.ndarray, has_pair: np.ndarray, in_seed: np.ndarray, max_gap: int
) -> np.ndarray:
    """Flag, per source and copy position, the start of each window that no alignment can cross.

    Gaps between seeds are only bridged up to ``max_gap`` words. A window of ``max_gap + 1`` words
    with no seed must therefore be covered by an extension, which terminates if too many of the
    window's words and bigrams are missing from the source.
    """

    def rolling_sum(values: np.ndarray, width: int) -> np.ndarray:
        prefix_sums = np.zeros((len(values), values.shape[1] + 1), np.int32)
        np.cumsum(values, axis=1, out=prefix_sums[:, 1:])
        return prefix_sums[:, width:] - prefix_sums[:, : prefix_sums.shape[1] - width]

    is_barrier = np.zeros(has_word.shape, bool)
    n_windows = has_word.shape[1] - max_gap
    if n_windows > 0:
        # Each word is scored twice, once with each neighbour. A missing bigram costs an edit.
        word_scores = np.where(has_word, np.int8(1), np.int8(-_EDIT_COST))
        bigram_scores = np.where(
            has_pair,
            2,
            np.minimum(word_scores[:, :-1] + word_scores[:, 1:], 1 - _EDIT_COST),
        )
        doubled_scores = (
            word_scores[:, :n_windows]
            + rolling_sum(bigram_scores, max_gap)
            + word_scores[:, max_gap:]
        )
        is_barrier[:, :n_windows] = (doubled_scores < -2 * _MOST_DROP) & (
            rolling_sum(in_seed, max_gap + 1) == 0
        )
    return is_barrier


def lcs_length(copy: Sequence[int], source: Sequence[int]) -> int:
    """Return the longest common subsequence length, computed bit-parallel over the source words."""
    position_masks = defaultdict(int)
    for y, word in enumerate(source):
        position_masks[word] |= 1 << y
    unmatched = full_mask = (1 << len(source)) - 1
    for word in copy:
        matched = unmatched & position_masks[word]
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(source) - unmatched.bit_count()


def bridge_gaps(
    copy: Sequence[int], source: Sequence[int], alignment: list[MatchRun], max_gap: int
) -> list[MatchRun]:
    """Add the matching words inside short gaps to the alignment, so they don't count as edits."""
    runs = alignment[:1]
    for left, right in pairwise(alignment):
        if 1 < _count_gap_edits(left, right) <= max_gap:
            x, y = left.x + left.length, left.y + left.length
            matches = _align_matching_words(copy[x : right.x], source[y : right.y])
            runs += [MatchRun(x + a, y + b, 1) for a, b in matches]
        runs.append(right)
    return runs


def extract_passages(
    alignment: list[MatchRun], min_words: int, min_identity: float, max_gap: int
) -> Iterator[tuple[int, int, int, int, int, float]]:
    """Split an alignment at its widest gaps until each segment meets the identity and gap limits.

    Yields ``(copy_start, copy_end, source_start, source_end, n_edits, identity)`` for each segment
    that spans at least ``min_words`` words of the copy.
    """
    pending = [alignment] if alignment else []
    while pending:
        runs = pending.pop()
        first, last = runs[0], runs[-1]
        if last.x + last.length - first.x < min_words:
            continue
        gaps = [_count_gap_edits(left, right) for left, right in pairwise(runs)]
        n_matches = sum(run.length for run in runs)
        n_edits = sum(gaps)
        identity, widest_gap = n_matches / (n_matches + n_edits), max(gaps, default=0)
        if identity >= min_identity and widest_gap <= max_gap:
            yield first.x, last.x + last.length, first.y, last.y + last.length, n_edits, identity
        else:
            splits = [
                i for i, gap in enumerate(gaps, 1) if gap == widest_gap or gap > max_gap
            ]
            pending += [
                runs[start:stop] for start, stop in pairwise([0, *splits, len(runs)])
            ]


def _count_gap_edits(left: MatchRun, right: MatchRun) -> float:
    gap_lengths = right.x - left.x - left.length, right.y - left.y - left.length
    return max(gap_lengths) if min(gap_lengths) >= 0 else math.inf


def _align_matching_words(
    copy: Sequence[int], source: Sequence[int]
) -> tuple[Point, ...]:
    """Return the matched positions in a minimum-edit-distance alignment of two short texts.

    Ties are broken in favour of more matches.
    """
    if set(copy).isdisjoint(source):
        return ()
    row = [(-y, 0, ()) for y in range(len(source) + 1)]
    for x, copy_word in enumerate(copy):
        prev_row, row = row, [(-x - 1, 0, ())]
        for y, source_word in enumerate(source):
            if copy_word == source_word:
                score, n_matches, points = prev_row[y]
                row.append((score, n_matches + 1, (*points, (x, y))))
            else:
                score, n_matches, points = max(prev_row[y], prev_row[y + 1], row[y])
                row.append((score - 1, n_matches, points))
    return row[-1][2]


def _xdrop_extend(
    copy: Sequence[int], source: Sequence[int]
) -> list[tuple[int, int, int]]:
    """Return the match runs of the best-scoring prefix alignment, using greedy X-drop extension.

    After each edit, only the furthest-reaching path on each diagonal is kept. A path is a linked
    list of ``(score, last run, parent path)`` tuples.
    """
    n_copy, n_source = len(copy), len(source)
    best = (0, (0, 0, 0), None)
    frontier = {0: (0, 0, 0, None)}
    while frontier:
        next_frontier = {}
        for x, y, score, parent in frontier.values():
            length = 0
            max_length = min(n_copy - x, n_source - y)
            while length < max_length and copy[x + length] == source[y + length]:
                length += 1
            score += length
            path = (score, (x, y, length), parent) if length else parent
            if score > best[0]:
                best = path
            if length < max_length and score - _EDIT_COST >= best[0] - _MOST_DROP:
                x, y = x + length, y + length
                is_only_path = len(frontier) == 1
                if is_only_path and set(copy[x : x + _MAX_LOOKAHEAD]).isdisjoint(
                    source[y : y + _MAX_LOOKAHEAD]
                ):
                    break
                for a, b in ((x + 1, y + 1), (x + 1, y), (x, y + 1)):
                    if a - b not in next_frontier or next_frontier[a - b][0] < a:
                        next_frontier[a - b] = (a, b, score - _EDIT_COST, path)
        frontier = next_frontier
    runs = []
    while best and best[1][2]:
        runs.append(best[1])
        best = best[2]
    return runs[::-1]
