"""Similarity thresholds for matching passages, and the bounds they imply on shared seeds."""

from __future__ import annotations

import math
from functools import cache
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tableferry.llm.words import is_new

# An alignment needs this many matching words to extend past an edit, so a passage ends with a seed.
_MAX_SEED_WORDS = 3
_EPSILON = 1e-6


class MatchCriteria(NamedTuple):
    least_words: int
    least_identity: float
    most_gap: int

    @property
    def seed_words(self) -> int:
        """Longest seed length at which every passage retains enough seeds, wherever its edits fall."""
        for n in range(_MAX_SEED_WORDS, 1, -1):
            if self._kept_share(n) * self.least_words - (n - 1) >= self.least_words / 4:
                return n
        return 1

    @property
    def least_seeds(self) -> float:
        """Minimum number of positions at which a passage shares a seed with its source."""
        n = self.seed_words
        return self._kept_share(n) * self.least_words - (n - 1) - _EPSILON

    @property
    def least_equal(self) -> int:
        """Minimum number of words that a passage shares with its source."""
        return max(math.floor(self.least_words * self.least_identity), 1)

    @property
    def edits_per_seed(self) -> float:
        """Minimum edit cost of breaking a seed: a deletion inside it, or else a substitution."""
        return self.least_identity if self.seed_words > 1 else 1

    def stretches(self, positions: np.ndarray, in_source: bool = False) -> list[slice]:
        """Return the slices of ascending seed ``positions`` that are dense enough to form a passage.

        Any passage made of these seeds lies within a single slice. With ``in_source``, a passage
        may be shorter by the number of words inserted in the copy.
        """
        if len(positions) < self.least_seeds:
            return []
        n = self.seed_words
        min_density = self._kept_share(self.seed_words)
        min_words = (
            self.least_words * (self.least_identity if in_source else 1) - _EPSILON
        )
        n_words = int(positions[-1] - positions[0]) + n
        if n_words < min_words:
            return []
        if len(positions) >= min_density * n_words - (n - 1):
            return [slice(0, len(positions))]
        starts = np.arange(len(positions))
        deficit = min_density * positions - starts
        suffix_min = np.minimum.accumulate(deficit[::-1])[::-1]
        stops = np.searchsorted(suffix_min, deficit + n * (1 - min_density) + _EPSILON)
        n_words = positions[stops - 1] + n - positions
        is_viable = (n_words >= min_words) & (stops - starts >= self.least_seeds)
        starts, stops = starts[is_viable], np.maximum.accumulate(stops[is_viable])
        group_starts = np.flatnonzero(starts >= np.append(0, stops)[:-1]).tolist()
        return [
            slice(starts[a], stops[b - 1])
            for a, b in pairwise([*group_starts, len(starts)])
        ]

    def stretches_among(
        self, positions: np.ndarray, in_source: bool = False
    ) -> list[slice]:
        """Like :meth:`stretches`, but ``positions`` may contain duplicates."""
        run_starts = is_new(positions).nonzero()[0]
        spans = self.stretches(positions[run_starts], in_source)
        if len(run_starts) == len(positions):
            return spans
        run_starts = np.append(run_starts, len(positions))
        return [slice(run_starts[span.start], run_starts[span.stop]) for span in spans]

    def most_words(self, n_seeds: np.ndarray) -> np.ndarray:
        """Return an upper bound on the length of a passage with ``n_seeds`` seeds."""
        n = self.seed_words
        return np.ceil((n_seeds + n) / self._kept_share(n)).astype(np.int64)

    def lacking(self, seed_positions: np.ndarray, n_positions: int) -> np.ndarray:
        """Return, per position of a span, how many more seeds a passage covering it would need."""
        return self._least_through(
            self._lack_sums(seed_positions, n_positions)
        ) - self._spare_seeds(n_positions)

    def least_lacking(self, seed_positions: np.ndarray, n_positions: int) -> float:
        """Return the minimum of :meth:`lacking` over all positions."""
        prefix_sums = self._lack_sums(seed_positions, n_positions)
        width = self.least_words - self.seed_words + 1
        deficits = prefix_sums[width:] - np.maximum.accumulate(prefix_sums[:-width])
        return deficits.min(initial=np.inf) - self._spare_seeds(n_positions)

    def excess_edits(self, seed_positions: np.ndarray, n_positions: int) -> np.ndarray:
        """Return, per position, the edits over budget for a passage covering it with only these seeds.

        Each additional seed reduces the excess by at most :attr:`edits_per_seed`.
        """
        padding = self.least_words
        prefix_sums = self._excess_sums(
            seed_positions + padding, n_positions + 2 * padding
        )
        return self._least_through(prefix_sums)[padding:-padding] - self._spare_edits(
            len(prefix_sums)
        )

    def allows(self, seed_positions: np.ndarray, n_extra_seeds: int = 0) -> bool:
        """Check whether ascending ``seed_positions`` plus ``n_extra_seeds`` can meet the edit budget."""
        if len(seed_positions) + n_extra_seeds < self.least_seeds or not len(
            seed_positions
        ):
            return n_extra_seeds >= self.least_seeds
        padding = self.least_words
        width = self.least_words - self.seed_words + 1
        seed_positions = seed_positions + (padding - seed_positions[0])
        prefix_sums = self._excess_sums(
            seed_positions, seed_positions[-1] + 1 + padding
        )
        min_excess = (
            prefix_sums[width:] - np.maximum.accumulate(prefix_sums[:-width])
        ).min()
        return (
            min_excess
            <= self._spare_edits(len(prefix_sums)) + n_extra_seeds * self.edits_per_seed
        )

    def _lack_sums(self, seed_positions: np.ndarray, n_positions: int) -> np.ndarray:
        """Return prefix sums of the seed deficit: seeds required minus seeds present."""
        increments = np.full(n_positions + 1, self._kept_share(self.seed_words), float)
        increments[seed_positions + 1] -= 1
        return increments.cumsum()

    def _spare_seeds(self, n_terms: int) -> float:
        n = self.seed_words
        return (n - 1) * (1 - self._kept_share(n)) + _EPSILON * n_terms

    def _excess_sums(self, seed_positions: np.ndarray, n_positions: int) -> np.ndarray:
        """Return prefix sums of the edits implied by missing seeds, minus the edits allowed.

        Each missing seed was broken by an edit, which it can share only with adjacent missing
        seeds. Scattered seeds, as in the rows of a table, therefore imply more edits than their
        count alone does.
        """
        n = self.seed_words
        is_missing = np.ones(n_positions + 2 * n - 1, np.uint8)
        is_missing[seed_positions + n] = 0
        patterns = is_missing[: n_positions + 1].copy()
        for shift in range(1, 2 * n - 1):
            patterns += patterns + is_missing[shift : shift + n_positions + 1]
        return _excess_edits_by_pattern(n, self.least_identity).take(patterns).cumsum()

    def _spare_edits(self, n_terms: int) -> float:
        """Return the edit allowance for a passage's trailing words, where none of its seeds start."""
        return (self.seed_words - 1) * (1 - self.least_identity) + _EPSILON * n_terms

    def _least_through(self, prefix_sums: np.ndarray) -> np.ndarray:
        """Return, per position, the minimum range sum over all passages that cover it."""
        n_positions = len(prefix_sums) - 1
        width = self.least_words - self.seed_words + 1
        # For each minimum-length window, find the smallest sum of any passage that contains it.
        suffix_min = np.minimum.accumulate(prefix_sums[::-1])[::-1]
        prefix_max = np.maximum.accumulate(prefix_sums)
        window_min = np.full(n_positions + width - 1, np.inf)
        window_min[width - 1 : n_positions] = suffix_min[width:] - prefix_max[:-width]
        return sliding_window_view(window_min, n_positions).min(axis=0)

    def _kept_share(self, seed_words: int) -> float:
        """Return the minimum fraction of intact seeds, as an edit breaks at most ``seed_words``."""
        return 1 - seed_words * (1 - self.least_identity)


@cache
def _excess_edits_by_pattern(n: int, least_identity: float) -> np.ndarray:
    """Build a lookup table of excess edit cost per seed, indexed by the bitmask of nearby missing seeds.

    A substitution breaks ``n`` consecutive seeds. A deletion breaks one fewer, and costs only
    ``least_identity`` of an edit because it lengthens the alignment.
    """

    def min_edit_cost(is_missing: tuple[int, ...]) -> float:
        return min(
            cost / sum(is_missing[start : start + width])
            for width, cost in ((n, 1), (n - 1, least_identity))
            for start in range(n - width, n)
        )

    costs = [
        pattern[n - 1] and min_edit_cost(pattern)
        for pattern in product((0, 1), repeat=2 * n - 1)
    ]
    return np.array(costs) - (1 - least_identity)
