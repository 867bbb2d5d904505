"""An R-tree over count vectors that finds candidate sets for a set similarity search.

Each set's elements are hashed into a fixed number of buckets, and the bucket counts form its coordinates. The
overlap of two sets is at most the sum of their element-wise minima. The same sum against the upper corner of a
node's bounding box is an upper bound for every set under that node, so entire subtrees can be pruned.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from finclose.llm.arrays import concat_ranges

_FAN_OUT = 8
_PAIRS_PER_BATCH = 2**14


class Points(NamedTuple):
    """Sets represented as points, with one array element or row per set."""

    cell: np.ndarray
    """Only sets in the same cell are compared."""
    component: np.ndarray
    """Sets in the same component are not compared."""
    size: np.ndarray
    reach: np.ndarray
    """A known upper bound on the set's overlap with any other set."""
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> "Points":
        return Points(*(values[indices] for values in self))


def is_similar(overlap, size_sum, threshold: Fraction):
    """Return whether the overlap and combined set size meet the Jaccard threshold, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class CountTree:
    """A bulk-loaded R-tree. Each level holds its bounding boxes' lower and upper corners; level 0 holds the points."""

    def __init__(self, points: Points):
        self._order = np.lexsort(
            (points.counts[:, 0], points.size, points.component, points.cell)
        )
        lower = upper = points.take(self._order)
        self._levels = [(lower, upper)]
        while len(lower.cell) > 1:
            starts = np.arange(0, len(lower.cell), _FAN_OUT)
            lower = Points(*(np.minimum.reduceat(values, starts) for values in lower))
            upper = Points(*(np.maximum.reduceat(values, starts) for values in upper))
            self._levels.append((lower, upper))

    def search(
        self, probes: Points, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe and point indices of candidate pairs, in bounded batches."""
        all_probe_ids = np.arange(len(probes.cell) if len(self._order) else 0)
        stack = [(len(self._levels) - 1, all_probe_ids, np.zeros_like(all_probe_ids))]
        while stack:
            level, probe_ids, nodes = stack.pop()
            probe_ids, nodes = self._survivors(
                level, probes, probe_ids, nodes, threshold
            )
            if level == 0:
                yield probe_ids, self._order[nodes]
                continue
            child_counts = np.minimum(
                len(self._levels[level - 1][0].cell) - nodes * _FAN_OUT, _FAN_OUT
            )
            probe_ids = np.repeat(probe_ids, child_counts)
            children = concat_ranges(nodes * _FAN_OUT, child_counts)
            for start in range(0, len(probe_ids), _PAIRS_PER_BATCH):
                batch = slice(start, start + _PAIRS_PER_BATCH)
                stack.append((level - 1, probe_ids[batch], children[batch]))

    def _survivors(
        self,
        level: int,
        probes: Points,
        probe_ids: np.ndarray,
        nodes: np.ndarray,
        threshold: Fraction,
    ) -> tuple[np.ndarray, np.ndarray]:
        lower, upper = self._levels[level]
        cell = probes.cell[probe_ids]
        component = probes.component[probe_ids]
        in_cell = (lower.cell[nodes] <= cell) & (cell <= upper.cell[nodes])
        is_eligible = in_cell & (
            (lower.component[nodes] != component)
            | (upper.component[nodes] != component)
        )
        probe_ids = probe_ids[is_eligible]
        nodes = nodes[is_eligible]
        summed_minima = np.minimum(probes.counts[probe_ids], upper.counts[nodes]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            summed_minima, np.minimum(probes.reach[probe_ids], upper.reach[nodes])
        )
        is_candidate = is_similar(
            max_overlap, probes.size[probe_ids] + lower.size[nodes], threshold
        )
        return probe_ids[is_candidate], nodes[is_candidate]
