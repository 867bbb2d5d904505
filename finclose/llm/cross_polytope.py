"""Multi-probe cross-polytope LSH for unit vectors (Andoni et al., NIPS 2015).

Each vector is pseudo-randomly rotated by three rounds of sign flips and fast Hadamard transforms, then hashed
to the nearest cross-polytope vertex: the index and sign of its largest-magnitude coordinate. A bucket ID combines
the vertices from several rotations. Each vector probes its primary bucket and the next closest buckets.

Rotation also evens out coordinate magnitudes, so 4-bit quantisation gives a sketch accurate to a few degrees.
"""

import math
from dataclasses import dataclass

import numpy as np

from finclose.llm.arrays import splitmix64

_MIN_DIMENSIONS = 64
_HADAMARD_ROUNDS = 3
_TRIAL_PAIRS = 2000
_QUANTISATION_MIDPOINT = 7.5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """A deterministic LSH family: the same parameters produce the same buckets in every task."""

    rotations: int
    probes: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return one row of bucket IDs per vector for a hash table: the primary bucket, then the other probes."""
        vector_count, dimensions = vectors.shape
        padded = _to_padded_columns(vectors)
        codes = splitmix64(
            np.full((vector_count, 1), dimensions << 32 | table_index, np.uint64)
        )
        costs = np.zeros((vector_count, 1), np.float32)
        for rotation in range(self.rotations):
            vertices, gaps = self._nearest_vertices(
                _rotate(padded, (self.seed, table_index, rotation)).T
            )
            codes = splitmix64(codes[:, :, None] + vertices[:, None, :]).reshape(
                vector_count, -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(
                vector_count, -1
            )
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, best_probes, 1)
            costs = np.take_along_axis(costs, best_probes, 1)
        return codes

    def tables_for(self, recall: float, cosine: float, dimensions: int) -> int:
        """Estimate from random pairs how many hash tables achieve ``recall`` at the given cosine similarity."""
        rng = np.random.default_rng(self.seed)
        anchors, orthogonal = (
            l2_normalise(
                rng.normal(size=(_TRIAL_PAIRS, _padded_dimensions(dimensions)))
            )
            for _ in range(2)
        )
        orthogonal = l2_normalise(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        left = self.buckets(anchors, 0)
        right = self.buckets(
            cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal, 0
        )
        collisions = np.count_nonzero(
            ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1)
        )
        return math.ceil(
            math.log(1 - recall) / math.log(1 - (collisions + 1) / (_TRIAL_PAIRS + 2))
        )

    def _nearest_vertices(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
        coordinates = np.take_along_axis(rotated, axes, 1)
        return (2 * axes + (coordinates < 0)).astype(np.uint64), np.abs(
            coordinates[:, :1]
        ) - np.abs(coordinates)


def choose_rotation_count(vector_count: int, dimensions: int, bucket_size: int) -> int:
    """Return the number of rotations needed to keep the mean bucket size at or below ``bucket_size``."""
    return max(
        math.ceil(
            math.log(
                max(vector_count, 1) / bucket_size, 2 * _padded_dimensions(dimensions)
            )
        ),
        1,
    )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, avoiding overflow and underflow on extreme values."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def to_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Quantise each unit vector to a sketch: two rotated coordinates per byte, then the angular error in degrees."""
    rotated = _rotate(_to_padded_columns(unit_vectors), (0,)).T.astype(np.float64)
    levels = np.rint(
        (rotated / np.abs(rotated).max(axis=1, keepdims=True) + 1)
        * _QUANTISATION_MIDPOINT
    )
    cosines = (
        l2_normalise(rotated) * l2_normalise(levels - _QUANTISATION_MIDPOINT)
    ).sum(axis=1)
    # Add 0.01 degrees to allow for float32 rounding error.
    error_degrees = np.ceil(np.degrees(np.arccos(cosines.clip(-1, 1))) + 0.01)
    return np.column_stack(
        [levels[:, ::2] * 16 + levels[:, 1::2], error_degrees]
    ).astype(np.uint8)


def from_sketches(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode sketches into unit vectors and their angular errors in radians.

    The angle between two decoded vectors differs from the original angle by at most the sum of their errors.
    """
    levels = np.hstack(np.divmod(sketches[:, :-1], 16))
    return l2_normalise(levels - _QUANTISATION_MIDPOINT), np.radians(
        sketches[:, -1], dtype=np.float64
    )


def _to_padded_columns(vectors: np.ndarray) -> np.ndarray:
    vector_count, dimensions = vectors.shape
    columns = np.zeros((_padded_dimensions(dimensions), vector_count), np.float32)
    columns[:dimensions] = vectors.T
    return columns


def _padded_dimensions(dimensions: int) -> int:
    return max(1 << (dimensions - 1).bit_length(), _MIN_DIMENSIONS)


def _rotate(columns: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    dimensions, vector_count = columns.shape
    flips = np.random.default_rng(seed).integers(
        0, 2, (_HADAMARD_ROUNDS, dimensions, 1)
    )
    for signs in ((2 * flips - 1) / math.sqrt(dimensions)).astype(np.float32):
        columns = columns * signs
        for stage in range(dimensions.bit_length() - 1):
            halves = columns.reshape(-1, 2, vector_count << stage)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns
