"""Byte-level prediction by partial matching (PPM, escape method C, with exclusion), using static counts.

A byte is encoded in the longest context in which it was seen. Each longer known context costs an escape,
whose count is the number of distinct bytes seen there, and excludes those bytes from lower-order contexts.
An unseen byte is encoded with a uniform distribution over the remaining bytes.

A gram (n-gram) is a byte and its preceding context, packed into one integer with the last byte least significant.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from finclose.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)

MAX_ORDER = 6
_ALPHABET_SIZE = 256
_BYTES_PER_STEP = 2**20
# Code lengths are quantized to multiples of this, so their sums do not depend on how texts are batched.
_RESOLUTION = 2.0**-20


class TreeLevel(NamedTuple):
    """The contexts at one depth of a context tree and the bytes that follow them. Keys are sorted."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    gram_bits: np.ndarray
    counts: np.ndarray


def iter_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and n-gram of every byte, in bounded batches. Texts are left-padded with spaces."""
    padded = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, " " * order)
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    for start in range(order, len(data), _BYTES_PER_STEP):
        end = min(start + _BYTES_PER_STEP, len(data))
        grams = np.zeros(end - start, np.int64)
        for lag in range(order, -1, -1):
            grams <<= 8
            grams |= data[start - lag : end - lag]
        text_indices = segment_ids(np.diff(offsets.clip(start, end)))
        in_text = np.arange(start, end) >= (offsets + order)[text_indices]
        yield text_indices[in_text], grams[in_text]


def build_tree(grams: np.ndarray, counts: np.ndarray, order: int) -> list[TreeLevel]:
    """Build the tree levels from the root down, given the counts of the highest-order n-grams."""
    return _levels(_counts_at_depth(depth, grams, counts) for depth in range(order + 1))


def subtract_counts(
    levels: list[TreeLevel], grams: np.ndarray, counts: np.ndarray
) -> list[TreeLevel]:
    """Return the tree without these counts, which must be part of its training data. Empty if no counts remain.

    Only the contexts of the given n-grams are rebuilt, so the result cannot encode any other n-grams.
    """
    remaining = []
    for depth, (_, _, known_grams, _, known_counts) in enumerate(levels):
        held_out_grams, held_out_counts = _counts_at_depth(depth, grams, counts)
        contexts = (held_out_grams >> 8)[run_offsets(held_out_grams >> 8)[:-1]]
        starts = known_grams.searchsorted(contexts << 8)
        ends = known_grams.searchsorted((contexts + 1) << 8)
        indices = concat_ranges(starts, ends - starts)
        affected_grams = known_grams[indices]
        affected_counts = known_counts[indices]
        affected_counts[affected_grams.searchsorted(held_out_grams)] -= held_out_counts
        if not (seen := affected_counts > 0).any():
            break
        remaining.append((affected_grams[seen], affected_counts[seen]))
    return _levels(remaining)


def code_lengths(levels: list[TreeLevel], grams: np.ndarray) -> np.ndarray:
    """Return the code length, in bits, of the last byte of each n-gram."""
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    for depth, (contexts, escape_bits, known_grams, gram_bits, _) in reversed(
        list(enumerate(levels))
    ):
        suffixes = _ngram_suffix(grams[pending], depth + 1)
        seen, indices = _lookup_keys(known_grams, suffixes)
        bits[pending[seen]] += gram_bits[indices]
        pending = pending[~seen]
        escapes, indices = _lookup_keys(contexts, suffixes[~seen] >> 8)
        bits[pending[escapes]] += escape_bits[indices]
    bits[pending] += np.log2(_ALPHABET_SIZE)
    return bits


def _counts_at_depth(
    depth: int, grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_grams, inverse = np.unique(
        _ngram_suffix(grams, depth + 1), return_inverse=True
    )
    return unique_grams, np.bincount(inverse, counts)


def _levels(
    counts_by_depth: Iterable[tuple[np.ndarray, np.ndarray]],
) -> list[TreeLevel]:
    """Build tree levels from the sorted n-grams and their counts at each depth.

    The bytes a context excludes from lower orders depend only on that context. The exclusion adjustment is
    therefore included in its escape cost, which makes a code length a simple sum of table entries.
    """
    levels = []
    prev_counts = prev_totals = None
    for depth, (grams, counts) in enumerate(counts_by_depth):
        offsets = run_offsets(grams >> 8)
        contexts = grams[offsets[:-1]] >> 8
        escapes = np.diff(offsets)
        nodes = segment_ids(escapes)
        totals = np.bincount(nodes, counts) + escapes
        if levels:
            parent_totals = prev_totals[
                levels[-1].contexts.searchsorted(_ngram_suffix(contexts, depth - 1))
            ]
            excluded = np.bincount(
                nodes,
                prev_counts[levels[-1].grams.searchsorted(_ngram_suffix(grams, depth))],
            )
        else:
            parent_totals, excluded = _ALPHABET_SIZE, escapes
        escape_weights = escapes / totals * parent_totals / (parent_totals - excluded)
        levels.append(
            TreeLevel(
                contexts,
                _bits(escape_weights),
                grams,
                _bits(counts / totals[nodes]),
                counts,
            )
        )
        prev_counts, prev_totals = counts, totals
    return levels


def _ngram_suffix(grams: np.ndarray, byte_count: int) -> np.ndarray:
    return grams & (_ALPHABET_SIZE**byte_count - 1)


def _bits(probabilities: np.ndarray) -> np.ndarray:
    return np.round(-np.log2(probabilities) / _RESOLUTION) * _RESOLUTION


def _lookup_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = keys.searchsorted(queries)
    found = keys.take(indices, mode="clip") == queries
    return found, indices[found]
