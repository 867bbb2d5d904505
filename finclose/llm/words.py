"""Vectorised word splitting and n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from finclose.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64


class Words:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace.

    ``distinct`` holds the unique words, and ``ids`` holds each word's index into that dictionary. Text ``n``
    contains ``counts[n]`` words, given by ``ids[bounds[n]:bounds[n + 1]]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        split = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(split.values).to_numpy() > 0
        encoded = split.values.filter(is_word).dictionary_encode()
        self.distinct = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.bounds = lengths_to_offsets(is_word)[split.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.ids
        ]


def window_starts(
    word_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each window that fits within a single text, and the window count per text."""
    window_counts = np.maximum(word_counts - window_size + 1, 0)
    return (
        concat_ranges(lengths_to_offsets(word_counts)[:-1], window_counts),
        window_counts,
    )


def window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` words by repeatedly doubling the hashed span."""
    hashes, span = word_hashes, 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
        span += step
    return hashes
