"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in order of appearance. Return each element's code and each code's first index."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return codes, run_offsets(np.maximum.accumulate(codes))[:-1]


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array at ``offsets`` into binary blobs, which Spark shuffles without deserializing the elements."""
    offs_buf = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    blobs = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offs_buf, pa.py_buffer(values.tobytes())],
    )
    return blobs.cast(pa.binary())


def from_blobs(blobs: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary blobs into one flat array, and return it with the element count of each blob."""
    lengths = pc.binary_length(blobs).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(blobs.to_numpy()), dtype), lengths


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each. A longer text is never split."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(run_offsets(starts // target_bytes)):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that all rows with the same key are in the same table."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = run_offsets(table[key].to_numpy())[-2]
        pending = table.slice(last_group_start).to_batches()
        if last_group_start:
            yield table.slice(0, last_group_start)
    if pending:
        yield pa.Table.from_batches(pending)
