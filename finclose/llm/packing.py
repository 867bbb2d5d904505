"""Pack tokenized documents into as few training sequences as possible, and report the optimality gap.

The pieces are hashed into partitions of bounded size. Each partition is packed by best-fit decreasing and compared
with a lower bound from dual feasible functions. A partition that meets its bound is provably optimal, and releases
only its least-filled sequence for repacking. A partition with a gap releases every sequence that is not full.
Released sequences are repartitioned, which combines pieces from different partitions, and packed again. A new
packing is accepted only if it uses fewer sequences, and iteration stops when a round brings no improvement.
"""

import itertools
import math
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finclose.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slice_by_text_bytes,
)
from finclose.llm.bin_packing import best_fit_decreasing, lower_bound
from finclose.llm.columns import nest_row, text_or_empty, unnest_row
from finclose.llm.spreading import KeyLoads, stored_steps
from finclose.llm.vocabulary import Vocabulary
from finclose.sources.workspace import materialize

SEQUENCE_TOKENS = 4096
_SLICE_BYTES = 4 * 2**20
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_SCHEMA = "length long, partition long, sequence_id long, offset long, sequences long, bound long, given_up boolean"


class PackingResult(NamedTuple):
    """The placement of each piece, with per-partition optimality certificates."""

    placements: DataFrame
    """The pieces with ``sequence_id`` and ``offset``."""
    certificates: DataFrame
    """One row per ``round`` and ``partition``: the number of ``sequences`` used and its lower ``bound``."""


def split_into_pieces(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 1,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of ``capacity`` ids (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32``
    (over the ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``. A null or empty text yields
    one piece containing only ``end_id``. Duplicate rows and rows with a null id are processed like any other.
    Other columns are ignored, and empty input produces empty output.
    """
    split_batches = partial(
        _encode_and_split,
        Vocabulary(docs.sparkSession, vocabulary_path),
        capacity,
        end_id,
        with_ids,
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        split_batches, _PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, partition_size: int = 16_384
) -> PackingResult:
    """Assign each piece a sequence and an offset. Every ``length`` must be between 1 and ``capacity``.

    Pieces in a sequence are contiguous from offset 0. ``partition_size`` is the approximate number of pieces a task
    packs at once. Duplicate rows are each placed. Row order matters only when enough rows share a ``doc_id``,
    ``piece`` and ``length`` to fill half a partition; such hot keys are salted by row position. Existing
    ``sequence_id`` and ``offset`` columns are overwritten and all others are preserved. Empty input produces
    empty output.
    """
    rows = nest_row(
        pieces,
        length=F.col("length").cast("bigint"),
        key=F.xxhash64("doc_id", "piece", "length"),
    )
    schema = StructType(
        [rows.schema["row"], rows.schema["key"], *StructType.fromDDL(_PLACEMENT_SCHEMA)]
    ).toNullable()
    finalized, certificates = [], []
    with stored_steps(pieces.sparkSession) as store:
        key_loads = KeyLoads(store(rows), F.lit(1))
        pending = key_loads.levelled(partition_size / 2).withColumn(
            "sequence_id", F.lit(None).cast("bigint")
        )
        piece_count, prev_sequence_count, next_id = key_loads.total, math.inf, 0
        for round_number in itertools.count():
            partition_count = max(math.ceil(piece_count / partition_size), 1)
            partition_hash = F.xxhash64(
                F.coalesce("sequence_id", "key"), F.lit(round_number)
            )
            partitions = pending.withColumn(
                "partition", F.pmod(partition_hash, F.lit(partition_count))
            ).groupBy("partition")
            packed = store(
                partitions.applyInArrow(
                    _make_partition_packer(capacity, next_id, partition_count), schema
                )
            )
            certificates.append(
                packed.select(
                    F.lit(round_number).alias("round"),
                    "partition",
                    "sequences",
                    "bound",
                )
            )
            is_first_piece = F.col("offset") == 0
            sequence_count, repack_count, piece_count, last_id = packed.agg(
                F.count_if(is_first_piece),
                F.count_if(is_first_piece & F.col("given_up")),
                F.count_if("given_up"),
                F.max("sequence_id"),
            ).first()
            if sequence_count == prev_sequence_count or repack_count < 2:
                finalized.append(packed)
                break
            finalized.append(packed.filter("NOT given_up"))
            pending = packed.filter("given_up").select(*pending.columns)
            prev_sequence_count, next_id = repack_count, last_id + 1
        return PackingResult(
            unnest_row(
                materialize(reduce(DataFrame.union, finalized)), "sequence_id", "offset"
            ),
            materialize(reduce(DataFrame.union, certificates).distinct()),
        )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of placed pieces into one row per sequence, with their ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        placements.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _encode_and_split(
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, _SLICE_BYTES):
        encoded = vocabulary.encoder().ids(batch["text"])
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        ).astype("<i4", copy=False)
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = segment_ids(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        offsets = lengths_to_offsets(lengths)
        pieces = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:end])
                for start, end in itertools.pairwise(offsets.tolist())
            ],
        }
        yield pa.record_batch(
            pieces | {"ids": pa.ListArray.from_arrays(offsets, ids)}
            if with_ids
            else pieces
        )


def _make_partition_packer(capacity: int, first_id: int, partition_count: int):
    """Return a function that packs one partition. Sequence ids start at ``first_id``, interleaved across partitions."""

    def pack_partition(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("sequence_id", "ascending")])
        lengths = rows["length"].fill_null(0).to_numpy()
        if not 1 <= lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"a piece must have from 1 to {capacity} tokens")
        bins = best_fit_decreasing(lengths, capacity)
        if not rows["sequence_id"].null_count:
            prev_bins = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)[
                1
            ]
            bins = min(prev_bins, bins, key=np.max)
        bin_loads = np.bincount(bins, lengths).astype(np.int64)
        bound = lower_bound(lengths, capacity)
        needs_repack = (bin_loads < capacity) & (
            (len(bin_loads) > bound) | (np.arange(len(bin_loads)) == bin_loads.argmin())
        )
        order = np.argsort(bins, kind="stable")
        offsets = np.empty_like(lengths)
        offsets[order] = (
            lengths_to_offsets(lengths[order])[:-1]
            - lengths_to_offsets(bin_loads)[bins[order]]
        )
        placements = {
            "sequence_id": first_id
            + bins * partition_count
            + rows["partition"].to_numpy(),
            "offset": offsets,
            "sequences": np.full(len(rows), len(bin_loads)),
            "bound": np.full(len(rows), bound),
            "given_up": needs_repack[bins],
        }
        return pa.table(
            {name: rows[name] for name in ("row", "key", "length", "partition")}
            | placements
        )

    return pack_partition
