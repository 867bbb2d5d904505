"""Compute corpus-wide statistics for the word windows (n-grams) of each document.

Documents are partitioned into shards of a few megabytes. Each shard emits one partial aggregate per distinct
window, routed to a bucket by the window's hash. Each bucket merges the values for equal windows and sends the
totals back to the shards that share a window. A window that occurs in every document therefore costs one entry
per shard, and shard and bucket sizes stay bounded regardless of corpus size. Entries are shuffled as packed
arrays, with one row per shard and bucket pair.
"""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finclose.llm.arrays import (
    from_blobs,
    factorize,
    concat_ranges,
    run_offsets,
    to_blobs,
)
from finclose.llm.spreading import KeyLoads
from finclose.session import get_shuffle_partitions

MIN_SHARD_BYTES = 4 * 2**20
MAX_SHARD_BYTES = 32 * 2**20
# Each shuffled row should cover at least this much text, or the per-row overhead outweighs its entries.
_TEXT_BYTES_PER_REPORT = 100
_BYTES_PER_ROW = 64


class Shard(Protocol):
    """Partial aggregates for one shard of documents, with one array element per distinct window."""

    routes: np.ndarray
    """Hashes that determine the bucket."""
    keys: np.ndarray
    """Independent hashes that identify windows within a bucket."""
    values: np.ndarray
    """64-bit integers to aggregate."""

    def finish(self, totals: np.ndarray) -> pa.Table:
        """Build the shard's result from the corpus-wide aggregates."""


def aggregate_across_shards(
    docs: DataFrame,
    read_shard: Callable[[pa.Table], Shard],
    key_type: type,
    combine: np.ufunc,
    schema: StructType | str,
    shard_bytes: int | None = None,
    merge_duplicates: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Aggregate values across all shards and return the output of each shard's ``finish``.

    ``docs`` must have ``doc_id`` and a non-null ``text``. ``read_shard`` receives one shard, sorted by these columns.
    It runs once to emit partial aggregates and once to finalize, which is cheaper than storing every window's hash.

    Rows with the same id go to the same shard unless they would fill more than half of it. Such skewed rows are
    passed through ``merge_duplicates``, if given, and the remaining rows are distributed across all shards.
    """
    keyed_docs = docs.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    key_loads = KeyLoads(keyed_docs, F.octet_length("text") + _BYTES_PER_ROW)
    shard_bytes = shard_bytes or choose_shard_bytes(key_loads.total)
    keyed_docs = key_loads.levelled(shard_bytes / 2, merge_duplicates)
    min_shards = max(
        math.ceil(key_loads.total / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    task_count = min(min_shards, get_shuffle_partitions(docs.sparkSession))
    shard_count = task_count * math.ceil(min_shards / task_count)
    shard_id = F.pmod(F.xxhash64("key"), F.lit(shard_count)).cast("int")

    def read_and_bucket_shard(table: pa.Table) -> tuple[Shard, np.ndarray, np.ndarray]:
        shard = read_shard(
            table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        )
        buckets = (shard.routes % np.uint64(shard_count)).astype(
            np.min_scalar_type(shard_count)
        )
        order = np.argsort(buckets, kind="stable")
        return shard, order, buckets[order]

    def emit_partials(table: pa.Table) -> pa.Table:
        shard, order, buckets = read_and_bucket_shard(table)
        offsets = run_offsets(buckets)
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]].astype(np.int32),
                "shard": pa.repeat(table["shard"][0], len(offsets) - 1),
                "first_entry": offsets[:-1],
                "keys": to_blobs(shard.keys[order], offsets),
                "values": to_blobs(shard.values[order], offsets),
            }
        )

    def reduce_bucket(partials: pa.Table) -> pa.Table:
        return _reduce_shard_reports(partials, key_type, combine)

    def finalize_shard(table: pa.Table, updates: pa.Table) -> pa.Table:
        shard, order, _ = read_and_bucket_shard(table)
        totals = shard.values.copy()
        totals[order[from_blobs(updates["entries"], np.uint32)[0]]] = from_blobs(
            updates["totals"], np.int64
        )[0]
        return shard.finish(totals)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        """Assign groups evenly to tasks. Hash partitioning so few groups would give some tasks 3x their share."""
        return df.repartitionById(task_count, id_col).groupBy(id_col)

    def group_by_shard() -> GroupedData:
        return repartition_and_group(
            keyed_docs.withColumn("shard", shard_id).drop("key"), "shard"
        )

    partials = group_by_shard().applyInArrow(
        emit_partials,
        "bucket int, shard int, first_entry long, keys binary, values binary",
    )
    updates = repartition_and_group(partials, "bucket").applyInArrow(
        reduce_bucket, "shard int, entries binary, totals binary"
    )
    return (
        group_by_shard()
        .cogroup(repartition_and_group(updates, "shard"))
        .applyInArrow(finalize_shard, schema)
    )


def choose_shard_bytes(corpus_bytes: int) -> int:
    """Scale shard size with the square root of corpus size, within limits, to keep several entries per bucket."""
    return min(
        max(math.isqrt(_TEXT_BYTES_PER_REPORT * corpus_bytes), MIN_SHARD_BYTES),
        MAX_SHARD_BYTES,
    )


def _reduce_shard_reports(
    partials: pa.Table, key_type: type, combine: np.ufunc
) -> pa.Table:
    """Merge partial aggregates and return, per shard, the entries whose total differs from the shard's value."""
    keys, lengths = from_blobs(partials["keys"], key_type)
    values, _ = from_blobs(partials["values"], np.int64)
    codes, first_indices = factorize(keys)
    totals = values[first_indices]
    combine.at(
        totals, np.delete(codes, first_indices), np.delete(values, first_indices)
    )
    changed_indices = np.flatnonzero(totals[codes] != values)
    shard_ids = np.repeat(partials["shard"].to_numpy(), lengths)[changed_indices]
    entries = concat_ranges(partials["first_entry"].to_numpy(), lengths)[
        changed_indices
    ]
    offsets = run_offsets(shard_ids)
    return pa.table(
        {
            "shard": shard_ids[offsets[:-1]],
            "entries": to_blobs(entries.astype(np.uint32), offsets),
            "totals": to_blobs(totals[codes[changed_indices]], offsets),
        }
    )
