"""Find near-duplicate embeddings with cross-polytope LSH and verify each candidate by cosine similarity.

Identical vectors are hashed and compared once. Each is first shuffled to its buckets as a sketch, which is an eighth
of the size and has a known error. The full vector is sent only to buckets where sketches cannot rule out a match.

A pair may collide in several buckets but is counted only in the first, as determined from the two vectors' bucket
lists. Each task can therefore return one row per vector, with its link count and a representative, and pairs are
never shuffled. Oversized buckets are split into cells.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finclose.llm.arrays import from_blobs, run_offsets, to_blobs, rebatch_by_key
from finclose.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from finclose.llm.cross_polytope import (
    CrossPolytopeLSH,
    from_sketches,
    l2_normalise,
    choose_rotation_count,
    to_sketches,
)
from finclose.llm.spreading import tile_blocks, salted_group_join, stored_steps
from finclose.sources.workspace import Materializer, materialize

_MEAN_BUCKET_SIZE = 512
_COMPONENTS_PER_BATCH = 2**19
_PAIRS_PER_BATCH = 2**15
_CELL_MEMBER_COLUMNS = ("cell", "node", "slot", "probe_here", "target_here")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.9999,
    probes: int = 2,
    tile: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest ID in the connected component) and ``kept``.

    Two rows are linked if they share a ``label`` and the cosine similarity of their ``embedding``, in double
    precision, is at least ``threshold``. There are no false positives. The number of hash tables is chosen to
    achieve ``recall`` for pairs at the threshold; more similar pairs have higher recall. ``tile`` controls task size.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Rows are deduplicated by ``vec_id``, keeping the first
    when ordered by label and embedding. Rows with a null ID are kept, with a null ``component_id``. Other
    columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must be between 0 and 1")
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"), F.struct("label", "embedding").alias("vector")
    )
    rows = (
        rows.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    with stored_steps(embeddings.sparkSession) as store:
        rows = store(
            rows.select("vec_id", "vector.*").withColumn("digest", _vector_digest())
        )
        by_vector = rows.filter("digest IS NOT NULL").groupBy(
            "digest", "label", "embedding"
        )
        vectors = store(
            by_vector.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("group_size")
            )
        )
        edges = store(
            _find_edges(
                store(_hash_distinct_vectors(vectors, threshold, recall, probes)),
                threshold,
                probes,
                tile,
                store,
            )
        )
        components = connected_components(
            edges.filter("node != parent").select("node", "parent"), store
        )
        link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        groups = vectors.select("digest", "node", "group_size").join(
            link_counts, "node", "left"
        )
        joined = salted_group_join(
            rows,
            store(groups.join(components, "node", "left")),
            "digest",
            "vec_id",
            "left",
        )
        assignments = joined.select(
            "vec_id",
            (
                F.coalesce("n_links", F.lit(0))
                + F.coalesce(F.col("group_size") - 1, F.lit(0))
            ).alias("n_links"),
            F.coalesce("parent", "node", "vec_id").alias("component_id"),
        )
        null_id_rows = embeddings.filter("vec_id IS NULL").select(
            F.lit(None), F.lit(0), F.lit(None)
        )
        return materialize(
            assignments.union(null_id_rows).withColumn(
                "kept", F.expr("vec_id <=> component_id")
            )
        )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the row is ineligible for matching."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    is_valid = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & ~F.exists("embedding", lambda value: value.isNull())
    )
    hashes = (
        F.hex(F.xxhash64(F.lit(seed), "label", F.size("embedding"), "embedding"))
        for seed in (1, 2)
    )
    return F.when(F.col("label").isNotNull() & is_valid, F.concat_ws("-", *hashes))


def _hash_distinct_vectors(
    vectors: DataFrame, threshold: float, recall: float, probes: int
) -> DataFrame:
    """Return each distinct vector with its number of ``copies``, its ``sketch`` and its ``buckets`` in table order."""
    label_stats = vectors.groupBy("label").agg(
        F.count("*").alias("size"), F.max(F.size("embedding")).alias("dimensions")
    )
    max_label_size, dimensions = (
        value or 1
        for value in label_stats.agg(F.max("size"), F.max("dimensions")).first()
    )
    family = CrossPolytopeLSH(
        choose_rotation_count(max_label_size, dimensions, _MEAN_BUCKET_SIZE), probes
    )
    inputs = vectors.select(
        "node",
        F.col("group_size").alias("copies"),
        F.xxhash64("label").alias("label"),
        "embedding",
    )
    schema = StructType(
        [
            *inputs.drop("label").schema,
            *StructType.fromDDL("buckets array<bigint>, sketch binary"),
        ]
    )
    return inputs.mapInArrow(
        partial(
            _hash_batches, family, family.tables_for(recall, threshold, dimensions)
        ),
        schema,
    )


def _find_edges(
    hashed: DataFrame, threshold: float, probes: int, tile: int, store: Materializer
) -> DataFrame:
    """Return the link count and local component representative of each linked vector in each cell."""
    members = hashed.select(
        "node", "sketch", F.posexplode("buckets").alias("slot", "block")
    )
    members = members.withColumns(
        {"is_probe": F.lit(True), "is_target": F.col("slot") % probes == 0}
    )
    bucket_sizes = members.groupBy("block").agg(
        F.count("*").alias("group_size"), F.count_if("is_target").alias("at_home")
    )
    members = salted_group_join(
        members,
        store(bucket_sizes.filter(F.col("group_size") > tile)),
        "block",
        "node",
        "left",
    )
    cells = tile_blocks(
        members, "node", F.col("group_size"), F.col("at_home"), tile
    ).select(*_CELL_MEMBER_COLUMNS, "sketch")
    prefiltered = store(
        cells.mapInArrow(
            partial(_filter_candidates, threshold), cells.drop("sketch").schema
        )
    )
    candidates = (
        prefiltered.join(hashed.drop("sketch"), "node")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, threshold, probes), f"{EDGE_SCHEMA}, n_links long"
    )


def _hash_batches(
    family: CrossPolytopeLSH, table_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, unit_vectors in _iter_unit_vectors(pa.Table.from_batches([batch])):
            chunk_size = max(_COMPONENTS_PER_BATCH // unit_vectors.shape[1], 1)
            for start in range(0, len(rows), chunk_size):
                chunk, vectors = (
                    rows.slice(start, chunk_size),
                    unit_vectors[start : start + chunk_size],
                )
                codes = np.hstack(
                    [
                        family.buckets(vectors, table_index)
                        for table_index in range(table_count)
                    ]
                )
                buckets = codes.view(np.int64) ^ chunk["label"].to_numpy()[:, None]
                sketches = to_sketches(vectors)
                bucket_lists = pa.FixedSizeListArray.from_arrays(
                    buckets.ravel(), buckets.shape[1]
                ).cast(pa.list_(pa.int64()))
                blobs = to_blobs(
                    sketches, np.arange(len(chunk) + 1) * sketches.shape[1]
                )
                hashed = (
                    chunk.drop_columns("label")
                    .append_column("buckets", bucket_lists)
                    .append_column("sketch", blobs)
                )
                yield from hashed.to_batches()


def _filter_candidates(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each cell that could match another member, allowing for sketch error."""
    for cells in rebatch_by_key(batches, "cell"):
        for rows in _group_by_length(cells, pc.binary_length(cells["sketch"])):
            unit_vectors, errors = from_sketches(
                from_blobs(rows["sketch"], np.uint8)[0].reshape(len(rows), -1)
            )
            max_angle = min(math.acos(threshold) + 2 * errors.max(), math.pi)
            is_candidate = np.zeros(len(rows), bool)
            for _, left, right in _find_similar_pairs(
                rows, unit_vectors, math.cos(max_angle)
            ):
                is_candidate[left] = is_candidate[right] = True
            yield from rows.filter(is_candidate).drop_columns("sketch").to_batches()


def _verify_candidates(
    threshold: float, probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in rebatch_by_key(batches, "cell"):
        for rows, unit_vectors in _iter_unit_vectors(cells):
            nodes, copies, slots = (
                rows[name].to_numpy() for name in ("node", "copies", "slot")
            )
            buckets = (
                pc.list_flatten(rows["buckets"])
                .to_numpy()
                .reshape(len(rows), -1, probes)
            )
            n_links = np.zeros(len(rows), np.int64)
            parents = nodes.copy()
            for (start, end), probe_idx, target_idx in _find_similar_pairs(
                rows, unit_vectors, threshold
            ):
                left, right = _first_collision_pairs(
                    probe_idx, target_idx, buckets, slots, nodes
                )
                np.add.at(
                    n_links, np.append(left, right), copies[np.append(right, left)]
                )
                parents[start:end] = nodes[
                    start
                    + local_connected_components(
                        end - start, left - start, right - start
                    )
                ]
            yield pa.record_batch(
                {"node": nodes, "parent": parents, "n_links": n_links}
            ).filter(n_links > 0)


def _find_similar_pairs(
    rows: pa.Table, unit_vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Yield the row range and matching probe and target indices of each cell with pairs at or above ``min_cosine``."""
    is_probe = rows["probe_here"].to_numpy()
    is_target = rows["target_here"].to_numpy()
    for start, end in pairwise(run_offsets(rows["cell"].to_numpy())):
        probe_idx, target_idx = (
            start + np.flatnonzero(mask[start:end]) for mask in (is_probe, is_target)
        )
        is_similar = (
            unit_vectors[probe_idx] @ unit_vectors[target_idx].T >= min_cosine
        ) & (probe_idx[:, None] != target_idx)
        if is_similar.any():
            left, right = np.nonzero(is_similar)
            yield (start, end), probe_idx[left], target_idx[right]


def _first_collision_pairs(
    probe_idx: np.ndarray,
    target_idx: np.ndarray,
    buckets: np.ndarray,
    slots: np.ndarray,
    nodes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs with no collision on an earlier probe of either vector. Ties go to the smaller ID's probe."""

    def first_collision_slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        collisions = (buckets[left] == buckets[right, :, :1]).reshape(len(left), -1)
        return np.where(
            collisions.any(axis=1), collisions.argmax(axis=1), collisions.shape[1]
        )

    is_first = np.zeros(len(probe_idx), bool)
    for start in range(0, len(probe_idx), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        left, right = probe_idx[chunk], target_idx[chunk]
        is_first_for_left = slots[left] == first_collision_slot(left, right)
        is_first[chunk] = is_first_for_left & (
            slots[left]
            < first_collision_slot(right, left) + (nodes[left] < nodes[right])
        )
    return probe_idx[is_first], target_idx[is_first]


def _iter_unit_vectors(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group rows by embedding dimension, preserving order, and yield each group with its L2-normalised matrix."""
    for group in _group_by_length(rows, pc.list_value_length(rows["embedding"])):
        values = pc.list_flatten(group["embedding"]).to_numpy().astype(np.float64)
        yield group, l2_normalise(values.reshape(len(group), -1))


def _group_by_length(rows: pa.Table, lengths: pa.ChunkedArray) -> Iterator[pa.Table]:
    return (rows.filter(pc.equal(lengths, length)) for length in lengths.unique())
