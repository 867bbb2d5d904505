"""Exact Jaccard similarity self-join of documents on their word shingles, using count-vector R-trees.

1. A global aggregation ranks shingles by document frequency. Identical shingle sets share one representative.
2. Two similar sets must have one of their rarest shingles in common (the prefix filter). These shingles serve as
   blocking keys, which partition the corpus into many small trees without losing any match.
3. In each block, an R-tree over the documents' count vectors prunes pairs by an upper bound on their overlap.
   The remaining candidate pairs are verified against the actual shingles.

A block of near-duplicates has a quadratic number of edges, and clustering does not need them all. So early rounds
query each block's tree with a single probe (the ``scout`` column), which connects most of the documents. In the
final round, every document outside its block's largest component is a probe, so no edge between two components
is missed. Large blocks are tiled into cells.
"""

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from finclose.llm.arrays import (
    lengths_to_offsets,
    from_blobs,
    factorize,
    run_offsets,
    splitmix64,
    rebatch_by_key,
)
from finclose.llm.census import aggregate_across_shards
from finclose.llm.columns import nest_row, text_or_empty, unnest_row
from finclose.llm.components import EDGE_SCHEMA, connected_components
from finclose.llm.count_tree import CountTree, Points, is_similar
from finclose.llm.spreading import tile_blocks, salted_group_join, stored_steps
from finclose.llm.words import Words, window_hashes, window_starts
from finclose.operators.copies import find_duplicate_keys
from finclose.operators.joins import broadcast_if_small, skew_aware_join
from finclose.sources.workspace import Materializer, create_empty_df, materialize

TILE_SIZE = 256
_COUNT_GROUPS = 64
# At or below this many remaining pairs per block member, brute force is cheaper than another single-probe round.
_BRUTE_FORCE_MAX_PAIRS = 512
# Pairs are verified in batches. These are the approximate shingle and document limits for each side of a batch.
_VERIFY_BATCH_SHINGLES = 2**20
_VERIFY_BATCH_DOCUMENTS = 32
_BLOCK_TYPE = pa.struct(
    {"block": pa.int64(), "previous_block": pa.int64(), "reach": pa.int64()}
)
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.string(),
        "shared": pa.binary(),
        "counts": pa.binary(),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


class SimilarPairs(NamedTuple):
    """Result of a full similarity join. Documents with identical shingle sets are not expanded into pairs."""

    members: DataFrame
    """One row per document: ``doc_id``, ``n_shingles``, its set's ``representative`` and match count ``n_links``."""
    pairs: DataFrame
    """One row per similar pair of representatives: ``first_id``, the larger ``second_id`` and ``similarity``."""


class _SimilarityIndex(NamedTuple):
    threshold: Fraction
    profiles: DataFrame
    sets: DataFrame
    """One row per distinct set that could match: its ``digest``, representative ``node`` and ``group_size``."""
    points: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    tile: int = TILE_SIZE,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    A document's shingle set holds the distinct n-grams of ``shingle_words`` words in its ASCII-lowercased ``text``,
    compared by 64-bit hash. A shorter text yields one shingle. Two documents match if their Jaccard similarity is
    at least ``threshold``. ``tile`` and ``shard_bytes`` control task size and do not affect the result.

    A text that is null or has no words never matches. Rows with the same ``doc_id`` count as one document, using
    the text that sorts first in byte order. A row with a null id never matches and gets a null component.
    Texts are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    with stored_steps(docs.sparkSession) as store:
        index = _build_index(docs, threshold, shingle_words, shard_bytes, store)
        sets = store(
            index.sets.join(_find_components(index, tile, store), "node", "left")
        )
        clusters = salted_group_join(index.profiles, sets, "digest", "doc_id", "left")
        component = F.coalesce("parent", "node", "doc_id").alias("component_id")
        return materialize(clusters.select("doc_id", "n_shingles", component))


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    tile: int = TILE_SIZE,
    shard_bytes: int | None = None,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, and the number of matches for each document.

    Shingling, matching and edge cases are as in ``cluster_near_duplicates``. Prefer that function if clusters are
    enough: the cost here is at least the number of pairs, which is quadratic in the size of a near-duplicate group.
    """
    with stored_steps(docs.sparkSession) as store:
        index = _build_index(docs, threshold, shingle_words, shard_bytes, store)
        members = _block_members(index, create_empty_df(docs.sparkSession, EDGE_SCHEMA))
        members = salted_group_join(
            members, store(_unresolved_blocks(members, 0)), "block", "node"
        )
        candidates = store(
            _generate_candidates(
                members, F.lit(True), F.col("group_size"), index.threshold, tile
            )
        )
        edges = materialize(_verify_candidates(candidates, index, only_spanning=False))
        directed_edges = edges.selectExpr(
            "stack(2, node, parent, parent, node) AS (own, node)"
        )
        neighbors = skew_aware_join(directed_edges, index.sets, "node", "own").groupBy(
            F.col("own").alias("node")
        )
        sets = store(
            index.sets.join(
                neighbors.agg(F.sum("group_size").alias("n_links")), "node", "left"
            )
        )
        match_counts = salted_group_join(
            index.profiles, sets, "digest", "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(node, doc_id) AS representative",
            "coalesce(n_links, 0) + coalesce(group_size - 1, 0) AS n_links",
        )
        pairs = edges.selectExpr(
            "parent AS first_id", "node AS second_id", "similarity"
        )
        return SimilarPairs(materialize(match_counts), pairs)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same ``doc_id`` are deduplicated to one row with the text used for clustering. Texts without
    words and rows with a null id are always kept.
    """
    representatives = cluster_near_duplicates(docs, threshold, shingle_words).where(
        "doc_id = component_id"
    )
    rows = nest_row(
        docs.where("doc_id IS NOT NULL"), doc_id=F.col("doc_id"), text=text_or_empty()
    )
    duplicate_ids = find_duplicate_keys(rows, "doc_id")
    if not duplicate_ids.isEmpty():
        unique, duplicates = (
            rows.join(broadcast_if_small(duplicate_ids), "doc_id", how)
            for how in ("left_anti", "left_semi")
        )
        rows = unique.unionByName(_deduplicate_by_id(duplicates))
    return unnest_row(rows.join(representatives, "doc_id", "left_semi")).union(
        docs.where("doc_id IS NULL")
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the first row per id, ordered by text, and all null-id rows. Each task shuffles only one row per id."""
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    deduplicated = (
        rows.where("doc_id IS NOT NULL").withColumn("place", row_num).where("place = 1")
    )
    return deduplicated.drop("place").union(rows.where("doc_id IS NULL"))


def _build_index(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    shard_bytes: int | None,
    store: Materializer,
) -> _SimilarityIndex:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    read_shard = partial(_ShingleShard, shingle_words, exact_threshold)
    schema = from_arrow_schema(_PROFILE_SCHEMA)
    profiles = store(
        aggregate_across_shards(
            texts,
            read_shard,
            np.uint32,
            np.add,
            schema,
            shard_bytes,
            _deduplicate_by_id,
        )
    )
    by_digest = profiles.where("digest IS NOT NULL").groupBy("digest")
    sets = store(
        by_digest.agg(F.min("doc_id").alias("node"), F.count("*").alias("group_size"))
    )
    matchable = profiles.where("counts IS NOT NULL").selectExpr(
        "doc_id AS node", "n_shingles", "counts", "blocks"
    )
    return _SimilarityIndex(
        exact_threshold,
        profiles,
        sets,
        store(matchable.join(sets, "node", "left_semi")),
    )


def _find_components(
    index: _SimilarityIndex, tile: int, store: Materializer
) -> DataFrame:
    """Generate and verify candidates in rounds, and return the connected components of the similarity graph."""
    edges = components = create_empty_df(index.points.sparkSession, EDGE_SCHEMA)
    prev_pair_count = math.inf
    for round_number in itertools.count():
        members = _block_members(index, components)
        blocks = store(_unresolved_blocks(members, round_number))
        pair_count, member_count = blocks.agg(
            F.sum(F.col("outsiders") * 1.0 * F.col("group_size")), F.sum("group_size")
        ).first()
        if pair_count is None:
            return components
        is_last = round_number > 0 and (
            pair_count <= _BRUTE_FORCE_MAX_PAIRS * member_count
            or pair_count > prev_pair_count / 2
        )
        is_probe, probe_count = map(
            F.expr,
            ("component != largest", "outsiders") if is_last else ("node = scout", "1"),
        )
        members = salted_group_join(members, blocks, "block", "node")
        candidates = store(
            _generate_candidates(members, is_probe, probe_count, index.threshold, tile)
        )
        edges = edges.union(
            store(
                _verify_candidates(candidates, index, only_spanning=True).drop(
                    "similarity"
                )
            )
        )
        components = connected_components(edges, store)
        if is_last:
            return components
        prev_pair_count = pair_count


def _block_members(index: _SimilarityIndex, components: DataFrame) -> DataFrame:
    component = F.coalesce("parent", "node").alias("component")
    points = index.points.join(components, "node", "left")
    return points.select("node", component, "n_shingles", "counts", F.inline("blocks"))


def _unresolved_blocks(members: DataFrame, round_number: int) -> DataFrame:
    """Return blocks with multiple components. The probe is the most typical document in round 0, then random."""
    probe_rank = (
        F.xxhash64("node", "block", F.lit(round_number))
        if round_number
        else F.expr("-reach / n_shingles")
    )
    component_stats = members.groupBy("block", "component").agg(
        F.count("*").alias("size"),
        F.min(F.struct(probe_rank.alias("unusual"), "node")).alias("scout"),
    )
    blocks = component_stats.groupBy("block").agg(
        F.sum("size").alias("group_size"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.min("scout")["node"].alias("scout"),
    )
    return blocks.where("outsiders > 0")


def _generate_candidates(
    members: DataFrame,
    is_probe: Column,
    probe_count: Column,
    threshold: Fraction,
    tile: int,
) -> DataFrame:
    """Return distinct candidate pairs, each with the batch id (``lot``) from the rarest block that produced it."""
    members = members.withColumns({"is_probe": is_probe, "is_target": F.lit(True)})
    cells = tile_blocks(members, "node", probe_count, F.col("group_size"), tile)
    candidates = cells.mapInArrow(
        partial(_search_cells, threshold), f"{EDGE_SCHEMA}, block long, lot long"
    )
    return candidates.groupBy("node", "parent").agg(
        F.min_by("lot", "block").alias("lot")
    )


def _verify_candidates(
    candidates: DataFrame, index: _SimilarityIndex, only_spanning: bool
) -> DataFrame:
    """Verify candidates in batches, so a document's shingles are shuffled once per batch instead of once per pair."""
    batch_nodes = candidates.select(
        F.col("lot").alias("needed_in"),
        F.explode(F.array("node", "parent")).alias("node"),
    )
    shingles = index.profiles.where("counts IS NOT NULL").selectExpr(
        "doc_id AS node", "n_shingles", "shared"
    )
    sets = batch_nodes.distinct().join(shingles, "node")
    threshold = index.threshold

    def verify_batch(pairs: pa.Table, documents: pa.Table) -> pa.Table:
        return _filter_similar_pairs(pairs, documents, threshold, only_spanning)

    batches = candidates.select("*").groupBy("lot").cogroup(sets.groupBy("needed_in"))
    return batches.applyInArrow(verify_batch, f"{EDGE_SCHEMA}, similarity double")


def _search_cells(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_key(batches, "cell"):
        node, block, prev_block, is_probe = (
            rows[name].to_numpy()
            for name in ("node", "block", "previous_block", "is_probe")
        )
        counts = from_blobs(rows["counts"], np.int32)[0].reshape(
            len(rows), _COUNT_GROUPS
        )
        points = Points(
            *(
                rows[name].to_numpy()
                for name in ("cell", "component", "n_shingles", "reach")
            ),
            counts,
        )
        probes, targets = (
            np.flatnonzero(rows[name].to_numpy())
            for name in ("probe_here", "target_here")
        )
        batch_keys = _assign_verify_batches(node, points)
        for probe_idx, target_idx in CountTree(points.take(targets)).search(
            points.take(probes), threshold
        ):
            left = probes[probe_idx]
            right = targets[target_idx]
            seen_in_prev_block = (prev_block[left] == prev_block[right]) & (
                prev_block[left] != block[left]
            )
            is_new = ~seen_in_prev_block & ~(
                is_probe[right] & (node[right] < node[left])
            )
            left, right = left[is_new], right[is_new]
            yield pa.record_batch(
                {
                    "node": np.maximum(node[left], node[right]),
                    "parent": np.minimum(node[left], node[right]),
                    "block": block[left],
                    "lot": (splitmix64(batch_keys[left]) + batch_keys[right]).view(
                        np.int64
                    ),
                }
            )


def _assign_verify_batches(node: np.ndarray, points: Points) -> np.ndarray:
    """Split the rows into contiguous batches of bounded size and return each row's batch key."""
    weights = np.maximum(points.size, _VERIFY_BATCH_SHINGLES // _VERIFY_BATCH_DOCUMENTS)
    offsets = run_offsets(lengths_to_offsets(weights)[:-1] // _VERIFY_BATCH_SHINGLES)
    row_hashes = splitmix64(node.view(np.uint64)) ^ points.cell.view(np.uint64)
    return np.repeat(row_hashes[offsets[:-1]], np.diff(offsets))


def _filter_similar_pairs(
    pairs: pa.Table, documents: pa.Table, threshold: Fraction, only_spanning: bool
) -> pa.Table:
    """Return the pairs that meet the threshold. With ``only_spanning``, skip pairs that are already connected."""
    sets = {
        row["node"]: (row["n_shingles"], np.frombuffer(row["shared"], np.uint64))
        for row in documents.to_pylist()
    }
    components = {node: {node} for node in sets}
    similarity = np.zeros(len(pairs))
    for i, (left, right) in enumerate(
        zip(pairs["node"].to_pylist(), pairs["parent"].to_pylist(), strict=True)
    ):
        if components[left] is components[right]:
            continue
        (left_size, left_shingles), (right_size, right_shingles) = (
            sets[left],
            sets[right],
        )
        overlap = np.count_nonzero(
            left_shingles.take(left_shingles.searchsorted(right_shingles), mode="clip")
            == right_shingles
        )
        if is_similar(overlap, left_size + right_size, threshold):
            similarity[i] = overlap / (left_size + right_size - overlap)
        if similarity[i] and only_spanning:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return (
        pairs.select(["node", "parent"])
        .append_column("similarity", [similarity])
        .filter(similarity > 0)
    )


class _ShingleShard:
    """The shingle sets of one shard in the document frequency aggregation.

    Each document adds its shard's weight, 2**32 plus a 32-bit hash, to its shingles. A shingle's total therefore
    grows with its document frequency, and shingles that occur in the same documents have the same total. The total
    serves as both the shingle's rank and its blocking key, so a passage of many shingles creates only one block.
    Per-document weights would make the blocks more selective but would not compress in the shuffle; the R-trees
    prune the extra candidates.
    """

    def __init__(self, shingle_words: int, threshold: Fraction, docs: pa.Table):
        keep_mask = docs["doc_id"].is_null().to_numpy().copy()
        keep_mask[run_offsets(docs["doc_id"].drop_null().to_numpy())[:-1]] = True
        docs = docs.filter(keep_mask)
        self._threshold = threshold
        self._ids = docs["doc_id"].to_pylist()
        self._weight = 2**32 + xxhash.xxh32_intdigest(str(docs["shard"][0]).encode())
        self._sets = _build_shingle_sets(docs["text"], shingle_words)

        shingles = np.concatenate(self._sets)
        self._numbers, first_indices = factorize(shingles)
        self.routes = shingles[first_indices] >> np.uint64(32)
        self.keys = shingles[first_indices].astype(np.uint32)
        self.values = np.bincount(self._numbers) * self._weight

    def finish(self, totals: np.ndarray) -> pa.Table:
        doc_totals = np.split(
            totals[self._numbers],
            lengths_to_offsets([len(shingles) for shingles in self._sets])[1:-1],
        )
        return pa.Table.from_pylist(
            list(map(self._profile, self._ids, self._sets, doc_totals)), _PROFILE_SCHEMA
        )

    def _profile(
        self, doc_id: int | None, shingles: np.ndarray, totals: np.ndarray
    ) -> dict:
        """Build a document's profile. Only shared shingles are stored, since unique ones cannot add to an overlap."""
        profile = {"doc_id": doc_id, "n_shingles": len(shingles)}
        if doc_id is None or not len(shingles):
            return profile
        is_shared = totals != self._weight
        shared = shingles[is_shared]
        prefix_length = len(shared) - math.ceil(self._threshold * len(shingles)) + 1
        if prefix_length < 1:
            return profile
        prefix = np.sort(totals[is_shared].view(np.uint64))[:prefix_length].view(
            np.int64
        )
        block_starts = run_offsets(prefix)[:-1]
        blocks = prefix[block_starts].tolist()
        counts = np.bincount(
            (shared % np.uint64(_COUNT_GROUPS)).astype(np.int64),
            minlength=_COUNT_GROUPS,
        )
        return profile | {
            "digest": xxhash.xxh3_128_hexdigest(shingles),
            "shared": shared.tobytes(),
            "counts": counts.astype(np.int32).tobytes(),
            "blocks": list(
                zip(
                    blocks,
                    blocks[:1] + blocks[:-1],
                    (len(shared) - block_starts).tolist(),
                    strict=True,
                )
            ),
        }


def _build_shingle_sets(texts: pa.ChunkedArray, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text. Short texts are padded to one shingle."""
    words = Words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 1)
    starts, window_counts = window_starts(words.counts + padding, shingle_words)
    by_text = map(
        np.sort,
        np.split(
            window_hashes(word_hashes, shingle_words)[starts],
            lengths_to_offsets(window_counts)[1:-1],
        ),
    )
    return [hashes[run_offsets(hashes)[:-1]] for hashes in by_text]
