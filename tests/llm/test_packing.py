"""Tests that packing includes every token exactly once and the sequence count is close to a valid lower bound."""

import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from finclose.llm import queries
from finclose.llm.bin_packing import best_fit_decreasing, lower_bound
from finclose.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    whole_text_encoder,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def brute_force_min_bins(
    sizes: list[int], free_space: tuple[int, ...], capacity: int
) -> int:
    if not sizes:
        return len(free_space)
    size, *rest = sizes
    candidates = {
        (*free_space[:i], free - size, *free_space[i + 1 :])
        for i, free in enumerate((*free_space, capacity))
        if free >= size
    }
    return min(
        brute_force_min_bins(rest, candidate, capacity) for candidate in candidates
    )


def validate_and_count_sequences(placements: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


def pieces(spark, lengths: list):
    return spark.createDataFrame(
        list(enumerate(lengths)), "doc_id long, length long"
    ).selectExpr("*", "0 AS piece")


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=7), st.integers(30, 41))
def test_best_fit_respects_capacity_and_lower_bound_never_exceeds_optimum(
    sizes, capacity
):
    bins = best_fit_decreasing(np.array(sizes), capacity)
    assert np.bincount(bins, sizes).max() <= capacity
    assert (
        sum(sizes) / capacity
        <= lower_bound(np.array(sizes), capacity)
        <= brute_force_min_bins(sizes, (), capacity)
    )


def test_lower_bound_accounts_for_wasted_space_and_best_fit_picks_fullest_bin():
    assert lower_bound(np.array([34] * 100), 100) == 50
    assert lower_bound(np.array([90] * 10 + [11] * 9), 100) == 11
    assert best_fit_decreasing(np.array([7, 4, 4, 2]), 10).tolist() == [0, 1, 1, 1]


def test_repacking_reduces_sequence_count_and_is_independent_of_row_order(spark):
    lengths = random.Random(1).choices(range(5, 70), k=3000)
    packing = pack_pieces(pieces(spark, lengths), capacity=100, partition_size=100)
    certificates = packing.certificates.collect()
    assert all(row.bound <= row.sequences for row in certificates)
    initial_count = sum(row.sequences for row in certificates if row["round"] == 0)
    final_count = validate_and_count_sequences(packing.placements.collect(), 100)
    assert final_count < initial_count - 10 and final_count <= 1.02 * sum(lengths) / 100
    repartitioned_packing = pack_pieces(
        pieces(spark, lengths).repartition(5), capacity=100, partition_size=100
    )
    assert_same_rows(
        collect_tuples(repartitioned_packing.placements),
        collect_tuples(packing.placements),
    )


def test_duplicate_pieces_are_distributed_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "0 AS piece", "50 AS length"
    )
    placements, certificates = pack_pieces(skewed_df, capacity=100, partition_size=100)
    assert max(row.sequences for row in certificates.collect()) < 100
    assert validate_and_count_sequences(placements.collect(), 100) == 1500
    assert_same_rows(
        collect_tuples(placements.select(*skewed_df.columns)), collect_tuples(skewed_df)
    )


def test_packing_round_trips_edge_case_and_duplicate_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> a",
        "a " * 63,
        "a " * 64,
        " ".join(random_words(1, 3000)),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    pieces_df = split_into_pieces(
        with_conflicting_columns(documents(spark, texts, doc_ids)), capacity=64
    )
    placements = pack_pieces(
        with_conflicting_columns(pieces_df), capacity=64
    ).placements
    unpacked = [
        (doc_id, row.ids[start:end])
        for row in assemble_sequences(placements).collect()
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, len(row.ids)]), strict=True
        )
    ]
    encoded = [
        (doc_id, [*whole_text_encoder()(text), 1])
        for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    expected = [
        (doc_id, token_ids[start : start + 64])
        for doc_id, token_ids in encoded
        for start in range(0, len(token_ids), 64)
    ]
    assert_same_rows(unpacked, expected)
    assert placements.first()["row"] == "mine"


def test_empty_input_yields_no_sequences_and_oversized_piece_raises(spark):
    assert (
        pack_pieces(split_into_pieces(documents(spark, []))).placements.collect() == []
    )
    with pytest.raises(PythonException, match="from 1 to 100 tokens"):
        pack_pieces(pieces(spark, [101]), capacity=100)


def test_packing_plan_query_is_near_optimal_on_sample(
    spark, sample_books, sample_documents
):
    expected = []
    for doc in sample_documents:
        token_ids = [*whole_text_encoder()(doc["text"]), 1]
        for start in range(0, len(token_ids), 4096):
            piece_tokens = token_ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append(
                (doc["doc_id"], start // 4096, start, len(piece_tokens), checksum)
            )
    rows = queries.packing_plan(spark, sample_books).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        validate_and_count_sequences(rows, 4096)
        <= lower_bound(np.array([row.length for row in rows]), 4096) + 1
    )
