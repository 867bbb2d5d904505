"""Tests comparing the generic operators with Python reference implementations on generated data."""

import random
from decimal import Decimal
from itertools import accumulate, groupby, pairwise
from statistics import median_low

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finclose.functions.money import round_half_even
from finclose.operators import journal
from finclose.operators.audit import monetary_unit_sample
from finclose.operators.corrections import correction_chains
from finclose.operators.medians import lower_medians
from finclose.operators.number_gaps import document_number_gaps
from finclose.operators.sliced_window import (
    SLICE,
    SlicedWindow,
    next_row,
    nulls_last,
    previous_row,
    row_number,
    running_sum,
)
from finclose.operators.totals import aggregate_totals
from finclose.sources.schemas import JOURNAL
from finclose.sources.tables import load
from tests.support import assert_same_rows, frame, collect_tuples

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
codes = st.sampled_from([None, "", "a", "a", "a"])
small_numbers = st.none() | st.integers(-3, 3)


def test_rounding_matches_numpy(spark):
    values = np.arange(-2000, 2000) / 1000
    rounded_df = spark.range(-2000, 2000).select(round_half_even(F.col("id") / 1000, 2))
    assert [value for (value,) in rounded_df.collect()] == values.round(2).tolist()


def test_totals_are_exact_beyond_bigint_range(spark):
    max_amount = Decimal("9999999999999999.99")
    postings = [{"doc_no": "1", "gl_account": "6", "amount_lc": -max_amount}] * 1000
    totals = aggregate_totals(
        journal.classify_accounts(frame(spark, JOURNAL, postings))
    ).first()
    assert (totals.net, totals.expense, totals.revenue) == (
        -1000 * max_amount,
        1000 * max_amount,
        None,
    )


def test_reaggregated_totals_match_direct_aggregation(spark, awkward_books):
    gl_df = journal.with_reporting_columns(load(spark, awkward_books, JOURNAL))
    subtotals_df = aggregate_totals(gl_df.repartition(7), "cost_centre", "doc_type")
    assert_same_rows(
        collect_tuples(aggregate_totals(subtotals_df, "cost_centre")),
        collect_tuples(aggregate_totals(gl_df, "cost_centre")),
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(codes, codes, small_numbers, small_numbers), min_size=30, max_size=300
    ),
    st.integers(0, 99),
)
@example([(None, "a", 1, 1), ("a", None, 1, 1)] * 40, 0)
@example([(str(i), None, 1, 1) for i in range(500)], 1)
def test_sliced_window_matches_sequential_scan(spark, values, num_duplicates):
    rows = [(*value, row_id) for row_id, value in enumerate(values)]
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row[:2]), row[2] is None, row[2], row[4])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[:2]):
        partition = list(group)
        padded_amounts = [None, *((row[3],) for row in partition), None]
        running_totals = accumulate(row[3] or 0 for row in partition)
        for i, (row, running_total) in enumerate(
            zip(partition, running_totals, strict=True)
        ):
            expected.append(
                (row[4], i + 1, running_total, padded_amounts[i], padded_amounts[i + 2])
            )

    input_df = spark.createDataFrame(
        rows + rows[:1] * num_duplicates,
        "a string, b string, day int, amount int, id int",
    )
    result_df = SlicedWindow(input_df, ["a", "b"], [*nulls_last("day"), "id"]).apply(
        number=row_number(),
        so_far=running_sum("amount"),
        before=previous_row("amount"),
        after=next_row("amount"),
    )
    assert_same_rows(
        collect_tuples(result_df.drop("a", "b", "day", "amount")), expected
    )


def test_sliced_window_splits_only_skewed_keys(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id div 30) AS key", "'same' AS day", "id"
    )
    slice_sizes = (
        SlicedWindow(skewed_df, ["key"], ["day", "id"])
        .sliced()
        .groupBy("key", SLICE)
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_sizes) < 3000
    assert len([row for row in slice_sizes if row.key != -1]) == 3000


@settings(hypothesis_settings, max_examples=4)
@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), st.integers(0, 3) | st.integers(0, 10**18)),
        min_size=9,
    )
)
@example([("a", 10**18 - i**3) for i in range(40)] + [("b", 7)])
def test_lower_medians_are_exact(spark, rows):
    medians_df = lower_medians(
        spark.createDataFrame(rows, "key string, size bigint"),
        "key",
        F.col("size"),
        bins=8,
    )
    assert dict(collect_tuples(medians_df)) == {
        key: median_low(size for k, size in rows if k == key) for key, _ in rows
    }


def test_finds_gaps_across_word_and_block_boundaries(spark):
    boundaries = [factor << shift for shift in (6, 24, 42, 57) for factor in (1, 2, 5)]
    boundary_values = [
        boundary + offset
        for boundary in boundaries
        for offset in (-65, -2, -1, 0, 1, 63)
    ]
    doc_numbers = sorted(
        {
            0,
            10**18 - 1,
            *range(1000, 1300),
            *random.Random(0).sample(boundary_values, 50),
        }
    )
    gaps_df = document_number_gaps(
        frame(spark, JOURNAL, [{"doc_no": str(number)} for number in doc_numbers])
    )
    assert_same_rows(
        collect_tuples(gaps_df),
        [(a + 1, b - 1, b - a - 1) for a, b in pairwise(doc_numbers) if b > a + 1],
    )


def test_correction_chains_handle_long_chains_cycles_and_dangling_references(spark):
    parents = {"c0": None} | {f"c{depth}": f"c{depth - 1}" for depth in range(1, 300)}
    parents |= {
        "l1": "l2",
        "l2": "l1",
        "into_loop": "l1",
        "d0": "gone",
        "d1": "d0",
        "d2": "d1",
        "e0": "gone",
    }
    postings = [
        {"doc_no": doc, "corrects_doc_no": parent, "amount_lc": 1}
        for doc, parent in parents.items()
    ]
    expected = [(f"c{depth}", "c0", depth, 300, 300) for depth in range(1, 300)]
    expected += [(f"d{depth}", "d0", depth, 3, 3) for depth in range(3)] + [
        ("e0", "e0", 0, 1, 1)
    ]
    expected += [(doc, None, None, None, None) for doc in ("l1", "l2", "into_loop")]
    assert_same_rows(
        collect_tuples(correction_chains(frame(spark, JOURNAL, postings))), expected
    )


@pytest.mark.parametrize(
    ("points", "hits"),
    [(1, {"c": 1}), (4, {"a": 1, "c": 3}), (100, {"a": 25, "b": 1, "c": 74})],
)
def test_monetary_unit_sample_uses_inclusive_upper_bounds(spark, points, hits):
    postings = [
        {"doc_no": doc, "amount_lc": amount}
        for doc, amount in {"c": 74, "a": -25, "b": 1}.items()
    ]
    sample_df = monetary_unit_sample(frame(spark, JOURNAL, postings), points)
    assert dict(collect_tuples(sample_df.select("doc_no", "hits"))) == hits
