"""Tests that source targets respect weights and caps, and that the sampled output approximates them."""

from collections import Counter

import pytest

from finclose.llm import queries
from finclose.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import documents, with_conflicting_columns, words_of
from tests.support import assert_same_rows, get_executed_plan, collect_tuples


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, excess = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while excess > 1e-9:
        below_cap = [source for source in sizes if targets[source] < 2 * sizes[source]]
        uncapped_targets = {
            source: targets[source]
            + excess * weights[source] / sum(map(weights.get, below_cap))
            for source in below_cap
        }
        targets |= {
            source: min(target, 2 * sizes[source])
            for source, target in uncapped_targets.items()
        }
        excess = sum(
            target - targets[source] for source, target in uncapped_targets.items()
        )
    return targets


def test_redistributes_excess_budget_until_targets_are_within_caps(
    spark, without_broadcasts
):
    sizes = {
        "": 3,
        "B": 5000,
        "a": 700,
        "b": 1100,
        "é": 0,
        "\uff21": 1300,
        "😀": 200_000,
        None: 90_000,
    }
    docs = documents(
        spark, ["word " * size or None for size in sizes.values()], source=list(sizes)
    )
    plan = plan_mix(docs, (3, 1, 2), budget=1.5)
    assert dict(collect_tuples(plan.select("source", "target"))) == pytest.approx(
        reference_targets(sizes)
    )
    assert {row.source for row in mix_sources(docs, plan).collect()} == set(sizes) - {
        "é"
    }


def test_copy_count_is_stochastically_rounded_sampling_rate(spark):
    sources = ["up", "up", "down", "unnamed"] * 1500
    docs = documents(spark, ["one two"] * len(sources), source=sources)
    plan = plan_mix(docs, {"up": 9, "down": 1}, budget=1.25, max_rate=3, seeds=[7])
    assert dict(collect_tuples(plan.select("source", "rate"))) == pytest.approx(
        {"up": 2.25, "down": 0.5, "unnamed": 0}
    )
    mixed_df = mix_sources(docs, plan)
    copy_histogram = Counter(
        (source, count)
        for _, source, count in mixed_df.groupBy("doc_id", "source").count().collect()
    )
    assert copy_histogram == pytest.approx(
        {("up", 2): 2250, ("up", 3): 750, ("down", 1): 750}, abs=75
    )
    assert_same_rows(
        collect_tuples(mix_sources(docs.repartition(7), plan)), collect_tuples(mixed_df)
    )


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b", "a b", "c"], [1, 1, None], source=["s"] * 3)
    )
    mixed_df = mix_sources(docs, plan_mix(docs, [1], budget=9)).select(
        "doc_id", "size", "copy", "row"
    )
    assert_same_rows(
        collect_tuples(mixed_df),
        [
            (*doc, copy, "mine")
            for doc in [(1, 2), (1, 2), (None, 1)]
            for copy in (0, 1)
        ],
    )
    for texts in ([], [None, " "]):
        docs = documents(spark, texts, source=texts)
        assert mix_sources(docs, plan_mix(docs, [1])).collect() == []


def test_source_mix_query_approximates_targets_without_python_udfs(
    spark, sample_books, sample_documents
):
    mix_df = queries.source_mix(spark, sample_books)
    rows = mix_df.collect()
    word_counts = {
        doc["doc_id"]: len(words_of(doc["text"])) for doc in sample_documents
    }
    assert_same_rows([(row.doc_id, row.size) for row in rows], word_counts.items())
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert row.taken in (0, row.size, 2 * row.size)
    targets = reference_targets(sizes)
    assert all(
        (row.source_size, row.target)
        == pytest.approx((sizes[row.source], targets[row.source]))
        for row in rows
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
    assert "Python" not in get_executed_plan(mix_df)


def test_source_mix_query_reports_duplicate_rows_separately(spark, tmp_path):
    documents(spark, ["a b"] * 3, [7] * 3, source=[None] * 3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_tuples(
        queries.source_mix(spark, str(tmp_path)).select("size", "taken")
    ) in ([(2, 2)] * 3, [(2, 4)] * 3)
