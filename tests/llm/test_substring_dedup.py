"""Tests that automaton-based substring deduplication removes the same words as a brute-force n-gram lookup."""

import random

import pytest

from finclose.llm import queries, substring_dedup
from finclose.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples


def reference_substring_dedup(texts: list, width: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
        seen.update(ngrams)
    return deduplicated


def assert_matches_reference(spark, texts: list, width: int, **options) -> None:
    rows = (
        remove_repeated_passages(documents(spark, texts), width, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [words_of(row.text) for row in rows] == reference_substring_dedup(
        texts, width
    )
    assert [row.n_words for row in rows] == [len(words_of(text)) for text in texts]
    assert all(row.n_words - row.n_removed == len(words_of(row.text)) for row in rows)


@pytest.mark.parametrize(
    ("width", "vocabulary"), [(1, 3000), (3, 14), (7, 3), (50, 1000)]
)
def test_removes_overlapping_and_nested_duplicate_passages(spark, width, vocabulary):
    rng = random.Random(width)
    word_lists = [random_words(0, 6 * width, vocabulary)]
    for seed in range(1, 250):
        words = random_words(seed, rng.randrange(2 * width), vocabulary)
        for source_words in rng.choices(word_lists, k=rng.randrange(4)):
            start = rng.randrange(len(source_words) + 1)
            words += source_words[
                start : start + rng.randrange(3 * width)
            ] + random_words(-seed, rng.randrange(3), vocabulary)
        word_lists.append(words)
    texts = [
        rng.choice([" ", "\n", " \t "]).join(words)
        for words in rng.sample(word_lists, len(word_lists))
    ]
    assert_matches_reference(
        spark, EDGE_CASE_TEXTS + texts + EDGE_CASE_TEXTS, width, shard_bytes=20_000
    )


def test_deduplicates_long_and_periodic_texts_across_multiple_automata(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_WORDS_PER_AUTOMATON", 5000)
    long_doc = random_words(1, 40_000)
    word_lists = [
        long_doc,
        long_doc[:9000] + ["new"] + long_doc[9000:],
        ["a"] * 49,
        ["a"] * 3000,
        ["a"] * 50,
        ["a", "b"] * 900,
    ]
    word_lists += [
        ["b", "a"] * 30 + ["a"] * 60,
        ["x" * 300_000] + long_doc[:49],
        ["x" * 300_000] + long_doc[:49] + ["end"],
    ]
    assert_matches_reference(spark, [" ".join(words) for words in word_lists], 50)


def test_preserves_remaining_whitespace_and_reports_removed_spans(spark):
    texts = ["a b c", " x\n\ny a\tb c  z a b c\n", "a b c", "A b c d", None]
    rows = (
        remove_repeated_passages(documents(spark, texts), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == ["a b c", " x\n\ny z", "", "A b c d", None]
    assert rows[1].removed_spans == [(2, 5), (6, 9)]


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, ["a b a b", "a b a b", "a b c", "c a b"], [-4, -4, None, 2**62]
        )
    )
    deduplicated_df = remove_repeated_passages(docs, 2).select(
        "doc_id", "text", "n_words", "row", "`a.b`"
    )
    expected = [(-4, "a b a b", 4), (-4, "a b a b", 4), (None, "c", 3), (2**62, "c", 3)]
    assert_same_rows(
        collect_tuples(deduplicated_df), [(*row, "mine", "mine") for row in expected]
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_rows_with_skewed_or_null_ids_are_processed_like_single_rows(spark):
    rows = (
        [(1, "a b")]
        + [(2, "a b c d")] * 300
        + [(None, "c d e f")] * 300
        + [(3, "b c g")]
    )
    doc_ids, texts = zip(*rows, strict=True)
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts, doc_ids, key=texts), 2, shard_bytes=4000
    )
    expected_by_id = {1: "a b", 2: "c d", None: "e f", 3: "g"}
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id", "key", "text")),
        [(*row, expected_by_id[row[0]]) for row in rows],
    )


def test_repeated_passages_query_matches_sql(spark, sample_books):
    assert_matches_sql(
        queries.repeated_passages,
        queries.repeated_passages(spark, sample_books),
        sample_books,
    )
