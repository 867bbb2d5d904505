"""Tests that code lengths match a reference PPM implementation and held-out documents are classified correctly."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finclose.llm import context_tree, queries
from finclose.llm.context_tree import code_lengths, iter_ngrams, build_tree
from finclose.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

ENGLISH = "the weather is rather wet this month and the river is high "
GERMAN = "das wetter ist ziemlich schlecht und der fluss führt hochwasser "


def reference_bits(training_text: str, text: str, order: int) -> float:
    def context_byte_pairs(value: str):
        data = b" " * order + value.encode()
        return [
            ([data[pos - k : pos] for k in range(order, -1, -1)], data[pos])
            for pos in range(order, len(data))
        ]

    context_counts = defaultdict(Counter)
    for contexts, byte in context_byte_pairs(training_text):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in context_byte_pairs(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def extract_ngrams(text: str, order: int) -> np.ndarray:
    return np.concatenate(
        [ngrams for _, ngrams in iter_ngrams(pa.array([text]), order)]
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.text("ab cé", min_size=1), st.text("ab cdé語", min_size=1), st.integers(0, 6))
def test_code_lengths_match_reference_ppm(training_text, text, order):
    tree = build_tree(
        *np.unique(extract_ngrams(training_text, order), return_counts=True), order
    )
    ngrams = extract_ngrams(text, order)
    assert code_lengths(tree, ngrams).sum() == pytest.approx(
        reference_bits(training_text, text, order), abs=1e-3
    )
    next_byte_ngrams = ngrams[-1] // 256 * 256 + np.arange(256)
    assert np.exp2(-code_lengths(tree, next_byte_ngrams)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_ngrams_are_independent_of_batch_size(monkeypatch):
    texts = pa.array(["abcdefghijk", "", "é", "xyz"])
    (single_batch,) = iter_ngrams(texts, 3)
    monkeypatch.setattr(context_tree, "_BYTES_PER_STEP", 2)
    assert np.array_equal(np.hstack(list(iter_ngrams(texts, 3))), single_batch)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_books, sample_documents, tmp_path
):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    rows = queries.document_languages(spark, sample_books).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )

    masked_label = F.when(queries.is_held_out(), "xx").otherwise(F.col("lang"))
    docs = queries.read_corpus_table(spark, sample_books).withColumn(
        "lang", masked_label
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        collect_tuples(queries.document_languages(spark, str(tmp_path))), rows
    )


def test_handles_edge_case_texts_ties_duplicates_and_conflicting_columns(spark):
    labelled_df = documents(
        spark,
        [ENGLISH, GERMAN, GERMAN, "1 2", None, "x"],
        lang=["en", "de", "at", "no", "no", None],
    )
    model = fit_language_model(labelled_df, bytes_per_language=1)
    assert model.languages == ["at", "de", "en"]
    texts = [
        None,
        "",
        "12 + 34 😀",
        "this river",
        "this river",
        "der fluss",
        GERMAN * 999 + ENGLISH * 40_000,
        "河水很高",
    ]
    docs = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    rows = identify_languages(docs, model).collect()
    expected = [("und", 0.0)] * 3 + [("en", 1.0)] * 2 + [("at", 0.5), ("en", 1.0)]
    assert [
        (row.lang_pred, round(row.score, 3)) for row in rows[:-1]
    ] == expected and rows[0]["row"] == "mine"
    assert filter_known_languages(docs, model).collect() == [
        docs.collect()[index] for index in (3, 4, 6)
    ]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, [], lang=[]))
    assert collect_tuples(identify_languages(documents(spark, ["text"]), model)) == [
        (0, "text", "und", 0.0, None)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_filter_rejects_duplicated_mislabelled_text(spark):
    texts = [ENGLISH * repeats for repeats in range(5, 15)] + ["河水很高" * 3] * 4
    docs = documents(spark, texts, lang=["en"] * len(texts))
    assert [
        row.doc_id
        for row in filter_known_languages(docs, fit_language_model(docs)).collect()
    ] == list(range(10))


def test_filter_keeps_text_with_unseen_numbers(spark):
    rng = random.Random(1)
    texts = [f"{ENGLISH * 9}{rng.randrange(10**16)}" for _ in range(20)]
    model = fit_language_model(documents(spark, texts, lang=["en"] * len(texts)))
    assert (
        filter_known_languages(
            documents(spark, [f"the river {rng.randrange(10**40)}"]), model
        ).count()
        == 1
    )


@pytest.mark.parametrize("repeats", [1, 100])
def test_filter_rejects_mislabelled_text_regardless_of_training_size(spark, repeats):
    # The last text is synthetic and intentionally mislabelled.
    docs = documents(
        spark,
        [ENGLISH * repeats, ENGLISH * (repeats + 1), "河水很高" * 9],
        lang=["en"] * 3,
    )
    assert [
        row.doc_id
        for row in filter_known_languages(docs, fit_language_model(docs)).collect()
    ] == [0, 1]


def test_leave_one_out_scoring_excludes_training_text_and_its_duplicates(spark):
    docs = documents(spark, [ENGLISH, GERMAN, GERMAN], lang=["en"] * 3)
    rows = identify_languages(docs, fit_language_model(docs)).collect()
    german_tree = build_tree(
        *np.unique(np.tile(extract_ngrams(GERMAN, 4), 2), return_counts=True), 4
    )
    expected = [code_lengths(german_tree, extract_ngrams(ENGLISH, 4)).sum()] + [
        reference_bits(ENGLISH, GERMAN, 4)
    ] * 2
    assert [
        row.bits_per_byte * len(row.text.encode()) for row in rows
    ] == pytest.approx(expected, abs=1e-3)
    duplicates_df = documents(spark, [ENGLISH] * 2, lang=["en"] * 2)
    assert {
        row.lang_pred
        for row in identify_languages(
            duplicates_df, fit_language_model(duplicates_df)
        ).collect()
    } == {"und"}
