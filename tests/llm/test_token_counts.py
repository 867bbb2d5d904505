"""Tests that token counts merged from overlapping chunks match whole-text tokenization."""

import random

import pytest

from finclose.llm import queries
from finclose.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    vocabulary_path,
    whole_text_encoder,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

# Fragments sensitive to chunk boundaries: special tokens, contractions, combining marks and whitespace runs.
FRAGMENTS = [
    "<|endoftext|>",
    "<|end",
    "<s>",
    "we're",
    "'",
    "'ll",
    "e\u0301",
    "\u0301",
    "ΟΔΟΣ",
    "İ",
    "한글",
    "😀",
    "1234",
]
FRAGMENTS += [
    " ",
    " ",
    " ",
    " ",
    "   ",
    "\n\n",
    "\u00a0",
    "\x1f",
    "...",
    "the",
    "Unbelievable",
    "漢字",
]


def random_edge_case_text(seed: int, num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(FRAGMENTS, k=num_fragments))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_whole_text_tokenization(spark, name):
    texts = EDGE_CASE_TEXTS + [
        random_edge_case_text(seed, 12 * seed) for seed in range(120)
    ]
    texts += [
        "ab" * 3000,
        " " * 700 + "x",
        "so far " * 99 + "=" * 900 + " and on" * 99,
        "x " * 128,
        "x " * 128 + "y",
    ]
    counts_df = count_tokens(
        documents(spark, texts),
        vocabulary_path(name),
        chunk_chars=256,
        overlap_chars=64,
    )
    encode = whole_text_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(collect_tuples(counts_df.drop("n_chunks")), expected)
    assert counts_df.filter("n_chunks > 5").count() > 0


def test_large_texts_are_chunked_and_chunks_widen_only_when_misaligned(spark):
    texts = [
        random_edge_case_text(1, 100_000),
        "word " * 6500 + "q" * 600 + " word" * 7000,
    ]
    rows = count_tokens(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [
        len(whole_text_encoder()(text)) for text in texts
    ]
    assert [row.n_chunks for row in rows] == [
        -(-(len(texts[0]) - 256) // (32_768 - 256)),
        3,
    ]


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    long_text = "one two three " * 40
    docs = with_conflicting_columns(
        documents(spark, [long_text, long_text, long_text, "one"], [7, 7, None, None])
    )
    counts_df = count_tokens(docs, chunk_chars=256, overlap_chars=64).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(
        collect_tuples(counts_df), [(7, 120), (7, 120), (None, 120), (None, 1)]
    )
    assert count_tokens(documents(spark, [])).collect() == []


def test_token_counts_query_matches_reference_on_sample(
    spark, sample_books, sample_documents
):
    expected_counts = {
        doc["doc_id"]: len(whole_text_encoder()(doc["text"]))
        for doc in sample_documents
    }
    counts_df = queries.token_counts(spark, sample_books).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert_same_rows(
        collect_tuples(counts_df),
        [(doc_id, count, count > 2048) for doc_id, count in expected_counts.items()],
    )


def test_cjk_chunks_are_merged_without_widening(spark):
    name = "piece_bpe_32k.model"
    text = "".join(random.Random(1).choices("河水很高的城市。", k=5000))
    counts_df = count_tokens(
        documents(spark, [text]),
        vocabulary_path(name),
        chunk_chars=564,
        overlap_chars=64,
    )
    assert collect_tuples(counts_df.select("n_tokens", "n_chunks")) == [
        (len(whole_text_encoder(name)(text)), 10)
    ]
