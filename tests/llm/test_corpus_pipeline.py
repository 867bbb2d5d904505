"""Tests that each pipeline stage handles its injected bad records and leaves clean documents unchanged."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from finclose.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    whole_text_encoder,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def make_pseudo_english(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["th", "er", "an", "ing", "ou", "st"], k=3))
        for _ in range(num_words)
    )


def make_corpus(spark, texts: list, ids: list | None = None):
    metadata = {"lang": ["en", "en", None], "source": ["web", None, "books"]}
    columns = {
        name: (values * len(texts))[: len(texts)] for name, values in metadata.items()
    }
    return documents(spark, texts, ids, **columns).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def test_stage_outputs_and_end_to_end_run(spark, tmp_path):
    clean_texts = [make_pseudo_english(seed, 200) for seed in range(40)]
    unique_text = make_pseudo_english(99, 150)
    duplicate_passage = " ".join(clean_texts[2].split()[50:110])
    dirty_texts = [
        None,
        "123 456",
        "河水很高" * 9,
        clean_texts[0],
        f"{clean_texts[1]} thanst",
        f"{unique_text} {duplicate_passage}",
        duplicate_passage,
    ]
    docs = make_corpus(spark, clean_texts + dirty_texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())
    filtered, doc_deduped, passage_deduped, mixed, packed = stage_outputs

    assert {row.doc_id for row in filtered} == {*range(40), 43, 44, 45, 46}
    assert {row.doc_id for row in doc_deduped} == {*range(40), 45, 46}
    assert {row.doc_id: row.text for row in passage_deduped} == dict(
        enumerate(clean_texts)
    ) | {45: unique_text}
    assert all(row.n_chars == len(row.text) for row in passage_deduped)
    assert set(mixed) <= set(passage_deduped) and len(mixed) == pytest.approx(
        1.5 * len(passage_deduped), abs=2
    )
    expected_lengths = Counter(
        (row.doc_id, len(whole_text_encoder()(row.text)) + 1) for row in mixed
    )
    assert Counter((row.doc_id, row.length) for row in packed) == expected_lengths
    assert_same_rows(collect_tuples(corpus_pipeline.run(spark, str(tmp_path))), packed)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(spark, name, stage):
    texts = [
        make_pseudo_english(1, 50_000),
        "thanst erou",
        "thanst erou",
        "ingst anth",
        *EDGE_CASE_TEXTS,
    ]
    result = stage(
        spark,
        with_conflicting_columns(
            make_corpus(spark, texts, [0, 1, 1, None, *range(2, 12)])
        ),
        "",
    )
    assert 0 in {row.doc_id for row in result.collect()}
    assert name == STAGES[-1][0] or tuple(result.columns) == DOCUMENT_COLUMNS
    assert stage(spark, make_corpus(spark, []), "").collect() == []
