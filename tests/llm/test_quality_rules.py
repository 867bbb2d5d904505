"""Tests that quality metrics match a Python reference and thresholds separate high- and low-quality documents."""

import runpy
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from finclose.llm import queries
from finclose.llm.quality_rules import COUNT_METRICS, Threshold, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_executed_plan, collect_tuples


def plain_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_count_metrics_match_reference(spark, sample_documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\r\na\n \n \na",
        "a " * 5,
        "a " * 6,
        "#*$%&|<>!",
        " ".join(random_words(0, 100_000, 14)),
    ]
    texts += [
        " ".join(random_words(1, 5) * 2 + random_words(2, length))
        for length in (39, 40)
    ]
    texts += [" ".join(random_words(seed, seed, 2)) for seed in range(40)] + [
        doc["text"] for doc in sample_documents
    ]
    result_df = apply_quality_rules(documents(spark, texts)).orderBy("doc_id")
    assert collect_tuples(result_df.select(*COUNT_METRICS, "base_failed")) == list(
        map(plain_counts, texts)
    )


def test_each_quality_defect_fails_only_its_corresponding_rule(spark):
    words = [
        word
        for content in random_words(3, 40, 10**6)
        for word in ("the", f"{content}abcde")
    ]
    lines = [" ".join(words[start : start + 4]) for start in range(0, 80, 4)]
    # Synthetic texts: a clean baseline, then one intentional defect per case.
    cases = {
        " ".join(words): [],
        " ".join(words[:9]): ["n_words"],
        " ".join(words * 2): ["repeat_word_share"],
        " ".join(words + ["x" * 900]): ["mean_word_length"],
        " | ".join(words): ["symbols_per_word"],
        " ".join(random_words(3, 50)): ["stop_word_share"],
        " ".join(words).upper(): ["capital_share"],
        "\nmore\nless\n".join(lines): ["dup_line_share"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_share"],
        "...\n".join(lines): ["ellipsis_line_share"],
    }
    result_df = apply_quality_rules(documents(spark, list(cases))).orderBy("doc_id")
    assert collect_tuples(result_df.select("failed_rules", "kept")) == [
        (failures, not failures) for failures in cases.values()
    ]


def test_handles_custom_thresholds_duplicates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [" ".join(random_words(1, length)) for length in (12, 12, 13)],
            [None] * 3,
        )
    )
    result_df = apply_quality_rules(docs, [Threshold("n_words", at_most=12)])
    assert collect_tuples(result_df.select("n_words", "kept", "row")) == [
        (12, True, "mine")
    ] * 2 + [(13, False, "mine")]
    assert apply_quality_rules(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="beauty"):
        apply_quality_rules(docs, [Threshold("beauty", at_least=1)])


def test_quality_verdicts_query_matches_labels_without_shuffle_or_python_udfs(
    spark, sample_books
):
    verdicts_df = queries.quality_verdicts(spark, sample_books)
    kept_by_id = dict(
        collect_tuples(verdicts_df.filter("NOT base_failed").select("doc_id", "kept"))
    )
    labels = [
        row
        for row in pq.read_table(Path(sample_books) / "labels.parquet").to_pylist()
        if row["doc_id"] in kept_by_id
    ]
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"]]) >= 0.99
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if not row["quality"]])
        <= 0.05
    )
    plan = get_executed_plan(verdicts_df)
    assert "Exchange" not in plan and "Python" not in plan


def test_quality_verdicts_query_runs_from_cli(spark, tmp_path, monkeypatch):
    documents(spark, ["too short"]).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        "sys.argv",
        ["", "quality_verdicts", str(tmp_path), "--save-result", str(tmp_path)],
    )
    runpy.run_module("finclose.llm", run_name="__main__")
    assert pq.read_table(tmp_path / "quality_verdicts_result")[
        "failed_rules"
    ].to_pylist() == ["n_words"]
