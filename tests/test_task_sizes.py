"""Check that the row count per shuffle task stays bounded as the number of postings grows."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.models import account_coding, anomalies
from finclose.operators import (
    accounting,
    audit,
    copies,
    joins,
    partitioning,
    sliced_window,
)
from finclose.session import ensure_min_shuffle_partitions, get_shuffle_partitions
from finclose.sources.workspace import materialize
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

POSTING_COUNT = 12_000
ROWS_PER_TASK = 300


@pytest.fixture
def small_tasks(monkeypatch):
    """Scale down the target task size and the minimum slice size (1% of a task) to suit the small test dataset."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(sliced_window, "_MIN_ROWS_PER_SLICE", ROWS_PER_TASK // 100)


@pytest.fixture
def journal(spark) -> DataFrame:
    """Return synthetic postings whose account and line text differ between even and odd document numbers."""
    postings_df = spark.range(POSTING_COUNT, numPartitions=2).selectExpr(
        "format_string('%05d', id) AS doc_no",
        "if(id < 6000, DATE '2023-12-31', DATE '2024-01-01') AS post_date",
        "concat('6', id % 2) AS gl_account",
        "'C' AS cost_centre",
        "'P' AS profit_centre",
        "CAST(-2 AS decimal(18, 2)) AS amount_lc",
        "'KR' AS doc_type",
        "CAST(NULL AS string) AS corrects_doc_no",
        "if(id % 2 = 0, 'office rent', 'rail fare') AS line_text",
        "TIMESTAMP_NTZ '2024-01-02 10:00:00' AS entered_at",
    )
    return materialize(postings_df)


def collect_and_check_task_sizes(df: DataFrame) -> list[tuple]:
    """Collect the rows and assert that each partition is under 3x the target size, allowing for uneven hashing."""
    rows_with_partition_id = df.select(F.spark_partition_id(), "*").collect()
    assert (
        max(Counter(row[0] for row in rows_with_partition_id).values())
        < 3 * ROWS_PER_TASK
    )
    return [tuple(row[1:]) for row in rows_with_partition_id]


def with_hot_key_duplicates(journal_df: DataFrame, duplicate_count: int) -> DataFrame:
    """Return the journal with `duplicate_count` extra copies of its last document."""
    last_doc_df = journal_df.filter(F.col("doc_no") == str(POSTING_COUNT - 1))
    return journal_df.union(
        last_doc_df.crossJoin(journal_df.sparkSession.range(duplicate_count)).drop("id")
    )


@pytest.mark.parametrize("times", [0, 3000])
def test_running_balance_has_bounded_task_sizes(journal, small_tasks, times):
    actual = collect_and_check_task_sizes(
        accounting.account_running_balance(with_hot_key_duplicates(journal, times))
    )
    expected = [
        (f"{i:05}", i // 2 + 1, -2 * (i // 2 + 1)) for i in range(POSTING_COUNT)
    ]
    assert_same_rows(
        [(doc_no, line_no, balance) for doc_no, *_, line_no, balance in actual],
        expected,
    )


def test_hot_and_null_keys_are_preaggregated_before_shuffle(
    spark, small_tasks, monkeypatch
):
    shuffle_outputs = []
    original_partitioned = partitioning.partitioned

    def spy_partitioned(*args) -> DataFrame:
        shuffle_outputs.append(original_partitioned(*args))
        return shuffle_outputs[-1]

    monkeypatch.setattr(partitioning, "partitioned", spy_partitioned)
    skewed_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    expected = [(0, 3000), (None, 3000), *((key, 1) for key in range(1, 9000, 3))]
    assert_same_rows(
        collect_and_check_task_sizes(partitioning.count_copies(skewed_df, ["key"])),
        expected,
    )
    assert collect_and_check_task_sizes(*shuffle_outputs)


def test_account_suggestion_has_bounded_task_sizes(spark, journal, small_tasks):
    original_shuffle_partitions = get_shuffle_partitions(spark)
    accounts_df = spark.range(2).selectExpr("concat('6', id) AS gl_account")
    suggestions_df = account_coding.account_suggestion(
        with_hot_key_duplicates(journal, 3000), accounts_df, date(2024, 1, 1)
    )
    expected = [
        (f"{i:05}", f"6{i % 2}", f"6{i % 2}", 3000 / 3001)
        for i in range(6000, POSTING_COUNT)
    ]
    assert_same_rows(collect_and_check_task_sizes(suggestions_df), expected)
    assert get_executed_plan(suggestions_df).count("REPARTITION_BY_NUM") == 1
    assert get_shuffle_partitions(spark) == original_shuffle_partitions


def test_deduplication_has_bounded_task_sizes_with_many_duplicate_keys(
    journal, small_tasks, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(
        copies,
        "materialize",
        lambda df: collect_and_check_task_sizes(df) and materialize(df),
    )
    deduplicated_df = copies.deduplicate(journal.union(journal), "doc_no")
    assert_same_rows(
        collect_and_check_task_sizes(deduplicated_df), collect_tuples(journal)
    )


def test_shuffle_join_has_bounded_task_sizes(spark, small_tasks, without_broadcasts):
    skewed_df = spark.range(POSTING_COUNT).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.skew_aware_join(
        skewed_df, lookup_df, "key", spread_by="id", how="left", row_count=POSTING_COUNT
    )
    assert_same_rows(
        collect_and_check_task_sizes(joined_df),
        collect_tuples(skewed_df.join(lookup_df, "key", "left")),
    )


def test_duplicate_detection_has_bounded_task_sizes(journal, small_tasks):
    duplicate_groups_df = journal.withColumns(
        {"gl_account": F.lit("60"), "amount_lc": F.expr("int(doc_no) div 6 + 1")}
    )
    actual = collect_and_check_task_sizes(
        audit.duplicate_postings(materialize(duplicate_groups_df), within_days=7)
    )
    duplicate_ids = [i for i in range(POSTING_COUNT) if i % 6]
    assert_same_rows(
        actual, [(f"{i:05}", f"{i - 1:05}", 0, "60", i // 6 + 1) for i in duplicate_ids]
    )


@pytest.mark.parametrize(
    ("group_size", "times"), [(6, 1), (POSTING_COUNT, 1), (POSTING_COUNT, 3000)]
)
def test_input_splits_are_subdivided_before_shuffle_with_many_partitions(
    spark, journal, small_tasks, monkeypatch, group_size, times
):
    shuffle_inputs = []
    original_partitioned = partitioning.partitioned

    def spy_partitioned(df: DataFrame, *args) -> DataFrame:
        shuffle_inputs.append(df)
        return original_partitioned(df, *args)

    for module in (partitioning, sliced_window):
        monkeypatch.setattr(module, "partitioned", spy_partitioned)
    amount = F.expr(f"int(doc_no) div {group_size} + 1")
    duplicate_key_cols = {
        "gl_account": F.lit("60"),
        "cost_centre": F.lit(None).cast("string"),
        "amount_lc": amount,
    }
    postings_df = materialize(
        with_hot_key_duplicates(journal, times).withColumns(duplicate_key_cols)
    )
    with ensure_min_shuffle_partitions(spark, 201):
        actual = collect_tuples(audit.duplicate_postings(postings_df, within_days=7))
    assert (
        max(
            Counter(
                collect_tuples(shuffle_inputs[0].select(F.spark_partition_id()))
            ).values()
        )
        < 5 * ROWS_PER_TASK
    )
    expected = [
        (f"{i:05}", f"{i - 1:05}", int(i == 6000), "60", i // group_size + 1)
        for i in range(POSTING_COUNT)
        if i % group_size
    ]
    assert_same_rows(actual, expected)


def test_large_input_splits_are_scanned_once_before_shuffle_with_few_partitions(
    journal, small_tasks
):
    assert (
        get_executed_plan(
            partitioning.read_in_passes(journal, POSTING_COUNT, POSTING_COUNT // 2)
        ).count("FileScan")
        == 1
    )


def test_anomaly_preprocessing_has_bounded_task_sizes(journal, monkeypatch, request):
    expected = collect_tuples(anomalies.posting_anomaly_scores(journal))
    request.getfixturevalue("small_tasks")
    monkeypatch.setattr(
        anomalies,
        "materialize",
        lambda df: collect_and_check_task_sizes(df) and materialize(df),
    )
    assert_same_rows(
        collect_tuples(
            anomalies.posting_anomaly_scores(with_hot_key_duplicates(journal, 3000))
        ),
        expected,
    )
