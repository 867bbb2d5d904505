"""Tests for input readers, CSV round trips, the strict line parser and persisted tables."""

import csv
import io
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finclose.plans.intake import invoice_csv_load
from finclose.sources.csv_products import (
    publish_data_products,
    read_product,
    write_product,
)
from finclose.sources.extracts import parse_lines
from finclose.sources.schemas import INVOICE_FIELDS, JOURNAL, JOURNAL_EXTRACT
from finclose.sources.stored import AppendTable, KeyedTable, key_range_id
from finclose.sources.tables import (
    MissingColumnError,
    load,
    read_invoices,
    read_journal,
)
from finclose.sources.workspace import materialize, create_scratch_dir
from tests.support import (
    assert_same_rows,
    write_input_file,
    get_file_mtimes,
    frame,
    collect_tuples,
)

# Synthetic edge cases for CSV writers and readers.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " a ",
    "a\rb",
    "a\r\nb",
    "\n",
    '"',
    '""',
    'a"b',
    "a\\",
    '\\"',
    "#x",
    "a,b",
    "\\N",
    "null",
]
EDGE_CASE_TEXTS += [
    "﻿x",
    "￿",
    "a\x00b",
    " ",
    "– ₹ \U0001f4ce",
    '"' * 50_000,
    "x" * 100_000,
]

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(st.lists(st.none() | st.text(), min_size=20))
@example([None, *EDGE_CASE_TEXTS])
def test_csv_round_trip_preserves_arbitrary_text(spark, texts):
    df = spark.createDataFrame(
        [(text, index, text) for index, text in enumerate(texts)],
        "a string, n int, b string",
    )
    path = write_product(df, create_scratch_dir(spark), "texts")
    assert collect_tuples(
        read_product(spark, path, df.schema, in_order=True)
    ) == collect_tuples(df)


def test_publish_writes_plain_csv_and_overwrites_previous_output(spark, tmp_path):
    df = spark.sql(
        """SELECT 'a "b", – c' AS text, DATE '2024-02-29' AS day, 123456789012.50 AS amount"""
    )
    publish_data_products({"report": df.union(df)}, str(tmp_path))
    paths = publish_data_products({"report": df}, str(tmp_path))
    (file,) = Path(paths["report"]).glob("*.csv")
    assert (
        file.read_text("utf-8")
        == 'text,day,amount\n"a ""b"", – c",2024-02-29,123456789012.50\n'
    )


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_write_product_rejects_unsafe_directory_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot put"):
        write_product(spark.range(1), str(tmp_path), name)


def test_read_journal_returns_same_rows_from_csv_and_orc(
    spark, awkward_books, tmp_path
):
    postings_df = load(spark, awkward_books, JOURNAL)
    postings_df.write.orc(str(tmp_path / "orc"))
    write_product(postings_df, str(tmp_path), "csv")
    for fmt in ("csv", "orc"):
        assert_same_rows(
            collect_tuples(read_journal(spark, str(tmp_path / fmt), fmt)),
            collect_tuples(postings_df),
        )


def test_csv_columns_are_matched_by_name_ignoring_order_and_case(spark, tmp_path):
    file = tmp_path / "invoices.csv"
    header = "STATUS,Note,INVOICE_AMT,PROFIT_CENTRE,DUE_DATE,POST_DATE,INVOICE_NO"
    file.write_bytes(f"{header}\r\nPAID,x,12.5,,2024-02-01,2024-01-01,007\r\n".encode())
    expected = (
        "007",
        date(2024, 1, 1),
        date(2024, 2, 1),
        None,
        Decimal("12.50"),
        "PAID",
    )
    assert collect_tuples(read_invoices(spark, str(file), "csv")) == [expected]


def test_large_csv_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    file = tmp_path / "invoices.csv"
    session = spark.newSession()
    file.write_text(
        "\n".join(
            [",".join(INVOICE_FIELDS), *(f'{i},,,"E, ""W""",1.5,' for i in range(9000))]
        )
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    partition_counts = (
        read_invoices(session, str(file), "csv")
        .groupBy(F.spark_partition_id(), "profit_centre")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 8
        and sum(row["count"] for row in partition_counts) == 9000
        and partition_counts[0].profit_centre == 'E, "W"'
    )


def test_parquet_load_skips_schema_merge_when_all_columns_are_present(spark, tmp_path):
    write_input_file(tmp_path, JOURNAL, [{"doc_no": "1"}])
    (tmp_path / JOURNAL.file_name / "zzz.parquet").write_text(
        "deliberately corrupt, so that opening it would fail"
    )
    assert load(spark, str(tmp_path), JOURNAL).columns == list(JOURNAL.columns)


def test_missing_required_column_raises_error(spark, tmp_path):
    frame(spark, JOURNAL, [{"doc_no": "1"}]).drop("amount_lc").write.parquet(
        str(tmp_path / "journal")
    )
    with pytest.raises(MissingColumnError, match="amount_lc"):
        read_journal(spark, str(tmp_path / "journal"))


def test_optional_column_is_read_when_missing_from_older_files(spark, tmp_path):
    postings_df = frame(spark, JOURNAL, [{"doc_no": "1", "company_code": "2000"}])
    postings_df.drop("company_code").write.parquet(str(tmp_path / "2023"))
    postings_df.write.parquet(str(tmp_path / "2024"))
    assert {
        row.company_code for row in read_journal(spark, f"{tmp_path}/*").collect()
    } == {None, "2000"}


@hypothesis_settings
@given(
    st.lists(st.text(), min_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
@example(EDGE_CASE_TEXTS, csv.QUOTE_MINIMAL)
@example(EDGE_CASE_TEXTS, csv.QUOTE_ALL)
def test_parse_lines_reads_csv_writer_output(spark, texts, quoting):
    def to_csv_line(text: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(["key", text, text])
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = frame(
        spark, JOURNAL_EXTRACT, [{"raw_line": to_csv_line(text)} for text in texts]
    )
    parsed_df = parse_lines(lines_df, {"key": "string", "a": "string", "b": "string"})
    assert collect_tuples(parsed_df.select("a", "b", "reject_reason")) == [
        (text or None, text or None, None) for text in texts
    ]


def test_rejected_lines_are_quarantined_once_with_file_name_raw_line_and_first_reason(
    spark, tmp_path
):
    # Synthetic invalid lines, mapped to their expected reject reasons.
    invalid_lines = {
        'A,2024-01-01,2024-01-31,"EAST,1.00,OPEN': "malformed",
        "A;2024-01-01;2024-01-31;EAST;1.00;OPEN": "malformed",
        ",2024-02-30,2024-01-31,EAST,x,OPEN": "missing_key",
        "A,2024-01-01,2023-02-29,EAST,x,OPEN": "bad_date",
        "A,0000-01-01,,EAST,1,OPEN": "bad_date",
        'A,2024-01-01,2024-01-31,EAST,"1,250.00",OPEN': "bad_amount",
    }
    input_file = tmp_path / "in box" / "2024" / "march + 100%.csv"
    input_file.parent.mkdir(parents=True)
    input_file.write_text(
        "\n".join(
            [",".join(INVOICE_FIELDS), 'B,"",,"E, W",-007.5,', "", *invalid_lines]
        )
    )
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        invoice_csv_load(spark, str(tmp_path / "in box"), out_dir, from_files=True)
    quarantined_df = spark.read.parquet(f"{out_dir}/invoice_lines_rejected").drop(
        "line_id"
    )
    assert_same_rows(
        collect_tuples(quarantined_df),
        [("2024/march + 100%.csv", *case) for case in invalid_lines.items()],
    )
    accepted_df = spark.read.parquet(f"{out_dir}/invoice_lines_accepted").drop(
        "line_id", "file_name"
    )
    assert collect_tuples(accepted_df) == [
        ("B", None, None, "E, W", Decimal("-7.50"), None)
    ]


def make_key_value_df(spark, values: dict):
    return spark.createDataFrame(list(values.items()), "key string, value bigint")


def test_uncommitted_batch_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "log", make_key_value_df(spark, {}).schema
    )
    table.write(0, make_key_value_df(spark, {"a": 1}))
    table.write(1, make_key_value_df(spark, {"half": 2}))
    (tmp_path / "log" / "batch=1" / "_SUCCESS").unlink()
    assert dict(collect_tuples(table.read())) == {"a": 1}
    table.write(1, make_key_value_df(spark, {"whole": 2}))
    assert dict(collect_tuples(table.read())) == {"a": 1, "whole": 2}


@pytest.mark.parametrize("in_ranges", [False, True])
def test_keyed_table_preserves_upsert_semantics_across_compactions(
    spark, tmp_path, in_ranges
):
    key_range = key_range_id("key", 10) if in_ranges else None
    table = KeyedTable(
        spark,
        str(tmp_path),
        "state",
        make_key_value_df(spark, {}).schema,
        ["key"],
        key_range,
        compact_after=2,
    )
    expected_states = [{"a15": 0, None: 0, "kept17": 0, "kept99": 0}]
    table.initialise(lambda: make_key_value_df(spark, expected_states[0]))
    for batch_id, keys in enumerate(
        [["a15", "b25"], [None, "b26"], [], ["a15", None], [""]], start=1
    ):
        table.upsert(batch_id, make_key_value_df(spark, dict.fromkeys(keys, batch_id)))
        expected_states.append(expected_states[-1] | dict.fromkeys(keys, batch_id))
    table.initialise(lambda: make_key_value_df(spark, {"ignored": 1}))
    assert len(list((tmp_path / "state" / "snapshots").iterdir())) == 3
    for batch_id, state in enumerate(expected_states):
        assert_same_rows(collect_tuples(table.read(before=batch_id + 1)), state.items())
    assert_same_rows(
        collect_tuples(KeyedTable.open(spark, str(tmp_path), "state", ["key"]).read()),
        expected_states[-1].items(),
    )


def test_small_batch_reads_and_compacts_only_affected_key_ranges(
    spark, tmp_path, without_broadcasts
):
    initial_df = spark.range(500).selectExpr("'AR' || id AS key", "id AS value")
    table = KeyedTable(
        spark,
        str(tmp_path),
        "state",
        initial_df.schema,
        ["key"],
        key_range_id("key", 100),
        compact_after=2,
    )
    table.initialise(lambda: initial_df)
    initial_mtimes = get_file_mtimes(tmp_path)
    for batch_id in (1, 2, 3):
        updates_df = make_key_value_df(spark, {"AR350": batch_id})
        assert {
            Path(file).parent.name for file in table.lookup(updates_df).inputFiles()
        } == {"key_range=3"}
        table.upsert(batch_id, updates_df)
    assert {
        file.parent.name
        for file, _ in get_file_mtimes(tmp_path).items() - initial_mtimes.items()
    } == {"key_range=3"}
    assert (tmp_path / "state" / "snapshots" / "batch=2").exists()
    assert dict(collect_tuples(table.read())) == dict(collect_tuples(initial_df)) | {
        "AR350": 3
    }


def test_keyed_table_add_is_idempotent_and_writes_only_batch_keys(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "sums", make_key_value_df(spark, {}).schema, ["key"]
    )
    table.add(0, make_key_value_df(spark, {"a": 1, None: 2}))
    for _ in range(2):
        table.add(1, make_key_value_df(spark, {None: 10}))
    assert dict(collect_tuples(table.read())) == {"a": 1, None: 12}
    assert dict(
        collect_tuples(KeyedTable.open(spark, str(tmp_path), "sums", ["key"]).read())
    ) == {"a": 1, None: 12}
    assert collect_tuples(table.changes.read_batch(1)) == [(None, 12)]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
