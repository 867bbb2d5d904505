"""Check that jobs with persisted tables are idempotent, resumable and independent of input batching."""

import os

import pyarrow.parquet as pq
import pytest

from finclose.plans import incremental, merges
from finclose.sources.schemas import (
    ACCOUNTS,
    FEEDER_POSTINGS,
    INVOICES,
    INVOICE_CHANGES,
    JOURNAL,
)
from finclose.sources.stored import KeyedTable
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    write_input_file,
    get_file_mtimes,
    make_records,
    read_input_rows,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("job", "base", "feed"),
    [
        (merges.feeder_journal_merge, JOURNAL, FEEDER_POSTINGS),
        (merges.invoice_change_merge, INVOICES, INVOICE_CHANGES),
    ],
)
def test_merge_handles_out_of_order_batches_and_is_idempotent(
    spark, awkward_books, tmp_path, job, base, feed
):
    input_dir = write_input_file(
        tmp_path / "in", base, read_input_rows(awkward_books, base)
    )
    out_dir = tmp_path / "out"
    feed_rows = read_input_rows(awkward_books, feed)
    for batch_index in range(3):
        write_input_file(input_dir, feed, feed_rows[batch_index::3])
        assert_matches_sql(job, job(spark, input_dir, str(out_dir)), input_dir)
    output_before_rerun = get_file_mtimes(out_dir), set(out_dir.rglob("*"))

    assert_matches_sql(job, job(spark, input_dir, str(out_dir)), input_dir)
    assert (get_file_mtimes(out_dir), set(out_dir.rglob("*"))) == output_before_rerun


def test_stale_change_does_not_overwrite_newer_change_or_restore_deleted_invoice(
    spark, tmp_path
):
    def merge_changes(dir_name: str, *changes: tuple):
        fields = ("invoice_no", "change_id", "change_type", "status")
        input_dir = write_input_file(
            tmp_path / dir_name, INVOICES, [{"invoice_no": "A"}, {"invoice_no": "B"}]
        )
        rows = [
            dict(zip(fields, change, strict=True), changed_at="2025-01-09")
            for change in changes
        ]
        write_input_file(input_dir, INVOICE_CHANGES, rows)
        return collect_tuples(
            merges.invoice_change_merge(spark, input_dir, str(tmp_path / "out")).select(
                "invoice_no", "status"
            )
        )

    assert merge_changes("first", ("A", 8, "D", None), ("B", 9, "U", "PAID")) == [
        ("B", "PAID")
    ]
    assert merge_changes("late", ("A", 1, "U", "OPEN"), ("B", 2, "D", None)) == [
        ("B", "PAID")
    ]


def test_incremental_close_resumes_after_interruption(
    spark, awkward_books, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def fail_after_three_batches(table, batch_id, df):
        if len(table.changes.batches()) == 3:
            raise InterruptedError
        original_upsert(table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_after_three_batches)
        incremental.incremental_period_close(spark, awkward_books, str(tmp_path))
    mtimes_before_resume = get_file_mtimes(tmp_path)

    resumed_df = incremental.incremental_period_close(
        spark, awkward_books, str(tmp_path)
    )
    assert_matches_sql(incremental.incremental_period_close, resumed_df, awkward_books)
    assert (
        mtimes_before_resume
        and mtimes_before_resume.items() < get_file_mtimes(tmp_path).items()
    )


def test_incremental_close_handles_out_of_order_batches(spark, awkward_books, tmp_path):
    postings = read_input_rows(awkward_books, JOURNAL)
    for batch_index in range(3):
        input_dir = write_input_file(tmp_path / "in", JOURNAL, postings[batch_index::3])
        result_df = incremental.incremental_period_close(
            spark, input_dir, str(tmp_path / "out")
        )
        assert_matches_sql(incremental.incremental_period_close, result_df, input_dir)


def test_late_arriving_row_restates_closed_quarter_without_rereading_files(
    spark, tmp_path
):
    def append_and_run_close(*postings: tuple) -> list[tuple]:
        input_dir = write_input_file(
            tmp_path / "in",
            JOURNAL,
            make_records("post_date entered_at amount_lc", *postings),
        )
        totals_df = incremental.incremental_period_close(
            spark, input_dir, str(tmp_path / "out")
        )
        return collect_tuples(
            totals_df.orderBy("batch_start", "period").select("period", "net_profit")
        )

    assert append_and_run_close(("2023-12-01", "2023-12-01", 1)) == [("P12/2023", 1)]
    december_mtimes = get_file_mtimes(tmp_path / "out")
    ((first_file, mtime_ns),) = get_file_mtimes(tmp_path / "in").items()
    # Corrupt the file, preserving its size and mtime, so that rereading it would fail.
    first_file.write_bytes(bytes(first_file.stat().st_size))
    os.utime(first_file, ns=(mtime_ns, mtime_ns))
    # Spark infers the schema from the first file by name, so make sure a valid file sorts first.
    pq.write_table(to_arrow_table(JOURNAL, []), first_file.with_name("0.parquet"))

    append_and_run_close(
        ("2024-03-05", "2024-03-05", 100), ("2024-03-31", "2024-04-02", 7)
    )
    assert append_and_run_close(("2024-03-30", "2024-03-30", 50)) == [
        ("P12/2023", 1),
        ("P03/2024", 150),
        ("P03/2024", 157),
    ]
    assert december_mtimes.items() <= get_file_mtimes(tmp_path / "out").items()
    first_file.unlink()
    assert append_and_run_close() == [("P03/2024", 150), ("P03/2024", 157)]


def test_period_reload_preserves_other_partitions_even_without_success_markers(
    spark, tmp_path
):
    spark = spark.newSession()
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")

    def write_inputs(dir_name: str, *postings: tuple) -> str:
        rows = [
            {"doc_no": "1", "post_date": post_date, "entered_at": entered_at}
            for post_date, entered_at in postings
        ]
        return write_input_file(
            write_input_file(tmp_path / dir_name, JOURNAL, rows), ACCOUNTS, []
        )

    def reload_period(input_dir: str, period: str) -> dict:
        totals_df = incremental.journal_period_reload(
            spark, input_dir, str(tmp_path / "out"), period=period
        )
        return dict(collect_tuples(totals_df.select("period", "posting_count")))

    entries = [
        (post_date, entered_at)
        for post_date in ("2024-11-30", "2024-12-01", None)
        for entered_at in ("2024-12-31", "2025-01-01")
    ]
    full_input_dir = write_inputs("full", *entries)
    assert reload_period(full_input_dir, "P12/2024") == {
        "P11/2024": 1,
        "P12/2024": 2,
        None: 1,
    }
    other_partition_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(tmp_path / "out").items()
        if "month_num=11" not in str(file)
    }
    for _ in range(2):
        assert reload_period(full_input_dir, "P11/2024") == {
            "P11/2024": 2,
            "P12/2024": 2,
            None: 1,
        }
    assert reload_period(write_inputs("emptied"), "P11/2024") == {
        "P12/2024": 2,
        None: 1,
    }
    assert other_partition_mtimes.items() <= get_file_mtimes(tmp_path / "out").items()
    with pytest.raises(ValueError, match="P13/2024"):
        reload_period(full_input_dir, "P13/2024")
