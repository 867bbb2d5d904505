"""Tests for audit, controlling and credit jobs, using small inputs with hand-calculated results."""

from datetime import date, datetime

from finclose.plans import auditing, credit_control, management, merges
from finclose.sources.schemas import (
    ALLOCATION_RULES,
    INVOICE_CHANGES,
    INVOICES,
    JOURNAL,
)
from tests.support import (
    assert_same_rows,
    write_input_file,
    make_records,
    collect_tuples,
)


def test_posting_is_late_from_sixth_day_of_next_month(spark, tmp_path):
    entries = [
        ("2024-03-05T23:59:59", 100),
        ("2024-03-06T00:00", -30),
        ("2024-03-15T12:00", -5),
    ]
    input_dir = write_input_file(
        tmp_path,
        JOURNAL,
        make_records("entered_at amount_lc", *entries, post_date="2024-02-29"),
    )
    assert collect_tuples(auditing.late_posting_cutoff(spark, input_dir)) == [
        ("1000", "P02/2024", 100, -35, 65, 2, 10)
    ]


def test_chained_corrections_resolve_to_root_document(spark, tmp_path):
    postings = [
        ("1", None, 100),
        ("1", None, 100),
        ("2", "1", -100),
        ("3", "2", 90),
        ("4", None, 7),
    ]
    input_dir = write_input_file(
        tmp_path, JOURNAL, make_records("doc_no corrects_doc_no amount_lc", *postings)
    )
    assert_same_rows(
        collect_tuples(auditing.correction_chains(spark, input_dir)),
        [("2", "1", 1, 3, 90), ("3", "1", 2, 3, 90)],
    )


def test_reciprocal_allocation_halves_residual_cost_each_iteration(spark, tmp_path):
    expense = {
        "post_date": "2024-01-05",
        "gl_account": "6",
        "cost_centre": "IT",
        "amount_lc": -300,
    }
    rules = [
        ("IT", "HR", 1),
        ("IT", "SHOP", 1),
        ("HR", "IT", 5),
        ("HR", "PLANT", 5),
        ("HR", "NONE", 0),
    ]
    write_input_file(
        tmp_path,
        ALLOCATION_RULES,
        make_records("sender_centre receiver_centre weight", *rules),
    )
    allocated_df = management.service_cost_allocation(
        spark, write_input_file(tmp_path, JOURNAL, [expense])
    ).drop("period")
    residual = 300 / 2**20
    expected = [
        ("IT", 300, residual),
        ("HR", 0, 0.0),
        ("SHOP", 0, (300 - residual) * 2 / 3),
        ("PLANT", 0, (300 - residual) / 3),
    ]
    assert_same_rows(collect_tuples(allocated_df), expected)


def test_variance_drivers_include_keys_added_or_removed_since_last_posted_period(
    spark, tmp_path
):
    january = [
        ("2024-01-09", "40", 100),
        ("2024-01-09", "60", -30),
        ("2024-01-09", "61", -8),
    ]
    march = [
        ("2024-03-09", "40", 110),
        ("2024-03-09", "61", -8),
        ("2024-03-09", "62", -30),
    ]
    input_dir = write_input_file(
        tmp_path,
        JOURNAL,
        make_records("post_date gl_account amount_lc", *january, *march),
    )
    drivers_df = management.profit_variance_drivers(spark, input_dir).drop(
        "profit_centre"
    )
    expected = [(1, "60", 0, -30, 30), (2, "62", -30, 0, -30), (3, "40", 110, 100, 10)]
    assert_same_rows(
        collect_tuples(drivers_df), [("P03/2024", *driver, 10) for driver in expected]
    )


def test_roll_rates_to_paid_and_next_bucket_are_weighted_by_amount(spark, tmp_path):
    invoices = [
        ("A", "2024-12-31", 60),
        ("B", "2025-01-01", 30),
        ("C", None, 10),
        ("D", "2024-11-30", 99),
    ]
    rows = make_records(
        "invoice_no paid_date invoice_amt",
        *invoices,
        post_date="2024-11-02",
        due_date="2024-12-01"
    )
    rates_df = credit_control.ageing_roll_rates(
        spark, write_input_file(tmp_path, INVOICES, rows * 2)
    )
    bucket_key = (date(2024, 11, 30), "current")
    assert_same_rows(
        collect_tuples(rates_df),
        [(*bucket_key, "paid", 1, 60, 0.6), (*bucket_key, "days_1_30", 2, 40, 0.4)],
    )


def test_status_history_closes_version_on_status_change_or_delete(spark, tmp_path):
    changes = [(1, "U", "OPEN"), (2, "U", "PAID"), (3, "D", None), (4, "I", "PAID")]
    rows = make_records("change_id change_type status", *changes, invoice_no="A")
    write_input_file(
        tmp_path,
        INVOICE_CHANGES,
        [row | {"changed_at": datetime(2025, 1, row["change_id"])} for row in rows],
    )
    input_dir = write_input_file(
        tmp_path, INVOICES, [{"invoice_no": "A", "status": "OPEN"}]
    )
    assert collect_tuples(
        merges.invoice_status_history(spark, input_dir).orderBy("version_no")
    ) == [
        ("A", 1, "OPEN", None, datetime(2025, 1, 2), False),
        ("A", 2, "PAID", datetime(2025, 1, 2), datetime(2025, 1, 3), False),
        ("A", 3, "PAID", datetime(2025, 1, 4), None, True),
    ]
