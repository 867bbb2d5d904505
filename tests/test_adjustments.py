"""Tests for proposed adjustments, using small inputs with hand-calculated results."""

from datetime import date
from decimal import Decimal

from finclose.operators.adjustments import (
    bad_debt_provision,
    find_missing_accruals,
    suggest_code_corrections,
)
from finclose.operators.journal import with_reporting_columns
from finclose.sources.schemas import ACCOUNTS, COST_CENTRES, INVOICES, JOURNAL
from tests.support import assert_same_rows, frame, collect_tuples


def test_accrues_only_recurring_expenses_missing_from_closing_month(spark):
    dates = ["2023-11-01", "2023-12-31", "2024-01-15", "2024-02-29"]
    dates_by_account = {
        "6_stopped": dates[:3],
        "6_posted": dates,
        "6_started": dates[1:],
        "6_gap": dates[::2],
        "4_sales": dates[:3],
    }
    postings = [
        {
            "doc_no": account + day,
            "gl_account": account,
            "post_date": day,
            "amount_lc": -100 - (day == dates[0]),
        }
        for account, post_dates in dates_by_account.items()
        for day in post_dates
    ]
    gl_df = with_reporting_columns(frame(spark, JOURNAL, postings * 2))
    assert collect_tuples(find_missing_accruals(gl_df, date(2024, 2, 29), 3)) == [
        ("1000", "6_stopped", None, Decimal("-100.33"))
    ]


def test_provision_applies_historical_loss_rates_to_every_bucket(spark):
    fields = ("invoice_no", "post_date", "due_date", "paid_date", "invoice_amt")
    rows = [
        ("paid in time", "2024-01-05", "2024-02-05", "2024-03-31", 300),
        ("never paid", "2024-01-05", "2024-02-05", None, 100),
        ("new", "2024-03-05", "2024-04-05", None, 1000),
    ]
    invoices_df = frame(
        spark, INVOICES, [dict(zip(fields, row, strict=True)) for row in rows]
    )
    provision_df = bad_debt_provision(
        invoices_df, date(2024, 3, 31), loss_after_months=2, history_months=12
    )
    assert_same_rows(
        collect_tuples(provision_df),
        [(None, "current", 1000, 0.25, 250.0), (None, "days_31_60", 100, 0.25, 25.0)],
    )
    no_history_df = bad_debt_provision(
        invoices_df, date(2024, 3, 31), loss_after_months=6, history_months=12
    )
    assert [row.provision for row in no_history_df.collect()] == [None, None]


def test_suggests_code_only_for_unique_master_data_match(spark):
    codes = [("0600 ", "hr"), ("600", " it"), ("999", "IT")]
    postings = [
        {"gl_account": account, "cost_centre": centre, "amount_lc": 5}
        for account, centre in codes
    ]
    corrections_df = suggest_code_corrections(
        with_reporting_columns(frame(spark, JOURNAL, postings)),
        frame(spark, ACCOUNTS, [{"gl_account": "600"}]),
        frame(
            spark,
            COST_CENTRES,
            [{"cost_centre": centre} for centre in ("IT", "HR", "Hr")],
        ),
    )
    suggestions = dict(collect_tuples(corrections_df.select("code", "suggested_code")))
    assert suggestions == {"0600 ": "600", "999": None, " it": "IT", "hr": None}
