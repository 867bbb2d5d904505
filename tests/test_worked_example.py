"""Test the financial close reports against hand-calculated results for nine postings and eight invoices.

The postings cover rounding ties, a leap day, a month without revenue, a missing month, a reversal, a refund,
an unknown document type, a revenue-only cost centre and a tie for the top cost centre. The invoices cover
every ageing bucket boundary.
"""

import csv
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finclose.functions.ageing import ageing_bucket
from finclose.operators import (
    dashboard,
    invoices,
    journal,
    ledger,
    receivables,
    summary,
    trends,
)
from finclose.sources.schemas import ACCOUNTS, INVOICES, JOURNAL
from tests.support import assert_same_rows, frame, collect_tuples

POSTINGS_CSV = """doc_no,post_date,gl_account,cost_centre,profit_centre,amount_lc,doc_type,cleared
1,2024-01-05,400000,SALES,INDIA,800.00,DR,Y
2,2024-01-31,500000,OPS,INDIA,-799.00,KR,Y
3,2024-02-29,400100,SALES,USA,205.00,DR,N
4,2024-02-10,600000,HR,USA,-300.00,SA,Y
5,2024-03-15,600000,HR,EUROPE,-499.00,SA,N
6,2024-05-02,400000,SALES,USA,500.00,DR,Y
7,2024-05-03,400000,SALES,USA,-100.00,SA,Y
8,2024-05-20,620000,IT,INDIA,50.00,ZZ,N
9,2024-05-31,700000,IT,INDIA,-150.00,AB,Y"""

INVOICES_CSV = """invoice_no,post_date,due_date,profit_centre,invoice_amt,status
A,2024-12-01,2025-01-15,INDIA,100.00,OPEN
B,2024-12-01,2024-12-31,INDIA,200.00,OVERDUE
C,2024-11-30,2024-12-30,INDIA,300.00,OPEN
D,2024-11-01,2024-12-01,INDIA,400.00,PAID
E,2024-12-05,2024-11-30,USA,500.00,OVERDUE
F,2024-10-02,2024-11-01,USA,600.00,OPEN
G,2024-10-01,2024-10-31,USA,700.00,PAID
H,2024-06-01,2024-07-01,APAC,0.00,OPEN"""


@pytest.fixture(scope="module")
def chart(spark):
    names = {
        "400000": "Goods – home",
        "400100": "Repairs",
        "500000": "Stock",
        "600000": "Pay",
        "620000": "Hosting",
    }
    return frame(
        spark,
        ACCOUNTS,
        [{"gl_account": account, "gl_desc": name} for account, name in names.items()],
    )


@pytest.fixture(scope="module")
def raw_postings(spark):
    return frame(spark, JOURNAL, csv.DictReader(POSTINGS_CSV.splitlines())).select(
        *JOURNAL.required
    )


@pytest.fixture(scope="module")
def gl(raw_postings, chart):
    return journal.journal_fact(raw_postings, chart)


@pytest.fixture(scope="module")
def ar(spark):
    return invoices.invoice_fact(
        frame(spark, INVOICES, csv.DictReader(INVOICES_CSV.splitlines())),
        date(2024, 12, 31),
    )


def assert_report_rows(report_df, *expected):
    assert_same_rows(collect_tuples(report_df), expected, ordered=True)


def test_journal_fact_adds_missing_company_and_currency(gl):
    calendar = (date(2024, 2, 29), "P02/2024", 2024)
    dimensions = ("1000", "400100", "Repairs", "SALES", "USA")
    assert_report_rows(
        gl.filter("doc_no = '3'"),
        ("3", *calendar, *dimensions, 205, "INR", "DR", "N", "Feb-2024", 2, 1, 0),
    )


def test_fiscal_calendar_labels_zero_pad_mistyped_year(spark):
    calendar_df = journal.with_fiscal_calendar(
        frame(spark, JOURNAL, [{"post_date": "0202-03-04"}])
    )
    assert_report_rows(calendar_df.select("period", "month"), ("P03/0202", "Mar-0202"))


def test_pnl_trend(gl):
    assert_report_rows(
        trends.pnl_trend(gl),
        (2024, "P01/2024", 1, 800, 799, 1, 0.12, None, None, None, 800),
        (2024, "P02/2024", 2, 205, 300, -95, -46.34, 800, -595, -74.38, 502),
        (2024, "P03/2024", 3, 0, 499, -499, None, 205, -205, -100, 335),
        (2024, "P05/2024", 5, 400, 200, 300, 75, 0, 400, None, 202),
    )


def test_trial_balance_includes_account_missing_from_chart(gl, chart):
    assert_report_rows(
        ledger.trial_balance(gl, chart),
        ("400000", "Goods – home", 1200, 3, 1400 / 3),
        ("400100", "Repairs", 205, 1, 205),
        ("500000", "Stock", -799, 1, 799),
        ("600000", "Pay", -799, 2, 399.5),
        ("620000", "Hosting", 50, 1, 50),
        ("700000", None, -150, 1, 150),
    )


def test_cost_centre_expenses_break_ties_by_code_and_include_centres_without_expenses(
    gl,
):
    expected = [
        ("HR", 799, 2, 399.5),
        ("OPS", 799, 1, 799),
        ("IT", 200, 2, 100),
        ("SALES", None, 0, None),
    ]
    assert_report_rows(ledger.cost_centre_expenses(gl), *expected)
    assert_report_rows(ledger.top_cost_centre(gl, k=2), *expected[:2])


def test_profit_centre_pnl(gl):
    assert_report_rows(
        ledger.profit_centre_pnl(gl),
        ("INDIA", 800, 999, -99),
        ("USA", 605, 300, 305),
        ("EUROPE", 0, 499, -499),
    )


def test_doc_type_distribution_and_shares(gl):
    assert_report_rows(
        ledger.with_count_share(ledger.doc_type_distribution(gl)),
        ("DR", "Customer Invoice", 3, 1505, 33.3),
        ("SA", "GL Transfer", 3, 899, 33.3),
        ("AB", "Asset Posting", 1, 150, 11.1),
        ("KR", "Vendor Invoice", 1, 799, 11.1),
        ("ZZ", None, 1, 50, 11.1),
    )


def test_pivot_has_columns_only_for_months_with_expenses(gl):
    pivot_df = ledger.cost_centre_month_pivot(gl)
    assert (
        pivot_df.columns
        == dashboard.expense_heatmap_panel(gl).columns
        == ["cost_centre", "Jan", "Feb", "Mar", "May"]
    )
    assert_report_rows(
        pivot_df, ("HR", 0, 300, 499, 0), ("IT", 0, 0, 0, 200), ("OPS", 799, 0, 0, 0)
    )


def test_pivot_sorts_requested_months_in_calendar_order_and_rejects_unknown_months(gl):
    assert ledger.cost_centre_month_pivot(gl, ["Dec", "Jan"]).columns == [
        "cost_centre",
        "Jan",
        "Dec",
    ]
    with pytest.raises(ValueError, match="January"):
        ledger.cost_centre_month_pivot(gl, ["January"])


def test_ageing_includes_paid_invoices(ar):
    assert_report_rows(
        receivables.ar_ageing(ar),
        ("APAC", 0, 0, 0, 0, 1),
        ("INDIA", 300, 700, 0, 0, 4),
        ("USA", 0, 0, 1100, 700, 3),
    )


def test_ageing_bucket_edges_are_inclusive_and_configurable(ar):
    default_buckets = dict(
        collect_tuples(ar.select("overdue_days", ageing_bucket("overdue_days")))
    )
    assert [default_buckets[days] for days in (0, 1, 30)] == [
        "current",
        "days_1_30",
        "days_1_30",
    ]
    assert [default_buckets[days] for days in (31, 60, 61)] == [
        "days_31_60",
        "days_31_60",
        "over_60",
    ]
    custom_buckets = dict(
        collect_tuples(
            ar.select("overdue_days", ageing_bucket("overdue_days", edges=(31, 61)))
        )
    )
    assert custom_buckets == default_buckets | {31: "days_1_30", 61: "days_31_60"}


def test_dso_scorecard(ar):
    assert_report_rows(
        receivables.dso_scorecard(ar),
        ("APAC", 0, 0, 183, None),
        ("INDIA", 1000, 200, 7.8, 40),
        ("USA", 1800, 500, 50.7, 38.9),
    )


def test_refund_counts_as_expense_in_kpi_profit_but_not_in_period_profit(gl, ar):
    assert_report_rows(
        summary.executive_kpis(gl, ar),
        (1405, 1798, -393, 700, 1100 / 2800 * 100, "HR", 9, 8),
    )
    assert_report_rows(trends.pnl_by_period(gl).agg(F.sum("net_profit")), (-293,))


def test_reports_use_custom_revenue_prefix(raw_postings):
    gl = journal.with_reporting_columns(raw_postings, revenue_prefix="4001")
    assert_report_rows(ledger.ledger_totals(gl), (205, 3198, -2993, 9))


def test_collection_target_is_met_when_rate_equals_target(ar):
    assert_report_rows(
        dashboard.collection_target_panel(ar, target=40),
        ("APAC", None, None, 40, None),
        ("INDIA", 40, "40%", 40, True),
        ("USA", 38.9, "39%", 40, False),
    )


def test_balance_labels_match_python_float_rounding_and_preserve_sign(spark, chart):
    balances = [-1234550000, -50000, -1, 0, 50000, 150000, 250000, 350000, 950000]
    postings = [
        {"doc_no": "1", "gl_account": str(amount), "amount_lc": Decimal(amount)}
        for amount in balances
    ]
    panel_df = dashboard.account_balance_panel(
        journal.with_reporting_columns(frame(spark, JOURNAL, postings)), chart
    )
    assert [row.balance_label for row in panel_df.collect()] == [
        f"₹{amount / 1e6:.1f}M" for amount in balances
    ]
