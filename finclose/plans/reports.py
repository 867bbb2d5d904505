"""Jobs that return a single close report, or its underlying postings, without publishing any output."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finclose.conventions import CLOSE_DATE, MONTH_NAMES, OVERDUE
from finclose.functions.periods import ALL_DATES, DateRange
from finclose.operators import invoices, journal, ledger, receivables, summary, trends
from finclose.plans.inputs import load_accounts, load_ar, load_gl, load_by_posting_date
from finclose.sources.schemas import INVOICES, JOURNAL
from finclose.sources.tables import register_views

BOOKED_VS_BILLED_SQL = """
    WITH booked AS (
        SELECT profit_centre, sum(amount_lc) FILTER (WHERE is_revenue = 1) AS revenue
        FROM gl_fact
        GROUP BY profit_centre
    ), billed AS (
        SELECT profit_centre, sum(invoice_amt) AS invoiced, sum(paid_amt) AS paid,
               sum(invoice_amt) FILTER (WHERE overdue_days > 0 AND status IS DISTINCT FROM 'PAID') AS past_due
        FROM ar_fact
        GROUP BY profit_centre
    )
    SELECT coalesce(booked.profit_centre, billed.profit_centre) AS profit_centre,
           coalesce(revenue, 0) AS revenue, coalesce(invoiced, 0) AS invoiced,
           coalesce(paid, 0) AS paid, coalesce(past_due, 0) AS past_due
    FROM booked
    FULL JOIN billed ON booked.profit_centre <=> billed.profit_centre
"""


def pnl_by_period(
    spark: SparkSession, input_dir: str, *, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return revenue, expense and net profit for each month."""
    return trends.pnl_by_period(load_gl(spark, input_dir, posted))


def ar_ageing(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: date = CLOSE_DATE,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Return each profit centre's invoice amounts in four ageing buckets."""
    return receivables.ar_ageing(load_ar(spark, input_dir, as_of, posted))


def doc_type_distribution(
    spark: SparkSession, input_dir: str, *, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return the count and absolute amount of postings by document type."""
    return ledger.doc_type_distribution(load_gl(spark, input_dir, posted))


def cost_centre_month_pivot(
    spark: SparkSession,
    input_dir: str,
    *,
    months: Sequence[str] | None = MONTH_NAMES,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Pivot cost centre expense by month name. ``months=None`` omits months with no expense."""
    return ledger.cost_centre_month_pivot(load_gl(spark, input_dir, posted), months)


def top_cost_centre(
    spark: SparkSession, input_dir: str, *, k: int = 1, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return the top ``k`` cost centres by expense."""
    return ledger.top_cost_centre(load_gl(spark, input_dir, posted), k)


def ledger_totals(
    spark: SparkSession, input_dir: str, *, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return the ledger's revenue, expense, net profit and posting count as a single row."""
    return ledger.ledger_totals(load_gl(spark, input_dir, posted))


def receivables_totals(
    spark: SparkSession, input_dir: str, *, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return the overdue amount, collection rate and invoice count as a single row."""
    return receivables.receivables_totals(load_ar(spark, input_dir, CLOSE_DATE, posted))


def executive_kpis(
    spark: SparkSession, input_dir: str, *, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return the eight executive KPIs of the close as a single row."""
    return summary.executive_kpis(
        load_gl(spark, input_dir, posted), load_ar(spark, input_dir, CLOSE_DATE, posted)
    )


def revenue_postings(
    spark: SparkSession, input_dir: str, *, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return the revenue postings with their profit centres."""
    return _select_posting_details(
        journal.revenue_postings(_load_journal_fact(spark, input_dir, posted)),
        "profit_centre",
    )


def expense_postings(
    spark: SparkSession, input_dir: str, *, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return the expense postings with their cost centres."""
    return _select_posting_details(
        journal.expense_postings(_load_journal_fact(spark, input_dir, posted)),
        "cost_centre",
    )


def invoices_with_status(
    spark: SparkSession,
    input_dir: str,
    *,
    status: str = OVERDUE,
    as_of: date = CLOSE_DATE,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Return the invoice fact table filtered by ``status``."""
    fact = invoices.invoice_fact(
        load_by_posting_date(spark, input_dir, INVOICES, posted), as_of
    )
    return invoices.filter_by_status(fact, status)


def sql_fact_views(
    spark: SparkSession,
    input_dir: str,
    *,
    sql: str = BOOKED_VS_BILLED_SQL,
    as_of: date = CLOSE_DATE,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Run a SQL query against the ``gl_fact`` and ``ar_fact`` views.

    The default query compares each profit centre's booked revenue with its billed, paid and past-due amounts.
    """
    ar = invoices.invoice_fact(
        load_by_posting_date(spark, input_dir, INVOICES, posted), as_of
    )
    register_views(_load_journal_fact(spark, input_dir, posted), ar)
    return spark.sql(sql)


def _load_journal_fact(
    spark: SparkSession, input_dir: str, posted: DateRange
) -> DataFrame:
    return journal.journal_fact(
        load_by_posting_date(spark, input_dir, JOURNAL, posted),
        load_accounts(spark, input_dir),
    )


def _select_posting_details(fact: DataFrame, centre_col: str) -> DataFrame:
    return fact.select(
        "doc_no",
        "post_date",
        "period",
        "gl_account",
        "gl_desc",
        centre_col,
        "amount_lc",
        "doc_type",
    )
