"""Jobs that return intermediate results of the close, to trace a published figure back to its source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finclose.conventions import (
    CLOSE_DATE,
    DEFAULT_COMPANY,
    DEFAULT_CURRENCY,
    REVENUE_PREFIX,
)
from finclose.functions.ageing import ageing_bucket
from finclose.operators import invoices, journal, ledger, trends
from finclose.plans.inputs import load_accounts, load_gl
from finclose.sources.schemas import INVOICES, JOURNAL
from finclose.sources.tables import load


def raw_journal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the raw postings with their declared schema."""
    return load(spark, input_dir, JOURNAL)


def raw_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the raw invoices with their declared schema."""
    return load(spark, input_dir, INVOICES)


def posting_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each posting's fiscal period."""
    return journal.with_fiscal_calendar(
        raw_journal(spark, input_dir).select("doc_no", "post_date")
    )


def posting_classes(
    spark: SparkSession, input_dir: str, *, revenue_prefix: str = REVENUE_PREFIX
) -> DataFrame:
    """Classify each posting as revenue or expense."""
    return journal.classify_accounts(
        raw_journal(spark, input_dir).select("doc_no", "gl_account"), revenue_prefix
    )


def posting_companies(
    spark: SparkSession,
    input_dir: str,
    *,
    company_code: str = DEFAULT_COMPANY,
    currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Return each posting's company and currency, with defaults applied."""
    postings = journal.with_ledger_defaults(
        raw_journal(spark, input_dir), company_code, currency
    )
    return postings.select("doc_no", "company_code", "currency")


def posting_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each posting's account with its description from the chart of accounts."""
    postings = raw_journal(spark, input_dir).select("doc_no", "gl_account")
    return journal.with_account_description(postings, load_accounts(spark, input_dir))


def posting_doc_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each posting's document type with its description."""
    return journal.with_doc_description(
        raw_journal(spark, input_dir).select("doc_no", "doc_type")
    )


def invoice_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each invoice's derived paid amount."""
    return invoices.with_paid_amount(
        raw_invoices(spark, input_dir).select("invoice_no", "status", "invoice_amt")
    )


def invoice_ages(
    spark: SparkSession, input_dir: str, *, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return each invoice's days overdue."""
    return invoices.with_overdue_days(
        raw_invoices(spark, input_dir).select("invoice_no", "due_date"), as_of
    )


def invoice_buckets(
    spark: SparkSession, input_dir: str, *, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return each invoice's ageing bucket."""
    return invoice_ages(spark, input_dir, as_of=as_of).withColumn(
        "bucket", ageing_bucket("overdue_days")
    )


def monthly_margin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly profit and loss with its margin."""
    return trends.with_margin(trends.monthly_pnl(load_gl(spark, input_dir)))


def monthly_previous_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly profit and loss with the previous period's revenue for comparison."""
    return trends.with_previous_revenue(trends.monthly_pnl(load_gl(spark, input_dir)))


def monthly_revenue_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly profit and loss with the month-over-month change in revenue."""
    return trends.with_mom_variance(monthly_previous_revenue(spark, input_dir))


def monthly_rolling_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly profit and loss with the three-month rolling mean of revenue."""
    return trends.with_rolling_revenue(trends.monthly_pnl(load_gl(spark, input_dir)))


def doc_type_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the document type distribution with each type's share of the posting count."""
    return ledger.with_count_share(
        ledger.doc_type_distribution(load_gl(spark, input_dir))
    )
