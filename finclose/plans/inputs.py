"""Loaders that prepare common job inputs for the operators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finclose.functions.periods import ALL_DATES, DateRange
from finclose.operators import invoices, journal
from finclose.sources.schemas import ACCOUNTS, INVOICES, JOURNAL, TableSpec
from finclose.sources.tables import load


def load_by_posting_date(
    spark: SparkSession, input_dir: str, table: TableSpec, posted: DateRange
) -> DataFrame:
    """Load a raw table, filtered to a posting date range."""
    df = load(spark, input_dir, table)
    return df if posted == ALL_DATES else df.filter(posted.covers("post_date"))


def load_gl(
    spark: SparkSession, input_dir: str, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Load the journal with fiscal calendar columns, revenue flags, company and currency."""
    return journal.with_reporting_columns(
        load_by_posting_date(spark, input_dir, JOURNAL, posted)
    )


def load_ar(
    spark: SparkSession, input_dir: str, as_of: date, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Load invoices with their paid amount and days overdue."""
    return invoices.with_reporting_columns(
        load_by_posting_date(spark, input_dir, INVOICES, posted), as_of
    )


def load_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the chart of accounts and check that its join key is unique, so joins cannot duplicate postings."""
    return journal.require_unique_accounts(load(spark, input_dir, ACCOUNTS))
