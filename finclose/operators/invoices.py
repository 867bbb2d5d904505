"""Transform raw invoices into the invoice fact table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.conventions import PAID
from finclose.functions.ageing import days_since

FACT_COLUMNS = (
    "invoice_no",
    "post_date",
    "due_date",
    "profit_centre",
    "invoice_amt",
    "paid_amt",
    "status",
    "overdue_days",
)


def with_overdue_days(invoices: DataFrame, as_of: date) -> DataFrame:
    """Add ``overdue_days``, the number of days past the due date, regardless of status."""
    return invoices.withColumn("overdue_days", days_since("due_date", as_of))


def with_paid_amount(invoices: DataFrame) -> DataFrame:
    """Add ``paid_amt`` based on status alone. An invoice is either fully paid or unpaid."""
    return invoices.withColumn(
        "paid_amt", F.when(F.col("status") == PAID, F.col("invoice_amt")).otherwise(0)
    )


def with_reporting_columns(invoices: DataFrame, as_of: date) -> DataFrame:
    """Add the paid amount and the days overdue."""
    return with_overdue_days(with_paid_amount(invoices), as_of)


def invoice_fact(invoices: DataFrame, as_of: date) -> DataFrame:
    """Build the 8-column invoice fact table, with one row per input row."""
    return with_reporting_columns(invoices, as_of).select(*FACT_COLUMNS)


def filter_by_status(invoices: DataFrame, status: str) -> DataFrame:
    """Return invoices that exactly match the given status."""
    return invoices.filter(F.col("status") == status)


def unpaid_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices that are not marked as paid, including those with a null status."""
    return invoices.filter(~F.col("status").eqNullSafe(PAID))


def deduplicate_invoices(invoices: DataFrame, *columns: str) -> DataFrame:
    """Select ``invoice_no`` and ``columns`` once per invoice. Assumes rows sharing a number are exact duplicates."""
    return invoices.select("invoice_no", *columns).distinct()
