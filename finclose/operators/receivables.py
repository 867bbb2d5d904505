"""Receivables reports for the close. Each accepts invoices or the output of ``aggregate_by_profit_centre``.

Reports include all invoices at their full amount, even paid ones; filter first to report only open items.
Ageing is based on the due date while "overdue" amounts are based on status, so the two may disagree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.conventions import AGEING_BUCKETS, OVERDUE, PAID
from finclose.functions.ageing import bucket_totals
from finclose.functions.columns import ColumnOrName, ascending
from finclose.functions.money import percent, round_half_even, total


def receivable_aggregates(amount: ColumnOrName = "invoice_amt") -> list[Column]:
    """Return aggregate expressions for ``total_ar`` (all billed), ``total_overdue`` and ``total_paid``."""
    return [
        total(amount).alias("total_ar"),
        total(amount, where=F.col("status") == OVERDUE).alias("total_overdue"),
        total(amount, where=F.col("status") == PAID).alias("total_paid"),
    ]


def collection_rate() -> Column:
    """Return ``collection_rate``: the paid percentage of the billed amount, rounded to one decimal place."""
    return percent("total_paid", "total_ar", places=1).alias("collection_rate")


def aggregate_by_profit_centre(ar: DataFrame) -> DataFrame:
    """Aggregate invoices by profit centre so reports can share one scan. Aggregated input is returned unchanged."""
    if "total_paid" in ar.columns:
        return ar
    return ar.groupBy("profit_centre").agg(
        *receivable_aggregates(),
        *bucket_totals("invoice_amt", "overdue_days"),
        round_half_even(F.avg("overdue_days"), 1).alias("avg_overdue_days"),
        F.count("invoice_no").alias("invoice_count"),
        F.count("*").alias("row_count"),
    )


def ar_ageing(ar: DataFrame) -> DataFrame:
    """Return invoice amounts by profit centre and ageing bucket. Invoices without a due date are not bucketed."""
    report = aggregate_by_profit_centre(ar).select(
        "profit_centre", *AGEING_BUCKETS, "invoice_count"
    )
    return report.orderBy(ascending("profit_centre"))


def dso_scorecard(ar: DataFrame) -> DataFrame:
    """Return billed and overdue amounts, mean days overdue and collection rate per profit centre.

    Despite its conventional name, this report does not compute DSO; see ``open_items.days_sales_outstanding``.
    """
    columns = (
        "profit_centre",
        "total_ar",
        "total_overdue",
        "avg_overdue_days",
        collection_rate(),
    )
    return (
        aggregate_by_profit_centre(ar)
        .select(*columns)
        .orderBy(ascending("profit_centre"))
    )


def receivables_totals(ar: DataFrame) -> DataFrame:
    """Return a single row with the overdue amount, unrounded collection rate and invoice count."""
    return aggregate_by_profit_centre(ar).agg(
        total("total_overdue").alias("overdue_ar"),
        percent(total("total_paid"), total("total_ar")).alias("collection_rate"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("ar_invoices"),
    )
