"""Reconstruct month-end receivables snapshots from invoice and payment dates.

An invoice is open at a month end if it was posted by then and not yet paid. Invoice status is ignored,
and duplicates are counted once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finclose.functions.ageing import ageing_bucket, bucket_totals
from finclose.functions.columns import all_not_null, inclusive_range
from finclose.functions.money import percent, ratio, total
from finclose.functions.periods import (
    month_end,
    month_index,
    month_end_to_index,
    month_start,
)
from finclose.operators.invoices import deduplicate_invoices

_SPAN_COLUMNS = ("invoice_amt", "post_date", "paid_date")


def open_at_month_ends(
    invoices: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Explode each dated invoice into one row per ``month_end`` at which it was open, within a month index range."""
    open_months = inclusive_range(
        F.greatest(month_index("post_date"), F.lit(first_month)),
        F.least(month_index("paid_date") - 1, F.lit(last_month)),
    )
    return (
        invoices.filter(all_not_null("post_date"))
        .withColumn("month", F.explode(open_months))
        .withColumn("month_end", month_end("month"))
    )


def ageing_month_end_history(
    invoices: DataFrame, as_of: date, months: int
) -> DataFrame:
    """Return the ageing of open invoices per profit centre for the last ``months`` month ends."""
    deduplicated_df = deduplicate_invoices(
        invoices, "profit_centre", "due_date", *_SPAN_COLUMNS
    )
    return (
        open_at_month_ends(deduplicated_df, *_month_range(as_of, months))
        .groupBy("month_end", "profit_centre")
        .agg(
            *bucket_totals("invoice_amt", _age_at(F.col("month_end"))),
            F.count("*").alias("invoice_count")
        )
    )


def ageing_roll_rates(invoices: DataFrame, as_of: date, months: int) -> DataFrame:
    """Compute month-over-month roll rates for each ageing bucket across the last ``months`` month ends."""
    billed_df = invoices.filter("invoice_amt > 0 AND due_date IS NOT NULL")
    deduplicated_df = deduplicate_invoices(billed_df, "due_date", *_SPAN_COLUMNS)
    first_month, last_month = _month_range(as_of, months)
    next_month_end = month_end(F.col("month") + 1)
    to_bucket = F.when(F.col("paid_date") <= next_month_end, "paid").otherwise(
        ageing_bucket(_age_at(next_month_end))
    )
    bucket_amount = F.sum("rolled_amt").over(
        Window.partitionBy("month_end", "from_bucket")
    )
    return (
        open_at_month_ends(deduplicated_df, first_month, last_month - 1)
        .withColumns(
            {
                "from_bucket": ageing_bucket(_age_at(F.col("month_end"))),
                "to_bucket": to_bucket,
            }
        )
        .groupBy("month_end", "from_bucket", "to_bucket")
        .agg(
            F.count("*").alias("invoice_count"),
            total("invoice_amt").alias("rolled_amt"),
        )
        .withColumn("roll_rate", ratio("rolled_amt", bucket_amount))
    )


def days_sales_outstanding(invoices: DataFrame, as_of: date, months: int) -> DataFrame:
    """Compute DSO per profit centre and month end, based on the trailing three months of billing.

    Invoices are pre-aggregated by posting month and payment month, so only the totals are exploded
    across month ends.
    """
    invoice_totals = (
        deduplicate_invoices(
            invoices.filter(all_not_null("post_date")), "profit_centre", *_SPAN_COLUMNS
        )
        .groupBy(
            "profit_centre",
            month_index("post_date").alias("posted"),
            month_index("paid_date").alias("paid"),
        )
        .agg(total("invoice_amt").alias("amount"))
    )
    month = F.col("month")
    posted = F.col("posted")
    paid = F.col("paid")
    period_days = F.datediff(month_end(month), month_end(month - 3))
    return (
        invoice_totals.withColumn(
            "month",
            F.explode(inclusive_range(*map(F.lit, _month_range(as_of, months)))),
        )
        .groupBy("profit_centre", "month")
        .agg(
            total(
                "amount", where=(posted <= month) & (paid.isNull() | (paid > month))
            ).alias("open_amt"),
            total("amount", where=posted.between(month - 2, month)).alias("billed_3m"),
        )
        .select(
            "profit_centre",
            month_end(month).alias("month_end"),
            "open_amt",
            "billed_3m",
            F.when(
                F.col("billed_3m") > 0, ratio("open_amt", "billed_3m") * period_days
            ).alias("dso_days"),
        )
    )


def collection_cohorts(invoices: DataFrame, as_of: date) -> DataFrame:
    """Compute cumulative collections per monthly billing cohort at each month end from the cohort month onward."""
    billed_df = invoices.filter(
        (F.col("post_date") <= as_of) & (F.col("invoice_amt") > 0)
    )
    totals = (
        deduplicate_invoices(billed_df, *_SPAN_COLUMNS)
        .groupBy(
            month_index("post_date").alias("posted"),
            month_index("paid_date").alias("paid"),
        )
        .agg(total("invoice_amt").alias("amount"))
    )
    is_collected = F.col("paid") <= F.col("posted") + F.col("months_after")
    return (
        totals.withColumn(
            "months_after",
            F.explode(
                F.sequence(F.lit(0), month_end_to_index(as_of) - F.col("posted"))
            ),
        )
        .groupBy(month_start("posted").alias("cohort_month"), "months_after")
        .agg(
            total("amount").alias("billed_amt"),
            total("amount", where=is_collected).alias("collected_amt"),
        )
        .withColumn("collection_rate", percent("collected_amt", "billed_amt"))
    )


def _month_range(as_of: date, months: int) -> tuple[int, int]:
    last_month = month_end_to_index(as_of)
    return last_month - months + 1, last_month


def _age_at(as_of: Column) -> Column:
    return F.datediff(as_of, "due_date")
