"""Credit control reports on open balances, payment behaviour and collections. Invoices are deduplicated."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.functions.ageing import ageing_bucket, bucket_totals
from finclose.functions.columns import all_not_null
from finclose.functions.money import percent, ratio, total
from finclose.operators.invoices import (
    deduplicate_invoices,
    filter_by_status,
    unpaid_invoices,
    with_overdue_days,
)
from finclose.operators.sliced_window import (
    SlicedWindow,
    nulls_last,
    row_number,
    running_sum,
)
from finclose.sources.workspace import materialize


def invoice_worklist(invoices: DataFrame, status: str, as_of: date) -> DataFrame:
    """Rank invoices with the given status by amount within each profit centre and add their ageing bucket."""
    columns = ("invoice_no", "profit_centre", "customer_id", "due_date", "invoice_amt")
    filtered = filter_by_status(invoices, status).select(*columns)
    sort_order = [*nulls_last(-F.col("invoice_amt")), "invoice_no"]
    ranked = SlicedWindow(filtered, ["profit_centre"], sort_order).apply(
        work_rank=row_number()
    )
    bucket = ageing_bucket("overdue_days").alias("bucket")
    return with_overdue_days(ranked, as_of).select(
        *columns, "overdue_days", bucket, "work_rank"
    )


def customer_open_ageing(invoices: DataFrame, as_of: date) -> DataFrame:
    """Sum each customer's unpaid invoices by ageing bucket. Those without a due date count only in the totals."""
    unpaid = deduplicate_invoices(
        unpaid_invoices(invoices), "customer_id", "due_date", "invoice_amt"
    )
    return (
        with_overdue_days(unpaid, as_of)
        .groupBy("customer_id")
        .agg(
            *bucket_totals("invoice_amt", "overdue_days"),
            total("invoice_amt").alias("open_amt"),
            F.count("*").alias("invoice_count"),
            F.max("overdue_days").alias("max_overdue_days"),
        )
    )


def customer_payment_behaviour(invoices: DataFrame) -> DataFrame:
    """Compute days to pay and payment delay per customer from invoices with posting, due and paid dates.

    The median is exact. It is computed from invoice counts per day of delay, so memory use depends
    on the number of distinct delays rather than on a customer's invoice count.
    """
    required = ("customer_id", "post_date", "due_date", "paid_date")
    paid = deduplicate_invoices(
        invoices.filter(all_not_null(*required)).filter("invoice_amt > 0"),
        *required,
        "invoice_amt",
    )
    delay_histogram = paid.groupBy(
        "customer_id", F.datediff("paid_date", "due_date").alias("delay")
    ).agg(
        F.count("*").alias("invoices"),
        total("invoice_amt").alias("amount"),
        F.sum(F.col("invoice_amt") * F.datediff("paid_date", "post_date")).alias(
            "amount_days"
        ),
    )
    late_count = F.when(F.col("delay") > 0, F.col("invoices")).otherwise(0)
    return delay_histogram.groupBy("customer_id").agg(
        F.sum("invoices").alias("paid_invoices"),
        total("amount").alias("paid_total"),
        ratio(F.sum("amount_days"), F.sum("amount")).alias("weighted_days_to_pay"),
        F.percentile("delay", 0.5, F.col("invoices")).alias("median_delay"),
        percent(F.sum(late_count), F.sum("invoices")).alias("late_pct"),
    )


def customer_concentration(invoices: DataFrame) -> DataFrame:
    """Rank customers by positive open balance, with their individual and cumulative share of total exposure."""
    unpaid = unpaid_invoices(invoices).filter(all_not_null("customer_id"))
    exposure = materialize(
        deduplicate_invoices(unpaid, "customer_id", "invoice_amt")
        .groupBy("customer_id")
        .agg(total("invoice_amt").alias("open_amt"))
        .filter("open_amt > 0")
    )
    rank_window = SlicedWindow(exposure, [], [-F.col("open_amt"), "customer_id"])
    ranked = rank_window.apply(
        exposure_rank=row_number(), so_far=running_sum("open_amt")
    )
    total_exposure = exposure.agg(F.sum("open_amt")).scalar()
    return ranked.select(
        "customer_id",
        "open_amt",
        "exposure_rank",
        percent("open_amt", total_exposure).alias("share_pct"),
        percent("so_far", total_exposure).alias("cumulative_pct"),
    )
