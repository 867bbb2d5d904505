"""Cash application and bank reconciliation of received payments against invoices.

Both jobs use running sums and row numbers over sliced windows instead of the usual per-customer loop,
so even the largest customer is distributed across many tasks. Duplicates are counted once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finclose.functions.columns import all_not_null, first_matching_label
from finclose.functions.money import AMOUNT, total_or_zero, total
from finclose.operators.joins import skew_aware_join
from finclose.operators.sliced_window import (
    SlicedWindow,
    last_non_null,
    next_row,
    row_number,
    running_sum,
)
from finclose.sources.workspace import materialize

_ITEM_ORDER = ("day", "payment_id", "invoice_no")


def with_unapplied_reason(payments: DataFrame) -> DataFrame:
    """Add the first ``reason`` why a payment cannot be applied, or null if it is valid."""
    reasons = {
        "missing_customer": F.col("customer_id").isNull(),
        "missing_date": F.col("received_date").isNull(),
        "missing_amount": F.col("payment_amt").isNull(),
        "amount_not_positive": F.col("payment_amt") <= 0,
    }
    return payments.withColumn("reason", first_matching_label(reasons))


def cash_application(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Allocate each customer's payments to invoices in FIFO order. Any remainder is open or on account.

    Separate running totals of payments and invoices define the interval boundaries. Each interval produces one
    output row, assigned to the first payment and first invoice whose running totals reach its upper bound.
    """
    items = _union_payments_and_invoices(payments, invoices, "post_date").filter(
        all_not_null("customer_id", "day") & (F.col("amount") > 0)
    )
    running_totals = SlicedWindow(
        items, ["customer_id", "is_payment"], _ITEM_ORDER
    ).apply(end=running_sum("amount"))
    boundaries = materialize(
        running_totals.withColumn("end", total_or_zero("end")).drop("amount")
    )
    intervals = SlicedWindow(
        boundaries, ["customer_id"], [-F.col("end"), "is_payment"]
    ).apply(
        payment=last_non_null(
            F.when(F.col("is_payment"), F.struct("payment_id", "day"))
        ),
        invoice=last_non_null(
            F.when(~F.col("is_payment"), F.struct("invoice_no", "day"))
        ),
        below=next_row("end"),
    )
    is_applied = all_not_null("payment", "invoice")
    line_kinds = {
        "applied": is_applied,
        "on_account": all_not_null("payment"),
        "open": all_not_null("invoice"),
    }
    return intervals.select(
        "customer_id",
        "payment.payment_id",
        "invoice.invoice_no",
        first_matching_label(line_kinds).alias("line_kind"),
        (F.col("end") - total_or_zero("below.end")).cast(AMOUNT).alias("line_amt"),
        F.when(is_applied, F.greatest("payment.day", "invoice.day")).alias(
            "applied_date"
        ),
    ).filter("line_amt > 0")


def bank_reconciliation(
    payments: DataFrame, invoices: DataFrame, tolerance_days: int
) -> DataFrame:
    """Reconcile payments against invoices that have a ``paid_date``, reporting each once with a ``finding``.

    In order of receipt, each payment is ``matched`` to the first unmatched invoice with the same customer and
    amount paid within ``tolerance_days`` of it. Remaining payments and invoices whose totals agree for a customer
    and day are labelled ``day_total``. The rest are ``not_recorded`` payments and ``not_received`` invoices.
    """
    items = _union_payments_and_invoices(
        payments, invoices.filter(all_not_null("paid_date")), "paid_date"
    )
    is_complete = all_not_null("customer_id", "day", "amount")
    window = SlicedWindow(
        items.filter(is_complete), ["customer_id", "amount", "is_payment"], _ITEM_ORDER
    )
    match_df = materialize(
        _match_payments_to_invoices(
            materialize(window.apply(number=row_number())), tolerance_days
        )
    )
    incomplete_df = (
        items.filter(~is_complete)
        .distinct()
        .select("customer_id", *_payment_and_invoice_columns())
    )
    findings = {
        "matched": all_not_null("payment_id", "invoice_no"),
        "day_total": F.col("day_adds_up"),
        "not_recorded": all_not_null("payment_id"),
        "not_received": all_not_null("invoice_no"),
    }
    detail_cols = ("received_date", "payment_amt", "paid_date", "invoice_amt")
    result_df = _with_day_totals(match_df).unionByName(
        incomplete_df, allowMissingColumns=True
    )
    return result_df.select(
        "payment_id",
        "invoice_no",
        "customer_id",
        first_matching_label(findings).alias("finding"),
        *detail_cols,
    )


def _union_payments_and_invoices(
    payments: DataFrame, invoices: DataFrame, invoice_date_col: str
) -> DataFrame:
    payment_df = payments.selectExpr(
        "customer_id", "received_date AS day", "payment_amt AS amount", "payment_id"
    )
    invoice_df = invoices.selectExpr(
        "customer_id",
        f"{invoice_date_col} AS day",
        "invoice_amt AS amount",
        "invoice_no",
    )
    return payment_df.unionByName(invoice_df, allowMissingColumns=True).withColumn(
        "is_payment", all_not_null("payment_id")
    )


def _payment_and_invoice_columns() -> list[Column]:
    """Return expressions that restore the original payment and invoice columns, null where not applicable."""
    return [
        *map(F.col, ("payment_id", "invoice_no")),
        F.expr("if(is_payment, day, NULL) AS received_date"),
        F.expr("if(is_payment, amount, NULL) AS payment_amt"),
        F.expr("if(is_payment, NULL, day) AS paid_date"),
        F.expr("if(is_payment, NULL, amount) AS invoice_amt"),
    ]


def _match_payments_to_invoices(ranked_df: DataFrame, tolerance_days: int) -> DataFrame:
    """Return one row per matched pair or unmatched item. Unmatched payments get a negative key that never joins."""
    day_key = F.concat_ws(" ", "customer_id", "amount", "day").alias("day_key")
    offsets = materialize(
        _compute_match_offsets(ranked_df, tolerance_days).select(
            day_key, "shift", "last_in_reach"
        )
    )
    payments = skew_aware_join(
        ranked_df.filter("is_payment").select("*", day_key),
        offsets,
        "day_key",
        "payment_id",
    )
    match_rank = F.expr("if(number + shift <= last_in_reach, number + shift, -number)")
    join_keys = ["customer_id", "amount", "number"]
    payment_df = payments.withColumn("number", match_rank).selectExpr(
        *join_keys, "payment_id", "day AS received_date"
    )
    invoice_df = ranked_df.filter("NOT is_payment").selectExpr(
        *join_keys, "invoice_no", "day AS paid_date"
    )
    amount_cols = {
        "payment_amt": F.when(all_not_null("payment_id"), F.col("amount")),
        "invoice_amt": F.when(all_not_null("invoice_no"), F.col("amount")),
    }
    return (
        payment_df.join(invoice_df, join_keys, "full")
        .withColumns(amount_cols)
        .drop("amount", "number")
    )


def _compute_match_offsets(ranked_df: DataFrame, tolerance_days: int) -> DataFrame:
    """Compute offsets per payment date: payment n matches invoice n + ``shift``, up to ``last_in_reach``.

    The offset increases when unmatched invoices leave the tolerance window and decreases when payments go
    unmatched. Only this step is sequential. It uses one row per customer, amount and day, so each window
    partition is bounded by the number of calendar days.
    """
    date_window = Window.partitionBy("customer_id", "amount").orderBy(
        F.unix_date("day")
    )

    def cumulative_count(count_col: str, day_offset: int) -> Column:
        return F.coalesce(
            F.sum(count_col).over(
                date_window.rangeBetween(Window.unboundedPreceding, day_offset)
            ),
            F.lit(0),
        )

    max_invoice_rank = cumulative_count("invoices", tolerance_days)
    bounds = {
        "least": cumulative_count("invoices", -tolerance_days - 1)
        - cumulative_count("payments", -1),
        "most": max_invoice_rank - cumulative_count("payments", 0),
    }
    prior_bounds = F.collect_list(F.struct(*bounds)).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_offset = F.aggregate(
        prior_bounds,
        F.expr("0L"),
        lambda acc, x: F.least(F.greatest(acc, x.least), x.most),
    )
    return (
        ranked_df.groupBy("customer_id", "amount", "day")
        .agg(
            F.count("payment_id").alias("payments"),
            F.count("invoice_no").alias("invoices"),
        )
        .withColumns(bounds | {"last_in_reach": max_invoice_rank})
        .filter("payments > 0")
        .withColumn("shift", F.greatest(prior_offset, "least"))
    )


def _with_day_totals(match_df: DataFrame) -> DataFrame:
    is_matched = all_not_null("payment_id", "invoice_no")
    day_key = F.concat_ws(" ", "customer_id", F.coalesce("received_date", "paid_date"))
    unmatched_df = match_df.filter(~is_matched).withColumn("day_key", day_key)
    has_both_sides = (F.count("payment_id") > 0) & (F.count("invoice_no") > 0)
    is_balanced = has_both_sides & (total("payment_amt") == total("invoice_amt"))
    balanced_days = materialize(
        unmatched_df.groupBy("day_key")
        .agg(is_balanced.alias("day_adds_up"))
        .filter("day_adds_up")
    )
    keyed_df = unmatched_df.withColumn(
        "item", F.coalesce("invoice_no", F.col("payment_id").cast("string"))
    )
    flagged_df = skew_aware_join(keyed_df, balanced_days, "day_key", "item", "left")
    return flagged_df.unionByName(match_df.filter(is_matched), allowMissingColumns=True)
