"""Proposed period-end adjustments: accruals, the bad-debt provision and code corrections."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.functions.ageing import ageing_bucket
from finclose.functions.money import TOTAL, total_or_zero, ratio, total
from finclose.functions.periods import (
    month_end_to_index,
    month_end,
    month_index,
    month_start,
)
from finclose.operators.invoices import deduplicate_invoices
from finclose.operators.journal import deduplicate_postings, expense_postings
from finclose.operators.open_items import open_at_month_ends
from finclose.operators.totals import aggregate_totals
from finclose.sources.workspace import materialize


def find_missing_accruals(
    gl: DataFrame, as_of: date, lookback_months: int
) -> DataFrame:
    """Find expenses missing from the month of ``as_of`` but posted in each of the preceding ``lookback_months``.

    Returns one row per company, account and cost centre. ``proposed_amt`` is the signed monthly mean, ready to
    be posted. Postings are deduplicated so that duplicates don't inflate it.
    """
    group_keys = ("company_code", "gl_account", "cost_centre")
    period = month_end_to_index(as_of)
    in_scope = F.col("post_date").between(
        month_start(F.lit(period - lookback_months)), month_end(F.lit(period))
    )
    recent_expenses = (
        expense_postings(gl)
        .filter(in_scope)
        .withColumn("posted_in", month_index("post_date"))
    )
    return (
        deduplicate_postings(recent_expenses, *group_keys, "posted_in", "amount_lc")
        .groupBy(*group_keys, "posted_in")
        .agg(total("amount_lc").alias("net"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("months"),
            F.max("posted_in").alias("last"),
            total("net").alias("net"),
        )
        .filter(
            (F.col("months") == lookback_months)
            & (F.col("last") < period)
            & (F.col("net") < 0)
        )
        .select(
            *group_keys,
            (F.col("net") / lookback_months).cast(TOTAL).alias("proposed_amt")
        )
    )


def bad_debt_provision(
    invoices: DataFrame, as_of: date, loss_after_months: int, history_months: int
) -> DataFrame:
    """Estimate the expected loss on invoices open on ``as_of``, a month end, by profit centre and ageing bucket.

    A bucket's ``loss_rate`` is the share of its amount at earlier month ends that was still unpaid
    ``loss_after_months`` later, over the last ``history_months`` month ends with a known outcome. A bucket with no
    history conservatively falls back to the highest rate. If no bucket has history, all provisions are null.
    """
    as_of_month = month_end_to_index(as_of)
    last_matured_month = as_of_month - loss_after_months
    billed = invoices.filter("invoice_amt > 0 AND due_date IS NOT NULL")
    deduplicated = deduplicate_invoices(
        billed, "profit_centre", "invoice_amt", "post_date", "due_date", "paid_date"
    )
    is_loss = F.col("paid_date").isNull() | (
        month_index("paid_date") > F.col("month") + loss_after_months
    )
    ageing_totals = materialize(
        open_at_month_ends(
            deduplicated, last_matured_month - history_months + 1, as_of_month
        )
        .groupBy(
            "month",
            "profit_centre",
            ageing_bucket(F.datediff("month_end", "due_date")).alias("bucket"),
        )
        .agg(
            total("invoice_amt").alias("open_amt"),
            total("invoice_amt", where=is_loss).alias("lost_amt"),
        )
    )
    rates = (
        ageing_totals.filter(F.col("month") <= last_matured_month)
        .groupBy("bucket")
        .agg(ratio(F.sum("lost_amt"), F.sum("open_amt")).alias("loss_rate"))
    )
    provision = (F.col("open_amt") * F.col("loss_rate")).alias("provision")
    rate = F.coalesce("loss_rate", rates.agg(F.max("loss_rate")).scalar())
    balances = (
        ageing_totals.filter(F.col("month") == as_of_month)
        .join(rates, "bucket", "left")
        .withColumn("loss_rate", rate)
    )
    return balances.select(
        "profit_centre", "bucket", "open_amt", "loss_rate", provision
    )


def suggest_code_corrections(
    gl: DataFrame, accounts: DataFrame, cost_centres: DataFrame
) -> DataFrame:
    """Return posted account and cost centre codes missing from the master data, with posting count and net amount.

    ``suggested_code`` is the unique master data match, if any, ignoring case, whitespace and leading zeros.
    """
    fields = ["gl_account", "cost_centre"]
    keys = ["field", "code"]
    posted_codes = aggregate_totals(
        aggregate_totals(gl, *fields).unpivot(["row_count", "net"], fields, *keys),
        *keys
    )
    master_codes = accounts.unpivot([], "gl_account", *keys).union(
        cost_centres.unpivot([], "cost_centre", *keys)
    )
    suggestions = master_codes.groupBy("field", _normalised_code()).agg(
        F.when(F.count("*") == 1, F.max("code")).alias("suggested_code")
    )
    return (
        posted_codes.join(master_codes, keys, "left_anti")
        .select("*", _normalised_code())
        .join(suggestions, ["field", "plain_code"], "left")
        .select(
            *keys,
            "suggested_code",
            F.col("row_count").alias("posting_count"),
            total_or_zero("net").alias("net")
        )
    )


def _normalised_code() -> Column:
    return F.upper(F.regexp_replace("code", r"^[\s0]+|\s", "")).alias("plain_code")
