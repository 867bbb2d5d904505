"""Build the tables for the dashboard's eight panels. Columns ending in ``_m`` are in millions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.conventions import AGEING_BUCKETS, COLLECTION_TARGET_PCT
from finclose.functions.money import to_millions, round_half_even
from finclose.functions.periods import month_name
from finclose.operators import ledger, receivables, trends


def monthly_pnl_panel(gl: DataFrame) -> DataFrame:
    """Return revenue, expense, net profit and margin for each month."""
    return _dated_trend(gl).select(
        "period",
        month_name().alias("month_label"),
        to_millions("total_revenue").alias("revenue_m"),
        to_millions("total_expense").alias("expense_m"),
        to_millions("net_profit").alias("net_profit_m"),
        "margin_pct",
        (F.col("net_profit") >= 0).alias("is_profit"),
    )


def account_balance_panel(gl: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return account balances in ascending order, with labels such as ``₹-4.2M``."""
    formatted_balance = F.replace(
        F.format_number(to_millions("balance"), 1), F.lit(",")
    )
    return (
        ledger.trial_balance(gl, accounts)
        .orderBy(F.asc_nulls_last("balance"), F.asc_nulls_last("gl_account"))
        .select(
            "gl_account",
            "gl_desc",
            to_millions("balance").alias("balance_m"),
            (F.col("balance") >= 0).alias("is_non_negative"),
            F.concat(F.lit("₹"), formatted_balance, F.lit("M")).alias("balance_label"),
        )
    )


def expense_heatmap_panel(
    gl: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Return expense in millions per cost centre, pivoted by month name."""
    pivot = ledger.cost_centre_month_pivot(gl, months)
    return pivot.withColumns(
        {name: to_millions(name) for name in pivot.columns if name != "cost_centre"}
    )


def profit_centre_panel(gl: DataFrame) -> DataFrame:
    """Return revenue, expense and net result per profit centre, in descending order of revenue."""
    return ledger.profit_centre_pnl(gl).select(
        "profit_centre",
        *(
            to_millions(name).alias(f"{name}_m")
            for name in ("revenue", "expense", "net")
        ),
        (F.col("net") >= 0).alias("is_profit"),
    )


def ageing_panel(ar: DataFrame) -> DataFrame:
    """Unpivot the ageing report to one row per profit centre and bucket."""
    bucket_structs = [
        F.struct(
            F.lit(order).alias("bucket_order"),
            F.lit(label).alias("bucket_label"),
            to_millions(bucket).alias("amount_m"),
        )
        for order, (bucket, label) in enumerate(AGEING_BUCKETS.items(), start=1)
    ]
    return receivables.ar_ageing(ar).select(
        "profit_centre", F.inline(F.array(*bucket_structs))
    )


def collection_target_panel(
    ar: DataFrame, target: float = COLLECTION_TARGET_PCT
) -> DataFrame:
    """Compare each profit centre's collection rate with the target and add a label such as ``45%``."""
    rate = F.col("collection_rate")
    return receivables.dso_scorecard(ar).select(
        "profit_centre",
        rate,
        F.concat(
            round_half_even(rate).cast("decimal(38,0)").cast("string"), F.lit("%")
        ).alias("rate_label"),
        F.lit(float(target)).alias("target_pct"),
        (rate >= target).alias("meets_target"),
    )


def doc_type_share_panel(gl: DataFrame) -> DataFrame:
    """Return each document type's share of all postings."""
    return ledger.with_count_share(ledger.doc_type_distribution(gl)).drop(
        "total_amount"
    )


def revenue_trend_panel(gl: DataFrame) -> DataFrame:
    """Return monthly revenue and its three-month rolling mean."""
    return _dated_trend(gl).select(
        "period",
        month_name().alias("month_label"),
        to_millions("total_revenue").alias("revenue_m"),
        to_millions("rolling_3m_rev").alias("rolling_3m_rev_m"),
    )


def _dated_trend(gl: DataFrame) -> DataFrame:
    return trends.pnl_trend(gl.filter(F.col("fiscal_year").isNotNull()))
