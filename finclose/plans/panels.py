"""Jobs that each return the data for one dashboard panel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finclose.conventions import CLOSE_DATE, COLLECTION_TARGET_PCT, MONTH_NAMES
from finclose.functions.periods import ALL_DATES, DateRange
from finclose.operators import dashboard
from finclose.plans.inputs import load_accounts, load_ar, load_gl


def monthly_pnl_panel(
    spark: SparkSession, input_dir: str, *, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return monthly revenue, expense and net profit in millions, with the margin."""
    return dashboard.monthly_pnl_panel(load_gl(spark, input_dir, posted))


def account_balance_panel(
    spark: SparkSession, input_dir: str, *, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return labelled account balances in millions, in ascending order."""
    return dashboard.account_balance_panel(
        load_gl(spark, input_dir, posted), load_accounts(spark, input_dir)
    )


def expense_heatmap_panel(
    spark: SparkSession,
    input_dir: str,
    *,
    months: Sequence[str] | None = MONTH_NAMES,
    posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return expense in millions by cost centre and month name. ``months=None`` omits months with no expense."""
    return dashboard.expense_heatmap_panel(load_gl(spark, input_dir, posted), months)


def profit_centre_panel(
    spark: SparkSession, input_dir: str, *, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return each profit centre's revenue, expense and net result in millions."""
    return dashboard.profit_centre_panel(load_gl(spark, input_dir, posted))


def ageing_panel(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: date = CLOSE_DATE,
    posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return receivables in millions, with one row per profit centre and ageing bucket."""
    return dashboard.ageing_panel(load_ar(spark, input_dir, as_of, posted))


def collection_target_panel(
    spark: SparkSession,
    input_dir: str,
    *,
    target: float = COLLECTION_TARGET_PCT,
    posted: DateRange = ALL_DATES
) -> DataFrame:
    """Compare each profit centre's collection rate with the target."""
    return dashboard.collection_target_panel(
        load_ar(spark, input_dir, CLOSE_DATE, posted), target
    )


def doc_type_share_panel(
    spark: SparkSession, input_dir: str, *, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return each document type's share of all postings."""
    return dashboard.doc_type_share_panel(load_gl(spark, input_dir, posted))


def revenue_trend_panel(
    spark: SparkSession, input_dir: str, *, posted: DateRange = ALL_DATES
) -> DataFrame:
    """Return monthly revenue and its three-month rolling mean in millions."""
    return dashboard.revenue_trend_panel(load_gl(spark, input_dir, posted))
