"""Monthly profit and loss (P&L) trends.

Windows run over monthly totals (twelve rows per year), never over individual postings. They are row-based:
months without postings are skipped rather than treated as zero, and frames cross year boundaries. ``by``
lists the grouping columns; each group gets a separate trend.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from finclose.functions.columns import ascending
from finclose.functions.money import (
    difference,
    total_or_zero,
    percent,
    ratio,
    round_half_even,
)
from finclose.functions.periods import PERIOD_KEYS, period_label
from finclose.operators.journal import filter_dated_postings
from finclose.operators.totals import aggregate_totals


def monthly_pnl(gl: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue, expense and signed net profit per period, unsorted. Undated postings form one period."""
    return aggregate_totals(gl, *by, *PERIOD_KEYS).select(
        *by,
        "fiscal_year",
        period_label(),
        "month_num",
        total_or_zero("revenue").alias("total_revenue"),
        total_or_zero("expense").alias("total_expense"),
        total_or_zero("net").alias("net_profit"),
    )


def pnl_by_period(gl: DataFrame) -> DataFrame:
    """Return the monthly P&L sorted by period."""
    return monthly_pnl(gl).orderBy(ascending(*PERIOD_KEYS))


def with_margin(pnl: DataFrame) -> DataFrame:
    """Add ``margin_pct``: net profit as a percentage of revenue."""
    return pnl.withColumn(
        "margin_pct", percent("net_profit", "total_revenue", places=2)
    )


def with_previous_revenue(pnl: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_revenue``: the revenue of the preceding period with postings."""
    return pnl.withColumn(
        "prev_revenue", F.lag("total_revenue").over(_period_window(by))
    )


def with_mom_variance(pnl: DataFrame) -> DataFrame:
    """Add the change from ``prev_revenue`` as an amount (``mom_variance``) and a percentage (``mom_pct``)."""
    variance = difference("total_revenue", "prev_revenue")
    return pnl.withColumns(
        {
            "mom_variance": variance,
            "mom_pct": percent(variance, "prev_revenue", places=2),
        }
    )


def with_rolling_revenue(pnl: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rolling_3m_rev``: mean revenue over the current and up to two prior periods, rounded to whole units."""
    rolling_window = _period_window(by).rowsBetween(-2, Window.currentRow)
    mean_revenue = ratio(
        F.sum("total_revenue").over(rolling_window),
        F.count("fiscal_year").over(rolling_window),
    )
    return pnl.withColumn("rolling_3m_rev", round_half_even(mean_revenue))


def pnl_trend(gl: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the monthly P&L with margin, month-over-month change and rolling revenue.

    Undated postings form a final row that has totals and a margin but is excluded from the trend metrics.
    """
    return (
        monthly_pnl(gl, by)
        .transform(with_margin)
        .transform(with_previous_revenue, by)
        .transform(with_mom_variance)
        .transform(with_rolling_revenue, by)
        .orderBy(ascending(*by, *PERIOD_KEYS))
    )


def profit_centre_pnl_trend(gl: DataFrame) -> DataFrame:
    """Return the P&L trend per profit centre, excluding undated postings."""
    trend = pnl_trend(filter_dated_postings(gl), by=["profit_centre"])
    return trend.drop(*PERIOD_KEYS, "total_expense", "mom_variance")


def year_to_date_pnl(gl: DataFrame) -> DataFrame:
    """Compare each company's year-to-date P&L, starting in January, with the same months of the prior year.

    Each month is exploded into two rows: one for its own year and one as the next year's comparison. One
    cumulative window then covers both years, even if the prior year has no postings in the compared month.
    """
    monthly_totals = (
        aggregate_totals(filter_dated_postings(gl), "company_code", *PERIOD_KEYS)
        .withColumn("years_ago", F.explode(F.lit([0, 1])))
        .withColumn("fiscal_year", F.col("fiscal_year") + F.col("years_ago"))
    )
    ytd_window = Window.partitionBy("company_code", "fiscal_year").orderBy("month_num")

    def sum_ytd(measure: str, years_ago: int) -> Column:
        return total_or_zero(
            F.sum(F.when(F.col("years_ago") == years_ago, F.col(measure))).over(
                ytd_window
            )
        )

    ytd_cols = {
        "ytd_revenue": sum_ytd("revenue", 0),
        "ytd_expense": sum_ytd("expense", 0),
        "ytd_net": sum_ytd("net", 0),
        "prior_ytd_revenue": sum_ytd("revenue", 1),
        "prior_ytd_net": sum_ytd("net", 1),
    }
    growth_pct = percent(
        difference("ytd_revenue", "prior_ytd_revenue"), "prior_ytd_revenue"
    )
    return (
        monthly_totals.withColumns(ytd_cols)
        .filter("years_ago = 0")
        .select(
            "company_code",
            period_label(),
            *ytd_cols,
            growth_pct.alias("revenue_growth_pct"),
        )
    )


def _period_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by, F.col("fiscal_year").isNull()).orderBy(*PERIOD_KEYS)
