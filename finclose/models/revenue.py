"""Forecast monthly revenue per profit centre with a multiplicative model of level, trend and seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finclose.functions.columns import all_not_null
from finclose.functions.money import total_or_zero, ratio, total
from finclose.functions.periods import (
    month_end_to_index,
    period_from_index,
    period_index,
    period_label,
)
from finclose.operators.journal import revenue_postings
from finclose.sources.workspace import materialize

# The baseline is the mean of this many trailing months. A centre with no revenue in them is treated as closed.
_RECENT_MONTHS = 3
# At this many postings, a centre's own growth or seasonality has the same weight as the firm-wide prior.
_GROWTH_PRIOR_POSTINGS = 300
_SEASONALITY_PRIOR_POSTINGS = 100
# Expected relative month-to-month change in a centre's mean posting amount, excluding sampling noise.
_PRICE_MOVEMENT = 0.07
# A deviation in the mean posting amount that recurs yearly counts as signal beyond this many standard errors.
_RECURRING_ERRORS = 2
# A month keeps full weight up to this multiple of the same month in other years, or of the median month if larger.
_MAX_PEAK_RATIO = 3


def revenue_forecast(gl: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Forecast the ``horizon`` months after ``cutoff``, which must be a month end, from all history up to it.

    The output also includes a naive baseline, and the actual revenue for evaluating both.
    """
    valid_postings = revenue_postings(gl).filter(
        all_not_null("post_date", "profit_centre")
    )
    step = (period_index() - month_end_to_index(cutoff)).alias("step")
    monthly_revenue = materialize(
        valid_postings.groupBy("profit_centre", step).agg(
            total("amount_lc").alias("revenue"),
            F.count("*").alias("postings"),
            F.var_samp("amount_lc").alias("variance"),
        )
    )
    history = monthly_revenue.filter("step <= 0").withColumn(
        "phase", F.pmod("step", 12)
    )
    is_recent = F.col("step") > -_RECENT_MONTHS
    forecast_periods = (
        history.groupBy("profit_centre")
        .agg(
            total("revenue", where=is_recent).alias("recent"),
            F.some(is_recent).alias("is_active"),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("phase", F.pmod("step", 12))
    )
    model = _fit_trend_and_seasonality(_downweight_outliers(_smooth_revenue(history)))
    forecast = F.col("level") * F.col("season") * F.exp(_log_trend())
    return (
        forecast_periods.join(model, ["profit_centre", "phase"], "left")
        .join(monthly_revenue, ["profit_centre", "step"], "left")
        .select(
            "profit_centre",
            period_label(
                **period_from_index(F.col("step") + month_end_to_index(cutoff))
            ),
            F.coalesce(
                F.when(F.col("is_active"), F.round(forecast, 2)), F.lit(0.0)
            ).alias("forecast_revenue"),
            ratio("recent", F.lit(_RECENT_MONTHS)).alias("baseline_revenue"),
            total_or_zero("revenue").alias("actual_revenue"),
        )
    )


def _smooth_revenue(history: DataFrame) -> DataFrame:
    """Denoise ``revenue`` by shrinking each month's mean posting amount towards the centre's median across months.

    Shrinkage is strong where the mean is uncertain: in months with few postings, or with a mistyped amount.
    It is weak where the same month in other years shows a similar deviation.
    """
    centre_window = Window.partitionBy("profit_centre")
    phase_window = Window.partitionBy("profit_centre", "phase")
    mean = ratio("revenue", "postings")
    prior = F.median(mean).over(centre_window)
    other_years_mean = ratio(
        F.sum(mean).over(phase_window) - mean, F.count("*").over(phase_window) - 1
    )
    noise_variance = F.greatest(
        "variance", F.median("variance").over(centre_window)
    ) / F.col("postings")
    seasonal_variance = (mean - prior) * (
        other_years_mean - prior
    ) - _RECURRING_ERRORS**2 * noise_variance
    signal_variance = F.greatest((prior * _PRICE_MOVEMENT) ** 2, seasonal_variance)
    weight = F.coalesce(
        ratio(signal_variance, signal_variance + noise_variance), F.lit(1.0)
    )
    return history.withColumn(
        "revenue", (prior + weight * (mean - prior)) * F.col("postings")
    )


def _downweight_outliers(history: DataFrame) -> DataFrame:
    """Add each month's ``weight``: 1, or less for a spike not seen in other years, such as a duplicate load."""
    abs_revenue = F.abs("revenue")
    phase_window = Window.partitionBy("profit_centre", "phase").orderBy(abs_revenue)
    # Compare with the next largest value for the same calendar month. The maximum uses the second largest.
    reference = F.coalesce(
        F.lead(abs_revenue).over(phase_window), F.lag(abs_revenue).over(phase_window)
    )
    threshold = _MAX_PEAK_RATIO * F.greatest(
        reference, F.median(abs_revenue).over(Window.partitionBy("profit_centre"))
    )
    is_outlier = reference.isNotNull() & (abs_revenue > threshold)
    return history.withColumn(
        "weight", F.when(is_outlier, ratio(threshold, abs_revenue) ** 4).otherwise(1.0)
    )


def _fit_trend_and_seasonality(history: DataFrame) -> DataFrame:
    """Fit each centre's ``level`` at the cutoff, yearly ``growth``, and ``season`` factor per month (``phase``).

    A month's weight decays with the change in trend since that month. Months without revenue are excluded, so a
    late start or a gap is not mistaken for seasonality. Seasonal factors are relative to the mean across a centre's
    phases, so they are comparable between centres whose histories end in different months.
    """
    window = Window.partitionBy("profit_centre")
    weight = F.col("weight")
    detrended = {
        "flat": F.col("revenue") * weight * F.exp(-_log_trend() - F.abs(_log_trend())),
        "months": weight * F.exp(-F.abs(_log_trend())),
        "postings": F.col("postings") * weight,
    }
    phase_totals = materialize(
        history.join(_estimate_yearly_growth(history), "profit_centre")
        .withColumns(detrended)
        .groupBy("profit_centre", "growth", "phase")
        .agg(*(F.sum(name).alias(name) for name in detrended))
        .withColumn(
            "usual", F.avg(ratio("flat", "months")).over(window) * F.col("months")
        )
    )
    priors = (
        phase_totals.filter("usual > 0")
        .groupBy("phase")
        .agg(ratio(F.sum("flat"), F.sum("usual")).alias("firm"))
    )
    centre_factor = F.when(F.col("usual") > 0, ratio("flat", "usual"))
    return (
        phase_totals.select("profit_centre", "growth")
        .distinct()
        .withColumn("phase", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .join(phase_totals.drop("growth"), ["profit_centre", "phase"], "left")
        .join(priors, "phase", "left")
        .withColumn(
            "season",
            _shrink_to_prior(
                centre_factor,
                F.coalesce("firm", F.lit(1.0)),
                _SEASONALITY_PRIOR_POSTINGS,
            ),
        )
        .withColumn(
            "level",
            ratio(
                F.sum("flat").over(window),
                F.sum(F.col("season") * F.col("months")).over(window),
            ),
        )
        .select("profit_centre", "phase", "level", "growth", "season")
    )


def _estimate_yearly_growth(history: DataFrame) -> DataFrame:
    """Estimate each centre's ``growth`` from the median log ratio of its year-over-year monthly revenue."""
    previous_year = F.sum("revenue").over(
        Window.partitionBy("profit_centre").orderBy("step").rangeBetween(-12, -12)
    )
    weighted_count = F.when(all_not_null("change"), F.col("postings") * F.col("weight"))
    centre_growth = (
        history.withColumn("change", F.log("revenue") - F.log(previous_year))
        .groupBy("profit_centre")
        .agg(F.median("change").alias("own"), F.sum(weighted_count).alias("postings"))
    )
    firm_growth = centre_growth.agg(
        ratio(F.sum(F.col("own") * F.col("postings")), F.sum("postings"))
    ).scalar()
    growth = _shrink_to_prior(
        F.col("own"), F.coalesce(firm_growth, F.lit(0.0)), _GROWTH_PRIOR_POSTINGS
    )
    return centre_growth.select("profit_centre", growth.alias("growth"))


def _shrink_to_prior(estimate: Column, prior: Column, prior_postings: int) -> Column:
    """Shrink a centre's estimate towards the firm-wide prior. Fewer ``postings`` means stronger shrinkage."""
    weight = F.col("postings") / (F.col("postings") + prior_postings)
    return F.coalesce(prior + weight * (estimate - prior), prior)


def _log_trend() -> Column:
    """Return the logarithm of a month's trend factor, which is 0 at the cutoff."""
    return F.col("growth") * F.col("step") / 12
