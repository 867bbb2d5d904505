"""Predict when invoices get paid. The models use neither invoice status nor payments made after the cutoff."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.functions.columns import all_not_null
from finclose.functions.money import total
from finclose.functions.periods import (
    month_end_to_index,
    month_end,
    month_index,
    period_from_index,
    period_label,
)
from finclose.operators.invoices import deduplicate_invoices
from finclose.operators.joins import skew_aware_join
from finclose.operators.open_items import open_at_month_ends
from finclose.sources.workspace import materialize

# Smooth each customer's history with this many average invoices, so short histories shrink to the global mean.
_PRIOR_INVOICES = 3
# Round features to this many decimal places for training, to bound the number of distinct rows.
_FEATURE_DECIMALS = 2

# Open invoices are assumed to share a payment rate within bands of this many days past due, clamped to these limits.
_AGE_BAND_DAYS = 10
_AGE_LIMITS = (-120, 360)


def late_payment_risk(
    invoices: DataFrame, cutoff: date, as_of: date, grace_days: int
) -> DataFrame:
    """Predict the probability that each invoice posted after ``cutoff`` is still unpaid ``grace_days`` past due.

    Uses a logistic regression on the invoice amount and the customer's late payment rate and mean delay.
    ``is_late`` is the actual outcome, populated where the grace period has ended by ``as_of``.
    """
    # Cap the delay just past the deadline, so later events cannot leak into the training data.
    delay = F.least(F.datediff("paid_date", "due_date"), F.lit(grace_days + 1))
    deadline = F.date_add("due_date", grace_days)
    labelled = invoices.filter(all_not_null("post_date", "due_date")).withColumns(
        {
            "is_late": F.when(deadline <= as_of, delay > grace_days),
            "late": (delay > grace_days).cast("int"),
            "delay": F.greatest(delay, F.lit(-grace_days)),
        }
    )
    matured = labelled.filter((F.col("post_date") <= cutoff) & (deadline <= cutoff))
    training_set = materialize(
        deduplicate_invoices(matured, "customer_id", "invoice_amt", "late", "delay")
    )
    after_cutoff = labelled.filter(F.col("post_date") > cutoff)
    scoring_set = materialize(
        deduplicate_invoices(after_cutoff, "customer_id", "invoice_amt", "is_late")
    )
    histories = materialize(
        training_set.groupBy("customer_id").agg(
            F.count("*").alias("invoices"),
            F.sum("late").alias("lates"),
            F.sum("delay").alias("delays"),
        )
    )
    probability = _fit_late_probability(training_set, histories).alias(
        "late_probability"
    )
    return _with_customer_history(scoring_set, histories).select(
        "invoice_no", probability, "is_late"
    )


def _with_customer_history(invoices: DataFrame, histories: DataFrame) -> DataFrame:
    return skew_aware_join(
        invoices, histories, "customer_id", spread_by="invoice_no", how="left"
    )


def _fit_late_probability(training_set: DataFrame, histories: DataFrame) -> Column:
    """Fit the model and return it as a column expression over an invoice and its customer's history."""
    late_rate, mean_delay = training_set.agg(F.avg("late"), F.avg("delay")).first()
    if late_rate in (None, 0, 1):
        return F.lit(0.5 if late_rate is None else late_rate)

    def smoothed_mean(sum_column: str, prior_mean: float) -> Column:
        mean = (F.col(sum_column) + _PRIOR_INVOICES * prior_mean) / (
            F.col("invoices") + _PRIOR_INVOICES
        )
        return F.coalesce(mean, F.lit(prior_mean))

    log_amount = F.log10(F.abs("invoice_amt"))
    # Scale each feature to a range of about 1, so the rounding error is equally small for all of them.
    features = [
        smoothed_mean("lates", late_rate),
        smoothed_mean("delays", mean_delay) / 50,
        F.coalesce(log_amount / 10, F.lit(0.0)),
        log_amount.isNull().cast("double"),
    ]
    # Leave-one-out (LOO): exclude each training invoice from its customer's history to prevent target leakage.
    loo = {
        "invoices": F.expr("invoices - 1"),
        "lates": F.expr("lates - late"),
        "delays": F.expr("delays - delay"),
    }
    intercept, weights = _fit_logistic(
        _with_customer_history(training_set, histories).withColumns(loo),
        features,
        "late",
    )
    log_odds = sum(
        (feature * weight for feature, weight in zip(features, weights, strict=True)),
        intercept,
    )
    return 1 / (1 + F.exp(-log_odds))


def _fit_logistic(
    df: DataFrame, features: list[Column], label: str
) -> tuple[float, list[float]]:
    """Fit a logistic regression to distinct rounded rows, weighted by count. Return its intercept and weights."""
    rounded_features = F.array(
        *(F.round(feature, _FEATURE_DECIMALS) for feature in features)
    )
    weighted_rows = materialize(
        df.groupBy(rounded_features.alias("features"), label).count()
    )
    regression = LogisticRegression(labelCol=label, weightCol="count", regParam=1e-4)
    model = regression.fit(
        weighted_rows.withColumn("features", array_to_vector("features"))
    )
    return model.intercept, model.coefficients.toArray().tolist()


def cash_collection_forecast(
    invoices: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Forecast monthly collections for the invoices open on ``cutoff``, which must be a month end.

    Earlier month ends give the share of open invoices in each age band that was paid one, two or more months
    later. The output also includes the cash due and the cash actually collected.
    """
    cutoff_month = month_end_to_index(cutoff)
    billed = invoices.filter("invoice_amt > 0 AND due_date IS NOT NULL")
    deduplicated = deduplicate_invoices(
        billed, "profit_centre", "invoice_amt", "post_date", "due_date", "paid_date"
    )
    months_ahead = F.col("ahead")
    forecast_steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    # Train on every month end whose full horizon has elapsed by the cutoff.
    history = open_at_month_ends(deduplicated, 0, cutoff_month - horizon)
    payment_counts = (
        history.groupBy(_age_band(), _months_until("paid_date"))
        .count()
        .withColumn("ahead", forecast_steps)
        .groupBy("age_band", "ahead")
        .agg(
            F.sum("count").alias("seen"),
            F.sum(
                F.when(F.col("months_until_paid_date") == months_ahead, F.col("count"))
            ).alias("paid"),
        )
    )
    # Smooth sparse history with one pseudo-count, split evenly over the forecast months and a beyond-horizon bucket.
    payment_rate = (F.coalesce("paid", F.lit(0)) + 1 / (horizon + 1)) / (
        F.coalesce("seen", F.lit(0)) + 1
    )
    # Filter early to keep already settled invoices out of the deduplication shuffle.
    unpaid = deduplicated.filter(
        F.col("paid_date").isNull()
        | (F.col("paid_date") > month_end(F.lit(cutoff_month)))
    )
    return (
        open_at_month_ends(unpaid, cutoff_month, cutoff_month)
        .groupBy(
            "profit_centre",
            _age_band(),
            _months_until("due_date"),
            _months_until("paid_date"),
        )
        .agg(total("invoice_amt").alias("amount"))
        .withColumn("ahead", forecast_steps)
        .join(payment_counts, ["age_band", "ahead"], "left")
        .groupBy(
            "profit_centre",
            period_label(**period_from_index(months_ahead + cutoff_month)),
        )
        .agg(
            total("amount").alias("open_amt"),
            total(
                "amount",
                where=F.greatest("months_until_due_date", F.lit(1)) == months_ahead,
            ).alias("due_cash"),
            F.sum(F.col("amount") * payment_rate).alias("forecast_cash"),
            total(
                "amount", where=F.col("months_until_paid_date") == months_ahead
            ).alias("actual_cash"),
        )
    )


def _age_band() -> Column:
    min_age, max_age = map(F.lit, _AGE_LIMITS)
    age = F.least(F.greatest(F.datediff("month_end", "due_date"), min_age), max_age)
    return F.floor(age / _AGE_BAND_DAYS).alias("age_band")


def _months_until(date_column: str) -> Column:
    return (month_index(date_column) - F.col("month")).alias(
        f"months_until_{date_column}"
    )
