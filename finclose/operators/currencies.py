"""Translate postings into the group currency and revalue open items."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finclose.conventions import GROUP_CURRENCY, UNCLEARED
from finclose.functions.columns import all_not_null
from finclose.functions.money import RATE, TOTAL, difference, total
from finclose.operators.joins import broadcast_if_small
from finclose.sources.workspace import materialize


def with_group_amount(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_date``, ``rate`` and ``group_amt`` using the latest quote as of the posting date, however old.

    The group currency always has rate 1 and no rate date. Otherwise, all three are null without a date or prior quote.
    Quotes are looked up once per currency and posting date to avoid sorting or shuffling the postings.
    """
    join_keys = ["currency", "post_date"]
    currency_dates = (
        postings.filter(F.col("currency") != GROUP_CURRENCY)
        .select(*join_keys)
        .distinct()
    )
    quotes = _filter_valid_rates(rates).select(
        "currency",
        F.col("rate_date").alias("post_date"),
        _sortable_quote().alias("quote"),
    )
    latest_quote = F.max("quote").over(
        Window.partitionBy("currency").orderBy("post_date")
    )
    timeline = currency_dates.unionByName(quotes, allowMissingColumns=True).withColumn(
        "latest", latest_quote
    )
    daily_rates = materialize(
        timeline.filter("quote IS NULL").select(
            *join_keys, "latest.rate_date", "latest.rate"
        )
    )
    return (
        postings.join(broadcast_if_small(daily_rates), join_keys, "left")
        .withColumn(
            "rate",
            F.when(F.col("currency") == GROUP_CURRENCY, 1)
            .otherwise(F.col("rate"))
            .cast(RATE),
        )
        .select(
            *postings.columns,
            "rate_date",
            "rate",
            _convert_at_rate("rate").alias("group_amt")
        )
    )


def foreign_currency_revaluation(
    postings: DataFrame, rates: DataFrame, as_of: date
) -> DataFrame:
    """Compare the booked and ``as_of`` values of open foreign currency items by company, currency and account.

    Postings are deduplicated. Items without a rate on their posting date contribute only to ``unrated_count``.
    """
    group_keys = ("company_code", "currency", "gl_account")
    is_open = (
        (F.col("cleared") == UNCLEARED)
        & (F.col("post_date") <= as_of)
        & all_not_null("amount_dc")
    )
    fx_postings = postings.filter(is_open & (F.col("currency") != GROUP_CURRENCY))
    items = (
        with_group_amount(fx_postings, rates)
        .select("posting_id", *group_keys, "amount_dc", "group_amt")
        .distinct()
    )
    quotes = _filter_valid_rates(rates).filter(F.col("rate_date") <= as_of)
    closing_rates = quotes.groupBy("currency").agg(
        F.max(_sortable_quote())["rate"].alias("closing_rate")
    )
    has_rate = all_not_null("group_amt")
    return (
        items.join(broadcast_if_small(closing_rates), "currency", "left")
        .groupBy(*group_keys)
        .agg(
            F.count_if(has_rate).alias("item_count"),
            F.count_if(~has_rate).alias("unrated_count"),
            total("amount_dc", where=has_rate).alias("open_amt"),
            total("group_amt").alias("booked_value"),
            total(_convert_at_rate("closing_rate"), where=has_rate).alias(
                "closing_value"
            ),
        )
        .withColumn("unrealised_gain", difference("closing_value", "booked_value"))
    )


def _filter_valid_rates(rates: DataFrame) -> DataFrame:
    return rates.filter(all_not_null("currency", "rate_date") & (F.col("rate") > 0))


def _sortable_quote() -> Column:
    """Build a struct that sorts by ``rate_date``, then ``rate_id``, so its maximum is the latest quote."""
    return F.struct("rate_date", "rate_id", "rate")


def _convert_at_rate(rate_column: str) -> Column:
    """Multiply ``amount_dc`` by the rate and round the exact product half to even at two decimals."""
    return F.bround(F.col("amount_dc") * F.col(rate_column), 2).cast(TOTAL)
