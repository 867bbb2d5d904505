"""Single-scan data profiles of the journal and invoices that shuffle only aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.functions.columns import all_not_null, first_matching_label
from finclose.functions.money import from_cents, to_cents
from finclose.functions.periods import PERIOD_KEYS, period_from_date
from finclose.operators.joins import broadcast_if_small
from finclose.sources.workspace import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# The quantile sketch stores doubles, which represent integers exactly below this limit.
_EXACT_IN_DOUBLE = 2**53
# A HyperLogLog sketch with 2**15 registers has a standard error below 0.6%.
_DISTINCT_SKETCH_BITS = 15


def posting_size_quantiles(journal: DataFrame) -> DataFrame:
    """Return the exact maximum and approximate p50, p90 and p99 of absolute posting amounts per account.

    The sketches store integer cents, so every estimate is an amount that occurs in the data.
    """
    amounts = journal.filter(all_not_null("amount_lc")).select(
        "gl_account", F.abs(to_cents("amount_lc")).alias("cents")
    )
    quantiles = F.percentile_approx(
        "cents", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    stats = materialize(
        amounts.groupBy("gl_account").agg(
            F.count("*").alias("amount_count"),
            F.max("cents").alias("max_size"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
    if not stats.filter(F.greatest(*_QUANTILES) >= _EXACT_IN_DOUBLE).isEmpty():
        stats = _restore_exact_values(stats, amounts)
    return stats.withColumns(
        {name: from_cents(name) for name in ("max_size", *_QUANTILES)}
    )


def _restore_exact_values(stats: DataFrame, amounts: DataFrame) -> DataFrame:
    """Replace each estimate with an observed amount that rounds to the same double."""
    joined_df = amounts.toDF("account", "cents").join(
        broadcast_if_small(stats), F.expr("account <=> gl_account")
    )
    exact_aggs = (
        F.expr(f"min(cents) FILTER (WHERE double(cents) = double({name})) AS {name}")
        for name in _QUANTILES
    )
    return joined_df.groupBy("gl_account", "amount_count", "max_size").agg(*exact_aggs)


def billed_customer_estimates(invoices: DataFrame) -> DataFrame:
    """Estimate the distinct count of billed customers per profit centre by month, by year and overall.

    Only the monthly sketches are built from invoices. Coarser grains merge the monthly sketches.
    """
    keys = ("profit_centre", *PERIOD_KEYS)
    monthly_sketches = (
        invoices.filter(all_not_null("post_date", "customer_id"))
        .withColumns(period_from_date("post_date"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("invoices"),
            F.hll_sketch_agg("customer_id", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    rollup_df = monthly_sketches.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("invoices").alias("invoice_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
    )
    grain = first_matching_label(
        {
            "month": all_not_null("month_num"),
            "year": all_not_null("fiscal_year"),
            "all": F.lit(True),
        }
    )
    return rollup_df.select(
        "profit_centre",
        grain.alias("grain"),
        *PERIOD_KEYS,
        "invoice_count",
        "customer_estimate",
    )


def frequent_account_assignments(
    journal: DataFrame, support_denominator: int
) -> DataFrame:
    """Return account and centre combinations found in at least 1/``support_denominator`` of fully coded postings.

    Counts are exact. The master data bounds the number of combinations, so counting all of them
    costs no more than a sketch would.
    """
    keys = ("gl_account", "cost_centre", "profit_centre")
    counts = (
        journal.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("posting_estimate"))
    )
    counts_with_total = counts.withColumn(
        "total_postings", counts.agg(F.sum("posting_estimate")).scalar()
    )
    return counts_with_total.filter(
        F.col("posting_estimate") * support_denominator >= F.col("total_postings")
    )
