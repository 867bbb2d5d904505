"""Compute exact medians for groups of any size using histograms instead of a full sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finclose.operators.joins import skew_aware_join
from finclose.sources.workspace import materialize

# The initial histogram covers the bigint range in about 1,400 bins, each 3% wider than the previous one.
_BINS_PER_LOG_UNIT = 32


def lower_medians(
    df: DataFrame, key: str, value: Column, bins: int = 2**20
) -> DataFrame:
    """Return the lower ``median`` (rank ceil(n/2) of n values) for each non-null ``key``.

    ``value`` must be a non-negative bigint. A log-scale histogram locates the bin containing the median.
    That bin is repeatedly split into up to ``bins`` equal-width bins until one value remains, which takes
    a single iteration for typical amounts. Only bin counts are shuffled, and no task holds more than
    ``bins`` rows per key. ``df`` is scanned once per histogram, so it should be materialized.
    """
    values = df.select(key, value.alias("value"))
    median_position = F.shiftright(F.sum("count").over(Window.partitionBy(key)) + 1, 1)
    log_histogram = _build_histogram(
        values, [key], F.floor(F.log1p("value") * _BINS_PER_LOG_UNIT)
    )
    median_bins = _find_bin_at_position(
        log_histogram.withColumn("position", median_position), key
    )
    while not median_bins.filter("low < high").isEmpty():
        candidates = skew_aware_join(values, median_bins, key, "value").filter(
            "value BETWEEN low AND high"
        )
        bin_number = F.expr(f"(value - low) div ((high - low) div {bins} + 1)")
        median_bins = _find_bin_at_position(
            _build_histogram(candidates, [key, "position"], bin_number), key
        )
    return median_bins.select(key, F.col("low").alias("median"))


def _build_histogram(
    values: DataFrame, keys: list[str], bin_number: Column
) -> DataFrame:
    return values.groupBy(*keys, bin_number.alias("bin")).agg(
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_bin_at_position(histogram: DataFrame, key: str) -> DataFrame:
    """Return, per key, the bounds of the bin containing ``position`` and the relative position within it."""
    preceding_bins = (
        Window.partitionBy(key)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("count").over(preceding_bins), F.lit(0))
    target_bins = histogram.withColumn("position", F.col("position") - offset).filter(
        "position BETWEEN 1 AND count"
    )
    return materialize(target_bins.select(key, "low", "high", "position"))
