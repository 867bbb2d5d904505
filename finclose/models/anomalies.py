"""Compute anomaly scores for postings relative to their GL account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finclose.functions.columns import first_matching_label
from finclose.functions.money import round_half_even
from finclose.operators.joins import skew_aware_join
from finclose.operators.journal import deduplicate_postings
from finclose.sources.workspace import materialize

_HOURS_PER_BAND = 3


def posting_anomaly_scores(journal: DataFrame) -> DataFrame:
    """Return each document's ``anomaly_score``, with the top contributing feature as ``main_reason``.

    The model is the frequency of each feature value on the posting's account. A value with frequency 1 / 2**n
    has a surprisal of n bits. The account's mean surprisal (entropy) is subtracted, so high-entropy features
    do not cause false positives. The score is the sum over all features: a typical posting scores near 0, and
    each additional bit halves the probability of seeing one like it.
    """
    binned_columns = _binned_features()
    features = (
        "gl_account",
        "cost_centre",
        "profit_centre",
        "doc_type",
        *binned_columns,
    )
    documents = materialize(
        deduplicate_postings(
            journal.withColumns(binned_columns), "amount_lc", *features
        )
    )
    model = materialize(_compute_surprisal(documents, features))
    scored, row_count = documents, documents.count()
    for feature in features:
        scored, key_source = (
            df.withColumn("event", _event_key(feature)) for df in (scored, documents)
        )
        joined = skew_aware_join(
            scored,
            model,
            "event",
            spread_by="doc_no",
            keys_from=key_source,
            row_count=row_count,
        )
        scored = joined.withColumnRenamed("bits", f"{feature}_bits")
    bits = {feature: F.col(f"{feature}_bits") for feature in features}
    return scored.withColumn("most", F.greatest(*bits.values())).select(
        "doc_no",
        "gl_account",
        "amount_lc",
        round_half_even(sum(bits.values()), 6).alias("anomaly_score"),
        first_matching_label(
            {feature: value == F.col("most") for feature, value in bits.items()}
        ).alias("main_reason"),
    )


def _binned_features() -> dict[str, Column]:
    """Bin the non-categorical features. Amounts and delays are binned by sign and log magnitude."""

    def signed_log_bin(value: Column) -> Column:
        return (F.signum(value) * F.ceil(F.log1p(F.abs(value)))).cast("int")

    is_weekend = F.weekday("entered_at") >= 5
    return {
        "amount": signed_log_bin(F.col("amount_lc").cast("bigint")),
        "entry_time": F.floor(F.hour("entered_at") / _HOURS_PER_BAND) * 2
        + is_weekend.cast("int"),
        "entry_delay": signed_log_bin(F.datediff("entered_at", "post_date")),
    }


def _context_key(feature: str) -> Column:
    """Hash the account and feature name into a 64-bit key. The account feature itself is compared journal-wide."""
    return (
        F.xxhash64(F.lit(feature))
        if feature == "gl_account"
        else F.xxhash64("gl_account", F.lit(feature))
    )


def _event_key(feature: str) -> Column:
    """Hash a feature's context and value into a 64-bit key, so all features share one narrow lookup table."""
    return F.xxhash64(_context_key(feature), feature)


def _compute_surprisal(documents: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each ``event``'s surprisal in ``bits``, minus the mean surprisal of its context."""
    events = [
        F.struct(_context_key(name).alias("context"), _event_key(name).alias("event"))
        for name in features
    ]
    counts = (
        documents.select(F.inline(F.array(*events))).groupBy("context", "event").count()
    )
    context_window = Window.partitionBy("context")
    mean_log_count = F.sum(F.col("count") * F.log2("count")).over(
        context_window
    ) / F.sum("count").over(context_window)
    return counts.select("event", (mean_log_count - F.log2("count")).alias("bits"))
