"""Suggest a GL account for each posting using a decision list classifier.

A posting's terms are the words of its full text, its document type with the amount's magnitude, and its cost
and profit centres. A feature (the ``clue`` column) is a 64-bit hash of a term unigram or bigram and the amount's
sign. Each feature predicts its most frequent account, and the feature with the highest confidence is used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.operators.copies import deduplicate
from finclose.operators.joins import skew_aware_join
from finclose.operators.journal import with_master_data_flag
from finclose.operators.partitioning import (
    count_copies,
    partitioned,
    get_sample_fraction,
    get_task_count,
)
from finclose.session import ensure_min_shuffle_partitions
from finclose.sources.workspace import materialize

_FEATURE_COLUMNS = (
    "line_text",
    "cost_centre",
    "profit_centre",
    "doc_type",
    "amount_lc",
)
_FALLBACK_TERM = "*"
# Feature rows are narrow and sorted only once, so this many use as much memory as one posting.
_FEATURES_PER_ROW = 4


def account_suggestion(
    journal: DataFrame, accounts: DataFrame, training_cutoff: date
) -> DataFrame:
    """Train on documents dated before ``training_cutoff`` whose account is in the master data, and score the rest.

    ``confidence`` approximates the selected rule's precision on the training data. The confidence and suggestion
    are null only if the training set is empty.
    """
    postings = with_master_data_flag(journal, accounts, "gl_account")
    is_training = (
        F.col("gl_account_listed") & (F.col("post_date") < training_cutoff)
    ).eqNullSafe(True)
    training_set = deduplicate(
        postings.filter(is_training).select("doc_no", "gl_account", *_FEATURE_COLUMNS),
        "doc_no",
    )
    # Size the shuffle as if all features were distinct. Spark coalesces the partitions if most features repeat.
    num_partitions = get_task_count(
        journal.sparkSession, _estimate_feature_rows(postings.filter(is_training))
    )
    with ensure_min_shuffle_partitions(journal.sparkSession, num_partitions):
        rules = materialize(_learn_rules(training_set))
    return _apply_rules(
        postings.filter(~is_training).select(*training_set.columns), rules
    )


def _apply_rules(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per document with the ``suggested_account`` and ``confidence`` of its most confident rule.

    Documents are repartitioned before being exploded into features. If the rules can be broadcast, the join
    preserves that partitioning and Spark skips the second shuffle by document.
    """
    row_count = _estimate_feature_rows(postings)
    documents = count_copies(postings, ["doc_no"], row_count=row_count)
    scored = skew_aware_join(
        _extract_features(documents),
        rules,
        "clue",
        "doc_no",
        "left",
        _extract_features(postings),
        row_count,
    )
    return (
        partitioned(scored, ["doc_no"], row_count)
        .groupBy("doc_no", "gl_account")
        .agg(F.max(F.struct("confidence", "suggested_account")).alias("best"))
        .select("doc_no", "gl_account", "best.suggested_account", "best.confidence")
    )


def _learn_rules(training_set: DataFrame) -> DataFrame:
    """Compute the ``suggested_account`` and ``confidence`` for each feature."""
    # Smooth with one negative pseudo-count, so a feature seen only once does not get full confidence.
    confidence = F.max("count") / (F.sum("count") + 1)
    return (
        _extract_features(training_set)
        .groupBy("clue", "gl_account")
        .count()
        .groupBy("clue")
        .agg(
            F.max_by("gl_account", F.struct("count", "gl_account")).alias(
                "suggested_account"
            ),
            confidence.alias("confidence"),
        )
    )


def _estimate_feature_rows(postings: DataFrame) -> int:
    """Estimate the features' memory footprint as an equivalent number of postings. It grows with text length."""
    sample_count = _extract_features(
        postings.sample(fraction=get_sample_fraction(), seed=0)
    ).count()
    return round(sample_count / get_sample_fraction() / _FEATURES_PER_ROW)


def _extract_features(postings: DataFrame) -> DataFrame:
    """Return one row per posting and distinct feature (``clue``). All postings share one fallback term."""
    words = F.split(F.lower(F.coalesce("line_text", F.lit(""))), r"[\s\p{Punct}]+")
    magnitude = F.floor(F.log1p(F.abs(F.col("amount_lc").cast("bigint"))))
    code_terms = F.array(
        F.concat_ws("=", F.lit("type"), "doc_type", magnitude),
        F.concat_ws("=", F.lit("cost"), "cost_centre"),
        F.concat_ws("=", F.lit("profit"), "profit_centre"),
        F.lit(_FALLBACK_TERM),
    )

    def hash_unigram(term: Column) -> Column:
        return F.xxhash64(F.when(term != _FALLBACK_TERM, F.col("amount_lc") > 0), term)

    bigrams = F.transform(
        "terms", lambda term, index: F.xxhash64(term, F.get("terms", index + 1))
    )
    hashed = postings.withColumn(
        "terms", F.transform(F.concat(words, code_terms), hash_unigram)
    )
    return hashed.select(
        "doc_no",
        "gl_account",
        F.explode_outer(F.array_union("terms", bigrams)).alias("clue"),
    )
