"""Deduplicate tables in which rows with the same key are exact duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.operators.joins import is_broadcastable
from finclose.operators.partitioning import count_copies
from finclose.sources.workspace import materialize


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find and materialize the duplicate values of a non-nullable key. Only the key column is read and shuffled."""
    return materialize(
        count_copies(df.select(key), [key]).filter("copies > 1").select(key)
    )


def deduplicate_with_counts(df: DataFrame, repeated: DataFrame) -> DataFrame:
    """Return distinct rows with a ``copies`` count, given the ``repeated`` keys from ``find_duplicate_keys``.

    If those keys can be broadcast, only their rows are shuffled, which helps for tables with long text columns.
    """
    if not is_broadcastable(repeated):
        return count_copies(df, repeated.columns)
    unique, duplicates = (
        df.join(F.broadcast(repeated), repeated.columns, how)
        for how in ("left_anti", "left_semi")
    )
    duplicate_counts = duplicates.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return duplicate_counts.unionByName(unique.withColumn("copies", F.lit(1)))


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Remove duplicate rows."""
    return deduplicate_with_counts(df, find_duplicate_keys(df, key)).drop("copies")
