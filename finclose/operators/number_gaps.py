"""Detect gaps in the document number sequence without sorting the journal."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Numbers of up to 18 digits fit in 60 bits: 6 for the bit offset within a word and 18 per block level.
_BLOCK_SHIFTS = (24, 42, 60)


def document_number_gaps(journal: DataFrame) -> DataFrame:
    """Return each range of missing numbers between two documents. Only numbers of 1 to 18 digits are considered.

    Each task packs its numbers into 64-bit bitmap words, so one shuffled row covers up to 64 documents.
    Gaps within a word are derived from its bits. Gaps between words are found hierarchically, in
    progressively larger blocks, so that no window partition exceeds 2**18 rows.
    """
    ranges = words = _build_bitmap_words(journal)
    adjacent_pairs = [_find_adjacent_numbers_in_words(words)]
    for shift in _BLOCK_SHIFTS:
        ranges = ranges.withColumn("block", F.shiftright("low", shift))
        previous_high = F.lag("high").over(Window.partitionBy("block").orderBy("low"))
        adjacent_pairs.append(
            ranges.select(previous_high.alias("before"), F.col("low").alias("after"))
        )
        ranges = ranges.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        reduce(DataFrame.unionByName, adjacent_pairs)
        .selectExpr(
            "before + 1 AS gap_start",
            "after - 1 AS gap_end",
            "after - before - 1 AS missing_count",
        )
        .filter("missing_count > 0")
    )


def _build_bitmap_words(journal: DataFrame) -> DataFrame:
    """Return each non-empty bitmap word with its ``bits`` and its lowest and highest document number."""
    # The value is never null, but coalesce marks it non-nullable. Otherwise Spark adds a null check to only
    # one downstream branch, which prevents the branches from sharing a single scan of the journal.
    doc_number = F.coalesce(F.col("doc_no").try_cast("bigint"), F.lit(0))
    return (
        journal.filter(F.col("doc_no").rlike(r"\A[0-9]{1,18}\z"))
        .select(doc_number.alias("number"))
        .groupBy(F.expr("number & ~63 AS base"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"))
        .withColumn("high", F.expr("base + length(bin(bits)) - 1"))
        .withColumn("low", F.expr("base + instr(reverse(bin(bits)), '1') - 1"))
    )


def _find_adjacent_numbers_in_words(words: DataFrame) -> DataFrame:
    """Pair each document number (``before``) with the next (``after``) in bitmap words that contain a gap."""
    return (
        words.filter("bit_count(bits) <= high - low")
        .selectExpr(
            "filter(sequence(low, high), number -> getbit(bits, int(number % 64)) = 1) AS used"
        )
        .selectExpr("inline(arrays_zip(used, slice(used, 2, 63))) AS (before, after)")
    )
