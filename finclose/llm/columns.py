"""Shared column expressions, and helpers that pass a caller's columns through without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def deterministic_uniform(*seeds: Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seeds."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def nest_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add the working columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items())
    )


def unnest_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, replacing any column with the same name."""
    original_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(original_cols | {name: F.col(name) for name in result_cols}).values()
    )
