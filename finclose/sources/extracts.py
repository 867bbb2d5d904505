"""Strict parsing of CSV extracts with one record per line. Each invalid line gets a reject reason.

Spark's CSV reader silently repairs bad quoting and guesses formats, which is unacceptable for ledger data.
Each line is instead validated against regexes for RFC 4180 and the declared data types.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.functions.columns import first_matching_label
from finclose.functions.money import AMOUNT
from finclose.sources.workspace import encoded_path, is_directory

# Matches a quoted or unquoted field. Possessive quantifiers avoid backtracking and stack growth on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
# Maps each validated data type to its reject reason and required format.
_FORMATS = {
    "date": ("bad_date", r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    AMOUNT: ("bad_amount", r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"),
}


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``raw_line``. Large files are split across tasks.

    LF, CR and CRLF all end a line, even inside quotes. If ``path`` is a directory, file names are relative to it.
    """
    file_name = F.col("_metadata.file_name")
    if is_directory(spark, path):
        dir_prefix = f"{encoded_path(spark, path)}/"
        file_name = F.substr(
            F.col("_metadata.file_path"),
            F.instr("_metadata.file_path", dir_prefix) + len(dir_prefix),
        )
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        # File names are URI-encoded. Escape literal plus signs so they are not decoded as spaces.
        F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def parse_lines(lines_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse ``raw_line``, adding the typed ``fields`` and ``reject_reason``. The first field is the key.

    Empty lines and headers are dropped. Empty fields become null, as do all fields of a rejected line.
    """
    line = F.col("raw_line")
    is_well_formed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(fields) - 1}}}\z"
    )
    quoted_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    tokens = F.when(line.contains('"'), quoted_split).otherwise(F.split(line, ","))
    raw_fields_df = (
        lines_df.filter(~line.isin("", ",".join(fields)))
        .withColumn("parts", F.when(is_well_formed, tokens))
        .withColumns(
            {name: _unquote(F.get("parts", index)) for index, name in enumerate(fields)}
        )
    )
    reject_conditions = {
        "malformed": F.col("parts").isNull(),
        "missing_key": F.col(next(iter(fields))).isNull(),
    }
    for dtype, (reason, pattern) in _FORMATS.items():
        parse_failures = [
            _is_unparseable(F.col(name), dtype, pattern)
            for name in fields
            if fields[name] == dtype
        ]
        reject_conditions[reason] = F.array_contains(
            F.array(F.lit(False), *parse_failures), True
        )
    is_valid = F.col("reject_reason").isNull()
    return raw_fields_df.withColumn(
        "reject_reason", first_matching_label(reject_conditions)
    ).select(
        *lines_df.columns,
        *(
            F.when(is_valid, F.col(name).try_cast(dtype)).alias(name)
            for name, dtype in fields.items()
        ),
        "reject_reason",
    )


def _unquote(token: Column) -> Column:
    unescaped = F.replace(
        F.substring(token, 2, F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(token.isin("", '""'), None)
        .when(token.startswith('"'), unescaped)
        .otherwise(token)
    )


def _is_unparseable(raw_value: Column, dtype: str, pattern: str) -> Column:
    return (
        raw_value.isNotNull()
        & F.when(raw_value.rlike(pattern), raw_value.try_cast(dtype)).isNull()
    )
