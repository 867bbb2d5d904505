"""Publish tables as CSV data products that round-trip losslessly.

The files follow RFC 4180: UTF-8, a header, and doubled quotes inside quoted fields. Leading and trailing
whitespace is preserved. Nulls are written as empty fields and empty strings as ``""``.
"""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finclose.sources.workspace import run_concurrently, table_path

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    # Spark reads "" as null unless nullValue is overridden, so use a sentinel that never occurs in the data.
    "nullValue": uuid.uuid4().hex,
}
# An explicit line separator stops Spark from normalising line breaks inside quoted fields.
_LINE_END = "\n"
# Spark's default format truncates timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Multiline CSV files are not splittable, so write large products to multiple files for parallel reads.
_ROWS_PER_FILE = 2_000_000


def write_product(rows: DataFrame, out_dir: str, name: str) -> str:
    """Write a data product to its own directory, overwriting any previous version, and return its path."""
    path = table_path(out_dir, name)
    writer = rows.write.mode("overwrite").option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.options(lineSep=_LINE_END, timestampNTZFormat=_TIME_FORMAT, **_DIALECT).csv(
        path
    )
    return path


def publish_data_products(
    products: Mapping[str, DataFrame], out_dir: str
) -> dict[str, str]:
    """Write data products concurrently and return their paths, keyed by product name."""
    write_tasks = {
        name: partial(write_product, df, out_dir, name) for name, df in products.items()
    }
    return run_concurrently(SparkSession.active(), write_tasks)


def read_product(
    spark: SparkSession, path: str, schema: StructType, in_order: bool = False
) -> DataFrame:
    """Read a published data product. Set ``in_order`` to return rows in write order."""
    df = spark.read.csv(path, schema, lineSep=_LINE_END, **CSV_READ_OPTIONS)
    if not in_order:
        return df
    sort_key = F.struct("_metadata.file_name", F.monotonically_increasing_id())
    return df.withColumn("_position", sort_key).orderBy("_position").drop("_position")
