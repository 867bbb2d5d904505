"""Batch and streaming readers that apply each input table's declared schema.

An input directory contains one ``<table>.parquet`` per table, either a single file or a directory of files.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.sources.csv_products import CSV_READ_OPTIONS
from finclose.sources.schemas import INVOICES, JOURNAL, TableSpec, to_ddl
from finclose.sources.workspace import is_directory


class MissingColumnError(ValueError):
    """Raised when a source is missing a required column."""


def read_table(
    spark: SparkSession,
    table: TableSpec,
    path: str,
    fmt: str = "parquet",
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a table from Parquet, ORC or CSV with a header, matching column names case-insensitively.

    Spark fills missing declared columns with nulls, which would silently corrupt reports. Instead, a missing
    required column raises an error, and a missing optional column is omitted so that only the jobs that need
    it fail. Schemas are merged across files only if the first file is missing a declared column.

    ``multi_line`` indicates whether CSV fields contain line breaks, which makes the files unsplittable.
    If omitted, it is detected with an extra scan of the data.
    """
    if fmt == "csv":
        options = CSV_READ_OPTIONS | {
            "multiLine": (
                _has_unclosed_quote(spark, path) if multi_line is None else multi_line
            )
        }
        source_cols = [name.lower() for name in spark.read.csv(path, **options).columns]
        resolved_cols = _resolve_declared_columns(source_cols, table, path)
        # CSV fields are read by position, so the schema must match the header order.
        csv_schema = {name: resolved_cols.get(name, "string") for name in source_cols}
        return spark.read.csv(path, to_ddl(csv_schema), **options).select(
            *resolved_cols
        )
    source_df = spark.read.load(path, fmt)
    if table.columns.items() <= dict(source_df.dtypes).items():
        return source_df.select(*table.columns)
    source_cols = [name.lower() for name in source_df.columns]
    if not table.columns.keys() <= set(source_cols):
        source_cols = [
            name.lower()
            for name in spark.read.load(path, fmt, mergeSchema=True).columns
        ]
    resolved_cols = _resolve_declared_columns(source_cols, table, path)
    return spark.read.load(path, fmt, to_ddl(resolved_cols)).select(*resolved_cols)


def read_journal(
    spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool | None = None
) -> DataFrame:
    """Read raw postings."""
    return read_table(spark, JOURNAL, path, fmt, multi_line)


def read_invoices(
    spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool | None = None
) -> DataFrame:
    """Read raw invoices."""
    return read_table(spark, INVOICES, path, fmt, multi_line)


def load(spark: SparkSession, input_dir: str, table: TableSpec) -> DataFrame:
    """Read a table from the input directory."""
    return read_table(spark, table, f"{input_dir}/{table.file_name}")


def list_files(spark: SparkSession, input_dir: str, table: TableSpec) -> DataFrame:
    """Return ``file_version`` and ``written_at`` for each file of a table, without reading file contents."""
    files_df = spark.read.load(f"{input_dir}/{table.file_name}", "binaryFile")
    return files_df.select(file_version(), written_at())


def file_version() -> Column:
    """Return an identifier for a row's source file that changes when the file is rewritten."""
    return F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", written_at()
    ).alias("file_version")


def written_at() -> Column:
    """Return the modification time of a row's source file, in microseconds since the Unix epoch."""
    return F.unix_micros("_metadata.file_modification_time").alias("written_at")


def read_table_stream(
    spark: SparkSession, input_dir: str, table: TableSpec, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, oldest file first. The table may have no files yet."""
    try:
        schema = load(spark, input_dir, table).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = to_ddl(table.columns)
    path = f"{input_dir}/{table.file_name}"
    if not is_directory(spark, path):
        # The streaming file source rejects a single file path, but accepts a glob matching only that file.
        path = f"{input_dir}/{{{table.file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def register_views(gl_df: DataFrame, ar_df: DataFrame) -> None:
    """Register the journal and invoice fact tables as the temporary views ``gl_fact`` and ``ar_fact``."""
    gl_df.createOrReplaceTempView("gl_fact")
    ar_df.createOrReplaceTempView("ar_fact")


def _resolve_declared_columns(
    source_cols: list[str], table: TableSpec, path: str
) -> dict[str, str]:
    if missing := [name for name in table.required if name not in source_cols]:
        raise MissingColumnError(
            f"{table.name} at {path} lacks the columns {', '.join(missing)}"
        )
    return {name: dtype for name, dtype in table.columns.items() if name in source_cols}


def _has_unclosed_quote(spark: SparkSession, path: str) -> bool:
    """Detect multiline quoted fields by checking for lines with an odd number of quotes."""
    return (
        not spark.read.text(path)
        .filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
        .isEmpty()
    )
