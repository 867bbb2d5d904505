"""Helpers for building input tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from finclose.catalogue import Job, get_reference_sql
from finclose.functions.money import AMOUNT, RATE
from finclose.sources import schemas
from finclose.sources.schemas import TableSpec

TABLES = [value for value in vars(schemas).values() if isinstance(value, TableSpec)]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT: pa.decimal128(18, 2),
    RATE: pa.decimal128(12, 6),
}
_TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    AMOUNT: Decimal,
    RATE: Decimal,
}


def to_arrow_table(table: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the spec's schema. Omitted columns are null; dates and amounts may be strings."""

    def parse_value(value, dtype):
        return (
            _TEXT_PARSERS[dtype](str(value))
            if value is not None and dtype in _TEXT_PARSERS
            else value
        )

    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = [
        {name: parse_value(value, table.columns[name]) for name, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark: SparkSession, table: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def make_records(fields: str, *rows: tuple, **defaults) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated field names, adding the default values to each."""
    return [defaults | dict(zip(fields.split(), row, strict=True)) for row in rows]


def write_input_file(
    input_dir: Path | str, table: TableSpec, rows: Iterable[Mapping]
) -> str:
    """Append rows to an input table as a new Parquet file and return the input directory."""
    table_dir = Path(input_dir) / table.file_name
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(input_dir)


def read_input_rows(input_dir: Path | str, table: TableSpec) -> list[dict]:
    return pq.read_table(Path(input_dir) / table.file_name).to_pylist()


def connect_duckdb(input_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the input directory."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that the rows are equal, comparing floats with a small tolerance."""

    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    actual, expected = list(actual), list(expected)
    assert len(actual) == len(expected)
    if not ordered:
        float_indices = {
            i
            for row in expected
            for i, value in enumerate(row)
            if isinstance(value, float)
        }
        for rows in (actual, expected):
            rows.sort(
                key=lambda row: sort_key(
                    v for i, v in enumerate(row) if i not in float_indices
                )
            )
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def assert_matches_sql(job: Job, result_df: DataFrame, input_dir: Path | str) -> None:
    """Assert that columns and rows match the job's reference SQL, including row order if it ends in ORDER BY."""
    sql = get_reference_sql(job)
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(
            collect_tuples(result_df), expected.fetchall(), ordered="\nORDER BY" in sql
        )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under a directory."""
    return {
        file: file.stat().st_mtime_ns
        for file in directory.rglob("*.parquet")
        if file.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
