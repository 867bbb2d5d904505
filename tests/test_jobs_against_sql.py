"""Check that each job with an exact result matches its reference SQL on sample, edge-case and empty datasets."""

from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from finclose.catalogue import all_jobs, get_reference_sql
from finclose.sources.workspace import run_concurrently
from tests.published_columns import PUBLISHED_COLUMNS
from tests.support import TABLES, assert_matches_sql, write_input_file

JOBS = all_jobs()
EXACT_JOBS = [name for name, job in JOBS.items() if get_reference_sql(job)]


def assert_published_types(job_name: str, result_df: DataFrame) -> None:
    if job_name in PUBLISHED_COLUMNS:
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(PUBLISHED_COLUMNS[job_name]).simpleString()
        )


@pytest.fixture(scope="module")
def empty_books(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty_books")
    for table in TABLES:
        write_input_file(input_dir, table, [])
    return str(input_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(
    spark, sample_books, awkward_books, empty_books, name
):
    def check_job(input_dir: str) -> None:
        # Use a separate session to isolate each concurrent run's temp views.
        result_df = JOBS[name](spark.newSession(), input_dir)
        assert_published_types(name, result_df)
        assert_matches_sql(JOBS[name], result_df, input_dir)

    run_concurrently(
        spark,
        {
            path: partial(check_job, path)
            for path in (sample_books, awkward_books, empty_books)
        },
    )


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(EXACT_JOBS)))
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_books, name
):
    result_df = JOBS[name](spark, empty_books)
    assert_published_types(name, result_df)
    assert result_df.collect() == []
