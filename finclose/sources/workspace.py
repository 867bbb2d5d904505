"""Storage helpers for job outputs and reused intermediate results."""

import itertools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

_MAX_CONCURRENT_ACTIONS = 8


def create_scratch_dir(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    scratch_dir = f"{_get_checkpoint_root(spark)}/finclose-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch directory for a trial run."""
    return create_scratch_dir(spark) if output_dir is None else str(output_dir)


def table_path(output_dir: str, name: str) -> str:
    """Return a table's path, always a subdirectory of ``output_dir`` so overwrites cannot affect other data."""
    if not output_dir or not re.fullmatch(r"\w+", name):
        raise ValueError(f"cannot put a table named {name!r} into {output_dir!r}")
    return f"{output_dir}/{name}"


def save_table(
    rows: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any previous version, and read it back."""
    path = table_path(output_dir, name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, so it is computed once and survives executor loss.

    This truncates the lineage and gives Spark accurate size statistics. Downstream joins broadcast the result
    only if it is small, and otherwise use a plain shuffle join whose skewed partitions Spark can split.
    """
    return save_table(rows, create_scratch_dir(rows.sparkSession), "rows")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    scratch_dir = create_scratch_dir(spark)
    table_ids = itertools.count()
    try:
        yield lambda rows: save_table(rows, scratch_dir, f"rows_{next(table_ids)}")
    finally:
        file_system, path = _resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so the cluster is not idle between small jobs."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
        return {name: future.result() for name, future in futures.items()}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Spark knows is empty, so joins and unions with it are optimised away."""
    row = F.lit(None).cast(StructType.fromDDL(schema))
    return spark.range(0).select(row.alias("row")).select("row.*").filter("false")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern on any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def write_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file to record that a step is complete."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path).close()


def encoded_path(spark: SparkSession, location: str) -> str:
    """Return the URI-encoded absolute path of ``location``, without scheme or host."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().getRawPath()


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return True for a directory, and False for a file, glob pattern or nonexistent path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isDirectory()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="finclose-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
