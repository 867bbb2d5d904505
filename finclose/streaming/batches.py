"""Helpers for micro-batch processing and deduplication across batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finclose.session import cap_shuffle_partitions
from finclose.sources.stored import AppendTable, KeyedTable
from finclose.sources.workspace import resolve_output_dir, table_path

# Limit the files per micro-batch so little work is lost if a job is interrupted while processing a backlog.
FILES_PER_BATCH = 5000
_STATE_PARTITIONS = 8

BatchWriter = Callable[[int, DataFrame], None]


def get_job_dir(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the directory for a streaming job's checkpoint and tables, which must be kept together."""
    return table_path(resolve_output_dir(spark, output_dir), job_name)


def process_available_batches(
    stream_df: DataFrame, job_dir: str, write_batch: BatchWriter
) -> None:
    """Call ``write_batch(batch_id, batch_df)`` for each available micro-batch, blocking until all are processed.

    On restart, Spark replays any uncommitted batch with the same ID and rows.
    """
    _start_query(stream_df, job_dir, write_batch).awaitTermination()


def upsert_available_aggregates(
    aggregates_df: DataFrame, job_dir: str, table: KeyedTable
) -> None:
    """Run a low-cardinality streaming aggregation on all available data, upserting each batch's changed groups."""
    # Spark keeps one state file per shuffle partition, far too many for so few groups on a large cluster.
    # The query copies the session config at startup, so the cap is only needed while it starts.
    with cap_shuffle_partitions(aggregates_df.sparkSession, _STATE_PARTITIONS):
        query = _start_query(aggregates_df, job_dir, table.upsert)
    query.awaitTermination()


def filter_to_value_range(
    stored_df: DataFrame, reference_df: DataFrame, col_name: str
) -> DataFrame:
    """Filter ``stored_df`` to the inclusive min/max range of ``col_name`` in ``reference_df``.

    Document numbers and dates increase over time, so Parquet statistics let Spark skip most historical data.
    """
    min_value, max_value = reference_df.agg(F.min(col_name), F.max(col_name)).first()
    return stored_df.filter(F.col(col_name).between(min_value, max_value))


def filter_new_documents(
    table: AppendTable, batch_id: int, postings_df: DataFrame
) -> DataFrame:
    """Return the distinct postings whose ``doc_no`` was not written to the table by an earlier batch."""
    if not table.batches(before=batch_id):
        return postings_df.distinct()
    existing_df = filter_to_value_range(
        table.read(before=batch_id), postings_df, "doc_no"
    )
    return postings_df.distinct().join(existing_df, "doc_no", "left_anti")


def append_new_documents(
    table: AppendTable, batch_id: int, postings_df: DataFrame
) -> DataFrame:
    """Append unseen documents to the table and read back the written batch."""
    table.write(batch_id, filter_new_documents(table, batch_id, postings_df))
    return table.read_batch(batch_id)


def _start_query(
    stream_df: DataFrame, job_dir: str, write_batch: BatchWriter
) -> StreamingQuery:
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: write_batch(batch_id, batch_df))
        .option("checkpointLocation", table_path(job_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
