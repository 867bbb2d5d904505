"""Jobs that merge changes from upstream systems into stored tables.

The first run in an output directory writes the initial snapshot, range-partitioned by document number. Later
runs read only the partitions affected by their input, and write only the rows for which it has a newer version.
Runs are therefore idempotent and can be resumed at any point, and a run with no changes adds no batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finclose.operators import invoices, replication
from finclose.operators.copies import deduplicate
from finclose.sources.schemas import (
    FEEDER_POSTINGS,
    INVOICE_CHANGES,
    INVOICES,
    JOURNAL,
    POSTING_FIELDS,
)
from finclose.sources.stored import KeyedTable, key_range_id
from finclose.sources.tables import load
from finclose.sources.workspace import resolve_output_dir, save_table, scratch_tables

# Default as-of date of the invoice change feed.
FEED_DATE = date(2025, 3, 31)
# Determines the partition layout of the stored tables: changing it requires a new output directory.
NUMBERS_PER_RANGE = 1_000_000


def get_or_create_journal_table(journal: DataFrame, out_dir: str) -> KeyedTable:
    """Return the ``journal`` table, initialising it with the given postings if it does not exist."""
    table = _build_range_partitioned_table(
        replication.to_initial_journal_rows(journal), out_dir, "journal", "doc_no"
    )
    table.initialise(
        lambda: replication.to_initial_journal_rows(deduplicate(journal, "doc_no"))
    )
    return table


def get_or_create_invoice_table(raw_invoices: DataFrame, out_dir: str) -> KeyedTable:
    """Return the ``invoices`` table, initialising it with the given invoices if it does not exist."""
    initial_df = replication.to_change_records(raw_invoices.distinct())
    table = _build_range_partitioned_table(
        initial_df, out_dir, "invoices", "invoice_no"
    )
    table.initialise(lambda: initial_df)
    return table


def merge_deliveries(
    table: KeyedTable, batch_id: int, deliveries: DataFrame
) -> DataFrame:
    """Upsert one batch of feeder system postings into the stored journal. Returns the rows written."""
    latest = replication.get_latest_per_key(deliveries, "doc_no", "delivery_id")
    return _upsert_if_not_empty(
        table,
        batch_id,
        replication.build_journal_upserts(
            table.lookup(deliveries, before=batch_id), latest
        ),
    )


def merge_invoice_changes(
    table: KeyedTable, batch_id: int, changes: DataFrame
) -> DataFrame:
    """Apply one batch of inserts, updates and deletes to the stored invoices. Returns the rows written."""
    latest = replication.get_latest_per_key(
        changes, "invoice_no", *replication.CHANGE_ORDER
    )
    return _upsert_if_not_empty(
        table,
        batch_id,
        replication.filter_newer_changes(
            table.lookup(changes, before=batch_id), latest
        ),
    )


def feeder_journal_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the sign convention to the latest feeder postings, upsert them, and return the updated journal."""
    deliveries = load(spark, input_dir, FEEDER_POSTINGS)
    table = get_or_create_journal_table(
        load(spark, input_dir, JOURNAL), resolve_output_dir(spark, output_dir)
    )
    merge_deliveries(table, table.next_batch(), deliveries)
    return table.read().select(*POSTING_FIELDS, "merge_action")


def invoice_change_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = FEED_DATE,
) -> DataFrame:
    """Merge the change feed into the stored invoices as one batch, and return the invoices aged to ``as_of``."""
    changes = load(spark, input_dir, INVOICE_CHANGES)
    table = get_or_create_invoice_table(
        load(spark, input_dir, INVOICES), resolve_output_dir(spark, output_dir)
    )
    merge_invoice_changes(table, table.next_batch(), changes)
    return invoices.with_reporting_columns(
        replication.exclude_deleted_invoices(table.read()), as_of
    )


def invoice_status_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each invoice's status history with validity intervals (SCD Type 2)."""
    history = replication.invoice_status_history(
        load(spark, input_dir, INVOICES), load(spark, input_dir, INVOICE_CHANGES)
    )
    return save_table(
        history, resolve_output_dir(spark, output_dir), "invoice_status_history"
    )


def _build_range_partitioned_table(
    df: DataFrame, out_dir: str, name: str, key: str
) -> KeyedTable:
    return KeyedTable(
        df.sparkSession,
        out_dir,
        name,
        df.schema,
        [key],
        key_range_id(key, NUMBERS_PER_RANGE),
    )


def _upsert_if_not_empty(
    table: KeyedTable, batch_id: int, upserts: DataFrame
) -> DataFrame:
    with scratch_tables(upserts.sparkSession) as stage:
        upserts = stage(upserts)
        if upserts.isEmpty():
            return table.changes.read_batches([]).drop("batch")
        table.upsert(batch_id, upserts)
    return table.changes.read_batch(batch_id)
