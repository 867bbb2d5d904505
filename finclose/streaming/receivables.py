"""Streaming invoice jobs: the receivables scorecard and invoices with no matching revenue posting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.functions.accounts import is_revenue_account
from finclose.functions.columns import all_not_null
from finclose.operators.receivables import collection_rate, receivable_aggregates
from finclose.operators.replication import exclude_deleted_invoices
from finclose.plans.merges import merge_invoice_changes, get_or_create_invoice_table
from finclose.sources.schemas import INVOICE_CHANGES, INVOICES, JOURNAL
from finclose.sources.stored import AppendTable, KeyedTable
from finclose.sources.tables import load, read_table_stream
from finclose.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    get_job_dir,
    filter_to_value_range,
)

_INVOICE_COLUMNS = ("invoice_no", "post_date", "profit_centre", "invoice_amt")


def stream_receivables_scorecard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain receivables and the collection rate per profit centre from the invoice change feed.

    Each micro-batch is merged into the invoice table. The scorecard is then updated incrementally by adding
    the new rows and subtracting the rows they replace, which avoids a full recomputation.
    """
    changes = read_table_stream(spark, input_dir, INVOICE_CHANGES, files_per_batch)
    job_dir = get_job_dir(spark, output_dir, "receivables_scorecard")
    invoice_table = get_or_create_invoice_table(
        load(spark, input_dir, INVOICES), job_dir
    )
    initial_totals = _signed_totals_by_centre(invoice_table.read(before=1), sign=1)
    scorecard_table = KeyedTable(
        spark, job_dir, "scorecard", initial_totals.schema, ["profit_centre"]
    )
    scorecard_table.initialise(lambda: initial_totals)

    def process_batch(stream_batch_id: int, batch_df: DataFrame) -> None:
        # Batch 0 is reserved for the initial snapshot in both tables.
        batch_id = stream_batch_id + 1
        applied = merge_invoice_changes(invoice_table, batch_id, batch_df)
        replaced = invoice_table.lookup(applied, before=batch_id)
        scorecard_table.add(
            batch_id,
            _signed_totals_by_centre(applied, sign=1).union(
                _signed_totals_by_centre(replaced, sign=-1)
            ),
        )

    process_available_batches(changes, job_dir, process_batch)
    active_centres = scorecard_table.read().filter("invoice_count > 0")
    return active_centres.select(
        "profit_centre", "invoice_count", "total_ar", "total_overdue", collection_rate()
    )


def _signed_totals_by_centre(invoices: DataFrame, sign: int) -> DataFrame:
    return (
        exclude_deleted_invoices(invoices)
        .groupBy("profit_centre")
        .agg(
            (F.count("*") * sign).alias("invoice_count"),
            *receivable_aggregates(F.col("invoice_amt") * sign),
        )
    )


def stream_unposted_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    within_days: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track dated invoices with no revenue posting from the invoice date to ``within_days`` days later.

    Either side can arrive arbitrarily late, which rules out a watermarked outer join. Instead, new invoices
    are anti-joined against all stored postings, and new postings soft-delete the pending invoices they match.
    """
    invoice_stream = read_table_stream(
        spark, input_dir, INVOICES, files_per_batch
    ).select(*_INVOICE_COLUMNS)
    posting_stream = (
        read_table_stream(spark, input_dir, JOURNAL, files_per_batch)
        .filter(is_revenue_account() & all_not_null("invoice_no", "post_date"))
        .select(
            F.col("invoice_no").alias("booked_invoice"),
            F.col("post_date").alias("booked_on"),
        )
    )
    combined_stream = invoice_stream.unionByName(
        posting_stream, allowMissingColumns=True
    )
    job_dir = get_job_dir(spark, output_dir, "unposted_invoices")
    arrivals_table = AppendTable(spark, job_dir, "arrivals", combined_stream.schema)
    unmatched_table = KeyedTable(
        spark,
        job_dir,
        "unmatched",
        _with_struck_off_flag(invoice_stream, False).schema,
        ["invoice_no"],
    )
    join_condition = [
        F.col("invoice_no") == F.col("booked_invoice"),
        F.datediff("booked_on", "post_date").between(0, within_days),
    ]

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        arrivals_table.write(batch_id, batch_df.distinct())
        new_rows = arrivals_table.read_batch(batch_id)
        new_invoices = new_rows.filter(all_not_null("post_date")).select(
            *_INVOICE_COLUMNS
        )
        invoice_keys = new_invoices.withColumnRenamed("invoice_no", "booked_invoice")
        postings = filter_to_value_range(
            _select_bookings(arrivals_table.read()), invoice_keys, "booked_invoice"
        )
        new_unmatched = new_invoices.join(postings, join_condition, "left_anti")
        pending = unmatched_table.read(before=batch_id).filter("NOT struck_off")
        newly_matched = pending.join(
            _select_bookings(new_rows), join_condition, "left_semi"
        )
        unmatched_table.upsert(
            batch_id,
            _with_struck_off_flag(new_unmatched, False).unionByName(
                _with_struck_off_flag(newly_matched, True)
            ),
        )

    process_available_batches(combined_stream, job_dir, process_batch)
    return unmatched_table.read().filter("NOT struck_off").drop("struck_off")


def _select_bookings(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(all_not_null("booked_on")).select(
        "booked_invoice", "booked_on"
    )


def _with_struck_off_flag(invoices: DataFrame, is_matched: bool) -> DataFrame:
    return invoices.withColumn("struck_off", F.lit(is_matched))
