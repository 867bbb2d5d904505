"""Streaming jobs for the journal fact table, account balances, monthly profit and loss, and posting activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.conventions import UNCLEARED
from finclose.functions.money import total
from finclose.functions.periods import month_index
from finclose.operators import journal, trends
from finclose.plans.inputs import load_accounts
from finclose.sources.schemas import JOURNAL
from finclose.sources.stored import AppendTable, KeyedTable
from finclose.sources.tables import read_table_stream
from finclose.streaming.batches import (
    FILES_PER_BATCH,
    append_new_documents,
    process_available_batches,
    upsert_available_aggregates,
    get_job_dir,
    filter_new_documents,
)

ACTIVITY_WINDOW = "24 hours"
ACTIVITY_SLIDE = "6 hours"


def stream_journal_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Append incoming postings to the journal fact table, writing each document exactly once."""
    accounts_df = load_accounts(spark, input_dir)
    postings_df = read_table_stream(spark, input_dir, JOURNAL, files_per_batch)
    job_dir = get_job_dir(spark, output_dir, "journal_ingest")
    table = AppendTable(
        spark,
        job_dir,
        "journal_fact",
        journal.journal_fact(postings_df, accounts_df).schema,
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        table.write(
            batch_id,
            journal.journal_fact(
                filter_new_documents(table, batch_id, batch_df), accounts_df
            ),
        )

    process_available_batches(
        postings_df.select(
            *(name for name in postings_df.columns if name in journal.FACT_COLUMNS)
        ),
        job_dir,
        write_batch,
    )
    return table.read()


def stream_account_balances(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Incrementally update account balances per company. Duplicates are included, as in the trial balance."""
    keys = ("company_code", "gl_account")
    postings_df = journal.with_ledger_defaults(
        read_table_stream(spark, input_dir, JOURNAL, files_per_batch)
    )
    measures = {
        "balance": total("amount_lc"),
        "uncleared_balance": total("amount_lc", where=F.col("cleared") == UNCLEARED),
        "posting_count": F.count("*"),
        "last_entered_at": F.max("entered_at"),
    }
    balances_df = postings_df.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    job_dir = get_job_dir(spark, output_dir, "account_balances")
    table = KeyedTable(spark, job_dir, "balances", balances_df.schema, keys)
    upsert_available_aggregates(balances_df, job_dir, table)
    enriched_df = journal.with_account_description(
        table.read(), load_accounts(spark, input_dir)
    )
    return enriched_df.select(*keys, "gl_desc", *measures)


def stream_pnl_by_period(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Incrementally update monthly P&L and margin. A late-arriving posting restates its posting month."""
    gl_df = journal.with_reporting_columns(
        read_table_stream(spark, input_dir, JOURNAL, files_per_batch)
    )
    pnl_df = trends.with_margin(trends.monthly_pnl(gl_df))
    job_dir = get_job_dir(spark, output_dir, "pnl_by_period")
    table = KeyedTable(spark, job_dir, "periods", pnl_df.schema, ["period"])
    upsert_available_aggregates(pnl_df, job_dir, table)
    return table.read()


def stream_posting_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Count documents entered per type over a 24-hour sliding window, and how many were backdated to earlier months."""
    postings_df = read_table_stream(spark, input_dir, JOURNAL, files_per_batch).select(
        "doc_no", "entered_at", "doc_type", "post_date", "amount_lc"
    )
    job_dir = get_job_dir(spark, output_dir, "posting_activity")
    documents_table = AppendTable(spark, job_dir, "documents", postings_df.schema)
    windows_table = KeyedTable(
        spark,
        job_dir,
        "windows",
        posting_activity(postings_df).schema,
        ["window_start", "doc_type"],
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        windows_table.add(
            batch_id,
            posting_activity(append_new_documents(documents_table, batch_id, batch_df)),
        )

    process_available_batches(postings_df, job_dir, write_batch)
    return windows_table.read()


def posting_activity(postings_df: DataFrame) -> DataFrame:
    """Aggregate posting count, absolute amount and backdated count by sliding window and document type.

    Postings are pre-aggregated per slide interval, so only partial aggregates are expanded into overlapping windows.
    """
    slide_totals_df = postings_df.groupBy(
        F.window("entered_at", ACTIVITY_SLIDE).start.alias("slide"), "doc_type"
    ).agg(
        F.count("*").alias("postings"),
        total(F.abs("amount_lc")).alias("amount"),
        F.count_if(month_index("post_date") < month_index("entered_at")).alias(
            "backdated"
        ),
    )
    window_start = F.window("slide", ACTIVITY_WINDOW, ACTIVITY_SLIDE).start.alias(
        "window_start"
    )
    return slide_totals_df.groupBy(window_start, "doc_type").agg(
        F.sum("postings").alias("posting_count"),
        total("amount").alias("total_amount"),
        F.sum("backdated").alias("backdated_count"),
    )
