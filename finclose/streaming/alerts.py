"""Streaming alerts for cost centres whose expenses exceed their monthly plan."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finclose.functions.columns import all_not_null
from finclose.functions.money import total_or_zero, total
from finclose.functions.periods import period_label
from finclose.operators import journal
from finclose.operators.controlling import CENTRE_MONTH_KEYS, monthly_centre_plan
from finclose.operators.joins import broadcast_if_small
from finclose.operators.sliced_window import SlicedWindow, running_sum
from finclose.sources.schemas import JOURNAL, PLAN_LINES
from finclose.sources.stored import AppendTable, KeyedTable
from finclose.sources.tables import load, read_table_stream
from finclose.sources.workspace import scratch_tables
from finclose.streaming.batches import (
    FILES_PER_BATCH,
    append_new_documents,
    process_available_batches,
    get_job_dir,
    filter_to_value_range,
)

_ENTRY_DAY_KEYS = (*CENTRE_MONTH_KEYS, "entry_day")
_ALERT_SCHEMA = """cost_centre string, period string, planned_expense decimal(28,2),
    actual_expense decimal(28,2), doc_no string, crossed_at timestamp_ntz"""


def stream_plan_overrun_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain one alert per cost centre and month exceeding a positive plan, with the first posting to exceed it.

    Documents are deduplicated and ordered by entry time, so late data can move an overrun to an earlier posting.
    Each batch therefore recomputes the affected months. Stored totals per entry day identify the day the plan
    was exceeded, so only that day's postings need sorting.

    Plans are assumed to be static. Use a new ``output_dir`` after revising plans for months already processed.
    """
    plans_df = monthly_centre_plan(load(spark, input_dir, PLAN_LINES)).filter(
        "planned_expense > 0"
    )
    expenses_df = (
        journal.with_reporting_columns(
            read_table_stream(spark, input_dir, JOURNAL, files_per_batch)
        )
        .transform(journal.expense_postings)
        .filter(all_not_null("cost_centre", "post_date", "amount_lc"))
        .withColumns(
            {
                "entry_day": F.col("entered_at").cast("date"),
                "expense": F.abs("amount_lc"),
            }
        )
        .select("doc_no", "entered_at", *_ENTRY_DAY_KEYS, "expense")
    )
    job_dir = get_job_dir(spark, output_dir, "plan_overrun_alerts")
    documents_table = AppendTable(spark, job_dir, "documents", expenses_df.schema)
    daily_table = KeyedTable(
        spark,
        job_dir,
        "days",
        _aggregate_daily_expense(expenses_df).schema,
        _ENTRY_DAY_KEYS,
    )
    alerts_table = KeyedTable(
        spark,
        job_dir,
        "alerts",
        StructType.fromDDL(_ALERT_SCHEMA),
        ["cost_centre", "period"],
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        daily_table.add(
            batch_id,
            _aggregate_daily_expense(
                append_new_documents(documents_table, batch_id, batch_df)
            ),
        )
        affected_plans_df = plans_df.join(
            daily_table.changes.read_batch(batch_id),
            list(CENTRE_MONTH_KEYS),
            "left_semi",
        )
        with scratch_tables(spark) as materialize:
            overrun_days_df = materialize(
                _find_overrun_days(daily_table.read(), affected_plans_df)
            )
            candidates_df = filter_to_value_range(
                documents_table.read(), overrun_days_df, "entry_day"
            )
            day_postings_df = materialize(
                candidates_df.join(
                    broadcast_if_small(overrun_days_df), list(_ENTRY_DAY_KEYS)
                )
            )
            alerts_table.upsert(batch_id, _find_overrun_postings(day_postings_df))

    process_available_batches(expenses_df, job_dir, write_batch)
    return alerts_table.read()


def _aggregate_daily_expense(expenses_df: DataFrame) -> DataFrame:
    return expenses_df.groupBy(*_ENTRY_DAY_KEYS).agg(total("expense").alias("expense"))


def _find_overrun_days(daily_totals_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Return the day each plan was first exceeded and the remaining budget (``headroom``) at the start of that day."""
    month_window = Window.partitionBy(*CENTRE_MONTH_KEYS)
    cumulative_expense = F.sum("expense").over(month_window.orderBy("entry_day"))
    headroom = F.col("planned_expense") - F.col("spent") + F.col("expense")
    return (
        daily_totals_df.join(plans_df, list(CENTRE_MONTH_KEYS))
        .withColumns(
            {
                "spent": total_or_zero(cumulative_expense),
                "actual_expense": total_or_zero(F.sum("expense").over(month_window)),
            }
        )
        .filter(_crosses_limit("planned_expense"))
        .select(
            *_ENTRY_DAY_KEYS,
            "planned_expense",
            "actual_expense",
            headroom.alias("headroom")
        )
    )


def _find_overrun_postings(day_postings_df: DataFrame) -> DataFrame:
    return (
        SlicedWindow(day_postings_df, CENTRE_MONTH_KEYS, ["entered_at", "doc_no"])
        .apply(spent=running_sum("expense"))
        .filter(_crosses_limit("headroom"))
        .withColumns({"period": period_label(), "crossed_at": F.col("entered_at")})
    )


def _crosses_limit(limit_col: str) -> Column:
    """Return whether this row's ``expense`` first takes the running total ``spent`` above ``limit_col``."""
    return (F.col("spent") > F.col(limit_col)) & (
        F.col("spent") - F.col("expense") <= F.col(limit_col)
    )
