"""Jobs that incrementally update stored results by period, without reprocessing unchanged data."""

import math
import re
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finclose.conventions import CLOSE_DATE
from finclose.functions.money import total_or_zero, total
from finclose.functions.periods import (
    PERIOD_KEYS,
    month_index,
    month_start,
    period_label,
)
from finclose.operators import journal
from finclose.operators.totals import aggregate_totals
from finclose.plans.inputs import load_accounts, load_gl
from finclose.sources.schemas import JOURNAL
from finclose.sources.stored import AppendTable, KeyedTable
from finclose.sources.tables import file_version, list_files, load, written_at
from finclose.sources.workspace import (
    Materializer,
    glob_paths,
    resolve_output_dir,
    write_marker,
    save_table,
    scratch_tables,
    table_path,
)

_PNL_SUMS = {
    "total_revenue": "revenue",
    "total_expense": "expense",
    "net_profit": "net",
}
_FACT_TABLE = "journal_fact_by_period"


def incremental_period_close(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly profit and loss in ``period_totals``, in one batch per entry quarter.

    Each journal file is read once, and its contribution to each quarterly batch is stored in ``file_totals``.
    A batch upserts every period it has postings for, including prior periods, and is committed once it is
    written. A batch is rewritten only if its totals have changed, for example because of a late-arriving posting
    for an already processed quarter. Replaced or deleted files are excluded, so the totals always match the
    current journal.

    Returns the stored totals of every period after each batch that updated it.
    """
    out_dir = resolve_output_dir(spark, output_dir)
    with scratch_tables(spark) as stage:
        expected = stage(
            _compute_cumulative_batch_totals(
                _compute_file_totals(spark, input_dir, out_dir, stage)
            )
        )
        # Disable compaction: restating an earlier batch makes a snapshot stale, and there are only four batches a year.
        schema = expected.drop("batch").schema
        table = KeyedTable(
            spark, out_dir, "period_totals", schema, PERIOD_KEYS, compact_after=math.inf
        )
        existing = table.changes.read_batches(table.changes.batches())
        mismatches = (
            expected.unionByName(existing)
            .groupBy(*expected.columns)
            .count()
            .filter("count = 1")
        )
        for batch_id in sorted(mismatches.agg(F.collect_set("batch")).first()[0]):
            table.upsert(batch_id, expected.filter(F.col("batch") == batch_id))
    history = table.changes.read_batches(table.changes.batches())
    return history.select(
        month_start("batch").alias("batch_start"),
        period_label(),
        "batch_postings",
        *_PNL_SUMS,
    )


def _compute_file_totals(
    spark: SparkSession, input_dir: str, out_dir: str, stage: Materializer
) -> DataFrame:
    """Return each current file's totals by batch and period. A batch ID is the index of the quarter's first month.

    Spark applies the modification time filter during file listing, so older files are not opened.
    """
    current_files = stage(list_files(spark, input_dir, JOURNAL))
    entry_month = month_index("entered_at")
    keys = (
        file_version(),
        (entry_month - entry_month % 3).alias("quarter"),
        *PERIOD_KEYS,
    )

    def aggregate_by_file(gl: DataFrame) -> DataFrame:
        return aggregate_totals(gl, *keys).select(
            "file_version", "quarter", *PERIOD_KEYS, "row_count", *_PNL_SUMS.values()
        )

    gl = load_gl(spark, input_dir)
    table = AppendTable(spark, out_dir, "file_totals", aggregate_by_file(gl).schema)
    new_files = stage(current_files.join(table.read(), "file_version", "left_anti"))
    (min_written_at,) = new_files.agg(F.min("written_at")).first()
    if min_written_at is not None:
        new_totals = aggregate_by_file(gl.filter(written_at() >= min_written_at)).join(
            new_files, "file_version", "left_semi"
        )
        table.write(len(table.batches()), new_totals)
    return table.read().join(current_files, "file_version", "left_semi")


def _compute_cumulative_batch_totals(file_totals: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy(*PERIOD_KEYS).orderBy("quarter")
    return aggregate_totals(file_totals, "quarter", *PERIOD_KEYS).select(
        F.col("quarter").alias("batch"),
        *PERIOD_KEYS,
        F.col("row_count").alias("batch_postings"),
        *(
            total_or_zero(F.sum(measure).over(cumulative_window)).alias(name)
            for name, measure in _PNL_SUMS.items()
        ),
    )


def replace_period(fact: DataFrame, out_dir: str, period: str) -> None:
    """Overwrite one period's partition of the stored fact table, such as ``P12/2024``, with its rows from ``fact``.

    The new files are committed only after all are written, and other partitions are left unchanged.
    """
    period_match = re.fullmatch(r"P(0[1-9]|1[0-2])/([0-9]{4})", period)
    if not period_match:
        raise ValueError(f"a period is written like P03/2024, not {period!r}")
    month, year = map(int, period_match.groups())
    first_day = F.lit(date(year, month, 1))
    period_df = fact.filter(
        F.col("post_date").between(first_day, F.last_day(first_day))
    )
    path = table_path(out_dir, _FACT_TABLE)
    if period_df.isEmpty():
        # Dynamic partition overwrite with an empty DataFrame would leave the existing partition in place.
        period_df.drop(*PERIOD_KEYS).write.mode("overwrite").parquet(
            f"{path}/fiscal_year={year}/month_num={month}"
        )
    else:
        period_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", list(PERIOD_KEYS)
        )


def journal_period_reload(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    period: str = f"P{CLOSE_DATE:%m/%Y}",
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Reload one reopened period of the stored journal fact table, and return the totals of all periods.

    If the table does not exist yet, it is initialised with all postings entered by the end of ``as_of``.
    It stores ``entered_at`` alongside the 17 fact columns to show each period's freshness.
    """
    accounts = load_accounts(spark, input_dir)
    fact = journal.journal_fact(load(spark, input_dir, JOURNAL), accounts, "entered_at")
    out_dir = resolve_output_dir(spark, output_dir)
    path = table_path(out_dir, _FACT_TABLE)
    # Spark's _SUCCESS marker can be disabled by configuration, so the initial load writes its own _LOADED marker.
    if not glob_paths(spark, f"{path}/{{_LOADED,_SUCCESS}}"):
        initial_df = fact.filter(
            F.col("entered_at") < _start_of_day(F.lit(as_of + timedelta(days=1)))
        )
        save_table(initial_df, out_dir, _FACT_TABLE, partition_by=PERIOD_KEYS)
        write_marker(spark, f"{path}/_LOADED")
    replace_period(fact, out_dir, period)
    stored_fact = spark.read.schema(fact.schema).parquet(path)
    return stored_fact.groupBy("period").agg(
        F.count("*").alias("posting_count"),
        total("amount_lc").alias("net_amount"),
        F.max("entered_at").alias("last_entered_at"),
    )


def _start_of_day(day: Column) -> Column:
    return day.cast("timestamp_ntz")
