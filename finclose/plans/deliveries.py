"""Run the close directly from directories of CSV extracts and reconcile them with the published fact tables."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.conventions import CLOSE_DATE
from finclose.functions.money import total
from finclose.operators.journal import require_unique_accounts
from finclose.operators.summary import ReconciliationError
from finclose.plans.close import control_totals, run_close
from finclose.plans.intake import store_extract
from finclose.plans.products import PRODUCTS, DataProduct
from finclose.sources.csv_products import read_product, write_product
from finclose.sources.extracts import read_extract_lines
from finclose.sources.schemas import ACCOUNTS, INVOICE_FIELDS, POSTING_FIELDS
from finclose.sources.tables import read_table
from finclose.sources.workspace import resolve_output_dir


class _SourceSpec(NamedTuple):
    fields: Mapping[str, str]
    fact: DataProduct


_SOURCES = {
    "journal": _SourceSpec(POSTING_FIELDS, PRODUCTS["journal_fact"]),
    "invoice": _SourceSpec(INVOICE_FIELDS, PRODUCTS["invoice_fact"]),
}


def close_deliveries(
    spark: SparkSession,
    journal_dir: str,
    invoice_dir: str,
    chart_path: str,
    output_dir: str | None = None,
    *,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Run the full close on the journal and invoice CSV directories, and return a per-file control report.

    The chart of accounts is read as CSV if its path ends in ``.csv``, and otherwise as Parquet. Malformed lines are
    quarantined as in the CSV load jobs. The report is published as ``delivery_control``, and the job fails if its
    accepted line counts and amounts do not match the published fact tables. A rerun overwrites all previous output.
    """
    accounts = read_table(
        spark, ACCOUNTS, chart_path, "csv" if chart_path.endswith(".csv") else "parquet"
    )
    require_unique_accounts(accounts)
    lines = {
        "journal": read_extract_lines(spark, journal_dir),
        "invoice": read_extract_lines(spark, invoice_dir),
    }
    out_dir = resolve_output_dir(spark, output_dir)
    extracts = {
        name: store_extract(
            lines[name], _SOURCES[name].fields, out_dir, f"{name}_lines"
        )
        for name in lines
    }

    tables = run_close(
        extracts["journal"].accepted,
        extracts["invoice"].accepted,
        accounts,
        as_of,
        out_dir,
    )
    report = reduce(
        DataFrame.union,
        (
            _build_control_report(name, extract.outcomes())
            for name, extract in extracts.items()
        ),
    )
    path = write_product(
        report.orderBy("source", "file_name"), out_dir, "delivery_control"
    )
    published_report = read_product(spark, path, report.schema, in_order=True)
    require_matching_control_totals(published_report, control_totals(tables, out_dir))
    return published_report


def require_matching_control_totals(
    report: DataFrame, product_totals: DataFrame
) -> None:
    """Raise ``ReconciliationError`` if a source's accepted line count or amount differs from its published fact."""
    source_totals = report.groupBy("source").agg(
        F.sum("accepted_lines"), total("control_total")
    )
    accepted, published = (
        {row[0]: row[1:] for row in df.collect()}
        for df in (source_totals, product_totals)
    )
    for name, source in _SOURCES.items():
        (line_count, amount), (fact_count, fact_amount) = (
            accepted.get(name, (0, 0)),
            published[source.fact.name],
        )
        if (line_count, amount) != (fact_count, fact_amount):
            raise ReconciliationError(
                f"{name}: accepted {line_count} lines of {amount}, but published {fact_count} of {fact_amount}"
            )


def _build_control_report(source: str, outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy(F.lit(source).alias("source"), "file_name").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("accepted_lines"),
        F.count("reject_reason").alias("rejected_lines"),
        total(_SOURCES[source].fact.amount).alias("control_total"),
        F.min("post_date").alias("first_date"),
        F.max("post_date").alias("last_date"),
    )
