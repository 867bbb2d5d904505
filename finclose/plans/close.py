"""Jobs that run the end-to-end period close and reconcile its reports."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.conventions import CLOSE_DATE, MONTH_NAMES
from finclose.functions.money import total
from finclose.functions.periods import ALL_DATES, PERIOD_KEYS, DateRange
from finclose.operators import (
    dashboard,
    invoices,
    journal,
    ledger,
    receivables,
    summary,
    trends,
)
from finclose.operators.totals import aggregate_totals
from finclose.plans.inputs import load_accounts, load_ar, load_gl, load_by_posting_date
from finclose.plans.products import PRODUCTS
from finclose.sources.csv_products import publish_data_products, read_product
from finclose.sources.schemas import ACCOUNTS, INVOICES, JOURNAL, to_ddl
from finclose.sources.tables import load
from finclose.sources.workspace import (
    run_concurrently,
    create_empty_df,
    materialize,
    resolve_output_dir,
    table_path,
)


@dataclass(frozen=True)
class CloseTotals:
    """Three small materialized aggregates that feed every report and dashboard panel in the close.

    The journal is aggregated at two coarse grains instead of by all five keys at once. The combined key would
    have such high cardinality that most postings would still be shuffled.
    """

    by_period: DataFrame
    by_account: DataFrame
    receivables: DataFrame
    accounts: DataFrame

    @classmethod
    def of(cls, gl: DataFrame, ar: DataFrame, accounts: DataFrame) -> "CloseTotals":
        """Aggregate the journal and invoices, and materialize the results."""
        by_period = aggregate_totals(gl, *PERIOD_KEYS, "cost_centre")
        by_account = aggregate_totals(gl, "gl_account", "profit_centre", "doc_type")
        totals = {
            "by_period": by_period.drop("gross", "doc_count", "amount_count"),
            "by_account": by_account.drop(
                "expense_row_count", "expense_doc_count", "expense_amount_count"
            ),
            "receivables": receivables.aggregate_by_profit_centre(ar),
        }
        materialized = run_concurrently(
            gl.sparkSession,
            {name: partial(materialize, df) for name, df in totals.items()},
        )
        return cls(**materialized, accounts=accounts)

    def reports(self) -> dict[str, DataFrame]:
        """Return the reports, keyed by name."""
        return {
            "pnl_trend": trends.pnl_trend(self.by_period),
            "trial_balance": ledger.trial_balance(self.by_account, self.accounts),
            "cost_centre_expenses": ledger.cost_centre_expenses(self.by_period),
            "profit_centre_pnl": ledger.profit_centre_pnl(self.by_account),
            "dso_scorecard": receivables.dso_scorecard(self.receivables),
            "ar_ageing": receivables.ar_ageing(self.receivables),
            "doc_type_distribution": ledger.doc_type_distribution(self.by_account),
            "cost_centre_month_pivot": ledger.cost_centre_month_pivot(
                self.by_period, MONTH_NAMES
            ),
            "executive_kpis": summary.executive_kpis(self.by_period, self.receivables),
        }

    def panels(self) -> dict[str, DataFrame]:
        """Return the dashboard tables, keyed by name."""
        return {
            "monthly_pnl_panel": dashboard.monthly_pnl_panel(self.by_period),
            "account_balance_panel": dashboard.account_balance_panel(
                self.by_account, self.accounts
            ),
            "expense_heatmap_panel": dashboard.expense_heatmap_panel(
                self.by_period, MONTH_NAMES
            ),
            "profit_centre_panel": dashboard.profit_centre_panel(self.by_account),
            "ageing_panel": dashboard.ageing_panel(self.receivables),
            "collection_target_panel": dashboard.collection_target_panel(
                self.receivables
            ),
            "doc_type_share_panel": dashboard.doc_type_share_panel(self.by_account),
            "revenue_trend_panel": dashboard.revenue_trend_panel(self.by_period),
        }


def run_close(
    raw_gl: DataFrame, raw_ar: DataFrame, accounts: DataFrame, as_of: date, out_dir: str
) -> dict[str, DataFrame]:
    """Build both fact tables and all reports and panels, publish them as CSV, and return them keyed by name.

    The chart of accounts is validated before anything is written to ``out_dir``. Each table overwrites its
    previous output directory, so an interrupted close is safe to rerun.
    """
    journal.require_unique_accounts(accounts)
    gl = journal.with_reporting_columns(raw_gl)
    ar = invoices.invoice_fact(raw_ar, as_of)
    product_names = {table: product.name for table, product in PRODUCTS.items()}

    def publish(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        publish_data_products(
            {product_names.get(table, table): df for table, df in tables.items()},
            out_dir,
        )
        return tables

    def publish_facts() -> dict[str, DataFrame]:
        return publish(
            {"journal_fact": journal.journal_fact(raw_gl, accounts), "invoice_fact": ar}
        )

    def publish_reports() -> dict[str, DataFrame]:
        totals = CloseTotals.of(gl, ar, accounts)
        return publish(totals.reports() | totals.panels())

    published = run_concurrently(
        gl.sparkSession, {"facts": publish_facts, "reports": publish_reports}
    )
    return published["facts"] | published["reports"]


def control_totals(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Compute each data product's row count and total amount from the files that ``run_close`` published."""
    product_totals = []
    for table, product in PRODUCTS.items():
        df = tables[table]
        published_df = read_product(
            df.sparkSession, table_path(out_dir, product.name), df.schema
        )
        product_totals.append(
            published_df.agg(
                F.lit(product.name).alias("product"),
                F.count("*").alias("row_count"),
                total(product.amount).alias("amount_total"),
            )
        )
    return reduce(DataFrame.union, product_totals)


def period_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = CLOSE_DATE,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Run the full period close and return the control totals of the seven published data products."""
    raw_gl, raw_ar = (
        load_by_posting_date(spark, input_dir, table, posted)
        for table in (JOURNAL, INVOICES)
    )
    accounts = load(spark, input_dir, ACCOUNTS)
    out_dir = resolve_output_dir(spark, output_dir)
    return control_totals(run_close(raw_gl, raw_ar, accounts, as_of, out_dir), out_dir)


def fiscal_year_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] = (),
) -> DataFrame:
    """Close each fiscal year as of its last day, using only that year's rows, and return the yearly KPIs.

    Each year is written to its own directory, such as ``FY2024``, so rerunning it does not affect other years.
    Without ``years``, all years with data are closed, and undated rows are returned as a null year but not published.
    """
    raw_gl, raw_ar = load(spark, input_dir, JOURNAL), load(spark, input_dir, INVOICES)
    accounts = load_accounts(spark, input_dir)
    out_dir = resolve_output_dir(spark, output_dir)
    if years:
        in_selected_years = reduce(
            operator.or_,
            (DateRange.of_year(year).covers("post_date") for year in years),
        )
        raw_gl, raw_ar = raw_gl.filter(in_selected_years), raw_ar.filter(
            in_selected_years
        )
    yearly_kpis = materialize(
        summary.compute_yearly_kpis(journal.with_reporting_columns(raw_gl), raw_ar)
    )

    def close_year(year: int) -> None:
        date_range = DateRange.of_year(year)
        in_year = date_range.covers("post_date")
        run_close(
            raw_gl.filter(in_year),
            raw_ar.filter(in_year),
            accounts,
            date_range.last,
            table_path(out_dir, f"FY{year:04}"),
        )

    years_to_close = years or yearly_kpis.agg(F.collect_list("fiscal_year")).first()[0]
    run_concurrently(
        spark, {str(year): partial(close_year, year) for year in years_to_close}
    )
    return yearly_kpis


def close_tie_out(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: date = CLOSE_DATE,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Reconcile totals across reports, and raise ``ReconciliationError`` if a strict check fails."""
    gl = load_gl(spark, input_dir, posted)
    ar = load_ar(spark, input_dir, as_of, posted)
    empty_accounts = create_empty_df(spark, to_ddl(ACCOUNTS.columns))
    reports = CloseTotals.of(gl, ar, empty_accounts).reports()
    return summary.require_reconciled(materialize(summary.reconcile_reports(reports)))
