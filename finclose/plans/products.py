"""Jobs that each publish one of the seven CSV data products, and return it as read back from the output files."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finclose.conventions import CLOSE_DATE
from finclose.functions.periods import ALL_DATES, DateRange
from finclose.operators import invoices, journal, ledger, receivables, trends
from finclose.plans.inputs import load_accounts, load_ar, load_gl, load_by_posting_date
from finclose.sources.csv_products import read_product, write_product
from finclose.sources.schemas import INVOICES, JOURNAL
from finclose.sources.workspace import resolve_output_dir


@dataclass(frozen=True)
class DataProduct:
    """A data product's directory name, control total column, and whether its rows are sorted."""

    name: str
    amount: str
    ordered: bool = True


# Data products keyed by table name. Despite its name, DP_AR_Ageing holds the invoice fact table.
PRODUCTS = {
    "journal_fact": DataProduct("DP_GL_Journal_Entries", "amount_lc", ordered=False),
    "pnl_trend": DataProduct("DP_PnL_By_Period", "net_profit"),
    "trial_balance": DataProduct("DP_Trial_Balance", "balance"),
    "cost_centre_expenses": DataProduct("DP_CostCentre_Expenses", "total_expense"),
    "profit_centre_pnl": DataProduct("DP_ProfitCentre_PnL", "net"),
    "dso_scorecard": DataProduct("DP_DSO_Scorecard", "total_ar"),
    "invoice_fact": DataProduct("DP_AR_Ageing", "invoice_amt", ordered=False),
}


def journal_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Publish every posting with its fiscal calendar, account description and revenue flags."""
    fact = journal.journal_fact(
        load_by_posting_date(spark, input_dir, JOURNAL, posted),
        load_accounts(spark, input_dir),
    )
    return _publish("journal_fact", fact, output_dir)


def invoice_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = CLOSE_DATE,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Publish every invoice with its paid amount and days overdue."""
    fact = invoices.invoice_fact(
        load_by_posting_date(spark, input_dir, INVOICES, posted), as_of
    )
    return _publish("invoice_fact", fact, output_dir)


def pnl_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Publish the monthly profit and loss with margin, month-over-month change and rolling revenue."""
    return _publish(
        "pnl_trend", trends.pnl_trend(load_gl(spark, input_dir, posted)), output_dir
    )


def trial_balance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Publish each account's balance, number of postings and mean posting size."""
    report = ledger.trial_balance(
        load_gl(spark, input_dir, posted), load_accounts(spark, input_dir)
    )
    return _publish("trial_balance", report, output_dir)


def cost_centre_expenses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Publish each cost centre's total expense, number of expense postings and mean expense."""
    return _publish(
        "cost_centre_expenses",
        ledger.cost_centre_expenses(load_gl(spark, input_dir, posted)),
        output_dir,
    )


def profit_centre_pnl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Publish each profit centre's revenue, expense and net result."""
    return _publish(
        "profit_centre_pnl",
        ledger.profit_centre_pnl(load_gl(spark, input_dir, posted)),
        output_dir,
    )


def dso_scorecard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = CLOSE_DATE,
    posted: DateRange = ALL_DATES,
) -> DataFrame:
    """Publish each profit centre's billed and overdue amounts, mean days overdue and collection rate."""
    return _publish(
        "dso_scorecard",
        receivables.dso_scorecard(load_ar(spark, input_dir, as_of, posted)),
        output_dir,
    )


def _publish(table_name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    spark = df.sparkSession
    product = PRODUCTS[table_name]
    path = write_product(df, resolve_output_dir(spark, output_dir), product.name)
    return read_product(spark, path, df.schema, in_order=product.ordered)
