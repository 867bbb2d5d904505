"""General ledger bookkeeping jobs: balances, the account ledger, year-end close, open items and adjustments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finclose.conventions import CLOSE_DATE
from finclose.operators import accounting, adjustments
from finclose.plans.inputs import load_accounts, load_gl
from finclose.sources.schemas import COST_CENTRES, INVOICES, JOURNAL
from finclose.sources.tables import load
from finclose.sources.workspace import resolve_output_dir, save_table


def account_period_balances(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the opening balance, movements and closing balance per company, account and month."""
    balances = accounting.account_period_balances(load_gl(spark, input_dir))
    return save_table(
        balances, resolve_output_dir(spark, output_dir), "account_period_balances"
    )


def account_running_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document with its account's running balance after the posting."""
    return accounting.account_running_balance(load(spark, input_dir, JOURNAL))


def year_end_closing_entries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the entries that close every account to retained earnings, partitioned by company and year."""
    entries = accounting.year_end_closing_entries(load_gl(spark, input_dir))
    # Partition paths cannot preserve an empty code, so partition on a copy and keep the original in the files.
    output_df = entries.withColumn("company", entries.company_code)
    out_dir = resolve_output_dir(spark, output_dir)
    return save_table(
        output_df, out_dir, "closing_entries", partition_by=["company", "fiscal_year"]
    ).drop("company")


def uncleared_item_ageing(
    spark: SparkSession, input_dir: str, *, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Group each account's uncleared postings into four ageing buckets."""
    return accounting.uncleared_item_ageing(
        load(spark, input_dir, JOURNAL), load_accounts(spark, input_dir), as_of
    )


def offsetting_item_clearing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of uncleared postings that offset each other and could be cleared automatically."""
    return accounting.offsetting_item_clearing(load_gl(spark, input_dir))


def missing_accruals(
    spark: SparkSession, input_dir: str, *, as_of: date = CLOSE_DATE, months: int = 6
) -> DataFrame:
    """Find recurring expenses not posted in the closing month, with the amount to accrue."""
    return adjustments.find_missing_accruals(load_gl(spark, input_dir), as_of, months)


def bad_debt_provision(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: date = CLOSE_DATE,
    loss_after_months: int = 12,
    history_months: int = 24,
) -> DataFrame:
    """Compute the provision for each profit centre's open receivables from historical losses by ageing bucket."""
    return adjustments.bad_debt_provision(
        load(spark, input_dir, INVOICES), as_of, loss_after_months, history_months
    )


def unknown_code_repairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest corrections for posted account and cost centre codes that are missing from the master data."""
    accounts = load_accounts(spark, input_dir)
    cost_centres = load(spark, input_dir, COST_CENTRES)
    return adjustments.suggest_code_corrections(
        load_gl(spark, input_dir), accounts, cost_centres
    )
