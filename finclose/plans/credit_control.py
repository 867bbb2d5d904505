"""Credit control jobs: receivables collection and credit risk monitoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finclose.conventions import CLOSE_DATE, OVERDUE
from finclose.operators import credit, open_items, profiling
from finclose.sources.schemas import INVOICES
from finclose.sources.tables import load

HISTORY_MONTHS = 36


def overdue_invoice_worklist(
    spark: SparkSession,
    input_dir: str,
    *,
    status: str = OVERDUE,
    as_of: date = CLOSE_DATE
) -> DataFrame:
    """List invoices marked overdue with their ageing bucket, ranked by amount within each profit centre."""
    return credit.invoice_worklist(load(spark, input_dir, INVOICES), status, as_of)


def customer_open_ageing(
    spark: SparkSession, input_dir: str, *, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Return each customer's outstanding balance and its ageing."""
    return credit.customer_open_ageing(load(spark, input_dir, INVOICES), as_of)


def customer_payment_behaviour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each customer's time to pay and on-time payment performance."""
    return credit.customer_payment_behaviour(load(spark, input_dir, INVOICES))


def customer_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all customers by unpaid amount, with their cumulative share of credit exposure."""
    return credit.customer_concentration(load(spark, input_dir, INVOICES))


def billed_customer_estimates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct count of customers billed by each profit centre per month, per year and overall."""
    return profiling.billed_customer_estimates(load(spark, input_dir, INVOICES))


def ageing_month_end_history(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: date = CLOSE_DATE,
    months: int = HISTORY_MONTHS
) -> DataFrame:
    """Return an ageing snapshot of open receivables for each recent month end."""
    return open_items.ageing_month_end_history(
        load(spark, input_dir, INVOICES), as_of, months
    )


def days_sales_outstanding(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: date = CLOSE_DATE,
    months: int = HISTORY_MONTHS
) -> DataFrame:
    """Compute true days sales outstanding (DSO) for each profit centre and recent month end."""
    return open_items.days_sales_outstanding(
        load(spark, input_dir, INVOICES), as_of, months
    )


def ageing_roll_rates(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: date = CLOSE_DATE,
    months: int = HISTORY_MONTHS
) -> DataFrame:
    """Compute month-to-month roll rates of receivables between ageing buckets, for use in provisioning."""
    return open_items.ageing_roll_rates(load(spark, input_dir, INVOICES), as_of, months)


def collection_cohorts(
    spark: SparkSession, input_dir: str, *, as_of: date = CLOSE_DATE
) -> DataFrame:
    """Compute the cumulative collection rate of each monthly invoice cohort over the following months."""
    return open_items.collection_cohorts(load(spark, input_dir, INVOICES), as_of)
