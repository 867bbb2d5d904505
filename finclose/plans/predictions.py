"""Jobs that fit models to accounting data. The default cutoffs are in the past to allow backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finclose.conventions import CLOSE_DATE
from finclose.models import account_coding, anomalies, payments, peer_groups, revenue
from finclose.plans.inputs import load_accounts, load_gl
from finclose.sources.schemas import INVOICES, JOURNAL
from finclose.sources.tables import load

YEAR_START = date(CLOSE_DATE.year, 1, 1)
MID_YEAR = date(CLOSE_DATE.year, 6, 30)
THIRD_QUARTER_END = date(CLOSE_DATE.year, 9, 30)


def revenue_forecast(
    spark: SparkSession, input_dir: str, *, cutoff: date = MID_YEAR, horizon: int = 6
) -> DataFrame:
    """Forecast each profit centre's monthly revenue from its trend and seasonality."""
    return revenue.revenue_forecast(load_gl(spark, input_dir), cutoff, horizon)


def late_payment_risk(
    spark: SparkSession,
    input_dir: str,
    *,
    cutoff: date = MID_YEAR,
    as_of: date = CLOSE_DATE,
    grace_days: int = 30
) -> DataFrame:
    """Predict each new invoice's probability of exceeding the grace period, using its customer's payment history."""
    return payments.late_payment_risk(
        load(spark, input_dir, INVOICES), cutoff, as_of, grace_days
    )


def cash_collection_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    cutoff: date = THIRD_QUARTER_END,
    horizon: int = 3
) -> DataFrame:
    """Forecast each profit centre's monthly collections on its open receivables."""
    return payments.cash_collection_forecast(
        load(spark, input_dir, INVOICES), cutoff, horizon
    )


def account_suggestion(
    spark: SparkSession, input_dir: str, *, train_before: date = YEAR_START
) -> DataFrame:
    """Predict the most likely account for each recent or miscoded posting."""
    journal = load(spark, input_dir, JOURNAL)
    accounts = load_accounts(spark, input_dir)
    return account_coding.account_suggestion(journal, accounts, train_before)


def cost_centre_peer_groups(
    spark: SparkSession, input_dir: str, *, num_clusters: int = 8
) -> DataFrame:
    """Cluster cost centres by expense mix for peer benchmarking."""
    return peer_groups.cost_centre_peer_groups(load_gl(spark, input_dir), num_clusters)


def posting_anomaly_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score how anomalous each posting's centres, document type, amount and entry time are for its account."""
    return anomalies.posting_anomaly_scores(load(spark, input_dir, JOURNAL))
