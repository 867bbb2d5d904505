"""Jobs that match bank receipts to invoices."""

from pyspark.sql import DataFrame, SparkSession

from finclose.operators import settlement
from finclose.sources.schemas import INVOICES, PAYMENTS
from finclose.sources.tables import load
from finclose.sources.workspace import resolve_output_dir, save_table


def cash_application(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply payments to each customer's oldest invoices first, and report open and unapplied amounts.

    Writes the result to ``application_lines``, and payments that cannot be applied to ``payments_set_aside``.
    """
    payments = load(spark, input_dir, PAYMENTS)
    invoices = load(spark, input_dir, INVOICES)
    application_lines = settlement.cash_application(payments, invoices)
    out_dir = resolve_output_dir(spark, output_dir)
    rejected_payments = settlement.with_unapplied_reason(payments).filter(
        "reason IS NOT NULL"
    )
    save_table(rejected_payments.distinct(), out_dir, "payments_set_aside")
    return save_table(application_lines, out_dir, "application_lines")


def bank_reconciliation(
    spark: SparkSession, input_dir: str, *, within_days: int = 3
) -> DataFrame:
    """Match receipts to paid invoices to find unrecorded receipts and invoices marked paid without a receipt."""
    payments = load(spark, input_dir, PAYMENTS)
    invoices = load(spark, input_dir, INVOICES)
    return settlement.bank_reconciliation(payments, invoices, within_days)
