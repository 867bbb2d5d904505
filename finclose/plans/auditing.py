"""Audit jobs: journal completeness and integrity checks, sampling and profiling."""

from pyspark.sql import DataFrame, SparkSession

from finclose.operators import audit, corrections, number_gaps, profiling
from finclose.plans.inputs import load_accounts, load_gl
from finclose.sources.schemas import INVOICES, JOURNAL
from finclose.sources.tables import load


def late_posting_cutoff(
    spark: SparkSession, input_dir: str, *, closing_day: int = 5
) -> DataFrame:
    """Measure how postings entered after each month's close changed the originally reported profit."""
    return audit.late_posting_cutoff(load_gl(spark, input_dir), closing_day)


def duplicate_postings(
    spark: SparkSession, input_dir: str, *, within_days: int = 7
) -> DataFrame:
    """Find likely duplicate postings entered under different document numbers."""
    return audit.duplicate_postings(load(spark, input_dir, JOURNAL), within_days)


def document_number_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all gaps in the journal's document number sequence."""
    return number_gaps.document_number_gaps(load(spark, input_dir, JOURNAL))


def largest_expense_postings(
    spark: SparkSession, input_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` expense postings per cost centre and year, with their descriptions."""
    return audit.largest_expense_postings(
        load_gl(spark, input_dir), load_accounts(spark, input_dir), k
    )


def posting_outliers(
    spark: SparkSession, input_dir: str, *, deviations: int = 20
) -> DataFrame:
    """Find postings with unusually large amounts for their account."""
    return audit.posting_outliers(load(spark, input_dir, JOURNAL), deviations)


def first_digit_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the leading digits of amounts with Benford's law to screen for fabricated figures."""
    return audit.first_digit_test(load(spark, input_dir, JOURNAL))


def monetary_unit_sample(
    spark: SparkSession, input_dir: str, *, points: int = 500
) -> DataFrame:
    """Draw a reproducible audit sample, selecting postings with probability proportional to size."""
    return audit.monetary_unit_sample(load(spark, input_dir, JOURNAL), points)


def invoice_ledger_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find invoices with missing or mismatched ledger revenue, and revenue posted for unknown invoices."""
    return audit.invoice_ledger_reconciliation(
        load_gl(spark, input_dir), load(spark, input_dir, INVOICES)
    )


def correction_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each reversal and reposting with its original document and the net effect of the whole chain."""
    return corrections.correction_chains(load(spark, input_dir, JOURNAL))


def posting_size_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of posting size per account, for setting thresholds."""
    return profiling.posting_size_quantiles(load(spark, input_dir, JOURNAL))


def frequent_account_assignments(
    spark: SparkSession, input_dir: str, *, one_in: int = 2000
) -> DataFrame:
    """Find the most frequently posted combinations of account and centres, as candidates for automation."""
    return profiling.frequent_account_assignments(
        load(spark, input_dir, JOURNAL), one_in
    )
