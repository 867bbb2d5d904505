"""Jobs that ingest source data before the close and quarantine invalid records.

Each run overwrites the previous run's tables, so the jobs are idempotent.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.conventions import CLOSE_DATE
from finclose.operators import journal, validation
from finclose.plans.inputs import load_accounts
from finclose.sources import schemas
from finclose.sources.extracts import parse_lines, read_extract_lines
from finclose.sources.tables import load
from finclose.sources.workspace import resolve_output_dir, save_table, scratch_tables


class StoredExtract(NamedTuple):
    """Extract lines with ``line_id`` and ``file_name``: typed if accepted, raw with a ``reject_reason`` if rejected."""

    accepted: DataFrame
    rejected: DataFrame

    def outcomes(self) -> DataFrame:
        """Return all lines, each with either its parsed fields or its reject reason."""
        return self.accepted.unionByName(
            self.rejected.drop("raw_line"), allowMissingColumns=True
        )


def store_extract(
    lines: DataFrame, fields: Mapping[str, str], out_dir: str, name: str
) -> StoredExtract:
    """Parse CSV lines into the tables ``<name>_accepted`` and ``<name>_rejected``."""
    is_rejected = F.col("reject_reason").isNotNull()
    with scratch_tables(lines.sparkSession) as stage:
        parsed = stage(
            parse_lines(lines, fields).withColumn(
                "raw_line", F.when(is_rejected, F.col("raw_line"))
            )
        )
        return StoredExtract(
            save_table(
                parsed.filter(~is_rejected).drop("raw_line", "reject_reason"),
                out_dir,
                f"{name}_accepted",
            ),
            save_table(
                parsed.filter(is_rejected).drop(*fields), out_dir, f"{name}_rejected"
            ),
        )


def journal_csv_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Load journal CSV lines as typed postings, and quarantine malformed lines.

    Reads from the ``journal_extract`` table or, if ``from_files`` is set, from the files in ``input_dir``.
    """
    lines = (
        read_extract_lines(spark, input_dir)
        if from_files
        else load(spark, input_dir, schemas.JOURNAL_EXTRACT)
    )
    extract = store_extract(
        lines,
        schemas.POSTING_FIELDS,
        resolve_output_dir(spark, output_dir),
        "journal_lines",
    )
    return extract.outcomes().drop("file_name")


def invoice_csv_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Load invoice CSV lines as typed invoices, and quarantine malformed lines.

    Reads from the ``invoice_extract`` table or, if ``from_files`` is set, from the files in ``input_dir``.
    """
    lines = (
        read_extract_lines(spark, input_dir)
        if from_files
        else load(spark, input_dir, schemas.INVOICE_EXTRACT)
    )
    extract = store_extract(
        lines,
        schemas.INVOICE_FIELDS,
        resolve_output_dir(spark, output_dir),
        "invoice_lines",
    )
    return extract.outcomes().drop("file_name")


def journal_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate postings against master data and code lists, and return one row per rule violation.

    Each document is written once, to either ``clean_postings`` or ``quarantined_postings``.
    """
    postings, cost_centres = (
        load(spark, input_dir, table)
        for table in (schemas.JOURNAL, schemas.COST_CENTRES)
    )
    valid, invalid = validation.split_valid_invalid_postings(
        postings, load_accounts(spark, input_dir), cost_centres
    )
    out_dir = resolve_output_dir(spark, output_dir)
    duplicates = save_table(valid, out_dir, "clean_postings").filter("copies > 1")
    quarantined = save_table(invalid, out_dir, "quarantined_postings")
    return validation.explode_rule_violations(
        duplicates.union(quarantined), "doc_no", "copies", "amount_lc"
    )


def invoice_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = CLOSE_DATE,
) -> DataFrame:
    """Write the rule violations of incomplete or inconsistent invoices to ``invoice_exceptions``."""
    validated = validation.validate_invoices(
        load(spark, input_dir, schemas.INVOICES), as_of
    )
    violations = validation.explode_rule_violations(
        validated, "invoice_no", "profit_centre", "invoice_amt"
    )
    return save_table(
        violations, resolve_output_dir(spark, output_dir), "invoice_exceptions"
    )


def apply_sign_convention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the ledger sign convention to postings from feeder systems, which send unsigned amounts."""
    return journal.apply_sign_convention(
        load(spark, input_dir, schemas.FEEDER_POSTINGS)
    )
