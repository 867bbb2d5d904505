"""Compute upserts to the stored journal and invoices from upstream deliveries and change feeds.

Each stored row records its source version and is replaced only by a newer one. Merges are therefore
idempotent and independent of arrival order and batch boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finclose.conventions import DELETE
from finclose.operators.journal import apply_sign_convention
from finclose.operators.sliced_window import (
    SlicedWindow,
    next_row,
    previous_row,
    running_sum,
)

# Sort key that orders an invoice's changes from oldest to newest.
CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_per_key(df: DataFrame, key: str, *version_cols: str) -> DataFrame:
    """Return the row with the highest version per key. Rows are pruned map-side before the shuffle."""
    row_num = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(F.desc, version_cols))
    )
    return df.withColumn("_recency", row_num).filter("_recency = 1").drop("_recency")


def to_initial_journal_rows(journal: DataFrame) -> DataFrame:
    """Prepare postings for the initial load, with a null ``delivery_id`` and a ``merge_action`` of ``kept``."""
    return journal.withColumns(
        {"delivery_id": F.lit(None).cast("bigint"), "merge_action": F.lit("kept")}
    )


def build_journal_upserts(target_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return upserts for documents that are new or have a newer version in ``deliveries`` (one row per document).

    Delivered amounts are unsigned, so the sign convention is applied here. Columns that source systems
    don't send keep their stored values.
    """
    target_only_cols = [
        name for name in target_df.columns if name not in deliveries.columns
    ]
    existing_df = target_df.select(
        "doc_no", F.col("delivery_id").alias("stored_delivery"), *target_only_cols
    )
    is_from_initial_load = F.col("merge_action").isin("kept", "updated")
    return (
        apply_sign_convention(deliveries)
        .join(existing_df, "doc_no", "left")
        .filter("stored_delivery IS NULL OR delivery_id > stored_delivery")
        .withColumn(
            "merge_action",
            F.when(is_from_initial_load, "updated").otherwise("inserted"),
        )
        .select(*target_df.columns)
    )


def to_change_records(invoices: DataFrame) -> DataFrame:
    """Convert invoices to CDC insert records with a null version, which sorts before all other versions."""
    return invoices.selectExpr(
        "CAST(NULL AS bigint) AS change_id",
        "'I' AS change_type",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "*",
    )


def filter_newer_changes(target_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter ``changes`` (one row per invoice) to new invoices and versions newer than the stored one.

    Deletes are stored as tombstones so that a late-arriving older change cannot undo them.
    """
    version = F.struct(*CHANGE_ORDER)
    existing_df = target_df.select("invoice_no", version.alias("stored_version"))
    is_newer = F.col("stored_version").isNull() | (version > F.col("stored_version"))
    return (
        changes.join(existing_df, "invoice_no", "left")
        .filter(is_newer)
        .select(*changes.columns)
    )


def exclude_deleted_invoices(invoices: DataFrame) -> DataFrame:
    """Filter out deleted invoices and drop the CDC metadata columns."""
    return invoices.filter(F.col("change_type") != DELETE).drop(
        "change_type", *CHANGE_ORDER
    )


def invoice_status_history(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of invoice status, with one row per validity interval.

    A version starts with an invoice's first record, after a delete, or when the status changes. It ends
    with the next version or delete. ``valid_from`` is null for the initial state before any change.
    """
    columns = (
        "invoice_no",
        *CHANGE_ORDER,
        "status",
        (F.col("change_type") == DELETE).alias("is_delete"),
    )
    records = (
        to_change_records(invoices).select(*columns).union(changes.select(*columns))
    )
    window = SlicedWindow(records, ["invoice_no"], CHANGE_ORDER)
    transitions = (
        window.extend(window.sliced(), before=previous_row("status", "is_delete"))
        .filter(
            "is_delete OR before IS NULL OR before.is_delete OR before.status IS DISTINCT FROM status"
        )
        .drop("before")
    )
    versions = window.extend(
        transitions,
        version_no=running_sum((~F.col("is_delete")).cast("int")),
        after=next_row("changed_at"),
    )
    return versions.filter("NOT is_delete").select(
        "invoice_no",
        F.col("version_no").cast("int"),
        "status",
        F.col("changed_at").alias("valid_from"),
        F.col("after.changed_at").alias("valid_to"),
        F.col("after").isNull().alias("is_current"),
    )
