"""Data quality rules checked on postings and invoices before reporting. Violations are flagged, not corrected."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.conventions import CLEARED, DOC_TYPES, OPEN, OVERDUE, PAID, UNCLEARED
from finclose.functions.columns import all_matching_labels
from finclose.operators.copies import find_duplicate_keys, deduplicate_with_counts
from finclose.operators.journal import with_master_data_flag


def split_valid_invalid_postings(
    journal: DataFrame, accounts: DataFrame, cost_centres: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid and invalid postings, deduplicated and with ``copies`` and ``broken_rules`` columns.

    A posting whose only violation is being duplicated counts as valid.
    """
    flagged_df = with_master_data_flag(
        with_master_data_flag(journal, accounts, "gl_account"),
        cost_centres,
        "cost_centre",
    )
    rules = {
        "missing_date": F.col("post_date").isNull(),
        "missing_amount": F.col("amount_lc").isNull(),
        "unknown_account": ~F.col("gl_account_listed"),
        "unknown_cost_centre": ~F.col("cost_centre_listed"),
        "unknown_doc_type": _is_null_or_not_in("doc_type", *DOC_TYPES),
        "bad_cleared": _is_null_or_not_in("cleared", CLEARED, UNCLEARED),
    }
    is_invalid = reduce(operator.or_, rules.values())
    valid_df = deduplicate_with_counts(
        flagged_df.filter(~is_invalid).select(*journal.columns),
        find_duplicate_keys(journal, "doc_no"),
    )
    invalid_df = _with_broken_rules(
        _deduplicate_with_counts(flagged_df.filter(is_invalid)), rules
    )
    return _with_broken_rules(valid_df, {}), invalid_df.select(
        *journal.columns, "copies", "broken_rules"
    )


def validate_invoices(invoices: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate invoices and add ``copies`` and ``broken_rules``. Null dates never violate a comparison rule."""
    post_date, due_date, amount, status = map(
        F.col, ("post_date", "due_date", "invoice_amt", "status")
    )
    rules = {
        "missing_date": post_date.isNull() | due_date.isNull(),
        "bad_amount": amount.isNull() | (amount <= 0),
        "unknown_status": _is_null_or_not_in("status", OPEN, PAID, OVERDUE),
        "due_before_posting": due_date < post_date,
        "overdue_not_due": (status == OVERDUE) & (due_date >= as_of),
        "open_past_due": (status == OPEN) & (due_date < as_of),
        "paid_without_date": (status == PAID) & F.col("paid_date").isNull(),
    }
    return _with_broken_rules(_deduplicate_with_counts(invoices), rules)


def explode_rule_violations(
    validated_df: DataFrame, key: str, *detail_cols: str
) -> DataFrame:
    """Explode ``broken_rules`` into one row per record and violated ``rule``."""
    return validated_df.select(
        key, F.explode("broken_rules").alias("rule"), *detail_cols
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _with_broken_rules(
    deduplicated_df: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    return deduplicated_df.withColumn(
        "broken_rules", all_matching_labels({"repeated": F.col("copies") > 1, **rules})
    )


def _is_null_or_not_in(column_name: str, *allowed_values: str) -> Column:
    return F.col(column_name).isNull() | ~F.col(column_name).isin(*allowed_values)
