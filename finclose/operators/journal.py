"""Transform raw postings into the journal fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.conventions import (
    DEFAULT_COMPANY,
    DEFAULT_CURRENCY,
    DOC_TYPES,
    REVENUE_PREFIX,
)
from finclose.functions.accounts import is_expense, is_revenue, is_revenue_account
from finclose.functions.columns import first_matching_label
from finclose.functions.periods import period_label, period_from_date, year_label
from finclose.operators.joins import broadcast_if_small
from finclose.operators.partitioning import count_copies

FACT_COLUMNS = (
    "doc_no",
    "post_date",
    "period",
    "fiscal_year",
    "company_code",
    "gl_account",
    "gl_desc",
    "cost_centre",
    "profit_centre",
    "amount_lc",
    "currency",
    "doc_type",
    "cleared",
    "month",
    "month_num",
    "is_revenue",
    "is_expense",
)


class DuplicateAccountError(ValueError):
    """Raised when the chart of accounts contains a duplicate account."""


def with_fiscal_calendar(journal: DataFrame) -> DataFrame:
    """Add ``fiscal_year``, ``month_num``, ``period`` (P03/2024) and ``month`` (Mar-2024)."""
    period_cols = period_from_date("post_date")
    month = F.concat(
        F.monthname("post_date"), F.lit("-"), year_label(period_cols["fiscal_year"])
    )
    return journal.withColumns(
        {**period_cols, "period": period_label(**period_cols), "month": month}
    )


def classify_accounts(
    journal: DataFrame, revenue_prefix: str = REVENUE_PREFIX
) -> DataFrame:
    """Add the 0/1 flags ``is_revenue`` and ``is_expense``. Both are null when the account is null."""
    revenue_flag = is_revenue_account(revenue_prefix)
    return journal.withColumns(
        {
            "is_revenue": revenue_flag.cast("int"),
            "is_expense": (~revenue_flag).cast("int"),
        }
    )


def apply_sign_convention(
    journal: DataFrame, revenue_prefix: str = REVENUE_PREFIX
) -> DataFrame:
    """Convert unsigned source amounts to signed amounts by negating all non-revenue postings."""
    amount = F.col("amount_lc")
    return journal.withColumn(
        "amount_lc",
        F.when(is_revenue_account(revenue_prefix), amount).otherwise(-amount),
    )


def with_ledger_defaults(
    journal: DataFrame,
    company_code: str = DEFAULT_COMPANY,
    currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Fill null ``company_code`` and ``currency`` values with defaults, adding the columns if missing."""
    defaults = {"company_code": company_code, "currency": currency}
    missing_cols = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in journal.columns
    }
    return journal.withColumns(missing_cols).fillna(defaults)


def with_reporting_columns(
    journal: DataFrame, revenue_prefix: str = REVENUE_PREFIX
) -> DataFrame:
    """Add fiscal calendar columns, revenue and expense flags, and company and currency defaults."""
    return with_ledger_defaults(
        classify_accounts(with_fiscal_calendar(journal), revenue_prefix)
    )


def with_doc_description(df: DataFrame) -> DataFrame:
    """Add ``doc_desc``, which is null for an unknown ``doc_type``."""
    labels = {
        description: F.col("doc_type") == code
        for code, description in DOC_TYPES.items()
    }
    return df.withColumn("doc_desc", first_matching_label(labels))


def require_unique_accounts(accounts: DataFrame) -> DataFrame:
    """Return the chart of accounts, or raise if it has duplicate accounts that would fan out a join."""
    duplicate = accounts.groupBy("gl_account").count().filter("count > 1").first()
    if duplicate:
        raise DuplicateAccountError(
            f"account {duplicate.gl_account!r} is in the chart {duplicate['count']} times"
        )
    return accounts


def with_account_description(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join ``gl_desc`` from the chart of accounts, which must have one row per account."""
    joined_df = df.join(
        broadcast_if_small(accounts.select("gl_account", "gl_desc")),
        "gl_account",
        "left",
    )
    return joined_df.select(*df.columns, "gl_desc")


def with_master_data_flag(
    df: DataFrame, master_data: DataFrame, join_key: str
) -> DataFrame:
    """Add ``<join_key>_listed``, true if the key exists in ``master_data``, whose keys must be unique."""
    flag_col = f"{join_key}_listed"
    lookup_df = broadcast_if_small(
        master_data.select(join_key, F.lit(True).alias(flag_col))
    )
    return df.join(lookup_df, join_key, "left").fillna({flag_col: False})


def journal_fact(
    journal: DataFrame, accounts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the 17-column journal fact table, one row per source row, with any ``extra_columns`` appended."""
    enriched_df = with_account_description(with_reporting_columns(journal), accounts)
    return enriched_df.select(*FACT_COLUMNS, *extra_columns)


def revenue_postings(gl: DataFrame) -> DataFrame:
    """Return the postings on revenue accounts."""
    return gl.filter(is_revenue())


def expense_postings(gl: DataFrame) -> DataFrame:
    """Return the postings on non-revenue accounts."""
    return gl.filter(is_expense())


def filter_dated_postings(gl: DataFrame) -> DataFrame:
    """Return the postings with a non-null ``post_date``."""
    return gl.filter(F.col("post_date").isNotNull())


def deduplicate_postings(
    gl: DataFrame, *columns: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Return one row per document with ``doc_no`` and the given columns.

    Assumes rows with the same ``doc_no`` are exact duplicates. Only the selected columns are shuffled, the
    partition count scales with the row count, and hot keys are pre-aggregated to avoid skew. Keys are sampled
    eagerly, so if ``gl`` is expensive to compute, pass its source postings as ``keys_from``.
    """
    return count_copies(gl.select("doc_no", *columns), ["doc_no"], keys_from).drop(
        "copies"
    )
