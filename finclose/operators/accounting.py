"""Bookkeeping on the journal: balances, the account ledger, closing entries and open-item clearing."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finclose.conventions import AGEING_BUCKETS, UNCLEARED
from finclose.functions.ageing import bucket_totals, days_since
from finclose.functions.money import AMOUNT, TOTAL, difference, total_or_zero
from finclose.functions.periods import period_from_index, period_index, period_label
from finclose.operators.journal import filter_dated_postings, with_account_description
from finclose.operators.sliced_window import (
    SlicedWindow,
    nulls_last,
    row_number,
    running_sum,
)
from finclose.operators.totals import aggregate_totals
from finclose.sources.workspace import materialize


def account_period_balances(gl: DataFrame) -> DataFrame:
    """Compute the opening balance, movements and closing balance per company, account and month.

    Each company and account covers every month from its first posting through the journal's last, including
    months with no activity. Balances carry forward across year ends. Undated postings are excluded.
    """
    account_keys = ("company_code", "gl_account")
    monthly_totals = aggregate_totals(
        filter_dated_postings(gl), *account_keys, period_index().alias("posted_in")
    )
    active_months = materialize(
        monthly_totals.select(*account_keys, "posted_in", "net", "gross", "row_count")
    )
    end_month_exclusive = active_months.agg(F.max("posted_in") + 1).scalar()
    account_window = Window.partitionBy(*account_keys).orderBy("posted_in")
    all_months = (
        active_months.withColumn(
            "closing_balance", total_or_zero(F.sum("net").over(account_window))
        )
        .withColumn(
            "next_posted_in",
            F.coalesce(F.lead("posted_in").over(account_window), end_month_exclusive),
        )
        .withColumn(
            "month", F.explode(F.sequence("posted_in", F.col("next_posted_in") - 1))
        )
    )

    def get_movement(measure: str) -> Column:
        return F.coalesce(
            F.when(F.col("month") == F.col("posted_in"), F.col(measure)), F.lit(0)
        )

    # Gross is credits plus debits, and net is credits minus debits.
    gross = get_movement("gross")
    net = get_movement("net")
    return all_months.select(
        *account_keys,
        period_label(**period_from_index("month")),
        difference("closing_balance", net).alias("opening_balance"),
        ((gross + net) / 2).cast(TOTAL).alias("credit_total"),
        ((gross - net) / 2).cast(TOTAL).alias("debit_total"),
        "closing_balance",
        get_movement("row_count").alias("posting_count"),
    )


def account_running_balance(gl: DataFrame) -> DataFrame:
    """Build the account ledger: one row per document, with its line number and the account's running balance."""
    postings = gl.select("doc_no", "gl_account", "post_date", "amount_lc")
    ledger_window = SlicedWindow(
        postings, ["gl_account"], [*nulls_last("post_date"), "doc_no"]
    )
    ledger_lines = ledger_window.apply(
        line_no=row_number(), running_balance=running_sum("amount_lc")
    )
    return ledger_lines.withColumn("running_balance", total_or_zero("running_balance"))


def year_end_closing_entries(gl: DataFrame) -> DataFrame:
    """Generate the entries that close each account to retained earnings. They sum to 0 per company and year."""
    year_keys = ("company_code", "fiscal_year")
    balances = aggregate_totals(
        filter_dated_postings(gl), *year_keys, "gl_account"
    ).filter("net != 0")
    is_closing = F.grouping("gl_account") == 0
    entries = balances.groupingSets(
        [[*year_keys, "gl_account"], [*year_keys]], *year_keys, "gl_account"
    ).agg(
        F.when(is_closing, "closing")
        .otherwise("retained_earnings")
        .alias("entry_kind"),
        F.when(is_closing, -F.sum("net"))
        .otherwise(F.sum("net"))
        .cast(TOTAL)
        .alias("entry_amt"),
    )
    year_end = F.make_date("fiscal_year", F.lit(12), F.lit(31))
    return entries.select(
        *year_keys,
        "entry_kind",
        "gl_account",
        year_end.alias("entry_date"),
        "entry_amt",
    )


def uncleared_item_ageing(gl: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """Sum the signed amounts of each account's uncleared postings into ageing buckets by posting date."""
    ageing_totals = (
        _filter_uncleared(gl)
        .groupBy("gl_account")
        .agg(
            *bucket_totals("amount_lc", days_since("post_date", as_of)),
            F.count("*").alias("item_count"),
            F.min("post_date").alias("oldest_date"),
        )
    )
    enriched = with_account_description(ageing_totals, accounts)
    return enriched.select(
        "gl_account", "gl_desc", *AGEING_BUCKETS, "item_count", "oldest_date"
    )


def offsetting_item_clearing(gl: DataFrame) -> DataFrame:
    """Match offsetting pairs of uncleared documents within each company and account, oldest first (FIFO).

    Credits and debits of the same absolute amount are numbered separately and paired by row number, so the
    cost stays linear no matter how many items share a match key.
    """
    match_keys = ("company_code", "gl_account", "cleared_amt")
    open_items = (
        _filter_uncleared(gl)
        .filter("gl_account IS NOT NULL AND amount_lc != 0")
        .withColumns(
            {
                "cleared_amt": F.abs("amount_lc").cast(AMOUNT),
                "is_credit": F.col("amount_lc") > 0,
            }
        )
        .select("doc_no", "post_date", *match_keys, "is_credit")
    )
    fifo_window = SlicedWindow(
        open_items, [*match_keys, "is_credit"], [*nulls_last("post_date"), "doc_no"]
    )
    ranked = fifo_window.apply(turn=row_number())
    pairs = ranked.groupBy(*match_keys, "turn").agg(
        F.max(F.when(F.col("is_credit"), F.col("doc_no"))).alias("credit_doc_no"),
        F.max(F.when(~F.col("is_credit"), F.col("doc_no"))).alias("debit_doc_no"),
    )
    return pairs.select("credit_doc_no", "debit_doc_no", *match_keys).dropna()


def _filter_uncleared(gl: DataFrame) -> DataFrame:
    return gl.filter(F.col("cleared") == UNCLEARED)
