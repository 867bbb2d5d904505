"""Executive KPIs and report reconciliation across the general ledger and receivables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.conventions import AGEING_BUCKETS, MONTH_NAMES
from finclose.functions.columns import all_not_null
from finclose.functions.money import difference, percent, total
from finclose.operators.ledger import ledger_kpi_aggregates
from finclose.operators.receivables import receivable_aggregates, receivables_totals
from finclose.operators.totals import aggregate_totals

KPI_COLUMNS = (
    "total_revenue",
    "total_expense",
    "net_profit",
    "overdue_ar",
    "collection_rate",
    "top_cost_centre",
    "gl_postings",
    "ar_invoices",
)

# Totals to reconcile, each mapped to its source report and the columns to sum.
_REPORT_TOTALS = {
    "period_net": ("pnl_trend", ["net_profit"]),
    "period_expense": ("pnl_trend", ["total_expense"]),
    "account_net": ("trial_balance", ["balance"]),
    "profit_centre_net": ("profit_centre_pnl", ["net"]),
    "cost_centre_expense": ("cost_centre_expenses", ["total_expense"]),
    "pivot_expense": ("cost_centre_month_pivot", MONTH_NAMES),
    "kpi_net": ("executive_kpis", ["net_profit"]),
    "scorecard_ar": ("dso_scorecard", ["total_ar"]),
    "ageing_ar": ("ar_ageing", AGEING_BUCKETS),
}
# These pairs of totals must match.
_STRICT_CHECKS = {
    "net_periods_vs_accounts": ("period_net", "account_net"),
    "net_periods_vs_profit_centres": ("period_net", "profit_centre_net"),
    "expense_periods_vs_cost_centres": ("period_expense", "cost_centre_expense"),
}
# These pairs have expected differences, caused respectively by undated expenses, by refunds and postings
# without an account, and by invoices without a due date.
_EXPLAINED_CHECKS = {
    "expense_periods_vs_pivot": ("period_expense", "pivot_expense"),
    "net_periods_vs_kpi": ("period_net", "kpi_net"),
    "receivables_scorecard_vs_ageing": ("scorecard_ar", "ageing_ar"),
}


class ReconciliationError(RuntimeError):
    """Raised when two report totals fail a strict reconciliation check."""


def executive_kpis(gl: DataFrame, ar: DataFrame) -> DataFrame:
    """Return the eight executive KPIs as a single row, even for empty input."""
    ledger_kpis = aggregate_totals(gl, "cost_centre").agg(
        *ledger_kpi_aggregates(),
        F.min_by("cost_centre", _expense_desc_sort_key()).alias("top_cost_centre"),
    )
    return _combine_single_row_frames(ledger_kpis, receivables_totals(ar)).select(
        *KPI_COLUMNS
    )


def compute_yearly_kpis(gl: DataFrame, ar: DataFrame) -> DataFrame:
    """Compute the KPIs for each ``fiscal_year`` with a posting or an invoice. Undated rows form a null year.

    ``top_cost_centre`` is null for years in which no cost centre has an expense amount.
    """
    ar_by_year = ar.groupBy(F.year("post_date").alias("fiscal_year"))
    ar_totals = ar_by_year.agg(*receivable_aggregates(), F.count("*").alias("invoices"))
    yearly_totals = aggregate_totals(gl, "fiscal_year", "cost_centre").unionByName(
        ar_totals, allowMissingColumns=True
    )
    yearly_kpis = yearly_totals.groupBy("fiscal_year").agg(
        *ledger_kpi_aggregates(),
        total("total_overdue").alias("overdue_ar"),
        percent(total("total_paid"), total("total_ar")).alias("collection_rate"),
        F.min_by(
            "cost_centre", F.when(all_not_null("expense"), _expense_desc_sort_key())
        ).alias("top_cost_centre"),
        F.coalesce(F.sum("invoices"), F.lit(0)).alias("ar_invoices"),
    )
    return yearly_kpis.select("fiscal_year", *KPI_COLUMNS).orderBy(
        F.asc_nulls_last("fiscal_year")
    )


def reconcile_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compare totals across ``reports``, keyed by report name, and return one row per check."""
    totals = [
        reports[report].agg(total(sum(map(F.col, columns))).alias(name))
        for name, (report, columns) in _REPORT_TOTALS.items()
    ]
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(left).alias("left_total"),
            F.col(right).alias("right_total"),
            difference(left, right).alias("difference"),
        )
        for name, (left, right) in (_STRICT_CHECKS | _EXPLAINED_CHECKS).items()
    ]
    return _combine_single_row_frames(*totals).select(F.inline(F.array(*checks)))


def require_reconciled(checks: DataFrame) -> DataFrame:
    """Return the output of ``reconcile_reports``, or raise ``ReconciliationError`` if a strict check fails."""
    mismatch = checks.filter(
        F.col("check_name").isin(*_STRICT_CHECKS) & (F.col("difference") != 0)
    ).first()
    if mismatch:
        raise ReconciliationError(
            f"{mismatch.check_name}: {mismatch.left_total} against {mismatch.right_total}"
        )
    return checks


def _expense_desc_sort_key() -> Column:
    expense = F.col("expense")
    cost_centre = F.col("cost_centre")
    return F.struct(expense.isNull(), -expense, cost_centre.isNull(), cost_centre)


def _combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))
