"""General ledger reports for the close. Each accepts postings, or totals that include its grouping keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finclose.conventions import MONTH_NAMES
from finclose.functions.columns import ascending
from finclose.functions.money import difference, total_or_zero, percent, ratio, total
from finclose.operators.journal import with_account_description, with_doc_description
from finclose.operators.totals import aggregate_totals
from finclose.sources.workspace import materialize


def trial_balance(gl: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the balance, posting count and mean absolute posting amount per account.

    Postings are single-sided, so the balances sum to the journal total rather than zero.
    """
    account_totals = with_account_description(
        aggregate_totals(gl, "gl_account"), accounts
    )
    return account_totals.select(
        "gl_account",
        "gl_desc",
        F.col("net").alias("balance"),
        F.col("doc_count").alias("posting_count"),
        ratio("gross", "amount_count").alias("avg_posting_amt"),
    ).orderBy(ascending("gl_account"))


def cost_centre_expenses(gl: DataFrame) -> DataFrame:
    """Return expenses per cost centre, largest first. Centres with no expenses have a null total."""
    return (
        aggregate_totals(gl, "cost_centre")
        .select(
            "cost_centre",
            F.col("expense").alias("total_expense"),
            F.col("expense_doc_count").alias("posting_count"),
            ratio("expense", "expense_amount_count").alias("avg_expense"),
        )
        .orderBy(_order_by_measure_desc("total_expense", "cost_centre"))
    )


def top_cost_centre(gl: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` cost centres by total expense."""
    return cost_centre_expenses(gl).limit(k)


def profit_centre_pnl(gl: DataFrame) -> DataFrame:
    """Return revenue, expense and net per profit centre, ordered by revenue descending.

    Net is the signed sum of all postings, so refunds make it differ from revenue minus expense.
    """
    return (
        aggregate_totals(gl, "profit_centre")
        .select(
            "profit_centre",
            *(
                total_or_zero(name).alias(name)
                for name in ("revenue", "expense", "net")
            ),
        )
        .orderBy(_order_by_measure_desc("revenue", "profit_centre"))
    )


def doc_type_distribution(gl: DataFrame) -> DataFrame:
    """Return the posting count and total absolute amount per document type, most frequent first."""
    return (
        with_doc_description(aggregate_totals(gl, "doc_type"))
        .select(
            "doc_type",
            "doc_desc",
            F.col("doc_count").alias("count"),
            F.col("gross").alias("total_amount"),
        )
        .orderBy(_order_by_measure_desc("count", "doc_type"))
    )


def with_count_share(distribution: DataFrame) -> DataFrame:
    """Add ``share_pct``, each row's percentage of the total ``count``. Rounded shares may not sum to 100."""
    # An unpartitioned window is safe because there is only one row per document type.
    total_count = F.sum("count").over(Window.partitionBy())
    return distribution.withColumn("share_pct", percent("count", total_count, places=1))


def cost_centre_month_pivot(
    gl: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Pivot dated expenses by cost centre and month name, combining the same month across years.

    If ``months`` is omitted, the totals are materialized eagerly to find the months with expense postings.
    """
    totals = aggregate_totals(gl, "cost_centre", "month_num").filter(
        "expense_row_count > 0 AND month_num IS NOT NULL"
    )
    if months is None:
        totals = materialize(totals.select("cost_centre", "month_num", "expense"))
        month_nums = totals.agg(F.collect_set("month_num")).first()[0]
        months = [MONTH_NAMES[month_num - 1] for month_num in month_nums]
    if unknown_months := set(months) - set(MONTH_NAMES):
        raise ValueError(f"unknown month names: {sorted(unknown_months)}")
    # Conditional aggregation needs one fewer shuffle than DataFrame.pivot and returns 0 for empty cells.
    month_aggs = [
        total("expense", where=F.col("month_num") == month_num).alias(name)
        for month_num, name in enumerate(MONTH_NAMES, start=1)
    ]
    return (
        totals.groupBy("cost_centre")
        .agg(*month_aggs)
        .select("cost_centre", *(name for name in MONTH_NAMES if name in months))
        .orderBy(ascending("cost_centre"))
    )


def ledger_kpi_aggregates() -> list[Column]:
    """Return KPI aggregate expressions over totals. Net profit is revenue minus expense, not the signed sum."""
    return [
        total("revenue").alias("total_revenue"),
        total("expense").alias("total_expense"),
        difference(total("revenue"), total("expense")).alias("net_profit"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("gl_postings"),
    ]


def ledger_totals(gl: DataFrame) -> DataFrame:
    """Return a single row with the ledger's revenue, expense, net profit and posting count."""
    return aggregate_totals(gl).agg(*ledger_kpi_aggregates())


def _order_by_measure_desc(measure: str, key: str) -> list[Column]:
    return [F.desc_nulls_last(measure), *ascending(key)]
