"""Management reports on the journal. All rankings and running sums operate on aggregates, not on postings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finclose.functions.columns import all_not_null, ascending
from finclose.functions.money import difference, total_or_zero, percent, total
from finclose.functions.periods import (
    PERIOD_KEYS,
    period_from_index,
    period_index,
    period_label,
    period_from_date,
)
from finclose.operators.journal import filter_dated_postings, expense_postings
from finclose.operators.totals import aggregate_totals
from finclose.sources.workspace import materialize

CENTRE_MONTH_KEYS = ("cost_centre", *PERIOD_KEYS)


def pnl_cube(gl: DataFrame) -> DataFrame:
    """Build a profit and loss cube over period, profit centre and cost centre, with subtotals.

    ``total_level`` is the grouping ID (bit values 4, 2 and 1 respectively), which distinguishes a subtotal
    from a null dimension value. Postings are pre-aggregated, so the cube expands only their totals eightfold.
    """
    base_totals = aggregate_totals(
        gl, *PERIOD_KEYS, "profit_centre", "cost_centre"
    ).withColumn("period", period_label())
    dimensions = ("period", "profit_centre", "cost_centre")
    measures = ("revenue", "expense", "net")
    return (
        base_totals.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            *(total(name).alias(name) for name in measures),
            F.sum("row_count").alias("posting_count"),
        )
        .select("total_level", *dimensions, *measures, "posting_count")
    )


def monthly_centre_expense(gl: DataFrame) -> DataFrame:
    """Sum expense postings per cost centre and month. ``expense`` is null if all amounts are null."""
    return aggregate_totals(
        filter_dated_postings(expense_postings(gl)), *CENTRE_MONTH_KEYS
    ).select(*CENTRE_MONTH_KEYS, "expense")


def monthly_centre_plan(plan_lines: DataFrame) -> DataFrame:
    """Sum plan lines across all accounts into ``planned_expense`` per cost centre and month."""
    dated_lines = plan_lines.filter(all_not_null("plan_month")).withColumns(
        period_from_date("plan_month")
    )
    return dated_lines.groupBy(*CENTRE_MONTH_KEYS).agg(
        total("plan_amt").alias("planned_expense")
    )


def top_cost_centres_by_period(gl: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` cost centres by expense per month, with their share of the monthly total."""
    month_window = Window.partitionBy(*PERIOD_KEYS)
    rank = F.row_number().over(
        month_window.orderBy(F.desc("expense"), *ascending("cost_centre"))
    )
    return (
        monthly_centre_expense(gl)
        .filter(all_not_null("expense"))
        .select(
            period_label(),
            rank.alias("expense_rank"),
            "cost_centre",
            F.col("expense").alias("total_expense"),
            percent("expense", F.sum("expense").over(month_window)).alias("share_pct"),
        )
        .filter(F.col("expense_rank") <= k)
    )


def cost_centre_plan_variance(gl: DataFrame, plan_lines: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date actual minus planned expense for each cost centre and month with either."""
    combined = monthly_centre_expense(gl).unionByName(
        monthly_centre_plan(plan_lines), allowMissingColumns=True
    )
    actual_vs_plan = combined.groupBy(*CENTRE_MONTH_KEYS).agg(
        total("expense").alias("actual_expense"),
        total("planned_expense").alias("planned_expense"),
    )
    variance = difference("actual_expense", "planned_expense")
    ytd_window = Window.partitionBy("cost_centre", "fiscal_year").orderBy("month_num")
    return actual_vs_plan.select(
        "cost_centre",
        period_label(),
        "actual_expense",
        "planned_expense",
        variance.alias("variance"),
        percent(variance, "planned_expense").alias("variance_pct"),
        total_or_zero(F.sum(variance).over(ytd_window)).alias("ytd_variance"),
    )


def profit_variance_drivers(gl: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` (account, profit centre) pairs per month by absolute change in net amount.

    Each month is compared with the latest earlier month that has postings. Every monthly total is emitted
    for both its own month and the next, so pairs present in only one of them need no outer join.
    """
    driver_keys = ("gl_account", "profit_centre")
    monthly_totals = aggregate_totals(
        filter_dated_postings(gl), period_index().alias("month"), *driver_keys
    )
    net_by_driver = materialize(monthly_totals.select("month", *driver_keys, "net"))
    month_window = Window.orderBy("month")
    monthly_changes = (
        net_by_driver.groupBy("month")
        .agg(total("net").alias("net"))
        .select(
            "month",
            F.lead("month").over(month_window).alias("next_month"),
            difference("net", F.lag("net").over(month_window)).alias("month_change"),
        )
    )
    driver_changes = (
        net_by_driver.join(monthly_changes, "month")
        .selectExpr(
            *driver_keys,
            "stack(2, month, net, NULL, next_month, NULL, net) AS (month, net, prev_net)",
        )
        .groupBy("month", *driver_keys)
        .agg(total("net").alias("net"), total("prev_net").alias("prev_net"))
        .withColumn("net_change", difference("net", "prev_net"))
        .filter("net_change != 0")
    )
    rank_window = Window.partitionBy("month").orderBy(
        F.abs("net_change").desc(), *ascending(*driver_keys)
    )
    return (
        driver_changes.withColumn("driver_rank", F.row_number().over(rank_window))
        .filter(F.col("driver_rank") <= k)
        .join(monthly_changes.filter(all_not_null("month_change")), "month")
        .withColumn("period", period_label(**period_from_index("month")))
        .select(
            "period",
            "driver_rank",
            *driver_keys,
            "net",
            "prev_net",
            "net_change",
            "month_change",
        )
    )
