"""Additive measures shared by all ledger reports.

Revenue, expense and net are defined only here. All measures are sums or counts, so totals can be
re-aggregated. Any report that starts with ``aggregate_totals`` therefore accepts either postings or totals
at a finer grain, which lets several reports share one scan of the journal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.functions.columns import ColumnOrName
from finclose.functions.money import TOTAL, to_cents

# Per-posting expression for each sum. Expense uses the absolute amount, so refunds increase it.
_SUMS = {
    "revenue": "CASE WHEN is_revenue = 1 THEN cents END",
    "expense": "CASE WHEN is_expense = 1 THEN abs(cents) END",
    "net": "cents",
    "gross": "abs(cents)",
}
_COUNTS = {
    "row_count": "count(*)",
    "doc_count": "count(doc_no)",
    "amount_count": "count(cents)",
    "expense_row_count": "count(*) FILTER (WHERE is_expense = 1)",
    "expense_doc_count": "count(doc_no) FILTER (WHERE is_expense = 1)",
    "expense_amount_count": "count(cents) FILTER (WHERE is_expense = 1)",
}
_LOW_BITS = 20


def aggregate_totals(gl: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate by ``keys``: all measures for postings, or only the measures present for pre-aggregated input.

    A sum is null if its group has no amounts. Spark prunes measures that the caller does not use, and
    reads only the columns needed for the rest.
    """
    if "amount_lc" not in gl.columns:
        return gl.groupBy(*keys).agg(
            *(
                F.expr(f"CAST(sum({name}) AS {TOTAL}) AS {name}")
                for name in _SUMS
                if name in gl.columns
            ),
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in _COUNTS
                if name in gl.columns
            ),
        )
    return (
        gl.withColumn("cents", to_cents("amount_lc"))
        .groupBy(*keys)
        .agg(
            *(
                _sum_of_cents(cents_expr).alias(name)
                for name, cents_expr in _SUMS.items()
            ),
            *(
                F.expr(f"{count_expr} AS {name}")
                for name, count_expr in _COUNTS.items()
            ),
        )
    )


def _sum_of_cents(cents_expr: str) -> Column:
    """Build an aggregate that sums integer cents into an exact decimal amount.

    Spark sums integers about twice as fast as wide decimals, but a very large journal's total in cents would
    overflow a bigint. The high and low bits are therefore summed separately and recombined once per group.
    """
    base = 1 << _LOW_BITS
    high_sum = f"CAST(sum(shiftright({cents_expr}, {_LOW_BITS})) AS decimal(19,0))"
    low_sum = f"sum(({cents_expr}) & {base - 1})"
    return F.expr(f"CAST(({high_sum} * {base} + {low_sum}) * 0.01BD AS {TOTAL})")
