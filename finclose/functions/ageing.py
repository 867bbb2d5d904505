"""Column expressions for the age of open items and the four ageing buckets used in reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from finclose.conventions import AGEING_BUCKETS, AGEING_EDGES
from finclose.functions.columns import ColumnOrName, to_column, first_matching_label
from finclose.functions.money import total


def days_since(date_col: ColumnOrName, as_of: date | Column) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``, floored at 0. A null date gives null, not 0."""
    days = F.datediff(F.lit(as_of), date_col)
    return F.when(days < 0, 0).otherwise(days)


def ageing_bucket(days: ColumnOrName, edges: tuple[int, int] = AGEING_EDGES) -> Column:
    """Return the bucket name for an age in days, or null if the age is null."""
    return first_matching_label(_bucket_conditions(to_column(days), edges))


def bucket_totals(amount: ColumnOrName, days: ColumnOrName) -> list[Column]:
    """Return one sum aggregate per ageing bucket, aliased to the bucket name."""
    conditions = _bucket_conditions(to_column(days), AGEING_EDGES)
    return [
        total(amount, where=condition).alias(name)
        for name, condition in conditions.items()
    ]


def _bucket_conditions(days: Column, edges: tuple[int, int]) -> dict[str, Column]:
    lower, upper = edges
    conditions = (
        days <= 0,
        days.between(1, lower),
        days.between(lower + 1, upper),
        days > upper,
    )
    return dict(zip(AGEING_BUCKETS, conditions, strict=True))
