"""Monetary arithmetic.

Amounts are summed exactly, so totals do not depend on partitioning. They are cast to double
only for ratios, and division by zero always returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from finclose.functions.columns import ColumnOrName, to_column

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"
RATE = "decimal(12,6)"


def total_or_zero(value: ColumnOrName) -> Column:
    """Cast a sum to the ``TOTAL`` type for reporting, replacing null with 0."""
    return F.coalesce(value, F.lit(0)).cast(TOTAL)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return an aggregate that sums the amounts matching ``where``, or gives 0 if there are none."""
    return total_or_zero(
        F.sum(amount if where is None else F.when(where, to_column(amount)))
    )


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left`` minus ``right``, cast to the ``TOTAL`` type."""
    return (to_column(left) - to_column(right)).cast(TOTAL)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` divided by ``denominator`` as a double."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int | None = None
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, unrounded unless ``places`` is given."""
    value = ratio(numerator, denominator) * 100
    return value if places is None else round_half_even(value, places)


def round_half_even(value: Column, places: int = 0) -> Column:
    """Round a double by scaling it by a power of ten, rounding half to even and scaling it back.

    This matches NumPy and pandas. Spark's ``round`` rounds ties away from zero, and ``bround`` uses the
    decimal string representation, so it treats 0.575 as a tie even though the double is slightly smaller.
    """
    scale = 10.0**places
    return F.rint(value * scale) / scale


def to_millions(amount: ColumnOrName) -> Column:
    """Convert an amount to millions without rounding."""
    return to_column(amount).cast("double") / 1e6


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents. The result always fits in a bigint."""
    return (to_column(amount).cast(AMOUNT) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount."""
    return (to_column(cents).cast("decimal(18,0)") / 100).cast(AMOUNT)
