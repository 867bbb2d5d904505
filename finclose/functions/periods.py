"""Fiscal calendar helpers. Fiscal years are calendar years and periods are calendar months.

Tables identify a period by ``fiscal_year`` and ``month_num``. Period arithmetic uses the month index,
the number of months since January of year 0. Labels such as ``P03/2024`` are for display only:
they do not sort chronologically.
"""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from finclose.functions.columns import ColumnOrName, to_column

PERIOD_KEYS = ("fiscal_year", "month_num")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. Either bound is optional, and a fully unbounded range also matches null dates."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def of_year(cls, year: int) -> "DateRange":
        """Return the range covering one fiscal year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def parse(cls, text: str) -> "DateRange":
        """Parse a year such as ``2024``, or a range such as ``2024-01-01..2024-03-31`` or ``..2024-03-31``."""
        if text.isdigit():
            return cls.of_year(int(text))
        first, last = (
            date.fromisoformat(bound) if bound else None for bound in text.split("..")
        )
        return cls(first, last)

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    def covers(self, date_col: str) -> Column:
        """Return a range filter that compares the date column directly, to allow predicate pushdown."""
        start_condition = F.col(date_col) >= self.first if self.first else F.lit(True)
        return (
            start_condition & (F.col(date_col) <= self.last)
            if self.last
            else start_condition
        )


ALL_DATES = DateRange()


def period_from_date(date_col: ColumnOrName) -> dict[str, Column]:
    """Derive the ``fiscal_year`` and ``month_num`` columns from a date."""
    return {"fiscal_year": F.year(date_col), "month_num": F.month(date_col)}


def period_from_index(index: ColumnOrName) -> dict[str, Column]:
    """Derive the ``fiscal_year`` and ``month_num`` columns from a month index."""
    return {
        "fiscal_year": F.floor(to_column(index) / 12).cast("int"),
        "month_num": F.pmod(index, 12) + 1,
    }


def year_label(fiscal_year: ColumnOrName) -> Column:
    """Format a year as it appears in a date, zero-padded to at least four digits even if it was mistyped."""
    year = to_column(fiscal_year)
    return F.when(year < 1000, F.lpad(year.cast("string"), 4, "0")).otherwise(
        year.cast("string")
    )


def period_label(
    fiscal_year: ColumnOrName = "fiscal_year", month_num: ColumnOrName = "month_num"
) -> Column:
    """Return the ``period`` label column, such as ``P03/2024``. It is null for rows with no date."""
    month = F.lpad(to_column(month_num).cast("string"), 2, "0")
    return F.concat(F.lit("P"), month, F.lit("/"), year_label(fiscal_year)).alias(
        "period"
    )


def period_index(
    fiscal_year: ColumnOrName = "fiscal_year", month_num: ColumnOrName = "month_num"
) -> Column:
    """Return the month index of a period."""
    return to_column(fiscal_year) * 12 + to_column(month_num) - 1


def month_index(date_col: ColumnOrName) -> Column:
    """Return the month index of a date or timestamp column."""
    return period_index(**period_from_date(date_col))


def month_end_to_index(end_date: date) -> int:
    """Return the month index of a month-end date. Other dates raise, as the rest of the month would be included."""
    if end_date.day != monthrange(end_date.year, end_date.month)[1]:
        raise ValueError(
            f"this job works on whole months, and {end_date} is not the last day of one"
        )
    return end_date.year * 12 + end_date.month - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month for a month index."""
    return F.make_date(*period_from_index(index).values(), F.lit(1))


def month_end(index: ColumnOrName) -> Column:
    """Return the last day of the month for a month index."""
    return F.last_day(month_start(index))


def month_name(month_num: ColumnOrName = "month_num") -> Column:
    """Return the abbreviated English name for a month number, such as ``Mar``."""
    return F.monthname(F.make_date(F.lit(2000), month_num, F.lit(1)))
