"""Predicates that classify postings as revenue or expense. A posting with a null account is neither."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from finclose.conventions import REVENUE_PREFIX


def is_revenue_account(revenue_prefix: str = REVENUE_PREFIX) -> Column:
    """Return whether the untrimmed ``gl_account`` starts with the revenue prefix."""
    return F.col("gl_account").startswith(revenue_prefix)


def is_revenue() -> Column:
    """Return whether a classified posting is revenue."""
    return F.col("is_revenue") == 1


def is_expense() -> Column:
    """Return whether a classified posting is an expense."""
    return F.col("is_expense") == 1
