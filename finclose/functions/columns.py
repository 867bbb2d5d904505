"""General helpers for building column expressions."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def ascending(*names: str) -> list[Column]:
    """Return the standard report sort order for the given columns: ascending, nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def all_not_null(*names: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in names))


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return [
        F.col(f"{left_alias}.{key}").eqNullSafe(F.col(f"{right_alias}.{key}"))
        for key in join_keys
    ]


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all matching conditions as an array."""
    labels = (
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    )
    return F.array_remove(F.array(*labels), "")


def inclusive_range(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` to ``end`` inclusive. An empty range is null and explodes to no rows."""
    return F.when(start <= end, F.sequence(start, end))
