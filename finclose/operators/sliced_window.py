"""Ordered window functions for skewed groups that are too large for one task.

A standard window sorts each group in a single task, and one account can hold a third of a journal. This module
range-partitions such hot groups into slices by sort key. Each slice is its own window partition, and any state
it needs from other slices, such as the preceding sum, comes from one summary row per slice.
Slice and task counts scale with the row count, so the number of rows per task stays bounded.

Hot groups and slice boundaries are chosen from a sample of the input. Sampling affects only load balancing:
all rows are processed, and the results are exact for any choice of boundaries. The boundaries are literals in
the query plan, so a retried task assigns every row to the same slice.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from finclose.functions.columns import ColumnOrName, to_column
from finclose.operators.partitioning import (
    count_copies,
    count_with_largest_split,
    read_in_passes,
    partitioned,
    get_task_count,
)

SLICE = "_slice"
MAX_SLICES = 2**15
_MIN_SLICES = 16
_MIN_ROWS_PER_SLICE = 5000
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 8
_MIN_SAMPLE_SIZE = 1000
_UNSLICED = -1
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicedFunction:
    """A window function split into three steps so it can be evaluated per slice."""

    summarise: Callable[[Column], Column]
    """Build the aggregate that summarises a slice, given each row's sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute the carry-over from other slices, given the summary and a window over the group's slices."""
    finish: Callable[[Column, WindowSpec], Column]
    """Compute the final result, given the carry-over and a window over the rows of one slice."""


def running_sum(value: ColumnOrName) -> SlicedFunction:
    """Compute the cumulative sum from the group's first row through the current row. Never null."""
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    return SlicedFunction(
        summarise=lambda _: F.sum(value),
        carry=_sum_preceding_slices,
        finish=lambda carry, window: _null_safe_add(
            carry, F.sum(value).over(window.rowsBetween(*cumulative_frame))
        ),
    )


def row_number() -> SlicedFunction:
    """Compute the 1-based row number within each group, as a bigint."""
    return SlicedFunction(
        summarise=lambda _: F.count("*"),
        carry=_sum_preceding_slices,
        finish=lambda carry, window: _null_safe_add(
            carry, F.row_number().over(window).cast("bigint")
        ),
    )


def previous_row(*column_names: str) -> SlicedFunction:
    """Get the given columns of the previous row as a struct, or null for a group's first row."""
    return _build_offset_function(F.struct(*column_names), F.max_by, F.lag)


def next_row(*column_names: str) -> SlicedFunction:
    """Get the given columns of the next row as a struct, or null for a group's last row."""
    return _build_offset_function(F.struct(*column_names), F.min_by, F.lead)


def last_non_null(value: Column) -> SlicedFunction:
    """Get the last non-null value from the group's first row through the current row (forward fill)."""

    def last_value(column: Column, window: WindowSpec, frame_end: int) -> Column:
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return SlicedFunction(
        summarise=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, slices: last_value(summary, slices, -1),
        finish=lambda carry, window: F.coalesce(
            last_value(value, window, Window.currentRow), carry
        ),
    )


def nulls_last(value: ColumnOrName) -> list[Column]:
    """Return ``order_by`` expressions that sort by ``value`` with nulls last."""
    return [to_column(value).isNull(), to_column(value)]


class SlicedWindow:
    """A window that distributes hot groups across many tasks and drops exact duplicate rows.

    ``order_by`` is ascending with nulls first; negate a numeric column to sort descending. It must uniquely order
    the distinct rows of a group. ``df`` is counted and sampled eagerly, and may be read in several passes, so it
    should be a plain scan. ``slices`` is the minimum slice count, provided there are enough rows to fill them.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[ColumnOrName],
        slices: int = 0,
    ):
        self._rows = df
        self._keys = list(partition_by)
        self._order = [to_column(expr) for expr in order_by]
        sort_exprs = [*map(F.col, self._keys), *self._order]
        self._place = F.struct(
            *(expr.alias(f"_{i}") for i, expr in enumerate(sort_exprs))
        )
        self._group_hash = F.xxhash64(*self._keys) if self._keys else F.lit(0)

        row_count, self._largest_split = count_with_largest_split(df)
        self._row_count = row_count = max(row_count, 1)
        slices = _get_slice_count(
            get_task_count(df.sparkSession, row_count), row_count, slices
        )
        sample = self._ordered_sample(
            max(slices * _SAMPLES_PER_SLICE, _MIN_SAMPLE_SIZE), row_count
        )
        slice_size = max(len(sample) / slices, 1)
        self._hot_groups = _find_frequent_values(
            slice_size, [group_hash for group_hash, _ in sample]
        )
        sort_keys = [
            sort_key
            for group_hash, sort_key in sample
            if group_hash in self._hot_groups
        ]
        self._cuts = [
            sort_keys[i * len(sort_keys) // slices]
            for i in range(1, slices)
            if sort_keys
        ]
        self._has_hot_copies = bool(_find_frequent_values(slice_size, sort_keys))
        self._partition = (
            self._keys if self._keys and not self._cuts else [*self._keys, SLICE]
        )

    def apply(self, **functions: SlicedFunction) -> DataFrame:
        """Return the distinct rows with one added column per window function."""
        return self.extend(self.sliced(), **functions).drop(SLICE)

    def sliced(self) -> DataFrame:
        """Return the distinct rows, partitioned by group and by a ``SLICE`` ID that increases with the sort key.

        Duplicates land in the same slice, so deduplication needs no extra shuffle. Rows are deduplicated
        before slicing only if the duplicates of a single row would exceed the slice size.
        """
        df = read_in_passes(self._rows, self._row_count, self._largest_split)
        if self._has_hot_copies:
            distinct_df = count_copies(df, df.columns, keys_from=self._rows).drop(
                "copies"
            )
            return partitioned(
                self._with_slice(distinct_df), self._partition, self._row_count
            )
        return partitioned(
            self._with_slice(df), self._partition, self._row_count
        ).distinct()

    def extend(self, sliced_df: DataFrame, **functions: SlicedFunction) -> DataFrame:
        """Add one column per window function to the sliced rows, or a subset of them, without reshuffling them."""
        columns = sliced_df.columns
        carry_cols = dict.fromkeys(functions, F.lit(None))
        if self._cuts:
            sliced_df = self._with_carries(sliced_df, functions)
            carry_cols = {name: F.col(f"_carry_{name}") for name in functions}
        # Put a hash first so the sort can distinguish window partitions by comparing a single number.
        window = Window.partitionBy(
            F.xxhash64(*self._partition), *self._partition
        ).orderBy(*self._order)
        result_cols = [
            function.finish(carry_cols[name], window).alias(name)
            for name, function in functions.items()
        ]
        return sliced_df.select(*columns, *result_cols)

    def _ordered_sample(self, size: int, row_count: int) -> list[tuple[int, str]]:
        """Collect the group hash and JSON sort key of about ``size`` rows (at most ``2 * size``), in sort order."""
        return (
            self._rows.sample(fraction=min(size / row_count, 1.0), seed=0)
            .select(self._group_hash.alias("group"), self._place.alias("place"))
            .orderBy("place")
            .select("group", F.to_json("place", _JSON_OPTIONS))
            .take(2 * size)
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs by binary search over the 2**n - 1 boundaries, using one projection per bit."""
        if not self._cuts:
            return df.withColumn(SLICE, F.lit(_UNSLICED))
        sort_key_type = df.select(self._place).dtypes[0][1]
        df = df.withColumns(
            {"_place": self._place.cast(sort_key_type), SLICE: F.lit(0)}
        )
        stride = len(self._cuts) + 1
        while stride > 1:
            midpoints = F.lit(f"[{','.join(self._cuts[stride // 2 - 1 :: stride])}]")
            boundary = F.get(
                F.from_json(midpoints, f"array<{sort_key_type}>", _JSON_OPTIONS), SLICE
            )
            df = df.withColumn(
                SLICE,
                F.col(SLICE) * 2 + F.when(F.col("_place") > boundary, 1).otherwise(0),
            )
            stride //= 2
        is_hot = self._group_hash.isin(*self._hot_groups)
        return df.withColumn(
            SLICE, F.when(is_hot, F.col(SLICE)).otherwise(_UNSLICED)
        ).drop("_place")

    def _with_carries(
        self, sliced_df: DataFrame, functions: dict[str, SlicedFunction]
    ) -> DataFrame:
        """Add a ``_carry_<name>`` column for each window function.

        All unsliced groups share one summary row, which has no adjacent slices and therefore no carry-over. There
        are fewer hot groups than slices, so the broadcast has at most ``2 * MAX_SLICES`` rows.
        """
        is_sliced = F.col(SLICE) != _UNSLICED
        group_keys = {
            f"_of_{key}": F.when(is_sliced, F.col(key)) for key in self._keys
        } | {"_is_cut": is_sliced}
        join_keys = group_keys | {"_number": F.col(SLICE)}
        summary_df = sliced_df.groupBy(
            *(expr.alias(name) for name, expr in join_keys.items())
        ).agg(
            *(
                function.summarise(self._place).alias(name)
                for name, function in functions.items()
            )
        )
        window = Window.partitionBy(*group_keys).orderBy("_number")
        carry_cols = [
            function.carry(F.col(name), window).alias(f"_carry_{name}")
            for name, function in functions.items()
        ]
        join_condition = [
            expr.eqNullSafe(F.col(name)) for name, expr in join_keys.items()
        ]
        return sliced_df.join(
            F.broadcast(summary_df.select(*join_keys, *carry_cols)),
            join_condition,
            "left",
        )


def _get_slice_count(num_partitions: int, row_count: int, at_least: int) -> int:
    """Return a power-of-two slice count that gives each shuffle partition several slices."""
    target_count = min(
        max(num_partitions * _SLICES_PER_PARTITION, at_least),
        row_count // _MIN_ROWS_PER_SLICE,
    )
    return min(1 << (max(target_count, _MIN_SLICES) - 1).bit_length(), MAX_SLICES)


def _find_frequent_values(threshold: float, values: list) -> set:
    return {value for value, count in Counter(values).items() if count > threshold}


def _build_offset_function(
    value: Column, boundary_agg: Callable, offset_function: Callable
) -> SlicedFunction:
    return SlicedFunction(
        summarise=lambda sort_key: boundary_agg(value, sort_key),
        carry=lambda summary, slices: offset_function(summary).over(slices),
        finish=lambda carry, window: F.coalesce(
            offset_function(value).over(window), carry
        ),
    )


def _sum_preceding_slices(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
