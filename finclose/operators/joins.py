"""Join a large, possibly skewed table to master data or to tables that scale with it."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.operators.partitioning import fits_one_task, partitioned, get_task_count

# Measured as compressed file size; the data can be twenty times larger in memory.
MAX_BROADCAST_BYTES = 8 * 2**20
# A key is hot if it accounts for at least this fraction of rows, so there are at most 100 hot keys.
_HOT_KEY_SHARE = 0.01
# Joins sized by row count lower the threshold to half a task's share, down to the minimum support of freqItems.
_MIN_HOT_KEY_SHARE = 0.0001


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to master data if it is small enough.

    Tables that are larger or of unknown size use a shuffle join, where Spark splits skewed partitions.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Perform an inner or left join on ``key``, distributing hot keys, including null, across tasks.

    A small ``right`` is broadcast. Otherwise one pass over ``left`` finds the hot keys to salt. Unless ``left`` is
    materialized, ``keys_from`` should be a DataFrame with the same keys that is cheaper to scan. If ``row_count``
    is given, the number of shuffle partitions is sized for that many rows.
    """
    if is_broadcastable(right):
        return left.join(F.broadcast(right), key, how)
    min_support = _HOT_KEY_SHARE
    if not fits_one_task(row_count):
        min_support = max(
            min(_HOT_KEY_SHARE, 0.5 / get_task_count(left.sparkSession, row_count)),
            _MIN_HOT_KEY_SHARE,
        )
    (hot_keys,) = (
        (left if keys_from is None else keys_from).freqItems([key], min_support).first()
    )
    return salted_join(left, right, key, spread_by, hot_keys, how, row_count)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: str,
    hot_keys: Iterable,
    how: str = "inner",
    row_count: int = 0,
) -> DataFrame:
    """Perform an inner or left join, salting null and hot keys with the hash of ``spread_by``.

    The matching rows of ``right`` are replicated for every salt value.
    """
    is_hot = F.col(key).isNull() | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    num_salts = F.when(is_hot, get_task_count(left.sparkSession, row_count)).otherwise(
        1
    )
    salted = left.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if not fits_one_task(row_count):
        salted, replicated = (
            partitioned(side, [key, "_salt"], row_count)
            for side in (salted, replicated)
        )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Spark estimates from file sizes without running a job."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= MAX_BROADCAST_BYTES
    )
