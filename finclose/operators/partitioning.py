"""Size shuffle partitions by row count so that per-task memory does not grow with the input.

The session's shuffle partition count is fixed, and adaptive query execution (AQE) coalesces partitions by
compressed size. Narrow rows expand to thirty times that size in downstream hash tables and sorts.

Sampling only affects how work is distributed. All rows are processed, and results never depend on the sample.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.session import is_shuffle_buffered, get_shuffle_partitions

ROWS_PER_TASK = 500_000
# A row buffered for a shuffle write uses a quarter of the memory it needs after the shuffle.
_TASKS_PER_PASS = 4
_SAMPLES_PER_TASK = 200
# A key is hot if its estimated row count exceeds a tenth of a task's capacity.
_HOT_KEY_SAMPLE_THRESHOLD = _SAMPLES_PER_TASK // 10
# Hot keys are tracked by hash bucket to bound the size of the IN list in the query plan.
_KEY_BUCKETS = 4096


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, increased if partitions would exceed ``ROWS_PER_TASK`` rows."""
    return max(get_shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_TASK))


def fits_one_task(row_count: int) -> bool:
    """Return whether ``row_count`` rows fit in one task, so Spark can safely coalesce their partitions."""
    return row_count <= ROWS_PER_TASK


def get_sample_fraction() -> float:
    """Return the sampling fraction needed to estimate the task count."""
    return min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)


def count_with_largest_split(rows: DataFrame) -> tuple[int, int]:
    """Return the total row count and the row count of the largest input split."""
    split_counts = rows.groupBy(F.spark_partition_id()).count()
    row_count, max_split_rows = split_counts.agg(F.sum("count"), F.max("count")).first()
    return row_count or 0, max_split_rows or 0


def read_in_passes(rows: DataFrame, row_count: int, max_split_rows: int) -> DataFrame:
    """Read oversized input splits in multiple passes to limit the rows each task buffers in ``partitioned``.

    Before a wide shuffle, a task buffers its entire split. Splits are sized by compressed bytes and never divide
    a row group, so they can contain millions of rows. Such splits are read by several tasks, each keeping
    one hash bucket. ``rows`` should be cheap to compute and must be deterministic.
    """
    num_passes = math.ceil(max_split_rows / (_TASKS_PER_PASS * ROWS_PER_TASK))
    if num_passes <= 1 or not is_shuffle_buffered(
        rows.sparkSession, get_task_count(rows.sparkSession, row_count)
    ):
        return rows
    hash_bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(num_passes))
    return reduce(
        DataFrame.union,
        (rows.filter(hash_bucket == pass_index) for pass_index in range(num_passes)),
    )


def partitioned(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Hash partition ``rows`` by ``keys`` into enough partitions for ``row_count`` rows."""
    if fits_one_task(row_count):
        return rows.repartition(*keys)
    return rows.repartition(get_task_count(rows.sparkSession, row_count), *keys)


def count_copies(
    rows: DataFrame,
    keys: Sequence[str],
    keys_from: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``, partitioned by ``keys``.

    Map-side aggregation would hold an entire input split in memory, so only hot keys are pre-aggregated.
    One eager sampling pass detects hot keys and estimates ``row_count`` if it is not provided.
    If ``rows`` is expensive to compute, pass a cheaper DataFrame containing all its keys as ``keys_from``.
    """

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*rows.columns).agg(F.sum("copies").alias("copies"))

    sample = (
        (rows if keys_from is None else keys_from)
        .select(*keys)
        .sample(fraction=get_sample_fraction(), seed=0)
    )
    hot_bucket = F.when(
        F.col("count") > _HOT_KEY_SAMPLE_THRESHOLD, F.pmod("key", F.lit(_KEY_BUCKETS))
    )
    key_counts = sample.groupBy(F.xxhash64(*keys).alias("key")).count()
    sample_size, hot_buckets = key_counts.agg(
        F.sum("count"), F.collect_set(hot_bucket)
    ).first()
    if row_count is None:
        row_count = round((sample_size or 0) / get_sample_fraction())

    counts = rows.withColumn("copies", F.lit(1))
    if hot_buckets:
        is_hot = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS)).isin(hot_buckets)
        counts = sum_counts(counts.filter(is_hot)).unionByName(counts.filter(~is_hot))
    return sum_counts(partitioned(counts, keys, row_count))
