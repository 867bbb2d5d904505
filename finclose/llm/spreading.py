"""Helpers for mitigating data skew and moving the intermediate results of long jobs to shared storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.operators.joins import broadcast_if_small, salted_join
from finclose.sources.workspace import Materializer, materialize, scratch_tables

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HOT_GROUP_SIZE = 1000
_MAX_HOT_GROUPS = 256


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in the shared scratch directory until the context exits.

    Later steps read only materialized data, so each step's shuffle files are deleted as soon as it finishes.
    """
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_tables(spark) as store:
            yield store
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)


class KeyLoads:
    """Row weights, in ``total`` and per integer ``key``, used to detect skew before partitioning by that key."""

    def __init__(self, df: DataFrame, weight: Column):
        loads = df.groupBy("key").agg(
            F.sum(weight).alias("load"), (F.count("*") > 1).alias("is_repeated")
        )
        total, max_load = loads.agg(
            F.sum("load"), F.max(F.when(F.col("is_repeated"), F.col("load")))
        ).first()
        self._rows = df
        self._repeated = loads.filter("is_repeated")
        self.total = total or 0
        self._heaviest = max_load or 0

    def levelled(
        self,
        limit: float,
        pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the rows, applying a per-row salt to repeated keys whose total weight exceeds ``limit``.

        ``pre_aggregate`` optionally merges the skewed rows first. Identical rows differ only by position, which
        can change on task retry, so the salted keys are materialized. Without hot keys, the plan is unchanged.
        """
        if self._heaviest <= limit:
            return self._rows
        hot_keys = broadcast_if_small(
            materialize(self._repeated.filter(F.col("load") > limit).select("key"))
        )
        skewed, unskewed = (
            self._rows.join(hot_keys, "key", how) for how in ("left_semi", "left_anti")
        )
        skewed = pre_aggregate(skewed) if pre_aggregate else skewed
        salted = materialize(
            skewed.withColumn("key", F.xxhash64("key", F.monotonically_increasing_id()))
        )
        return unskewed.unionByName(salted).select(*self._rows.columns)


def salted_group_join(
    df: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized table that has one row per ``key`` and a ``group_size`` column.

    The largest groups are salted. Any other has under 1/256 of the rows and is left to Spark's skew handling.
    """
    hot_groups = (
        groups.filter(F.col("group_size") > _HOT_GROUP_SIZE)
        .orderBy(F.desc("group_size"))
        .select(key)
    )
    return salted_join(
        df,
        groups,
        key,
        salt_by,
        [row[key] for row in hot_groups.take(_MAX_HOT_GROUPS)],
        how,
    )


def tile_blocks(
    members: DataFrame,
    id_col: str,
    probe_count: Column,
    target_count: Column,
    tile: int,
) -> DataFrame:
    """Partition each block into cells of bounded size so that every probe-target pair shares exactly one cell.

    ``members`` has ``block`` and the flags ``is_probe`` and ``is_target``; the counts are per block.
    Probes and targets are each hashed into tiles of about ``tile`` rows, and a cell pairs one tile of each. The
    output is sorted by ``cell`` within partitions and includes the flags ``probe_here`` and ``target_here``.
    """
    height, width = (
        F.greatest(F.ceil(count / tile), F.lit(1))
        for count in (probe_count, target_count)
    )
    row, column = (F.pmod(F.xxhash64(id_col), n_tiles) for n_tiles in (height, width))
    no_cells = F.array().cast("array<bigint>")
    probe_cells = F.when(
        F.col("is_probe"), F.sequence(row * width, (row + 1) * width - 1)
    ).otherwise(no_cells)
    target_cells = F.when(
        F.col("is_target"), F.sequence(column, height * width - 1, width)
    ).otherwise(no_cells)
    cell_index = F.col("cell")
    cell_columns = {
        "probe_here": F.col("is_probe")
        & (cell_index - cell_index % width == row * width),
        "target_here": F.col("is_target") & (cell_index % width == column),
        "cell": F.xxhash64("block", cell_index),
    }
    tiled = members.withColumn(
        "cell", F.explode(F.array_union(probe_cells, target_cells))
    ).withColumns(cell_columns)
    return tiled.repartition("cell").sortWithinPartitions("cell")
