"""Incrementally written Parquet tables that stay consistent if a job is interrupted.

Each batch is written to a ``batch=<number>`` directory and is committed once Spark writes its ``_SUCCESS`` marker.
A job computes batch n from its input and ``read(before=n)``, so retries are idempotent whether or not the
first attempt succeeded. Concurrent writers to a table are not supported. Large tables partition each batch
into ``key_range=<number>`` directories.
"""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finclose.functions.columns import null_safe_join_condition
from finclose.sources.workspace import create_empty_df, glob_paths, table_path

MAX_RANGES = 2**16


def key_range_id(key_col: str, range_size: int) -> Column:
    """Derive a range ID from the last number in a key, so documents created close together share a range."""
    number = F.regexp_extract(key_col, r"([0-9]{1,18})[^0-9]*$", 1).try_cast("bigint")
    return F.coalesce(F.floor(number / range_size) % MAX_RANGES, F.lit(0))


class BatchPartition(NamedTuple):
    """One key range partition of a batch, or the whole batch if ``key_range`` is None."""

    batch: int
    key_range: int | None = None


class AppendTable:
    """An append-only table, read as the union of its committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        schema: StructType,
        key_range: Column | None = None,
    ):
        self._spark = spark
        self._path = table_path(output_dir, name)
        self._schema = schema
        self._key_range = key_range

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob_paths(self._spark, f"{self._path}/batch=*/_SUCCESS")
        batch_ids = (
            int(re.search(r"batch=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def parts(self, before: int | None = None) -> list[BatchPartition]:
        """Return the partitions of the committed batches, oldest first."""
        ranges_by_batch = {batch_id: [] for batch_id in self.batches(before)}
        for partition_dir in glob_paths(
            self._spark, f"{self._path}/batch=*/key_range=*"
        ):
            batch_id, key_range = map(
                int, re.search(r"batch=(\d+)/key_range=(\d+)$", partition_dir).groups()
            )
            ranges_by_batch.get(batch_id, []).append(key_range)
        return [
            BatchPartition(batch_id, key_range)
            for batch_id, ranges in ranges_by_batch.items()
            for key_range in ranges or [None]
        ]

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting any previous attempt."""
        df = df.select(*self._schema.names)
        writer = df.write
        if self._key_range is not None:
            writer = (
                df.withColumn("key_range", self._key_range)
                .hint("rebalance", "key_range")
                .write
            )
            writer.partitionBy("key_range")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(BatchPartition(batch_id)), "overwrite"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.read_batches([batch_id]).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` column."""
        return self.read_parts([BatchPartition(batch_id) for batch_id in batch_ids])

    def read_parts(self, partitions: Sequence[BatchPartition]) -> DataFrame:
        """Read the given partitions, including the ``batch`` column. No other directory is listed or scanned."""
        if not partitions:
            return create_empty_df(self._spark, f"{self._schema.toDDL()}, batch int")
        reader = self._spark.read.schema(
            StructType([*self._schema, *StructType.fromDDL("batch int")])
        )
        return (
            reader.option("basePath", self._path)
            .parquet(*map(self._folder, partitions))
            .drop("key_range")
        )

    def _folder(self, part: BatchPartition) -> str:
        return f"{self._path}/batch={part.batch}" + (
            "" if part.key_range is None else f"/key_range={part.key_range}"
        )


class KeyedTable:
    """A merge-on-read table with one row per key. Each key range is stored as a snapshot plus later upserts.

    An upsert writes only the changed rows, and a lookup scans only the ranges of its keys. Once a range has
    ``compact_after`` batches of changes, it is compacted into a new snapshot to limit read amplification.
    ``key_range`` is an expression over the keys with at most ``MAX_RANGES`` distinct values; if omitted, the
    table has a single range.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        key_range: Column | None = None,
        compact_after: float = 24,
    ):
        table_dir = table_path(output_dir, name)
        self._snapshots = AppendTable(spark, table_dir, "snapshots", schema, key_range)
        self.changes = AppendTable(spark, table_dir, "changes", schema, key_range)
        self._keys = list(keys)
        self._key_range = key_range
        self._compact_after = compact_after

    @classmethod
    def open(
        cls, spark: SparkSession, output_dir: str, name: str, keys: Sequence[str]
    ) -> "KeyedTable":
        """Open an existing table for reading, inferring the schema from its files."""
        stored_df = spark.read.option("recursiveFileLookup", True).parquet(
            table_path(output_dir, name)
        )
        return cls(spark, output_dir, name, stored_df.schema, keys)

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return max(self._snapshots.batches() + self.changes.batches(), default=-1) + 1

    def initialise(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Build the initial snapshot and write it as batch 0, unless the table already exists."""
        if self.next_batch() == 0:
            self._snapshots.write(0, build_initial_df())

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must not contain duplicate keys."""
        pending_counts = Counter(
            part.key_range for part in self._parts(before=batch_id)[1]
        )
        if ranges_to_compact := {
            key_range
            for key_range, count in pending_counts.items()
            if count >= self._compact_after
        }:
            self._snapshots.write(
                batch_id - 1, self._current(batch_id, ranges_to_compact)
            )
        self.changes.write(batch_id, df)

    def add(self, batch_id: int, increments_df: DataFrame) -> None:
        """Add ``increments_df`` to the stored sums by key, inserting any new keys."""
        combined_df = increments_df.withColumn("_touched", F.lit(True)).unionByName(
            self._current(batch_id, self._ranges_of(increments_df)),
            allowMissingColumns=True,
        )
        sums = [
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in increments_df.dtypes
            if name not in self._keys
        ]
        updated_df = combined_df.groupBy(*self._keys).agg(
            *sums, F.some("_touched").alias("_touched")
        )
        self.upsert(batch_id, updated_df.filter("_touched"))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        return self._current(before)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored rows matching ``keys_df``. The latest version is resolved for these keys only."""
        return self._current(
            before, self._ranges_of(keys_df), keys_df.select(*self._keys).distinct()
        )

    def _current(
        self,
        before: int | None,
        ranges: set | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        def read_filtered(
            table: AppendTable, partitions: list[BatchPartition]
        ) -> DataFrame:
            df = table.read_parts(
                [
                    part
                    for part in partitions
                    if ranges is None or part.key_range in ranges
                ]
            )
            return df if keys is None else self._filter_by_key(df, keys, "left_semi")

        snapshots, pending_changes = self._parts(before)
        changed_ranges = {part.key_range for part in pending_changes}
        unchanged_df = read_filtered(
            self._snapshots,
            [part for part in snapshots if part.key_range not in changed_ranges],
        )
        stale_df = read_filtered(
            self._snapshots,
            [part for part in snapshots if part.key_range in changed_ranges],
        )
        changes_df = latest_df = read_filtered(self.changes, pending_changes)
        if len(pending_changes) > len(changed_ranges):
            version_rank = F.row_number().over(
                Window.partitionBy(*self._keys).orderBy(F.desc("batch"))
            )
            latest_df = (
                changes_df.withColumn("_recency", version_rank)
                .filter("_recency = 1")
                .drop("_recency")
            )
        return (
            unchanged_df.union(self._filter_by_key(stale_df, changes_df, "left_anti"))
            .union(latest_df)
            .drop("batch")
        )

    def _parts(
        self, before: int | None
    ) -> tuple[list[BatchPartition], list[BatchPartition]]:
        """Return the latest snapshot partition of each range and the change partitions written after it."""
        latest_snapshots = {
            part.key_range: part for part in self._snapshots.parts(before)
        }
        pending_changes = [
            part
            for part in self.changes.parts(before)
            if part.batch
            > latest_snapshots.get(part.key_range, BatchPartition(-1)).batch
        ]
        return list(latest_snapshots.values()), pending_changes

    def _ranges_of(self, df: DataFrame) -> set[int] | None:
        return (
            None
            if self._key_range is None
            else set(df.agg(F.collect_set(self._key_range)).first()[0])
        )

    def _filter_by_key(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = other_df.select(*self._keys).alias("other")
        return df.alias("own").join(
            keys_df, null_safe_join_condition("own", "other", self._keys), how
        )
