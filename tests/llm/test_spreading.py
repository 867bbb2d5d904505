"""Tests that skewed groups are distributed across tasks of bounded size without data loss."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from finclose.llm.census import (
    MAX_SHARD_BYTES,
    MIN_SHARD_BYTES,
    choose_shard_bytes,
    aggregate_across_shards,
)
from finclose.llm.spreading import tile_blocks, stored_steps
from finclose.sources.workspace import glob_paths


def test_tiling_covers_each_pair_in_a_block_once_with_bounded_cell_size(spark):
    members_df = spark.range(600).selectExpr(
        "id", "id % 2 AS block", "id % 3 = 0 AS is_probe", "id % 5 > 0 AS is_target"
    )
    probes = defaultdict(list)
    targets = defaultdict(list)
    for row in tile_blocks(members_df, "id", F.lit(100), F.lit(240), tile=20).collect():
        probes[row.cell] += [row.id] * row.probe_here
        targets[row.cell] += [row.id] * row.target_here
    pair_counts = Counter(
        pair for cell in probes for pair in product(probes[cell], targets[cell])
    )
    assert pair_counts == {
        (a, b): 1
        for a, b in product(range(0, 600, 3), range(600))
        if b % 5 and a % 2 == b % 2
    }
    assert max(map(len, [*probes.values(), *targets.values()])) <= 40


def test_shard_size_scales_with_sqrt_of_corpus_size_within_limits():
    assert [choose_shard_bytes(size) for size in (0, 10**12, 10**14)] == [
        MIN_SHARD_BYTES,
        10**7,
        MAX_SHARD_BYTES,
    ]


def test_shard_size_stays_bounded_with_skewed_and_null_ids(spark):
    class RowCount:
        routes = keys = np.zeros(1, np.uint64)

        def __init__(self, rows):
            self.values = np.array([len(rows)])

        def finish(self, totals):
            return pa.table({"own": self.values, "total": totals})

    docs = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS doc_id", "'same' AS text"
    )
    shards = aggregate_across_shards(
        docs, RowCount, np.uint64, np.add, "own long, total long", shard_bytes=7000
    ).collect()
    assert {row.total for row in shards} == {3000} and max(
        row.own for row in shards
    ) < 200


def test_failed_job_deletes_intermediate_files_and_restores_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with pytest.raises(InterruptedError), stored_steps(spark) as materialize:
        files = materialize(spark.range(3)).inputFiles()
        raise InterruptedError
    assert not glob_paths(spark, files[0]) and spark.conf.get(config_key) == "false"
