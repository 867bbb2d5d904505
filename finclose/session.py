"""SparkSession setup and tuning. None of these settings affect job results."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_PARTITIONS_LOCK = threading.Lock()

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by account or by centre and month. Above this many groups, Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Capturing the Python call site of every expression takes longer than running a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes, and per-session class loaders make codegen look up classes over the network.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "finclose", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def is_shuffle_buffered(spark: SparkSession, num_partitions: int) -> bool:
    """Return whether a shuffle to ``num_partitions`` partitions buffers rows in memory before writing them."""
    return num_partitions > int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )


def cap_shuffle_partitions(
    spark: SparkSession, max_partitions: int
) -> AbstractContextManager[None]:
    """Cap shuffle partitions at ``max_partitions``, restoring the original setting on exit."""
    return _override_shuffle_partitions(
        spark, lambda current: min(current, max_partitions)
    )


def ensure_min_shuffle_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Use at least ``min_partitions`` shuffle partitions, restoring the original setting on exit."""
    return _override_shuffle_partitions(
        spark, lambda current: max(current, min_partitions)
    )


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, change: Callable[[int], int]
) -> Iterator[None]:
    with _SHUFFLE_PARTITIONS_LOCK:
        original_partitions = get_shuffle_partitions(spark)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, change(original_partitions))
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
