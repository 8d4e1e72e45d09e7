"""Spark session setup and job configuration."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

JOIN_SETTINGS = {
    # Split skewed join partitions (hot customer, order or product keys) even when the next step groups by the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Eliminating a join with an empty side would leave the other side's skewed partition unsplit.
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
    # Prefer shuffled hash join to sort-merge join when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

STREAM_SETTINGS = {
    # Streaming state holds every line ID seen so far, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Avoid spills in tasks that sort their input split: rows are over ten times larger in memory than in Parquet.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
}

# Extra settings for ``build_session``. They do not affect results, so ``apply_recommended_settings`` skips them.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The dashboard and streaming jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site adds several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_override_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def recommended_settings(spark: SparkSession) -> dict[str, str]:
    """Return the job settings. Local mode gets one shuffle partition per core, as most of the default 200 would be empty."""
    settings = {**JOIN_SETTINGS, **STREAM_SETTINGS}
    if is_local_mode(spark):
        settings[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    return settings


def apply_recommended_settings(spark: SparkSession) -> SparkSession:
    """Permanently apply any ``recommended_settings`` not already set on the session.

    Jobs never call this. They apply the settings temporarily while writing or starting a stream, then restore the
    session. Call it to use the same settings for your own actions on a returned DataFrame.
    """
    for key, value in recommended_settings(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def borrowing(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. Each is unset when the last block using it exits."""
    with _override_lock:
        keys = [
            key
            for key in settings
            if (spark, key) in _override_ref_counts or spark.conf.get(key, None) is None
        ]
        for key in keys:
            _override_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _override_lock:
            for key in keys:
                _override_ref_counts[spark, key] -= 1
                if not _override_ref_counts[spark, key]:
                    del _override_ref_counts[spark, key]
                    spark.conf.unset(key)


def write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply settings for a table write. Its shuffle files are never reused, so they are cleaned up eagerly."""
    cleanup_settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    return borrowing(spark, {**recommended_settings(spark), **cleanup_settings})


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_recommended_settings(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in the order of ``actions``. If any fail, the first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
