"""Spark session configuration and concurrent execution of independent Spark jobs."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SMALL_GROUP_ROWS = "spark.stitchplan.smallGroupRows"
TASK_ROWS = "spark.stitchplan.taskRows"

# Without this, AQE won't split a skewed join when the next operator could reuse its partitioning.
_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# When enabled, Spark 4.1 removes the shuffle after a union of co-partitioned inputs and then
# coalesces each input separately, so rows with the same key silently end up in different tasks.
_UNION_PARTITIONING_KEY = "spark.sql.unionOutputPartitioning"

# Driver heap budget per job, for query optimization, code generation and building broadcasts.
_HEAP_PER_LARGE_JOB = 384 * 2**20

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "300k",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("stitchplan").config(
        map=_DEFAULT_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the two settings that the jobs rely on, including to externally created sessions."""
    spark.conf.set(_UNION_PARTITIONING_KEY, "false")
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, "true")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_small_group_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is never split into slices."""
    return int(spark.conf.get(SMALL_GROUP_ROWS, "100000"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that a sequential computation may process in one task."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def get_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the driver's maximum JVM heap size in bytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def get_max_concurrent_large_jobs(spark: SparkSession) -> int:
    """Return how many large jobs (many joins or columns) fit in the driver heap at once."""
    return max(get_driver_heap_bytes(spark) // _HEAP_PER_LARGE_JOB, 1)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_most: int | None = None
) -> list:
    """Run independent steps concurrently so that their Spark jobs share the cluster.

    ``at_most`` optionally limits concurrency. Results are returned in input order. The steps
    inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers=at_most or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
