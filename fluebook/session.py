"""Spark session configuration and helpers for running actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A refresh compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same hot key compress so well that millions fit under the 256 MB default.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer a shuffled hash join to a sort-merge join if every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("fluebook").config(
        map=_STARTUP_CONFIG | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def started(spark: SparkSession, *actions: Callable[[], Any]) -> Iterator[list[Future]]:
    """Submit independent Spark actions to a thread pool and yield their futures.

    Exiting the context waits for all actions to finish, so none keeps writing after a failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with started(spark, *actions) as futures:
        return [future.result() for future in futures]
