"""Helpers for creating a SparkSession and running actions on it concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; none of these settings affect results.
RECOMMENDED_CONF = {
    # Split skewed join partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep one sketch per month or period column in memory, avoiding sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A refresh has more stages than the default codegen cache holds, and streams rerun theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Pages can be hundreds of kilobytes each, and a task holds a whole batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every AQE update renders the query plan for listeners, and these plans are large.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def start_session(app_name: str, conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=RECOMMENDED_CONF | (conf or {})).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
