"""Spark helpers shared by the corpus operators."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from panelsmith.scratch import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_n_writers: Counter[SparkSession] = Counter()
_previous_settings: dict[SparkSession, str] = {}


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 so that Python can decode the column, treating null as empty."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def store(df: DataFrame, **options: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and delete its shuffle files immediately."""
    with shuffles_freed(df.sparkSession):
        return materialize(df, **options)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for writes. The last thread to exit restores the previous setting."""
    with _lock:
        if not _n_writers[spark]:
            _previous_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        _n_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _n_writers[spark] -= 1
            if not _n_writers[spark]:
                del _n_writers[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, _previous_settings.pop(spark))


def repartition_and_group(df: DataFrame, n_partitions: int, *keys: str) -> GroupedData:
    """Repartition and group by ``keys`` for a Python UDF, with at least one partition per core.

    By default, Spark would size the partitions by shuffle bytes rather than by compute cost.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_partitions, n_cores), *keys).groupBy(*keys)
