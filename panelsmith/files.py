"""File utilities for any Hadoop-compatible file system that Spark can read."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

LISTING_COLUMNS = ["file", "n_bytes", "modified_at"]
LISTING_SCHEMA = "file string, n_bytes bigint, modified_at timestamp"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 2
_SPLITS_PER_TASK = 32

_listing_lock = threading.Lock()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, or a file's own name. A missing path yields an empty list."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def address(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is on a remote file system."""
    scheme, _, rest = address(spark, path).partition(":")
    return rest if scheme == "file" and not rest.startswith("//") else None


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def listing(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list each data file's URI, size and modification time without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    with few_listing_tasks(spark):
        files_df = reader.load([path for path in paths if exists(spark, path)])
    fields = ["file_path", "file_size", "file_modification_time"]
    return coalesce_small_files(
        files_df.select(*[col("_metadata")[field] for field in fields]).toDF(
            *LISTING_COLUMNS
        )
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing at a few tasks per core instead of one task per directory."""
    with _listing_lock:
        original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
        n_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, min(int(original_parallelism), n_tasks)
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of small files into fewer partitions.

    Spark assigns every file an open cost of several megabytes, which inflates the partition count.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(n_cores, df.rdd.getNumPartitions() // _SPLITS_PER_TASK))


def change_suffixes(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Recursively replace a file name suffix in a directory that is still being written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    for status in fs.listStatus(hadoop_path):
        child = status.getPath()
        if status.isDirectory():
            change_suffixes(spark, child.toString(), old_suffix, new_suffix)
        elif child.getName().endswith(old_suffix):
            fs.rename(
                child,
                _resolve_hadoop_path(
                    spark, child.toString().removesuffix(old_suffix) + new_suffix
                )[1],
            )


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory. Raises ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, update: bool = False
) -> str:
    """Write a small file and return its fully qualified URI.

    Fails if the file already exists, unless ``update`` is set to overwrite it.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, update)
    try:
        stream.write(content)
    finally:
        stream.close()
    return address(spark, path)


@contextmanager
def short_lived_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a new directory and delete it when the context exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    try:
        yield
    finally:
        fs.delete(hadoop_path, True)


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
