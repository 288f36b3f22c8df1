"""Versioned job outputs, stored as numbered releases.

A job writes all its tables to a new directory such as ``release-000007`` and then commits it with
a marker file. Readers only use published releases, so they never see partial output, a failed job
leaves the previous release active, and nothing is ever overwritten. Each output directory supports
one writer at a time.

Row counts are collected during the write, without an extra pass. Each release records these counts,
and a job can refuse to publish a release whose tables are inconsistent.
"""

import json
import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, zeroifnull
from pyspark.sql.types import StructType

from panelsmith import files
from panelsmith.scratch import new_output_path
from panelsmith.session import run_concurrently
from panelsmith.sources.buckets import Buckets
from panelsmith.sources.landing import empty_table

_log = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_PUBLISHED"
_COUNTS_FILE = "_COUNTS"
_RELEASE_FOLDER_PATTERN = re.compile(r"release-([0-9]{6,})")
_TABLE_PATH_PATTERN = rf".*/{_RELEASE_FOLDER_PATTERN.pattern}/([^/]+)/"


class InconsistentReleaseError(RuntimeError):
    """Raised before publishing when a job's written and reported counts do not match."""


class CorruptReleaseError(RuntimeError):
    """Raised when a published table no longer contains the rows that were written to it."""


@dataclass(frozen=True)
class Release:
    """The tables written by a single job run."""

    spark: SparkSession
    root: str
    number: int
    observed: dict[str, Observation] = field(
        default_factory=dict, compare=False, repr=False
    )

    def path(self, name: str) -> str:
        """Return the path of a table in this release."""
        return f"{self.root}/release-{self.number:06d}/{name}"

    def has(self, name: str) -> bool:
        """Return whether this release contains the named table."""
        return files.exists(self.spark, self.path(name))

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
    ) -> DataFrame:
        """Read a table from this release. Partition columns must be non-null strings."""
        reader = self.spark.read.option("ignoreCorruptFiles", False)
        if schema is None:
            return reader.parquet(self.path(name))
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if buckets:
            df = buckets.read(
                self.spark, self._address(name), schema.toNullable().toDDL()
            )
        else:
            df = reader.schema(schema).parquet(self.path(name))
        if not partition_by:
            return df
        # Partition paths cannot represent an empty string, so Spark reads it back as null.
        return df.fillna("", list(partition_by)).select(*schema.names)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
        **metrics: Column,
    ) -> DataFrame:
        """Write a table, recording ``n_rows`` and any extra metrics, and return the stored copy."""
        observation = Observation()
        metric_cols = [zeroifnull(metric).alias(key) for key, metric in metrics.items()]
        observed_df = df.observe(
            observation, F.count("*").alias("n_rows"), *metric_cols
        )
        writer = observed_df.write.partitionBy(*partition_by)
        if buckets:
            buckets.write(self.spark, writer, self._address(name))
        else:
            writer.parquet(self.path(name))
        self.observed[name] = observation
        return self.read(name, df.schema, partition_by, buckets)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently and return the stored copies."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return run_concurrently(self.spark, *writes)

    def count(self, name: str, metric: str = "n_rows") -> int:
        """Return a metric that was recorded when the table was written."""
        counts = (
            self.observed[name].get if name in self.observed else self.counts()[name]
        )
        return counts[metric]

    def counts(self) -> dict[str, dict[str, int]]:
        """Return the metrics recorded for a published release, keyed by table name."""
        return json.loads(files.read_text(self.spark, self.path(_COUNTS_FILE)))

    def verify(self, description: str, n_written: int, n_reported: int) -> None:
        """Raise if the written and reported counts differ, which prevents publishing."""
        if n_written != n_reported:
            raise InconsistentReleaseError(
                f"{self.path('')} holds {n_written} {description} but reports {n_reported}"
            )

    def _address(self, name: str) -> str:
        """Return a fully qualified path, as the catalog resolves relative ones in the warehouse."""
        return files.address(self.spark, self.path(name))


class Output:
    """A job's output directory. Defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_output_path(spark)

    def is_at(self, path: str | None) -> bool:
        """Return whether ``path`` resolves to this output directory."""
        qualify_path = partial(files.address, self.spark)
        return bool(path) and qualify_path(path) == qualify_path(self.root)

    def newest_first(self) -> Iterator[Release]:
        """Iterate lazily over the published releases, newest first."""
        return (
            release
            for release in reversed(self._started())
            if release.has(_PUBLISHED_MARKER)
        )

    def releases(self) -> list[Release]:
        """Return the published releases, oldest first."""
        return list(self.newest_first())[::-1]

    def latest(self) -> Release:
        """Return the latest published release."""
        for release in self.newest_first():
            return release
        raise FileNotFoundError(f"Nothing is published in {self.root}")

    def last(self, name: str, schema: str) -> DataFrame:
        """Return the latest published version of a table, or an empty DataFrame if none exists."""
        release = next(
            (release for release in self.newest_first() if release.has(name)), None
        )
        return (
            release.read(name, schema) if release else empty_table(self.spark, schema)
        )

    def history(self, name: str, schema: str) -> DataFrame:
        """Return the union of a table's rows across all published releases."""
        paths = [
            release.path(name)
            for release in self.releases()
            if name in release.counts()
        ]
        return read_parts(self.spark, paths, schema)

    def recount(self) -> DataFrame:
        """Return recorded (``n_written``) and actual (``n_found``) row counts per release and table.

        All tables are counted in a single scan that reads only the Parquet footers.
        """
        recorded, paths = [], []
        for release in self.releases():
            counts = release.counts()
            recorded += [
                (release.number, name, counts[name]["n_rows"]) for name in counts
            ]
            paths += [release.path(name) for name in counts if release.has(name)]
        expected_df = self.spark.createDataFrame(
            recorded, "release int, table string, n_written long"
        )
        if not paths:
            return expected_df.withColumn("n_found", lit(0).cast("long"))
        file = col("_metadata.file_path").alias("file")
        file_counts = read_parts(self.spark, paths, "_unread int").groupBy(file).count()
        number, table = (
            regexp_extract("file", _TABLE_PATH_PATTERN, group) for group in (1, 2)
        )
        by_table = file_counts.groupBy(
            number.cast("int").alias("release"), table.alias("table")
        )
        actual_df = by_table.agg(F.sum("count").alias("n_found"))
        return expected_df.join(actual_df, ["release", "table"], "left").fillna(
            0, ["n_found"]
        )

    def named_by(self, df: DataFrame) -> list[Release]:
        """Return the releases referenced by the ``release`` column, oldest first."""
        numbers = sorted(
            number for (number,) in df.select("release").distinct().collect()
        )
        return [Release(self.spark, self.root, number) for number in numbers]

    @contextmanager
    def new_release(self) -> Iterator[Release]:
        """Start a release and publish it if the block exits without an error."""
        existing = self._started()
        release = Release(
            self.spark, self.root, existing[-1].number + 1 if existing else 1
        )
        yield release
        counts = {
            name: observation.get for name, observation in release.observed.items()
        }
        counts_json = json.dumps(counts, indent=1, sort_keys=True)
        files.write_bytes(self.spark, release.path(_COUNTS_FILE), counts_json.encode())
        files.create_marker(self.spark, release.path(_PUBLISHED_MARKER))
        _log.info("Published %s with %s", release.path(""), counts)

    def publish(self, **tables: DataFrame) -> DataFrame:
        """Publish tables atomically as the latest release and return the first stored table."""
        with self.new_release() as release:
            return release.write_all(**tables)[0]

    def _started(self) -> list[Release]:
        matches = map(
            _RELEASE_FOLDER_PATTERN.fullmatch, files.children(self.spark, self.root)
        )
        numbers = sorted(int(match[1]) for match in matches if match)
        return [Release(self.spark, self.root, number) for number in numbers]


def read_parts(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read zero or more Parquet tables with the same schema into one DataFrame."""
    if not paths:
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).options(
        ignoreCorruptFiles=False, recursiveFileLookup=True
    )
    return reader.parquet(*paths)
