"""A persistent merge-on-read table that supports batch upserts without full rewrites."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelsmith import files
from panelsmith.sources.releases import Output, Release, read_parts

_SNAPSHOT_FRACTION = 0.25


@dataclass(frozen=True)
class UpsertTable:
    """A table in a job's output directory, with an idempotent, order-independent ``merge``.

    Rewriting the table for every batch would take time proportional to its size. Instead, a batch
    publishes only its own merged ``changes``, which readers merge into the latest ``snapshot``.
    Once ``max_parts`` parts accumulate, they are compacted into a single ``backlog``, or into a new
    snapshot if they have reached a significant fraction of the table's size.

    Set ``by_run_date`` to partition by run date, for ledgers that batches read back. Set ``order``
    to sort each file by that column, which enables data skipping for filters on it.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 8
    by_run_date: bool = False
    order: str | None = None

    def output(self, spark: SparkSession, out_dir: str) -> Output:
        """Return the output that stores this table's releases."""
        return Output(spark, f"{out_dir}/{self.name}")

    def upsert(
        self, df: DataFrame, out_dir: str, **extra_tables: DataFrame
    ) -> DataFrame:
        """Upsert ``df`` and return the stored changes. ``extra_tables`` go in the same release."""
        output = self.output(df.sparkSession, out_dir)
        snapshot, deltas = _list_active_parts(output)
        with output.new_release() as release:
            changes = self._write(release, "changes", df)
            release.write_all(**extra_tables)
            deltas.append(release.path("changes"))
            if len(deltas) >= self.max_parts:
                self._compact(release, snapshot, deltas)
        return changes

    def read(
        self, spark: SparkSession, out_dir: str, run_dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the current table. ``run_dates`` selects partitions of a ``by_run_date`` table."""
        return self.merge(self.versions(spark, out_dir, run_dates))

    def versions(
        self, spark: SparkSession, out_dir: str, run_dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the stored rows without merging, for callers that tolerate superseded versions."""
        snapshot, deltas = _list_active_parts(self.output(spark, out_dir))
        parts = snapshot + deltas
        if run_dates is not None:
            partition_dirs = (
                f"{part}/day={day}" for part in parts for day in run_dates
            )
            parts = [path for path in partition_dirs if files.exists(spark, path)]
        return read_parts(spark, parts, self.schema)

    def n_versions(self, spark: SparkSession, out_dir: str) -> int:
        """Return the row count of ``versions`` from release metadata, without scanning the data."""
        output = self.output(spark, out_dir)
        snapshot, deltas = _list_active_parts(output)
        uncounted, n_rows = {*snapshot, *deltas}, 0
        for release in output.newest_first():
            for name, metrics in release.counts().items():
                if release.path(name) in uncounted:
                    uncounted.remove(release.path(name))
                    n_rows += metrics["n_rows"]
            if not uncounted:
                break
        return n_rows

    def _write(self, release: Release, name: str, df: DataFrame) -> DataFrame:
        merged_df = self.merge(df)
        if self.order:
            merged_df = merged_df.sortWithinPartitions(self.order)
        if not self.by_run_date:
            return release.write(name, merged_df)
        dated_df = merged_df.withColumn("day", col("run_date").cast("string"))
        return release.write(name, dated_df, ["day"]).drop("day")

    def _compact(
        self, release: Release, snapshot: list[str], deltas: list[str]
    ) -> None:
        def total_size(paths: list[str]) -> int:
            return sum(files.size(release.spark, path) for path in paths)

        needs_snapshot = total_size(deltas) >= _SNAPSHOT_FRACTION * total_size(snapshot)
        name, parts = (
            ("snapshot", snapshot + deltas) if needs_snapshot else ("backlog", deltas)
        )
        self._write(release, name, read_parts(release.spark, parts, self.schema))


def _list_active_parts(output: Output) -> tuple[list[str], list[str]]:
    """Return the paths of the latest snapshot, if any, and of the deltas with all later changes."""
    deltas, found_backlog = [], False
    for release in output.newest_first():
        if release.has("snapshot"):
            return [release.path("snapshot")], deltas
        if not found_backlog:
            found_backlog = release.has("backlog")
            deltas.append(release.path("backlog" if found_backlog else "changes"))
    return [], deltas
