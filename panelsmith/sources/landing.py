"""Input tables in the landing zone and their declared schemas."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_substr

from panelsmith import files

_MAX_READERS_PER_SPLIT = 8
_RESPONSE_SCHEMA = "http_status int, body string"

SCHEMAS = {
    "symbol_pages": f"index_id bigint, run_date date, {_RESPONSE_SCHEMA}",
    "listing_pages": f"index_id bigint, run_date date, page_no int, {_RESPONSE_SCHEMA}",
    "profile_pages": f"ticker string, run_date date, {_RESPONSE_SCHEMA}",
    "summary_pages": f"ticker string, run_date date, {_RESPONSE_SCHEMA}",
    "chart_pages": f"ticker string, run_date date, {_RESPONSE_SCHEMA}",
    "code_cache": "index_id bigint, code string",
    "statement_lines": (
        "line_id bigint, ticker string, run_date date, freq string, stmt string, item string, "
        "cells array<struct<heading: string, raw_value: string>>"
    ),
    "price_bars": (
        "bar_id bigint, ticker string, ts_utc timestamp_ntz, offset_min int, open_px double, "
        "high_px double, low_px double, close_px double, volume bigint"
    ),
    "share_counts": "count_id bigint, ticker string, observed_at string, shares double",
    "vendor_errors": (
        "error_id bigint, ticker string, run_date date, request_no int, message string"
    ),
    "stored_cells": (
        "cell_id bigint, market string, index_id bigint, metric string, freq string, "
        "ticker string, period_label string, cell_value double"
    ),
    "corporate_actions": "action_id bigint, ticker string, effective_date date, split_ratio double",
    "cell_dates": "cell_id bigint, recorded_on date",
    "cell_corrections": (
        "correction_id bigint, market string, index_id bigint, metric string, freq string, "
        "ticker string, period_label string, new_value double, review_status string, reason string"
    ),
}

# Tables that a deployment may omit. Any other missing table fails the job.
OPTIONAL_TABLES = {
    "cell_dates",
    "code_cache",
    "corporate_actions",
    "price_bars",
    "profile_pages",
    "share_counts",
    "stored_cells",
    "vendor_errors",
}


@dataclass(frozen=True)
class Landing:
    """A landing zone that stores each input table as a ``<table>.parquet`` file or directory."""

    spark: SparkSession
    root: str
    run_dates: tuple[date, ...] | None = None

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{table}.parquet"

    def on(self, run_dates: Iterable[date]) -> "Landing":
        """Return a copy filtered to the given run dates. The filter is pushed down to the scans."""
        return replace(self, run_dates=tuple(run_dates))

    def read(self, table: str, path: str | None = None) -> DataFrame:
        """Read a table with its declared schema, from ``path`` if given. Fails on corrupt files."""
        path = path or self.path(table)
        if table in OPTIONAL_TABLES and not files.exists(self.spark, path):
            return empty_table(self.spark, SCHEMAS[table])
        reader = self.spark.read.schema(SCHEMAS[table]).option(
            "ignoreCorruptFiles", False
        )
        df = reader.parquet(path)
        if self.run_dates is not None and "run_date" in df.columns:
            return df.where(col("run_date").isin(list(self.run_dates)))
        return df

    def spread(self, table: str) -> DataFrame:
        """Read a table that is expensive to parse, repartitioning a small scan across all cores."""
        return repartition_small_scan(self.read(table))

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a table's files as a stream, in arrival order."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        path = self.path(table)
        if files.is_file(self.spark, path):
            # The file stream source needs a directory unless given a glob, which can match a file.
            path = self.path("{" + table + "}")
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def cached_codes(self) -> DataFrame:
        """Read the KR fallback member lists from both the table and the CSV files."""
        codes_df = self.read("code_cache")
        csv_dir = f"{self.root}/code_cache"
        if not files.exists(self.spark, csv_dir):
            return codes_df
        return codes_df.unionByName(read_code_files(self.spark, csv_dir))


def read_code_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read member lists stored as ``<index_id>.csv`` with a single string column, ``Code``."""
    raw_df = spark.read.csv(
        directory,
        schema="Code string",
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
    )
    index_id = regexp_substr(col("_metadata.file_name"), lit(r"\A-?[0-9]+(?=\.csv\z)"))
    codes_df = raw_df.select(
        index_id.try_cast("bigint").alias("index_id"), col("Code").alias("code")
    )
    return codes_df.where(col("index_id").isNotNull())


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has far fewer splits than there are cores.

    Pages compress about 20x, so even a small file can be expensive to parse. A large table already
    has enough splits and is parsed by the tasks that read it, without a shuffle.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 2 * scan.rdd.getNumPartitions() <= cores else scan


def readers_per_split(scan: DataFrame) -> int:
    """Return how many tasks can share each split of a scan, given the available cores."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return max(
        1, min(_MAX_READERS_PER_SPLIT, cores // max(1, scan.rdd.getNumPartitions()))
    )
