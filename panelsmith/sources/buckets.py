"""Parquet tables bucketed by a hash of key columns, so that joins can avoid a shuffle.

Spark reads a table's bucket spec from the catalog. The table is registered there as an external
table only while it is written or opened, and the spec is saved in its directory for later sessions.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from panelsmith import files

_BUCKET_LAYOUT_FILE = "_BUCKETS"
# Spark does not treat a single partition as hash-partitioned.
_MIN_BUCKETS = 2
_MIN_ROWS_PER_BUCKET = 50_000
# A single task joins, groups and sorts an entire bucket, using about 600 bytes of memory per row.
_MAX_ROWS_PER_BUCKET = 600_000
_MAX_GROWTH_FACTOR = 2


@dataclass(frozen=True)
class Buckets:
    """A bucket spec: rows are hash-partitioned by ``keys`` into ``count`` buckets."""

    keys: list[str]
    count: int

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "Buckets":
        """Load the bucket spec that a table was written with."""
        return cls(
            **json.loads(files.read_text(spark, f"{path}/{_BUCKET_LAYOUT_FILE}"))
        )

    @classmethod
    def for_rows(
        cls,
        spark: SparkSession,
        keys: Sequence[str],
        n_rows: int,
        previous: "Buckets | None" = None,
    ) -> "Buckets":
        """Size buckets to fit one task each, reusing ``previous`` until it is far too small."""
        required_buckets = math.ceil(n_rows / _MAX_ROWS_PER_BUCKET)
        if previous and required_buckets <= _MAX_GROWTH_FACTOR * previous.count:
            return previous
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_rows / _MIN_ROWS_PER_BUCKET),
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            list(keys),
            min(max(_MIN_BUCKETS, required_buckets, parallelism), max_buckets),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows to match the partitioning of the bucketed table."""
        return self.mark(df.repartition(self.count, *self.keys))

    def mark(self, df: DataFrame) -> DataFrame:
        """Re-alias the key columns, which Spark needs to preserve partitioning across a union."""
        aliased_keys = {
            key: col(key).alias(key, metadata={"buckets": self.count})
            for key in self.keys
        }
        return df.select(*[aliased_keys.get(name, name) for name in df.columns])

    def write(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write rows already repartitioned by ``deal``, one file per bucket and directory."""
        with _temp_table_name(spark) as table_name:
            writer.bucketBy(self.count, *self.keys).saveAsTable(
                table_name, format="parquet", path=path
            )
        files.write_bytes(
            spark, f"{path}/{_BUCKET_LAYOUT_FILE}", json.dumps(asdict(self)).encode()
        )

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a bucketed table with one partition per bucket."""
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet "
                f"OPTIONS (ignoreCorruptFiles false) {bucket_clause} LOCATION :path",
                args={"path": path},
            )
            return self.mark(spark.table(table_name))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Dropping an external table does not affect its files or existing query plans.
    """
    table_name = f"panelsmith_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
