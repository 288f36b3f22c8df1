"""Order-independent row checksums for detecting whether a sheet has changed."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, lit, md5, xxhash64


def content_digest(*fields: Column | str) -> Column:
    """Aggregate a group's rows into a 32-digit hex digest, independent of order and partitioning.

    Row hashes are summed, so each task emits one partial aggregate per group and every duplicate
    row counts. ``xxhash64`` skips nulls, so wrap nullable numeric columns in ``hashable``.
    """
    hash_sums = [
        F.sum(xxhash64(lit(seed), *fields).cast("decimal(20)")) for seed in (1, 2)
    ]
    return md5(concat_ws(" ", count("*"), *hash_sums)).alias("digest")


def hashable(value: Column) -> Column:
    """Replace null with NaN so that hashing does not skip it. Expects finite or null values."""
    return coalesce(value, lit(math.nan))
