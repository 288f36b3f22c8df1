"""Bloom filtering of a scan by key, without shuffling its rows.

A semi-join would shuffle every page once there are too many keys to broadcast. A split-block
Bloom filter (Putze, Sanders and Singler, 2007) takes two bytes per key: one hash picks a block of
eight words and another sets one bit in each. The false positive rate is about 0.1%.
"""

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from panelsmith.operators.frames import union_by_name
from panelsmith.scratch import materialize

FILTER_KEYS_SETTING = "spark.panelsmith.filterKeys"
_DEFAULT_FILTER_KEYS = 16_000_000

_KEYS_PER_BLOCK = 32
# Maps each word column of a block to the SQL expression for a key's bit in that word.
_BITS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_bits, {6 * n}) & 63))"
    for n in range(8)
}


class KeyFilter:
    """A Bloom filter over a DataFrame of keys, which may contain duplicates.

    Pass ``n_keys``, a known upper bound on the number of distinct keys, to skip counting them.
    """

    def __init__(self, keys: DataFrame, n_keys: int | None = None):
        self.keys, self._n_keys = keys, n_keys
        setting = keys.sparkSession.conf.get(
            FILTER_KEYS_SETTING, str(_DEFAULT_FILTER_KEYS)
        )
        self.max_keys = int(setting)

    @cached_property
    def n_keys(self) -> int:
        """The approximate number of distinct keys."""
        if self._n_keys is not None:
            return self._n_keys
        return self.keys.agg(
            approx_count_distinct(xxhash64(*self.keys.columns))
        ).first()[0]

    def thin(self, df: DataFrame) -> DataFrame:
        """Filter any DataFrame by key. The false positive rate rises beyond ``max_keys`` keys."""
        return _apply_bloom_filter(df, self.keys, min(self.n_keys, self.max_keys))

    def sift(self, scan: DataFrame, n_readers: int = 1) -> DataFrame:
        """Filter a file scan by key, with very few false positives.

        No broadcast filter is sized for more than ``max_keys``. With more keys, the files are
        processed in sequential groups, each with a filter of only the matching keys it contains.
        Finding those shuffles only the key columns, and the other columns are still read only once.

        ``n_readers`` tasks read each split and divide its keys between them, which adds parallelism
        for small files that are expensive to process.
        """
        if self.n_keys <= self.max_keys:
            return self.thin(_split_across_readers(scan, self.keys.columns, n_readers))
        n_groups = math.ceil(self.n_keys / self.max_keys)
        key_cols = self.keys.columns
        file_group = pmod(xxhash64("_metadata.file_path"), lit(n_groups))
        scan_keys = scan.select(*key_cols, file_group.alias("_group")).distinct()
        matched_keys = scan_keys.join(self.keys.distinct(), key_cols, "left_semi")
        matched_keys = materialize(matched_keys.sortWithinPartitions("_group"))

        def filter_group(group_id: int) -> DataFrame:
            keys = matched_keys.where(col("_group") == group_id).drop("_group")
            return materialize(
                _apply_bloom_filter(
                    scan.where(file_group == group_id), keys, self.max_keys
                )
            )

        return union_by_name(map(filter_group, range(n_groups)))


def _split_across_readers(
    scan: DataFrame, keys: list[str], n_readers: int
) -> DataFrame:
    if n_readers <= 1:
        return scan
    bucket = pmod(F.hash(*keys), lit(n_readers))
    return union_by_name(
        scan.where(bucket == reader_id) for reader_id in range(n_readers)
    )


def _apply_bloom_filter(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    n_blocks = max(1, math.ceil(n_keys / _KEYS_PER_BLOCK))
    hashes = {
        "_block": pmod(xxhash64(*keys.columns), lit(n_blocks)),
        "_bits": xxhash64(lit(1), *keys.columns),
    }
    word_aggs = [expr(f"bit_or({bit}) AS {word}") for word, bit in _BITS.items()]
    blocks = keys.withColumns(hashes).groupBy("_block").agg(*word_aggs)
    all_bits_set = " AND ".join(f"({word} & {bit}) != 0" for word, bit in _BITS.items())
    probed = df.withColumns(hashes).join(broadcast(blocks), "_block")
    return probed.where(all_bits_set).select(*df.columns)
