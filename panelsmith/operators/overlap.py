"""Exact set-similarity self-join of index member lists using prefix filtering.

With each list sorted by ascending ticker frequency, two lists that meet the similarity threshold
must share a ticker in their prefixes (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection", 2008). Only those rare tickers generate candidate pairs, so a ticker in
nearly every index generates none, yet no pair is missed. Identical lists are compared only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    greatest,
    least,
    lit,
    xxhash64,
)

from panelsmith.operators.skew import (
    fan_out_join,
    build_ordered_groups,
    salted_join,
    sharded_join,
)
from panelsmith.scratch import materialize
from panelsmith.vocabulary import INDEX_KEY

_LIST_COLUMNS = ["list_id", "size", "n_copies"]

# Prevents floating-point error from making a filter too strict.
_EPSILON = 1e-9


def find_overlapping_indexes(members: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find index pairs within a market whose members have a Jaccard similarity of at least ``threshold``."""
    indexes = materialize(_group_equal_lists(members))
    distinct_lists = indexes.where(col("index_id") == col("list_id"))
    entries = materialize(
        _rank_by_frequency(
            materialize(salted_join(members, distinct_lists, INDEX_KEY, "ticker"))
        )
    )

    candidate_pairs = _count_shared_tickers(
        _generate_candidate_pairs(entries, threshold), entries
    )
    self_pairs = distinct_lists.where(col("n_copies") > 1).select(
        "market",
        *_suffix_columns(_LIST_COLUMNS, "a"),
        *_suffix_columns(_LIST_COLUMNS, "b"),
        col("size").alias("n_shared"),
    )
    union_size = col("size_a") + col("size_b") - col("n_shared")
    pairs = candidate_pairs.unionByName(self_pairs).withColumns(
        {"n_either": union_size, "overlap": col("n_shared") / union_size}
    )
    return _expand_to_indexes(pairs.where(col("overlap") >= threshold), indexes)


def _group_equal_lists(members: DataFrame) -> DataFrame:
    """Assign the same ``list_id`` to indexes with identical members, using a 128-bit fingerprint."""
    hash_parts = [bit_xor(xxhash64(lit(seed), "ticker")) for seed in (1, 2)]
    agg_exprs = count("*").alias("size"), array(*hash_parts).alias("fingerprint")
    fingerprints = materialize(members.groupBy(*INDEX_KEY).agg(*agg_exprs))
    list_key = ["market", "size", "fingerprint"]
    distinct_lists = fingerprints.groupBy(*list_key).agg(
        F.min("index_id").alias("list_id"), count("*").alias("n_copies")
    )
    return sharded_join(fingerprints, distinct_lists, list_key, ["index_id"]).select(
        *INDEX_KEY, *_LIST_COLUMNS
    )


def _rank_by_frequency(entries: DataFrame) -> DataFrame:
    """Rank each list's tickers by ascending frequency, then drop those found in only one list."""
    frequencies = entries.groupBy("market", "ticker").agg(count("*").alias("n_lists"))
    list_tickers = entries.select("market", "ticker", *_LIST_COLUMNS)
    joined = sharded_join(list_tickers, frequencies, ["market", "ticker"], ["list_id"])
    ordered = build_ordered_groups(
        joined, ["market", "list_id"], ["n_lists", "ticker"], row_key=["ticker"]
    )
    return ordered.rank("position").rows().where(col("n_lists") > 1)


def _generate_candidate_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """Generate the list pairs that pass the prefix and positional filters, with the shorter list as ``a``."""
    min_overlap_fraction = threshold / (1 + threshold)
    entries = entries.withColumn("n_left", col("size") - col("position") + 1 + _EPSILON)

    def select_prefix(side: str, min_remaining_fraction: float) -> DataFrame:
        prefix_entries = entries.where(
            col("n_left") >= min_remaining_fraction * col("size")
        )
        return prefix_entries.select(
            "market",
            "ticker",
            "n_lists",
            *_suffix_columns([*_LIST_COLUMNS, "n_left"], side),
        )

    prefix_matches = fan_out_join(
        select_prefix("a", 2 * min_overlap_fraction),
        select_prefix("b", threshold),
        ["market", "ticker"],
        size="n_lists",
        row_key="list_id_a",
    )
    is_ordered = array("size_a", "list_id_a") < array("size_b", "list_id_b")
    min_overlap = min_overlap_fraction * (col("size_a") + col("size_b"))
    candidates = prefix_matches.where(
        is_ordered & (least("n_left_a", "n_left_b") >= min_overlap)
    )
    return candidates.drop("ticker", "n_lists", "n_left_a", "n_left_b").distinct()


def _count_shared_tickers(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each candidate pair's shared tickers by semi-joining the shorter list to the longer one."""
    shorter = entries.select(
        "market", "ticker", *_suffix_columns(["list_id", "size"], "a")
    )
    longer = entries.select("market", "ticker", *_suffix_columns(["list_id"], "b"))
    lookups = fan_out_join(
        shorter, candidates, ["market", "list_id_a"], size="size_a", row_key="ticker"
    )
    shared_tickers = lookups.join(
        longer, ["market", "list_id_b", "ticker"], "left_semi"
    )
    return shared_tickers.groupBy(*candidates.columns).agg(count("*").alias("n_shared"))


def _expand_to_indexes(pairs: DataFrame, indexes: DataFrame) -> DataFrame:
    for side in "ab":
        side_indexes = indexes.select(
            "market", *_suffix_columns(["index_id", "list_id", "n_copies"], side)
        )
        join_keys = ["market", f"list_id_{side}"]
        pairs = fan_out_join(
            side_indexes,
            pairs,
            join_keys,
            size=f"n_copies_{side}",
            row_key=f"index_id_{side}",
        )
    a, b = col("index_id_a"), col("index_id_b")
    unique_pairs = pairs.where((col("list_id_a") != col("list_id_b")) | (a < b))
    return unique_pairs.select(
        "market",
        least(a, b).alias("index_a"),
        greatest(a, b).alias("index_b"),
        "n_shared",
        "n_either",
        "overlap",
    )


def _suffix_columns(columns: list[str], suffix: str) -> list[Column]:
    return [col(name).alias(f"{name}_{suffix}") for name in columns]
