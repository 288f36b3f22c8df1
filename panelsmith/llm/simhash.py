"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

A fingerprint is split into segments, each with a search radius, such that two fingerprints within
the maximum distance are within the radius in at least one segment. Each segment has an index of
the distinct fingerprints. Probing the small Hamming ball around a segment's value and verifying
the full distance of each candidate therefore finds every near-duplicate pair.

The indexes are partitioned across tasks by the segment's leading bits, which identify a *cell*.
Spark enumerates the part of the ball that flips those bits, and each task enumerates the rest.
"""

import math
from functools import reduce
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from panelsmith.llm.arrays import concat_ranges, batch_slices
from panelsmith.llm.components import UnionFind, with_component_ids
from panelsmith.llm.tables import repartition_and_group, store, text_bytes
from panelsmith.operators.skew import look_up

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TILE_ROWS = 8192

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_MATCHES_PER_BATCH = 1 << 19
_PROBES_PER_MEMBER = 32
_PROBES_PER_TASK = 500_000


class _Segment(NamedTuple):
    """A fingerprint bit range starting at ``shift``: ``key_bits`` low bits, then ``cell_bits``."""

    shift: int
    key_bits: int
    cell_bits: int
    radius: int


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of UTF-8 bytes, as a signed long.

    A bit is set if it is set in the XXH64 of over half the shingles. Text is ASCII-lowercased and
    split on ASCII whitespace. Text with too few words is one shingle; with no words it gives zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(buffer, "<i8"))

    return compute_fingerprints(text)


def near_copy_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (smallest connected id) per row.

    Fingerprints are linked if at most ``max_distance`` bits differ. Null and empty texts have
    fingerprint zero and are linked as usual. Duplicate rows and ids are preserved, and each row is
    fingerprinted on its own full text. Rows with a null id are linked but never supply the
    component id. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints_df = docs_df.select(
        "doc_id", simhash(text_bytes(), shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(fingerprints_df, max_distance, tile_rows)


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster rows like ``near_copy_groups``, using a precomputed ``fingerprint`` column."""
    fingerprints_df = store(
        fingerprints_df.select("doc_id", col("fingerprint").alias("node"))
    )
    nodes_df = store(
        fingerprints_df.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
        )
    )
    components_df = with_component_ids(
        nodes_df, _find_spanning_links(nodes_df, max_distance, tile_rows)
    )
    duplicates_df = store(
        components_df.where("n_rows > 1 OR NOT component_id <=> first_id")
    )
    return look_up(fingerprints_df, duplicates_df, "node", "n_rows").select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group found by ``near_copy_groups``.

    Ties on id are broken by a hash of the text, and duplicate rows are kept once.
    All input columns are preserved, regardless of their names.
    """
    key_cols = [
        isnull("doc_id").alias("unnamed"),
        zeroifnull("doc_id").alias("id"),
        xxhash64(text_bytes()).alias("text_hash"),
    ]
    fingerprint = simhash(text_bytes(), shingle_words).alias("fingerprint")
    fingerprints_df = docs_df.select(struct(*key_cols).alias("doc_id"), fingerprint)
    canonical_df = cluster_fingerprints(fingerprints_df, max_distance).where(
        "doc_id = component_id"
    )
    canonical_keys_df = canonical_df.select("doc_id.*").distinct()
    retained_df = docs_df.select(*key_cols, struct("*").alias("row")).join(
        canonical_keys_df, canonical_keys_df.columns
    )
    return retained_df.dropDuplicates(canonical_keys_df.columns).select("row.*")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _find_spanning_links(
    nodes_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Find enough edges to connect all distinct fingerprints that are within ``max_distance``."""
    n_nodes = nodes_df.count()
    segments = _plan_segments(n_nodes, max_distance, tile_rows)
    probes_df = _generate_probes(nodes_df, segments)

    # Split each skewed cell into a grid of tiles where every probe-member pair shares one tile.
    skewed_cells_df = (
        probes_df.groupBy("cell")
        .agg(
            ceil(count_if(col("spent") == 0) / tile_rows).alias("n_columns"),
            ceil(count("*") / (_PROBES_PER_MEMBER * tile_rows)).alias("n_lines"),
        )
        .where("n_columns > 1 OR n_lines > 1")
    )
    probes_with_grid_df = look_up(probes_df, store(skewed_cells_df), "cell", "n_lines")
    n_grid_cols = greatest("n_columns", lit(1))
    n_grid_rows = greatest("n_lines", lit(1))
    grid_col = pmod(xxhash64("node"), n_grid_cols)
    grid_row = pmod(F.hash("node"), n_grid_rows)
    probe_tiles = sequence(grid_row * n_grid_cols, (grid_row + 1) * n_grid_cols - 1)
    member_tiles = sequence(grid_col, n_grid_rows * n_grid_cols - 1, n_grid_cols)
    is_own_cell = col("spent") == 0
    tiles = when(is_own_cell, array_union(probe_tiles, member_tiles)).otherwise(
        probe_tiles
    )
    is_member = is_own_cell & (col("tile") % n_grid_cols == grid_col)
    tiled_df = probes_with_grid_df.withColumn("tile", explode(tiles)).select(
        "cell", "tile", "node", "spent", is_member.alias("is_member")
    )
    n_probes = (
        n_nodes
        * sum(len(_hamming_ball_masks(s.cell_bits, s.radius)) + 1 for s in segments)
        // 2
    )
    n_tasks = n_probes // _PROBES_PER_TASK
    return repartition_and_group(tiled_df, n_tasks, "cell", "tile").applyInArrow(
        lambda tile: _search_tile(segments, max_distance, tile), "node long, other long"
    )


def _plan_segments(n_nodes: int, max_distance: int, tile_rows: int) -> list[_Segment]:
    """Choose the split with the fewest lookups and false positives. All find the same pairs."""

    def build_segments(n_segments: int) -> list[_Segment]:
        bounds = [64 * i // n_segments for i in range(n_segments + 1)]
        segments = []
        for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
            cell_bits = min(high - low, (2 * n_nodes // tile_rows).bit_length())
            radius = max(0, (max_distance + 1 + i) // n_segments - 1)
            segments.append(_Segment(low, high - low - cell_bits, cell_bits, radius))
        return segments

    def estimate_cost(segment: _Segment) -> float:
        width = segment.key_bits + segment.cell_bits
        n_lookups = sum(
            math.comb(width, n_flips) for n_flips in range(segment.radius + 1)
        )
        return n_lookups * (1 + n_nodes / 2**width)

    candidate_plans = map(build_segments, range(2, max(2, max_distance // 2 + 1) + 1))
    return min(candidate_plans, key=lambda segments: sum(map(estimate_cost, segments)))


def _hamming_ball_masks(n_bits: int, radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of the lowest ``n_bits`` bits."""
    combos_by_size = (
        combinations(range(n_bits), n_flips) for n_flips in range(radius + 1)
    )
    return [
        sum(1 << bit for bit in bits) for combos in combos_by_size for bits in combos
    ]


def _generate_probes(nodes_df: DataFrame, segments: list[_Segment]) -> DataFrame:
    """List the cells each fingerprint probes, with the number of flipped cell bits in ``spent``.

    Edges are undirected, so for any two cells only the higher one probes the lower.
    """
    probe_dfs = []
    for segment_index, segment in enumerate(segments):
        leading_bits = shiftrightunsigned("node", segment.shift + segment.key_bits)
        own_cell = leading_bits.bitwiseAND((1 << segment.cell_bits) - 1)
        cell = own_cell.bitwiseXOR(col("mask"))
        masks = lit(_hamming_ball_masks(segment.cell_bits, segment.radius)).cast(
            "array<long>"
        )
        exploded_df = nodes_df.select("node", explode(masks).alias("mask")).where(
            cell <= own_cell
        )
        probe_dfs.append(
            exploded_df.select(
                cell * len(segments) + segment_index, "node", bit_count("mask")
            )
        )
    return reduce(DataFrame.union, probe_dfs).toDF("cell", "node", "spent")


def _search_tile(
    segments: list[_Segment], max_distance: int, tile: pa.Table
) -> pa.Table:
    """Probe the tile's index with each fingerprint's Hamming ball and verify the candidates."""
    segment = segments[tile["cell"][0].as_py() % len(segments)]
    nodes = tile["node"].to_numpy()
    cell_distances = tile["spent"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    keys = fingerprints >> segment.shift & (1 << segment.key_bits) - 1
    members = np.flatnonzero(tile["is_member"].to_numpy())
    members = members[np.argsort(keys[members])]
    sorted_keys = keys[members]
    union_find = UnionFind(len(nodes))
    for mask in _hamming_ball_masks(segment.key_bits, segment.radius):
        probes = np.flatnonzero(cell_distances + mask.bit_count() <= segment.radius)
        probe_keys = keys[probes] ^ mask
        match_starts = np.searchsorted(sorted_keys, probe_keys)
        n_matches = np.searchsorted(sorted_keys, probe_keys, "right") - match_starts
        for batch_slice in batch_slices(n_matches, _MATCHES_PER_BATCH):
            left = np.repeat(probes[batch_slice], n_matches[batch_slice])
            right = members[
                concat_ranges(match_starts[batch_slice], n_matches[batch_slice])
            ]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            union_find.link(left[is_match], right[is_match])
    is_non_root = nodes != nodes[union_find.root]
    return pa.table(
        {"node": nodes[is_non_root], "other": nodes[union_find.root[is_non_root]]}
    )
