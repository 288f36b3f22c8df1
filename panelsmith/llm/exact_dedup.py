"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass sets two bits of one 64-bit word for each text and records which bits were set more
than once. The second pass probes those bits: a text that misses either is guaranteed to be unique
and skips the shuffle. Only the remaining candidates are shuffled and grouped by SHA-256.

The colliding bits are broadcast as dense bitmaps of bounded size. The first pass also records which
input files set each word, so the filter can be split into *slices* that each cover a subset of the
files. Regardless of the number of slices, the second pass reads each file once and does not shuffle
texts known to be unique.
"""

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    lit,
    max_by,
    pmod,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from panelsmith.llm import arrays
from panelsmith.llm.tables import store, text_bytes
from panelsmith.operators.frames import union_by_name
from panelsmith.operators.skew import look_up

BLOOM_SLICE_WORDS = 4_000_000

_ROWS_PER_WORD = 2
_N_FILE_GROUPS = 1 << 16
# Colliding bits are sparse, so several words can be folded into one without saturating it.
_BLOOM_FOLD_FACTOR = 2
_BLOOM_BLOCK_WORDS = 16

DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def find_duplicate_groups(
    docs: DataFrame, slice_words: int = BLOOM_SLICE_WORDS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row.

    Among identical texts, the one with the largest ``doc_id`` is kept. Null text is treated as
    empty. Every occurrence of a duplicate row is counted and returned. Null ids rank lowest. Long
    texts are hashed without truncation. Other columns are ignored, and empty input gives an empty
    result. ``slice_words`` limits the size of each broadcast and does not affect the result.
    """
    digests = store(docs.select("doc_id", sha2(text_bytes(), 256).alias("text_sha256")))
    unique, candidates = _split_duplicate_candidates(
        digests, col("text_sha256"), slice_words
    )
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    with_groups = look_up(
        candidates, store(groups.where("group_size > 1")), "text_sha256", "group_size"
    )
    keep_id = coalesce("keep_id", "doc_id")
    return with_groups.unionByName(unique, allowMissingColumns=True).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, slice_words: int = BLOOM_SLICE_WORDS
) -> DataFrame:
    """Return one full row per distinct text, chosen as in ``find_duplicate_groups``.

    Null and empty texts are treated as equal. Duplicate rows are returned once. All columns are
    preserved regardless of their names, and empty input gives an empty result.
    """
    unique, candidates = _split_duplicate_candidates(docs, text_bytes(), slice_words)
    rows = candidates.select(struct("*").alias("row"))
    rank = struct(col("row.doc_id"), xxhash64(col("row").cast("string")))
    groups = rows.groupBy(sha2(text_bytes("row.text"), 256))
    return unique.union(groups.agg(max_by("row", rank).alias("row")).select("row.*"))


def _split_duplicate_candidates(
    df: DataFrame, key: Column, slice_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those with a guaranteed unique key and those that may be duplicates."""
    n_words = df.count() // _ROWS_PER_WORD + 1
    key_hash = xxhash64(key)
    file_group = pmod(_partition_hash(df, key_hash), lit(_N_FILE_GROUPS)).alias("group")
    hashed = df.select(
        struct("*").alias("row"), key_hash.alias("hash"), file_group
    ).withColumns(
        {
            "word": shiftrightunsigned("hash", 12) % n_words,
            "bits": expr(
                "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(hash >> 6 & 63))"
            ),
        }
    )
    bloom = store(_find_colliding_bits(hashed).sortWithinPartitions("group"))
    group_sizes = np.zeros(_N_FILE_GROUPS, np.int64)
    for group_id, size in bloom.groupBy("group").count().collect():
        group_sizes[group_id] = size

    def probe_slice(groups: slice) -> DataFrame:
        in_slice = col("group").between(groups.start, groups.stop - 1)
        n_blocks = (
            min(slice_words, int(group_sizes[groups].sum()) // _BLOOM_FOLD_FACTOR)
            // _BLOOM_BLOCK_WORDS
            + 1
        )
        return _probe_bloom_filter(
            hashed.where(in_slice), bloom.where(in_slice), n_blocks
        )

    *leading_slices, last_slice = arrays.batch_slices(
        group_sizes, _BLOOM_FOLD_FACTOR * slice_words
    )
    # Materialize each slice's result before broadcasting the next slice.
    flagged = union_by_name(
        [
            *(store(probe_slice(groups)) for groups in leading_slices),
            probe_slice(last_slice),
        ]
    )
    return flagged.where("NOT suspect").select("row.*"), flagged.where(
        "suspect"
    ).select("row.*")


def _partition_hash(df: DataFrame, key_hash: Column) -> Column:
    """Hash each row's source file path, falling back to the key hash for non-file sources."""
    try:
        return xxhash64(df.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return key_hash


def _probe_bloom_filter(
    hashed: DataFrame, bloom: DataFrame, n_blocks: int
) -> DataFrame:
    """Fold the filter into a bitmap and flag each possibly duplicate ``row`` as ``suspect``."""
    position_cols = {
        "block": expr(f"word div {_BLOOM_BLOCK_WORDS} % {n_blocks}"),
        "lane": (col("word") % _BLOOM_BLOCK_WORDS).cast("int"),
    }
    lanes = [
        when(col("lane") == n, col("again")).otherwise(0)
        for n in range(_BLOOM_BLOCK_WORDS)
    ]
    blocks = bloom.withColumns(position_cols).groupBy("block")
    bitmap = blocks.agg(array(*map(bit_or, lanes)).alias("words"))
    is_candidate = get("words", "lane").bitwiseAND(col("bits")).eqNullSafe(col("bits"))
    joined = hashed.withColumns(position_cols).join(broadcast(bitmap), "block", "left")
    return joined.select("row", is_candidate.alias("suspect"))


def _find_colliding_bits(hashed: DataFrame) -> DataFrame:
    """Return the words with bits that multiple rows may have set, once per contributing ``group``.

    OR and XOR support map-side aggregation, and together identify the bits set an even number of
    times. If counting those bits twice accounts for the total bit count, they are exactly the
    colliding bits. Otherwise some bit was set at least three times, and every set bit in the word
    is treated as a possible collision.
    """
    words = hashed.groupBy("word").agg(
        bit_or("bits").alias("seen"),
        bit_or("bits").bitwiseXOR(bit_xor("bits")).alias("even"),
        F.sum(bit_count("bits")).alias("n_set"),
        collect_set("group").alias("groups"),
    )
    counts_match = bit_count("seen") + bit_count("even") == col("n_set")
    colliding_bits = when(counts_match, col("even")).otherwise(col("seen"))
    collisions = words.withColumn("again", colliding_bits).where("again != 0")
    return collisions.select("word", "again", explode("groups").alias("group"))
