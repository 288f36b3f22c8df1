"""Pack document pieces into as few training sequences as possible.

Spark builds a histogram of piece lengths, and ``packing_plan`` assigns a position to the n-th piece
of each length. Spark then ranks the pieces within each length and joins them to the plan.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from panelsmith.llm.packing_plan import N_GROUPS, Placement, plan_packing
from panelsmith.llm.tables import store
from panelsmith.operators.skew import slice_rows

_MIN_SHARDS = 1000


def pack_pieces(
    pieces: DataFrame, capacity: int, n_groups: int = N_GROUPS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row is placed,
    including duplicates and rows with null ids. Existing ``sequence_id`` and ``offset`` columns are
    replaced; other columns are preserved. Empty input gives an empty result. Raises ``ValueError``
    if a length is null or outside 1 to ``capacity``.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    placements = np.array(
        plan_packing(histogram, capacity, n_groups).placements, np.int64
    )
    columns = placements.reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )

    # Shard frequent lengths to avoid skew. Each shard's ranks continue from the previous shard's.
    rows_per_shard = min(
        slice_rows(pieces.sparkSession), sum(histogram.values()) // _MIN_SHARDS + 1
    )
    shard_counts = ",".join(
        str(histogram.get(length, 0) // rows_per_shard + 1)
        for length in range(capacity + 1)
    )
    shard_id = pmod(
        xxhash64("doc_id", "piece"), expr(f"array({shard_counts})[int(length)]")
    )
    sharded = pieces.select("length", shard_id.alias("share"), struct("*").alias("row"))
    shard_window = Window.partitionBy("length", "share").orderBy(
        "row.doc_id", "row.piece"
    )
    numbered = sharded.withColumn("number", row_number().over(shard_window) - 1)

    shard_placements = _placements_by_shard(sharded, plan)
    rank_in_placement = col("n_before") + col("number") - col("first_rank")
    is_in_placement = rank_in_placement.between(0, col("n_pieces") - 1)
    placed = numbered.join(shard_placements, ["length", "share"]).where(is_in_placement)
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_placement, col("per_sequence")
    )
    offset = col("first_offset") + rank_in_placement % col("per_sequence") * col(
        "length"
    )
    return placed.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the position of each piece.

    A sequence never exceeds its capacity, regardless of document length. Duplicate pieces are
    retained. Other columns are ignored, and empty input gives an empty result.
    """
    sorted_parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _placements_by_shard(sharded: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each shard's starting rank within its length, and the placements it overlaps."""
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    shards = (
        sharded.groupBy("length", "share")
        .count()
        .withColumn("n_before", running_total - col("count"))
    )
    overlap_condition = (
        "first_rank < n_before + count AND n_before < first_rank + n_pieces"
    )
    return shards.join(broadcast(plan), "length").where(overlap_condition).drop("count")
