"""Approximate nearest-neighbour search using shifted Z-order curves.

Points that are close in space are usually close on a space-filling curve. Each market and year is
sorted along the curve and split into blocks of bounded size, which tasks search exhaustively. A
true neighbour is missed only if a block boundary separates it on every shifted curve (Liao,
Lopez and Leutenegger, "High Dimensional Similarity Search With Space Filling Curves", 2001). The
cost is linear in the number of points, regardless of their distribution.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    lit,
    row_number,
    shiftleft,
    when,
)

from panelsmith.models.points import AXES
from panelsmith.operators.skew import build_ordered_groups
from panelsmith.scratch import materialize
from panelsmith.vocabulary import COMPANY_YEAR_KEY, MARKET_YEAR_KEY

_PAIRS_SCHEMA = "market string, period_label string, ticker string, peer_ticker string, distance double"
_SHIFTS = [0.0, 0.2, 0.4]
_AXIS_BITS = 15

# Shifts and masks that move bit i of a 16-bit number to bit 4i.
_BIT_INTERLEAVE_STEPS = [
    (24, 0x000000FF000000FF),
    (12, 0x000F000F000F000F),
    (6, 0x0303030303030303),
    (3, 0x1111111111111111),
]


def find_nearest_peers(
    points: DataFrame, n_peers: int = 5, block_size: int = 1024
) -> DataFrame:
    """Find each point's nearest neighbours per market and year; exact up to ``block_size`` points."""
    n_blocks = ceil(col("n_points") / block_size)
    shifts = when(n_blocks > 1, lit(_SHIFTS)).otherwise(lit(_SHIFTS[:1]))
    with_z_order = _with_z_order_key(
        materialize(points).withColumn("shift", explode(shifts))
    )
    curve_cols = [*MARKET_YEAR_KEY, "shift"]
    ranked = build_ordered_groups(
        with_z_order, curve_cols, ["curve_key", "ticker"], row_key=["ticker"]
    ).rank("position")
    block = floor((col("position") - 1) * n_blocks / col("n_points"))
    block_pairs = _search_blocks(
        ranked.rows().withColumn("block", block), [*curve_cols, "block"], n_peers
    )

    candidates = block_pairs.repartition(*COMPANY_YEAR_KEY).distinct()
    distance_window = Window.partitionBy(*COMPANY_YEAR_KEY).orderBy(
        "distance", "peer_ticker"
    )
    peer_no = row_number().over(distance_window).alias("peer_no")
    ranked_peers = candidates.select(
        *COMPANY_YEAR_KEY, peer_no, "peer_ticker", "distance"
    )
    return ranked_peers.where(col("peer_no") <= n_peers)


def _with_z_order_key(points: DataFrame) -> DataFrame:
    """Add ``curve_key``, which interleaves the bits of the shifted coordinates."""
    bit_cols = {f"{axis}_bits": axis for axis in AXES}
    scale = 2 ** (_AXIS_BITS - 1)
    points = points.withColumns(
        {
            name: floor((col(axis) + col("shift")) * scale)
            for name, axis in bit_cols.items()
        }
    )
    for bit_shift, mask in _BIT_INTERLEAVE_STEPS:
        points = points.withColumns(
            {
                name: expr(f"({name} | shiftleft({name}, {bit_shift})) & {mask}")
                for name in bit_cols
            }
        )
    key = sum(shiftleft(name, offset) for offset, name in enumerate(bit_cols))
    return points.withColumn("curve_key", key).drop(*bit_cols)


def _search_blocks(points: DataFrame, block_cols: list[str], n_peers: int) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        # Sort so that ties between equidistant peers break deterministically on task retries.
        block = block.sort_by("ticker")
        coords = np.column_stack([block[axis].to_numpy() for axis in AXES])
        k = min(n_peers, len(coords) - 1)
        distance_scores = (coords**2).sum(axis=1) - 2 * coords @ coords.T
        np.fill_diagonal(distance_scores, np.inf)
        peer_idx = np.argpartition(distance_scores, k, axis=1)[:, :k].ravel()
        query_idx = np.repeat(np.arange(len(coords)), k)
        distance = np.sqrt(((coords[query_idx] - coords[peer_idx]) ** 2).sum(axis=1))
        pairs = block.select(COMPANY_YEAR_KEY).take(query_idx)
        pairs = pairs.append_column("peer_ticker", block["ticker"].take(peer_idx))
        return pairs.append_column("distance", pa.array(distance))

    return points.groupBy(*block_cols).applyInArrow(search_block, _PAIRS_SCHEMA)
