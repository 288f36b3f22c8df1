"""Near-duplicate detection for embeddings, using an epsilon grid order similarity join.

See Böhm, Braunmüller, Krebs and Kriegel, "Epsilon grid order" (2001). For unit vectors, a cosine
threshold is equivalent to a distance epsilon, and projection never increases a distance. Vectors
are sorted by their cell in a grid of width epsilon on the leading principal axes. A pair of
intervals in that order is pruned if their bounding boxes are more than epsilon apart, and is
otherwise split and joined recursively. Spark runs the recursion down to blocks, and each task
continues it locally. The remaining pairs are prefiltered by their distance on a larger set of axes,
and only those that pass are compared in full. The result is exact.

A vector's dimension is prepended as an extra coordinate, scaled so that different dimensions are
far apart. A single join therefore handles any mix of dimensions.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    floor,
    forall,
    log2,
    mode,
    monotonically_increasing_id,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from panelsmith.llm.components import UnionFind, with_component_ids
from panelsmith.llm.tables import repartition_and_group, store
from panelsmith.operators.skew import look_up
from panelsmith.sources.landing import empty_table

SIMILARITY_THRESHOLD = 0.95
BLOCK_VALUES = 1 << 21

_N_GRID_AXES = 12
_MAX_PCA_DIMENSIONS = 2048
_MOMENT_TASKS = 1024
_FAN_OUT_BITS = 4
_LEAF_ROWS = 512
_MIN_BLOCK_ROWS = 8 * _LEAF_ROWS
_PAIRS_PER_TASK = 4
# If the axes capture this multiple of epsilon**2 in variance, the prefilter has few false positives.
_SCREENING_VARIANCE_FACTOR = 4
# Exceeds the maximum distance between two unit vectors.
_LENGTH_STEP = 4
_LINKS_SCHEMA = "node long, other long, n_links long"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([x IS NOT NULL AND isfinite(x) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= {SIMILARITY_THRESHOLD}
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def find_near_duplicate_groups(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least the threshold in
    double precision. ``component_id`` is the smallest id in the connected component, and the row
    with that id is kept. Vectors that are null, empty or zero, or contain a null or non-finite
    element, have no links, and vectors of different dimensions are never linked. Duplicate rows are
    linked to each other and are all returned. A row with a null id can be linked, but its id is
    ignored when choosing ``component_id``. Other columns are ignored; empty input gives an empty
    result.
    """
    vector = col("embedding")
    if dict(vectors.dtypes)["embedding"] != "array<float>":
        vector = vector.cast("array<double>")
    digest = when(_is_valid_vector(vector), sha2(vector.cast("string"), 256))
    hashed = vectors.select("vec_id", digest.alias("digest"), vector.alias("vector"))
    points = store(
        hashed.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            first("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("n_rows"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    links = store(_join(points, threshold, block_values))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = with_component_ids(points.drop("vector"), links).join(
        link_counts, "node", "left"
    )
    duplicates = store(labelled.where("n_rows > 1 OR n_links > 0"))

    # Replace null digests to avoid skew: all null join keys would be shuffled to a single task.
    rows = store(
        hashed.select("vec_id", coalesce("digest", F.hex("vec_id")).alias("digest"))
    )
    component_id = coalesce("component_id", "vec_id")
    return look_up(rows, duplicates, "digest", "n_rows").select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("n_rows") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _join(points: DataFrame, threshold: float, block_values: int) -> DataFrame:
    """Run the similarity self-join, returning links that span each cluster and partial counts."""
    (modal_dim,) = points.agg(mode(size("vector"), deterministic=True)).first()
    if modal_dim is None:
        return empty_table(points.sparkSession, _LINKS_SCHEMA)
    epsilon = math.sqrt(max(0, 2 - 2 * threshold)) + 1e-6
    n_dims = min(modal_dim, _MAX_PCA_DIMENSIONS)
    axes = _compute_principal_axes(
        points, n_dims, _SCREENING_VARIANCE_FACTOR * epsilon**2
    )
    grid_axes = axes[:, :_N_GRID_AXES]
    sorted_points, last_block = _assign_blocks(
        _sort_by_grid_order(points, grid_axes, epsilon), block_values
    )
    pairs = _find_candidate_block_pairs(
        sorted_points, last_block, 1 + grid_axes.shape[1], epsilon
    )

    def join_blocks(pair: pa.Table) -> pa.Table:
        sides_by_dim = [
            {
                dim: side.take(indices)
                for dim, indices in _group_by_dimension(side.field("vector"))
            }
            for side in (block.values for block in pair.sort_by("block")["points"])
        ]
        results = [
            _BlockJoin(
                [by_dim[dim] for by_dim in sides_by_dim], axes, threshold, epsilon
            ).run()
            for dim in sides_by_dim[0].keys() & sides_by_dim[-1].keys()
        ]
        empty_links = pa.table(
            dict.fromkeys(["node", "other", "n_links"], pa.array([], pa.int64()))
        )
        return pa.concat_tables([empty_links, *results])

    point = struct("serial", "node", "n_rows", "vector")
    blocks = sorted_points.groupBy("block").agg(
        sort_array(collect_list(point)).alias("points")
    )
    pair_sides = pairs.withColumn("block", explode(array_distinct(array("a", "b"))))
    grouped_pairs = repartition_and_group(
        pair_sides.join(blocks, "block"), pairs.count() // _PAIRS_PER_TASK, "a", "b"
    )
    return grouped_pairs.applyInArrow(join_blocks, _LINKS_SCHEMA)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct vector dimension with the indices of the rows that have it."""
    dims = vectors.value_lengths().to_numpy()
    return ((dim, np.flatnonzero(dims == dim)) for dim in np.unique(dims).tolist())


def _to_unit_vectors(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``n_dims`` coordinates."""
    unit_vectors = np.zeros((len(vectors), n_dims))
    for dim, indices in _group_by_dimension(vectors):
        unit_vectors[indices, :dim] = np.divide(*_scale_vectors(vectors.take(indices)))[
            :, :n_dims
        ]
    return unit_vectors


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def _scale_vectors(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and norms. Power-of-two scaling is exact and keeps squares in range."""
    vectors = _to_matrix(list_array)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_principal_axes(
    points: DataFrame, n_dims: int, target_variance: float
) -> np.ndarray:
    """Return the leading principal components of the unit vectors as orthonormal columns.

    Keeps enough components for the grid and, where the data allows, to explain ``target_variance``.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = 0
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch["vector"], n_dims)
            augmented = np.column_stack([np.ones(len(unit_vectors)), unit_vectors])
            moments = moments + augmented.T @ augmented
        if np.ndim(moments):
            yield pa.record_batch(
                {"line": np.arange(len(moments)), "sums": list(moments)}
            )

    def sum_moment_rows(moment_rows: pa.Table) -> pa.Table:
        sums = _to_matrix(moment_rows["sums"].combine_chunks()).sum(axis=0)
        return pa.table({"line": moment_rows["line"][:1], "sums": [sums]})

    schema = "line long, sums array<double>"
    partial_moments = (
        points.select("vector")
        .coalesce(_MOMENT_TASKS)
        .mapInArrow(compute_partial_moments, schema)
    )
    moment_rows = (
        partial_moments.groupBy("line")
        .applyInArrow(sum_moment_rows, schema)
        .toArrow()
        .sort_by("line")
    )
    moments = _to_matrix(moment_rows["sums"].combine_chunks())
    moments /= moments[0, 0]
    eigenvalues, axes = np.linalg.eigh(
        moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    )
    n_components = np.count_nonzero(np.cumsum(eigenvalues[::-1]) < target_variance) + 1
    return axes[:, ::-1][:, : max(_N_GRID_AXES, n_components)].copy()


def _sort_by_grid_order(
    points: DataFrame, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Sort into grid order, adding ``place`` (dimension and projection) and a ``serial`` id."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        scaled_dims = _LENGTH_STEP * vectors.value_lengths().to_numpy().astype(float)
        return pa.array(
            list(
                np.column_stack(
                    [scaled_dims, _to_unit_vectors(vectors, len(axes)) @ axes]
                )
            )
        )

    projected = points.select(
        "node", "n_rows", "vector", project("vector").alias("place")
    )
    sorted_points = projected.orderBy(
        transform("place", lambda x: floor(x / epsilon)), "place", "node"
    )
    return store(sorted_points.withColumn("serial", monotonically_increasing_id()))


def _assign_blocks(
    sorted_points: DataFrame, block_values: int
) -> tuple[DataFrame, int]:
    """Split the sorted points into consecutive blocks, and also return the last block id.

    Dimensions that round up to the same power of two form a ``band`` with a fixed block size.
    """
    spark, band = sorted_points.sparkSession, ceil(log2(size("vector")))
    # The upper bits of a serial are the partition id; the lower 33 are the row number within it.
    sorted_points = sorted_points.withColumns(
        {"band": band, "part": shiftright("serial", 33)}
    )
    partition_stats = sorted(
        sorted_points.groupBy("band", "part").agg(F.min("serial"), count("*")).collect()
    )
    # A block is shuffled once per pair, so use the largest blocks that still keep all cores busy.
    target_blocks = math.isqrt(4 * spark.sparkContext.defaultParallelism)
    layout_rows = []
    n_blocks = 0
    for band, band_stats in groupby(partition_stats, itemgetter(0)):
        _, partition_ids, min_serials, sizes = zip(*band_stats)
        target_rows = max(_MIN_BLOCK_ROWS, math.ceil(sum(sizes) / target_blocks))
        block_rows = max(1, min(target_rows, block_values >> band))
        starts = accumulate(sizes, initial=n_blocks * block_rows)
        layout_rows += [
            (band, pid, start - serial, block_rows)
            for pid, serial, start in zip(partition_ids, min_serials, starts)
        ]
        n_blocks += math.ceil(sum(sizes) / block_rows)
    layout = pa.table(
        list(zip(*layout_rows)), names=["band", "part", "shift", "block_rows"]
    )
    with_layout = sorted_points.join(
        broadcast(spark.createDataFrame(layout)), ["band", "part"]
    )
    return (
        with_layout.withColumn("block", expr("(serial + shift) div block_rows")),
        n_blocks - 1,
    )


def _find_candidate_block_pairs(
    sorted_points: DataFrame, last_block: int, n_axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs ``a <= b`` that remain after hierarchical bounding-box pruning."""

    def compute_bounding_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy(interval.alias("block")).agg(
            array(*(F.min(col(low_col)[i]) for i in range(n_axes))).alias("low"),
            array(*(F.max(col(high_col)[i]) for i in range(n_axes))).alias("high"),
        )

    squared_gap = (
        "pow(greatest(0, low_a[{0}] - high_b[{0}], low_b[{0}] - high_a[{0}]), 2)"
    )
    squared_distance = expr(" + ".join(map(squared_gap.format, range(n_axes))))
    block_boxes = store(
        compute_bounding_boxes(sorted_points, col("block"), "place", "place")
    )
    pairs = sorted_points.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    for shift in reversed(range(0, last_block.bit_length(), _FAN_OUT_BITS)):
        level_boxes = compute_bounding_boxes(
            block_boxes, shiftright("block", shift), "low", "high"
        )
        for side in "ab":
            first_child = shiftleft(side, _FAN_OUT_BITS)
            last_child = first_child + 2**_FAN_OUT_BITS - 1
            children = pairs.withColumn(
                side, explode(sequence(first_child, last_child))
            )
            pairs = children.join(
                level_boxes.toDF(side, f"low_{side}", f"high_{side}"), side
            )
        pairs = store(
            pairs.where("a <= b").where(squared_distance <= epsilon**2).select("a", "b")
        )
    return pairs


class _BlockJoin:
    """Similarity join of a block with itself or a later block, for points of the same dimension."""

    def __init__(
        self, blocks: list[pa.Array], axes: np.ndarray, threshold: float, epsilon: float
    ):
        points = pa.concat_arrays(blocks)
        self.sides = slice(0, len(blocks[0])), slice(
            len(points) - len(blocks[-1]), len(points)
        )
        self.nodes, self.n_rows = (
            points.field(name).to_numpy() for name in ("node", "n_rows")
        )
        self.vectors, self.norms = _scale_vectors(points.field("vector"))
        projections = (
            self.vectors[:, : len(axes)] @ axes[: self.vectors.shape[1]] / self.norms
        )
        self.places = projections[:, :_N_GRID_AXES].T.copy()
        # The dot product of a left and a right row is half the squared projected distance.
        half_sq_norms = (projections**2).sum(axis=1) / 2
        ones = np.ones(len(points))
        self.left = np.column_stack([-projections, half_sq_norms, ones]).astype(
            np.float32
        )
        self.right = np.column_stack([projections, ones, half_sq_norms]).astype(
            np.float32
        )
        self.threshold, self.epsilon = threshold, epsilon
        self.forest = UnionFind(len(points))
        self.n_links = np.zeros(len(points), np.int64)

    def run(self) -> pa.Table:
        """Return the cluster root and the number of linked rows for each point with a match."""
        self._join(*self.sides)
        roots = self.nodes[self.forest.root]
        links = pa.table({"node": self.nodes, "other": roots, "n_links": self.n_links})
        return links.filter(self.n_links > 0)

    def _join(self, a: slice, b: slice) -> None:
        coords_a = self.places[:, a]
        coords_b = self.places[:, b]
        gaps = np.maximum(
            coords_a.min(1) - coords_b.max(1), coords_b.min(1) - coords_a.max(1)
        ).clip(min=0)
        if a.start >= b.stop or gaps @ gaps > self.epsilon**2:
            return
        if max(a.stop - a.start, b.stop - b.start) <= _LEAF_ROWS:
            self._compare(a, b)
            return
        for half_a in _split_interval(a):
            for half_b in _split_interval(b):
                self._join(half_a, half_b)

    def _compare(self, a: slice, b: slice) -> None:
        """Prefilter in float32, allowing for worst-case rounding error, then verify in float64."""
        cutoff = self.epsilon**2 / 2 + (self.left.shape[1] + 4) * 2.0**-23
        half_sq_distances = self.left[a] @ self.right[b].T
        if half_sq_distances.min() > cutoff:
            return
        is_candidate = half_sq_distances <= cutoff
        i = a.start + np.flatnonzero(is_candidate.any(1))
        j = b.start + np.flatnonzero(is_candidate.any(0))
        cosines = (
            self.vectors[i] @ self.vectors[j].T / (self.norms[i] * self.norms[j].T)
        )
        is_match = (cosines >= self.threshold) & (i[:, None] < j)
        self.n_links[i] += is_match @ self.n_rows[j]
        self.n_links[j] += self.n_rows[i] @ is_match
        rows, columns = np.nonzero(is_match)
        self.forest.link(i[rows], j[columns])


def _split_interval(interval: slice) -> list[slice]:
    middle = (interval.start + interval.stop) // 2
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    return [slice(interval.start, middle), slice(middle, interval.stop)]
