"""Profitability and valuation styles: k-means over the ranked ratios, per market.

Most iterations run on a coarse histogram of the points, which has at most 4,096 bins per market
regardless of the number of points. A few exact iterations over all points then refine those
centroids, for all markets at once.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    avg,
    col,
    collect_list,
    count,
    floor,
    get,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from panelsmith.models.points import AXES
from panelsmith.operators.skew import look_up
from panelsmith.scratch import materialize
from panelsmith.vocabulary import COMPANY_YEAR_KEY

N_STYLES = 8

_CELLS_PER_AXIS = 8
_N_RESTARTS = 4
_HISTOGRAM_STEPS = 40
_MAX_STEPS = 50
_CONVERGENCE_TOLERANCE = 0.025
_MODEL_ROW_BYTES = 2048


def fit_styles(points: DataFrame, max_steps: int = _MAX_STEPS) -> DataFrame:
    """Fit k-means and return one row per market: the assignment ``centres`` and cluster ``means``.

    Stops when every market has converged (see ``check_convergence``) or after ``max_steps``.
    """
    model = _run_kmeans_step(
        points, materialize(_init_centroids_from_histogram(points))
    )
    for _ in range(max_steps):
        if check_convergence(points, model).where("NOT is_settled").isEmpty():
            break
        with_farthest_point = array_append("means", col("farthest.place"))
        centroids = when(_needs_more_clusters(), with_farthest_point).otherwise(
            col("means")
        )
        model = _run_kmeans_step(
            points, model.select("market", "n_points", centroids.alias("centres"))
        )
    return model


def check_convergence(points: DataFrame, model: DataFrame) -> DataFrame:
    """Return each market's unstable fraction of points (``restless_share``) and ``is_settled`` flag.

    A market has converged when almost no point is closer to another cluster's mean than to its own,
    and it has either all ``N_STYLES`` clusters or no point that could seed another.
    """
    is_unstable = (
        _nearest_centroid_index("centres") != _nearest_centroid_index("means")
    ) | _needs_more_clusters()
    by_market = _join_model(points, model).groupBy("market")
    unstable_shares = by_market.agg(
        avg(is_unstable.cast("int")).alias("restless_share")
    )
    return unstable_shares.withColumn(
        "is_settled", col("restless_share") <= _CONVERGENCE_TOLERANCE
    )


def get_style_centroids(model: DataFrame) -> DataFrame:
    """Return the mean and size of every cluster."""
    clusters = model.select(
        "market", "sizes", posexplode("means").alias("cluster_no", "mean")
    )
    n_points = get("sizes", "cluster_no").alias("n_points")
    return clusters.select("market", "cluster_no", n_points, "mean.*")


def assign_styles(points: DataFrame, model: DataFrame) -> DataFrame:
    """Return each point's ``cluster_no`` and its ``distance`` from that cluster's mean."""
    assigned = _join_model(points, model).withColumn(
        "cluster_no", _nearest_centroid_index("centres")
    )
    distance = sqrt(_squared_distance(get("means", "cluster_no")))
    return assigned.select(*COMPANY_YEAR_KEY, "cluster_no", distance.alias("distance"))


def _run_kmeans_step(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each point to its nearest centroid, drop empty clusters and recompute the means."""
    assigned = _join_model(points, centroids).withColumn(
        "cluster_no", _nearest_centroid_index("centres")
    )
    assigned = assigned.withColumn("centre", get("centres", "cluster_no"))
    squared_distance = _squared_distance(col("centre")).alias("offset")
    clusters = assigned.groupBy("market", "cluster_no", "centre").agg(
        struct(*[avg(axis).alias(axis) for axis in AXES]).alias("mean"),
        count("*").alias("size"),
        F.max(struct(squared_distance, struct(*AXES).alias("place"))).alias("farthest"),
    )
    sorted_clusters = sort_array(
        collect_list(struct("cluster_no", "centre", "mean", "size"))
    )
    model = clusters.groupBy("market").agg(
        sorted_clusters["centre"].alias("centres"),
        sorted_clusters["mean"].alias("means"),
        sorted_clusters["size"].alias("sizes"),
        F.sum("size").alias("n_points"),
        F.max("farthest").alias("farthest"),
    )
    return materialize(model)


def _join_model(points: DataFrame, model: DataFrame) -> DataFrame:
    return look_up(points, model, "market", "n_points", _MODEL_ROW_BYTES)


def _needs_more_clusters() -> Column:
    return (size("means") < N_STYLES) & (col("farthest.offset") > 1e-20)


def _squared_distance(centroid: Column) -> Column:
    deltas = [col(axis) - centroid[axis] for axis in AXES]
    return sum(delta * delta for delta in deltas)


def _nearest_centroid_index(centroids_col: str) -> Column:
    """Return the zero-based array index of the centroid closest to the row's point."""
    distances = transform(
        centroids_col,
        lambda centroid, i: struct(_squared_distance(centroid), i.alias("i")),
    )
    return array_min(distances)["i"]


def _init_centroids_from_histogram(points: DataFrame) -> DataFrame:
    """Initialize centroids from the best of several weighted k-means++ runs per market histogram."""

    def fit_market(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("cell")
        coords = bins[AXES].to_numpy()
        weights = bins["weight"].to_numpy()
        rng = np.random.default_rng(0)

        def squared_distances(centroids: np.ndarray) -> np.ndarray:
            return ((coords[:, None] - centroids[None]) ** 2).sum(axis=2)

        def run_kmeans() -> np.ndarray:
            seeds, sampling_weights = [], weights
            while len(seeds) < N_STYLES and sampling_weights.any():
                seeds.append(
                    rng.choice(len(coords), p=sampling_weights / sampling_weights.sum())
                )
                sampling_weights = weights * squared_distances(coords[seeds]).min(
                    axis=1
                )
            centroids = coords[seeds]
            for _ in range(_HISTOGRAM_STEPS):
                labels = squared_distances(centroids).argmin(axis=1)
                member_weights = (np.unique(labels)[:, None] == labels) * weights
                centroids = (
                    member_weights @ coords / member_weights.sum(axis=1, keepdims=True)
                )
            return centroids

        runs = [run_kmeans() for _ in range(_N_RESTARTS)]
        best = min(
            runs,
            key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
        )
        return pd.DataFrame(
            [(*key, weights.sum(), [dict(zip(AXES, centroid)) for centroid in best])]
        )

    bin_id = sum(
        floor(col(axis) * _CELLS_PER_AXIS) * _CELLS_PER_AXIS**i
        for i, axis in enumerate(AXES)
    )
    histogram = points.groupBy("market", bin_id.alias("cell")).agg(
        count("*").alias("weight"), *[avg(axis).alias(axis) for axis in AXES]
    )
    centroid_fields = ", ".join(f"{axis}: double" for axis in AXES)
    return histogram.groupBy("market").applyInPandas(
        fit_market,
        f"market string, n_points bigint, centres array<struct<{centroid_fields}>>",
    )
