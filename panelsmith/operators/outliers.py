"""Find plausible value ranges by iteratively removing each group's outliers (sigma clipping)."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, stddev_pop, when

from panelsmith.operators.frames import union_by_name
from panelsmith.operators.skew import look_up
from panelsmith.scratch import materialize
from panelsmith.vocabulary import MARKET_COLUMN_KEY

_RESULT_COLUMNS = [
    *MARKET_COLUMN_KEY,
    "n_values",
    "n_kept",
    "n_rounds",
    "kept_min",
    "kept_max",
]

# If nine of ten values are equal, the tenth has a z-score of exactly 3. Floating-point error must not clip it.
_BOUNDARY_TOLERANCE = 1 + 1e-12


def compute_trimmed_ranges(
    cells: DataFrame, max_z_score: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute the range per market, metric and label after iteratively removing values beyond ``max_z_score``.

    A group's remaining values always form an interval, so the state is one row per group, and each
    pass is an aggregation over the groups that have not converged.
    """
    values = materialize(cells.select(*MARKET_COLUMN_KEY, "cell_value"))
    initial_ranges = materialize(_aggregate_ranges(values, count("*"), pass_no=0))
    n_groups = initial_ranges.count()
    join_values = partial(
        look_up, values, keys=MARKET_COLUMN_KEY, weight="n_values", max_keys=n_groups
    )
    in_range = col("cell_value").between(col("kept_min"), col("kept_max"))

    def with_moments(ranges: DataFrame) -> DataFrame:
        grouped = join_values(ranges).where(in_range).groupBy(*_RESULT_COLUMNS)
        return grouped.agg(
            avg(_min_max_scaled_value()).alias("mean"),
            stddev_pop(_min_max_scaled_value()).alias("deviation"),
        )

    mean = col("mean")
    max_distance = max_z_score * _BOUNDARY_TOLERANCE * col("deviation")
    has_outlier = (max_distance > 0) & (greatest(mean, 1 - mean) > max_distance)
    state = materialize(with_moments(initial_ranges))
    for pass_no in range(1, max_passes + 1):
        if state.where(has_outlier).isEmpty():
            break
        inliers = join_values(state).where(
            has_outlier
            & in_range
            & (F.abs(_min_max_scaled_value() - mean) <= max_distance)
        )
        trimmed = _aggregate_ranges(inliers, F.max("n_values"), pass_no)
        converged = state.where(~has_outlier)
        # Include converged groups with a null range so that large ones are still detected as hot keys.
        all_groups = union_by_name(
            [trimmed, converged.select(*MARKET_COLUMN_KEY, "n_values")]
        )
        state = materialize(converged.unionByName(with_moments(all_groups)))
    return state.select(*_RESULT_COLUMNS)


def _aggregate_ranges(values: DataFrame, n_values: Column, pass_no: int) -> DataFrame:
    return values.groupBy(*MARKET_COLUMN_KEY).agg(
        n_values.alias("n_values"),
        count("*").alias("n_kept"),
        lit(pass_no).alias("n_rounds"),
        F.min("cell_value").alias("kept_min"),
        F.max("cell_value").alias("kept_max"),
    )


def _min_max_scaled_value() -> Column:
    """Scale a value to [0, 1] within its group's range.

    This prevents overflow when squaring and avoids precision loss from a large common offset.
    """
    scale = when(col("kept_max") - col("kept_min") < math.inf, 1.0).otherwise(0.5)
    value, low, high = (
        scale * col(name) for name in ("cell_value", "kept_min", "kept_max")
    )
    return when(low < high, (value - low) / (high - low)).otherwise(0.0)
