"""Ordinary least squares for any number of groups at once."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, when

# A regressor is treated as collinear with the earlier ones if its residual variance is at most
# this fraction of its mean square.
_COLLINEARITY_TOLERANCE = 1e-13


def fit_least_squares(
    df: DataFrame, group_cols: Sequence[str], target: str, regressors: Sequence[str]
) -> DataFrame:
    """Fit OLS per group, returning ``n_rows``, ``intercept`` and a slope named for each regressor.

    A group is reduced to its means and covariances with map-side aggregation, so it can have any
    size. The normal equations are then solved by Gaussian elimination in column expressions. A
    regressor that is constant, or a linear combination of earlier ones, gets a slope of 0.
    """
    variables = [*regressors, target]
    target_idx = len(regressors)
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    fits = df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        *[avg(name).alias(f"_mean_{i}") for i, name in enumerate(variables)],
        *[
            avg(col(name) ** 2).alias(f"_square_{i}")
            for i, name in enumerate(regressors)
        ],
        *[
            covar_pop(variables[i], variables[j]).alias(_covariance_column_name(i, j))
            for i, j in index_pairs
        ],
    )

    def divide_by_pivot(value: Column, k: int) -> Column:
        pivot = col(_covariance_column_name(k, k))
        is_independent = pivot > _COLLINEARITY_TOLERANCE * col(f"_square_{k}")
        return when(is_independent, value / pivot).otherwise(0.0)

    def eliminate(i: int, j: int, k: int) -> Column:
        return col(_covariance_column_name(i, j)) - divide_by_pivot(
            col(_covariance_column_name(k, i)), k
        ) * col(_covariance_column_name(k, j))

    for k in range(target_idx):
        fits = fits.withColumns(
            {
                _covariance_column_name(i, j): eliminate(i, j, k)
                for i, j in index_pairs
                if i > k
            }
        )
    for k in reversed(range(target_idx)):
        solved_terms = sum(
            col(_covariance_column_name(k, j)) * col(variables[j])
            for j in range(k + 1, target_idx)
        )
        fits = fits.withColumn(
            variables[k],
            divide_by_pivot(
                col(_covariance_column_name(k, target_idx)) - solved_terms, k
            ),
        )
    mean_contribution = sum(
        col(name) * col(f"_mean_{i}") for i, name in enumerate(regressors)
    )
    intercept = (col(f"_mean_{target_idx}") - mean_contribution).alias("intercept")
    return fits.select(*group_cols, "n_rows", intercept, *regressors)


def _covariance_column_name(i: int, j: int) -> str:
    return f"_covariance_{i}_{j}"
