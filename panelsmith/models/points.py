"""Company feature vectors built from percentile-ranked ratios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from panelsmith.operators.cells import pivot_annual_ratios
from panelsmith.operators.skew import build_ordered_groups
from panelsmith.scratch import materialize
from panelsmith.vocabulary import COMPANY_YEAR_KEY, MARKET_YEAR_KEY

AXES = ["roe", "roa", "pbr", "per"]


def build_ranked_points(company_cells: DataFrame) -> DataFrame:
    """Build one point for each company and year that has all four ratios.

    Each coordinate is the fraction of points in the same market and year with a smaller value, so
    it is independent of units and robust to outliers, and every point lies in the unit cube.
    """
    complete_ratios = materialize(
        pivot_annual_ratios(company_cells, COMPANY_YEAR_KEY, AXES).dropna()
    )
    unpivoted = complete_ratios.unpivot(COMPANY_YEAR_KEY, AXES, "axis", "value")
    ranked = (
        build_ordered_groups(
            unpivoted, [*MARKET_YEAR_KEY, "axis"], ["value"], row_key=["ticker"]
        )
        .rank("position")
        .overall(n_points=count("*"))
        .rows()
    )
    percentile = (col("position") - 1) / col("n_points")
    coordinates = [
        F.max(when(col("axis") == axis, percentile)).alias(axis) for axis in AXES
    ]
    return ranked.groupBy(*COMPANY_YEAR_KEY, "n_points").agg(*coordinates)
