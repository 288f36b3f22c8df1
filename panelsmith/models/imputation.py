"""Imputation of the panel cells that no refresh could fill.

The methods, in order of precedence:

``other_index``
    Use another index's value for the same company and period.
``related_ratios``
    Scale a predictor built from the period's other ratios: ROA is related to ROE through leverage,
    EPS to ROE through book value per share, and PBR to PER times ROE by definition.
    The scale factor comes from the same company's neighbouring periods, so the result does not
    depend on units.
``own_history``
    Interpolate the company's neighbouring values, or use the nearest at either end of the series.
``peer_median``
    Use the median of the market's companies for that period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelsmith.functions.labels import period_ordinal
from panelsmith.operators.cells import compute_consensus_cells, drop_empty_cells
from panelsmith.operators.skew import repartition_for_rows
from panelsmith.scratch import materialize
from panelsmith.vocabulary import CELL_KEY, COMPANY_CELL_KEY, MARKET_COLUMN_KEY

METHODS = ["related_ratios", "own_history", "peer_median"]

_COMPANY_KEY = ["market", "ticker", "freq"]
_MEDIAN_ACCURACY = 1000


def impute_panels(panels: DataFrame) -> DataFrame:
    """Impute the panels' null cells, leaving observed values unchanged.

    ``method`` is ``observed``, one of the methods above, or null if no estimate is available. A
    cell whose period label is not a year or quarter can only be filled from another index.
    """
    by_company = repartition_for_rows(panels, COMPANY_CELL_KEY, panels.count())
    company_cells = materialize(
        compute_consensus_cells(by_company, keep_empty=True).select(
            *COMPANY_CELL_KEY, "cell_value"
        )
    )
    from_other_index = drop_empty_cells(company_cells).withColumn(
        "method", lit("other_index")
    )
    candidates = compute_candidate_estimates(company_cells)
    method = coalesce(*[when(col(name).isNotNull(), name) for name in METHODS])
    best_estimates = candidates.select(
        *COMPANY_CELL_KEY,
        coalesce(*METHODS).alias("cell_value"),
        method.alias("method"),
    )
    missing = panels.where(col("cell_value").isNull()).drop("cell_value")
    imputed = missing.join(
        from_other_index.unionByName(best_estimates), COMPANY_CELL_KEY, "left"
    )
    combined = (
        drop_empty_cells(panels)
        .withColumn("method", lit("observed"))
        .unionByName(imputed)
    )
    is_estimate = col("method").isNotNull() & (col("method") != "observed")
    return combined.select(
        *CELL_KEY, "cell_value", is_estimate.alias("is_estimate"), "method"
    )


def compute_candidate_estimates(company_cells: DataFrame) -> DataFrame:
    """Compute every method's estimate for each null annual or quarterly company cell."""
    cells = company_cells.withColumn("period", period_ordinal()).where(
        col("period").isNotNull()
    )
    # A company has five cells per calendar period; one shuffle serves all the windows below.
    cells = cells.repartition(*_COMPANY_KEY).withColumn(
        "companion", _related_ratio_predictor()
    )
    proportion = try_divide("cell_value", "companion")
    neighbour_cols = _nearest_known_values(
        "proportion", proportion
    ) | _nearest_known_values("own", col("cell_value"))
    estimates = cells.withColumns(neighbour_cols).withColumns(
        {
            "related_ratios": col("companion") * _interpolate("proportion"),
            "own_history": _interpolate("own"),
        }
    )
    medians = (
        drop_empty_cells(company_cells)
        .groupBy(*MARKET_COLUMN_KEY)
        .agg(
            percentile_approx("cell_value", 0.5, _MEDIAN_ACCURACY).alias("peer_median")
        )
    )
    missing = estimates.where(col("cell_value").isNull())
    return missing.join(materialize(medians), MARKET_COLUMN_KEY, "left").select(
        *COMPANY_CELL_KEY, *METHODS
    )


def compute_holdout_errors(
    company_cells: DataFrame, holdout_fraction: float = 0.1
) -> DataFrame:
    """Mask a deterministic sample of the observed values and measure each method's error on it."""
    is_held_out = F.abs(xxhash64(*COMPANY_CELL_KEY) / 2.0**63) < holdout_fraction
    observed = materialize(
        drop_empty_cells(company_cells).select(*COMPANY_CELL_KEY, "cell_value")
    )
    masked = observed.withColumn("cell_value", when(~is_held_out, col("cell_value")))
    with_actuals = compute_candidate_estimates(masked).join(
        observed.where(is_held_out), COMPANY_CELL_KEY
    )
    estimates = with_actuals.unpivot(
        ["market", "metric", "cell_value"], METHODS, "method", "estimate"
    )
    abs_error = F.abs(col("estimate") - col("cell_value"))
    relative_error = try_divide(abs_error, F.abs("cell_value"))
    return estimates.groupBy("market", "metric", "method").agg(
        count("*").alias("n_hidden"),
        count("estimate").alias("n_estimated"),
        percentile_approx(abs_error, 0.5, _MEDIAN_ACCURACY).alias("median_error"),
        percentile_approx(relative_error, 0.5, _MEDIAN_ACCURACY).alias(
            "median_relative_error"
        ),
    )


def _related_ratio_predictor() -> Column:
    """Build a predictor of the cell's metric from other ratios of the same company and period."""
    metric = col("metric")
    period_window = Window.partitionBy(*_COMPANY_KEY, "period")
    roe, roa, pbr, per = (
        F.max(when(metric == name, col("cell_value"))).over(period_window)
        for name in ("ROE", "ROA", "PBR", "PER")
    )
    return (
        when(metric == "ROE", roa)
        .when(metric.isin("ROA", "EPS"), roe)
        .when(metric == "PBR", per * roe)
        .when(metric == "PER", try_divide(pbr, roe))
    )


def _nearest_known_values(prefix: str, value: Column) -> dict[str, Column]:
    """Return the nearest non-null values as columns, since Spark recomputes a window per use."""
    series_window = Window.partitionBy(*_COMPANY_KEY, "metric")
    observation = when(value.isNotNull(), struct("period", value.alias("value")))
    return {
        f"{prefix}_before": last(observation, ignorenulls=True).over(
            series_window.orderBy(asc("period"))
        ),
        f"{prefix}_after": last(observation, ignorenulls=True).over(
            series_window.orderBy(desc("period"))
        ),
    }


def _interpolate(prefix: str) -> Column:
    """Interpolate linearly between the ``_nearest_known_values``, or use the only one available."""
    before = col(f"{prefix}_before")
    after = col(f"{prefix}_after")
    fraction = try_divide(
        col("period") - before["period"], after["period"] - before["period"]
    )
    interpolated = before["value"] + fraction * (after["value"] - before["value"])
    return coalesce(interpolated, before["value"], after["value"])
