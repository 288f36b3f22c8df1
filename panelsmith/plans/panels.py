"""Reports on the stored panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelsmith.functions.dates import start_of_day
from panelsmith.models import signals
from panelsmith.models.fair_pbr import fit_fair_pbr
from panelsmith.models.imputation import compute_holdout_errors
from panelsmith.models.peers import find_nearest_peers
from panelsmith.models.points import build_ranked_points
from panelsmith.operators import panel_audits, statistics
from panelsmith.operators.cells import (
    clean_cells,
    compute_consensus_cells,
    deduplicate_cells,
)
from panelsmith.operators.charts import close_history
from panelsmith.operators.frames import union_by_name
from panelsmith.operators.merge import find_departed_cells
from panelsmith.operators.outliers import compute_trimmed_ranges
from panelsmith.operators.splits import collect_ticker_splits
from panelsmith.plans.markets import Markets, UsMarket
from panelsmith.scratch import materialize
from panelsmith.session import run_concurrently
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources.landing import Landing
from panelsmith.sources.panel_store import read_stored_cells
from panelsmith.vocabulary import KR, US


def index_cells(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Read the stored panel cells with normalized, deduplicated keys."""
    return clean_cells(read_stored_cells(Landing(spark, data_dir), stored_path))


def company_cells(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Return the most common stored value across indexes per company, metric and period."""
    return compute_consensus_cells(index_cells(spark, data_dir, stored_path))


def panel_coverage(
    spark: SparkSession,
    data_dir: str,
    stored_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the fill rate of each stored period column over the index's current members."""
    current_universe = Markets(Landing(spark, data_dir), settings).universe().current()
    return statistics.compute_column_coverage(
        index_cells(spark, data_dir, stored_path), current_universe
    )


def panel_gaps(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Find gaps in each ticker's stored history, as ranges of missing periods."""
    return statistics.find_history_gaps(index_cells(spark, data_dir, stored_path))


def panel_identity_breaks(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Find mutually inconsistent stored ROE, PER and PBR values. A refresh never corrects them."""
    return panel_audits.find_identity_violations(
        index_cells(spark, data_dir, stored_path)
    )


def us_misspelt_histories(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Find members whose history a refresh would drop because it is keyed ``AB.C``, not ``AB-C``."""
    latest_universe = Markets(Landing(spark, data_dir), names=[US]).universe().latest()
    dotted_cells = index_cells(spark, data_dir, stored_path).where(
        col("ticker").contains(".")
    )
    return panel_audits.find_misspelled_members(
        find_departed_cells(dotted_cells, latest_universe), latest_universe.members()
    )


def eps_growth(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Compute each company's annual and quarterly year-over-year EPS growth."""
    return statistics.compute_yoy_eps_growth(
        company_cells(spark, data_dir, stored_path)
    )


def ratio_ranks(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Compute each stored value's rank, percentile and group median within its index and period."""
    return statistics.compute_column_ranks(index_cells(spark, data_dir, stored_path))


def value_quality_screen(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Return the top ten companies per index and year, ranked on low PER and high ROE."""
    return statistics.screen_value_quality(index_cells(spark, data_dir, stored_path))


def approx_ratio_quantiles(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of each ratio per market and period, over all stored panels."""
    return statistics.compute_approx_quantiles(
        index_cells(spark, data_dir, stored_path)
    )


def ratio_outlier_trim(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Compute each ratio's range per market and period after trimming outliers."""
    return compute_trimmed_ranges(company_cells(spark, data_dir, stored_path))


def approx_nearest_peers(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Find five approximate nearest neighbors by ratios per company and year, within its market."""
    return find_nearest_peers(
        build_ranked_points(company_cells(spark, data_dir, stored_path))
    )


def pbr_roe_fit(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Estimate each company's fair PBR from a fit of PBR on ROE for its market and year."""
    return fit_fair_pbr(company_cells(spark, data_dir, stored_path))


def imputation_backtest(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Measure the error of each imputation method on held-out stored values."""
    return compute_holdout_errors(company_cells(spark, data_dir, stored_path))


def ratio_predictive_power(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank-correlate each stored annual ratio, as known at month end, with next month's returns."""
    landing = Landing(spark, data_dir)
    us_closes = (
        UsMarket(landing, settings).close_history().withColumn("market", lit(US))
    )
    kr_closes = close_history(landing.read("chart_pages")).withColumns(
        {"market": lit(KR), "local_ts": start_of_day(col("trade_date"))}
    )
    splits = collect_ticker_splits(landing.read("corporate_actions"), settings.as_of)
    growth = signals.compute_monthly_growth(
        union_by_name([us_closes, kr_closes]), splits.withColumn("market", lit(US))
    )
    cells = deduplicate_cells(landing.read("stored_cells"))
    intervals = signals.build_signal_intervals(cells, landing.read("cell_dates"))
    materialized_inputs = run_concurrently(
        spark, lambda: materialize(intervals), lambda: materialize(growth)
    )
    return signals.compute_rank_correlations(*materialized_inputs)
