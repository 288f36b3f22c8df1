"""Reports on the runs of both markets: the data they produce and how a refresh would merge it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelsmith.operators import cells, merge
from panelsmith.operators.membership import movements
from panelsmith.operators.overlap import find_overlapping_indexes
from panelsmith.operators.run_health import compute_run_counts
from panelsmith.plans.deliveries import RefreshBatch
from panelsmith.plans.markets import Markets
from panelsmith.scratch import materialize
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources.landing import Landing
from panelsmith.sources.panel_store import read_stored_cells
from panelsmith.vocabulary import DOWNLOAD_KEY, RUN_KEY


def run_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct member tickers of every run in both markets."""
    return Markets(Landing(spark, data_dir), settings).universe().members()


def run_failures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each run's members whose download failed, with the reason, for both markets."""
    universe, markets = Markets(Landing(spark, data_dir), settings).for_members()
    return markets.failures(universe.members()).select(*RUN_KEY, "ticker", "reason")


def run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the members, annual records, quarterly records and failures of each run."""
    markets = Markets(Landing(spark, data_dir), settings)
    universe = markets.stage()
    counts = compute_run_counts(
        universe, markets.periods(), markets.failures(universe.members())
    )
    aborted = col("abort_cause").isNotNull().alias("aborted")
    return counts.select(
        *RUN_KEY, aborted, "n_members", "n_annual", "n_quarterly", "n_failed"
    )


def fresh_panel_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot each download's ratios into panel cells with calendar period labels."""
    fresh_cells = cells.unpivot_metrics(
        Markets(Landing(spark, data_dir), settings).fresh()
    )
    return fresh_cells.select(
        "market", *DOWNLOAD_KEY, "metric", "freq", "period_label", "cell_value"
    )


def fresh_label_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each run's period labels in date order, with the period ends they cover."""
    universe, markets = Markets(Landing(spark, data_dir), settings).for_members()
    return cells.compute_label_spans(universe.members(), markets.periods())


def cross_market_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each company's latest annual ratios, with ROE and ROA in percent for both markets."""
    records = Markets(Landing(spark, data_dir), settings).records(latest_annual=True)
    return cells.get_latest_annual_records(records)


def membership_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the tickers added to or removed from each index between consecutive runs."""
    return movements(Markets(Landing(spark, data_dir), settings).universe())


def index_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find index pairs that share at least half their members and so duplicate panel data."""
    universe = Markets(Landing(spark, data_dir), settings).universe()
    return find_overlapping_indexes(materialize(universe.current().members()))


def aligned_cells(
    spark: SparkSession,
    data_dir: str,
    stored_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return every cell in scope for a refresh, with its stored and fresh values."""
    landing = Landing(spark, data_dir)
    stored_cells = read_stored_cells(landing, stored_path)
    batch = RefreshBatch.latest(landing, settings)
    return merge.align_run(stored_cells, batch.universe, batch.fresh)


def merge_audit(
    spark: SparkSession,
    data_dir: str,
    stored_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Dry-run the refresh and report, per sheet, what it would keep, fill, leave empty and drop."""
    return merge.summarize_merge(aligned_cells(spark, data_dir, stored_path, settings))


def ignored_restatements(
    spark: SparkSession,
    data_dir: str,
    stored_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find fresh values that a refresh ignores although they differ from stored ones by over 5%."""
    landing = Landing(spark, data_dir)
    fresh_ratios = RefreshBatch.latest(landing, settings).offered()
    stored_cells = cells.clean_cells(read_stored_cells(landing, stored_path))
    return merge.find_restatements(stored_cells, fresh_ratios)
