"""Reports on US statements, prices and share counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelsmith.operators import statistics, us_audits, valuation
from panelsmith.operators.cells import clean_cells, compute_consensus_cells
from panelsmith.operators.feeds import localize_bars
from panelsmith.operators.statements import (
    MEASURES,
    is_after_cutoff,
    parse_statement_entries,
    with_trailing_income,
)
from panelsmith.operators.universe import extract_us_sectors
from panelsmith.plans.markets import Markets, UsMarket
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources.landing import Landing
from panelsmith.sources.panel_store import read_stored_cells
from panelsmith.vocabulary import NEW_YORK, PERIOD_KEY, QUARTERLY, US


def us_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net income, equity, assets and reported EPS per download and period.

    The vendor's varying line item names are mapped to standard columns.
    """
    return UsMarket(Landing(spark, data_dir)).accounts().select(*PERIOD_KEY, *MEASURES)


def us_period_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest close and share count as of the end of each reporting period."""
    period_quotes = UsMarket(Landing(spark, data_dir), settings).quoted()
    return period_quotes.select(
        *PERIOD_KEY, "close_ts", "close_px", "shares_ts", "shares"
    )


def us_ratio_provenance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each ratio record to its source statement lines and explain any missing PER or PBR."""
    return us_audits.trace_ratio_provenance(
        UsMarket(Landing(spark, data_dir), settings).quoted()
    )


def us_stale_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods whose ratios use a close over 7 days old or a share count over 180 days old."""
    return us_audits.find_stale_quotes(
        UsMarket(Landing(spark, data_dir), settings).quoted()
    )


def us_statement_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement amounts that the vendor revised between downloads."""
    lines = Landing(spark, data_dir).spread("statement_lines")
    return us_audits.find_statement_revisions(parse_statement_entries(lines))


def us_annual_quarter_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each fiscal year's net income with the sum of its four quarters."""
    return us_audits.reconcile_income(UsMarket(Landing(spark, data_dir)).accounts())


def price_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered, corrected, late and empty bars per ticker over the whole price feed."""
    return us_audits.audit_feed(
        localize_bars(Landing(spark, data_dir).read("price_bars"))
    )


def us_clock_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the bars' UTC offsets against the exchange time zone, e.g. for missed DST changes."""
    bars = Landing(spark, data_dir).read("price_bars")
    return us_audits.audit_utc_offsets(bars, settings.exchange_zone or NEW_YORK)


def approx_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price feed's distinct tickers and ticker-days per month, year and overall."""
    return statistics.compute_approx_coverage(
        localize_bars(Landing(spark, data_dir).read("price_bars"))
    )


def us_share_count_jumps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find likely stock splits, which make stored and fresh per-share figures incomparable."""
    return us_audits.find_share_count_jumps(
        UsMarket(Landing(spark, data_dir), settings).share_history()
    )


def us_trailing_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute quarterly ratios from trailing four-quarter earnings to remove seasonality."""
    market = UsMarket(Landing(spark, data_dir), settings).stage()
    quarters = with_trailing_income(market.accounts().where(col("freq") == QUARTERLY))
    return valuation.compute_trailing_ratios(
        market.quoted(quarters.where(is_after_cutoff(settings)))
    )


def us_index_valuation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each index's aggregate market cap, PBR, ROE and PER per run and period."""
    universe, markets = Markets(Landing(spark, data_dir), settings, [US]).for_members()
    return valuation.compute_index_valuation(
        universe.members(), markets.each[US].quoted()
    )


def us_sector_medians(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute median ratios by the sectors on the member pages, counting each company once."""
    landing = Landing(spark, data_dir)
    sectors = extract_us_sectors(landing.spread("symbol_pages"))
    return statistics.compute_sector_medians(
        sectors, Markets(landing, settings, [US]).fresh()
    )


def us_capped_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Weight each run's members by market cap, capping weights at 5% where feasible."""
    markets = Markets(Landing(spark, data_dir), settings, [US])
    members = markets.universe().members()
    market = markets.each[US]
    market_caps = valuation.compute_member_market_caps(
        members, market.close_history(), market.share_history()
    )
    return valuation.compute_capped_weights(market_caps)


def us_value_quintile_returns(
    spark: SparkSession,
    data_dir: str,
    stored_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute next-year price returns by quintile of stored PBR, to test for a value premium."""
    landing = Landing(spark, data_dir)
    company_cells = compute_consensus_cells(
        clean_cells(read_stored_cells(landing, stored_path))
    )
    return valuation.compute_quintile_returns(
        company_cells, UsMarket(landing, settings).close_history()
    )
