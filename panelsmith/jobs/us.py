"""Jobs that publish the cleaned US tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelsmith.operators import feeds, splits, valuation
from panelsmith.operators.cells import deduplicate_cells
from panelsmith.operators.statements import parse_statement_entries
from panelsmith.plans.markets import Markets, UsMarket
from panelsmith.scratch import materialize
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources.landing import Landing
from panelsmith.sources.quote_index import QuoteIndex
from panelsmith.sources.releases import Output
from panelsmith.vocabulary import PERIOD_KEY, RATIOS, US


def us_universe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ``members`` of every US run, and the ``aborted`` runs with their cause."""
    universe = Markets(Landing(spark, data_dir), names=[US]).universe()
    members = universe.members().drop("market")
    return Output(spark, out_dir).publish(members=members, aborted=universe.aborted())


def us_statements_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``statements``: one typed row per statement line and period, empty cells included."""
    lines = Landing(spark, data_dir).read("statement_lines").distinct()
    return Output(spark, out_dir).publish(statements=parse_statement_entries(lines))


def us_close_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ten years of ``closes`` in exchange time, with corrections applied."""
    closes = UsMarket(Landing(spark, data_dir), settings).close_history()
    return Output(spark, out_dir).publish(closes=closes)


def us_share_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``shares`` outstanding in local time, one count per ticker and timestamp."""
    shares = UsMarket(Landing(spark, data_dir), settings).share_history()
    return Output(spark, out_dir).publish(shares=shares)


def us_quote_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the daily index of closes and share counts from new feed files, and return it.

    Each row holds the latest close and share count known at 00:00, valid from ``quote_date`` until
    ``next_date``. Late-arriving and corrected observations are merged in by event time. A refresh
    whose ``quote_index`` points to the same directory reads its period quotes from this index.
    """
    index = QuoteIndex(spark, out_dir or settings.quote_index)
    index.advance(Landing(spark, data_dir), settings)
    return index.rows()


def us_ratios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the five ``ratios`` of every US download and period, and the ``failed_downloads``."""
    market = UsMarket(Landing(spark, data_dir), settings)
    ratios = market.records().select(*PERIOD_KEY, *RATIOS)
    return Output(spark, out_dir).publish(
        ratios=ratios, failed_downloads=market.failed_downloads()
    )


def us_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``failures``: the US members whose download failed, with one reason each."""
    universe, markets = Markets(Landing(spark, data_dir), names=[US]).for_members()
    failures = markets.failures(universe.members()).select(
        "index_id", "run_date", "ticker", "reason", "request_no", "message"
    )
    return Output(spark, out_dir).publish(failures=failures)


def us_daily_valuation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each US company's ``valuation`` on every trading day: market cap, PBR and PER."""
    market = UsMarket(Landing(spark, data_dir), settings)
    return Output(spark, out_dir).publish(valuation=market.daily_valuation())


def us_split_adjusted_eps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the stored US ``eps``, split-adjusted to the as-of date, alongside the stored panels.

    A stored value uses the share basis of the date it was recorded, so after a split it is no
    longer comparable with newer values in the same row.
    """
    landing = Landing(spark, data_dir)
    is_us_eps = (col("market") == US) & (col("metric") == "EPS")
    stored_eps = landing.read("stored_cells").where(is_us_eps)
    ticker_splits = splits.collect_ticker_splits(
        landing.read("corporate_actions"), settings.as_of
    )
    eps = splits.adjust_eps_for_splits(
        materialize(deduplicate_cells(stored_eps)),
        landing.read("cell_dates"),
        ticker_splits,
    )
    return Output(spark, out_dir).publish(eps=eps)


def us_index_levels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each US index's daily price ``levels``, the benchmark for its members' returns.

    An index starts at 100 and is rebalanced to capped weights on each run date. Splits and
    membership changes do not affect the level; cash dividends are ignored.
    """
    landing = Landing(spark, data_dir)
    markets = Markets(landing, settings, [US])
    universe = markets.universe()
    market = markets.each[US]
    (first_run_date,) = universe.runs.agg(F.min("run_date")).first()
    # Apply corrections only once, and collapse the bars before the first run to one per ticker.
    positive_closes = market.close_history().where(col("close_px") > 0)
    closes = materialize(
        feeds.filter_visible_at_midnight(
            positive_closes, feeds.BAR_FIELDS, first_run_date or settings.as_of
        )
    )
    market_caps = valuation.compute_member_market_caps(
        universe.members(), closes, market.share_history()
    )
    weights = materialize(valuation.compute_capped_weights(market_caps))
    ticker_splits = splits.collect_ticker_splits(
        landing.read("corporate_actions"), settings.as_of
    )
    levels = splits.compute_index_levels(weights, closes, ticker_splits, settings.as_of)
    return Output(spark, out_dir).publish(levels=levels)
