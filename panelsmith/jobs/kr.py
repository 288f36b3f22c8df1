"""Jobs that publish the cleaned KR market tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, when

from panelsmith.operators.charts import extract_daily_closes
from panelsmith.operators.pages import parse_company_tables, explode_table_cells
from panelsmith.operators.universe import (
    build_kr_listings,
    extract_listed_members,
    with_company_names,
)
from panelsmith.plans.markets import KrMarket, Markets
from panelsmith.scratch import materialize
from panelsmith.session import run_concurrently
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources.landing import Landing
from panelsmith.sources.releases import Output
from panelsmith.vocabulary import DOWNLOAD_KEY, KR, RATIOS

_NAMED_MEMBER_COLUMNS = ["index_id", "run_date", "ticker", "company_name"]


def kr_listing_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ``members`` in each run's listing, and the ``aborted`` runs by page."""
    listings = materialize(
        build_kr_listings(Landing(spark, data_dir).spread("listing_pages"))
    )
    aborted = listings.where(col("abort_cause").isNotNull()).drop("pages_read", "links")
    return Output(spark, out_dir).publish(
        members=extract_listed_members(listings), aborted=aborted
    )


def kr_universe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each KR run's ``members`` after fallbacks, with company names, and ``aborted`` runs."""
    markets = Markets(Landing(spark, data_dir), settings, [KR])
    universe, company_names = run_concurrently(
        spark, markets.universe, lambda: materialize(markets.each[KR].names())
    )
    named_members = with_company_names(
        universe.members("uses_cache"), universe.runs, company_names
    )
    origin = when(col("uses_cache"), "cache").otherwise("listing")
    members = named_members.select(*_NAMED_MEMBER_COLUMNS, origin.alias("origin"))
    return Output(spark, out_dir).publish(members=members, aborted=universe.aborted())


def html_table_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ``cells`` of every table on every summary page, with headers and row labels.

    Pages whose spans exceed the maximum grid size are published as ``unreadable``.
    """
    parsed = parse_company_tables(Landing(spark, data_dir).spread("summary_pages"))
    observation = Observation()
    is_unreadable = col("tables").isNull()
    with Output(spark, out_dir).new_release() as release:
        observed = parsed.observe(
            observation, count_if(is_unreadable).alias("n_unreadable")
        )
        cells = release.write("cells", explode_table_cells(observed))
        # Unreadable pages are very rare, so re-parse to identify them only if any were observed.
        unreadable = parsed.where(is_unreadable & (observation.get["n_unreadable"] > 0))
        release.write("unreadable", unreadable.select(*DOWNLOAD_KEY))
    return cells


def kr_daily_closes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``closes``: one valid closing price per KR download and trading day."""
    pages = Landing(spark, data_dir).read("chart_pages")
    return Output(spark, out_dir).publish(closes=extract_daily_closes(pages))


def kr_ratios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the five ``ratios`` per KR download and period, and the ``failed_downloads``."""
    market = KrMarket(Landing(spark, data_dir))
    run_concurrently(spark, market.stage, market.stage_prices)
    ratios = market.records().select(
        *DOWNLOAD_KEY, "col_no", "freq", "period_end", *RATIOS
    )
    return Output(spark, out_dir).publish(
        ratios=ratios, failed_downloads=market.failed_downloads()
    )


def kr_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish KR members' download ``failures``, with company name and first failure reason."""
    universe, markets = Markets(Landing(spark, data_dir), settings, [KR]).for_members()
    failures = markets.named_failures(universe).select(
        *_NAMED_MEMBER_COLUMNS, "reason", "http_status"
    )
    return Output(spark, out_dir).publish(failures=failures)
