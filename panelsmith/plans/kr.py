"""Reports on KR listings, company pages and chart payloads."""

from pyspark.sql import DataFrame, SparkSession

from panelsmith.operators import kr_audits, summaries
from panelsmith.operators.charts import count_record_outcomes
from panelsmith.operators.membership import cache_differences
from panelsmith.operators.pages import is_successful_response
from panelsmith.plans.markets import KrMarket, Markets
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources.landing import Landing
from panelsmith.vocabulary import DOWNLOAD_KEY, KR


def kr_code_cache_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each index's fallback members, deduplicated and with leading zeros restored."""
    return KrMarket(Landing(spark, data_dir)).cache


def kr_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract company names from profile page titles."""
    return KrMarket(Landing(spark, data_dir)).names()


def kr_cache_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find differences between each index's listing and its fallback list, which is never updated."""
    return cache_differences(
        Markets(Landing(spark, data_dir), settings, [KR]).universe()
    )


def kr_summary_table_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the financial summary table on each page; a null indicates a layout change."""
    pages = KrMarket(Landing(spark, data_dir)).downloads()
    return pages.where(is_successful_response()).select(
        *DOWNLOAD_KEY, "table_no", "n_matches"
    )


def kr_reported_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratios, net income and assets for each reported period, excluding estimates."""
    return summaries.get_reported_figures(
        KrMarket(Landing(spark, data_dir)).downloads()
    )


def kr_per_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported PER with the fallback formula to check whether a panel can mix the two."""
    chart_pages = Landing(spark, data_dir).read("chart_pages")
    return kr_audits.crosscheck_per(kr_reported_figures(spark, data_dir), chart_pages)


def kr_figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported ratios and accounts that changed between summary page downloads."""
    return kr_audits.find_figure_revisions(kr_reported_figures(spark, data_dir))


def kr_chart_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chart records rejected during parsing, by download and reason."""
    return count_record_outcomes(Landing(spark, data_dir).read("chart_pages"))


def kr_estimate_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare EPS estimates, which a refresh skips, with the figures reported later."""
    pages = KrMarket(Landing(spark, data_dir)).downloads()
    return kr_audits.compute_estimate_surprises(summaries.get_dated_columns(pages))
