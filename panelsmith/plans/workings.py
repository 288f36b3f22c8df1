"""Intermediate tables of a refresh, for tracing a panel value back to the raw landing data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, explode, posexplode, row_number

from panelsmith.functions import grids
from panelsmith.functions.dates import wall_clock
from panelsmith.functions.labels import label_sort_key, period_label
from panelsmith.functions.text import normalize_panel_key, printed_number
from panelsmith.operators import charts, merge, statements, summaries, universe
from panelsmith.operators.matrices import build_sheet_rows, with_row_positions
from panelsmith.plans.deliveries import RefreshBatch
from panelsmith.plans.markets import KrMarket, Markets, UsMarket
from panelsmith.plans.panels import index_cells
from panelsmith.plans.runs import aligned_cells
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources.landing import Landing
from panelsmith.sources.panel_store import read_stored_cells
from panelsmith.vocabulary import (
    CELL_KEY,
    DOWNLOAD_KEY,
    NEW_YORK,
    PERIOD_KEY,
    RATIOS,
    SHEET_KEY,
)


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link with a stock code on the fetched KR listing pages, with its position."""
    page_key = ["index_id", "run_date", "page_no"]
    pages = universe.extract_listing_links(
        Landing(spark, data_dir).spread("listing_pages")
    )
    links = pages.dropDuplicates(page_key).select(
        "*", posexplode("links").alias("position", "link")
    )
    return links.select(*page_key, "position", "link.ticker", "link.company_name")


def listing_pages_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages used by each KR run: those before its first page without links."""
    listings = universe.build_kr_listings(
        Landing(spark, data_dir).spread("listing_pages")
    )
    return listings.select(
        "index_id", "run_date", explode("pages_read").alias("page_no")
    )


def valid_chart_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid chart record with its position, before deduplication by trade date."""
    pages = Landing(spark, data_dir).read("chart_pages")
    return charts.parse_chart_records(pages).where(charts.is_valid_record()).distinct()


def summary_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency, period end and estimate flag parsed from each summary column header."""
    columns = summaries.parse_summary_columns(
        KrMarket(Landing(spark, data_dir)).downloads()
    )
    return columns.drop(*summaries.FIGURE_LABELS)


def summary_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary row selected for each figure, with each cell's text and parsed number."""
    tables = KrMarket(Landing(spark, data_dir)).downloads()
    figure_rows = tables.unpivot(
        [*DOWNLOAD_KEY, "width"], list(summaries.FIGURE_LABELS), "figure", "row"
    )
    positions = grids.explode_columns(figure_rows.where(col("row").isNotNull()))
    cell_texts = positions.withColumn(
        "cell_text", grids.get_cell_text(col("row"), col("col_no"))
    )
    return cell_texts.where(col("col_no") > 0).select(
        *DOWNLOAD_KEY,
        "figure",
        grids.get_cell_text(col("row"), 0).alias("row_label"),
        "col_no",
        "cell_text",
        printed_number(col("cell_text")).alias("number"),
    )


def statement_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement cell's raw heading and value with the parsed date and amount."""
    lines = Landing(spark, data_dir).read("statement_lines").distinct()
    parsed_cells = statements.parse_statement_cells(lines)
    return parsed_cells.select(
        "line_id", "cell_no", "heading", "period_end", "raw_value", "amount"
    )


def statement_items_chosen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item selected for each measure, with its amounts and any duplicate period."""
    preferred_items = statements.select_preferred_items(
        Landing(spark, data_dir).spread("statement_lines")
    )
    measure_items = preferred_items.unpivot(
        PERIOD_KEY, list(statements.MEASURES), "measure", "choice"
    )
    non_null_items = measure_items.where(col("choice.figure").isNotNull())
    return non_null_items.select(
        *PERIOD_KEY, "measure", "choice.item", "choice.figure.*"
    )


def share_count_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each share count's timestamp: raw, at its own UTC offset and in exchange time."""
    share_counts = (
        Landing(spark, data_dir).read("share_counts").drop("shares").distinct()
    )
    observed_at = col("observed_at")
    zone = settings.exchange_zone or NEW_YORK
    return share_counts.withColumns(
        {"local_ts": wall_clock(observed_at), "zone_ts": wall_clock(observed_at, zone)}
    )


def us_period_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number each US download's periods by date, label them and flag those that get ratios."""
    period_window = Window.partitionBy(*DOWNLOAD_KEY, "freq").orderBy("period_end")
    accounts = UsMarket(Landing(spark, data_dir)).accounts()
    return accounts.select(
        *PERIOD_KEY,
        row_number().over(period_window).alias("period_no"),
        period_label(),
        statements.is_after_cutoff(settings).alias("gets_ratios"),
    )


def us_ratio_workings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each US ratio record with all the inputs used to compute it."""
    records = UsMarket(Landing(spark, data_dir), settings).records()
    return records.select(
        *PERIOD_KEY, *statements.MEASURES, "close_px", "shares", *RATIOS
    )


def explain_kr_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each KR record's reported ROA and PER, the fallback inputs and the final values."""
    market = KrMarket(Landing(spark, data_dir))
    reported_columns = {"reported_roa": col("roa"), "reported_per": col("per")}
    figures = market.periods().withColumns(reported_columns)
    records = summaries.with_fallback_ratios(figures, market.closes())
    roa_columns = ["reported_roa", "net_income", "assets", "roa"]
    per_columns = ["reported_per", "trade_date", "close_px", "eps", "per"]
    return records.select(
        *DOWNLOAD_KEY, "col_no", "section", "period_end", *roa_columns, *per_columns
    )


def build_ratio_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ratio records of both markets and frequencies in one table."""
    records = Markets(Landing(spark, data_dir), settings).records()
    return records.select("market", *PERIOD_KEY, "record_no", *RATIOS)


def get_fresh_member_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fresh ratios for each index's latest run, restricted to that run's members."""
    batch = RefreshBatch.latest(Landing(spark, data_dir), settings)
    return batch.offered()


def map_stored_keys_to_tickers(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Map each distinct raw row key in the stored panels to its normalized ticker."""
    stored_cells = read_stored_cells(Landing(spark, data_dir), stored_path)
    raw_key = col("ticker").alias("typed_key")
    key_counts = stored_cells.groupBy("market", raw_key).agg(
        count("*").alias("n_cells")
    )
    return key_counts.withColumn(
        "ticker", normalize_panel_key(col("market"), col("typed_key"))
    )


def build_stored_matrices(
    spark: SparkSession, data_dir: str, stored_path: str | None = None
) -> DataFrame:
    """Return each stored sheet as a matrix, with rows ordered by ticker and values by period."""
    return with_row_positions(
        build_sheet_rows(index_cells(spark, data_dir, stored_path))
    )


def reindex_stored_panels(
    spark: SparkSession,
    data_dir: str,
    stored_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reindex the stored panels to each index's current members, without filling empty cells."""
    current_universe = Markets(Landing(spark, data_dir), settings).universe().current()
    return merge.reindex_cells(
        index_cells(spark, data_dir, stored_path), current_universe
    )


def merge_period_labels(
    spark: SparkSession,
    data_dir: str,
    stored_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each sheet's stored and new labels after a refresh, numbered in period order."""
    stored_cells = read_stored_cells(Landing(spark, data_dir), stored_path)
    labels = merge.get_sheet_labels(
        stored_cells, get_fresh_member_ratios(spark, data_dir, settings)
    )
    label_window = Window.partitionBy(*SHEET_KEY).orderBy(
        label_sort_key(col("period_label"))
    )
    return labels.withColumn("label_pos", row_number().over(label_window))


def merge_workings(
    spark: SparkSession,
    data_dir: str,
    stored_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return every cell of the refreshed panels with its stored, fresh and merged values."""
    member_cells = aligned_cells(spark, data_dir, stored_path, settings).where(
        "is_member"
    )
    return member_cells.select(
        *CELL_KEY, "stored_value", "fresh_value", merge.merged_value()
    )
