"""Locate the financial summary table on KR summary pages and parse its ratios."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    desc,
    exists,
    get,
    lit,
    nullif,
    replace,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from panelsmith.functions import grids
from panelsmith.functions.dates import month_end
from panelsmith.functions.ratios import price_to_earnings
from panelsmith.functions.text import printed_number
from panelsmith.operators.charts import with_month_end_close
from panelsmith.operators.pages import is_successful_response, with_tables
from panelsmith.operators.skew import KeyCounts, sharded_join
from panelsmith.scratch import materialize
from panelsmith.vocabulary import ANNUAL, DOWNLOAD_KEY, QUARTERLY, RATIOS

# Text to match on the page: section headings, the estimate marker and row label prefixes.
ANNUAL_SECTION = "Annual"
QUARTER_SECTION = "Net Quarter"
ESTIMATE_MARK = "(E)"
FIGURE_LABELS = {
    "roe": "ROE",
    "pbr": "PBR",
    "per": "PER",
    "roa": "ROA",
    "eps": "EPS",
    "net_income": "당기순이익",
    "assets": "자산총계",
}


def extract_summary_tables(summary_pages: DataFrame) -> DataFrame:
    """Extract the financial summary table from each page, returning one row per download.

    ``table_no`` is the index of the first of the ``n_matches`` tables that match the summary
    layout, or null if none does. ``sections`` and ``periods`` hold the cells of that table's first
    two header rows, and each figure column holds the cells of its first matching row.
    """
    pages = with_tables(summary_pages).withColumn(
        "matches", transform("tables", _is_summary_table)
    )
    first_match = nullif(array_position("matches", True), lit(0)).cast("int") - 1
    selected_tables = pages.select(
        *DOWNLOAD_KEY,
        "http_status",
        first_match.alias("table_no"),
        size(array_remove("matches", False)).cast("bigint").alias("n_matches"),
        get("tables", first_match).alias("table"),
    )
    table, labels = col("table"), col("labels")
    rows = {
        figure: _first_matching_row(table, labels, prefix)
        for figure, prefix in FIGURE_LABELS.items()
    }
    rows |= {
        "sections": grids.get_row_cells(table, 0),
        "periods": grids.get_row_cells(table, 1),
    }
    with_labels = selected_tables.withColumns(
        {"labels": grids.get_body_texts(table, 0), "width": table["width"]}
    )
    return (
        with_labels.withColumns(rows)
        .drop("table", "labels")
        .dropDuplicates(DOWNLOAD_KEY)
    )


def parse_summary_columns(summaries: DataFrame) -> DataFrame:
    """Explode each summary into one row per data column and parse its headings and figures.

    ``freq`` is null for an unknown section, and ``period_end`` is null for an unparseable period.
    """

    def cell_text(row_name: str) -> Column:
        return grids.get_cell_text(col(row_name), col("col_no"))

    headings = {"section": cell_text("sections"), "period": cell_text("periods")}
    columns = grids.explode_columns(summaries).withColumns(headings)
    section = col("section")
    period = col("period")
    freq = when(section.contains(ANNUAL_SECTION), ANNUAL)
    freq = freq.when(section.contains(QUARTER_SECTION), QUARTERLY)
    # Map one parser over an array; a copy per figure would exceed the JVM's compilation size limit.
    figure_texts = array(*map(cell_text, FIGURE_LABELS))
    columns = columns.withColumn("numbers", transform(figure_texts, printed_number))
    return columns.where(col("col_no") > 0).select(
        *DOWNLOAD_KEY,
        "col_no",
        section.alias("section"),
        period.alias("period"),
        period.contains(ESTIMATE_MARK).alias("is_estimate"),
        freq.alias("freq"),
        month_end(replace(period, lit(ESTIMATE_MARK))).alias("period_end"),
        *[get("numbers", i).alias(figure) for i, figure in enumerate(FIGURE_LABELS)],
    )


def get_dated_columns(summaries: DataFrame) -> DataFrame:
    """Return the summary columns with a known frequency and period, including estimates."""
    return (
        parse_summary_columns(summaries)
        .dropna(subset=["freq", "period_end"])
        .drop("period")
    )


def get_reported_figures(summaries: DataFrame) -> DataFrame:
    """Return the figures for reported periods, excluding estimates."""
    return get_dated_columns(summaries).where(~col("is_estimate")).drop("is_estimate")


def get_valid_figures(summaries: DataFrame, chart_pages: DataFrame) -> DataFrame:
    """Return the reported figures of downloads whose chart request also succeeded."""
    successful_charts = (
        chart_pages.where(is_successful_response()).select(*DOWNLOAD_KEY).distinct()
    )
    return get_reported_figures(summaries).join(
        successful_charts, DOWNLOAD_KEY, "left_semi"
    )


def computed_per() -> Column:
    """Compute PER from the close, using ``section`` rather than ``freq`` to detect quarterly EPS."""
    is_quarterly_eps = col("section").contains(QUARTER_SECTION)
    return price_to_earnings(col("close_px"), col("eps"), is_quarterly_eps)


def roa_with_fallback() -> Column:
    """Return the reported ROA, falling back to net income over assets. Both are percentages."""
    return coalesce("roa", try_divide("net_income", "assets") * 100)


def needs_close() -> Column:
    """Check whether a row has an EPS but no PER, and so needs a close price to compute one."""
    return col("per").isNull() & col("eps").isNotNull()


def get_latest_annual_figures(figures: DataFrame) -> DataFrame:
    """Return each company's latest annual column with at least one non-null ratio.

    Ties are broken by latest download, then leftmost column. Close prices are not needed, since
    PER is only computed for rows that already have an EPS. The annual figures are materialized
    first so that each is parsed once, in tasks separate from the sort.
    """
    annual = materialize(figures.where(col("freq") == ANNUAL)).withColumn(
        "roa", roa_with_fallback()
    )
    ticker_window = Window.partitionBy("ticker")
    latest_first = ticker_window.orderBy(desc("period_end"), desc("run_date"), "col_no")
    ranked = annual.dropna(how="all", subset=RATIOS).withColumn(
        "age", row_number().over(latest_first)
    )
    return ranked.where(col("age") == 1).drop("age")


def with_fallback_ratios(figures: DataFrame, closes: DataFrame) -> DataFrame:
    """Fill in missing ROA and PER, and add ``record_no`` to order columns from left to right."""
    return with_month_end_close(figures, closes).withColumns(
        {
            "roa": roa_with_fallback(),
            "per": coalesce("per", computed_per()),
            "record_no": col("col_no"),
        }
    )


def failed_downloads(summaries: DataFrame, chart_pages: DataFrame) -> DataFrame:
    """Like ``find_failed_downloads``, but check every download with a summary or chart page."""
    return _select_failures(
        _join_request_outcomes(summaries, chart_pages, "full"), DOWNLOAD_KEY
    )


def find_failed_downloads(
    expected_downloads: DataFrame,
    summaries: DataFrame,
    chart_pages: DataFrame,
    key_counts: KeyCounts | None = None,
) -> DataFrame:
    """Return rows whose download failed, with the first ``reason`` and that page's ``http_status``."""
    outcomes = _join_request_outcomes(summaries, chart_pages, "left")
    joined = sharded_join(
        expected_downloads,
        outcomes,
        DOWNLOAD_KEY,
        expected_downloads.columns,
        "left",
        key_counts,
    )
    return _select_failures(joined, expected_downloads.columns)


def _join_request_outcomes(
    summaries: DataFrame, chart_pages: DataFrame, how: str
) -> DataFrame:
    status_fields = ["http_status", is_successful_response().alias("ok")]
    pages = summaries.select(
        *DOWNLOAD_KEY, struct(*status_fields, "table_no").alias("summary")
    )
    charts = chart_pages.select(*DOWNLOAD_KEY, "http_status").distinct()
    return pages.join(
        charts.select(*DOWNLOAD_KEY, struct(*status_fields).alias("chart")),
        DOWNLOAD_KEY,
        how,
    )


def _select_failures(outcomes: DataFrame, columns: list[str]) -> DataFrame:
    def build_failure(reason: str, page: str) -> Column:
        return struct(lit(reason).alias("reason"), f"{page}.http_status")

    first_failure = (
        when(
            ~col("summary.ok").eqNullSafe(True),
            build_failure("summary_request", "summary"),
        )
        .when(
            col("summary.table_no").isNull(),
            build_failure("no_summary_table", "summary"),
        )
        .when(
            ~col("chart.ok").eqNullSafe(True), build_failure("chart_request", "chart")
        )
    )
    failed = outcomes.withColumn("failure", first_failure).where(
        col("failure").isNotNull()
    )
    return failed.select(*columns, "failure.*")


def _is_summary_table(table: Column) -> Column:
    """Check for at least two header rows, annual and quarterly sections, and ROE and EPS rows."""

    def any_contains(texts: Column, substring: str) -> Column:
        return exists(texts, lambda text: text.contains(substring))

    sections = grids.get_row_cells(table, 0)["text"]
    labels = grids.get_body_texts(table, 0)
    return (
        (table["n_head"] >= 2)
        & any_contains(sections, ANNUAL_SECTION)
        & any_contains(sections, QUARTER_SECTION)
        & any_contains(labels, FIGURE_LABELS["roe"])
        & any_contains(labels, FIGURE_LABELS["eps"])
    )


def _first_matching_row(table: Column, labels: Column, prefix: str) -> Column:
    position = array_position(
        transform(labels, lambda label: label.startswith(prefix)), True
    )
    return when(
        position > 0,
        grids.get_row_cells(table, table["n_head"] + position.cast("int") - 1),
    )
