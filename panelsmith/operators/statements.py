"""Parse US financial statement lines into aligned per-period amounts and find failed downloads."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
    xxhash64,
)

from panelsmith.functions.dates import heading_day
from panelsmith.functions.text import plain_number
from panelsmith.scratch import materialize
from panelsmith.settings import Settings
from panelsmith.vocabulary import ANNUAL, DOWNLOAD_KEY, PERIOD_KEY, QUARTERLY

# Maps each measure to its statement and the vendor's line item names, in order of preference.
MEASURES = {
    "net_income": ("income", ["Net Income"]),
    "equity": (
        "balance",
        ["Stockholders Equity", "Total Stockholder Equity", "Common Stock Equity"],
    ),
    "assets": ("balance", ["Total Assets"]),
    "reported_eps": ("income", ["Diluted EPS", "Basic EPS"]),
}


def parse_statement_cells(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per cell, with null ``period_end`` or ``amount`` if unparsable."""
    cells = lines.select("*", posexplode("cells").alias("cell_no", "cell")).select(
        "*", "cell.*"
    )
    return cells.withColumns(
        {
            "period_end": heading_day(col("heading")),
            "amount": plain_number(col("raw_value")),
        }
    )


def parse_statement_entries(lines: DataFrame) -> DataFrame:
    """Return one typed row per line and dated column, keeping unparsable amounts as null."""
    dated_cells = parse_statement_cells(lines).where(col("period_end").isNotNull())
    return dated_cells.select(
        "line_id",
        "cell_no",
        *DOWNLOAD_KEY,
        "freq",
        "stmt",
        "item",
        "period_end",
        "amount",
    )


def filter_measure_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines whose statement and item map to a measure."""
    conditions = [
        (col("stmt") == stmt) & col("item").isin(items)
        for stmt, items in MEASURES.values()
    ]
    return lines.where(reduce(or_, conditions))


def extract_period_ends(lines: DataFrame) -> DataFrame:
    """Return every ``period_end`` in the measure lines, without deduplicating or parsing amounts.

    The small set of distinct headings is materialized eagerly so callers do not rescan all cells.
    """
    headings = (
        filter_measure_lines(lines)
        .select(explode("cells.heading").alias("heading"))
        .distinct()
    )
    return materialize(headings).select(heading_day(col("heading")).alias("period_end"))


def select_preferred_items(lines: DataFrame) -> DataFrame:
    """Select each measure's ``item`` and ``figure`` per download, frequency and period end.

    A measure uses the most preferred item that the download has at that frequency. The selection
    applies to all periods: missing values are never filled from a less preferred item.
    """

    def select_item(items: list[str]) -> Column:
        statement_window = Window.partitionBy(*DOWNLOAD_KEY, "freq")
        candidates = [
            when(
                count(item).over(statement_window) > 0,
                struct(lit(item).alias("item"), col(item).alias("figure")),
            )
            for item in items
        ]
        return coalesce(*candidates)

    # The pivot leaves one row per download, frequency and period end, regardless of line count.
    periods = _pivot_figures_by_item(lines).repartition(*DOWNLOAD_KEY)
    return periods.select(
        *PERIOD_KEY,
        *[select_item(items).alias(m) for m, (_, items) in MEASURES.items()],
    )


def align_accounts(lines: DataFrame) -> DataFrame:
    """Return the four measure amounts per download, frequency and period end of any selected item.

    ``eps_item`` and ``equity_item`` name the selected items. ``repeated`` is true on all rows of a
    download in which any selected item has a duplicate period.
    """
    # Null if no selected item has this period.
    is_duplicate_period = greatest(
        *[f"{measure}.figure.repeated" for measure in MEASURES]
    )
    return (
        select_preferred_items(lines)
        .where(is_duplicate_period.isNotNull())
        .select(
            *PERIOD_KEY,
            *[col(f"{measure}.figure.amount").alias(measure) for measure in MEASURES],
            col("reported_eps.item").alias("eps_item"),
            col("equity.item").alias("equity_item"),
            bool_or(is_duplicate_period)
            .over(Window.partitionBy(*DOWNLOAD_KEY))
            .alias("repeated"),
        )
    )


def filter_valid_accounts(accounts: DataFrame, vendor_errors: DataFrame) -> DataFrame:
    """Keep the accounts from successful downloads. Any failure excludes the entire download."""
    unambiguous = accounts.where(~col("repeated")).drop("repeated")
    return unambiguous.join(
        vendor_errors.select(*DOWNLOAD_KEY).distinct(), DOWNLOAD_KEY, "left_anti"
    )


def failed_downloads(accounts: DataFrame, vendor_errors: DataFrame) -> DataFrame:
    """Return one ``reason`` per failed download: its first request error, else a duplicate item."""
    first_error = F.min(struct("request_no", "error_id", "message")).alias("error")
    request_errors = vendor_errors.groupBy(*DOWNLOAD_KEY).agg(first_error)
    ambiguous = accounts.where("repeated").select(*DOWNLOAD_KEY).distinct()
    reason = when(col("error").isNull(), "repeated_item").otherwise("request_error")
    return request_errors.join(ambiguous, DOWNLOAD_KEY, "full").select(
        *DOWNLOAD_KEY, reason.alias("reason"), "error.request_no", "error.message"
    )


def is_after_cutoff(settings: Settings) -> Column:
    """Return whether a period ends on or after the configured start date for its frequency."""
    freq = col("freq")
    period_end = col("period_end")
    is_annual_in_range = (freq == ANNUAL) & (period_end >= settings.annual_start)
    return is_annual_in_range | (
        (freq == QUARTERLY) & (period_end >= settings.quarterly_start)
    )


def with_trailing_income(accounts: DataFrame) -> DataFrame:
    """Add trailing twelve-month income (``ttm_income``) and its quarter count (``n_quarters``).

    A 330-day lookback covers four quarters of a 52-week or calendar year, but never a fifth.
    ``ttm_income`` is null unless exactly four quarters have income.
    """
    ttm_window = (
        Window.partitionBy(*DOWNLOAD_KEY)
        .orderBy(unix_date("period_end"))
        .rangeBetween(-330, 0)
    )
    quarterly_income = when(col("freq") == QUARTERLY, col("net_income"))
    with_ttm = accounts.withColumns(
        {
            "n_quarters": count(quarterly_income).over(ttm_window),
            "ttm_income": F.sum(quarterly_income).over(ttm_window),
        }
    )
    return with_ttm.withColumn(
        "ttm_income", when(col("n_quarters") == 4, col("ttm_income"))
    )


def _pivot_figures_by_item(lines: DataFrame) -> DataFrame:
    """Pivot to one column per item, holding the period's ``amount`` and a duplicate entry flag.

    Redelivered copies of a line have the same entry hashes, so they are not flagged ``repeated``.
    """

    def aggregate_item(item: str) -> Column:
        entry_hash, amount = (
            when(col("item") == item, col(name)) for name in ("entry", "amount")
        )
        has_duplicates = F.min(entry_hash) != F.max(entry_hash)
        figure = struct(F.max(amount).alias("amount"), has_duplicates.alias("repeated"))
        return when(F.min(entry_hash).isNotNull(), figure).alias(item)

    entries = parse_statement_entries(filter_measure_lines(lines))
    periods = entries.withColumn("entry", xxhash64("line_id", "cell_no")).groupBy(
        *PERIOD_KEY
    )
    return periods.agg(
        *[aggregate_item(item) for _, items in MEASURES.values() for item in items]
    )
