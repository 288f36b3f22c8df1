"""Parse closing prices from KR chart payloads of ``data="yyyyMMdd|open|high|low|close|volume"`` records."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    dayofmonth,
    last_day,
    lit,
    max_by,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    substring_index,
    transform,
    unix_date,
    when,
)

from panelsmith.functions.dates import compact_day
from panelsmith.functions.text import printed_number
from panelsmith.operators.asof import asof_join
from panelsmith.operators.pages import is_successful_response
from panelsmith.vocabulary import DOWNLOAD_KEY

# The payload's record format, and the zero-based index of the close field within a record.
_RECORD_PATTERN = r'data="([0-9]{8}\|[^"]+)"'
_CLOSE_FIELD = 4


def parse_chart_records(chart_pages: DataFrame) -> DataFrame:
    """Parse successful responses into records with their ``position``. Unparseable fields are null.

    Pages are parsed map-side without deduplication, so a duplicate page yields duplicate records.
    A page without records yields one row with a null position.
    """
    records = chart_pages.where(is_successful_response()).select(
        *DOWNLOAD_KEY, posexplode_outer(_extract_records()).alias("position", "record")
    )
    records = records.withColumn("close_text", _close_text(col("record")))
    return records.select(
        *DOWNLOAD_KEY,
        "position",
        compact_day(col("record")).alias("trade_date"),
        printed_number(col("close_text")).alias("close_px"),
    )


def extract_daily_closes(
    chart_pages: DataFrame, across_downloads: bool = False
) -> DataFrame:
    """Return one close per download and day, taken from the day's last valid record.

    With ``across_downloads``, a ticker's downloads are combined and later run dates take precedence.
    """
    keys, recency = DOWNLOAD_KEY, col("position")
    if across_downloads:
        keys = ["ticker"]
        recency = unix_date("run_date").cast("bigint") * 2**32 + recency
    last_valid_close = max_by("close_px", when(is_valid_record(), recency))
    by_day = parse_chart_records(chart_pages).groupBy(*keys, "trade_date")
    return by_day.agg(last_valid_close.alias("close_px")).where(
        col("close_px").isNotNull()
    )


def close_history(chart_pages: DataFrame) -> DataFrame:
    """Return one close per ticker and day, from the latest download that has one."""
    return extract_daily_closes(chart_pages, across_downloads=True)


def month_end_closes(chart_pages: DataFrame) -> DataFrame:
    """Return each download's last close per month as an ``observation`` keyed by the month-end ``day``.

    Map-side aggregation reduces each page to one close per month before the shuffle.
    """
    day_then_position = dayofmonth("trade_date").cast("bigint") * 2**32 + col(
        "position"
    )
    recency = when(is_valid_record(), day_then_position)
    by_month = parse_chart_records(chart_pages).groupBy(
        *DOWNLOAD_KEY, last_day("trade_date").alias("day")
    )
    last_closes = by_month.agg(
        *[max_by(name, recency).alias(name) for name in ("trade_date", "close_px")]
    )
    return last_closes.where(col("close_px").isNotNull()).select(
        *DOWNLOAD_KEY, "day", struct("trade_date", "close_px").alias("observation")
    )


def with_month_end_close(periods: DataFrame, closes: DataFrame) -> DataFrame:
    """Add the download's latest close from ``month_end_closes`` as of each ``period_end``."""
    matched = asof_join(periods, DOWNLOAD_KEY, "period_end", close=closes)
    return matched.select(*periods.columns, "close.*")


def count_record_outcomes(chart_pages: DataFrame) -> DataFrame:
    """Count the records kept, and those dropped for each reason, per download.

    Each page is reduced to its counts map-side, and duplicates are only removed afterwards.
    """

    def parse_fields(record: Column) -> Column:
        return struct(
            compact_day(record).alias("day"), _close_text(record).alias("close")
        )

    complete_records = F.filter(
        transform("records", parse_fields), lambda record: record["close"].isNotNull()
    )
    validated = (
        chart_pages.where(is_successful_response())
        .withColumn("records", coalesce(_extract_records(), array()))
        .withColumn("complete", complete_records)
        .withColumn(
            "dated", F.filter("complete", lambda record: record["day"].isNotNull())
        )
        .withColumn(
            "valid", F.filter("dated", lambda r: printed_number(r["close"]).isNotNull())
        )
    )
    steps = ["records", "complete", "dated", "valid", array_distinct("valid.day")]
    sizes = [size(step).cast("bigint") for step in steps]
    drop_counts = [before - after for before, after in pairwise(sizes)]
    count_cols = [
        "n_records",
        "n_short",
        "n_bad_date",
        "n_bad_close",
        "n_replaced",
        "n_kept",
    ]
    return (
        validated.select(*DOWNLOAD_KEY, sizes[0], *drop_counts, sizes[-1])
        .toDF(*DOWNLOAD_KEY, *count_cols)
        .distinct()
    )


def is_valid_record() -> Column:
    """Return whether a record has a valid date and a parseable close."""
    return col("trade_date").isNotNull() & col("close_px").isNotNull()


def _extract_records() -> Column:
    return regexp_extract_all("body", lit(_RECORD_PATTERN), 1)


def _close_text(record: Column) -> Column:
    """Extract the raw close field, or null if the record has too few fields."""
    fields_through_close = substring_index(record, "|", _CLOSE_FIELD + 1)
    is_complete = substring_index(record, "|", _CLOSE_FIELD) != record
    return when(is_complete, substring_index(fields_through_close, "|", -1))
