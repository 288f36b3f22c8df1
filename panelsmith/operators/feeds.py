"""Prepare the US price and share-count feeds and compute ratios from them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    greatest,
    lit,
    max_by,
    try_divide,
    unix_date,
)

from panelsmith.functions.dates import (
    utc_to_exchange_time,
    first_available_date,
    start_of_day,
    wall_clock,
    utc_to_local_time,
)
from panelsmith.functions.ratios import (
    earnings_per_share,
    price_to_book,
    price_to_earnings,
)
from panelsmith.functions.text import finite_or_null
from panelsmith.operators.asof import asof_join, build_daily_series, with_next_lookup
from panelsmith.vocabulary import QUARTERLY

CLOSE_HISTORY_YEARS = 10

# Observation fields in sort order: the latest timestamp wins, with ties going to the latest correction.
BAR_FIELDS = ["local_ts", "bar_id", "close_px"]
SHARE_COUNT_FIELDS = ["local_ts", "count_id", "shares"]


def localize_bars(price_bars: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Convert bars to exchange time using ``time_zone`` or their own offset. Non-finite closes become null."""
    utc_ts = col("ts_utc")
    local_ts = (
        utc_to_local_time(utc_ts, time_zone)
        if time_zone
        else utc_to_exchange_time(utc_ts, col("offset_min"))
    )
    close = finite_or_null(col("close_px")).alias("close_px")
    return price_bars.select("ticker", local_ts.alias("local_ts"), "bar_id", close)


def history_start(as_of: date) -> Column:
    """Return the first date of the price history lookback window."""
    return add_months(lit(as_of), -12 * CLOSE_HISTORY_YEARS)


def filter_observed_since(
    observations: DataFrame, start_date: Column | date
) -> DataFrame:
    """Keep the observations at or after 00:00 on ``start_date``."""
    return observations.where(col("local_ts") >= start_of_day(start_date))


def get_recent_bars(
    price_bars: DataFrame, as_of: date, time_zone: str | None = None
) -> DataFrame:
    """Return the localized bars from ten years before ``as_of`` onward."""
    start_date = history_start(as_of)
    # Implied by the exact filter below, but uses stored columns so that predicate pushdown can skip files.
    pushdown_filter = (col("ts_utc") >= start_of_day(date_sub(start_date, 1))) | (
        col("offset_min") > 24 * 60
    )
    return filter_observed_since(
        localize_bars(price_bars.where(pushdown_filter), time_zone), start_date
    )


def localize_share_counts(
    share_counts: DataFrame, start_date: date, time_zone: str | None = None
) -> DataFrame:
    """Return share counts with a parseable timestamp from ``start_date`` on. Non-finite counts become null."""
    localized = share_counts.select(
        "ticker",
        wall_clock(col("observed_at"), time_zone).alias("local_ts"),
        "count_id",
        finite_or_null(col("shares")).alias("shares"),
    )
    return filter_observed_since(localized, start_date)


def deduplicate_observations(observations: DataFrame, fields: list[str]) -> DataFrame:
    """Keep the last observation in feed order per ticker and timestamp, even if its value is null."""
    ts_col, sequence_col, value_col = fields
    return observations.groupBy("ticker", ts_col).agg(
        F.max(sequence_col).alias(sequence_col),
        max_by(value_col, sequence_col).alias(value_col),
    )


def filter_visible_at_midnight(
    observations: DataFrame, fields: list[str], start_date: date
) -> DataFrame:
    """Keep the observations that an as-of lookup at 00:00 can match on any day from ``start_date`` on."""
    available_date = greatest(first_available_date(col("local_ts")), lit(start_date))
    return build_daily_series(observations, ["ticker"], available_date, fields).select(
        "ticker", "observation.*"
    )


def build_midnight_series(
    observations: DataFrame,
    fields: list[str],
    lookup_dates: DataFrame,
    start_date: date,
) -> DataFrame:
    """Reduce each ticker's observations to those an as-of lookup at 00:00 on ``lookup_dates`` can match."""
    bucketed = with_next_lookup(
        observations, first_available_date(col("local_ts")), lookup_dates, start_date
    )
    return build_daily_series(bucketed, ["ticker"], col("next_lookup"), fields)


def with_quotes(
    periods: DataFrame, bars: DataFrame, share_counts: DataFrame, start_date: date
) -> DataFrame:
    """Add the latest close and share count as of 00:00 on each period end, with their timestamps.

    No period may end before ``start_date``. ``periods`` is read twice.
    """
    period_ends = periods.select("period_end")
    closes = build_midnight_series(bars, BAR_FIELDS, period_ends, start_date)
    return with_quotes_from_series(
        periods,
        closes,
        build_midnight_series(
            share_counts, SHARE_COUNT_FIELDS, period_ends, start_date
        ),
    )


def with_quotes_from_series(
    periods: DataFrame, closes: DataFrame, shares: DataFrame
) -> DataFrame:
    """Add quotes like ``with_quotes``, from two ``build_midnight_series`` results covering every period end."""
    return asof_join(
        periods, ["ticker"], "period_end", bar=closes, count=shares
    ).select(
        *periods.columns,
        col("bar.local_ts").alias("close_ts"),
        "bar.close_px",
        col("count.local_ts").alias("shares_ts"),
        "count.shares",
    )


def with_computed_ratios(periods_with_quotes: DataFrame) -> DataFrame:
    """Add the five ratios and a ``record_no`` that sorts earlier period ends first.

    ROE and ROA are fractions based on the period's own net income and are not annualised.
    """
    eps = earnings_per_share()
    return periods_with_quotes.withColumns(
        {
            "roe": try_divide("net_income", "equity"),
            "pbr": price_to_book(),
            "per": price_to_earnings(col("close_px"), eps, col("freq") == QUARTERLY),
            "roa": try_divide("net_income", "assets"),
            "eps": eps,
            "record_no": unix_date("period_end"),
        }
    )
