"""Closing prices and market caps, built from the price, share count and chart streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, max_by, struct

from panelsmith.functions.dates import first_available_date
from panelsmith.functions.ratios import market_cap
from panelsmith.operators.charts import extract_daily_closes
from panelsmith.operators.feeds import (
    BAR_FIELDS,
    localize_bars,
    localize_share_counts,
    get_recent_bars,
)
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources.upserts import UpsertTable
from panelsmith.streaming.upserts import upsert_stream


def _get_month_end_bars(bars: DataFrame) -> DataFrame:
    latest = bars.groupBy("ticker", "month_end").agg(
        F.max(struct(*BAR_FIELDS)).alias("bar")
    )
    return latest.select("ticker", "month_end", "bar.*")


def _get_latest_market_caps(observations: DataFrame) -> DataFrame:
    latest = observations.groupBy("ticker").agg(
        F.max(struct("close_ts", "bar_id", "close_px")).alias("bar"),
        F.max(struct("shares_ts", "count_id", "shares")).alias("count"),
    )
    return latest.select("ticker", "bar.*", "count.*").withColumn(
        "market_cap", market_cap()
    )


def _get_latest_run_closes(closes: DataFrame) -> DataFrame:
    return closes.groupBy("ticker", "trade_date").agg(
        max_by("close_px", "run_date").alias("close_px"),
        F.max("run_date").alias("run_date"),
        F.min("first_run_date").alias("first_run_date"),
    )


MONTH_END_CLOSES = UpsertTable(
    "month_end_closes",
    "ticker string, month_end date, local_ts timestamp_ntz, bar_id bigint, close_px double",
    _get_month_end_bars,
)
MARKET_CAPS = UpsertTable(
    "market_caps",
    "ticker string, close_ts timestamp_ntz, bar_id bigint, close_px double, "
    "shares_ts timestamp_ntz, count_id bigint, shares double, market_cap double",
    _get_latest_market_caps,
)
KR_CLOSES = UpsertTable(
    "kr_closes",
    "ticker string, trade_date date, close_px double, run_date date, first_run_date date",
    _get_latest_run_closes,
)


def upsert_month_end_closes(price_bars: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the latest bar per ticker and month that is visible to a month-end as-of lookup."""
    month_end = last_day(first_available_date(col("local_ts")))
    bars = localize_bars(price_bars).withColumn("month_end", month_end)
    return upsert_stream(MONTH_END_CLOSES, bars, out_dir)


def upsert_market_caps(
    price_bars: DataFrame,
    share_counts: DataFrame,
    out_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the latest close, share count and market cap for each US company."""
    bars = get_recent_bars(price_bars, settings.as_of, settings.exchange_zone)
    counts = localize_share_counts(
        share_counts, settings.shares_start, settings.exchange_zone
    )
    observations = bars.withColumnRenamed("local_ts", "close_ts").unionByName(
        counts.withColumnRenamed("local_ts", "shares_ts"), allowMissingColumns=True
    )
    return upsert_stream(MARKET_CAPS, observations, out_dir).drop("bar_id", "count_id")


def upsert_kr_closes(chart_pages: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the KR daily close history. Values from later runs override earlier ones."""

    def extract_closes(pages: DataFrame) -> DataFrame:
        return extract_daily_closes(pages).withColumn("first_run_date", col("run_date"))

    return upsert_stream(KR_CLOSES, chart_pages, out_dir, prepare=extract_closes)
