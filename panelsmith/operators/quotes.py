"""Build and incrementally update a daily index of closing prices and share counts.

Each row holds a ticker's latest ``bar`` and ``count`` known at 00:00, valid from ``quote_date``
until ``next_date``. New observations can only move ``next_date`` earlier or replace a bar or count
with a later one. Row versions can therefore be merged with min and max, which is order-independent
and idempotent.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, least, lit, struct, when

from panelsmith.functions.dates import first_available_date
from panelsmith.operators.feeds import BAR_FIELDS, SHARE_COUNT_FIELDS
from panelsmith.operators.frames import union_by_name
from panelsmith.operators.skew import repartition_for_rows, prefilter_by_keys

QUOTE_SCHEMA = (
    "ticker string, quote_date date, next_date date, "
    "bar struct<local_ts: timestamp_ntz, bar_id: bigint, close_px: double>, "
    "count struct<local_ts: timestamp_ntz, count_id: bigint, shares: double>"
)

_FIELDS_BY_KIND = {"bar": BAR_FIELDS, "count": SHARE_COUNT_FIELDS}


@dataclass(frozen=True)
class News:
    """A batch of new daily observations, with precomputed statistics to avoid extra scans.

    Attributes:
        days: output of ``build_daily_observations``.
        starts: output of ``get_first_observed_days`` for ``days``.
        n_tickers: number of rows in ``starts``.
        n_rows: upper bound on the rows in ``days`` plus the index rows to merge them with.
    """

    days: DataFrame
    starts: DataFrame
    n_tickers: int
    n_rows: int

    @classmethod
    def counted(cls, index: DataFrame, days: DataFrame) -> "News":
        """Create a batch for ``index``, computing the statistics from scratch."""
        starts = get_first_observed_days(days)
        return cls(days, starts, starts.count(), index.count() + days.count())


def best_known(versions: DataFrame) -> DataFrame:
    """Merge row versions into one row per ticker and day."""
    latest_observations = [F.max(kind).alias(kind) for kind in _FIELDS_BY_KIND]
    grouped = versions.groupBy("ticker", "quote_date")
    return grouped.agg(F.min("next_date").alias("next_date"), *latest_observations)


def build_daily_observations(bars: DataFrame, share_counts: DataFrame) -> DataFrame:
    """Return the latest ``bar`` and ``count`` that become available on each day, per ticker."""
    quote_date = first_available_date(col("local_ts")).alias("quote_date")
    events = union_by_name(
        feed.select("ticker", quote_date, struct(*fields).alias(kind))
        for feed, (kind, fields) in zip((bars, share_counts), _FIELDS_BY_KIND.items())
    )
    return events.groupBy("ticker", "quote_date").agg(
        *[F.max(kind).alias(kind) for kind in _FIELDS_BY_KIND]
    )


def get_first_observed_days(days: DataFrame) -> DataFrame:
    """Return each ticker's first observed day (``start``) and number of days (``n_days``)."""
    start = F.min("quote_date").alias("start")
    n_days = count("*").alias("n_days")
    return days.groupBy("ticker").agg(start, n_days)


def is_valid_through(day: Column | date) -> Column:
    """Return whether a row is valid until ``day`` or later. A literal date allows pushdown."""
    return col("next_date").isNull() | (col("next_date") >= day)


def changed_rows(index: DataFrame, days: DataFrame | News) -> DataFrame:
    """Return the index rows to upsert for a batch of new daily observations.

    Only tickers with new observations are processed, each starting from the row before its earliest
    new day. A late or corrected observation updates every later row it is forward-filled into.
    """
    batch = days if isinstance(days, News) else News.counted(index, days)
    is_existing = col("is_held").isNotNull()
    start = col("start")
    existing = prefilter_by_keys(index, batch.starts.select("ticker"), batch.n_tickers)
    existing = existing.withColumn("is_held", lit(True))
    # The join reuses this shuffle, and the old values are copied afterwards to keep it small.
    partitioned = repartition_for_rows(
        union_by_name([existing, batch.days]), ["ticker"], batch.n_rows
    )
    with_start = partitioned.join(batch.starts, "ticker", "left")
    old_columns = {
        f"old_{name}": when(is_existing, col(name))
        for name in ("next_date", *_FIELDS_BY_KIND)
    }
    candidates = with_start.where(
        ~is_existing | (start.isNotNull() & is_valid_through(start))
    ).withColumns(old_columns)
    merged = candidates.groupBy("ticker", "quote_date").agg(
        F.min("old_next_date").alias("old_next_date"),
        F.min("start").alias("start"),
        *[
            F.max(name).alias(name)
            for kind in _FIELDS_BY_KIND
            for name in (kind, f"old_{kind}")
        ],
    )
    ticker_window = Window.partitionBy("ticker").orderBy("quote_date")
    cumulative_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = {
        kind: F.max(kind).over(cumulative_window) for kind in _FIELDS_BY_KIND
    }
    next_date = least(lead("quote_date").over(ticker_window), col("old_next_date"))
    is_unchanged = struct("next_date", *_FIELDS_BY_KIND) == struct(*old_columns)
    # Recheck validity: a stale version can appear valid through the start when the row is not.
    is_current = col("start").isNull() | is_valid_through(col("start"))
    changed = merged.withColumns(forward_filled | {"next_date": next_date}).where(
        ~is_unchanged & is_current
    )
    return changed.select("ticker", "quote_date", "next_date", *_FIELDS_BY_KIND)


def observations(index: DataFrame) -> list[DataFrame]:
    """Extract the bars and share counts from index rows, using the feed schemas."""
    return [
        index.where(col(kind).isNotNull()).select("ticker", f"{kind}.*")
        for kind in _FIELDS_BY_KIND
    ]


def flatten_quote_index(index: DataFrame) -> DataFrame:
    """Flatten the ``bar`` and ``count`` structs into timestamp and value columns."""
    return index.select(
        "ticker",
        "quote_date",
        "next_date",
        col("bar.local_ts").alias("close_ts"),
        "bar.close_px",
        col("count.local_ts").alias("shares_ts"),
        "count.shares",
    )
