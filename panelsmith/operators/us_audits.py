"""Data quality checks for the US vendor's statements and feeds, and the ratios derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
)

from panelsmith.functions.dates import (
    utc_to_exchange_time,
    first_available_date,
    utc_to_local_time,
)
from panelsmith.functions.ratios import earnings_per_share
from panelsmith.operators.revisions import find_revised_amounts
from panelsmith.operators.skew import running_max, build_ordered_groups, running_min
from panelsmith.operators.statements import with_trailing_income
from panelsmith.vocabulary import ANNUAL, DOWNLOAD_KEY, PERIOD_KEY


def find_statement_revisions(entries: DataFrame) -> DataFrame:
    """Find named items whose amount changed between downloads, using each item's first line."""
    figure_key = ["ticker", "freq", "stmt", "item", "period_end"]
    return find_revised_amounts(
        entries.where(col("item").isNotNull()), figure_key, ["line_id", "cell_no"]
    )


def reconcile_income(accounts: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Compare annual net income with the quarterly sum, for years with exactly four known quarters."""
    annual_income = col("net_income")
    quarter_sum = col("ttm_income")
    annual_accounts = with_trailing_income(accounts).where(col("freq") == ANNUAL)
    return annual_accounts.where(
        annual_income.isNotNull() & quarter_sum.isNotNull()
    ).select(
        *DOWNLOAD_KEY,
        "period_end",
        annual_income.alias("annual_income"),
        quarter_sum.alias("quarter_sum"),
        (F.abs(annual_income - quarter_sum) <= tolerance * F.abs(annual_income)).alias(
            "agrees"
        ),
    )


def trace_ratio_provenance(priced_accounts: DataFrame) -> DataFrame:
    """Report each period's source items, EPS origin, and any missing or zero PER and PBR inputs."""
    eps = earnings_per_share()
    close = col("close_px")
    eps_origin = _first_matching_condition(
        reported=col("reported_eps").isNotNull(),
        computed=eps.isNotNull(),
        missing=lit(True),
    )
    per_status = _first_matching_condition(
        no_close=close.isNull(), no_eps=eps.isNull(), zero_eps=eps == 0, ok=lit(True)
    )
    pbr_status = _first_matching_condition(
        no_close=close.isNull(),
        no_shares=col("shares").isNull(),
        zero_shares=col("shares") == 0,
        no_equity=col("equity").isNull(),
        zero_equity=col("equity") == 0,
        ok=lit(True),
    )
    return priced_accounts.select(
        *PERIOD_KEY,
        "eps_item",
        "equity_item",
        eps_origin.alias("eps_origin"),
        per_status.alias("per_status"),
        pbr_status.alias("pbr_status"),
    )


def find_stale_quotes(
    priced_accounts: DataFrame, max_close_days: int = 7, max_shares_days: int = 180
) -> DataFrame:
    """Find periods whose matched close or share count exceeds its maximum age in days."""
    close_age = datediff("period_end", col("close_ts").cast("date"))
    shares_age = datediff("period_end", col("shares_ts").cast("date"))
    flagged = priced_accounts.select(
        *PERIOD_KEY,
        close_age.alias("close_age_days"),
        shares_age.alias("shares_age_days"),
        coalesce(close_age > max_close_days, lit(False)).alias("stale_close"),
        coalesce(shares_age > max_shares_days, lit(False)).alias("stale_shares"),
    )
    return flagged.where(col("stale_close") | col("stale_shares"))


def audit_utc_offsets(price_bars: DataFrame, time_zone: str) -> DataFrame:
    """Report the count and time range of bars whose UTC offset differs from ``time_zone``, per ticker.

    ``n_other_day`` counts the bars that become available to lookups on a different day as a result.
    """
    utc_ts = col("ts_utc")
    stated_ts = utc_to_exchange_time(utc_ts, col("offset_min"))
    expected_ts = utc_to_local_time(utc_ts, time_zone)
    mismatch_ts = when(stated_ts != expected_ts, utc_ts)
    bars = price_bars.select("bar_id", "ticker", "ts_utc", "offset_min").distinct()
    return bars.groupBy("ticker").agg(
        count("*").alias("n_bars"),
        count(mismatch_ts).alias("n_off"),
        count_if(
            first_available_date(stated_ts) != first_available_date(expected_ts)
        ).alias("n_other_day"),
        F.min(mismatch_ts).alias("first_off_utc"),
        F.max(mismatch_ts).alias("last_off_utc"),
    )


def audit_feed(bars: DataFrame) -> DataFrame:
    """Report duplicate, superseded, late and null-close bars and the longest gap, per ticker.

    Bars are sorted in descending order, so the preceding rows have a later timestamp, or the same
    timestamp and a greater id. Their minimum timestamp identifies a correction or a gap, and their
    minimum id identifies a late arrival.
    """
    bar_key = ["local_ts", "bar_id"]
    distinct_bars = bars.groupBy("ticker", *bar_key).agg(
        count("*").alias("n_rows"), F.max("close_px").alias("close_px")
    )
    with_next_bar = (
        build_ordered_groups(
            distinct_bars, ["ticker"], bar_key, row_key=bar_key, descending=True
        )
        .preceding(
            next_ts=running_min("local_ts"), lowest_later_id=running_min("bar_id")
        )
        .rows()
    )
    day = col("local_ts").cast("date")
    gap_days = datediff(col("next_ts").cast("date"), day)
    return with_next_bar.groupBy("ticker").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_bars"),
        count_if(col("next_ts") == col("local_ts")).alias("n_superseded"),
        count_if(col("lowest_later_id") < col("bar_id")).alias("n_late"),
        count_if(col("close_px").isNull()).alias("n_missing"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.max(when(gap_days > 0, gap_days)).alias("longest_gap_days"),
    )


def find_share_count_jumps(
    share_history: DataFrame, min_factor: float = 1.5
) -> DataFrame:
    """Find positive share counts that differ from the ticker's previous one by at least ``min_factor``."""
    positive_counts = share_history.where(col("shares") > 0)
    with_previous = (
        build_ordered_groups(
            positive_counts, ["ticker"], ["local_ts"], row_key=["local_ts"]
        )
        .preceding(previous=running_max(struct("local_ts", "shares")))
        .rows()
    )
    previous = col("previous.shares")
    current = col("shares")
    is_jump = previous.isNotNull() & (
        greatest(previous, current) >= min_factor * least(previous, current)
    )
    return with_previous.where(is_jump).select(
        "ticker",
        "local_ts",
        col("previous.local_ts").alias("previous_ts"),
        previous.alias("previous_shares"),
        current,
        (current / previous).alias("jump_factor"),
    )


def _first_matching_condition(**conditions: Column) -> Column:
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])
