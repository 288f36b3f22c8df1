"""Valuation metrics for US companies and indexes, beyond the five period-end ratios."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    month,
    struct,
    try_divide,
    when,
    year,
)

from panelsmith.functions.labels import is_annual_period, period_label, period_ordinal
from panelsmith.functions.ratios import (
    earnings_per_share,
    market_cap,
    price_to_book,
    price_to_earnings,
)
from panelsmith.operators.asof import asof_join, build_daily_series
from panelsmith.operators.feeds import SHARE_COUNT_FIELDS, build_midnight_series
from panelsmith.operators.skew import build_ordered_groups, sharded_join, total
from panelsmith.scratch import materialize
from panelsmith.session import run_concurrently
from panelsmith.vocabulary import ANNUAL, DOWNLOAD_KEY, QUARTERLY, US

_RUN_KEY = ["index_id", "run_date"]


def daily_valuation(
    closes: DataFrame, share_counts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute market cap, PBR and PER at each day's last close, using the latest annual accounts."""
    closes_by_day = closes.where(col("close_px").isNotNull()).groupBy(
        "ticker", _trade_date()
    )
    last_close = max_by("close_px", "local_ts").alias("close_px")
    daily_closes, annual_series = run_concurrently(
        closes.sparkSession,
        lambda: materialize(
            closes_by_day.agg(F.max("local_ts").alias("close_ts"), last_close)
        ),
        lambda: materialize(_build_latest_annual_series(accounts)),
    )
    joined = asof_join(
        daily_closes.drop("close_ts"),
        ["ticker"],
        "trade_date",
        count=_build_share_count_series(share_counts, daily_closes),
        year=annual_series,
    )
    return joined.select(
        "ticker", "trade_date", "close_px", "count.shares", "year.*"
    ).select(
        "ticker",
        "trade_date",
        "close_px",
        "shares",
        "period_end",
        market_cap().alias("market_cap"),
        price_to_book().alias("pbr"),
        try_divide("close_px", earnings_per_share()).alias("per"),
    )


def compute_trailing_ratios(priced_accounts: DataFrame) -> DataFrame:
    """Compute trailing twelve-month ratios from ``ttm_income``, the last four quarters' earnings."""
    eps = try_divide("ttm_income", "shares")
    return priced_accounts.select(
        *DOWNLOAD_KEY,
        "period_end",
        "n_quarters",
        "ttm_income",
        eps.alias("ttm_eps"),
        try_divide("ttm_income", "equity").alias("ttm_roe"),
        try_divide("ttm_income", "assets").alias("ttm_roa"),
        try_divide("close_px", eps).alias("ttm_per"),
    )


def compute_index_valuation(
    members: DataFrame, priced_accounts: DataFrame
) -> DataFrame:
    """Compute index-level ratios from summed member amounts, per run and period label."""
    valid_accounts = priced_accounts.where((col("close_px") > 0) & (col("shares") > 0))
    valid_accounts = valid_accounts.dropna(subset=["net_income", "equity"]).withColumn(
        "market_cap", market_cap()
    )
    amount_columns = ["market_cap", "net_income", "equity"]
    companies = valid_accounts.groupBy(*DOWNLOAD_KEY, "freq", period_label()).agg(
        *[min_by(name, "period_end").alias(name) for name in amount_columns]
    )
    total_market_cap, total_income, total_equity = (
        F.sum(name) for name in amount_columns
    )
    member_amounts = sharded_join(members, companies, DOWNLOAD_KEY, ["index_id"])
    return member_amounts.groupBy(*_RUN_KEY, "freq", "period_label").agg(
        count("*").alias("n_companies"),
        total_market_cap.alias("market_cap"),
        try_divide(total_market_cap, total_equity).alias("index_pbr"),
        try_divide(total_income, total_equity).alias("index_roe"),
        price_to_earnings(
            total_market_cap, total_income, col("freq") == QUARTERLY
        ).alias("index_per"),
    )


def compute_member_market_caps(
    members: DataFrame, closes: DataFrame, share_history: DataFrame
) -> DataFrame:
    """Compute each member's ``market_cap`` from its last positive close and share count before the run."""
    run_dates = members.select("run_date").distinct()
    first_run_date = run_dates.agg(F.min("run_date")).collect()[0][0] or date.max

    def build_positive_series(history: DataFrame, value_column: str) -> DataFrame:
        positive_rows = history.where(col(value_column) > 0)
        return build_midnight_series(
            positive_rows, ["local_ts", value_column], run_dates, first_run_date
        )

    joined = asof_join(
        members.select(*DOWNLOAD_KEY).distinct(),
        ["ticker"],
        "run_date",
        bar=build_positive_series(closes, "close_px"),
        count=build_positive_series(share_history, "shares"),
    )
    market_cap_col = (col("bar.close_px") * col("count.shares")).alias("market_cap")
    market_caps = joined.select(*DOWNLOAD_KEY, market_cap_col).dropna()
    member_market_caps = sharded_join(members, market_caps, DOWNLOAD_KEY, ["index_id"])
    return member_market_caps.select(*_RUN_KEY, "ticker", "market_cap")


def compute_capped_weights(
    market_caps: DataFrame, max_weight: float = 0.05
) -> DataFrame:
    """Compute market-cap weights, redistributing any excess over the limit to smaller members.

    Each final weight is ``min(weight_limit, scale * market_cap)``, and the scale can be found
    without iteration. For any member, capping all larger members and scaling the rest to fill the
    remaining weight gives a lower bound on the scale. The correct cutoff makes that bound tight,
    so the scale is the maximum of these bounds.
    """
    weight_limit = greatest(lit(max_weight), 1 / col("n_members"))
    n_larger = col("n_members") - col("position")
    uncapped_value = coalesce("smaller_value", lit(0.0)) + col("market_cap")
    with_scale = (
        build_ordered_groups(
            materialize(market_caps),
            _RUN_KEY,
            ["market_cap", "ticker"],
            row_key=["ticker"],
        )
        .rank("position")
        .preceding(smaller_value=total("market_cap"))
        .overall(n_members=count("*"))
        .overall(scale=F.max(try_divide(1 - n_larger * weight_limit, uncapped_value)))
        .rows()
    )
    weight = least(weight_limit, col("scale") * col("market_cap"))
    return with_scale.select(*_RUN_KEY, "ticker", "market_cap", weight.alias("weight"))


def compute_quintile_returns(company_cells: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute mean June-to-June returns by PBR quintile, starting the June after the PBR's year."""
    june_closes = closes.where(
        (month(col("local_ts").cast("date")) == 6) & (col("close_px") > 0)
    )
    prices = june_closes.groupBy(
        "ticker", year(col("local_ts").cast("date")).alias("year")
    ).agg(max_by("close_px", "local_ts").alias("price"))
    next_year_window = Window.partitionBy("ticker").orderBy("year").rangeBetween(1, 1)
    returns = prices.select(
        "ticker",
        (col("year") - 1).alias("pbr_year"),
        (F.max("price").over(next_year_window) / col("price")).alias("gross_return"),
    ).dropna()

    is_us_pbr = (col("market") == US) & (col("metric") == "PBR") & is_annual_period()
    pbrs = company_cells.where(is_us_pbr & (col("cell_value") > 0)).select(
        "ticker",
        "period_label",
        period_ordinal().alias("pbr_year"),
        col("cell_value").alias("pbr"),
    )
    holdings = materialize(pbrs.join(returns, ["ticker", "pbr_year"]))
    ranked = (
        build_ordered_groups(
            holdings, ["period_label"], ["pbr", "ticker"], row_key=["ticker"]
        )
        .rank("position")
        .overall(n_held=count("*"))
        .rows()
    )
    quintile = expr("cast(1 + 5 * (position - 1) div n_held as int)").alias("quintile")
    return ranked.groupBy("period_label", quintile).agg(
        count("*").alias("n_companies"),
        F.min("pbr").alias("min_pbr"),
        F.max("pbr").alias("max_pbr"),
        avg("gross_return").alias("mean_gross_return"),
    )


def _trade_date() -> Column:
    return col("local_ts").cast("date").alias("trade_date")


def _build_share_count_series(
    share_counts: DataFrame, daily_closes: DataFrame
) -> DataFrame:
    """Build a daily share count series for as-of joins at each day's close.

    A count takes effect on the same day, or on the next day if it is timestamped after the close.
    """
    with_close_ts = share_counts.select("*", _trade_date()).join(
        daily_closes, ["ticker", "trade_date"], "left"
    )
    delay_days = when(col("local_ts") > col("close_ts"), 1).otherwise(0)
    return build_daily_series(
        with_close_ts,
        ["ticker"],
        date_add("trade_date", delay_days),
        SHARE_COUNT_FIELDS,
    )


def _build_latest_annual_series(accounts: DataFrame) -> DataFrame:
    """Build a daily series from the annual accounts in each ticker's latest download."""
    latest_run_date = F.max("run_date").over(Window.partitionBy("ticker"))
    latest_accounts = accounts.withColumn(
        "is_latest", col("run_date") == latest_run_date
    ).where("is_latest")
    return latest_accounts.where(col("freq") == ANNUAL).select(
        "ticker",
        col("period_end").alias("day"),
        struct("period_end", "net_income", "equity", "reported_eps").alias(
            "observation"
        ),
    )
