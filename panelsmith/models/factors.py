"""Daily market, size and value factors based on Fama and French (1993), and factor exposures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lag, struct, when, year

from panelsmith.models.regression import fit_least_squares
from panelsmith.operators.skew import build_ordered_groups, look_up
from panelsmith.operators.splits import cumulative_split_factor

FACTORS = ["market", "size", "value"]
MAX_GAP_DAYS = 4
MIN_RETURNS = 60


def compute_daily_returns(valuation: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute each ticker's split-adjusted ``daily_return``, with the prior market cap and PBR.

    The previous close must be at most ``MAX_GAP_DAYS`` old, which allows for a long weekend, and
    have a positive market cap and PBR.
    """
    snapshot = struct("trade_date", "close_px", "market_cap", "pbr")
    previous = lag(snapshot).over(Window.partitionBy("ticker").orderBy("trade_date"))
    with_previous = valuation.where(col("close_px") > 0).withColumn("before", previous)
    is_recent = datediff("trade_date", "before.trade_date") <= MAX_GAP_DAYS
    valid = with_previous.where(
        is_recent & (col("before.market_cap") > 0) & (col("before.pbr") > 0)
    )
    split_factor = cumulative_split_factor(col("before.trade_date"), col("trade_date"))
    daily_return = (col("close_px") / col("before.close_px") * split_factor - 1).alias(
        "daily_return"
    )
    with_splits = valid.join(splits, "ticker", "left")
    return with_splits.select(
        "ticker", "trade_date", daily_return, "before.market_cap", "before.pbr"
    )


def compute_factor_returns(returns: DataFrame) -> DataFrame:
    """Compute the daily ``market``, ``size`` and ``value`` returns, along with ``n_companies``.

    The market return is cap-weighted. Size and value are the mean return of companies at or below
    the exact median market cap or PBR, minus that of companies above it. Days with no company
    above either median are dropped.
    """
    ranked = (
        build_ordered_groups(
            returns, ["trade_date"], ["market_cap"], row_key=["ticker"]
        )
        .rank("size_rank")
        .reordered(["pbr"])
        .rank("value_rank")
        .overall(n_companies=count("*"))
        .rows()
    )
    daily_return = col("daily_return")
    weight = col("market_cap")

    def low_minus_high(rank_col: str) -> Column:
        is_low = 2 * col(rank_col) <= col("n_companies") + 1
        return avg(when(is_low, daily_return)) - avg(when(~is_low, daily_return))

    daily_factors = ranked.groupBy("trade_date").agg(
        count("*").alias("n_companies"),
        (F.sum(weight * daily_return) / F.sum(weight)).alias("market"),
        low_minus_high("size_rank").alias("size"),
        low_minus_high("value_rank").alias("value"),
    )
    return daily_factors.dropna()


def estimate_exposures(
    returns: DataFrame, factors: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Fit ``alpha`` and three betas for each ticker and calendar year with enough returns."""
    with_factors = look_up(returns, factors, "trade_date", "n_companies").dropna(
        subset=FACTORS
    )
    with_year = with_factors.withColumn("fit_year", year("trade_date"))
    fits = fit_least_squares(with_year, ["ticker", "fit_year"], "daily_return", FACTORS)
    renames = {"n_rows": "n_days", "intercept": "alpha"} | {
        name: f"{name}_beta" for name in FACTORS
    }
    return fits.where(col("n_rows") >= min_returns).withColumnsRenamed(renames)
