"""Stock splits, split-adjusted per-share figures and index levels."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from panelsmith.functions.dates import first_available_date
from panelsmith.functions.text import finite_or_null
from panelsmith.operators.asof import asof_join, build_daily_series
from panelsmith.operators.skew import sharded_join
from panelsmith.scratch import materialize
from panelsmith.vocabulary import DOWNLOAD_KEY

BASE_LEVEL = 100.0

_RUN_KEY = ["index_id", "run_date"]


def collect_ticker_splits(actions: DataFrame, as_of: date) -> DataFrame:
    """Collect each ticker's ``splits`` through ``as_of``, sorted by date, at most one per day.

    The latest action for each effective date is used. It cancels the split unless its ratio is a
    finite positive number.
    """
    daily_actions = actions.where(col("effective_date") <= as_of).groupBy(
        "ticker", "effective_date"
    )
    ratios = daily_actions.agg(
        finite_or_null(max_by("split_ratio", "action_id")).alias("ratio")
    )
    splits = sort_array(collect_list(struct("effective_date", "ratio")))
    return ratios.where(col("ratio") > 0).groupBy("ticker").agg(splits.alias("splits"))


def adjust_eps_for_splits(
    cells: DataFrame, cell_dates: DataFrame, splits: DataFrame
) -> DataFrame:
    """Divide stored EPS by the split factor since it was recorded; null if that is unknown."""
    recorded_dates = cell_dates.withColumnRenamed("cell_id", "kept_cell_id")
    with_splits = sharded_join(cells, splits, ["ticker"], ["kept_cell_id"], "left")
    recorded_on = col("recorded_on")
    later_splits = when(col("splits").isNull(), array()).when(
        recorded_on.isNotNull(), _splits_after(recorded_on)
    )
    with_later_splits = with_splits.join(
        recorded_dates, "kept_cell_id", "left"
    ).withColumn("later", later_splits)
    return with_later_splits.withColumn(
        "split_factor", _split_ratio_product(col("later"))
    ).select(
        "index_id",
        "freq",
        "ticker",
        "period_label",
        "recorded_on",
        col("cell_value").alias("stored_eps"),
        array_size("later").cast("bigint").alias("n_splits"),
        "split_factor",
        try_divide("cell_value", "split_factor").alias("adjusted_eps"),
    )


def cumulative_split_factor(start_date: Column, end_date: Column) -> Column:
    """Return the product of the row's ``splits`` ratios in (start_date, end_date], or 1 if none."""
    splits_in_range = F.filter(
        _splits_after(start_date), lambda split: split["effective_date"] <= end_date
    )
    return coalesce(_split_ratio_product(splits_in_range), lit(1.0))


def compute_index_levels(
    weights: DataFrame, closes: DataFrame, splits: DataFrame, as_of: date
) -> DataFrame:
    """Compute each index's daily level from its first rebalance, chain-linked across rebalances.

    A ticker's growth since a run date is computed once, regardless of how many indexes hold it.
    """
    index_window = Window.partitionBy("index_id").orderBy("run_date")
    is_first_run = lag("run_date").over(index_window).isNull()
    holding_periods = (
        weights.where(col("run_date") <= as_of)
        .select(*_RUN_KEY)
        .distinct()
        .withColumn(
            "first_day", date_add("run_date", when(is_first_run, 0).otherwise(1))
        )
        .withColumn(
            "last_day", coalesce(lead("run_date").over(index_window), lit(as_of))
        )
    )
    positions = materialize(
        sharded_join(weights, holding_periods, _RUN_KEY, ["ticker"])
    )
    holdings = positions.groupBy(*DOWNLOAD_KEY).agg(F.max("last_day").alias("end"))
    ticker_growth = _compute_daily_growth(holdings, closes, splits)
    index_growth = (
        sharded_join(positions, ticker_growth, DOWNLOAD_KEY, ["index_id"])
        .where(col("level_date").between(col("first_day"), col("last_day")))
        .groupBy(*_RUN_KEY, "level_date", "last_day")
        .agg(F.sum(col("weight") * col("growth")).alias("growth"))
    )
    growth_to_date = when(col("level_date") > col("run_date"), col("growth")).otherwise(
        1.0
    )
    period_growth = when(col("level_date") == col("last_day"), growth_to_date)
    preceding_window = index_window.orderBy("level_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    level = (
        BASE_LEVEL
        * coalesce(F.product(period_growth).over(preceding_window), lit(1.0))
        * growth_to_date
    )
    return index_growth.select(
        "index_id", "level_date", "run_date", level.alias("index_level")
    )


def _compute_daily_growth(
    holdings: DataFrame, closes: DataFrame, splits: DataFrame
) -> DataFrame:
    """Compute the cumulative split-adjusted growth for each day from the run date to ``end``."""
    days = holdings.select(
        *DOWNLOAD_KEY, explode(sequence("run_date", "end")).alias("level_date")
    )
    valid_closes = closes.where(col("close_px") > 0)
    available_date = first_available_date(col("local_ts"))
    series = build_daily_series(
        valid_closes, ["ticker"], available_date, ["local_ts", "close_px"]
    )
    priced = asof_join(days, ["ticker"], "level_date", bar=series).join(
        splits, "ticker", "left"
    )
    priced = priced.withColumn(
        "base", F.min("bar").over(Window.partitionBy(*DOWNLOAD_KEY))
    )
    base_date, bar_date = (
        col(f"{bar}.local_ts").cast("date") for bar in ("base", "bar")
    )
    growth = (
        col("bar.close_px")
        / col("base.close_px")
        * cumulative_split_factor(base_date, bar_date)
    )
    return priced.select(*DOWNLOAD_KEY, "level_date", growth.alias("growth"))


def _splits_after(day: Column) -> Column:
    return F.filter("splits", lambda split: split["effective_date"] > day)


def _split_ratio_product(splits: Column) -> Column:
    return aggregate(splits, lit(1.0), lambda product, split: product * split["ratio"])
