"""Rank correlation between point-in-time ratios at month end and the next month's returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    expr,
    inline,
    last_day,
    lead,
    lit,
    max_by,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from panelsmith.functions.labels import is_annual_period
from panelsmith.operators.cells import drop_empty_cells
from panelsmith.operators.skew import (
    repartition_for_rows,
    get_hot_key_limit,
    build_ordered_groups,
    sharded_join,
    slice_rows,
)
from panelsmith.operators.splits import cumulative_split_factor
from panelsmith.scratch import materialize_with_total
from panelsmith.vocabulary import INDEX_KEY

MIN_COMPANIES = 3

_MONTH_KEY = [*INDEX_KEY, "metric", "month_end"]
_EPSILON = 1e-12


def build_signal_intervals(cells: DataFrame, cell_dates: DataFrame) -> DataFrame:
    """Return each annual value as a ``signal``, valid from the end of the month it was recorded in.

    The interval ends at the first month end by which a later year's value was recorded, and is
    open-ended if there is none.
    """
    recorded_dates = cell_dates.dropna().withColumnRenamed("cell_id", "kept_cell_id")
    dated_cells = (
        drop_empty_cells(cells)
        .where(is_annual_period())
        .join(recorded_dates, "kept_cell_id")
    )
    later_years_window = (
        Window.partitionBy(*INDEX_KEY, "metric", "ticker")
        .orderBy(desc("period_label"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_from = last_day("recorded_on")
    intervals = dated_cells.select(
        *INDEX_KEY,
        "metric",
        "ticker",
        col("cell_value").alias("signal"),
        valid_from.alias("known_from"),
        F.min(valid_from).over(later_years_window).alias("replaced_from"),
    )
    return intervals.where(_is_known(col("known_from")))


def compute_monthly_growth(closes: DataFrame, splits: DataFrame) -> DataFrame:
    """Collect each ticker's ``months``: split-adjusted ``growth`` from each ``month_end`` to the next.

    ``closes`` and ``splits`` are keyed by market and ticker. Each month uses its last positive close.
    """
    trade_date = col("local_ts").cast("date")
    by_month = closes.where(col("close_px") > 0).groupBy(
        "market", "ticker", last_day(trade_date).alias("month_end")
    )
    monthly_closes = by_month.agg(
        F.max(trade_date).alias("day"), max_by("close_px", "local_ts").alias("close_px")
    )
    ticker_window = Window.partitionBy("market", "ticker").orderBy("month_end")
    month_close = struct("month_end", "day", "close_px")
    with_next = monthly_closes.withColumn(
        "after", lead(month_close).over(ticker_window)
    )
    consecutive = with_next.where(
        col("after.month_end") == last_day(date_add("month_end", 1))
    )
    split_factor = cumulative_split_factor(col("day"), col("after.day"))
    growth = (col("after.close_px") / col("close_px") * split_factor).alias("growth")
    by_ticker = consecutive.join(splits, ["market", "ticker"], "left").groupBy(
        "market", "ticker"
    )
    return by_ticker.agg(collect_list(struct("month_end", growth)).alias("months"))


def compute_rank_correlations(intervals: DataFrame, growth: DataFrame) -> DataFrame:
    """Compute Spearman's correlation of signal and growth per index, metric and month end.

    A value's ascending rank minus its descending rank is twice its centred average rank, so ties
    need no special handling and the sums are over whole numbers.
    """
    joined = sharded_join(
        intervals, growth, ["market", "ticker"], ["index_id", "metric"]
    )
    valid_months = F.filter(
        "months", lambda month: _is_known(month["month_end"])
    ).alias("months")
    signals, n_pairs = materialize_with_total(
        joined.select(*INDEX_KEY, "metric", "ticker", "signal", valid_months),
        F.sum(size("months")),
    )
    # Repartition first, so signals explode into monthly rows only in the task that ranks them.
    partitioned = repartition_for_rows(
        _split_into_partitions(signals, _find_large_indexes(intervals, n_pairs)),
        [*INDEX_KEY, "part"],
        n_pairs,
    )
    ranked = (
        build_ordered_groups(
            _explode_months(signals), _MONTH_KEY, ["signal"], row_key=["ticker"]
        )
        .dealt_as(_explode_months(partitioned), "part")
        .rank("signal_up")
        .reordered(["signal"], descending=True)
        .rank("signal_down")
        .reordered(["growth"])
        .rank("growth_up")
        .reordered(["growth"], descending=True)
        .rank("growth_down")
    )
    x, y = (expr(f"double({name}_up - {name}_down)") for name in ("signal", "growth"))
    correlation = try_divide(F.sum(x * y), sqrt(F.sum(x * x) * F.sum(y * y)))
    monthly_correlations = (
        ranked.rows()
        .groupBy(*ranked.groups)
        .agg(
            count("*").alias("n_companies"),
            when(F.abs(correlation) < _EPSILON, 0.0)
            .otherwise(correlation)
            .alias("rank_correlation"),
        )
    )
    return monthly_correlations.where(col("n_companies") >= MIN_COMPANIES).drop("part")


def _find_large_indexes(intervals: DataFrame, n_pairs: int) -> DataFrame:
    """Find the indexes with more pairs per year than one task should get, up to the hot key limit."""
    spark = intervals.sparkSession
    rows_per_task = min(
        slice_rows(spark),
        n_pairs // int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Each ticker and metric has one open-ended interval, and at most one signal in any month.
    index_sizes = (
        intervals.where(col("replaced_from").isNull()).groupBy(*INDEX_KEY).count()
    )
    large_indexes = index_sizes.where(12 * col("count") > rows_per_task).orderBy(
        desc("count"), *INDEX_KEY
    )
    return large_indexes.limit(get_hot_key_limit(spark)).select(
        *INDEX_KEY, lit(True).alias("is_large")
    )


def _split_into_partitions(signals: DataFrame, large_indexes: DataFrame) -> DataFrame:
    """Split each signal's ``months`` by ``part``: the year, or metric and month for a large index."""

    def partition_key(month: Column) -> Column:
        month_end = month["month_end"]
        return when(col("is_large"), F.hash("metric", month_end)).otherwise(
            year(month_end)
        )

    return (
        signals.join(broadcast(large_indexes), INDEX_KEY, "left")
        .withColumn("part", explode(array_distinct(transform("months", partition_key))))
        .withColumn(
            "months",
            F.filter("months", lambda month: partition_key(month) == col("part")),
        )
        .drop("is_large")
    )


def _explode_months(signals: DataFrame) -> DataFrame:
    return signals.select("*", inline("months")).drop("months")


def _is_known(month_end: Column) -> Column:
    is_replaced = (month_end >= col("replaced_from")).eqNullSafe(True)
    return (month_end >= col("known_from")) & ~is_replaced
