"""Backward as-of join: match each row to its key's latest observation on or before a given day.

An inequality join would compare every row of a key with every observation of it. Instead,
observations are first reduced to one per key and day with map-side aggregation, then unioned with
the rows and sorted. Even a heavily quoted ticker adds at most one quote per day to the sort.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    date_add,
    explode,
    get,
    greatest,
    last,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from panelsmith.operators.frames import union_by_name

# Maximum number of days in the broadcast calendar of ``with_next_lookup``, at one row per day.
_CALENDAR_DAYS = 20_000


def with_next_lookup(
    observations: DataFrame, day: Column, lookups: DataFrame, start_date: date
) -> DataFrame:
    """Add ``next_lookup``: the first lookup day on or after both the row's day and ``start_date``.

    Period ends fall on few distinct days, and between two of them only a key's last observation
    matters, so a series grouped by next lookup is much shorter than a daily one. Observations beyond
    the calendar keep their own day, which gives the same matches.
    """
    (lookup_col,), first_day = lookups.columns, lit(start_date)
    in_range = lookups.where(
        col(lookup_col).between(first_day, date_add(first_day, _CALENDAR_DAYS))
    )
    sorted_lookups = in_range.agg(sort_array(collect_set(lookup_col)).alias("lookups"))
    intervals = sorted_lookups.select(
        "*", posexplode("lookups").alias("position", "next_lookup")
    )
    interval_start = coalesce(
        date_add(get("lookups", col("position") - 1), 1), first_day
    )
    calendar = intervals.select(
        "next_lookup", explode(sequence(interval_start, "next_lookup")).alias("day")
    )

    with_day = observations.withColumn("day", greatest(day, first_day))
    joined = with_day.join(broadcast(calendar), "day", "left")
    return joined.withColumn("next_lookup", coalesce("next_lookup", "day")).drop("day")


def build_daily_series(
    observations: DataFrame, keys: Sequence[str], day: Column, fields: Sequence[str]
) -> DataFrame:
    """Return the last ``observation`` struct per key and ``day``, ordered by its ``fields``."""
    grouped = observations.groupBy(*keys, day.alias("day"))
    return grouped.agg(F.max(struct(*fields)).alias("observation"))


def asof_join(
    df: DataFrame, keys: Sequence[str], day_col: str, **series: DataFrame
) -> DataFrame:
    """Add to each row the latest observation on or before its day, from each named daily series.

    There is no lookback limit, and an observation matches even if its fields are null. The added
    column is null for unmatched rows.
    """
    payload_cols = [name for name in df.columns if name not in keys]
    events = [
        df.select(*keys, col(day_col).alias("day"), struct(*payload_cols).alias("row"))
    ]
    events += [
        daily_df.withColumnRenamed("observation", name)
        for name, daily_df in series.items()
    ]
    timeline = union_by_name(events)

    is_left_row = col("row").isNotNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("day", is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = {
        name: last(name, ignorenulls=True).over(running_window) for name in series
    }
    return (
        timeline.withColumns(forward_filled)
        .where(is_left_row)
        .select(*keys, "row.*", *series)
    )
