"""Coverage, growth, rank and distribution statistics for panel values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    row_number,
    substring_index,
    trunc,
    when,
    xxhash64,
)

from panelsmith.functions.labels import (
    is_quarterly_period,
    is_annual_period,
    period_ordinal,
)
from panelsmith.functions.ratios import relative_change
from panelsmith.operators.cells import (
    pivot_annual_ratios,
    unpivot_metrics,
    drop_empty_cells,
)
from panelsmith.operators.skew import build_ordered_groups
from panelsmith.operators.universe import Universe
from panelsmith.scratch import materialize
from panelsmith.vocabulary import (
    CELL_KEY,
    SHEET_COLUMN_KEY,
    DOWNLOAD_KEY,
    INDEX_KEY,
    MARKET_COLUMN_KEY,
    SHEET_KEY,
)

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Sketch sizes: quantile rank error is within 0.2% of the count; distinct-count error is about 0.8%.
_QUANTILE_ACCURACY = 500
_SKETCH_BITS = 14


def compute_column_coverage(cells: DataFrame, current_universe: Universe) -> DataFrame:
    """Count the index members with a non-null, null or missing cell in each sheet column."""
    members = current_universe.members().select(
        *INDEX_KEY, "ticker", lit(True).alias("is_member")
    )
    is_member = col("is_member")
    is_null = col("cell_value").isNull()
    counts = (
        cells.join(members, [*INDEX_KEY, "ticker"], "left")
        .groupBy(*SHEET_COLUMN_KEY)
        .agg(
            count_if(is_member & ~is_null).alias("n_filled"),
            count_if(is_member & is_null).alias("n_null"),
        )
    )
    n_members = col("n_members")
    n_filled = col("n_filled")
    n_null = col("n_null")
    return counts.join(
        current_universe.runs.select(*INDEX_KEY, "n_members"), INDEX_KEY
    ).select(
        *SHEET_COLUMN_KEY,
        n_members,
        n_filled,
        n_null,
        (n_members - n_filled - n_null).alias("n_absent"),
        (n_filled / n_members).alias("coverage"),
    )


def find_history_gaps(cells: DataFrame) -> DataFrame:
    """Find ranges of missing periods between consecutive values of each ticker in a sheet."""
    series_key = [*SHEET_KEY, "ticker"]
    values = (
        drop_empty_cells(cells)
        .where(is_annual_period() | is_quarterly_period())
        .withColumn("period", period_ordinal())
    )
    period_window = Window.partitionBy(*series_key).orderBy("period")
    period_pairs = values.select(
        *series_key,
        lag("period_label").over(period_window).alias("label_before"),
        col("period_label").alias("label_after"),
        (col("period") - lag("period").over(period_window) - 1).alias("n_missing"),
    )
    return period_pairs.where(col("n_missing") > 0)


def compute_yoy_eps_growth(company_cells: DataFrame) -> DataFrame:
    """Compute EPS growth relative to the same period exactly one year earlier."""
    eps = company_cells.where(
        (col("metric") == "EPS") & (is_annual_period() | is_quarterly_period())
    )
    label = col("period_label")
    year = label.substr(1, 4).cast("int")
    quarter_suffix = label.substr(5, 2)
    prior_year_window = (
        Window.partitionBy("market", "ticker", "freq", quarter_suffix)
        .orderBy(year)
        .rangeBetween(-1, -1)
    )
    with_prior_eps = eps.select(
        "market",
        "ticker",
        "freq",
        label,
        col("cell_value").alias("eps"),
        F.max("cell_value").over(prior_year_window).alias("prior_eps"),
    )
    return with_prior_eps.withColumn(
        "growth", relative_change(col("eps"), col("prior_eps"))
    )


def with_rank_and_median(cells: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Add each ticker's ``value_rank`` and its group's ``n_values`` and exact ``group_median``."""
    value = col("cell_value")
    rank = col("value_rank")
    group_size = col("n_values")
    ranked = (
        build_ordered_groups(
            drop_empty_cells(cells), group_key, ["cell_value"], row_key=["ticker"]
        )
        .rank("value_rank")
        .overall(n_values=count("*"))
        .overall(
            lower=F.max(when(2 * rank <= group_size + 1, value)),
            upper=F.max(when(2 * rank <= group_size + 2, value)),
        )
        .rows()
    )
    median = col("lower") / 2 + col("upper") / 2
    return ranked.withColumn("group_median", median).drop("lower", "upper")


def compute_column_ranks(cells: DataFrame) -> DataFrame:
    """Compute each value's rank and percentile within its sheet and period label."""
    percentile = (col("value_rank") - 1) / greatest(col("n_values") - 1, lit(1))
    return with_rank_and_median(cells, SHEET_COLUMN_KEY).select(
        *CELL_KEY,
        "cell_value",
        "n_values",
        "value_rank",
        percentile.alias("percentile"),
        "group_median",
    )


def compute_sector_medians(sectors: DataFrame, fresh_ratios: DataFrame) -> DataFrame:
    """Compute the median of each ratio per run date, sector and period label."""
    group_key = ["run_date", "sector", "metric", "freq", "period_label"]
    cells = unpivot_metrics(materialize(fresh_ratios.join(sectors, DOWNLOAD_KEY)))
    return (
        with_rank_and_median(cells, group_key)
        .groupBy(*group_key)
        .agg(
            count("*").alias("n_companies"), F.max("group_median").alias("median_value")
        )
    )


def screen_value_quality(cells: DataFrame, top_n: int = 10) -> DataFrame:
    """Select the ``top_n`` companies per index and year by lowest sum of PER and ROE ranks."""
    group_key = [*INDEX_KEY, "period_label"]
    ratios = pivot_annual_ratios(cells, [*group_key, "ticker"], ["per", "roe"])
    candidates = ratios.where((col("per") > 0) & col("roe").isNotNull())
    ranked_by_per = build_ordered_groups(
        candidates, group_key, ["per"], row_key=["ticker"]
    ).rank("per_rank")
    ranked = ranked_by_per.reordered(["roe"], descending=True).rank("roe_rank").rows()
    # The filter below lets Spark keep only each task's top N rows per group before the shuffle.
    score_window = Window.partitionBy(*group_key).orderBy(
        col("per_rank") + col("roe_rank"), "ticker"
    )
    pick_no = row_number().over(score_window).alias("pick_no")
    picks = ranked.select(
        *group_key, pick_no, "ticker", "per", "roe", "per_rank", "roe_rank"
    )
    return picks.where(col("pick_no") <= top_n)


def compute_approx_quantiles(cells: DataFrame) -> DataFrame:
    """Estimate five quantiles per market, metric and period label using mergeable sketches."""
    estimates = percentile_approx(
        "cell_value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        drop_empty_cells(cells)
        .groupBy(*MARKET_COLUMN_KEY)
        .agg(
            count("*").alias("n_values"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def compute_approx_coverage(bars: DataFrame) -> DataFrame:
    """Estimate distinct tickers and ticker-days with a close, per month, per year and overall.

    The feed is scanned once to build monthly HyperLogLog sketches, which are then merged for the
    yearly and overall counts.
    """
    day = col("local_ts").cast("date")
    priced_bars = bars.where(col("close_px").isNotNull())
    monthly_sketches = priced_bars.groupBy(trunc(day, "month").alias("month")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("approx_tickers"),
        hll_sketch_agg(xxhash64("ticker", day), _SKETCH_BITS).alias(
            "approx_ticker_days"
        ),
    )
    month_start = col("month").cast("string")
    month = substring_index(month_start, "-", 2)
    year = substring_index(month_start, "-", 1)
    spans = monthly_sketches.withColumn(
        "time_span", explode(array(month, year, lit("all")))
    )
    return spans.groupBy("time_span").agg(
        F.sum("n_rows").alias("n_rows"),
        *[
            hll_sketch_estimate(hll_union_agg(sketch)).alias(sketch)
            for sketch in ("approx_tickers", "approx_ticker_days")
        ],
    )
