"""Data quality checks on the figures from KR summary pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, min_by, try_divide, when

from panelsmith.functions.ratios import relative_change
from panelsmith.operators.charts import month_end_closes, with_month_end_close
from panelsmith.operators.revisions import find_revised_amounts
from panelsmith.operators.summaries import FIGURE_LABELS, computed_per
from panelsmith.vocabulary import DOWNLOAD_KEY


def crosscheck_per(figures: DataFrame, chart_pages: DataFrame) -> DataFrame:
    """Compare each reported PER with the fallback formula's result for the same summary column."""
    comparable = figures.where(col("per").isNotNull() & (col("eps") != 0))
    reported = comparable.select(
        *DOWNLOAD_KEY, "col_no", "section", "freq", "period_end", "per", "eps"
    )
    closes = month_end_closes(chart_pages)
    priced = with_month_end_close(reported, closes).where(col("close_px").isNotNull())
    return priced.select(
        *DOWNLOAD_KEY,
        "col_no",
        "freq",
        "period_end",
        "trade_date",
        "close_px",
        col("per").alias("reported_per"),
        computed_per().alias("computed_per"),
        try_divide(computed_per(), col("per")).alias("per_ratio"),
    )


def find_figure_revisions(figures: DataFrame) -> DataFrame:
    """Find reported figures that changed between downloads, using each page's leftmost value."""
    id_cols = [*DOWNLOAD_KEY, "col_no", "freq", "period_end"]
    amounts = figures.unpivot(id_cols, list(FIGURE_LABELS), "figure", "amount")
    return find_revised_amounts(
        amounts, ["ticker", "freq", "figure", "period_end"], ["col_no"]
    )


def compute_estimate_surprises(summary_columns: DataFrame) -> DataFrame:
    """Compare each period's first reported EPS with the latest estimate from an earlier download."""
    period_key = ["ticker", "freq", "period_end"]

    def leftmost_eps(condition: Column) -> Column:
        return min_by("eps", when(condition & col("eps").isNotNull(), col("col_no")))

    eps_by_run = summary_columns.groupBy(*period_key, "run_date").agg(
        leftmost_eps(col("is_estimate")).alias("estimate_eps"),
        leftmost_eps(~col("is_estimate")).alias("actual_eps"),
    )
    prior_runs_window = (
        Window.partitionBy(*period_key)
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    estimate_date = when(col("estimate_eps").isNotNull(), col("run_date"))
    paired = eps_by_run.select(
        *period_key,
        F.max(estimate_date).over(prior_runs_window).alias("estimate_run_date"),
        last("estimate_eps", ignorenulls=True)
        .over(prior_runs_window)
        .alias("estimate_eps"),
        col("run_date").alias("actual_run_date"),
        "actual_eps",
        (count("actual_eps").over(prior_runs_window) == 0).alias("is_first_report"),
    )
    surprise = relative_change(col("actual_eps"), col("estimate_eps"))
    first_reports = paired.where("is_first_report").dropna(
        subset=["estimate_eps", "actual_eps"]
    )
    return first_reports.drop("is_first_report").withColumn("surprise", surprise)
