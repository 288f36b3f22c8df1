"""Test factor exposures against NumPy and rank correlations against hand-computed values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from panelsmith.jobs.models import us_factor_exposures
from panelsmith.models.factors import FACTORS
from panelsmith.models.regression import fit_least_squares
from panelsmith.operators.charts import close_history
from panelsmith.operators.skew import SLICE_ROWS_SETTING, TASK_ROWS_SETTING
from panelsmith.plans.panels import ratio_predictive_power
from panelsmith.sources.landing import Landing
from tests.landed import (
    RUN_1,
    RUN_2,
    corporate_action,
    bar,
    chart_page,
    parse_date,
    land_tables,
    sheet_cells,
)
from tests.support import (
    SqlModel,
    assert_rows,
    collect_sorted_rows,
    session_conf,
    count_shuffled_rows,
)


def assert_best_fit(
    regressors: np.ndarray, target: np.ndarray, coefficients: list[float]
) -> None:
    design = np.column_stack([np.ones(len(target)), regressors])
    reference_fit = np.linalg.lstsq(design, target)[0]
    squared_errors = [
        ((design @ fit - target) ** 2).sum() for fit in (coefficients, reference_fit)
    ]
    assert squared_errors[0] <= squared_errors[1] + 1e-10 * (target**2).sum()


def test_exposures_match_least_squares_for_years_with_enough_returns(spark, data_root):
    data_dir = data_root / "sf0.01"
    sql = """
        SELECT *, year(trade_date) AS y
        FROM us_daily_returns JOIN us_factor_returns USING (trade_date)
    """
    ticker_years = SqlModel(data_dir).query(sql).to_pandas().groupby(["ticker", "y"])
    fits = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(us_factor_exposures(spark, str(data_dir)))
    }
    assert fits and fits.keys() == {
        key for key, returns in ticker_years if len(returns) >= 60
    }
    for key, (n_days, *coefficients) in fits.items():
        returns = ticker_years.get_group(key)
        assert n_days == len(returns)
        assert_best_fit(
            returns[FACTORS].to_numpy(),
            returns["daily_return"].to_numpy(),
            coefficients,
        )


def test_least_squares_handles_constant_and_collinear_regressors(spark):
    a, b, noise = np.random.default_rng(0).normal(0, 0.01, (3, 80))
    designs = {
        "plain": (a, b, a * b),
        "equal": (a, b, b),
        "a sum": (a, b, 0.3 * a - b),
        "nearly equal": (a, b, b + 1e-4 * noise),
        "constant": (np.full(80, 0.1), np.zeros(80), a),
    }
    target = 0.5 + 2 * a - b + noise
    frames = [
        pd.DataFrame(dict(zip("uvw", x), case=name, y=target))
        for name, x in designs.items()
    ]
    fits_df = fit_least_squares(
        spark.createDataFrame(pd.concat(frames)), ["case"], "y", list("uvw")
    )
    for name, _, *coefficients in collect_sorted_rows(fits_df):
        assert_best_fit(np.transpose(designs[name]), target, coefficients)


def test_rank_correlations_use_point_in_time_ratios(spark, tmp_path):
    old_cells = sheet_cells(
        1, {ticker: {"2022": value} for ticker, value in zip("ABCD", [1, 2, 2, 4])}
    )
    new_cells = sheet_cells(1, {"A": {"2023": 9}, "B": {"2023": 9, "2021": 9}})
    recorded_dates = [*["2024-01-31"] * 4, "2024-02-01", None, "2024-02-01"]
    closes = {
        "A": [10, 10, 30, 30],
        "B": [10, 20, 10, 10],
        "C": [10, 15, 30, 30],
        "D": [10, 40],
    }
    data_dir = land_tables(
        tmp_path,
        stored_cells=old_cells + new_cells,
        cell_dates=[
            (cell[0], text and parse_date(text))
            for cell, text in zip(old_cells + new_cells, recorded_dates)
        ],
        price_bars=[
            bar(ticker, f"2024-0{month}-20", float(close))
            for ticker in closes
            for month, close in enumerate(closes[ticker], 1)
        ],
        corporate_actions=[corporate_action("C", "2024-02-20", 2)],
    )
    assert_rows(
        ratio_predictive_power(spark, data_dir).drop("market", "index_id", "metric"),
        [
            (parse_date("2024-01-31"), 4, 4.5 / math.sqrt(4.5 * 5)),
            (parse_date("2024-02-29"), 3, 1.5 / math.sqrt(1.5 * 2)),
            (parse_date("2024-03-31"), 3, None),
        ],
    )


@pytest.fixture
def two_years(tmp_path) -> str:
    """Six companies with two ratios and 23 returns each, plus duplicate and null-key rows."""
    rng = np.random.default_rng(1)
    tickers = [*"ABCDEF", None]
    cells = [
        cell
        for metric in ("EPS", "ROE")
        for cell in sheet_cells(
            1, {t: {"2021": float(rng.integers(4))} for t in tickers}, metric
        )
    ]
    bars = [
        bar(ticker, f"{year}-{month:02d}-20", float(rng.integers(1, 5)))
        for ticker in tickers
        for year in (2023, 2024)
        for month in range(1, 13)
    ]
    dates = [(cell[0], parse_date("2022-03-01")) for cell in cells]
    return land_tables(
        tmp_path, stored_cells=2 * cells, cell_dates=2 * dates, price_bars=2 * bars
    )


def test_signals_are_shuffled_per_year_not_per_month(spark, two_years):
    with session_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        correlations_df = ratio_predictive_power(spark, two_years)
    assert max(count_shuffled_rows(correlations_df)) == 6 * 2 * 2
    assert collect_sorted_rows(correlations_df, "n_companies") == [(6,)] * 2 * 23


@pytest.mark.parametrize("slice_rows", ["100", "2"])
def test_large_index_is_split_across_partitions_with_same_result(
    spark, two_years, slice_rows
):
    with session_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        expected = collect_sorted_rows(ratio_predictive_power(spark, two_years))
    small_task_conf = {SLICE_ROWS_SETTING: slice_rows, TASK_ROWS_SETTING: "20"}
    with session_conf(spark, small_task_conf | {"spark.sql.adaptive.enabled": "false"}):
        correlations_df = ratio_predictive_power(spark, two_years)
        actual = collect_sorted_rows(
            correlations_df.withColumn("task", spark_partition_id())
        )
    assert [row[:-1] for row in actual] == expected
    assert len({row[-1] for row in actual}) > 2


def test_kr_closes_from_all_downloads_are_merged_in_one_shuffle(spark, tmp_path):
    def make_page(ticker, run_date, *closes):
        return chart_page(
            ticker, run_date, *[f"2024010{d}|1|1|1|{close}|1" for d, close in closes]
        )

    pages = [
        make_page("A", RUN_1, (1, 10), (2, 20), (3, 30), (1, 11)),
        make_page("A", RUN_2, (3, 31), (3, 32), (3, "x"), (2, "x"), (4, "x")),
        make_page("A", None, (1, 99)),
        make_page(None, RUN_1, (1, 5)),
        make_page("B", RUN_1),
    ]
    landing = Landing(spark, land_tables(tmp_path, chart_pages=2 * pages))
    closes_df = close_history(landing.read("chart_pages"))
    expected = [("A", 1, 11), ("A", 2, 20), ("A", 3, 32), (None, 1, 5)]
    assert_rows(
        closes_df,
        [(ticker, parse_date(f"2024-01-0{d}"), close) for ticker, d, close in expected],
    )
    assert len(count_shuffled_rows(closes_df)) == 1
