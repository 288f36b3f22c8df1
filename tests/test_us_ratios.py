"""Tests for computing US ratios from statements, price bars and share counts."""

import math

import pytest

from panelsmith.jobs import us as jobs
from panelsmith.plans import us
from panelsmith.settings import Settings
from panelsmith.sources.releases import Output
from tests.landed import (
    RUN_1,
    RUN_2,
    bar,
    parse_date,
    land_tables,
    statement_line,
    share_count,
    symbol_page,
    parse_timestamp,
    vendor_error,
)
from tests.support import assert_rows, collect_sorted_rows

Y21, Y22, Y23, Y24 = (f"{year}-12-31" for year in range(2021, 2025))


@pytest.fixture
def company(spark, tmp_path) -> str:
    lines = [
        statement_line(
            "A", RUN_1, "Net Income", {Y21: 50, Y23: 100, Y24: -40, "TTM": 7}
        ),
        statement_line("A", RUN_1, "Diluted EPS", {Y21: 1, Y23: 2, Y24: None}),
        statement_line("A", RUN_1, "Basic EPS", {Y23: 2.5, Y24: 9, "2024-06-30": 9}),
        statement_line("A", RUN_1, "Common Stock Equity", {Y22: 400, Y23: 500, Y24: 0}),
        statement_line("A", RUN_1, "Stockholders Equity", {"TTM": 1}),
        statement_line("A", RUN_1, "Total Assets", {Y22: 900, Y23: 1000, Y24: 800}),
        statement_line(
            "A", RUN_1, "Net Income", {"2024-09-30": 5, Y24: 20}, "Quarterly"
        ),
        statement_line(
            "A", RUN_1, "Basic EPS", {"2024-09-30": 0.1, Y24: 0.25}, "Quarterly"
        ),
        statement_line("A", RUN_1, "Stockholders Equity", {Y24: -200}, "Quarterly"),
        statement_line("A", RUN_1, "Total Assets", {Y24: 800}, "Quarterly"),
    ]
    return land_tables(
        tmp_path,
        statement_lines=lines + lines[:3],
        price_bars=[
            bar("A", "2023-12-29", 20),
            bar("A", "2024-01-02", 99),
            bar("A", Y24, 30),
        ],
        share_counts=[
            share_count("A", "2023-06-01", 40),
            share_count("A", "2023-06-01", 50),
            share_count("A", "2024-11-01", 80),
            share_count("A", "2024-12-31 09:30", 999),
        ],
    )


def test_computes_annual_and_quarterly_ratios(spark, company):
    assert_rows(
        jobs.us_ratios(spark, company).drop("ticker", "run_date"),
        [
            ("Annual", parse_date(Y22), None, None, None, None, None),
            ("Annual", parse_date(Y23), 0.2, 2, 10, 0.1, 2),
            ("Annual", parse_date(Y24), None, None, -60, -0.05, -0.5),
            ("Quarterly", parse_date(Y24), -0.1, -12, 30, 0.025, 0.25),
        ],
    )


def test_missing_latest_close_does_not_fall_back_to_earlier_close(
    spark, company, tmp_path
):
    land_tables(tmp_path, price_bars=[bar("A", Y24, math.nan)])
    quarterly_df = us.us_period_quotes(spark, company).where("freq = 'Quarterly'")
    assert collect_sorted_rows(quarterly_df, "close_ts", "close_px") == [
        (parse_timestamp(Y24), None)
    ]


def test_start_dates_are_configurable_and_allow_earlier_as_of_matches(spark, company):
    settings = Settings(
        annual_start=parse_date(Y24), quarterly_start=parse_date("2024-09-30")
    )
    quotes_df = us.us_period_quotes(spark, company, settings)
    assert_rows(
        quotes_df.select("freq", "period_end", "close_px", "shares"),
        [
            ("Annual", parse_date(Y24), 30, 80),
            ("Quarterly", parse_date("2024-09-30"), 99, 50),
            ("Quarterly", parse_date(Y24), 30, 80),
        ],
    )


def test_provenance_explains_missing_ratios(spark, company):
    assert_rows(
        us.us_ratio_provenance(spark, company).drop("ticker", "run_date", "freq"),
        [
            (
                parse_date(Y22),
                "Diluted EPS",
                "Common Stock Equity",
                "missing",
                "no_close",
                "no_close",
            ),
            (
                parse_date(Y23),
                "Diluted EPS",
                "Common Stock Equity",
                "reported",
                "ok",
                "ok",
            ),
            (
                parse_date(Y24),
                "Diluted EPS",
                "Common Stock Equity",
                "computed",
                "ok",
                "zero_equity",
            ),
            (
                parse_date(Y24),
                "Basic EPS",
                "Stockholders Equity",
                "reported",
                "ok",
                "ok",
            ),
        ],
    )


def test_failed_download_is_fully_excluded_without_affecting_others(spark, tmp_path):
    data_dir = land_tables(
        tmp_path,
        symbol_pages=[
            symbol_page(1, RUN_1, ["TWICE", "WITHIN", "UNCHOSEN", "REFUSED", "ABSENT"])
        ],
        statement_lines=[
            statement_line("TWICE", RUN_1, "Net Income", {Y21: 1}, "Quarterly"),
            statement_line("TWICE", RUN_1, "Net Income", {Y21: 1}, "Quarterly"),
            statement_line("TWICE", RUN_1, "Net Income", {Y24: 1}),
            statement_line("TWICE", RUN_2, "Net Income", {Y24: 1}),
            statement_line(
                "WITHIN", RUN_1, "Net Income", {Y24: None, f"{Y24} 00:00:00": None}
            ),
            statement_line("UNCHOSEN", RUN_1, "Diluted EPS", {Y23: 1}),
            statement_line("UNCHOSEN", RUN_1, "Diluted EPS", {Y24: 1}),
            statement_line("UNCHOSEN", RUN_1, "Basic EPS", {Y24: 1}),
            statement_line("UNCHOSEN", RUN_1, "Basic EPS", {Y24: 1}),
            statement_line("REFUSED", RUN_1, "Net Income", {Y24: 1}),
        ],
        vendor_errors=[
            vendor_error("REFUSED", RUN_1, 5, "later request"),
            vendor_error("REFUSED", RUN_1, 2, None),
            vendor_error("REFUSED", RUN_1, 2, "later error"),
            vendor_error("OUTSIDER", RUN_1),
        ],
    )
    assert collect_sorted_rows(
        jobs.us_failures(spark, data_dir).drop("index_id", "run_date")
    ) == [
        ("REFUSED", "request_error", 2, None),
        ("TWICE", "repeated_item", None, None),
        ("WITHIN", "repeated_item", None, None),
    ]
    output_dir = str(tmp_path / "out")
    valid_downloads = set(
        collect_sorted_rows(
            jobs.us_ratios(spark, data_dir, output_dir), "ticker", "run_date"
        )
    )
    assert valid_downloads == {("TWICE", RUN_2), ("UNCHOSEN", RUN_1)}
    assert Output(spark, output_dir).latest().read("failed_downloads").count() == 4


def test_close_history_applies_corrections_in_exchange_time(spark, tmp_path):
    original = bar("A", "2024-01-02", 1.0)
    correction = bar("A", "2024-01-02", math.inf, offset_min=60)
    bars = [correction, original, original, bar("A", "2024-01-02 09:30", 0.0)]
    bars += [
        bar("A", "2016-03-30 23:59", 2.0),
        bar("A", "2016-03-31", -3.0, offset_min=5000),
    ]
    history_df = jobs.us_close_history(spark, land_tables(tmp_path, price_bars=bars))
    assert_rows(
        history_df.select("local_ts", "close_px"),
        [
            (parse_timestamp("2016-03-31"), -3),
            (parse_timestamp("2024-01-02"), None),
            (parse_timestamp("2024-01-02 09:30"), 0),
        ],
    )


def test_missing_feeds_are_treated_as_empty(spark, tmp_path):
    assert jobs.us_close_history(spark, str(tmp_path)).isEmpty()
    assert jobs.us_share_history(spark, str(tmp_path)).isEmpty()


def test_far_future_period_matches_latest_close(spark, tmp_path):
    data_dir = land_tables(
        tmp_path,
        statement_lines=[
            statement_line("A", RUN_1, "Net Income", {"9999-12-31": 1, Y24: 1})
        ],
        price_bars=[bar("A", "2020-01-02", 1.0), bar("A", "2026-01-02", 2.0)],
    )
    quotes = collect_sorted_rows(
        us.us_period_quotes(spark, data_dir), "period_end", "close_px"
    )
    assert quotes == [(parse_date(Y24), 1.0), (parse_date("9999-12-31"), 2.0)]


def test_daily_valuation_uses_share_count_as_of_close_timestamp(spark, tmp_path):
    data_dir = land_tables(
        tmp_path,
        statement_lines=[
            statement_line("A", RUN_1, "Stockholders Equity", {Y23: 1}),
            statement_line("A", RUN_2, "Stockholders Equity", {Y24: 100}),
            statement_line("A", RUN_2, "Net Income", {Y24: 60}),
        ],
        price_bars=[
            bar("A", "2024-12-30 10:00", 2.0),
            bar("A", "2024-12-30 15:00", None),
            bar("A", Y24, 4.0),
        ],
        share_counts=[
            share_count("A", "2024-12-30 10:00", 10),
            share_count("A", "2024-12-30 11:00", 30),
            share_count("A", "2024-12-31 09:30", 99),
        ],
    )
    assert_rows(
        jobs.us_daily_valuation(spark, data_dir).drop("ticker"),
        [
            (parse_date("2024-12-30"), 2, 10, None, 20, None, None),
            (parse_date(Y24), 4, 30, parse_date(Y24), 120, 1.2, 2),
        ],
    )


def test_price_feed_audit_counts_data_quality_issues_by_type(spark, tmp_path):
    bars = [
        bar("A", "2024-01-10", 1.0),
        bar("A", "2024-01-02", None),
        bar("A", "2024-01-10", 2.0),
    ]
    data_dir = land_tables(
        tmp_path, price_bars=[*bars, bars[0], bar("B", "2010-01-02", 1.0)]
    )
    assert collect_sorted_rows(us.price_feed_audit(spark, data_dir)) == [
        ("A", 4, 3, 1, 1, 1, parse_date("2024-01-02"), parse_date("2024-01-10"), 8),
        ("B", 1, 1, 0, 0, 0, parse_date("2010-01-02"), parse_date("2010-01-02"), None),
    ]
