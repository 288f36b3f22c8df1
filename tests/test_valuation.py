"""Tests for index weights, trailing earnings and stored-value audits, with hand-computed results."""

import pytest

from panelsmith.operators.valuation import compute_capped_weights
from panelsmith.plans import panels, us
from tests.landed import (
    RUN_1,
    bar,
    parse_date,
    land_tables,
    statement_line,
    share_count,
    sheet_cells,
    symbol_page,
)
from tests.support import assert_rows, collect_sorted_rows


def test_excess_weight_is_redistributed_until_no_member_exceeds_cap(spark):
    market_caps = {
        "capped one after the other": [1000.0, 3.0, *[1.0] * 30],
        "giant beside dwarfs": [1e300, *[1e-300] * 38],
        "too few for the limit": [9.0, 2.0, 1.0, 1.0],
    }
    rows = [
        (index_id, RUN_1, f"T{i:02d}", market_cap)
        for index_id, member_market_caps in enumerate(market_caps.values())
        for i, market_cap in enumerate(member_market_caps)
    ]
    schema = "index_id bigint, run_date date, ticker string, market_cap double"
    weights = [
        row[-1]
        for row in collect_sorted_rows(
            compute_capped_weights(spark.createDataFrame(rows, schema))
        )
    ]
    assert weights == pytest.approx(
        [0.05, 0.05, *[0.03] * 30, 0.05, *[0.025] * 38, *[0.25] * 4]
    )


def test_trailing_ratios_require_exactly_four_quarters(spark, tmp_path):
    quarterly_income = {
        "2024-03-31": 1,
        "2024-06-30": -2,
        "2024-09-30": 3,
        "2024-12-31": 8,
    }
    data_dir = land_tables(
        tmp_path,
        statement_lines=[
            statement_line(
                "A",
                RUN_1,
                "Net Income",
                quarterly_income | {"2025-03-31": None},
                "Quarterly",
            ),
            statement_line(
                "A", RUN_1, "Stockholders Equity", {"2024-12-31": 50}, "Quarterly"
            ),
            statement_line(
                "A", RUN_1, "Net Income", {"2024-12-31": 10.005, "2023-12-31": 5}
            ),
        ],
        price_bars=[bar("A", "2024-12-31", 30.0)],
        share_counts=[share_count("A", "2024-01-01", 5)],
    )
    assert_rows(
        us.us_trailing_ratios(spark, data_dir).drop("ticker", "run_date"),
        [
            (parse_date("2024-12-31"), 4, 10, 2, 0.2, None, 15),
            (parse_date("2025-03-31"), 3, *[None] * 5),
        ],
    )
    reconciled_df = us.us_annual_quarter_reconcile(spark, data_dir)
    assert_rows(
        reconciled_df, [("A", RUN_1, parse_date("2024-12-31"), 10.005, 10, True)]
    )


def test_temporary_share_count_spike_is_reported_as_two_jumps(spark, tmp_path):
    counts = [100, 0, None, 150, 100, 149]
    share_counts = [
        share_count("A", f"2024-01-0{i + 1}", shares) for i, shares in enumerate(counts)
    ]
    jumps_df = us.us_share_count_jumps(
        spark, land_tables(tmp_path, share_counts=share_counts)
    )
    assert collect_sorted_rows(jumps_df, "previous_shares", "shares") == [
        (100, 150),
        (150, 100),
    ]


def test_identity_check_flags_roe_stored_as_percent_instead_of_fraction(
    spark, tmp_path
):
    stored_cells = [
        cell
        for market in ("US", "KR")
        for metric, value in {"ROE": 10, "PER": 20, "PBR": 2}.items()
        for cell in sheet_cells(
            1, {"A": {"2024": value}, "ZEROS": {"2024": 0}}, metric, market=market
        )
    ]
    violations_df = panels.panel_identity_breaks(
        spark, land_tables(tmp_path, stored_cells=stored_cells)
    )
    assert_rows(
        violations_df.select("market", "ticker", "mismatch"), [("US", "A", 0.01)]
    )


def test_identity_check_flags_zero_versus_nonzero_pbr(spark, tmp_path):
    ratios = {"ROE": (0, 0.1, None), "PER": (20, 20, 20), "PBR": (2, 0, 2)}
    stored_cells = [
        cell
        for metric, values in ratios.items()
        for cell in sheet_cells(
            1, {t: {"2024": value} for t, value in zip("ABC", values)}, metric
        )
    ]
    violations_df = panels.panel_identity_breaks(
        spark, land_tables(tmp_path, stored_cells=stored_cells)
    )
    assert_rows(
        violations_df.select("ticker", "implied_pbr", "mismatch"),
        [("A", 0, None), ("B", 2, 0)],
    )


def test_detects_history_stored_under_dotted_symbol(spark, tmp_path):
    stored_cells = sheet_cells(
        1, {"ab.c": {"2023": 0, "2024": None}, "GONE.B": {"2023": 1}}
    )
    data_dir = land_tables(
        tmp_path,
        symbol_pages=[symbol_page(1, RUN_1, ["AB.C"])],
        stored_cells=stored_cells,
    )
    assert collect_sorted_rows(panels.us_misspelt_histories(spark, data_dir)) == [
        ("US", 1, RUN_1, "AB-C", "AB.C", 1)
    ]
