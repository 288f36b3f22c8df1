"""Tests for corrections, splits, index levels and point-in-time panels, with hand-computed results."""

import math

from panelsmith.jobs import history, us
from panelsmith.settings import Settings
from tests.landed import (
    RUN_1,
    RUN_2,
    RUN_3,
    corporate_action,
    bar,
    cell_correction,
    parse_date,
    land_tables,
    statement_line,
    share_count,
    sheet_cells,
    symbol_page,
)
from tests.support import assert_rows


def test_eps_is_adjusted_for_splits_after_recorded_date(spark, tmp_path):
    stored_cells = sheet_cells(
        1, {"A": {"2022": 12, "2023": 12, "2024": 12}, "NONE": {"2024": 12}}
    )
    actions = [
        corporate_action("A", "2024-03-01", 2),
        corporate_action("A", "2025-01-01", 9),
        corporate_action("A", "2025-01-01", 3),
        corporate_action("A", "2025-02-01", 7),
        corporate_action("A", "2025-02-01", None),
        corporate_action("A", "2025-07-01", 7),
        corporate_action("NONE", "2025-01-01", 0),
    ]
    cell_dates = [
        (stored_cells[0][0], parse_date("2024-02-29")),
        (stored_cells[1][0], parse_date("2024-03-01")),
    ]
    data_dir = land_tables(
        tmp_path,
        stored_cells=stored_cells,
        corporate_actions=actions,
        cell_dates=cell_dates,
    )
    eps_df = us.us_split_adjusted_eps(
        spark, data_dir, settings=Settings(as_of=parse_date("2025-06-30"))
    )
    assert_rows(
        eps_df.select(
            "ticker", "period_label", "n_splits", "split_factor", "adjusted_eps"
        ),
        [
            ("A", "2022", 2, 6, 2),
            ("A", "2023", 1, 3, 4),
            ("A", "2024", None, None, None),
            ("NONE", "2024", 0, 1, 12),
        ],
    )


def test_index_level_tracks_prices_and_is_unaffected_by_splits_or_new_members(
    spark, tmp_path
):
    first_run = parse_date("2025-01-01")
    second_run = parse_date("2025-01-04")
    closes = {"A": {1: 10.0, 2: 12.0, 4: 8.0}, "B": {1: 5.0}, "C": {3: 40.0, 5: 20.0}}
    data_dir = land_tables(
        tmp_path,
        symbol_pages=[
            symbol_page(1, first_run, ["A", "B"]),
            symbol_page(1, second_run, ["C"]),
        ],
        price_bars=[
            bar(t, f"2025-01-0{day}", px)
            for t in closes
            for day, px in closes[t].items()
        ],
        share_counts=[share_count(ticker, "2024-01-01", 1) for ticker in closes],
        corporate_actions=[
            corporate_action("A", "2025-01-03", 2),
            corporate_action("C", "2025-01-03", 5),
        ],
    )
    levels_df = us.us_index_levels(
        spark, data_dir, settings=Settings(as_of=parse_date("2025-01-05"))
    )
    expected = [
        (first_run, 100),
        (first_run, 110),
        (first_run, 110),
        (first_run, 130),
        (second_run, 65),
    ]
    assert_rows(
        levels_df,
        [
            (1, parse_date(f"2025-01-0{day}"), *row)
            for day, row in enumerate(expected, 1)
        ],
    )


def test_point_in_time_panel_uses_only_data_available_as_of_each_run(spark, tmp_path):
    lines = [
        statement_line("A", RUN_1, "Basic EPS", {"2022-12-31": 1, "2023-12-31": 2}),
        statement_line(
            "A",
            RUN_3,
            "Basic EPS",
            {"2022-12-31": None, "2023-12-31": 0, "2024-12-31": 4},
        ),
    ]
    pages = [
        symbol_page(1, run_date, [ticker])
        for run_date, ticker in zip([RUN_1, RUN_2, RUN_3], "BAA")
    ]
    data_dir = land_tables(tmp_path, symbol_pages=pages, statement_lines=lines)
    panel_df = history.point_in_time_panel(spark, data_dir)
    assert_rows(
        panel_df.drop("market", "index_id", "ticker", "metric", "freq"),
        [
            (RUN_2, "2022", 1, RUN_1, RUN_1, False),
            (RUN_2, "2023", 2, RUN_1, RUN_1, True),
            (RUN_3, "2022", 1, RUN_1, RUN_1, False),
            (RUN_3, "2023", 0, RUN_3, RUN_1, False),
            (RUN_3, "2024", 4, RUN_3, RUN_3, True),
        ],
    )
