"""Edge-case tests for reports, using small input tables and hand-computed results."""

import math

from panelsmith.jobs import us as us_jobs
from panelsmith.plans import kr, panels, runs, us
from tests.landed import (
    RUN_1,
    RUN_2,
    RUN_3,
    RUN_4,
    bar,
    chart_page,
    parse_date,
    html_table,
    land_tables,
    statement_line,
    share_count,
    sheet_cells,
    summary_page,
    summary_table,
    symbol_page,
    vendor_error,
)
from tests.support import assert_rows

YEAR_END = "2024-12-31"


def accounts(
    ticker, run_date, period_end, net_income, equity, freq="Annual"
) -> list[tuple]:
    amounts = {"Net Income": net_income, "Stockholders Equity": equity}
    return [
        statement_line(ticker, run_date, item, {period_end: amount}, freq)
        for item, amount in amounts.items()
    ]


def column_cells(
    values_by_ticker: dict, metric: str, period_label: str = "2024", **kwargs
) -> list[tuple]:
    return sheet_cells(
        1,
        {ticker: {period_label: value} for ticker, value in values_by_ticker.items()},
        metric,
        **kwargs,
    )


def test_snapshot_selects_single_record_per_ticker_and_reports_roe_in_percent(
    spark, tmp_path
):
    lines = [
        *accounts("A", RUN_1, YEAR_END, 1, 10),
        statement_line("A", RUN_1, "Basic EPS", {YEAR_END: 7}),
        *accounts("A", RUN_2, YEAR_END, 2, 10),
        *accounts("A", RUN_3, "2023-12-31", 9, 10),
        *accounts("A", RUN_4, "2025-12-31", None, 10),
    ]
    rows = {"ROE": [8, 9, 1], "EPS": ["-", 5, 1]}
    table = summary_table(["2024/12", "2024.12"], ["2025/03"], rows)
    data_dir = land_tables(
        tmp_path,
        statement_lines=lines,
        summary_pages=[("K", RUN_1, 200, table)],
        chart_pages=[chart_page("K", RUN_1)],
    )
    assert_rows(
        runs.cross_market_snapshot(spark, data_dir).drop("roa_pct", "pbr", "per"),
        [
            ("US", "A", parse_date(YEAR_END), RUN_2, 20, None),
            ("KR", "K", parse_date(YEAR_END), RUN_1, 8, None),
        ],
    )


def test_period_labels_are_deduplicated_and_ordered_by_latest_period_end(
    spark, tmp_path
):
    lines = [
        statement_line(
            "A", RUN_1, "Basic EPS", {"2024-01-02": 1, YEAR_END: 1, "2023-06-30": None}
        ),
        statement_line("B", RUN_1, "Basic EPS", {"2024-06-30": 1}),
        statement_line("OUTSIDER", RUN_1, "Basic EPS", {"2022-12-31": 1}),
    ]
    pages = [symbol_page(1, RUN_1, ["A", "B"]), symbol_page(1, RUN_2, ["A"])]
    label_order_df = runs.fresh_label_order(
        spark, land_tables(tmp_path, statement_lines=lines, symbol_pages=pages)
    )
    assert_rows(
        label_order_df.drop("market", "index_id", "freq"),
        [
            (RUN_1, "2023", 1, parse_date("2023-06-30"), parse_date("2023-06-30"), 1),
            (RUN_1, "2024", 2, parse_date("2024-01-02"), parse_date(YEAR_END), 2),
        ],
    )


def test_crosscheck_requires_per_eps_and_close_on_or_before_period_end(spark, tmp_path):
    rows = {"ROE": [], "EPS": [10, -10, 0, 10, 5], "PER": [9, 5, 9, "-", 0]}
    table = summary_table(
        ["2022/12", "2023/12", "2024/12", "2024/12"], ["2024/12"], rows
    )
    chart_records = ["20230101|||| 100", "20241231||||200", "20250101||||999"]
    data_dir = land_tables(
        tmp_path,
        summary_pages=[("K", RUN_1, 200, table)],
        chart_pages=[chart_page("K", RUN_1, *chart_records)] * 2,
    )
    assert_rows(
        kr.kr_per_crosscheck(spark, data_dir).drop(
            "ticker", "run_date", "freq", "period_end"
        ),
        [
            (2, parse_date("2023-01-01"), 100, 5, -10, -2),
            (5, parse_date(YEAR_END), 200, 0, 10, None),
        ],
    )


def test_kr_revisions_compare_against_previous_non_null_value(spark, tmp_path):
    eps_by_run = {RUN_1: "1,000", RUN_2: "1000.0", RUN_3: "-", RUN_4: 900}
    pages = [
        summary_page("K", run_date, {"2024/12": eps})
        for run_date, eps in eps_by_run.items()
    ]
    assert_rows(
        kr.kr_figure_revisions(spark, land_tables(tmp_path, summary_pages=pages)),
        [("K", "Annual", "eps", parse_date(YEAR_END), RUN_4, RUN_2, 1000, 900)],
    )


def test_us_reverted_amount_is_reported_as_two_revisions(spark, tmp_path):
    run_amounts = [
        (RUN_1, 10),
        (RUN_2, "1e1"),
        (RUN_3, 11),
        (RUN_3, 99),
        (RUN_4, "nan"),
        (RUN_4, 10),
    ]
    lines = [
        statement_line("A", run_date, "Cash", {YEAR_END: amount})
        for run_date, amount in run_amounts
    ]
    data_dir = land_tables(
        tmp_path, statement_lines=lines, vendor_errors=[vendor_error("A", RUN_3)]
    )
    assert_rows(
        us.us_statement_revisions(spark, data_dir).drop(
            "ticker", "freq", "stmt", "item", "period_end"
        ),
        [(RUN_3, RUN_2, 10, 11), (RUN_4, RUN_3, 11, 10)],
    )


def test_long_statements_keep_entries_with_valid_dates_and_preserve_positions(
    spark, tmp_path
):
    amounts = {
        "TTM": 1,
        f" {YEAR_END} 00:00:00": " -.5e1",
        "2023-02-29": 1,
        "2022-12-31": "1,234",
    }
    line = statement_line("A", RUN_1, "Cash", amounts)
    long_df = us_jobs.us_statements_long(
        spark, land_tables(tmp_path, statement_lines=[line] * 2)
    )
    assert_rows(
        long_df.select("cell_no", "period_end", "amount"),
        [(1, parse_date(YEAR_END), -5), (3, parse_date("2022-12-31"), None)],
    )


def test_coverage_counts_members_of_latest_valid_run(spark, tmp_path):
    stored_cells = column_cells({"A": 0, "B": None, "GONE": 1}, "EPS") + column_cells(
        {"GONE": 1}, "EPS", "TTM"
    )
    pages = [
        symbol_page(1, RUN_1, list("ABCD")),
        symbol_page(1, RUN_2, ["A"], status=500),
    ]
    coverage_df = panels.panel_coverage(
        spark, land_tables(tmp_path, stored_cells=stored_cells, symbol_pages=pages)
    )
    assert_rows(
        coverage_df.drop("market", "index_id", "metric", "freq"),
        [("2024", 4, 1, 1, 2, 0.25), ("TTM", 4, 0, 0, 4, 0)],
    )


def test_pbr_roe_fit_requires_three_companies_and_two_distinct_roe_values(
    spark, tmp_path
):
    roe = {"A": -100, "B": 0, "C": 100, "WILD": 101, "FREE": 50}
    pbr = {"A": 1, "B": math.e**3, "C": math.e**3, "WILD": 9, "FREE": 0}
    stored_cells = column_cells(roe, "ROE", market="KR") + column_cells(
        pbr, "PBR", market="KR"
    )
    stored_cells += column_cells({"A": 0.1, "B": 0.2}, "ROE") + column_cells(pbr, "PBR")
    stored_cells += column_cells(
        dict.fromkeys("ABC", 0.1), "ROE", "2023"
    ) + column_cells(pbr, "PBR", "2023")
    assert_rows(
        panels.pbr_roe_fit(
            spark, land_tables(tmp_path, stored_cells=stored_cells)
        ).drop("period_label", "pbr"),
        [
            ("KR", t, r, 3, 1.5, 2, math.exp(2 + 1.5 * r))
            for t, r in zip("ABC", (-1, 0, 1))
        ],
    )


def test_ties_share_rank_and_median_is_interpolated_for_even_sized_groups(
    spark, tmp_path
):
    stored_cells = column_cells(
        {"A": -1, "B": 0, "C": 5, "D": 5, "E": None}, "PER"
    ) + column_cells({"F": 7}, "ROE")
    ranks_df = panels.ratio_ranks(
        spark, land_tables(tmp_path, stored_cells=stored_cells)
    )
    assert_rows(
        ranks_df.select(
            "ticker", "n_values", "value_rank", "percentile", "group_median"
        ),
        [
            ("A", 4, 1, 0, 2.5),
            ("B", 4, 2, 1 / 3, 2.5),
            ("C", 4, 3, 2 / 3, 2.5),
            ("D", 4, 3, 2 / 3, 2.5),
            ("F", 1, 1, 0, 7),
        ],
    )


def test_index_valuation_uses_earliest_valid_period_per_member(spark, tmp_path):
    lines = [
        statement_line(
            "A", RUN_1, "Net Income", {"2024-03-31": 99, "2024-06-30": 15, YEAR_END: 99}
        ),
        statement_line(
            "A", RUN_1, "Stockholders Equity", {"2024-06-30": 60, YEAR_END: 99}
        ),
        *accounts("B", RUN_1, YEAR_END, -5, -10),
        *accounts("B", RUN_1, YEAR_END, 5, 0, "Quarterly"),
        *accounts("UNPRICED", RUN_1, YEAR_END, 99, 99),
    ]
    data_dir = land_tables(
        tmp_path,
        symbol_pages=[symbol_page(1, RUN_1, ["A", "B", "UNPRICED"])],
        statement_lines=lines,
        price_bars=[bar(ticker, "2024-01-01", 10.0) for ticker in "AB"],
        share_counts=[share_count(ticker, "2024-01-01", 10) for ticker in "AB"],
    )
    assert_rows(
        us.us_index_valuation(spark, data_dir).drop("index_id", "run_date", "freq"),
        [("2024", 2, 200, 4, 0.2, 20), ("2024Q4", 1, 100, None, None, 5)],
    )


def test_sector_medians_use_most_frequent_sector_and_deduplicate_companies(
    spark, tmp_path
):
    rows_by_index = [
        [["A", "b"], ["B", "Z"], ["B", "ignored"], ["C", "Z"], ["D", ""]],
        [["A", "Z"], ["B", "Z"], ["C", ""]],
        [["B", "Y"], ["C", ""]],
    ]
    tables = [html_table(["Symbol", "Sector"], *rows) for rows in rows_by_index]
    pages = [(index_id, RUN_1, 200, table) for index_id, table in enumerate(tables)]
    eps = {"A": -1, "B": 4, "C": None, "D": 0}
    lines = [
        statement_line(ticker, RUN_1, "Basic EPS", {YEAR_END: value})
        for ticker, value in eps.items()
    ]
    medians_df = us.us_sector_medians(
        spark, land_tables(tmp_path, symbol_pages=pages, statement_lines=lines)
    )
    assert_rows(
        medians_df.select("sector", "n_companies", "median_value"),
        [("Z", 2, 1.5), ("Unknown", 1, 0)],
    )


def test_flags_closes_older_than_7_days_and_share_counts_older_than_180_days(
    spark, tmp_path
):
    data_dir = land_tables(
        tmp_path,
        statement_lines=[
            statement_line(ticker, RUN_1, "Basic EPS", {YEAR_END: 1})
            for ticker in "ABCD"
        ],
        price_bars=[bar("A", "2024-12-24", 1.0), bar("B", "2024-12-23 23:59", None)],
        share_counts=[
            share_count("A", "2024-07-04", 1),
            share_count("C", "2024-07-03 23:00", 1),
        ],
    )
    assert_rows(
        us.us_stale_quotes(spark, data_dir).drop("run_date", "freq", "period_end"),
        [("B", 8, None, True, False), ("C", None, 181, False, True)],
    )


def test_quintiles_are_assigned_by_position_among_tickers_with_june_entry_and_exit_prices(
    spark, tmp_path
):
    pbr = {"A": 1, "B": 2, "C": 2, "D": 3, "E": 4, "F": 5, "NO-EXIT": 0.5, "ZERO": 0}
    bars = [bar(ticker, "2024-06-30 23:00", 10.0) for ticker in pbr]
    bars += [
        bar(ticker, "2025-06-01", 10.0 + i)
        for i, ticker in enumerate([*"ABCDEF", "ZERO"])
    ]
    bars += [bar("A", "2025-06-02", 0.0), bar("NO-EXIT", "2025-07-01", 1.0)]
    data_dir = land_tables(
        tmp_path, stored_cells=column_cells(pbr, "PBR", "2023"), price_bars=bars
    )
    assert_rows(
        us.us_value_quintile_returns(spark, data_dir).drop("period_label"),
        [(1, 2, 1, 2, 1.05), *((q, 1, q, q, 1 + q / 10) for q in range(2, 6))],
    )


def test_screen_orders_by_rank_sum_and_breaks_ties_by_ticker(spark, tmp_path):
    tied_roe = dict.fromkeys("DEFGHIJKL", 0)
    per = {"A": 9, "B": 5, "C": 5, "LOSS": -1, "NO-ROE": 1} | dict.fromkeys(
        tied_roe, 20
    )
    stored_cells = column_cells(per, "PER")
    stored_cells += column_cells(
        {"A": 0.3, "B": 0.1, "C": 0.2, "LOSS": 0.9} | tied_roe, "ROE"
    )
    picks_df = panels.value_quality_screen(
        spark, land_tables(tmp_path, stored_cells=stored_cells)
    )
    assert_rows(
        picks_df.select("pick_no", "ticker", "per_rank", "roe_rank"),
        [(1, "C", 1, 2), (2, "A", 3, 1), (3, "B", 1, 3)]
        + [(pick_no, ticker, 4, 4) for pick_no, ticker in enumerate("DEFGHIJ", 4)],
    )


def test_capped_weights_use_latest_positive_quotes_as_of_start_of_run_date(
    spark, tmp_path
):
    small_caps = [f"S{i}" for i in range(38)]
    bars = [bar(ticker, "2017-01-02", 1.0) for ticker in [*small_caps, "NO-COUNT"]]
    bars += [bar("BIG", "2025-03-27", 50.0), bar("BIG", str(RUN_1), 0.0)]
    bars += [bar("BIG", f"{RUN_1} 09:30", 999.0)]
    share_counts = [
        share_count(ticker, str(RUN_1), 2) for ticker in [*small_caps, "BIG"]
    ]
    page = symbol_page(1, RUN_1, [*small_caps, "BIG", "NO-COUNT"])
    data_dir = land_tables(
        tmp_path, symbol_pages=[page], price_bars=bars, share_counts=share_counts
    )
    assert_rows(
        us.us_capped_weights(spark, data_dir).drop("index_id", "run_date"),
        [("BIG", 100, 0.05), *((ticker, 2, 0.025) for ticker in small_caps)],
    )
