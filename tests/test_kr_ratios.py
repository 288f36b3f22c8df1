"""Tests for deriving ratios from KR summary pages and chart payloads."""

from panelsmith.jobs import kr as jobs
from panelsmith.plans import kr, runs
from panelsmith.sources.releases import Output
from tests.landed import (
    RUN_1,
    RUN_2,
    RUN_3,
    RUN_4,
    chart_page,
    parse_date,
    html_table,
    land_tables,
    listing_page,
    summary_page,
    summary_table,
)
from tests.support import assert_rows, collect_sorted_rows

SUMMARY = summary_table(
    ["2023/12", "2024/12", "2025/12(E)"],
    ["2024/09", "2024.12", "2025/03(P)"],
    {
        "지배 당기순이익": [7] * 6,
        "당기순이익": ["1,000", "1,500", 9, 200, 300, 9],
        "자산총계": ["20,000", "30,000", 9, 0, "30,000", 9],
        "ROA(%)": ["4.80", "-", 9, "", "N/A", 9],
        "ROE(%)": ["9.5%", 11.2, 9, 1.5, 2.5, 9],
        "ROE again": [7] * 6,
        "EPS(원)": ["2,000", "2,500", 9, 0, 500, 9],
        "PER(배)": [12.5, "N/A", 9, "-", "-", 9],
        "PBR(배)": ["1.10", "1.20", 9, "-", "1.20", 9],
    },
)
RECORDS = [
    "20241226|1|1|1",
    "20241227|1|1|1|48000|9",
    "20241230|1|1|1|49000|9",
    "20250102|1|1|1|70000",
    "20241230|1|1|1|50,000|9",
    "20241230|1|1|1|",
    "20241231|1|1|1|-|9",
    "20241332|1|1|1|7|9",
    "2024123|1|1|1|7|9",
]


def test_preserves_reported_ratios_and_computes_missing_ones(spark, tmp_path):
    one_header_row = html_table(
        ["", "Annual", "Net Quarter"], ["ROE", 1, 1], ["EPS", 1, 1]
    )
    annual_only = summary_table(["2024/12"], [], {"ROE": [1], "EPS": [1]})
    later_match = summary_table(
        ["2024/12"], ["2024/12"], {"ROE": [1, 1], "EPS": [1, 1]}
    )
    page = ("000123", RUN_1, 200, one_header_row + annual_only + SUMMARY + later_match)
    chart = chart_page("000123", RUN_1, *RECORDS)
    data = land_tables(tmp_path, summary_pages=[page] * 20, chart_pages=[chart, chart])

    assert collect_sorted_rows(kr.kr_summary_table_pick(spark, data)) == [
        ("000123", RUN_1, 2, 2)
    ]
    assert_rows(
        jobs.kr_ratios(spark, data).drop("ticker", "run_date"),
        [
            (1, "Annual", parse_date("2023-12-31"), 9.5, 1.1, 12.5, 4.8, 2000),
            (2, "Annual", parse_date("2024-12-31"), 11.2, 1.2, 20, 5, 2500),
            (4, "Quarterly", parse_date("2024-09-30"), 1.5, None, None, None, 0),
            (5, "Quarterly", parse_date("2024-12-31"), 2.5, 1.2, 25, 1, 500),
        ],
    )


def test_every_chart_record_is_accepted_or_counted_as_rejected(spark, tmp_path):
    chart = chart_page("A", RUN_1, *RECORDS)
    pages = [
        chart,
        chart,
        ("B", RUN_1, 200, None),
        chart_page("C", RUN_1, *RECORDS, status=500),
    ]
    data = land_tables(tmp_path, chart_pages=pages)
    assert_rows(
        jobs.kr_daily_closes(spark, data).select("trade_date", "close_px"),
        [
            (parse_date("2024-12-27"), 48000),
            (parse_date("2024-12-30"), 50000),
            (parse_date("2025-01-02"), 70000),
        ],
    )
    assert collect_sorted_rows(kr.kr_chart_rejects(spark, data).drop("run_date")) == [
        ("A", 8, 1, 1, 2, 1, 3),
        ("B", 0, 0, 0, 0, 0, 0),
    ]


def test_header_matching_both_frequencies_is_annual_with_quarterly_eps(spark, tmp_path):
    table = html_table(
        ["", "Annual Net Quarter"], ["", "2024/12"], ["ROE"], ["EPS", 5], header_rows=2
    )
    data = land_tables(
        tmp_path,
        summary_pages=[("A", RUN_1, 200, table)],
        chart_pages=[chart_page("A", RUN_1, "20100104|1|1|1|100|1")],
    )
    assert collect_sorted_rows(jobs.kr_ratios(spark, data), "freq", "per") == [
        ("Annual", 5.0)
    ]


def test_each_metric_uses_leftmost_non_null_value_per_period_label(spark, tmp_path):
    rows = {"ROE": ["-", 5, 6], "EPS": [0, 8, 9]}
    table = summary_table(["2024/12", "2024/06", "2024/03"], ["none"], rows)
    data = land_tables(
        tmp_path,
        summary_pages=[("A", RUN_1, 200, table)],
        chart_pages=[chart_page("A", RUN_1)],
    )
    cells = dict(
        collect_sorted_rows(runs.fresh_panel_cells(spark, data), "metric", "cell_value")
    )
    assert cells == {"ROE": 5, "EPS": 0, "PBR": None, "PER": None, "ROA": None}


def test_reports_first_failure_reason_per_member(spark, tmp_path):
    codes = [f"00000{number}" for number in range(7)]
    data = land_tables(
        tmp_path,
        listing_pages=[listing_page(1, RUN_1, 1, codes)],
        summary_pages=[
            (codes[1], RUN_1, None, SUMMARY),
            (codes[2], RUN_1, 404, SUMMARY),
            (codes[3], RUN_1, 204, None),
            *[(code, RUN_1, 200, SUMMARY) for code in codes[4:]],
        ],
        chart_pages=[(code, RUN_1, 500, "") for code in (codes[2], codes[3], codes[5])]
        + [(codes[6], RUN_1, 200, None)],
    )
    expected_failures = [
        (codes[0], "summary_request", None),
        (codes[1], "summary_request", None),
        (codes[2], "summary_request", 404),
        (codes[3], "no_summary_table", 204),
        (codes[4], "chart_request", None),
        (codes[5], "chart_request", 500),
    ]
    assert (
        collect_sorted_rows(
            jobs.kr_failures(spark, data), "ticker", "reason", "http_status"
        )
        == expected_failures
    )

    out = str(tmp_path / "out")
    assert set(collect_sorted_rows(jobs.kr_ratios(spark, data, out), "ticker")) == {
        (codes[6],)
    }
    quarantined_df = Output(spark, out).latest().read("failed_downloads")
    assert collect_sorted_rows(quarantined_df.drop("run_date")) == expected_failures[1:]


def test_surprise_compares_first_report_with_latest_prior_estimate(spark, tmp_path):
    pages = [
        summary_page("A", RUN_1, {"2025/06(E)": 1}),
        summary_page("A", RUN_2, {"2025/06 (E)": -4, "2025/06": "-"}),
        summary_page("A", RUN_3, {"2025/06(E)": 9, "2025/06": -3}),
        summary_page("A", RUN_4, {"2025/06": 7}),
    ]
    surprises = kr.kr_estimate_surprise(
        spark, land_tables(tmp_path, summary_pages=pages)
    )
    assert_rows(
        surprises,
        [("A", "Annual", parse_date("2025-06-30"), RUN_2, -4, RUN_3, -3, 0.25)],
    )
