"""Tests for the snapshot of each company's latest annual ratios. All test data is synthetic."""

import pytest

from panelsmith.operators import charts
from panelsmith.operators.cells import get_latest_annual_records
from panelsmith.plans.markets import Markets
from panelsmith.plans.runs import cross_market_snapshot
from panelsmith.sources.landing import Landing
from tests.landed import (
    RUN_1,
    RUN_2,
    bar,
    chart_page,
    land_tables,
    statement_line,
    share_count,
    summary_table,
)
from tests.support import assert_rows, collect_sorted_rows


def page(ticker, run_date, **metrics) -> tuple:
    table = summary_table(
        ["2023/12", "2024/12"], ["2025/03"], {"ROE": [], "EPS": []} | metrics
    )
    return ticker, run_date, 200, table


@pytest.fixture
def data(tmp_path) -> str:
    """Companies whose latest records resolve in different ways, plus duplicate and invalid rows."""
    pages = [
        page("REPORTED", RUN_2, EPS=[1, 2, 3], PER=["-", 7]),
        page("COMPUTED", RUN_1, EPS=[1, 2, 3]),
        page("COMPUTED", RUN_2, EPS=[1, 4, 3]),
        page("OLDER RUN", RUN_1, EPS=[1, 5]),
        page("OLDER RUN", RUN_2, EPS=[1, "-", 3]),
        page("ONLY ROA", RUN_2, EPS=[1], 당기순이익=[1, 1], 자산총계=[4, 4]),
        page(None, RUN_2, EPS=[1, 2]),
        ("NO BODY", RUN_2, 200, None),
    ]
    chart_pages = [chart_page(*row[:2], "20241230|1|1|1|100|1") for row in pages]
    lines = [
        statement_line("ONLY PBR", RUN_1, "Basic EPS", {"2023-12-31": 1}),
        statement_line("ONLY PBR", RUN_1, "Stockholders Equity", {"2024-12-31": 10}),
        statement_line("ONLY PBR", RUN_1, "Basic EPS", {"2025-03-31": 1}, "Quarterly"),
    ]
    return land_tables(
        tmp_path,
        summary_pages=2 * [*pages, page("NO CHART", RUN_2, EPS=[1, 2])],
        chart_pages=2 * chart_pages,
        statement_lines=2 * lines,
        price_bars=[bar("ONLY PBR", "2023-06-01", 8.0)],
        share_counts=[share_count("ONLY PBR", "2023-06-01", 5)],
    )


def test_parses_only_charts_needed_for_latest_records(spark, data, monkeypatch):
    parsed_keys = set()
    original_parse = charts.month_end_closes

    def spy_parse(pages):
        parsed_keys.update(collect_sorted_rows(pages, "ticker", "run_date"))
        return original_parse(pages)

    monkeypatch.setattr(charts, "month_end_closes", spy_parse)
    assert_rows(
        cross_market_snapshot(spark, data).select(
            "ticker", "run_date", "roa_pct", "pbr", "per"
        ),
        [
            ("REPORTED", RUN_2, None, None, 7),
            ("COMPUTED", RUN_2, None, None, 25),
            ("OLDER RUN", RUN_1, None, None, 20),
            ("ONLY ROA", RUN_2, 25, None, None),
            ("ONLY PBR", RUN_1, None, 4, None),
        ],
    )
    assert parsed_keys == {("COMPUTED", RUN_2), ("OLDER RUN", RUN_1)}


def test_snapshot_matches_latest_annual_records(spark, data):
    expected_df = get_latest_annual_records(Markets(Landing(spark, data)).records())
    assert collect_sorted_rows(
        cross_market_snapshot(spark, data)
    ) == collect_sorted_rows(expected_df)


def test_empty_tables_produce_empty_snapshot(spark, tmp_path):
    assert cross_market_snapshot(spark, land_tables(tmp_path)).isEmpty()
