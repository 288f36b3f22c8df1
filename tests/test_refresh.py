"""Tests for the refresh jobs: merge invariants, published output and restarts."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from panelsmith.jobs.history import ARCHIVE_SCHEMA, departed_history_archive
from panelsmith.plans.runs import ignored_restatements, merge_audit
from panelsmith.sources.releases import Output
from tests.landed import (
    RUN_1,
    RUN_2,
    RUN_3,
    chart_page,
    eps_line,
    land_tables,
    listing_page,
    sheet_cells,
    summary_page,
    symbol_page,
    vendor_error,
)
from tests.support import assert_rows, collect_sorted_rows

EXPECTED_MERGED_PANEL = {
    "AAA": {"2020": None, "2023": 0, "2024": 4, "2025": 5, "2026": None},
    "BBB": {"2020": None, "2023": 2, "2024": 3, "2025": None, "2026": None},
    "NEW": {"2020": None, "2023": None, "2024": None, "2025": None, "2026": None},
}


@pytest.fixture
def data(spark, tmp_path) -> str:
    """US index 1 can be refreshed, 2 has an aborted run and 3 has no runs. KR index 1 is unrelated."""
    stored = {
        " aaa ": {"2023": 0, "2024": None},
        "BBB": {"2023": 2, "2024": 3},
        "OLD": {"2020": 7},
    }
    return land_tables(
        tmp_path / "data",
        symbol_pages=[
            symbol_page(1, RUN_2, ["AAA", "BBB", "NEW"]),
            symbol_page(2, RUN_1, ["AAA"]),
            symbol_page(2, RUN_2, ["AAA"], status=503),
        ],
        statement_lines=[
            eps_line("AAA", RUN_1, {2024: 99}),
            eps_line("AAA", RUN_2, {2023: 9, 2024: 4, 2025: 5, 2026: None}),
            eps_line("BBB", RUN_2, {2025: 99}),
            eps_line("OUTSIDER", RUN_2, {2022: 99}),
        ],
        vendor_errors=[vendor_error("BBB", RUN_2)],
        listing_pages=[listing_page(1, RUN_2, 1, ["000123"])],
        summary_pages=[summary_page("000123", RUN_2, {"2010/12": 8, "2024/12": 9})],
        chart_pages=[chart_page("000123", RUN_2)],
        stored_cells=[
            *sheet_cells(1, stored),
            *sheet_cells(1, {"AAA": {"2024": 99}}),
            *sheet_cells(2, {"KEPT": {"2023": 1}}),
            *sheet_cells(3, {"IDLE": {"2023": 1}}),
            *sheet_cells(1, {"123": {"2024": 1}}, market="KR"),
        ],
    )


def test_rejoined_ticker_is_no_longer_listed_as_departed(spark, tmp_path):
    stored = sheet_cells(1, {ticker: {"2024": 1} for ticker in "ABC"})
    data_dir = land_tables(tmp_path / "data", stored_cells=stored)
    output_dir = str(tmp_path / "archive")

    def run_archive(run_date, members):
        land_tables(Path(data_dir), symbol_pages=[symbol_page(1, run_date, members)])
        return collect_sorted_rows(
            departed_history_archive(spark, data_dir, output_dir), "ticker", "run_date"
        )

    assert run_archive(RUN_1, ["A"]) == [("B", RUN_1), ("C", RUN_1)]
    assert (
        run_archive(RUN_2, ["A", "B"])
        == run_archive(RUN_2, ["A", "B"])
        == [("C", RUN_2)]
    )
    assert Output(spark, output_dir).history("departed", ARCHIVE_SCHEMA).count() == 3


def test_audits_preview_refresh_changes(spark, data, tmp_path):
    audit_df = merge_audit(spark, data).where("market = 'US'")
    assert collect_sorted_rows(audit_df) == [
        ("US", 1, "EPS", "Annual", 3, 5, 1, 2, 3, 2, 10, 1)
    ]
    ignored_df = ignored_restatements(spark, data)
    assert_rows(
        ignored_df.select("ticker", "stored_value", "fresh_value", "relative_change"),
        [("000123", 1, 9, 8), ("AAA", 0, 9, None)],
    )
    for _ in range(2):
        archive_df = departed_history_archive(spark, data, str(tmp_path / "archive"))
        assert_rows(archive_df, [("US", 1, "EPS", "Annual", "OLD", "2020", RUN_2, 7)])


def reference_refresh(
    panel: dict, labels: set, members: list[str], fresh: dict
) -> tuple[dict, set]:
    """Refresh one sheet cell by cell, as a pure-Python reference implementation."""
    incoming = {
        (ticker, label): v for ticker in members for label, v in fresh[ticker].items()
    }
    if any(value is not None for value in incoming.values()):
        labels = labels | {label for _, label in incoming}
    cells = [(ticker, label) for ticker in members for label in labels]
    return {
        c: incoming.get(c) if panel.get(c) is None else panel[c] for c in cells
    }, labels
