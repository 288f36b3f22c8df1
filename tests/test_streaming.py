"""Tests for streaming jobs: restarts, late and redelivered rows, and replayed micro-batches."""

import math
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from panelsmith.sources.landing import Landing
from panelsmith.sources.upserts import UpsertTable
from panelsmith.streaming import pages, panels, prices
from tests.landed import (
    RUN_1,
    RUN_2,
    RUN_3,
    RUN_4,
    bar,
    chart_page,
    parse_date,
    land_tables,
    statement_line,
    listing_page,
    share_count,
    summary_page,
    symbol_page,
    parse_timestamp,
)
from tests.support import assert_rows, collect_sorted_rows


class StreamingSource:
    """Landing tables that receive new files between runs of a streaming job."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir / "data"
        self.out = str(base_dir / "out")
        self.landing = Landing(spark, land_tables(self.folder))

    def deliver(self, **tables):
        land_tables(self.folder, **tables)
        return [self.landing.stream(table, files_per_batch=2) for table in tables]


@pytest.fixture
def inbox(spark, tmp_path) -> StreamingSource:
    return StreamingSource(spark, tmp_path)


def test_us_panel_prefers_earlier_runs_and_retracts_failed_downloads(inbox):
    def upsert_eps(*lines):
        static_dfs = map(
            inbox.landing.read, ["price_bars", "share_counts", "vendor_errors"]
        )
        panel_df = panels.upsert_us_panel(
            *inbox.deliver(statement_lines=lines), *static_dfs, inbox.out
        )
        return collect_sorted_rows(
            panel_df.where("metric = 'EPS'"), "ticker", "cell_value", "filled_run_date"
        )

    def make_line(ticker, run_date, item, value):
        return statement_line(ticker, run_date, item, {"2024-12-31": value})

    later_line = make_line("A", RUN_2, "Basic EPS", 2)
    first_result = upsert_eps(
        later_line,
        make_line("B", RUN_1, "Basic EPS", 5),
        make_line("C", RUN_1, "Basic EPS", 7),
    )
    assert first_result == [("A", 2, RUN_2), ("B", 5, RUN_1), ("C", 7, RUN_1)]
    second_result = upsert_eps(
        later_line,
        make_line("A", RUN_1, "Basic EPS", 0),
        make_line("B", RUN_1, "Basic EPS", 5),
    )
    assert second_result == [("A", 0, RUN_1), ("C", 7, RUN_1)]
    assert upsert_eps(make_line("A", RUN_1, "Diluted EPS", None)) == [
        ("A", 2, RUN_2),
        ("C", 7, RUN_1),
    ]


def test_kr_panel_fills_gaps_and_records_each_failure_once(spark, inbox):
    def upsert_eps(*new_pages):
        streams = inbox.deliver(summary_pages=new_pages)
        panel_df = panels.upsert_kr_panel(
            *streams, inbox.landing.read("chart_pages"), inbox.out
        )
        return collect_sorted_rows(
            panel_df.where("metric = 'EPS'"),
            "period_label",
            "cell_value",
            "filled_run_date",
        )

    inbox.deliver(chart_pages=[chart_page("A", RUN_2), chart_page("A", RUN_3)])
    page_without_chart = summary_page("A", RUN_1, {"2023/12": 9})
    later_page = summary_page("A", RUN_3, {"2023/12": 3, "2024/12": 3, "2025/12": "-"})
    assert upsert_eps(later_page, page_without_chart) == [
        ("2023", 3, RUN_3),
        ("2024", 3, RUN_3),
        ("2025", None, None),
    ]
    earlier_page = summary_page("A", RUN_2, {"2023/12": 0, "2024/12": "-"})
    assert upsert_eps(earlier_page, page_without_chart) == [
        ("2023", 0, RUN_2),
        ("2024", 3, RUN_3),
        ("2025", None, None),
    ]
    assert collect_sorted_rows(panels.KR_FAILURES.read(spark, inbox.out)) == [
        ("A", RUN_1, "chart_request", None)
    ]


def test_member_list_is_replaced_only_by_a_newer_valid_page(inbox):
    def upsert_members(*new_pages):
        return collect_sorted_rows(
            pages.upsert_us_members(*inbox.deliver(symbol_pages=new_pages), inbox.out)
        )

    initial_members = upsert_members(symbol_page(1, RUN_2, ["A", "B"]))
    assert initial_members == [(1, "A", RUN_2), (1, "B", RUN_2)]
    invalid_pages = [
        symbol_page(1, RUN_3, []),
        symbol_page(2, RUN_3, ["X"], status=500),
    ]
    assert (
        upsert_members(symbol_page(1, RUN_1, ["OLD"]), *invalid_pages)
        == initial_members
    )
    assert upsert_members(symbol_page(1, RUN_4, ["C"])) == [(1, "C", RUN_4)]


def test_newer_payloads_override_older_closes_regardless_of_arrival_order(inbox):
    newer_page = chart_page("A", RUN_2, "20250102|1|1|1|22", "20250103|1|1|1|-")
    older_page = chart_page("A", RUN_1, "20250102|1|1|1|11", "20250103|1|1|1|12")
    prices.upsert_kr_closes(*inbox.deliver(chart_pages=[newer_page]), inbox.out)
    assert_rows(
        prices.upsert_kr_closes(*inbox.deliver(chart_pages=[older_page]), inbox.out),
        [
            ("A", parse_date("2025-01-02"), 22, RUN_2, RUN_1),
            ("A", parse_date("2025-01-03"), 12, RUN_1, RUN_1),
        ],
    )


def test_month_end_close_applies_corrections_and_ignores_older_bars(inbox):
    original = bar("A", "2025-01-31", 1.0)
    correction = bar("A", "2025-01-31", math.nan)
    prices.upsert_month_end_closes(*inbox.deliver(price_bars=[correction]), inbox.out)
    late_bars = [
        original,
        bar("A", "2025-01-15", 2.0),
        bar("A", "2025-01-31 09:30", 3.0),
    ]
    closes_df = prices.upsert_month_end_closes(
        *inbox.deliver(price_bars=late_bars), inbox.out
    )
    assert collect_sorted_rows(closes_df, "month_end", "close_px") == [
        (parse_date("2025-01-31"), None),
        (parse_date("2025-02-28"), 3),
    ]


def test_market_cap_joins_latest_values_from_both_streams(inbox):
    def upsert_caps(bars, counts):
        streams = inbox.deliver(price_bars=bars, share_counts=counts)
        return collect_sorted_rows(prices.upsert_market_caps(*streams, inbox.out))

    noon = "2025-01-02 12:00"
    assert upsert_caps([bar("A", noon, 2.0)], []) == [
        ("A", parse_timestamp(noon), 2, None, None, None)
    ]
    counts = [share_count("A", noon, 10), share_count("B", noon, 0)]
    assert upsert_caps(
        [bar("A", "2025-01-01", 9.0), bar("OLD", "2001-01-01", 1.0)], counts
    ) == [
        ("A", parse_timestamp(noon), 2, parse_timestamp(noon), 10, 20),
        ("B", None, None, parse_timestamp(noon), 0, None),
    ]


def test_fetch_health_counts_requests_exactly_once_across_batches_and_crash(
    inbox, monkeypatch
):
    def upsert_health(listings, charts):
        streams = inbox.deliver(
            symbol_pages=[],
            listing_pages=listings,
            profile_pages=[],
            summary_pages=[],
            chart_pages=charts,
        )
        return collect_sorted_rows(pages.upsert_fetch_health(*streams, inbox.out))

    def crash_before_checkpoint(table, *args):
        result = original_upsert(table, *args)
        if table is pages.FETCH_HEALTH:
            raise ConnectionError("stopped by the test")
        return result

    original_upsert = UpsertTable.upsert
    listings = [
        listing_page(1, RUN_1, 11, [], status=404),
        listing_page(11, RUN_1, 1, [], status=None),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", crash_before_checkpoint)
        upsert_health(listings, [("A", RUN_1, 200, None)])
    charts = [
        ("A", RUN_1, 200, None),
        ("B", RUN_1, 200, ""),
        ("C", RUN_1, 500, ""),
        ("D", RUN_1, 200, " "),
    ]
    assert upsert_health(listings, charts) == [
        ("chart", RUN_1, 4, 0, 0, 1, 2),
        ("listing", RUN_1, 2, 1, 1, 0, 0),
    ]


def test_single_file_table_can_be_streamed(spark, data_root, tmp_path):
    stream = Landing(spark, str(data_root / "sf0.001")).stream(
        "symbol_pages", files_per_batch=1
    )
    assert not pages.upsert_us_members(stream, str(tmp_path)).isEmpty()


def test_ledger_read_prunes_partitions_by_run_date(spark, tmp_path):
    output_dir = str(tmp_path)
    ledger = replace(pages.REQUESTS, max_parts=2)
    for run_dates in ([RUN_1, RUN_2], [RUN_2, RUN_3], [RUN_4]):
        rows = [
            ("chart", run_date, str(run_dates), 200, False) for run_date in run_dates
        ]
        ledger.upsert(spark.createDataFrame(rows, ledger.schema), output_dir)
    pruned_df = ledger.read(spark, output_dir, [RUN_2])
    assert (pruned_df.count(), ledger.read(spark, output_dir).count()) == (2, 5)
    assert all(f"day={RUN_2}" in path for path in pruned_df.inputFiles())


def greatest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value")).coalesce(1)


MAX_VALUE_TABLE = UpsertTable(
    "greatest", "key bigint, value bigint", greatest, max_parts=3
)


def test_compaction_bounds_file_count_across_batches(spark, tmp_path):
    output_dir = str(tmp_path)
    assert MAX_VALUE_TABLE.read(spark, output_dir).isEmpty()
    for value in range(8):
        MAX_VALUE_TABLE.upsert(
            spark.range(value, value + 1).selectExpr("id % 5 key", "id value"),
            output_dir,
        )
        assert len(MAX_VALUE_TABLE.read(spark, output_dir).inputFiles()) <= 3
    assert collect_sorted_rows(MAX_VALUE_TABLE.read(spark, output_dir)) == [
        (0, 5),
        (1, 6),
        (2, 7),
        (3, 3),
        (4, 4),
    ]


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    output_dir = str(tmp_path)
    for batch_df in [
        spark.range(100_000),
        *(spark.range(-n - 1, -n) for n in range(8)),
    ]:
        MAX_VALUE_TABLE.upsert(batch_df.selectExpr("id key", "id value"), output_dir)
    table_df = MAX_VALUE_TABLE.read(spark, output_dir)
    assert table_df.count() == 100_008 and len(table_df.inputFiles()) <= 3
    assert len(list(tmp_path.glob("greatest/*/snapshot"))) == 1
