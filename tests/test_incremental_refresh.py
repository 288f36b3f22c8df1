"""Refresh cost scales with new data: history stays bucketed and non-member pages are skipped."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from panelsmith.jobs.kr import kr_failures
from panelsmith.jobs.us import us_failures
from panelsmith.operators.bloom import FILTER_KEYS_SETTING, KeyFilter
from panelsmith.operators.universe import Universe
from panelsmith.plans.deliveries import RefreshBatch
from panelsmith.plans.markets import Market, Markets, UsMarket
from panelsmith.plans.runs import fresh_label_order, run_failures
from panelsmith.plans.us import us_index_valuation
from panelsmith.sources import buckets
from panelsmith.sources.landing import Landing
from panelsmith.vocabulary import KR
from tests.landed import (
    RUN_1,
    RUN_2,
    bar,
    chart_page,
    eps_line,
    land_tables,
    listing_page,
    sheet_cells,
    summary_page,
    symbol_page,
)
from tests.support import (
    get_executed_plan,
    collect_sorted_rows,
    session_conf,
    count_shuffled_rows,
)

TICKERS = [f"T{number}" for number in range(40)]
HISTORY = {str(year): float(year) for year in range(1900, 2020)}


@pytest.fixture
def data(tmp_path) -> str:
    return land_tables(
        tmp_path / "data",
        symbol_pages=[symbol_page(index_id, RUN_1, TICKERS) for index_id in (1, 2)],
        stored_cells=sheet_cells(1, dict.fromkeys(TICKERS, HISTORY))
        + sheet_cells(2, {"T0": {"2019": 1}}),
    )


def land_second_run(data_dir: str) -> dict:
    """Land a run in which NEW replaces T0 in index 1, and return the expected panel."""
    members = [*TICKERS[1:], "NEW"]
    lines = [eps_line(ticker, RUN_2, {2024: 7}) for ticker in members]
    land_tables(
        Path(data_dir),
        symbol_pages=[symbol_page(1, RUN_2, members)],
        statement_lines=lines,
    )
    retained_rows = {ticker: HISTORY | {"2024": 7} for ticker in TICKERS[1:]}
    return retained_rows | {"NEW": dict.fromkeys(HISTORY) | {"2024": 7}}


def test_parses_only_member_pages_without_shuffling_them(spark, tmp_path):
    codes = [f"{number:06d}" for number in range(60)]
    data = land_tables(
        tmp_path,
        listing_pages=[listing_page(1, RUN_1, 1, codes[:3])],
        summary_pages=[summary_page(code, RUN_1, {"2024/12": 1}) for code in codes],
        chart_pages=[chart_page(code, RUN_1, "20241230|1|1|1|5|1") for code in codes],
    )
    batch = RefreshBatch(Markets(Landing(spark, data), names=[KR]), Universe.latest)
    market = batch.markets.each[KR]
    for parsed_df in (market.downloads(), market.closes()):
        assert collect_sorted_rows(parsed_df, "ticker") == [
            (code,) for code in codes[:3]
        ]
    assert max(count_shuffled_rows(market.to_parse("summary_pages"))) == 1


@pytest.mark.parametrize(
    "report",
    [us_failures, kr_failures, run_failures, fresh_label_order, us_index_valuation],
)
def test_member_reports_skip_non_member_downloads(spark, tmp_path, monkeypatch, report):
    data = land_tables(
        tmp_path,
        symbol_pages=[symbol_page(1, RUN_1, ["T0"])],
        statement_lines=[eps_line(ticker, RUN_1, {2024: 7}) for ticker in TICKERS],
        listing_pages=[listing_page(1, RUN_1, 1, ["000003"])],
        summary_pages=[
            summary_page(f"{n:06d}", RUN_1, {"2024/12": 1}) for n in range(20)
        ],
    )
    parsed_tickers = set()
    original_to_parse = Market.to_parse

    def spy_to_parse(market, table, on_all_cores=True):
        df = original_to_parse(market, table, on_all_cores)
        parsed_tickers.update(collect_sorted_rows(df, "ticker"))
        return df

    monkeypatch.setattr(Market, "to_parse", spy_to_parse)
    report(spark, data)
    assert parsed_tickers and parsed_tickers <= {("T0",), ("000003",)}


def test_statement_lines_arriving_mid_job_are_deferred_to_next_job(spark, tmp_path):
    bars = [bar("A", "2022-12-30", 4.0), bar("A", "2024-12-30", 6.0)]
    data = land_tables(
        tmp_path, statement_lines=[eps_line("A", RUN_1, {2024: 2})], price_bars=bars
    )
    market = UsMarket(Landing(spark, data))
    market.stage_prices()
    land_tables(Path(data), statement_lines=[eps_line("A", RUN_2, {2022: 2})])
    assert collect_sorted_rows(market.records(), "per") == [(3,)]
    assert collect_sorted_rows(UsMarket(Landing(spark, data)).records(), "per") == [
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    "max_keys", [10**6, 700], ids=["one filter", "groups of files"]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path, max_keys
):
    spark.range(0, 40_000, numPartitions=12).withColumn("body", lit("x")).write.parquet(
        str(tmp_path / "pages")
    )
    keys_df = spark.range(0, 40_000, 20)
    with session_conf(spark, {FILTER_KEYS_SETTING: str(max_keys)}):
        filtered_df = KeyFilter(keys_df.union(keys_df)).sift(
            spark.read.parquet(str(tmp_path / "pages")), 3
        )
    ids = [row_id for row_id, _ in collect_sorted_rows(filtered_df)]
    assert set(range(0, 40_000, 20)) <= set(ids)
    assert len(set(ids)) == len(ids) < 2000 + 0.02 * 38_000
    assert not re.search("SortMergeJoin|RoundRobin", get_executed_plan(filtered_df))
