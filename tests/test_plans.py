"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from panelsmith.jobs.us import us_index_levels
from panelsmith.operators import merge
from panelsmith.operators.kr_audits import crosscheck_per
from panelsmith.operators.universe import Universe
from panelsmith.plans import kr, panels, runs, us, workings
from panelsmith.plans.markets import KrMarket, Markets, UsMarket
from panelsmith.scratch import materialize
from panelsmith.sources.landing import Landing, repartition_small_scan
from panelsmith.vocabulary import KR
from tests.support import session_conf


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "report",
    [
        workings.us_ratio_workings,
        workings.merge_workings,
        panels.ratio_ranks,
        us.price_feed_audit,
    ],
)
def test_core_plans_use_only_equi_joins_and_no_python_udfs(
    spark, folder, plan_of, report
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas", plan_of(report(spark, folder))
    )


def test_pages_are_parsed_once_per_report(spark, folder, plan_of):
    assert (
        len(
            re.findall(
                r"\(\d+\) MapInArrow", plan_of(kr.kr_per_crosscheck(spark, folder))
            )
        )
        == 1
    )


def test_price_scan_prunes_columns_and_pushes_down_time_filter(spark, folder, plan_of):
    plan = plan_of(UsMarket(Landing(spark, folder)).close_history())
    assert "GreaterThanOrEqual(ts_utc" in plan
    assert not re.search("open_px|volume", plan)


def test_quote_series_scans_prune_raw_value(spark, folder, plan_of):
    for series in UsMarket(Landing(spark, folder)).quote_series():
        schemas = " ".join(re.findall("ReadSchema: .*", plan_of(series)))
        assert "heading" in schemas and "raw_value" not in schemas
        assert not re.search(
            "Cartesian|NestedLoop|Python|InArrow|InPandas", plan_of(series)
        )


def test_refresh_scans_only_the_latest_run_dates(spark, folder, plan_of):
    markets = Markets(Landing(spark, folder), names=[KR]).at_latest_runs()
    filters = re.findall("PushedFilters: .*", plan_of(markets.records()))
    assert filters and all(
        re.search(r"(EqualTo|In)\(run_date", pushed) for pushed in filters
    )


def test_counting_records_does_not_scan_prices(spark, folder, plan_of):
    plan = plan_of(Markets(Landing(spark, folder)).periods())
    assert "price_bars" not in plan
    assert len(re.findall("ReadSchema: .*body", plan)) == 1


def test_chart_payloads_are_not_shuffled(spark, folder, plan_of):
    market = KrMarket(Landing(spark, folder)).stage()
    crosscheck_df = crosscheck_per(market.periods(), market.landing.read("chart_pages"))
    for df in (market.records(), crosscheck_df, kr.kr_chart_rejects(spark, folder)):
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(df))
        assert exchange_inputs and not any(
            "body" in columns for columns in exchange_inputs
        )


def test_merge_avoids_consecutive_shuffles_and_shards_hot_tickers(
    spark, folder, plan_of
):
    markets = Markets(Landing(spark, folder), names=[KR]).at_latest_runs()
    universe = markets.universe(Universe.latest).with_stored_members()
    fresh_df = materialize(markets.fresh())
    stored_df = markets.landing.read("stored_cells")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        join_plan = plan_of(merge.join_fresh_to_members(universe.members(), fresh_df))
        align_plan = plan_of(merge.align_run(stored_df, universe, fresh_df))
    assert re.search(r"Left keys .*ticker.*_shard", join_plan)
    consecutive_shuffle_pattern = (
        r"- Exchange \(\d+\)\n(.*(Project|Filter).*\n)*.*- Exchange"
    )
    assert not re.search(consecutive_shuffle_pattern, join_plan + align_plan)
    assert len(re.findall(r"\) Exchange", align_plan)) <= 10


@pytest.fixture
def plans_written(spark, plan_of, monkeypatch):
    """Disable auto-broadcast and yield a function that explains all Parquet writes and a result."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args):
        written_dfs.append(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda result_df: "".join(map(plan_of, [*written_dfs, result_df]))


@pytest.mark.parametrize(
    "job, joins",
    [
        (
            runs.index_overlap,
            ["fingerprint.*_shard", r"\[market#\d+, ticker#\d+, _shard"],
        ),
        (kr.kr_cache_drift, ["index_id.*_salt"]),
    ],
)
def test_hot_join_keys_are_sharded_or_salted(spark, folder, plans_written, job, joins):
    plans = plans_written(job(spark, folder))
    assert all(re.search(f"Left keys .*{keys}", plans) for keys in joins)


def test_index_levels_scan_price_bars_once(spark, folder, plans_written):
    plans = plans_written(us_index_levels(spark, folder))
    assert len(re.findall("ReadSchema: .*ts_utc", plans)) == 1


def test_closes_and_share_counts_reuse_one_heading_scan(spark, folder, plans_written):
    closes, counts = UsMarket(Landing(spark, folder)).quote_series()
    (scan,) = re.findall(
        "ReadSchema: .*cells.*", plans_written(closes.join(counts, "ticker"))
    )
    assert "heading" in scan and "raw_value" not in scan


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df
