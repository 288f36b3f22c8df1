"""Test that partition sizes stay bounded and unnecessary shuffles are avoided as tables grow."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    explode,
    lit,
    spark_partition_id,
)
from panelsmith.models.imputation import compute_candidate_estimates
from panelsmith.operators import edits, quotes
from panelsmith.operators.cells import clean_cells
from panelsmith.operators.matrices import Headers, build_sheet_rows
from panelsmith.operators.point_in_time import get_point_in_time_cells
from panelsmith.operators.skew import TASK_ROWS_SETTING, fan_out_join
from panelsmith.plans.workings import merge_workings
from panelsmith.scratch import materialize
from panelsmith.sources.buckets import Buckets
from panelsmith.sources.landing import Landing
from panelsmith.sources.releases import Release
from panelsmith.vocabulary import RATIOS, SHEET_ROW_KEY
from tests.landed import RUN_1, land_tables, listing_page, sheet_cells, symbol_page
from tests.support import get_executed_plan, session_conf, count_shuffled_rows

CODES = [f"{number:06d}" for number in range(40)]
HISTORY = {str(year): float(year) for year in range(1960, 2020)}
N_CELLS = 2 * len(CODES) * len(HISTORY)
ROWS_PER_TASK = 200


def test_bucket_size_stays_bounded_as_panels_grow(spark):
    keys = ["index_id", "ticker"]
    for n_rows in (30_000_000, 3_000_000_000):
        initial_buckets = Buckets.for_rows(spark, keys, n_rows)
        assert n_rows / initial_buckets.count < 1_000_000
        assert (
            Buckets.for_rows(spark, keys, 2 * n_rows, initial_buckets)
            == initial_buckets
        )
        assert (
            4
            * n_rows
            / Buckets.for_rows(spark, keys, 4 * n_rows, initial_buckets).count
            < 1_000_000
        )


@pytest.fixture
def small_tasks(spark):
    with session_conf(spark, {TASK_ROWS_SETTING: str(ROWS_PER_TASK)}):
        yield


def land_indexes(data_dir: Path, codes_with_history: list[str]) -> str:
    """Write one index of all codes per market, with stored history for the given codes."""
    history_by_code = dict.fromkeys(codes_with_history, HISTORY)
    return land_tables(
        data_dir,
        symbol_pages=[symbol_page(1, RUN_1, CODES)],
        listing_pages=[listing_page(2, RUN_1, 1, CODES)],
        stored_cells=sheet_cells(1, history_by_code)
        + sheet_cells(2, history_by_code, market="KR"),
    )


def test_fan_out_join_partition_count_scales_with_output_rows(spark, small_tasks):
    sized_df = spark.range(200).select(
        (col("id") % 10).alias("k"), lit(20).alias("size"), "id"
    )
    pairs_df = fan_out_join(
        sized_df, sized_df.withColumnRenamed("id", "other"), ["k"], "size", "id"
    )
    assert pairs_df.count() == 4000
    assert pairs_df.rdd.getNumPartitions() >= 4000 / ROWS_PER_TASK


def test_stored_cells_are_cleaned_in_bounded_partitions(spark, tmp_path, small_tasks):
    cells_df = clean_cells(
        Landing(spark, land_indexes(tmp_path, CODES)).read("stored_cells")
    )
    sizes = [
        size for _, size in cells_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == N_CELLS and max(sizes) < 2 * ROWS_PER_TASK


def test_cleaning_and_grouping_cells_share_one_shuffle(spark, tmp_path):
    stored_df = Landing(spark, land_indexes(tmp_path, CODES)).read("stored_cells")
    grouped_df = (
        clean_cells(stored_df, SHEET_ROW_KEY)
        .groupBy(*SHEET_ROW_KEY)
        .agg(collect_list("cell_value"))
    )
    assert count_shuffled_rows(grouped_df) == [N_CELLS]


def test_point_in_time_partition_count_scales_with_index_memberships(
    spark, small_tasks
):
    download_cols = {"market": lit("US"), "ticker": col("id").cast("string")}
    downloads_df = (
        spark.range(40).withColumns(download_cols | {"run_date": lit(RUN_1)}).drop("id")
    )
    downloads_df = materialize(downloads_df)
    members_df = downloads_df.withColumn("index_id", explode(lit(list(range(20)))))
    period_cols = {"freq": lit("Annual"), "period_label": lit("2024")}
    cells_df = get_point_in_time_cells(
        members_df,
        downloads_df.withColumns(period_cols | dict.fromkeys(RATIOS, lit(1.0))),
    )
    assert cells_df.count() == 4000
    assert cells_df.rdd.getNumPartitions() >= 4000 / ROWS_PER_TASK


def test_imputation_looks_up_each_neighbour_once(spark, tmp_path):
    data_dir = land_tables(
        tmp_path,
        stored_cells=sheet_cells(1, {"A": {"2022": 1, "2023": None, "2024": 3}}),
    )
    estimates_df = compute_candidate_estimates(
        Landing(spark, data_dir).read("stored_cells")
    )
    assert get_executed_plan(estimates_df).count("last(") == 4
    assert [row.own_history for row in estimates_df.collect()] == [2]


def test_merge_partition_count_scales_with_grid_size(spark, tmp_path, small_tasks):
    merged_df = merge_workings(spark, land_indexes(tmp_path, CODES[:1]))
    assert merged_df.count() == N_CELLS
    assert merged_df.rdd.getNumPartitions() >= N_CELLS / ROWS_PER_TASK


def test_stored_quotes_are_shuffled_once_per_batch(spark):
    rows = [(f"T{i % 4}", RUN_1, None, None, None) for i in range(100)]
    index_df = spark.createDataFrame(rows, quotes.QUOTE_SCHEMA)
    updates_df = spark.createDataFrame(rows[:4], quotes.QUOTE_SCHEMA).drop("next_date")
    updates_df = updates_df.withColumn("quote_date", date_add("quote_date", 1))
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_counts = count_shuffled_rows(quotes.changed_rows(index_df, updates_df))
    assert [count for count in shuffle_counts if count >= len(rows)] == [len(rows) + 4]


@pytest.fixture
def tables(monkeypatch):
    """Capture the DataFrame most recently written under each table name."""
    written_dfs, original_write = {}, Release.write

    def spy_write(release, name, rows, *args, **kwargs):
        written_dfs[name] = rows
        return original_write(release, name, rows, *args, **kwargs)

    monkeypatch.setattr(Release, "write", spy_write)
    return written_dfs


def count_rows_per_source_file(release: Release) -> list[int]:
    parts = map(pq.read_table, Path(release.path("source")).glob("*.parquet"))
    return [len(part.group_by(["index_id", "ticker"]).aggregate([])) for part in parts]


def test_each_row_of_a_changed_sheet_stays_in_one_partition(
    spark, tmp_path, small_tasks
):
    stored_df = Landing(spark, land_indexes(tmp_path, CODES)).read("stored_cells")
    changed_df = edits.compute_sheet_versions(stored_df).where("market = 'KR'")
    cells_df = edits.get_cells_for_sheets(stored_df, changed_df).withColumn(
        "task", spark_partition_id()
    )
    assert cells_df.count() == N_CELLS / 2
    assert len({(cell.ticker, cell.task) for cell in cells_df.collect()}) == len(CODES)


def test_large_sheet_is_built_across_multiple_partitions(
    spark, tmp_path, small_tasks, tiny_slices
):
    stored_df = Landing(spark, land_indexes(tmp_path, CODES)).read("stored_cells")
    headers = Headers.of(stored_df)
    cells_df = clean_cells(stored_df, headers.task_keys(), headers.n_cells)
    assert (
        max(n for _, n in cells_df.groupBy(spark_partition_id()).count().collect())
        < N_CELLS / 4
    )
    rows = (
        build_sheet_rows(cells_df, headers)
        .select("period_labels", "cell_values")
        .collect()
    )
    assert rows == [(list(HISTORY), list(HISTORY.values()))] * 2 * len(CODES)
