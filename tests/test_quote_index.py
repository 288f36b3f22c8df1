"""Tests for the persistent index of closing prices and share counts."""

import os
import random
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from panelsmith.jobs import us
from panelsmith.operators import quotes
from panelsmith.plans.us import us_period_quotes
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources import quote_index
from panelsmith.sources.landing import Landing
from panelsmith.sources.quote_index import QuoteIndex
from panelsmith.sources.releases import Output, Release
from tests.landed import (
    RUN_1,
    bar,
    parse_date,
    land_tables,
    share_count,
    parse_timestamp,
)
from tests.support import SqlModel, assert_rows, assert_same_table, collect_sorted_rows


def corrupt_feed_files(data_dir: str) -> None:
    """Overwrite the landed feed files with zeros, preserving their size and modification time."""
    for feed in ("price_bars", "share_counts"):
        for path in Path(data_dir, f"{feed}.parquet").iterdir():
            file_stat = path.stat()
            path.write_bytes(bytes(file_stat.st_size))
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def count_rows_read(spark, action) -> int:
    """Run an action and return the number of rows its tasks read from files."""
    context = spark.sparkContext._jsc.sc()
    job_group = uuid.uuid4().hex
    context.setJobGroup(job_group, "rows read", False)
    try:
        action()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def test_late_and_corrected_observations_update_only_affected_rows(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "index")
    bars = [
        bar("A", f"2025-01-0{d}", px)
        for d, px in [(1, 10.0), (3, 30.0), (8, 80.0), (9, 90.0)]
    ]
    land_tables(
        Path(data_dir),
        price_bars=bars,
        share_counts=[share_count("A", "2025-01-03 09:30", 5)],
    )
    us.us_quote_index(spark, data_dir, output_dir)

    corrupt_feed_files(data_dir)
    land_tables(
        Path(data_dir),
        price_bars=[bar("A", "2025-01-03", None), bar("A", "2025-01-05 09:30", 50.0)],
    )
    index_df = us.us_quote_index(spark, data_dir, output_dir)
    jan_3 = parse_timestamp("2025-01-03")
    share_fields = (parse_timestamp("2025-01-03 09:30"), 5)
    expected = [
        (1, 3, parse_timestamp("2025-01-01"), 10, None, None),
        (3, 4, jan_3, None, None, None),
        (4, 6, jan_3, None, *share_fields),
        (6, 8, parse_timestamp("2025-01-05 09:30"), 50, *share_fields),
        (8, 9, parse_timestamp("2025-01-08"), 80, *share_fields),
        (9, None, parse_timestamp("2025-01-09"), 90, *share_fields),
    ]
    dates = {day: parse_date(f"2025-01-0{day}") for day in range(1, 10)}
    assert_rows(
        index_df,
        [("A", dates[start], dates.get(end), *rest) for start, end, *rest in expected],
    )

    us.us_quote_index(spark, data_dir, output_dir)
    releases = Output(spark, f"{output_dir}/quotes").releases()
    assert [release.count("changes") for release in releases] == [5, 3]


def test_incremental_index_matches_full_recompute_after_crash(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    original_write = Release.write

    def generate_observations(make_row) -> list[tuple]:
        def random_timestamp() -> str:
            return f"2025-01-{rng.randint(1, 25):02d} {rng.choice(['00:00', '09:30'])}"

        rows = [
            make_row(rng.choice("AB"), random_timestamp(), rng.choice([None, n]))
            for n in range(40)
        ]
        return rng.sample(rows + rows[:8], 48)

    bars = generate_observations(bar)
    counts = generate_observations(share_count)
    for batch in range(3):
        land_tables(
            tmp_path / "data", price_bars=bars[batch::3], share_counts=counts[batch::3]
        )
    index = QuoteIndex(spark, tmp_path / "index")
    landing = Landing(spark, str(tmp_path / "data"))
    monkeypatch.setattr(
        quote_index, "_QUOTES", replace(quote_index._QUOTES, max_parts=4)
    )

    def fail_on_third_release(release, name, *args):
        if (release.number, name) == (3, "files"):
            raise ConnectionError("stopped by the test")
        return original_write(release, name, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Release, "write", fail_on_third_release)
        index.advance(landing, DEFAULTS, files_per_release=1)
    assert index.ledger().count() == 2
    assert index.advance(landing, DEFAULTS, files_per_release=1) == 4
    assert_same_table(index.rows(), SqlModel(tmp_path / "data").table("us_quote_index"))
    table = quote_index._QUOTES
    assert (
        table.n_versions(spark, index.root) == table.versions(spark, index.root).count()
    )


def test_batch_is_planned_in_one_pass_and_scans_index_once(spark, tmp_path):
    def make_bars(first_day: int) -> list[tuple]:
        days = [
            f"2025-{m:02d}-{d:02d}"
            for m in range(1, 11)
            for d in range(first_day, 21, 2)
        ]
        return [bar(ticker, day, 1.0) for ticker in "ABCDE" for day in days]

    landing = Landing(spark, land_tables(tmp_path / "data", price_bars=make_bars(2)))
    index = QuoteIndex(spark, tmp_path / "index")
    index.advance(landing, DEFAULTS)
    land_tables(tmp_path / "data", price_bars=make_bars(1))
    # Four scans of 500 rows: the new file, its daily rows (twice) and the index. The remainder
    # comes from the ticker and file lists.
    assert (
        2000 <= count_rows_read(spark, lambda: index.advance(landing, DEFAULTS)) < 2100
    )
    assert count_rows_read(spark, index.rows) == 0


def test_empty_batches_duplicates_and_null_keys_do_not_affect_other_tickers(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "index")
    bars = [bar("A", "2025-01-02", 2.0), bar(None, "2025-01-03", 3.0)]
    for batch in ([], 2 * bars, [], bars):
        index_df = us.us_quote_index(
            spark, land_tables(data_dir, price_bars=batch), output_dir
        )
    assert_rows(
        index_df.select("ticker", "quote_date", "next_date", "close_px"),
        [
            ("A", parse_date("2025-01-02"), None, 2),
            (None, parse_date("2025-01-03"), None, 3),
        ],
    )


def test_late_data_for_one_ticker_does_not_reprocess_history_of_others(
    spark, tmp_path, monkeypatch
):
    tickers = [f"T{i}" for i in range(30)]
    row_counts = []
    original_changed_rows = quotes.changed_rows
    history = [
        bar(ticker, f"2025-01-{d:02d}", 1.0) for ticker in tickers for d in range(1, 29)
    ]
    data_dir = land_tables(tmp_path / "data", price_bars=history)
    output_dir = str(tmp_path / "index")
    us.us_quote_index(spark, data_dir, output_dir)

    def spy_changed_rows(index, days):
        row_counts.append(index.count())
        return original_changed_rows(index, days)

    monkeypatch.setattr(quotes, "changed_rows", spy_changed_rows)
    new_bars = [bar(ticker, "2025-01-29", 2.0) for ticker in tickers]
    land_tables(
        Path(data_dir),
        price_bars=new_bars,
        share_counts=[share_count("T0", "2025-01-09", 5)],
    )
    index_df = us.us_quote_index(spark, data_dir, output_dir)
    assert_same_table(index_df, SqlModel(Path(data_dir)).table("us_quote_index"))
    assert row_counts == [len(tickers) + 20]


def test_period_quotes_from_index_match_those_from_feeds(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    settings = Settings(quote_index=str(tmp_path))
    actual_df = us_period_quotes(spark, str(data_dir), settings)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        SqlModel(data_dir).table("us_period_quotes")
    )
