"""Tests for time zone conversion around daylight saving time (DST) transitions, with hand-computed results."""

import pytest
from pyspark.sql.functions import col

from panelsmith.functions.dates import wall_clock
from panelsmith.plans.us import us_clock_audit, us_period_quotes
from panelsmith.settings import Settings
from tests.landed import RUN_3, bar, land_tables, statement_line, parse_timestamp
from tests.support import collect_sorted_rows, session_conf

NEW_YORK = "America/New_York"
TIME_ZONE_CASES = [
    ("2025-03-09 06:59:59Z", NEW_YORK, "2025-03-09 01:59:59"),
    ("2025-03-09 07:00:00Z", NEW_YORK, "2025-03-09 03:00:00"),
    ("2025-03-09 02:30:00-05:00", NEW_YORK, "2025-03-09 03:30:00"),
    ("2025-11-02 05:59:59+00:00", NEW_YORK, "2025-11-02 01:59:59"),
    ("2025-11-02 06:00:00Z", NEW_YORK, "2025-11-02 01:00:00"),
    ("2025-11-02 01:30:00-04:00", NEW_YORK, "2025-11-02 01:30:00"),
    ("2025-11-02 01:30:00-05:00", NEW_YORK, "2025-11-02 01:30:00"),
    (" 2025-03-30 06:29:59+05:30\t", "Europe/London", "2025-03-30 00:59:59"),
    ("2025-03-29 21:30:00-03:30", "Europe/London", "2025-03-30 02:00:00"),
    ("2025-03-08 17:30:00Z", "Asia/Seoul", "2025-03-09 02:30:00"),
    ("2025-02-30 00:00:00Z", NEW_YORK, None),
    ("2025-03-09 07:00:00", NEW_YORK, None),
    (None, NEW_YORK, None),
]


@pytest.mark.parametrize("session_zone", ["UTC", NEW_YORK, "Australia/Lord_Howe"])
def test_wall_clock_handles_dst_start_and_end(spark, session_zone):
    with session_conf(spark, {"spark.sql.session.timeZone": session_zone}):
        cases_df = spark.createDataFrame(
            TIME_ZONE_CASES, "text string, zone string, expected string"
        )
        rows = cases_df.select(
            wall_clock(col("text"), col("zone")), "expected"
        ).collect()
    assert [actual for actual, _ in rows] == [
        expected and parse_timestamp(expected) for _, expected in rows
    ]


def test_exchange_zone_overrides_feed_offset_that_ignores_dst(spark, tmp_path):
    data_dir = land_tables(
        tmp_path,
        statement_lines=[
            statement_line("A", RUN_3, "Basic EPS", {"2024-12-31": 1, "2025-06-30": 1})
        ],
        price_bars=[
            bar("A", "2024-12-30 23:30", 1.0),
            bar("A", "2025-06-29 23:30", 2.0),
        ],
        share_counts=[(1, "A", "2025-06-30 03:00:00+00:00", 7.0)],
    )

    def collect_quotes(settings: Settings) -> list[tuple]:
        quotes_df = us_period_quotes(spark, data_dir, settings).orderBy("period_end")
        return quotes_df.select("close_px", "shares").collect()

    assert collect_quotes(Settings()) == [(1, None), (2, None)]
    assert collect_quotes(Settings(exchange_zone=NEW_YORK)) == [(1, None), (1, 7)]
    dst_bar_ts = parse_timestamp("2025-06-30 04:30")
    assert collect_sorted_rows(us_clock_audit(spark, data_dir)) == [
        ("A", 2, 1, 1, dst_bar_ts, dst_bar_ts)
    ]
