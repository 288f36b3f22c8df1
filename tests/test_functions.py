"""Tests for column expressions, with ANSI mode on and off."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from panelsmith.functions import dates, labels, text
from tests.landed import parse_date, parse_timestamp
from tests.support import collect_sorted_rows, session_conf

NON_NUMERIC_VALUES = [
    None,
    "",
    "-",
    ".",
    "N/A",
    "nan",
    "NaN",
    "inf",
    "Infinity",
    "1d",
    "1f",
    "0x10",
]
NON_NUMERIC_VALUES += [
    "(12)",
    "1e",
    "1e999",
    "-1e999",
    "1_000",
    "1 2",
    "--1",
    "1.2.3",
    "１２",
]

CASES = {
    text.strip: {
        "\t a b\xa0": "a b",
        "\N{IDEOGRAPHIC SPACE}\n": "",
        "\x1fa": "\x1fa",
        None: None,
    },
    text.has_text: {
        "a": True,
        " a": True,
        "한": True,
        "~~": True,
        "\xa0 ": False,
        None: False,
    },
    text.plain_number: {
        **{
            "12.5": 12.5,
            "\xa0-7\n": -7.0,
            "+.5": 0.5,
            "5.": 5.0,
            "1E+03": 1e3,
            "1,234": None,
        },
        **dict.fromkeys(NON_NUMERIC_VALUES),
    },
    text.printed_number: {
        **{
            "1,234.5": 1234.5,
            "12.3%": 12.3,
            " 9 %": 9.0,
            "0": 0.0,
            "1e3": 1e3,
            "%": None,
        },
        **dict.fromkeys(NON_NUMERIC_VALUES),
    },
    text.us_key: {" ab.c ": "AB.C", "NA": "NA", "é": "É"},
    text.us_symbol: {" ab.c.d\t": "AB-C-D"},
    text.kr_key: {
        "123": "000123",
        " 5930\t": "005930",
        "1234567": "1234567",
        "a12": "a12",
        "": "",
    },
    dates.heading_day: {
        " 2024-02-29 ": parse_date("2024-02-29"),
        "2024-12-31 00:00:00": parse_date("2024-12-31"),
        **dict.fromkeys(
            ["2023-02-29", "2024-1-5", "2024-12-31 09:30:00", "0000-01-01", "TTM", None]
        ),
    },
    dates.compact_day: {
        "20241231|1": parse_date("2024-12-31"),
        **dict.fromkeys(["20241332", "20240230", "20240100", "00000101"]),
    },
    dates.month_end: {
        "2024/02": parse_date("2024-02-29"),
        "2024.3": parse_date("2024-03-31"),
        **dict.fromkeys(
            ["2024/13", "2024/0", "2024/12(P)", "2024/12/31", "2024-12", "24/12", None]
        ),
    },
    dates.wall_clock: {
        " 2024-12-31 23:00:00-05:00 ": parse_timestamp("2024-12-31 23:00"),
        "2024-03-10 02:30:00+09:00": parse_timestamp("2024-03-10 02:30"),
        **dict.fromkeys(
            ["2024-12-31 23:00:00", "2024-12-31 24:00:00-05:00", "NaT", "", None]
        ),
        "2024-02-30 00:00:00-05:00": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_strings_are_parsed_strictly(spark, function, ansi):
    with session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = spark.createDataFrame(
            [(value,) for value in CASES[function]], "value string"
        )
        assert (
            dict(collect_sorted_rows(input_df.select("value", function(col("value")))))
            == CASES[function]
        )


def test_non_finite_values_become_null(spark):
    values = [1.5, 0.0, -1.7e308, 5e-324, math.inf, -math.inf, math.nan, None]
    input_df = spark.createDataFrame(
        list(enumerate(values)), "position int, value double"
    )
    results = collect_sorted_rows(
        input_df.select("position", text.finite_or_null(col("value")))
    )
    assert [value for _, value in results] == [*values[:4], None, None, None, None]


def test_first_available_date_rounds_up_to_midnight(spark):
    timestamps = [
        parse_timestamp("2024-12-31"),
        parse_timestamp("2024-12-31 00:00:00.000001"),
        parse_timestamp("2024-12-31 23:59"),
    ]
    input_df = spark.createDataFrame(
        [(value,) for value in timestamps], "ts timestamp_ntz"
    )
    available_dates = collect_sorted_rows(
        input_df.select("ts", dates.first_available_date(col("ts")))
    )
    assert dict(available_dates) == dict(
        zip(timestamps, [date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 1)])
    )


def test_period_labels_use_calendar_year_and_quarter(spark):
    rows = [
        ("Annual", parse_date("2025-01-31")),
        ("Quarterly", parse_date("2025-01-31")),
    ]
    periods_df = spark.createDataFrame(rows, "freq string, period_end date")
    assert collect_sorted_rows(periods_df.select(labels.period_label())) == [
        ("2025",),
        ("2025Q1",),
    ]


def test_nonstandard_labels_sort_after_period_labels(spark):
    expected = [
        " 2016 ",
        "2016",
        "2023Q4",
        "2024",
        "2024Q2",
        "",
        "1",
        "2024.12",
        "2024Q5",
        "TTM",
    ]
    input_df = spark.createDataFrame(
        [(label,) for label in sorted(expected)], "label string"
    )
    result = input_df.orderBy(labels.label_sort_key(col("label"))).collect()
    assert [row.label for row in result] == expected
