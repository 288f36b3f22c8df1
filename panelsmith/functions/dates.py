"""Strict parsers for vendor dates and timestamps. Invalid input yields null."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    convert_timezone,
    date_add,
    expr,
    last_day,
    lit,
    translate,
    when,
    zeroifnull,
)

from panelsmith.functions.text import full_match_or_null

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_PATTERN = f"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def heading_day(text: Column) -> Column:
    """Parse a financial statement header: ``yyyy-MM-dd``, optionally followed by ``00:00:00``."""
    return full_match_or_null(text, f"{_DATE_PATTERN}(?: 00:00:00)?").try_cast("date")


def compact_day(text: Column) -> Column:
    """Parse the leading eight digits of a string as a ``yyyyMMdd`` date."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(~text.startswith("0000"), iso_date.try_cast("date"))


def month_end(text: Column) -> Column:
    """Parse a period such as ``2024/12`` or ``2024.3`` into the last day of that month."""
    period = full_match_or_null(text, f"{_YEAR_PATTERN}[/.](?:0?[1-9]|1[0-2])")
    return last_day(translate(period, "/.", "--").cast("date"))


def wall_clock(text: Column, zone: Column | str | None = None) -> Column:
    """Read ``2024-12-31 23:00:00-05:00`` as a clock time without a zone.

    Without a ``zone`` that is 23:00 on that day: the offset is dropped. With a named one it is what
    clocks there show at that instant, and ``Z`` is read as the offset of UTC.
    """
    offset_pattern = "[+-][0-9]{2}:[0-9]{2}" + ("" if zone is None else "|Z")
    ts_text = full_match_or_null(
        text, f"{_DATE_PATTERN} {_TIME_PATTERN}(?:{offset_pattern})"
    )
    local_ts = ts_text.substr(1, _TIMESTAMP_LENGTH).try_cast("timestamp_ntz")
    if zone is None:
        return local_ts
    hours, minutes = (
        ts_text.substr(_TIMESTAMP_LENGTH + pos, 2).try_cast("int") for pos in (2, 5)
    )
    to_utc_sign = when(ts_text.substr(_TIMESTAMP_LENGTH + 1, 1) == "-", 1).otherwise(-1)
    return utc_to_local_time(
        utc_to_exchange_time(local_ts, to_utc_sign * zeroifnull(60 * hours + minutes)),
        zone,
    )


def utc_to_exchange_time(utc_ts: Column, offset_minutes: Column) -> Column:
    """Convert a UTC timestamp to exchange local time using a fixed offset."""
    return utc_ts + offset_minutes * expr("INTERVAL 1 MINUTE")


def utc_to_local_time(utc_ts: Column, zone: Column | str) -> Column:
    """Convert a UTC timestamp to local time in a named zone, accounting for daylight saving."""
    return convert_timezone(lit("UTC"), lit(zone), utc_ts)


def start_of_day(day: Column | date) -> Column:
    """Return 00:00 on the given date as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def first_available_date(local_ts: Column) -> Column:
    """Return the first date on which an observation is available as of 00:00.

    As-of lookups use midnight, so a daily bar is available on its own date, while a 09:30 quote is
    available from the next day.
    """
    return date_add((local_ts - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)
