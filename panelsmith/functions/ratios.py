"""Financial ratio formulas. Results are null when an operand is null or the divisor is zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

from panelsmith.vocabulary import KR


def earnings_per_share() -> Column:
    """Return ``reported_eps``, falling back to ``net_income`` divided by ``shares``."""
    return coalesce("reported_eps", try_divide("net_income", "shares"))


def market_cap() -> Column:
    """Return ``close_px`` times ``shares``. A zero share count is treated as missing feed data."""
    return when(col("shares") != 0, col("close_px") * col("shares"))


def price_to_book() -> Column:
    """Return market capitalization divided by ``equity``."""
    return try_divide(market_cap(), col("equity"))


def price_to_earnings(price: Column, earnings: Column, is_quarterly: Column) -> Column:
    """Return price divided by annual earnings, multiplying quarterly earnings by four."""
    return try_divide(price, earnings * when(is_quarterly, 4).otherwise(1))


def relative_change(new: Column, old: Column) -> Column:
    """Return the change relative to ``abs(old)``, so that a narrowing loss is positive."""
    return try_divide(new - old, F.abs(old))


def as_fraction(ratio: str) -> Column:
    """Normalize ROE or ROA to a fraction based on ``market``. KR panels store percentages."""
    return when(col("market") == KR, col(ratio) / 100).otherwise(col(ratio))


def as_percentage(ratio: str) -> Column:
    """Normalize ROE or ROA to a percentage based on ``market``. US panels store fractions."""
    return when(col("market") == KR, col(ratio)).otherwise(col(ratio) * 100)
