"""Calendar period labels: ``2025`` for a year and ``2025Q1`` for a quarter."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, struct, when

from panelsmith.functions.text import strip
from panelsmith.vocabulary import ANNUAL, QUARTERLY


def period_label() -> Column:
    """Derive the calendar label from ``period_end`` and ``freq``, ignoring the fiscal year."""
    year = lpad(F.year("period_end").cast("string"), 4, "0")
    quarter = concat(year, lit("Q"), F.quarter("period_end").cast("string"))
    return when(col("freq") == ANNUAL, year).otherwise(quarter).alias("period_label")


def is_annual_period() -> Column:
    """Return whether ``freq`` is annual and ``period_label`` is exactly a four-digit year."""
    return (col("freq") == ANNUAL) & col("period_label").rlike(r"\A[0-9]{4}\z")


def is_quarterly_period() -> Column:
    """Return whether ``freq`` is quarterly and ``period_label`` is exactly a year and quarter."""
    return (col("freq") == QUARTERLY) & col("period_label").rlike(r"\A[0-9]{4}Q[1-4]\z")


def period_ordinal() -> Column:
    """Return an ordinal that increases by one per period, or null for nonstandard labels."""
    label = col("period_label")
    year = label.substr(1, 4).try_cast("int")
    quarter = label.substr(6, 1).try_cast("int")
    return when(is_annual_period(), year).when(
        is_quarterly_period(), year * 4 + quarter - 1
    )


def label_sort_key(label: Column) -> Column:
    """Build a sort key that orders years and quarters chronologically, with other labels last.

    The struct's ``label`` field holds the original label.
    """
    text = strip(label)
    is_nonstandard = ~text.rlike(r"\A[0-9]{4}(?:Q[1-4])?\z")
    return struct(
        is_nonstandard.alias("is_odd"), text.alias("text"), label.alias("label")
    )
