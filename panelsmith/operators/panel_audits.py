"""Data quality checks for errors in stored panels that a refresh would make permanent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, signum, try_divide, when

from panelsmith.functions.ratios import as_fraction
from panelsmith.functions.text import us_symbol
from panelsmith.operators.cells import pivot_ratios
from panelsmith.vocabulary import INDEX_KEY, QUARTERLY, RUN_KEY, US


def find_identity_violations(cells: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return the companies and periods whose stored PBR is not within ``factor`` of PER * ROE.

    The two are equal by definition. Different data vintages and share counts cause small
    deviations, while a misplaced decimal point or a percentage entered as a fraction causes a 100x
    error. Zero only matches zero, and ``mismatch`` is null when the implied PBR is zero.
    """
    row_key = [*INDEX_KEY, "freq", "ticker", "period_label"]
    is_single_quarter_roe = (col("market") == US) & (col("freq") == QUARTERLY)
    implied_pbr = (
        col("per") * as_fraction("roe") * when(is_single_quarter_roe, 4).otherwise(1)
    )
    ratios = pivot_ratios(cells, row_key, ["roe", "per", "pbr"]).withColumn(
        "implied_pbr", implied_pbr
    )
    magnitudes = F.abs("pbr"), F.abs("implied_pbr")
    exceeds_tolerance = (magnitudes[0] > factor * magnitudes[1]) | (
        magnitudes[1] > factor * magnitudes[0]
    )
    violations = ratios.where(
        exceeds_tolerance | (signum("pbr") != signum("implied_pbr"))
    )
    return violations.withColumn("mismatch", try_divide("pbr", "implied_pbr"))


def find_misspelled_members(departed: DataFrame, members: DataFrame) -> DataFrame:
    """Return departed US keys that match a current member once dots are replaced with dashes."""
    value_counts = departed.groupBy(*RUN_KEY, col("ticker").alias("stored_key")).agg(
        count("*").alias("n_values")
    )
    normalized = value_counts.withColumn("ticker", us_symbol(col("stored_key")))
    return normalized.join(members, [*RUN_KEY, "ticker"], "left_semi")
