"""Detect amounts that a vendor revised between downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, min_by, struct


def find_revised_amounts(
    entries: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each ``amount`` that differs from the previous non-null amount for the same key.

    ``keys`` identifies a figure across runs. If a key has several non-null amounts within one run,
    the first by ``order_by`` is used.
    """
    first_amount = min_by("amount", struct(*order_by)).alias("amount")
    amounts = (
        entries.where(col("amount").isNotNull())
        .groupBy(*keys, "run_date")
        .agg(first_amount)
    )
    run_window = Window.partitionBy(*keys).orderBy("run_date")
    with_previous = amounts.select(
        *keys,
        "run_date",
        lag("run_date").over(run_window).alias("previous_run_date"),
        lag("amount").over(run_window).alias("previous_amount"),
        "amount",
    )
    return with_previous.where(col("amount") != col("previous_amount"))
