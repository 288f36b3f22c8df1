"""Run health metrics: per-run counts and ongoing download failures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, desc, lit, max_by

from panelsmith.operators.frames import union_by_name
from panelsmith.operators.skew import sharded_join
from panelsmith.operators.universe import Universe
from panelsmith.vocabulary import ANNUAL, DOWNLOAD_KEY, QUARTERLY, RUN_KEY

_DOWNLOAD_KEY = ["market", *DOWNLOAD_KEY]


def compute_run_counts(
    universe: Universe, periods: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return each run's abort cause, if any, and its member, record and failure counts."""
    period_counts = periods.groupBy(*_DOWNLOAD_KEY).agg(
        count_if(col("freq") == ANNUAL).alias("n_annual"),
        count_if(col("freq") == QUARTERLY).alias("n_quarterly"),
    )
    members = universe.members()
    member_period_counts = sharded_join(
        members, period_counts, _DOWNLOAD_KEY, ["index_id"], counted=universe.demand
    )
    outcomes = union_by_name(
        [member_period_counts, failures.select(*RUN_KEY, lit(1).alias("n_failed"))]
    )
    count_columns = ["n_annual", "n_quarterly", "n_failed"]
    totals = outcomes.groupBy(*RUN_KEY).agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    runs = universe.runs.select(*RUN_KEY, "abort_cause", "n_members")
    return runs.join(totals, RUN_KEY, "left").fillna(0, count_columns)


def get_download_attempts(members: DataFrame) -> DataFrame:
    """Return the downloads that members require, with the ``n_indexes`` depending on each."""
    return members.groupBy(*_DOWNLOAD_KEY).agg(count("*").alias("n_indexes"))


def find_ongoing_failures(attempts: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the tickers whose latest attempt failed, with their consecutive failure streak."""
    outcomes = attempts.join(
        failures.select(*_DOWNLOAD_KEY, "reason"), _DOWNLOAD_KEY, "left"
    )
    latest_first_window = Window.partitionBy("market", "ticker").orderBy(
        desc("run_date")
    )
    is_in_streak = bool_and(col("reason").isNotNull()).over(latest_first_window)
    streak = outcomes.withColumn("failed_since", is_in_streak).where("failed_since")
    return streak.groupBy("market", "ticker").agg(
        F.max("run_date").alias("last_run_date"),
        max_by("reason", "run_date").alias("reason"),
        max_by("n_indexes", "run_date").alias("n_indexes"),
        count("*").alias("n_failed_runs"),
        F.min("run_date").alias("failing_since"),
    )
