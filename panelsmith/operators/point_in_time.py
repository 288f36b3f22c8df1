"""Point-in-time ratios as of each run date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, lead, struct

from panelsmith.operators.cells import unpivot_metrics, drop_empty_cells
from panelsmith.operators.skew import fan_out_join, sharded_join
from panelsmith.vocabulary import COMPANY_CELL_KEY, DOWNLOAD_KEY, RUN_KEY

_KNOWN_CELL_COLUMNS = [
    "metric",
    "freq",
    "period_label",
    "cell_value",
    "value_run_date",
    "first_run_date",
]


def get_point_in_time_cells(
    members: DataFrame, downloaded_ratios: DataFrame
) -> DataFrame:
    """Return each cell's latest downloaded value as of the run date, per run and member.

    Values are computed once per ticker and date, regardless of how many indexes hold the ticker.
    Window partitions are limited to one ticker's runs or labels, and tasks are sized by the number
    of output cells.
    """
    version_window = Window.partitionBy(*COMPANY_CELL_KEY).orderBy("value_run_date")
    values = drop_empty_cells(unpivot_metrics(downloaded_ratios)).withColumnRenamed(
        "run_date", "value_run_date"
    )
    values = values.withColumns(
        {
            "first_run_date": F.min("value_run_date").over(version_window),
            "replaced_on": lead("value_run_date").over(version_window),
        }
    )
    join_keys = ["market", *DOWNLOAD_KEY]
    index_counts = members.groupBy(*join_keys).agg(count("*").alias("n_indexes"))
    run_days = collect_list(struct("run_date", "n_indexes")).alias("days")
    ticker_runs = index_counts.groupBy("market", "ticker").agg(run_days)
    valid_from = col("value_run_date")
    valid_to = col("replaced_on")
    valid_days = F.filter(
        "days",
        lambda day: (day.run_date >= valid_from)
        & (valid_to.isNull() | (day.run_date < valid_to)),
    )
    asof_cells = values.join(ticker_runs, ["market", "ticker"]).select(
        "*", inline(valid_days)
    )

    latest_period = F.max("period_label").over(
        Window.partitionBy(*join_keys, "metric", "freq")
    )
    is_newest = (col("period_label") == latest_period).alias("is_newest")
    asof_cells = asof_cells.select(
        *join_keys, *_KNOWN_CELL_COLUMNS, is_newest, "n_indexes"
    )
    members_with_counts = sharded_join(members, index_counts, join_keys, ["index_id"])
    member_cells = fan_out_join(
        members_with_counts, asof_cells, join_keys, size="n_indexes", row_key="index_id"
    )
    return member_cells.select(*RUN_KEY, "ticker", *_KNOWN_CELL_COLUMNS, "is_newest")
