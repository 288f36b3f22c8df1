"""Build panel cells from fresh ratio records, and clean and deduplicate stored cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, row_number, struct, when

from panelsmith.functions.labels import is_annual_period, period_label
from panelsmith.functions.ratios import as_percentage
from panelsmith.functions.text import finite_or_null, has_text, normalize_panel_key
from panelsmith.operators.skew import repartition_for_rows, sharded_join
from panelsmith.scratch import materialize
from panelsmith.vocabulary import (
    ANNUAL,
    CELL_KEY,
    COMPANY_CELL_KEY,
    DOWNLOAD_KEY,
    METRICS,
    RATIOS,
    RUN_KEY,
)

FRESH_ROW_KEY = ["market", *DOWNLOAD_KEY, "freq", "period_label"]


def build_fresh_rows(records: DataFrame) -> DataFrame:
    """Return one row per download and label, with each ratio's first non-null value by ``record_no``."""
    first_non_null_ratios = [
        min_by(ratio, when(col(ratio).isNotNull(), col("record_no"))).alias(ratio)
        for ratio in RATIOS
    ]
    return (
        records.select("*", period_label())
        .groupBy(*FRESH_ROW_KEY)
        .agg(*first_non_null_ratios)
    )


def unpivot_metrics(df: DataFrame, value_col: str = "cell_value") -> DataFrame:
    """Unpivot the five ratio columns into one row per ``metric``, keeping nulls."""
    id_cols = [name for name in df.columns if name not in RATIOS]
    ratio_cols = [col(ratio).alias(metric) for ratio, metric in zip(RATIOS, METRICS)]
    return df.unpivot(id_cols, ratio_cols, "metric", value_col)


def compute_label_spans(members: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute each label's period-end range across a run's members, ranked by latest period end."""
    download_spans = (
        periods.select("*", period_label())
        .groupBy(*FRESH_ROW_KEY)
        .agg(
            F.min("period_end").alias("first_end"),
            F.max("period_end").alias("last_end"),
        )
    )
    label_key = [*RUN_KEY, "freq", "period_label"]
    member_spans = sharded_join(
        members, download_spans, ["market", *DOWNLOAD_KEY], ["index_id"]
    )
    spans = member_spans.groupBy(*label_key).agg(
        F.min("first_end").alias("first_period_end"),
        F.max("last_end").alias("last_period_end"),
        count("*").alias("n_tickers"),
    )
    position = row_number().over(
        Window.partitionBy(*RUN_KEY, "freq").orderBy("last_period_end")
    )
    return spans.select(
        *label_key,
        position.alias("label_pos"),
        "first_period_end",
        "last_period_end",
        "n_tickers"
    )


def get_latest_annual_records(records: DataFrame) -> DataFrame:
    """Return each company's latest annual record with a non-null ratio, with ROE and ROA in percent."""
    annual = records.where(col("freq") == ANNUAL).dropna(how="all", subset=RATIOS)
    latest_record = F.max(struct("period_end", "run_date", -col("record_no"), *RATIOS))
    latest = annual.groupBy("market", "ticker").agg(latest_record.alias("record"))
    return latest.select("market", "ticker", "record.*").select(
        "market",
        "ticker",
        "period_end",
        "run_date",
        as_percentage("roe").alias("roe_pct"),
        as_percentage("roa").alias("roa_pct"),
        "pbr",
        "per",
        "eps",
    )


def normalize_cell_keys(stored_cells: DataFrame) -> DataFrame:
    """Normalize the stored cells that have a ticker and a label. Duplicate keys may remain."""
    raw_ticker = col("ticker")
    value = col("cell_value")
    valid_cells = stored_cells.where(
        has_text(raw_ticker) & col("period_label").isNotNull()
    )
    normalized_ticker = normalize_panel_key(col("market"), raw_ticker)
    return valid_cells.withColumns(
        {"ticker": normalized_ticker, "cell_value": finite_or_null(value)}
    )


def deduplicate_cells(
    stored_cells: DataFrame,
    partition_by: Sequence[str] = CELL_KEY,
    n_rows: int | None = None,
) -> DataFrame:
    """Keep each key's first cell in file order, even if null, and count the key's cells as ``n_cells``.

    Duplicates are rare, so map-side aggregation would only buffer a whole input split in memory.
    The cells are instead counted and repartitioned on ``partition_by``: the full key, or the subset
    that the next step needs. If given, ``n_rows`` sizes the partitions in place of the count.
    """
    n_rows = stored_cells.count() if n_rows is None else n_rows
    partitioned = repartition_for_rows(
        normalize_cell_keys(stored_cells), partition_by, n_rows
    )
    return partitioned.groupBy(*CELL_KEY).agg(
        min_by("cell_value", "cell_id").alias("cell_value"),
        F.min("cell_id").alias("kept_cell_id"),
        count("*").alias("n_cells"),
    )


def clean_cells(
    stored_cells: DataFrame,
    partition_by: Sequence[str] = CELL_KEY,
    n_rows: int | None = None,
) -> DataFrame:
    """Return one stored cell per normalized key."""
    return deduplicate_cells(stored_cells, partition_by, n_rows).select(
        *CELL_KEY, "cell_value"
    )


def find_rejected_cells(stored_cells: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the stored cells dropped by ``deduplicate_cells``, each with a rejection ``reason``."""
    reason = when(~has_text(col("ticker")), "no_ticker")
    reason = reason.when(col("period_label").isNull(), "no_label")
    invalid_cells = stored_cells.withColumn("reason", reason).where(
        col("reason").isNotNull()
    )
    # Duplicate keys are rare. Materialize them so their size is known and the join need not shuffle all cells.
    duplicate_keys = materialize(
        deduplicated.where(col("n_cells") > 1).select(*CELL_KEY, "kept_cell_id")
    )
    candidates = normalize_cell_keys(stored_cells).join(duplicate_keys, CELL_KEY)
    duplicates = candidates.where(col("cell_id") != col("kept_cell_id"))
    duplicates = duplicates.withColumn("reason", lit("repeated_key"))
    return invalid_cells.unionByName(duplicates, allowMissingColumns=True)


def drop_empty_cells(cells: DataFrame) -> DataFrame:
    """Drop cells with a null value. Zeros are kept."""
    return cells.where(col("cell_value").isNotNull())


def compute_consensus_cells(cells: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return each company cell's most common value across indexes, taking the smallest on a tie."""
    by_value = (cells if keep_empty else drop_empty_cells(cells)).groupBy(
        *COMPANY_CELL_KEY, "cell_value"
    )
    votes = by_value.agg(count("cell_value").alias("n_votes"))
    return votes.groupBy(*COMPANY_CELL_KEY).agg(
        F.min(struct(-col("n_votes"), "cell_value"))["cell_value"].alias("cell_value"),
        F.sum("n_votes").alias("n_indexes"),
        count("cell_value").alias("n_versions"),
    )


def pivot_ratios(
    cells: DataFrame, keys: Sequence[str], ratios: Sequence[str]
) -> DataFrame:
    """Pivot the non-null cells of the given ratios into one row per key and one column per ratio."""
    metric = col("metric")
    ratio_cells = drop_empty_cells(cells).where(
        metric.isin([ratio.upper() for ratio in ratios])
    )
    ratio_cols = [
        F.max(when(metric == r.upper(), col("cell_value"))).alias(r) for r in ratios
    ]
    return ratio_cells.groupBy(*keys).agg(*ratio_cols)


def pivot_annual_ratios(
    cells: DataFrame, keys: Sequence[str], ratios: Sequence[str]
) -> DataFrame:
    """Apply ``pivot_ratios`` to the cells whose label is a plain year."""
    return pivot_ratios(cells.where(is_annual_period()), keys, ratios)
