"""Merge fresh ratios into stored panels, with stored values always taking precedence.

A merged sheet has a row for every member and a column for every label. Stored cells, fresh cells
and that grid are combined in one aggregation on the full cell key, which also deduplicates stored
keys. Index, ticker and label are never used alone as a shuffle key, so none can become a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    min_by,
    when,
)

from panelsmith.functions.ratios import relative_change
from panelsmith.operators.cells import (
    unpivot_metrics,
    drop_empty_cells,
    normalize_cell_keys,
)
from panelsmith.operators.frames import union_by_name
from panelsmith.operators.skew import (
    KeyCounts,
    repartition_for_rows,
    fan_out_join,
    look_up,
    salted_join,
    sharded_join,
)
from panelsmith.operators.universe import Universe
from panelsmith.scratch import materialize, materialize_with_total
from panelsmith.vocabulary import (
    CELL_KEY,
    SHEET_COLUMN_KEY,
    COMPANY_CELL_KEY,
    DOWNLOAD_KEY,
    INDEX_KEY,
    RATIOS,
    RUN_KEY,
    SHEET_KEY,
    SHEET_ROW_KEY,
)

RESTATEMENT_THRESHOLD = 0.05


def join_fresh_to_members(
    members: DataFrame, fresh_rows: DataFrame, key_counts: KeyCounts | None = None
) -> DataFrame:
    """Join each run's members to their fresh rows from the same run date."""
    return sharded_join(
        members, fresh_rows, ["market", *DOWNLOAD_KEY], ["index_id"], counted=key_counts
    )


def get_added_labels(member_ratios: DataFrame) -> DataFrame:
    """Return each run's labels, including empty ones, for every sheet where the run has any value."""
    non_null_counts = [count(ratio).alias(ratio) for ratio in RATIOS]
    totals = member_ratios.groupBy(*RUN_KEY, "freq").agg(
        collect_set("period_label").alias("new"), *non_null_counts
    )
    non_empty_sheets = unpivot_metrics(totals, "n_values").where(col("n_values") > 0)
    return non_empty_sheets.select(
        *SHEET_KEY, explode("new").alias("period_label"), "run_date"
    )


def get_sheet_labels(stored_cells: DataFrame, member_ratios: DataFrame) -> DataFrame:
    """Return the distinct union of each sheet's stored labels and those from ``get_added_labels``."""
    added_labels = get_added_labels(member_ratios).drop("run_date")
    return (
        normalize_cell_keys(stored_cells)
        .select(*SHEET_COLUMN_KEY)
        .unionByName(added_labels)
        .distinct()
    )


def build_member_grid(
    runs: DataFrame, members: DataFrame, labels: DataFrame
) -> tuple[DataFrame, int]:
    """Return the cross product of members and labels within each index, and its cell count.

    Both ``runs`` and ``members`` must have an ``n_members`` column.
    """
    labels_with_counts = labels.join(runs.select(*INDEX_KEY, "n_members"), INDEX_KEY)
    labels_with_counts, n_cells = materialize_with_total(
        labels_with_counts, F.sum("n_members")
    )
    return (
        fan_out_join(
            members, labels_with_counts, INDEX_KEY, "n_members", "ticker", n_cells
        ),
        n_cells,
    )


def align_run(
    stored_cells: DataFrame, universe: Universe, fresh_rows: DataFrame
) -> DataFrame:
    """Align stored cells with one run per index, returning one row per stored or member grid cell."""
    member_ratios = materialize(
        join_fresh_to_members(universe.members(), fresh_rows, universe.demand)
    )
    labels = get_sheet_labels(stored_cells, member_ratios)
    grid, n_cells = build_member_grid(
        universe.usable().runs, universe.members("n_members"), labels
    )
    sources = [
        normalize_cell_keys(stored_cells).select(*CELL_KEY, "cell_value", "cell_id"),
        drop_empty_cells(unpivot_metrics(member_ratios)).select(
            *CELL_KEY, "cell_value", "run_date"
        ),
        grid.select(*CELL_KEY, "n_members"),
    ]
    partitioned = repartition_for_rows(
        union_by_name(sources), SHEET_ROW_KEY, max(n_cells, stored_cells.count())
    )
    return partitioned.groupBy(*CELL_KEY).agg(
        (count("n_members") > 0).alias("is_member"),
        (count("cell_id") > 0).alias("is_stored"),
        min_by("cell_value", "cell_id").alias("stored_value"),
        min_by("cell_value", "run_date").alias("fresh_value"),
    )


def merged_value() -> Column:
    """Return an aligned cell's ``cell_value``: the stored value, even if zero, else the fresh value."""
    return coalesce("stored_value", "fresh_value").alias("cell_value")


def merge_cells(aligned: DataFrame) -> DataFrame:
    """Return the merged panels, including empty cells."""
    return aligned.where("is_member").select(*CELL_KEY, merged_value())


def merge_applied_runs(aligned: DataFrame, applied_runs: DataFrame) -> DataFrame:
    """Return merged panels for indexes with an applied run, and stored panels for all others."""
    joined = salted_join(aligned, applied_runs, INDEX_KEY, "ticker", "left")
    return joined.where("is_member OR run_date IS NULL").select(
        *CELL_KEY, merged_value()
    )


def summarize_merge(aligned: DataFrame) -> DataFrame:
    """Summarize each merged sheet: shape, new tickers and labels, and kept, filled, empty and dropped cells."""
    is_member = col("is_member")
    has_stored_value = col("stored_value").isNotNull()
    count_conditions = {
        "n_kept": is_member & has_stored_value,
        "n_filled": is_member & ~has_stored_value & col("fresh_value").isNotNull(),
        "n_empty": is_member & merged_value().isNull(),
        "n_dropped": ~is_member & has_stored_value,
    }
    rows_and_columns = aligned.groupingSets(
        [[*SHEET_KEY, "ticker"], SHEET_COLUMN_KEY], *CELL_KEY
    ).agg(
        F.max("is_member").alias("is_member"),
        F.max("is_stored").alias("is_stored"),
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    is_row = col("ticker").isNotNull()
    is_new = ~col("is_stored")
    sheet_stats = rows_and_columns.groupBy(*SHEET_KEY).agg(
        count_if(is_member & is_row).alias("n_tickers"),
        count_if(is_member & ~is_row).alias("n_labels"),
        count_if(is_member & is_row & is_new).alias("n_new_tickers"),
        count_if(is_member & ~is_row & is_new).alias("n_new_labels"),
        *[F.sum(when(is_row, col(name))).alias(name) for name in count_conditions],
    )
    return sheet_stats.where(col("n_tickers") > 0)


def compute_sheet_shapes(cells: DataFrame) -> DataFrame:
    """Compute each sheet's shape and value range, assuming every ticker has every label."""
    label_stats = cells.groupBy(*SHEET_COLUMN_KEY).agg(
        count("*").alias("n_cells"),
        count("cell_value").alias("n_values"),
        F.min("cell_value").alias("min_value"),
        F.max("cell_value").alias("max_value"),
    )
    return label_stats.groupBy(*SHEET_KEY).agg(
        F.max("n_cells").alias("n_tickers"),
        count("*").alias("n_labels"),
        F.sum("n_cells").alias("n_cells"),
        F.sum("n_values").alias("n_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def find_restatements(
    cells: DataFrame, member_ratios: DataFrame, threshold: float = RESTATEMENT_THRESHOLD
) -> DataFrame:
    """Find fresh values that differ from the stored values by more than a relative ``threshold``."""
    stored = col("stored_value")
    fresh = col("fresh_value")
    stored_cells = drop_empty_cells(cells).withColumnRenamed(
        "cell_value", "stored_value"
    )
    joined = stored_cells.join(unpivot_metrics(member_ratios, "fresh_value"), CELL_KEY)
    return joined.where(F.abs(fresh - stored) > threshold * F.abs(stored)).select(
        *CELL_KEY,
        "run_date",
        stored,
        fresh,
        relative_change(fresh, stored).alias("relative_change"),
    )


def find_departed_cells(cells: DataFrame, universe: Universe) -> DataFrame:
    """Find stored values whose ticker is not a member of its index. Expects one run per index."""
    non_member_cells = drop_empty_cells(cells).join(
        universe.members(), [*INDEX_KEY, "ticker"], "left_anti"
    )
    joined = look_up(
        non_member_cells,
        universe.runs.select(*RUN_KEY, "n_members"),
        INDEX_KEY,
        "n_members",
    )
    return joined.where("n_members > 0").select(*CELL_KEY, "run_date", "cell_value")


def reindex_cells(cells: DataFrame, universe: Universe) -> DataFrame:
    """Reindex each sheet to exactly its index's members, keeping its labels. Expects one run per index."""
    labels = cells.select(*SHEET_COLUMN_KEY).distinct()
    grid, _ = build_member_grid(universe.runs, universe.members("n_members"), labels)
    return grid.select(*CELL_KEY).join(drop_empty_cells(cells), CELL_KEY, "left")


def fill_from_other_indexes(cells: DataFrame, company_cells: DataFrame) -> DataFrame:
    """Fill empty cells with values from other indexes and record each value's ``origin``."""
    fallback_values = company_cells.select(
        *COMPANY_CELL_KEY, col("cell_value").alias("shared")
    )
    origin = (
        when(col("cell_value").isNotNull(), "stored")
        .when(col("shared").isNotNull(), "other_index")
        .otherwise("missing")
    )
    value = coalesce("cell_value", "shared").alias("cell_value")
    joined = sharded_join(
        cells, fallback_values, COMPANY_CELL_KEY, ["index_id"], "left"
    )
    return joined.select(*CELL_KEY, value, origin.alias("origin"))
