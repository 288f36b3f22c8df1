"""Represent sheets as ticker-by-period matrices.

Each sheet has its own labels, so a row holds arrays instead of pivoted columns. This gives all
sheets the same schema and avoids collecting the labels up front.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from panelsmith.functions.digests import content_digest, hashable
from panelsmith.functions.labels import label_sort_key
from panelsmith.functions.text import has_text, normalize_panel_key
from panelsmith.operators.skew import (
    repartition_for_rows,
    build_ordered_groups,
    salted_join,
    slice_rows,
)
from panelsmith.scratch import materialize
from panelsmith.vocabulary import (
    ANNUAL,
    CELL_KEY,
    SHEET_COLUMN_KEY,
    METRICS,
    QUARTERLY,
    SHEET_KEY,
    SHEET_ROW_KEY,
)


@dataclass(frozen=True)
class Headers:
    """Each sheet's ordered ``period_labels``, plus the total and largest per-sheet cell counts."""

    labels: DataFrame
    n_cells: int
    most_cells: int

    @classmethod
    def of(cls, cells: DataFrame) -> "Headers":
        """Eagerly compute and materialize the headers. Cell counts are aggregated map-side."""
        by_sheet = cells.groupBy(*SHEET_COLUMN_KEY).count().groupBy(*SHEET_KEY)
        label = col("period_label")
        sorted_labels = sort_array(
            collect_list(when(label.isNotNull(), label_sort_key(label)))
        )
        sheet_stats = by_sheet.agg(
            sorted_labels["label"].alias("period_labels"), F.sum("count").alias("size")
        )
        size_metrics = {"n_cells": F.sum("size"), "most_cells": F.max("size")}
        observation = Observation()
        observed = sheet_stats.observe(
            observation,
            *[zeroifnull(expr).alias(name) for name, expr in size_metrics.items()]
        )
        return cls(materialize(observed.drop("size")), **observation.get)

    def task_keys(self) -> list[str]:
        """Return the partition keys: the sheet key if every sheet fits in a task, else the row key."""
        return (
            SHEET_KEY
            if self.most_cells <= slice_rows(self.labels.sparkSession)
            else SHEET_ROW_KEY
        )

    def above(self, rows: DataFrame) -> DataFrame:
        """Join ``period_labels`` onto the rows. Rows already partitioned by sheet are not reshuffled."""
        if self.task_keys() != SHEET_KEY:
            return salted_join(
                rows, self.labels, SHEET_KEY, "ticker", "left", self.n_cells
            )
        partitioned_labels = repartition_for_rows(self.labels, SHEET_KEY, self.n_cells)
        return rows.join(partitioned_labels.hint("shuffle_hash"), SHEET_KEY, "left")


def build_sheet_rows(cells: DataFrame, headers: Headers | None = None) -> DataFrame:
    """Build one row per sheet and ticker with the sheet's ordered ``period_labels`` and ``cell_values``.

    A cell without a label contributes only its ticker. If ``headers`` is omitted, the cells are
    eagerly evaluated once and materialized to derive the headers.
    """
    label = col("period_label")
    entries = collect_list(when(label.isNotNull(), struct(label, "cell_value")))
    by_row = cells.groupBy(_row_hash().alias("_hash"), *SHEET_ROW_KEY)
    rows = by_row.agg(map_from_entries(entries).alias("by_label")).drop("_hash")
    if headers is None:
        rows = materialize(rows)
        labels = explode_outer(map_keys("by_label")).alias("period_label")
        headers = Headers.of(rows.select(*SHEET_KEY, labels))
    labeled_rows = headers.above(rows)
    labels_or_empty = coalesce("period_labels", array().cast("array<string>"))
    values = transform("period_labels", lambda label: col("by_label")[label])
    return labeled_rows.withColumn("period_labels", labels_or_empty).select(
        *SHEET_KEY, "ticker", "period_labels", values.alias("cell_values")
    )


def compute_sheet_digests(rows: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute each sheet's shape and a ``digest`` of its keys, labels and values."""
    return rows.groupBy(*SHEET_KEY, *extra_group_cols).agg(
        count("*").alias("n_tickers"),
        F.max(size("period_labels")).alias("n_labels"),
        content_digest("ticker", "period_labels", transform("cell_values", hashable)),
    )


def is_sheet(market: str, index_id: int, metric: str, freq: str) -> Column:
    """Return whether a row belongs to the given sheet."""
    key_values = market, index_id, metric, freq
    return reduce(
        and_, (col(name) == value for name, value in zip(SHEET_KEY, key_values))
    )


def pivot_sheet(cells: DataFrame) -> DataFrame:
    """Pivot one sheet's cells to wide format: ``ticker``, then one column per label in period order."""
    sorted_labels = (
        cells.select("period_label")
        .distinct()
        .orderBy(label_sort_key(col("period_label")))
    )
    labels = [label for (label,) in sorted_labels.collect()]
    value_cols = [get("cell_values", i).alias(label) for i, label in enumerate(labels)]
    return build_sheet_rows(cells).orderBy("ticker").select("ticker", *value_cols)


def get_listed_tickers(members: DataFrame, unlabeled_rows: DataFrame) -> DataFrame:
    """Return the tickers listed even without labels: members on all ten sheets, plus unlabeled stored rows."""
    member_rows = members.withColumn("metric", explode(lit(METRICS))).withColumn(
        "freq", explode(lit([ANNUAL, QUARTERLY]))
    )
    normalized_ticker = normalize_panel_key(col("market"), col("ticker"))
    stored_tickers = unlabeled_rows.where(has_text(col("ticker"))).select(
        *SHEET_KEY, normalized_ticker
    )
    return member_rows.select(*SHEET_KEY, "ticker").union(stored_tickers)


def with_row_positions(rows: DataFrame) -> DataFrame:
    """Add ``row_pos``, the 1-based row number within each sheet in ticker order."""
    ranked = (
        build_ordered_groups(rows, SHEET_KEY, ["ticker"], row_key=["ticker"])
        .rank("row_pos")
        .rows()
    )
    row_pos = col("row_pos").cast("int")
    return ranked.select(*SHEET_KEY, "ticker", row_pos, "period_labels", "cell_values")


def explode_sheet_rows(rows: DataFrame) -> DataFrame:
    """Explode sheet rows into stored cells, keeping the first occurrence of a duplicate label."""
    labels = posexplode("period_labels").alias("position", "period_label")
    is_first = (
        array_position("period_labels", col("period_label")) == col("position") + 1
    )
    value = get("cell_values", "position").alias("cell_value")
    cells = rows.select("*", labels).where(is_first)
    return cells.select(*CELL_KEY, value, col("record_no").alias("cell_id"))


def _row_hash() -> Column:
    """Return a hash sort key that clusters cells by row and rows by sheet.

    Sort-based aggregation compares a prefix of the first grouping key and falls back to the full
    key on a tie. With the market as the first key, nearly every comparison would tie.
    """
    return shiftleft(xxhash64(*SHEET_KEY), 32).bitwiseXOR(
        shiftrightunsigned(F.hash("ticker"), 1)
    )
