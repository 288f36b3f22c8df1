"""Positional access to parsed HTML tables whose row and column spans are not expanded.

A table has a ``width`` and a list of ``rows``, the first ``n_head`` of which are header rows. Each
row lists its cells with the column range they span. A cell that spans multiple rows is stored once,
in ``tall``. A position not covered by any cell reads as the empty string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    least,
    lit,
    sequence,
    transform,
    when,
)

_CELL_SCHEMA = "struct<start: int, end: int, text: string>"
TABLE_SCHEMA = (
    f"struct<n_head: int, width: int, rows: array<array<{_CELL_SCHEMA}>>, "
    f"tall: array<struct<top: int, bottom: int, cell: {_CELL_SCHEMA}>>>"
)

_COLUMNS_PER_BATCH = 1 << 16


def with_rowspan_cells(
    cells: Column, rowspan_cells: Column, row_no: Column | int
) -> Column:
    """Append the rowspan cells that overlap a row to that row's own cells."""
    overlapping = F.filter(
        rowspan_cells, lambda span: (span["top"] <= row_no) & (span["bottom"] > row_no)
    )
    return concat(cells, overlapping["cell"])


def get_row_cells(table: Column, row_no: Column | int) -> Column:
    """Return the cells covering a row, or null if out of range. ``row_no`` counts header rows."""
    return with_rowspan_cells(get(table["rows"], row_no), table["tall"], row_no)


def get_cell_text(cells: Column, col_no: Column | int) -> Column:
    """Return the text of the cell that covers column ``col_no`` in a row."""
    covering_cells = F.filter(
        cells, lambda cell: (cell["start"] <= col_no) & (cell["end"] > col_no)
    )
    return coalesce(get(covering_cells, 0)["text"], lit(""))


def get_column_texts(
    rows: Column, rowspan_cells: Column, col_no: Column | int
) -> Column:
    """Return one column's text for each of ``rows``, which must start at the table's first row."""

    def get_text(cells: Column, row_no: Column) -> Column:
        # Fast path: unless a span precedes the cell, its array index equals its column number.
        indexed_cell = get(cells, col_no)
        fallback_text = get_cell_text(
            with_rowspan_cells(cells, rowspan_cells, row_no), col_no
        )
        return when(indexed_cell["start"] == col_no, indexed_cell["text"]).otherwise(
            fallback_text
        )

    return transform(rows, get_text)


def get_body_texts(table: Column, col_no: Column | int) -> Column:
    """Return one column's texts, excluding the header rows."""
    texts = get_column_texts(table["rows"], table["tall"], col_no)
    return F.slice(texts, table["n_head"] + 1, array_size(table["rows"]))


def explode_columns(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``col_no`` below ``width``, in batches to bound memory."""
    last_col = col("width") - 1
    batch_start = col("col_no")
    batch_starts = when(
        last_col >= 0, sequence(lit(0), last_col, lit(_COLUMNS_PER_BATCH))
    )
    batch = sequence(
        batch_start,
        batch_start + least(last_col - batch_start, lit(_COLUMNS_PER_BATCH - 1)),
    )
    return df.withColumn("col_no", explode(batch_starts)).withColumn(
        "col_no", explode(batch)
    )
