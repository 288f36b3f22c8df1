"""Three-way merge of user edits into panels that have since been refreshed.

The three sides are the source as last ingested (``stored_value``), the current source
(``edited_value``) and the published panel (``published_value``). A missing cell is treated as null,
and comparisons are null-safe. Where the two source versions differ, the user's edit takes
precedence. Otherwise the published cell is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from panelsmith.functions.digests import content_digest
from panelsmith.operators.bloom import KeyFilter
from panelsmith.operators.cells import clean_cells, drop_empty_cells
from panelsmith.operators.skew import salted_join
from panelsmith.vocabulary import CELL_KEY, INDEX_ROW_KEY, SHEET_KEY

EDIT_VALUES = ["stored_value", "published_value", "edited_value"]


def compute_sheet_versions(stored_cells: DataFrame) -> DataFrame:
    """Compute a ``digest`` of each sheet's raw contents without cleaning or shuffling its cells."""
    digest = content_digest("cell_id", "ticker", "period_label", "cell_value")
    return stored_cells.groupBy(*SHEET_KEY).agg(digest)


def get_cells_for_sheets(stored_cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the cleaned cells of the given sheets. A Bloom filter drops most other cells at the scan."""
    candidates = KeyFilter(sheets.select(*SHEET_KEY)).thin(stored_cells)
    salt_key = struct("cell_id", "ticker")
    return clean_cells(
        salted_join(candidates, sheets, SHEET_KEY, salt_key, "left_semi"), INDEX_ROW_KEY
    )


def diff_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the cells changed, added or removed (``is_removed``) between two versions of the sheets."""
    joined = _prepare_diff_side(before, "stored").join(
        _prepare_diff_side(after, "edited"), CELL_KEY, "full"
    )
    is_removed = col("is_edited").isNull().alias("is_removed")
    changed = joined.where(_is_edit() | col("is_stored").isNull())
    return changed.select(*CELL_KEY, "stored_value", "edited_value", is_removed)


def reconcile_edits(changes: DataFrame, published: DataFrame) -> DataFrame:
    """Return the ``diff_cells`` changes that apply to the published cells, with values and ``is_conflict``.

    An edit restores a cell dropped by a refresh, but a removal only nulls an existing cell. A new
    empty cell adds its row or column without overwriting anything. An edit is a conflict if the
    published value matches neither the stored nor the edited value.
    """
    joined = changes.join(_prepare_diff_side(published, "published"), CELL_KEY, "left")
    should_apply = when(col("is_published"), _is_edit()).otherwise(~col("is_removed"))
    published_value = col("published_value")
    matches_source = published_value.eqNullSafe(
        col("stored_value")
    ) | published_value.eqNullSafe(col("edited_value"))
    is_conflict = (_is_edit() & ~matches_source).alias("is_conflict")
    return joined.where(should_apply).select(*CELL_KEY, *EDIT_VALUES, is_conflict)


def get_edited_cells(edits: DataFrame) -> DataFrame:
    """Convert the output of ``reconcile_edits`` to cells holding the edited values."""
    return edits.select(*CELL_KEY, col("edited_value").alias("cell_value"))


def with_origins(cells: DataFrame, published: DataFrame, edits: DataFrame) -> DataFrame:
    """Add the previous ``published_value``, ``origin`` and ``is_conflict`` to refreshed cells."""
    previous = drop_empty_cells(published).select(
        *CELL_KEY, col("cell_value").alias("published_value")
    )
    edited = edits.where(_is_edit()).select(*CELL_KEY, "edited_value", "is_conflict")
    is_edit = col("is_conflict").isNotNull()
    old_value = when(is_edit, col("edited_value")).otherwise(col("published_value"))
    origin = (
        when(col("cell_value").isNull(), "empty")
        .when(old_value.isNull(), "fresh")
        .when(is_edit, "edit")
        .otherwise("published")
    )
    joined = cells.join(previous, CELL_KEY, "left").join(edited, CELL_KEY, "left")
    return joined.select(
        *CELL_KEY,
        "published_value",
        "cell_value",
        origin.alias("origin"),
        col("is_conflict").eqNullSafe(True).alias("is_conflict"),
    )


def _prepare_diff_side(cells: DataFrame, side: str) -> DataFrame:
    value = col("cell_value").alias(f"{side}_value")
    return cells.select(*CELL_KEY, value, lit(True).alias(f"is_{side}"))


def _is_edit() -> Column:
    return ~col("stored_value").eqNullSafe(col("edited_value"))
