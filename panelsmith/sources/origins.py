"""Outputs that are initialized from a user's stored panels and track later edits to them.

Such an output records a digest of every ingested source sheet (``source_versions``) and a snapshot
of its cells (``source``). Each refresh recomputes the digests. Only sheets whose digest changed are
cleaned, snapshotted and diffed against their previous snapshot.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from panelsmith import files
from panelsmith.operators import edits
from panelsmith.operators.bloom import KeyFilter
from panelsmith.operators.cells import clean_cells
from panelsmith.operators.skew import salted_join
from panelsmith.scratch import materialize
from panelsmith.sources.landing import empty_table
from panelsmith.sources.releases import Output, Release, read_parts
from panelsmith.vocabulary import (
    CELL_SCHEMA,
    INDEX_KEY,
    INDEX_ROW_KEY,
    SHEET_KEY,
    SHEET_SCHEMA,
)

SHEETS_POINTER = "CURRENT_SHEETS"

_ORIGIN_FILE = "_ORIGIN"
_VERSIONS_SCHEMA = f"{SHEET_SCHEMA}, digest string, release int"
_EDITS_SCHEMA = (
    f"{SHEET_SCHEMA}, ticker string, period_label string, stored_value double, "
    "published_value double, edited_value double, is_conflict boolean"
)


class IngestedCells(NamedTuple):
    """The ``cells`` ingested from a source into a release, and their approximate count."""

    cells: DataFrame
    n_cells: int


class SourcedOutput(Output):
    """An output that tracks the location and contents of its source panels."""

    def origin(self) -> str | None:
        """Return the path of the stored panels that this output was initialized from."""
        release = next(self.newest_first(), None)
        if release and release.has(_ORIGIN_FILE):
            return files.read_text(self.spark, release.path(_ORIGIN_FILE))
        return None

    def agreed_origin(self, requested: str | None, default: str | None = None) -> str:
        """Resolve the ``origin`` for the next release.

        Passing the output's own path keeps the recorded origin. Stored panels at any other path
        are rejected, because they would all be treated as edits.
        """
        recorded = self.origin()
        root = files.address(self.spark, self.root)
        resolved = files.address(self.spark, requested or recorded or default)
        if f"{resolved}/".startswith((f"{root}/release-", f"{root}/{SHEETS_POINTER}/")):
            resolved = root
        if recorded and resolved not in (recorded, root):
            raise ValueError(
                f"{root} holds panels that started from {recorded}. "
                f"To start from {resolved}, publish to a new folder."
            )
        return recorded or resolved

    @contextmanager
    def new_release_from(self, origin: str | None) -> Iterator[Release]:
        """Start a release that records its ``origin``."""
        with self.new_release() as release:
            yield release
            if origin:
                files.write_bytes(
                    self.spark, release.path(_ORIGIN_FILE), origin.encode()
                )

    def source_versions(self) -> DataFrame:
        """Return each source sheet's last ingested ``digest`` and the ``release`` that ingested it."""
        by_sheet = self.history("source_versions", _VERSIONS_SCHEMA).groupBy(*SHEET_KEY)
        latest = by_sheet.agg(F.max(struct("release", "digest")).alias("last"))
        return latest.select(*SHEET_KEY, "last.*")

    def changed_sheets(self, stored_cells: DataFrame) -> DataFrame:
        """Return the source sheets that are new or have changed since they were last ingested.

        Sheets missing from the source are excluded, so a lost file never empties a panel.
        """
        versions = edits.compute_sheet_versions(stored_cells)
        return versions.join(
            self.source_versions(), [*SHEET_KEY, "digest"], "left_anti"
        )

    def take_in(
        self,
        release: Release,
        stored_cells: DataFrame,
        known_indexes: DataFrame,
        lookup_published: Callable[[DataFrame], DataFrame],
    ) -> IngestedCells:
        """Ingest the source into a release and return the cells that override published ones.

        These are the full panels of new indexes, plus the edits to ``known_indexes``. The release
        records the ``edits`` and the subset that are ``conflicts``. Given a DataFrame of cells,
        ``lookup_published`` must return at least the published cells with matching keys.
        """
        release_number = lit(release.number)
        empty_cells = empty_table(self.spark, CELL_SCHEMA)
        changed = self.changed_sheets(stored_cells).withColumn(
            "release", release_number
        )
        if not self.releases():
            # With rows spread across all files, every task that lists them would hold them all.
            all_cells = clean_cells(stored_cells, INDEX_ROW_KEY).withColumn(
                "release", release_number
            )
            source, _ = release.write_all(source=all_cells, source_versions=changed)
            return IngestedCells(source.drop("release"), release.count("source"))

        changed = release.write("source_versions", changed)
        if not release.count("source_versions"):
            return IngestedCells(empty_cells, 0)
        changed_sheet_cells = edits.get_cells_for_sheets(stored_cells, changed)
        source = release.write(
            "source", changed_sheet_cells.withColumn("release", release_number)
        ).drop("release")
        known_index_cells = salted_join(
            source, known_indexes, INDEX_KEY, "ticker", "left_semi"
        )
        changes = materialize(
            edits.diff_cells(self._former_cells(changed), known_index_cells)
        )
        applied_edits = release.write(
            "edits", edits.reconcile_edits(changes, lookup_published(changes))
        )
        release.write(
            "conflicts", applied_edits.where("is_conflict").drop("is_conflict")
        )
        new_index_cells = salted_join(
            source, known_indexes, INDEX_KEY, "ticker", "left_anti"
        )
        return IngestedCells(
            edits.get_edited_cells(applied_edits).unionByName(new_index_cells),
            release.count("source"),
        )

    def _former_cells(self, sheets: DataFrame) -> DataFrame:
        versions = materialize(
            self.source_versions().join(sheets, SHEET_KEY, "left_semi")
        )
        paths = [release.path("source") for release in self.named_by(versions)]
        snapshots = read_parts(self.spark, paths, f"{CELL_SCHEMA}, release int")
        join_keys = [*SHEET_KEY, "release"]
        candidates = KeyFilter(versions.select(*join_keys)).sift(snapshots)
        return salted_join(candidates, versions, join_keys, "ticker", "left_semi")


def read_edits(release: Release) -> DataFrame:
    """Read a release's edits, with their stored, published and edited values and ``is_conflict``."""
    if release.has("edits"):
        return release.read("edits", _EDITS_SCHEMA)
    return empty_table(release.spark, _EDITS_SCHEMA)
