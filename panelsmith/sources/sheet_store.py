"""Published CSV sheets, with a manifest for verifying their contents.

Each release has a ``manifest`` of all active sheets: their shape, content ``digest``, ``file`` and
the ``release`` that wrote them. New files are read back and published only if their digests match
those of the input rows. A sheet is unchanged if its digest matches the manifest and its file has
not been modified since it was written.

The output's ``CURRENT_SHEETS`` file points to the directory containing exactly the active sheets,
or to the manifest if they span multiple releases.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, when

from panelsmith import files
from panelsmith.operators.frames import union_by_name
from panelsmith.operators.matrices import compute_sheet_digests
from panelsmith.operators.skew import salted_join
from panelsmith.scratch import materialize, materialize_with_total
from panelsmith.session import run_concurrently
from panelsmith.sources.origins import SHEETS_POINTER, SourcedOutput
from panelsmith.sources.releases import Release
from panelsmith.sources.sheets import empty_sheets, read_sheets, write_sheets
from panelsmith.vocabulary import SHEET_KEY, SHEET_SCHEMA

_CONTENT_COLUMNS = [*SHEET_KEY, "n_tickers", "n_labels", "digest"]
_MANIFEST_SCHEMA = (
    f"{SHEET_SCHEMA}, n_tickers bigint, n_labels int, digest string, {files.LISTING_SCHEMA}, "
    "release int"
)
_ACTIVE_MANIFEST = "_IN_FORCE"


class SheetStore(SourcedOutput):
    """An output whose releases store CSV sheets under ``csv``."""

    def manifest(self) -> DataFrame:
        """Return the manifest, with one row per active sheet."""
        return self.last("manifest", _MANIFEST_SCHEMA)

    def holds_sheets(self) -> bool:
        """Return whether the latest release came from a job that writes sheets."""
        return self._location() is not None

    def sheets(self) -> DataFrame:
        """Read the active sheets from their files, including any manual edits."""
        location = self._location()
        if location is None and self.releases():
            raise ValueError(
                f"{self.root} is the output of a job that writes no sheets"
            )
        if location and location.endswith("/csv"):
            return read_sheets(self.spark, f"{self.root}/{location}")
        return self._read(self.manifest())

    def audit(self) -> DataFrame:
        """Compare digests to get each sheet's ``state``: intact, edited, missing or unlisted."""
        expected_df = self.manifest().select(*SHEET_KEY, col("digest").alias("listed"))
        state = (
            when(col("digest").isNull(), "missing")
            .when(col("listed").isNull(), "unlisted")
            .when(col("digest") == col("listed"), "intact")
            .otherwise("edited")
        )
        joined_df = compute_sheet_digests(self.sheets()).join(
            expected_df, SHEET_KEY, "full"
        )
        return joined_df.select(*_CONTENT_COLUMNS, state.alias("state"))

    @contextmanager
    def new_release_from(self, origin: str | None) -> Iterator[Release]:
        with super().new_release_from(origin) as release:
            yield release
        line = files.address(self.spark, f"{self.root}/{self._location()}") + "\n"
        files.write_bytes(
            self.spark, f"{self.root}/{SHEETS_POINTER}", line.encode(), update=True
        )

    def save(
        self, release: Release, df: DataFrame, changed_only: bool = False
    ) -> DataFrame:
        """Save ``df`` as the release's sheets and return the rows read back from the files.

        If no sheet has changed, none is written. Otherwise all sheets are rewritten so that they
        share one directory, unless ``changed_only`` limits the write to those that changed.
        """
        df, n_cells = materialize_with_total(df, F.sum(size("period_labels") + 1))
        location = self._location()
        retained = self.manifest()
        if location:
            retained, all_unchanged = self._unchanged(compute_sheet_digests(df))
            if all_unchanged and (changed_only or location.endswith("/csv")):
                release.write("manifest", retained)
                files.write_bytes(
                    self.spark, release.path(_ACTIVE_MANIFEST), location.encode()
                )
                return materialize(self._read(retained))
        is_partial = changed_only and location is not None
        if is_partial:
            df = salted_join(df, retained, SHEET_KEY, "ticker", "left_anti")
        saved = self._write(release, df, n_cells, retained.where(lit(is_partial)))
        new_location = release.path("manifest" if is_partial else "csv").removeprefix(
            f"{self.root}/"
        )
        files.write_bytes(
            self.spark, release.path(_ACTIVE_MANIFEST), new_location.encode()
        )
        return (
            saved.unionByName(materialize(self._read(retained)))
            if is_partial
            else saved
        )

    def _write(
        self, release: Release, df: DataFrame, n_cells: int, retained: DataFrame
    ) -> DataFrame:
        """Write and verify sheets, adding them to the manifest with the ``retained`` entries."""

        def write_and_read_back() -> list[DataFrame]:
            write_sheets(df, csv_dir, n_cells)
            return run_concurrently(
                self.spark,
                lambda: materialize(read_sheets(self.spark, csv_dir)),
                lambda: files.listing(self.spark, csv_dir),
            )

        csv_dir = release.path("csv")
        hash_input = partial(
            materialize_with_total, compute_sheet_digests(df), count("*")
        )
        (saved, on_disk), (expected, n_expected) = run_concurrently(
            self.spark, write_and_read_back, hash_input
        )
        written = compute_sheet_digests(saved, "file").join(on_disk, "file")
        written = written.withColumn("release", lit(release.number))
        is_new = col("release") == release.number
        verified = written.join(expected, _CONTENT_COLUMNS, "left_semi").unionByName(
            retained
        )
        release.write(
            "manifest", verified.select(*retained.columns), n_written=count_if(is_new)
        )
        n_verified = release.count("manifest", "n_written")
        release.verify("sheets that read back as written", n_verified, n_expected)
        return saved

    def _unchanged(self, new_digests: DataFrame) -> tuple[DataFrame, bool]:
        """Return the unchanged manifest entries and whether the whole output is unchanged."""
        manifest = self.manifest()
        csv_dirs = [release.path("csv") for release in self.named_by(manifest)]
        on_disk = files.listing(self.spark, *csv_dirs)
        intact = manifest.join(on_disk, files.LISTING_COLUMNS, "left_semi")
        unchanged = intact.join(new_digests, _CONTENT_COLUMNS, "left_semi").select(
            *manifest.columns
        )
        retained, n_retained = materialize_with_total(unchanged, count("*"))
        # If the active location is a CSV directory, it must not contain any extra files either.
        to_compare = [
            new_digests,
            manifest,
            *([on_disk] if self._location().endswith("/csv") else []),
        ]
        return retained, all(df.count() == n_retained for df in to_compare)

    def _read(self, entries: DataFrame) -> DataFrame:
        """Read the sheets referenced by the given manifest entries."""

        def read_release(release: Release) -> DataFrame:
            release_entries = entries.where(col("release") == release.number)
            return read_sheets(
                self.spark, release.path("csv"), release_entries.select(*SHEET_KEY)
            )

        return union_by_name(
            [empty_sheets(self.spark), *map(read_release, self.named_by(entries))]
        )

    def _location(self) -> str | None:
        """Return the path of the active CSV directory or manifest, relative to the output root."""
        release = next(self.newest_first(), None)
        if release and release.has(_ACTIVE_MANIFEST):
            return files.read_text(self.spark, release.path(_ACTIVE_MANIFEST))
        return None
