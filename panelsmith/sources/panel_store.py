"""Storage for published panels, and readers for the stored panels that a refresh starts from."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit
from pyspark.sql.types import StructType

from panelsmith import files
from panelsmith.operators import panel_update
from panelsmith.operators.frames import union_by_name
from panelsmith.operators.matrices import pivot_sheet, is_sheet, explode_sheet_rows
from panelsmith.operators.panel_update import BUCKET_KEYS, Offer, Published
from panelsmith.operators.skew import salted_join
from panelsmith.scratch import materialize, materialize_with_total
from panelsmith.session import run_concurrently
from panelsmith.sources.buckets import Buckets
from panelsmith.sources.landing import SCHEMAS, Landing, empty_table
from panelsmith.sources.origins import SHEETS_POINTER, IngestedCells, SourcedOutput
from panelsmith.sources.releases import CorruptReleaseError, Release, read_parts
from panelsmith.sources.sheet_store import SheetStore
from panelsmith.sources.sheets import holds_sheets, read_sheets
from panelsmith.vocabulary import CELL_SCHEMA, INDEX_KEY, INDEX_ROW_KEY, SHEET_SCHEMA

PANEL_PARTITIONS = ["market", "metric", "freq"]

_LEDGER_SCHEMA = "market string, index_id bigint, run_date date, release int"
_LABELS_SCHEMA = f"{SHEET_SCHEMA}, period_label string, release int"
_RELEASE_CELLS_SCHEMA = f"{CELL_SCHEMA}, release int"
_SHEET_SIZES_SCHEMA = f"{SHEET_SCHEMA}, n_cells bigint"
_PARTIAL_MARKER = "_PARTIAL"


class PanelStore(SourcedOutput):
    """An output in which each release fully replaces the panels of a subset of indexes.

    A release stores their ``cells``, bucketed by index and ticker, and their ``labels``, and lists
    them in ``indexes``. An index is read from the latest release that lists it, so all of its
    sheets come from the same refresh.
    """

    @contextmanager
    def new_panel_release(self, origin: str, is_complete: bool) -> Iterator[Release]:
        """Start a release, marked partial unless the output will cover all its origin's indexes."""
        with self.new_release_from(origin) as release:
            yield release
            if not is_complete:
                files.create_marker(self.spark, release.path(_PARTIAL_MARKER))

    def ledger(self) -> DataFrame:
        """Return each index's ``release`` and last applied ``run_date`` (null if only carried over)."""
        by_index = self.history("indexes", _LEDGER_SCHEMA).groupBy(*INDEX_KEY)
        return by_index.agg(
            F.max("run_date").alias("run_date"), F.max("release").alias("release")
        )

    def parts(self, entries: DataFrame) -> list[tuple[Release, Column]]:
        """Return the releases referenced by ledger entries, each with a filter on markets to read."""
        markets_by_release = (
            entries.groupBy("release").agg(collect_set("market")).collect()
        )
        return [
            (Release(self.spark, self.root, number), col("market").isin(markets))
            for number, markets in sorted(markets_by_release)
        ]

    def cells(self) -> DataFrame:
        """Return the cells of the published panels."""
        releases = self.releases()
        if len(releases) == 1:
            return _read_release_cells(releases[0])
        return self._cells_named_by(self.ledger())

    def refreshed_cells(self, release: Release | None = None) -> DataFrame:
        """Return the panels that have had a run applied, optionally limited to one release."""
        has_run = col("run_date").isNotNull()
        if release is None:
            return self._cells_named_by(self.ledger().where(has_run))
        refreshed = release.read("indexes", _LEDGER_SCHEMA).where(has_run)
        return salted_join(
            _read_release_cells(release), refreshed, INDEX_KEY, "ticker", "left_semi"
        )

    def sheet(self, market: str, index_id: int, metric: str, freq: str) -> DataFrame:
        """Return a published sheet, pivoted to one column per period."""
        return pivot_sheet(self.cells().where(is_sheet(market, index_id, metric, freq)))

    def over(self, stored_cells: DataFrame) -> DataFrame:
        """Return the published panels, falling back to stored panels for unpublished indexes."""
        unpublished = salted_join(
            stored_cells, self.ledger(), INDEX_KEY, "ticker", "left_anti"
        )
        return unpublished.unionByName(_to_stored_cells(self.cells()))

    def _cells_named_by(self, entries: DataFrame) -> DataFrame:
        """Read the panels for the given ledger entries, each from the release it references."""
        dfs = [
            _with_release_number(
                _read_release_cells(release).where(market_filter), release
            )
            for release, market_filter in self.parts(entries)
        ]
        cells = union_by_name(dfs or [empty_table(self.spark, _RELEASE_CELLS_SCHEMA)])
        current_cells = salted_join(
            cells, entries, [*INDEX_KEY, "release"], "ticker", "left_semi"
        )
        return current_cells.drop("release")


class PanelUpdate:
    """Builds a single release of a panel store."""

    def __init__(self, store: PanelStore, release: Release):
        self.store = store
        self.release = release
        self.spark = store.spark
        self.ledger = store.ledger()
        latest_release = next(store.newest_first(), None)
        self.former_buckets = latest_release and Buckets.of_table(
            self.spark, latest_release.path("cells")
        )

    def take_in(self, stored_cells: DataFrame) -> IngestedCells:
        """Ingest new and edited cells from the source."""

        def lookup_published(changes: DataFrame) -> DataFrame:
            row_keys = salted_join(
                changes.select(*INDEX_ROW_KEY).distinct(),
                self.ledger,
                INDEX_KEY,
                "ticker",
            )
            cells = self._in_buckets(self.store.parts(row_keys), self.former_buckets)
            return panel_update.cells_of_rows(cells, row_keys, self.former_buckets)

        return self.store.take_in(
            self.release, stored_cells, self.ledger, lookup_published
        )

    def write(self, ingested: IngestedCells, updates: Offer) -> None:
        """Write the panels of all indexes that have a run to apply or a change in the source."""
        changed = self.release.read("source_versions", SHEET_SCHEMA).select(*INDEX_KEY)
        by_index = union_by_name([updates.applied, changed]).groupBy(*INDEX_KEY)
        indexes = _with_release_number(
            by_index.agg(F.max("run_date").alias("run_date")), self.release
        )
        run_concurrently(
            self.spark,
            lambda: self._write_panels(indexes, ingested, updates),
            lambda: self.release.write("indexes", indexes),
        )

    def _write_panels(
        self, indexes: DataFrame, ingested: IngestedCells, updates: Offer
    ) -> None:
        published, n_published = self._published(indexes)
        labels = panel_update.updated_labels(published, ingested.cells, updates)
        labels = _with_release_number(labels, self.release)
        labels = self.release.write("labels", labels, n_due=F.sum("n_members"))
        n_expected = self.release.count("labels", "n_due")
        n_cells = max(n_published, ingested.n_cells, n_expected) + updates.n_cells
        buckets = Buckets.for_rows(
            self.spark, BUCKET_KEYS, n_cells, self.former_buckets
        )
        if n_published and buckets != self.former_buckets:
            published = published._replace(cells=buckets.deal(published.cells))

        merged = panel_update.updated_cells(
            published, ingested.cells, updates, labels, buckets, n_expected
        )
        n_values = count("cell_value")
        cells = self.release.write(
            "cells", merged, PANEL_PARTITIONS, buckets, n_values=n_values
        )
        self._report(cells, labels)

    def _report(self, cells: DataFrame, labels: DataFrame) -> None:
        """Summarize the ``sheets`` as read back, and reconcile with written and expected counts."""
        release = self.release
        n_expected = F.sum(coalesce(col("n_members") * col("n_labels"), "n_cells"))
        totals = {
            "n_cells": F.sum("n_cells"),
            "n_values": F.sum("n_values"),
            "n_due": n_expected,
        }
        release.write("sheets", panel_update.written_shapes(cells, labels), **totals)
        n_cells = release.count("cells")
        n_values = release.count("cells", "n_values")
        release.verify("cells", n_cells, release.count("sheets", "n_cells"))
        release.verify("cells", n_cells, release.count("sheets", "n_due"))
        release.verify("values", n_values, release.count("sheets", "n_values"))

    def _published(self, indexes: DataFrame) -> tuple[Published, int]:
        """Return the published panels for the given indexes, and their cell count."""
        entries = self.ledger.join(indexes, INDEX_KEY, "left_semi")
        parts = self.store.parts(entries) if self.former_buckets else []
        cells = self._in_buckets(parts, self.former_buckets)
        labels = read_parts(
            self.spark, [release.path("labels") for release, _ in parts], _LABELS_SCHEMA
        )
        if not parts:
            return (
                Published(cells, panel_update.rows_in_force(cells, labels), labels),
                0,
            )
        labels = materialize(labels.join(entries, [*INDEX_KEY, "release"], "left_semi"))
        current_rows = panel_update.rows_in_force(cells, labels)
        (rows, n_cells), n_written = run_concurrently(
            self.spark,
            lambda: materialize_with_total(current_rows, F.sum("n_cells")),
            lambda: _count_published_cells([release for release, _ in parts], entries),
        )
        if n_cells != n_written:
            raise CorruptReleaseError(
                f"{self.store.root} holds {n_cells} of the {n_written} cells that were published "
                "for these indexes. Going on would lose history; check_releases names the tables."
            )
        return Published(cells, rows, labels), n_cells

    def _in_buckets(
        self, parts: list[tuple[Release, Column]], buckets: Buckets
    ) -> DataFrame:
        """Read the cells of ``parts``, shuffling only those written with a different bucket spec."""

        def read_bucketed_cells(release: Release, market_filter: Column) -> DataFrame:
            stored_buckets = Buckets.of_table(self.spark, release.path("cells"))
            cells = release.read(
                "cells", CELL_SCHEMA, PANEL_PARTITIONS, stored_buckets
            ).where(market_filter)
            return _with_release_number(
                cells if stored_buckets == buckets else buckets.deal(cells), release
            )

        dfs = [read_bucketed_cells(*part) for part in parts]
        return union_by_name(dfs or [empty_table(self.spark, _RELEASE_CELLS_SCHEMA)])


def read_stored_cells(landing: Landing, path: str | None = None) -> DataFrame:
    """Read panels from the landed ``stored_cells``, an equivalent table, CSV sheets or an output.

    Only a missing path or an empty directory is treated as having no history. Unreadable input
    fails the job, because continuing would publish panels without their history.
    """
    spark = landing.spark
    path = _resolve_sheets_pointer(path or landing.path("stored_cells"))
    store = PanelStore(spark, path)
    sheet_store = SheetStore(spark, path)
    if not store.releases():
        if not files.children(spark, path):
            return empty_table(spark, SCHEMAS["stored_cells"])
        if holds_sheets(spark, path):
            return explode_sheet_rows(read_sheets(spark, path))
        return _read_with_schema_check(spark, path, SCHEMAS["stored_cells"])
    latest = store.latest()
    if latest.has(_PARTIAL_MARKER) and not store.is_at(store.origin()):
        return store.over(read_stored_cells(landing, store.origin()))
    if latest.has("indexes"):
        return _to_stored_cells(store.cells())
    if sheet_store.holds_sheets():
        return explode_sheet_rows(sheet_store.sheets())
    return _to_stored_cells(
        _read_with_schema_check(spark, latest.path("cells"), CELL_SCHEMA)
    )


def read_origin_cells(
    landing: Landing, output: SourcedOutput, origin: str
) -> DataFrame:
    """Read the stored cells at an output's origin. Empty if the output is its own origin."""
    if output.is_at(origin):
        return empty_table(landing.spark, SCHEMAS["stored_cells"])
    return read_stored_cells(landing, origin)


def read_current_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows of a directory of sheets, or of an output's current sheets."""
    store = SheetStore(spark, _resolve_sheets_pointer(path))
    return store.sheets() if store.releases() else read_sheets(spark, path)


def _resolve_sheets_pointer(path: str) -> str:
    """Resolve a current-sheets pointer to the root path of its output."""
    return path.removesuffix(f"/{SHEETS_POINTER}")


def _read_with_schema_check(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet data, raising an error if any declared column is missing.

    With an explicit schema, a missing column is read as nulls and would look like empty history.
    """
    reader = spark.read.option("ignoreCorruptFiles", False)
    missing_cols = set(StructType.fromDDL(schema).names) - set(
        reader.parquet(path).columns
    )
    if missing_cols:
        raise ValueError(
            f"The stored panels in {path} lack the columns {sorted(missing_cols)}"
        )
    return reader.schema(schema).parquet(path)


def _read_release_cells(release: Release) -> DataFrame:
    return release.read("cells", CELL_SCHEMA, PANEL_PARTITIONS)


def _count_published_cells(releases: list[Release], entries: DataFrame) -> int:
    """Return the total cell count recorded at publish time for the given ledger entries."""
    sheets = union_by_name(
        _with_release_number(release.read("sheets", _SHEET_SIZES_SCHEMA), release)
        for release in releases
    )
    current_sheets = sheets.join(entries, [*INDEX_KEY, "release"], "left_semi")
    return current_sheets.agg(F.sum("n_cells")).first()[0] or 0


def _with_release_number(df: DataFrame, release: Release) -> DataFrame:
    return df.withColumn("release", lit(release.number))


def _to_stored_cells(cells: DataFrame) -> DataFrame:
    """Add a constant ``cell_id``. Published cells have unique keys, so order does not matter."""
    return cells.withColumn("cell_id", lit(0).cast("bigint"))
