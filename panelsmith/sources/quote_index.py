"""Persistent daily index of US closes and share counts, with a ledger of ingested feed files.

Each release contains the index rows changed by a batch of feed files and a ``files`` table listing
that batch. Both are published atomically, so an interrupted job never partially ingests a file.
"""

import json
import math
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lit,
    percentile_approx,
    unix_date,
    zeroifnull,
)

from panelsmith import files
from panelsmith.operators import feeds, quotes
from panelsmith.operators.bloom import KeyFilter
from panelsmith.operators.frames import union_by_name
from panelsmith.operators.skew import repartition_for_rows
from panelsmith.scratch import materialized, new_output_path
from panelsmith.settings import Settings
from panelsmith.sources.landing import Landing
from panelsmith.sources.upserts import UpsertTable

FILES_PER_RELEASE = 5000

_FEEDS = ["price_bars", "share_counts"]
_LEDGER_SCHEMA = f"{files.LISTING_SCHEMA}, feed string"
_QUOTES = UpsertTable(
    "quotes", quotes.QUOTE_SCHEMA, quotes.best_known, order="next_date"
)
_LATE_FRACTION = 0.1
# Batches at least this fraction of the stored rows skip a count and size tasks for the full table.
_BULK_FRACTION = 0.1
_SCOPE = "_SCOPE"


class QuoteIndex:
    """A quote index stored in a dedicated directory.

    Feeds are treated as append-only. A rewritten file is ingested again, and rows from a deleted
    file remain in the index.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_output_path(spark)

    def ledger(self) -> DataFrame:
        """Return every ingested ``file`` with its ``feed``, size and modification time."""
        return _QUOTES.output(self.spark, self.root).history("files", _LEDGER_SCHEMA)

    def rows(self) -> DataFrame:
        """Return one row per ticker and day on which new data became available."""
        # Rows for the same ticker are similar, so colocating them improves shuffle compression.
        versions = _QUOTES.versions(self.spark, self.root)
        by_ticker = repartition_for_rows(
            versions, ["ticker"], _QUOTES.n_versions(self.spark, self.root)
        )
        return quotes.flatten_quote_index(quotes.best_known(by_ticker))

    def advance(
        self,
        landing: Landing,
        settings: Settings,
        files_per_release: int = FILES_PER_RELEASE,
    ) -> int:
        """Ingest feed files that are not yet in the ledger and return the number ingested."""
        scope = self._scope(settings)
        feed_files = union_by_name(
            files.listing(self.spark, landing.path(feed)).withColumn("feed", lit(feed))
            for feed in _FEEDS
        )
        n_ingested = 0
        while True:
            pending = feed_files.join(self.ledger(), files.LISTING_COLUMNS, "left_anti")
            batch = (
                pending.orderBy("modified_at", "file")
                .limit(files_per_release)
                .toArrow()
            )
            if batch.num_rows:
                self._take_in(landing, scope, self.spark.createDataFrame(batch))
            n_ingested += batch.num_rows
            if batch.num_rows < files_per_release:
                return n_ingested

    def observations(self, settings: Settings) -> tuple[DataFrame, DataFrame]:
        """Return the bars and share counts needed for as-of lookups at the configured period ends."""
        self._scope(settings)
        versions = _QUOTES.versions(self.spark, self.root)
        bars, counts = quotes.observations(
            versions.where(quotes.is_valid_through(settings.first_start))
        )
        return (
            feeds.filter_observed_since(bars, feeds.history_start(settings.as_of)),
            feeds.filter_observed_since(counts, settings.shares_start),
        )

    def _take_in(self, landing: Landing, scope: Settings, batch: DataFrame) -> None:
        def read_new_rows(feed: str) -> DataFrame:
            paths = [row.file for row in batch.where(col("feed") == feed).collect()]
            # The path filter is pushed down to the file listing, so other files are never opened.
            is_new = col("_metadata.file_path").isin(paths) if paths else lit(False)
            return landing.read(feed).where(is_new)

        bars, counts = map(read_new_rows, _FEEDS)
        observations = quotes.build_daily_observations(
            feeds.get_recent_bars(bars, scope.as_of, scope.exchange_zone),
            feeds.localize_share_counts(
                counts, scope.shares_start, scope.exchange_zone
            ),
        )
        with materialized(observations) as daily_df:
            self._merge(daily_df, batch)

    def _merge(self, daily_df: DataFrame, batch: DataFrame) -> None:
        """Upsert the rows changed by new daily observations, planning the merge in a single pass."""
        observation = Observation()
        start = unix_date("start")
        ticker_summary = quotes.get_first_observed_days(daily_df).observe(
            observation,
            count("*").alias("n_tickers"),
            zeroifnull(F.sum("n_days")).alias("n_days"),
            zeroifnull(F.min(start)).alias("earliest"),
            zeroifnull(percentile_approx(start, _LATE_FRACTION)).alias("usual"),
        )
        with materialized(ticker_summary) as start_dates:
            stats = observation.get
            n_tickers = stats["n_tickers"]
            n_days = stats["n_days"]
            candidates = self._within_reach(
                start_dates, n_tickers, [stats["earliest"], stats["usual"]]
            )
            n_stored = _QUOTES.n_versions(self.spark, self.root)
            n_candidates = (
                n_stored if n_days >= _BULK_FRACTION * n_stored else candidates.count()
            )
            updates = quotes.News(
                daily_df, start_dates, n_tickers, n_candidates + n_days
            )
            _QUOTES.upsert(
                quotes.changed_rows(candidates, updates), self.root, files=batch
            )

    def _within_reach(
        self, start_dates: DataFrame, n_tickers: int, bounds: list[int]
    ) -> DataFrame:
        """Return a tight superset of the stored rows that updates from ``start_dates`` can affect.

        Most tickers only have recent updates, so a date filter is pushed down to the scan. Older
        rows are kept only for the few tickers with late-arriving data, so that one late observation
        does not cause a shuffle of the full history.
        """
        versions = _QUOTES.versions(self.spark, self.root)
        earliest, cutoff = (date_from_unix_date(lit(bound)) for bound in bounds)
        recent = versions.where(quotes.is_valid_through(cutoff))
        if bounds[0] == bounds[1]:
            return recent
        n_late = math.ceil(_LATE_FRACTION * n_tickers)
        late_filter = KeyFilter(
            start_dates.where(col("start") < cutoff).select("ticker"), n_late
        )
        older = versions.where(
            quotes.is_valid_through(earliest) & ~quotes.is_valid_through(cutoff)
        )
        return recent.unionByName(late_filter.sift(older))

    def _scope(self, requested: Settings) -> Settings:
        """Return the settings the index was created with; raise unless they cover ``requested``."""
        path = f"{self.root}/{_SCOPE}"
        if not files.exists(self.spark, path):
            scope_values = [
                str(requested.as_of),
                str(requested.shares_start),
                requested.exchange_zone,
            ]
            files.write_bytes(self.spark, path, json.dumps(scope_values).encode())
        *iso_dates, zone = json.loads(files.read_text(self.spark, path))
        as_of, shares_start = map(date.fromisoformat, iso_dates)
        is_earlier = requested.as_of < as_of or requested.shares_start < shares_start
        if is_earlier or requested.exchange_zone != zone:
            raise ValueError(
                f"{self.root} was begun as of {as_of}, with share counts from {shares_start} and "
                f"in the zone {zone}. For earlier days or another zone, begin a new index."
            )
        return replace(requested, as_of=as_of, shares_start=shares_start)
