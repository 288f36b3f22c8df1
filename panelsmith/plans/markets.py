"""Per-market pipelines that turn landing tables into members, ratio records and failures."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from panelsmith.operators import (
    charts,
    feeds,
    statements,
    summaries,
    universe,
    valuation,
)
from panelsmith.operators.bloom import KeyFilter
from panelsmith.operators.cells import build_fresh_rows
from panelsmith.operators.frames import union_by_name
from panelsmith.operators.skew import KeyCounts, sharded_join
from panelsmith.operators.universe import Universe
from panelsmith.scratch import materialize, materialize_with_total
from panelsmith.session import run_concurrently
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources.landing import (
    Landing,
    readers_per_split,
    repartition_small_scan,
)
from panelsmith.sources.quote_index import QuoteIndex
from panelsmith.vocabulary import (
    ANNUAL,
    DOWNLOAD_KEY,
    INDEX_KEY,
    KR,
    PERIOD_KEY,
    RATIOS,
    US,
)


class Market(ABC):
    """Base class for the market-specific steps of a refresh.

    If ``demand`` (the members' download key counts) is given, a Bloom filter drops nearly all
    other downloads before they are parsed.
    """

    name: str
    member_pages: str

    def __init__(
        self,
        landing: Landing,
        settings: Settings = DEFAULTS,
        demand: KeyCounts | None = None,
    ):
        self.landing = landing
        self.settings = settings
        self.demand = demand
        self._wanted = demand and KeyFilter(demand.distinct(), demand.n_keys)
        self._stored_downloads: DataFrame | None = None
        self._scans: dict[str, DataFrame] = {}

    def scan(self, table: str) -> DataFrame:
        """Return a memoized table scan, so all steps see the same files while new ones arrive."""
        return self._scans.get(table) or self._scans.setdefault(
            table, self.landing.read(table)
        )

    def stage(self) -> Self:
        """Parse and materialize the downloads, for jobs that read them more than once."""
        if self._stored_downloads is None:
            self._stored_downloads = materialize(self._parse_downloads())
        return self

    def downloads(self) -> DataFrame:
        """Return the parsed downloads, including failed ones."""
        return (
            self._parse_downloads()
            if self._stored_downloads is None
            else self._stored_downloads
        )

    def to_parse(self, table: str, on_all_cores: bool = True) -> DataFrame:
        """Return the rows to parse from a download table, prefiltered by ``demand`` if set."""
        scan = self.scan(table)
        if self._wanted is None:
            return repartition_small_scan(scan) if on_all_cores else scan
        return self._wanted.sift(scan, readers_per_split(scan) if on_all_cores else 1)

    def named_failures(self, members: DataFrame, runs: DataFrame) -> DataFrame:
        """Return the members' ``failures``, with ``company_name`` if the market provides it."""
        return self.failures(members)

    @abstractmethod
    def stage_prices(self) -> None:
        """Materialize the prices needed for period-end lookups. Depends on no other step."""

    @abstractmethod
    def runs(self) -> DataFrame:
        """Return one row per run, with its listed tickers."""

    @abstractmethod
    def periods(self) -> DataFrame:
        """Return the periods that get a ratio record."""

    @abstractmethod
    def records(self, latest_annual: bool = False) -> DataFrame:
        """Return the ratio records of the downloads.

        With ``latest_annual``, records that cannot be a company's latest non-empty annual record
        may be filtered out before the price lookup.
        """

    @abstractmethod
    def failed_downloads(self) -> DataFrame:
        """Return every download known to have failed, with the failure reason."""

    @abstractmethod
    def failures(self, requested: DataFrame) -> DataFrame:
        """Return the rows of ``requested`` whose download failed, with the failure reason."""

    @abstractmethod
    def _parse_downloads(self) -> DataFrame:
        """Parse the part of each download that determines its periods and failure status."""


class UsMarket(Market):
    """Computes US ratios from statements, closing prices and share counts."""

    name = US
    member_pages = "symbol_pages"
    _stored_series: list[DataFrame] | None = None

    def runs(self) -> DataFrame:
        return universe.build_us_runs(self.landing.spread(self.member_pages))

    def accounts(self) -> DataFrame:
        """Return the aligned accounts of successful downloads."""
        return statements.filter_valid_accounts(
            self.downloads(), self.scan("vendor_errors")
        )

    def periods(self) -> DataFrame:
        return self.accounts().where(statements.is_after_cutoff(self.settings))

    def bars(self) -> DataFrame:
        """Return the price bars in the lookback window, before corrections are applied."""
        feed = self.landing.read("price_bars")
        settings = self.settings
        return feeds.get_recent_bars(feed, settings.as_of, settings.exchange_zone)

    def counts(self) -> DataFrame:
        """Return the share counts since ``shares_start``, before corrections are applied."""
        feed = self.landing.read("share_counts")
        settings = self.settings
        return feeds.localize_share_counts(
            feed, settings.shares_start, settings.exchange_zone
        )

    def stage_prices(self) -> None:
        if self._stored_series is None:
            actions = [partial(materialize, series) for series in self.quote_series()]
            self._stored_series = run_concurrently(self.landing.spark, *actions)

    def quote_series(self) -> list[DataFrame]:
        """Return closes and share counts for period-end lookups, from the quote index or feeds."""
        if self.settings.quote_index:
            index = QuoteIndex(self.landing.spark, self.settings.quote_index)
            index.advance(self.landing, self.settings)
            observations = index.observations(self.settings)
        else:
            observations = self.bars(), self.counts()
        period_ends = statements.extract_period_ends(self.scan("statement_lines"))
        return [
            feeds.build_midnight_series(
                rows, fields, period_ends, self.settings.first_start
            )
            for rows, fields in zip(
                observations, (feeds.BAR_FIELDS, feeds.SHARE_COUNT_FIELDS)
            )
        ]

    def close_history(self) -> DataFrame:
        """Return closing prices deduplicated by ticker and timestamp."""
        return feeds.deduplicate_observations(self.bars(), feeds.BAR_FIELDS)

    def share_history(self) -> DataFrame:
        """Return share counts deduplicated by ticker and timestamp."""
        return feeds.deduplicate_observations(self.counts(), feeds.SHARE_COUNT_FIELDS)

    def daily_valuation(self) -> DataFrame:
        """Compute each company's close, market cap, PBR and PER for every trading day."""
        closes = self.close_history()
        share_counts = self.share_history()
        return valuation.daily_valuation(closes, share_counts, self.accounts())

    def quoted(self, periods: DataFrame | None = None) -> DataFrame:
        """Add the close and share count as of period end to ``periods`` (default: all periods)."""
        run_concurrently(self.landing.spark, self.stage, self.stage_prices)
        periods = self.periods() if periods is None else periods
        return feeds.with_quotes_from_series(periods, *self._stored_series)

    def records(self, latest_annual: bool = False) -> DataFrame:
        periods = (
            self.stage().periods().where(col("freq") == ANNUAL)
            if latest_annual
            else None
        )
        return feeds.with_computed_ratios(self.quoted(periods))

    def failed_downloads(self) -> DataFrame:
        return statements.failed_downloads(self.downloads(), self.scan("vendor_errors"))

    def failures(self, requested: DataFrame) -> DataFrame:
        failed = self.failed_downloads()
        return sharded_join(
            requested, failed, DOWNLOAD_KEY, requested.columns, counted=self.demand
        )

    def _parse_downloads(self) -> DataFrame:
        # Unlike pages, statement lines parse too fast to benefit from multiple readers per split.
        lines = self.to_parse("statement_lines", on_all_cores=self.demand is None)
        return statements.align_accounts(lines)


class KrMarket(Market):
    """Parses KR ratios from summary pages and fills missing values using chart payloads."""

    name = KR
    member_pages = "listing_pages"
    _stored_periods: DataFrame | None = None
    _stored_closes: DataFrame | None = None

    @cached_property
    def cache(self) -> DataFrame:
        """The fallback member lists."""
        return universe.clean_code_cache(self.landing.cached_codes())

    def runs(self) -> DataFrame:
        pages = self.landing.spread(self.member_pages)
        return universe.build_kr_runs(pages, self.cache, self.settings.min_listed)

    def names(self) -> DataFrame:
        """Extract company names from the profile pages."""
        return universe.extract_company_names(
            self.to_parse("profile_pages", on_all_cores=False)
        )

    def named_failures(self, members: DataFrame, runs: DataFrame) -> DataFrame:
        failed = materialize(self.failures(members))
        return universe.with_company_names(failed, runs, self.names(), self.demand)

    def stage(self) -> Self:
        if self._stored_periods is None:
            summary_tables = super().stage().downloads()
            chart_pages = self.scan("chart_pages")
            figures = summaries.get_valid_figures(
                repartition_small_scan(summary_tables), chart_pages
            )
            self._stored_periods = materialize(figures)
        return self

    def stage_prices(self) -> None:
        self._stored_closes = materialize(self.closes())

    def closes(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return month-end closes for all downloads, or at least those matching ``key_filter``."""
        if self._stored_closes is None:
            pages = self.to_parse("chart_pages", on_all_cores=False)
            return charts.month_end_closes(
                key_filter.thin(pages) if key_filter else pages
            )
        return self._stored_closes

    def periods(self) -> DataFrame:
        if self._stored_periods is None:
            return summaries.get_valid_figures(
                self.downloads(), self.scan("chart_pages")
            )
        return self._stored_periods

    def records(self, latest_annual: bool = False) -> DataFrame:
        figures, key_filter = self.periods(), None
        if latest_annual:
            latest = summaries.get_latest_annual_figures(figures)
            figures, n_keys = materialize_with_total(
                latest, count_if(summaries.needs_close())
            )
            key_filter = KeyFilter(
                figures.where(summaries.needs_close()).select(*DOWNLOAD_KEY), n_keys
            )
        return summaries.with_fallback_ratios(figures, self.closes(key_filter))

    def failed_downloads(self) -> DataFrame:
        return summaries.failed_downloads(self.downloads(), self.scan("chart_pages"))

    def failures(self, requested: DataFrame) -> DataFrame:
        chart_pages = self.scan("chart_pages")
        return summaries.find_failed_downloads(
            requested, self.downloads(), chart_pages, self.demand
        )

    def _parse_downloads(self) -> DataFrame:
        return summaries.extract_summary_tables(self.to_parse("summary_pages"))


class Markets:
    """Unions the tables of one or both markets, adding a ``market`` column."""

    def __init__(
        self,
        landing: Landing,
        settings: Settings = DEFAULTS,
        names: Sequence[str] = (US, KR),
        demand: KeyCounts | None = None,
    ):
        self.landing, self.settings = landing, settings
        market_classes = {US: UsMarket, KR: KrMarket}
        self.each = {
            name: market_classes[name](landing, settings, demand) for name in names
        }

    def latest_runs(self) -> DataFrame:
        """Return each index's latest run date without reading page contents."""
        runs = self._union(lambda market: self.landing.read(market.member_pages))
        return runs.groupBy(*INDEX_KEY).agg(F.max("run_date").alias("run_date"))

    def at_latest_runs(self) -> "Markets":
        """Return these markets restricted to run dates that are the latest for some index."""
        run_dates = [
            run_date
            for (run_date,) in self.latest_runs()
            .select("run_date")
            .distinct()
            .collect()
        ]
        return Markets(self.landing.on(run_dates), self.settings, list(self.each))

    def universe(
        self, select_runs: Callable[[Universe], Universe] = lambda runs: runs
    ) -> Universe:
        """Return the selected runs (default: all) and their members. Parses pages once, eagerly."""
        cache = self.each[KR].cache if KR in self.each else None
        selected = select_runs(
            Universe(self._union(lambda market: market.runs()), cache)
        )
        return Universe(materialize(selected.runs), cache)

    def stage(self) -> Universe:
        """Return the universe, materializing its members and all parsed downloads for reuse."""
        actions = [market.stage for market in self.each.values()]
        spark = self.landing.spark
        return run_concurrently(
            spark, lambda: self.universe().with_stored_members(), *actions
        )[0]

    def for_members(
        self, select_runs: Callable[[Universe], Universe] = lambda runs: runs
    ) -> tuple[Universe, "Markets"]:
        """Return the ``universe`` and these markets prefiltered to its members' downloads."""
        run_universe = self.universe(select_runs).with_stored_members()
        return run_universe, Markets(
            self.landing, self.settings, list(self.each), run_universe.demand
        )

    def stage_with_prices(self) -> None:
        """Parse and materialize the downloads and prices for reuse."""
        actions = [
            action
            for market in self.each.values()
            for action in (market.stage, market.stage_prices)
        ]
        run_concurrently(self.landing.spark, *actions)

    def periods(self) -> DataFrame:
        """Return the key of each ratio record, without computing ratios or reading prices."""
        return self._union(lambda market: market.periods().select(*PERIOD_KEY))

    def records(self, latest_annual: bool = False) -> DataFrame:
        """Union each market's ``Market.records``; ``record_no`` orders them within a download."""
        columns = [*PERIOD_KEY, "record_no", *RATIOS]
        return self._union(
            lambda market: market.records(latest_annual).select(*columns)
        )

    def fresh(self) -> DataFrame:
        """Return the five ratios per download and period label."""
        return build_fresh_rows(self.records())

    def failures(self, requested: DataFrame) -> DataFrame:
        """Return the rows of ``requested`` whose download failed, with the failure reason."""
        return self._union(
            lambda market: market.failures(_filter_by_market(market, requested))
        )

    def named_failures(self, run_universe: Universe) -> DataFrame:
        """Return the members whose download failed, with the reason and, for KR, company name."""

        def get_market_failures(market: Market) -> DataFrame:
            return market.named_failures(
                _filter_by_market(market, run_universe.members()), run_universe.runs
            )

        return self._union(get_market_failures)

    def _union(self, build_table: Callable[[Market], DataFrame]) -> DataFrame:
        builders = [partial(build_table, market) for market in self.each.values()]
        market_dfs = run_concurrently(self.landing.spark, *builders)
        return union_by_name(
            df.withColumn("market", lit(name))
            for name, df in zip(self.each, market_dfs)
        )


def _filter_by_market(market: Market, df: DataFrame) -> DataFrame:
    return df.where(col("market") == market.name)
