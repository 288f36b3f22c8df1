"""Index membership derived from US member pages, KR listings and the KR code cache."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    get,
    lit,
    min_by,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    row_number,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from panelsmith.functions import grids
from panelsmith.functions.text import kr_key, strip, us_symbol
from panelsmith.operators.pages import (
    is_successful_response,
    with_links,
    with_tables,
    with_title,
)
from panelsmith.operators.skew import KeyCounts, salted_join, sharded_join
from panelsmith.scratch import materialize
from panelsmith.session import run_concurrently
from panelsmith.vocabulary import DOWNLOAD_KEY, INDEX_KEY, KR, RUN_KEY, US

# Member page layout: US column headings; KR cell class, link pattern and page limit.
SYMBOL_HEADING = "Symbol"
SECTOR_HEADING = "Sector"
LISTING_CELL_CLASS = "ctg"
LISTING_CODE_PATTERN = "code=([0-9]{6})"
LAST_LISTING_PAGE = 20

UNKNOWN_SECTOR = "Unknown"


@dataclass(frozen=True)
class Universe:
    """A set of index runs and the code cache that some of them use as a fallback.

    Each run is one row with the ``tickers`` listed on its pages, ``uses_cache``, ``n_members``, and
    an ``abort_cause`` that is null unless the run was aborted. Runs are filtered and ordered before
    being exploded into members, so a very large index does not skew those joins and windows.
    """

    runs: DataFrame
    cache: DataFrame | None = None
    stored_members: DataFrame | None = None
    demand: KeyCounts | None = None

    def with_stored_members(self) -> "Universe":
        """Return a copy with its members materialized, for jobs that read them repeatedly.

        Also sets ``demand`` to the number of member rows per download key.
        """
        members = self.members("n_members")
        materialized_members, key_counts = run_concurrently(
            members.sparkSession,
            lambda: materialize(members),
            lambda: KeyCounts.of(members, DOWNLOAD_KEY),
        )
        return replace(self, stored_members=materialized_members, demand=key_counts)

    def where(self, condition: Column) -> "Universe":
        """Filter runs by a condition."""
        return Universe(self.runs.where(condition), self.cache)

    def of_indexes(self, condition: Column) -> "Universe":
        """Filter runs and materialized members by a condition on ``market`` and ``index_id``."""
        members = self.stored_members and self.stored_members.where(condition)
        return replace(self, runs=self.runs.where(condition), stored_members=members)

    def usable(self) -> "Universe":
        """Return the runs that have members, which excludes aborted runs."""
        return replace(self, runs=self.runs.where(col("n_members") > 0))

    def latest(self) -> "Universe":
        """Return the latest run of each index."""
        return self._by_age(col("age") == 1)

    def before_latest(self) -> "Universe":
        """Return all runs except the latest of each index."""
        return self._by_age(col("age") > 1)

    def current(self) -> "Universe":
        """Return the latest non-empty run of each index."""
        return self.usable().latest()

    def last_applied(self) -> DataFrame:
        """Return the ``run_date`` and ``n_members`` of each index's latest non-empty run."""
        latest_run = F.max(struct("run_date", "n_members")).alias("last")
        return (
            self.usable()
            .runs.groupBy(*INDEX_KEY)
            .agg(latest_run)
            .select(*INDEX_KEY, "last.*")
        )

    def aborted(self) -> DataFrame:
        """Return the aborted runs with their cause and the page that triggered the abort."""
        aborted_runs = self.runs.where(col("abort_cause").isNotNull())
        return aborted_runs.select(*RUN_KEY, "abort_cause", "http_status", "page_no")

    def members(self, *run_columns: str) -> DataFrame:
        """Return one row per run and member ``ticker``, including the given ``run_columns``."""
        if self.stored_members and set(run_columns) <= set(self.stored_members.columns):
            return self.stored_members.select(*RUN_KEY, "ticker", *run_columns)
        listed_runs = self.runs.where(~col("uses_cache"))
        members = listed_runs.select(
            *RUN_KEY, explode("tickers").alias("ticker"), *run_columns
        )
        if self.cache is None:
            return members
        cached_members = salted_join(
            self.cache, self.runs.where("uses_cache"), ["index_id"], "ticker"
        )
        return members.unionByName(
            cached_members.select(*RUN_KEY, "ticker", *run_columns)
        )

    def _by_age(self, condition: Column) -> "Universe":
        latest_first = Window.partitionBy(*INDEX_KEY).orderBy(desc("run_date"))
        ranked = self.runs.withColumn("age", row_number().over(latest_first))
        return Universe(ranked.where(condition).drop("age"), self.cache)


def build_us_runs(symbol_pages: DataFrame) -> DataFrame:
    """Build one row per US run. A failed request or a missing symbol column aborts the run."""
    abort_cause = (
        when(~is_successful_response(), "request_failed")
        .when(col("table").isNull(), "no_table")
        .when(col("symbols").isNull(), "no_symbol_column")
    )
    tickers = array_distinct(array_remove(coalesce("symbols", array()), ""))
    runs = _parse_member_tables(symbol_pages).select(
        "index_id",
        "run_date",
        "http_status",
        abort_cause.alias("abort_cause"),
        tickers.alias("tickers"),
    )
    return runs.dropDuplicates(["index_id", "run_date"]).withColumns(
        {
            "market": lit(US),
            "page_no": lit(None).cast("int"),
            "n_members": size("tickers").cast("bigint"),
            "uses_cache": lit(False),
        }
    )


def extract_us_sectors(symbol_pages: DataFrame) -> DataFrame:
    """Return each US member's most common ``sector`` across indexes, per run date."""
    pages = _parse_member_tables(symbol_pages).withColumn(
        "sectors", _column_by_heading(SECTOR_HEADING)
    )
    rows = pages.select("*", posexplode_outer("symbols").alias("row_no", "ticker"))
    sectors_per_index = (
        rows.where(col("ticker") != "")
        .groupBy("index_id", *DOWNLOAD_KEY)
        .agg(
            min_by(nullif(get("sectors", "row_no"), lit("")), "row_no").alias("sector")
        )
    )
    sector_counts = sectors_per_index.groupBy(*DOWNLOAD_KEY, "sector").agg(
        count("sector").alias("n_votes")
    )
    top_sector = min_by("sector", struct(-col("n_votes"), "sector"))
    return sector_counts.groupBy(*DOWNLOAD_KEY).agg(
        coalesce(top_sector, lit(UNKNOWN_SECTOR)).alias("sector")
    )


def extract_listing_links(listing_pages: DataFrame) -> DataFrame:
    """Add each listing page's total ``n_links`` and the ``links`` that contain a ticker code."""

    def parse_link(link: Column) -> Column:
        return struct(
            regexp_extract(link["href"], LISTING_CODE_PATTERN, 1).alias("ticker"),
            col("page_no"),
            F.replace(link["text"], lit(" ")).alias("company_name"),
        )

    ticker_links = F.filter(
        transform("links", parse_link), lambda link: link["ticker"] != ""
    )
    pages = with_links(listing_pages, LISTING_CELL_CLASS)
    return pages.withColumns({"n_links": size("links"), "links": ticker_links})


def build_kr_listings(listing_pages: DataFrame) -> DataFrame:
    """Build one row per KR run, collecting ``links`` up to the first page that has none.

    A failed request also has no links, and aborts the run if pagination stops there. ``page_no``
    and ``http_status`` refer to the page where pagination stopped.
    """
    page = struct("page_no", "http_status", "n_links", "links")
    in_range = col("page_no").between(1, LAST_LISTING_PAGE)
    # Skip parsing out-of-range pages, but keep their rows so their runs still appear in the output.
    pages = extract_listing_links(
        listing_pages.withColumn("body", when(in_range, col("body")))
    )
    runs = pages.groupBy("index_id", "run_date").agg(
        sort_array(collect_set(when(in_range, page))).alias("pages")
    )
    first_empty_page = get(F.filter("pages", lambda page: page["n_links"] == 0), 0)
    runs = runs.withColumns(
        {
            "page_no": first_empty_page["page_no"],
            "http_status": first_empty_page["http_status"],
        }
    )

    is_aborted = col("page_no").isNotNull() & ~is_successful_response()
    stop_page_no = coalesce("page_no", lit(LAST_LISTING_PAGE + 1))
    pages_read = F.filter(
        "pages", lambda page: ~is_aborted & (page["page_no"] < stop_page_no)
    )
    return runs.select(
        "index_id",
        "run_date",
        when(is_aborted, "request_failed").alias("abort_cause"),
        "http_status",
        "page_no",
        pages_read["page_no"].alias("pages_read"),
        flatten(pages_read["links"]).alias("links"),
    )


def extract_listed_members(listings: DataFrame) -> DataFrame:
    """Return one row per KR run and ticker, with the page and company name of its first link."""
    links = listings.select(
        "index_id", "run_date", posexplode("links").alias("position", "link")
    )
    first_links = links.groupBy("index_id", "run_date", "link.ticker").agg(
        min_by("link", "position").alias("link")
    )
    return first_links.select("index_id", "run_date", "link.*")


def clean_code_cache(cached_codes: DataFrame) -> DataFrame:
    """Normalize and deduplicate the tickers in each index's fallback list, dropping blanks."""
    codes = cached_codes.select("index_id", kr_key(col("code")).alias("ticker"))
    return codes.where(col("ticker") != "").distinct()


def build_kr_runs(
    listing_pages: DataFrame, cache: DataFrame, min_listed: int
) -> DataFrame:
    """Build one row per KR run. A listing that looks truncated falls back to the index's cache, if any."""
    cache_sizes = cache.groupBy("index_id").agg(count("*").alias("n_cached"))
    listings = build_kr_listings(listing_pages).withColumn(
        "tickers", array_distinct("links.ticker")
    )
    n_listed = size("tickers").cast("bigint")
    uses_cache = (
        col("abort_cause").isNull()
        & (n_listed < min_listed)
        & col("n_cached").isNotNull()
    )
    return listings.join(cache_sizes, "index_id", "left").withColumns(
        {
            "market": lit(KR),
            "uses_cache": uses_cache,
            "n_members": when(uses_cache, col("n_cached")).otherwise(n_listed),
        }
    )


def extract_company_names(profile_pages: DataFrame) -> DataFrame:
    """Extract ``company_name`` from before the colon in each successfully fetched page's title."""
    pages = with_title(profile_pages.where(is_successful_response()))
    name = strip(substring_index("title", ":", 1))
    return pages.select(*DOWNLOAD_KEY, name.alias("company_name")).distinct()


def with_company_names(
    members: DataFrame,
    listings: DataFrame,
    profile_names: DataFrame,
    key_counts: KeyCounts | None = None,
) -> DataFrame:
    """Add each KR member's listed ``company_name``, falling back to the profile page if blank."""
    listed_members = extract_listed_members(listings).withColumnRenamed(
        "company_name", "listed_name"
    )
    joined = sharded_join(
        members, profile_names, DOWNLOAD_KEY, ["index_id"], "left", key_counts
    )
    joined = joined.join(listed_members, ["index_id", *DOWNLOAD_KEY], "left")
    name = coalesce(nullif("listed_name", lit("")), "company_name", "listed_name")
    return joined.select(*members.columns, name.alias("company_name"))


def _parse_member_tables(symbol_pages: DataFrame) -> DataFrame:
    """Add each page's first ``table`` and the normalized ``symbols`` from its rows."""
    pages = (
        with_tables(symbol_pages).withColumn("table", get("tables", 0)).drop("tables")
    )
    return pages.withColumn(
        "symbols", transform(_column_by_heading(SYMBOL_HEADING), us_symbol)
    )


def _column_by_heading(heading: str) -> Column:
    """Return the body texts of the leftmost ``table`` column with this top-row heading, or null."""
    table = col("table")
    header_cells = when(table["n_head"] > 0, grids.get_row_cells(table, 0))
    matching_col_nos = F.filter(header_cells, lambda cell: cell["text"] == heading)[
        "start"
    ]
    leftmost = F.slice(sort_array(matching_col_nos), 1, 1)
    return get(
        transform(leftmost, lambda col_no: grids.get_body_texts(table, col_no)), 0
    )
