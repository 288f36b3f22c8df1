"""Index member lists and download health metrics, built from streams of HTTP responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    max_by,
    octet_length,
)

from panelsmith.operators.frames import union_by_name
from panelsmith.operators.pages import is_successful_response
from panelsmith.operators.universe import Universe, build_us_runs
from panelsmith.sources.landing import repartition_small_scan
from panelsmith.sources.upserts import UpsertTable
from panelsmith.streaming.upserts import (
    process_available_batches,
    upsert_stream,
    collect_run_dates,
)

_FETCH_KEY = ["page_kind", "run_date"]
_COUNT_COLUMNS = [
    "n_requests",
    "n_no_answer",
    "n_client_errors",
    "n_server_errors",
    "n_empty",
]


def _get_latest_member_lists(member_lists: DataFrame) -> DataFrame:
    return member_lists.groupBy("index_id").agg(
        F.max("run_date").alias("run_date"),
        max_by("tickers", "run_date").alias("tickers"),
    )


def _get_max_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_FETCH_KEY).agg(
        *[F.max(name).alias(name) for name in _COUNT_COLUMNS]
    )


US_MEMBER_LISTS = UpsertTable(
    "member_lists",
    "index_id bigint, run_date date, tickers array<string>",
    _get_latest_member_lists,
)
REQUESTS = UpsertTable(
    "requests",
    "page_kind string, run_date date, target string, http_status int, is_empty boolean",
    DataFrame.distinct,
    by_run_date=True,
)
FETCH_HEALTH = UpsertTable(
    "fetch_health",
    "page_kind string, run_date date, "
    + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    _get_max_counts,
)


def upsert_us_members(symbol_pages: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the members of each US index from its latest non-empty run.

    Each member list is stored as a single row, so a newer page replaces the entire list.
    """

    def get_usable_runs(pages: DataFrame) -> DataFrame:
        return Universe(build_us_runs(repartition_small_scan(pages))).usable().runs

    member_lists = upsert_stream(
        US_MEMBER_LISTS, symbol_pages, out_dir, prepare=get_usable_runs
    )
    return member_lists.select(
        "index_id", explode("tickers").alias("ticker"), "run_date"
    )


def upsert_fetch_health(
    symbol_pages: DataFrame,
    listing_pages: DataFrame,
    profile_pages: DataFrame,
    summary_pages: DataFrame,
    chart_pages: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Upsert counts of requests, errors and empty responses per page kind and run date.

    A request ledger deduplicates redelivered pages. Each batch reads and recounts only its own run
    dates. Counts never decrease, so the maximum is always the current value.
    """

    def apply_batch(requests: DataFrame, _: int) -> None:
        run_dates = collect_run_dates(REQUESTS.upsert(requests, out_dir))
        stored_requests = REQUESTS.read(requests.sparkSession, out_dir, run_dates)
        FETCH_HEALTH.upsert(_count_outcomes(stored_requests), out_dir)

    streams = [
        _extract_requests("symbol", symbol_pages, "index_id"),
        _extract_requests("listing", listing_pages, "index_id", "page_no"),
        _extract_requests("profile", profile_pages, "ticker"),
        _extract_requests("summary", summary_pages, "ticker"),
        _extract_requests("chart", chart_pages, "ticker"),
    ]
    process_available_batches(union_by_name(streams), out_dir, apply_batch)
    return FETCH_HEALTH.read(symbol_pages.sparkSession, out_dir)


def _extract_requests(page_kind: str, pages: DataFrame, *target_cols: str) -> DataFrame:
    return pages.select(
        lit(page_kind).alias("page_kind"),
        "run_date",
        concat_ws("/", *target_cols).alias("target"),
        "http_status",
        (coalesce(octet_length("body"), lit(0)) == 0).alias("is_empty"),
    )


def _count_outcomes(requests: DataFrame) -> DataFrame:
    status = col("http_status")
    return requests.groupBy(*_FETCH_KEY).agg(
        count("*").alias("n_requests"),
        count_if(status.isNull()).alias("n_no_answer"),
        count_if(status.between(400, 499)).alias("n_client_errors"),
        count_if(status >= 500).alias("n_server_errors"),
        count_if(is_successful_response() & col("is_empty")).alias("n_empty"),
    )
