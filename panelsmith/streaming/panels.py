"""Company panels built from download streams. Each cell keeps its earliest non-null value by run."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from panelsmith.operators import feeds, statements, summaries
from panelsmith.operators.cells import unpivot_metrics, build_fresh_rows
from panelsmith.operators.charts import month_end_closes
from panelsmith.operators.skew import prefilter_by_keys
from panelsmith.scratch import materialize, materialized
from panelsmith.session import run_concurrently
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources.landing import SCHEMAS, repartition_small_scan
from panelsmith.sources.upserts import UpsertTable
from panelsmith.streaming.upserts import process_available_batches, collect_run_dates
from panelsmith.vocabulary import DOWNLOAD_KEY, KR, US

_CELL_KEY = ["ticker", "metric", "freq", "period_label"]
_CELL_FIELDS = "metric string, freq string, period_label string, cell_value double, filled_run_date date"


def _get_earliest_values(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*_CELL_KEY).agg(
        min_by("cell_value", "filled_run_date").alias("cell_value"),
        F.min("filled_run_date").alias("filled_run_date"),
    )


def _get_latest_batch_cells(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DOWNLOAD_KEY).agg(
        F.max("batch_id").alias("batch_id"), max_by("cells", "batch_id").alias("cells")
    )


KR_PANEL = UpsertTable(
    "kr_panel", f"ticker string, {_CELL_FIELDS}", _get_earliest_values
)
KR_FAILURES = UpsertTable(
    "kr_failures",
    "ticker string, run_date date, reason string, http_status int",
    DataFrame.distinct,
)
US_LINES = UpsertTable(
    "us_lines", SCHEMAS["statement_lines"], DataFrame.distinct, by_run_date=True
)
US_PANEL = UpsertTable(
    "us_panel",
    f"ticker string, run_date date, batch_id bigint, cells array<struct<{_CELL_FIELDS}>>",
    _get_latest_batch_cells,
)


def upsert_kr_panel(
    summary_pages: DataFrame, chart_pages: DataFrame, out_dir: str
) -> DataFrame:
    """Upsert the KR company panel and the table of failed downloads from streamed summary pages.

    ``chart_pages`` is a static table. Each page is a complete download, so batches only add values.
    """

    def apply_batch(pages: DataFrame, _: int) -> None:
        with materialized(
            summaries.extract_summary_tables(repartition_small_scan(pages))
        ) as tables:
            batch_keys = tables.select(*DOWNLOAD_KEY)
            run_date_charts = chart_pages.where(
                col("run_date").isin(collect_run_dates(batch_keys))
            )
            charts = prefilter_by_keys(run_date_charts, batch_keys)
            figures = summaries.get_valid_figures(tables, charts)
            ratios = summaries.with_fallback_ratios(figures, month_end_closes(charts))
            failures = summaries.find_failed_downloads(batch_keys, tables, charts)
            run_concurrently(
                pages.sparkSession,
                lambda: KR_PANEL.upsert(_build_dated_cells(ratios, KR), out_dir),
                lambda: KR_FAILURES.upsert(failures, out_dir),
            )

    process_available_batches(summary_pages, out_dir, apply_batch)
    return KR_PANEL.read(summary_pages.sparkSession, out_dir)


def upsert_us_panel(
    statement_lines: DataFrame,
    price_bars: DataFrame,
    share_counts: DataFrame,
    vendor_errors: DataFrame,
    out_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the US company panel from streamed statement lines. The other inputs are static.

    A late-arriving line can change which item a download uses, or invalidate the download, so
    values can be retracted. Lines are therefore stored by run date, and each batch recomputes the
    affected downloads and replaces their cells. The feeds are filtered and materialized once per
    job run.
    """

    @cache
    def get_filtered_feeds() -> list[DataFrame]:
        bars = feeds.get_recent_bars(price_bars, settings.as_of, settings.exchange_zone)
        counts = feeds.localize_share_counts(
            share_counts, settings.shares_start, settings.exchange_zone
        )
        return [
            materialize(
                feeds.filter_visible_at_midnight(feed, fields, settings.first_start)
            )
            for feed, fields in (
                (bars, feeds.BAR_FIELDS),
                (counts, feeds.SHARE_COUNT_FIELDS),
            )
        ]

    def apply_batch(lines: DataFrame, batch_id: int) -> None:
        batch_keys = US_LINES.upsert(lines, out_dir).select(*DOWNLOAD_KEY).distinct()
        stored_lines = prefilter_by_keys(
            US_LINES.read(spark, out_dir, collect_run_dates(batch_keys)), batch_keys
        )
        accounts = statements.filter_valid_accounts(
            statements.align_accounts(stored_lines), vendor_errors
        )
        with materialized(
            accounts.where(statements.is_after_cutoff(settings))
        ) as periods:
            observations = [
                prefilter_by_keys(feed, batch_keys.select("ticker"))
                for feed in get_filtered_feeds()
            ]
            periods_with_quotes = feeds.with_quotes(
                periods, *observations, settings.first_start
            )
            cells = _build_dated_cells(
                feeds.with_computed_ratios(periods_with_quotes), US
            )
            cell_struct = struct(
                *[name for name in cells.columns if name not in DOWNLOAD_KEY]
            )
            download_cells = cells.groupBy(*DOWNLOAD_KEY).agg(
                collect_list(cell_struct).alias("cells")
            )
            versioned_keys = batch_keys.withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            )
            US_PANEL.upsert(
                versioned_keys.join(download_cells, DOWNLOAD_KEY, "left"), out_dir
            )

    spark = statement_lines.sparkSession
    process_available_batches(
        statements.filter_measure_lines(statement_lines), out_dir, apply_batch
    )
    return _get_earliest_values(
        US_PANEL.read(spark, out_dir).select("ticker", inline("cells"))
    )


def _build_dated_cells(records: DataFrame, market: str) -> DataFrame:
    cells = unpivot_metrics(build_fresh_rows(records.withColumn("market", lit(market))))
    filled_date = when(col("cell_value").isNotNull(), col("run_date"))
    return cells.select(
        *_CELL_KEY, "run_date", "cell_value", filled_date.alias("filled_run_date")
    )
