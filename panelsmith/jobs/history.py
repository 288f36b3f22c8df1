"""Jobs that track history across runs: membership, former members' values and download failures."""

from pyspark.sql import DataFrame, SparkSession

from panelsmith.operators.cells import clean_cells
from panelsmith.operators.membership import spells
from panelsmith.operators.merge import find_departed_cells
from panelsmith.operators.point_in_time import get_point_in_time_cells
from panelsmith.operators.run_health import get_download_attempts, find_ongoing_failures
from panelsmith.operators.universe import Universe
from panelsmith.plans.markets import Markets
from panelsmith.scratch import materialize
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources.landing import Landing
from panelsmith.sources.panel_store import read_stored_cells
from panelsmith.sources.releases import Output
from panelsmith.vocabulary import RUN_KEY

_MEMBERS_SCHEMA = "market string, index_id bigint, run_date date, ticker string"
ARCHIVE_SCHEMA = (
    "market string, index_id bigint, metric string, freq string, ticker string, "
    "period_label string, run_date date, cell_value double"
)


def membership_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish index membership intervals (``spells``) to avoid survivorship bias in past universes.

    Each release appends the ``members`` of unprocessed runs to a log, and the intervals are
    recomputed from the full log. Old pages can therefore be purged, and late-arriving runs are
    ordered correctly.
    """
    output = Output(spark, out_dir)
    logged_members = output.history("members", _MEMBERS_SCHEMA)
    universe = Markets(Landing(spark, data_dir), settings).universe()
    new_runs = universe.usable().runs.join(
        logged_members.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti"
    )
    if output.releases() and new_runs.isEmpty():
        return output.latest().read("spells")
    with output.new_release() as release:
        new_members = release.write(
            "members", Universe(new_runs, universe.cache).members()
        )
        return release.write("spells", spells(logged_members.unionByName(new_members)))


def departed_history_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Archive and return the stored values that the next refresh will drop.

    Each release contains only the ``departed`` rows not yet archived, so the full archive is the
    union of all releases.
    """
    landing = Landing(spark, data_dir)
    output = Output(spark, out_dir)
    stored = clean_cells(read_stored_cells(landing, stored_path))
    departed = materialize(
        find_departed_cells(stored, Markets(landing, settings).universe().latest())
    )
    archived = output.history("departed", ARCHIVE_SCHEMA)
    output.publish(departed=departed.join(archived, departed.columns, "left_anti"))
    return departed


def point_in_time_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each run's ``panels`` as of its run date, partitioned by market and run date.

    Backtests on these panels avoid look-ahead bias from later restatements and survivorship bias
    from using only current members.
    """
    markets = Markets(Landing(spark, data_dir), settings)
    as_of_cells = get_point_in_time_cells(markets.stage().members(), markets.fresh())
    with Output(spark, out_dir).new_release() as release:
        return release.write("panels", as_of_cells, ["market", "run_date"])


def refetch_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a ``worklist`` of still-failing tickers, with failure start date and index count."""
    markets = Markets(Landing(spark, data_dir), settings)
    attempts = materialize(get_download_attempts(markets.stage().members()))
    worklist = find_ongoing_failures(attempts, markets.failures(attempts))
    return Output(spark, out_dir).publish(worklist=worklist)
