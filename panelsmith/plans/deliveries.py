"""The batch of runs that a job applies, with their members and those members' downloads."""

from collections.abc import Callable
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.operators.merge import join_fresh_to_members
from panelsmith.operators.run_health import compute_run_counts
from panelsmith.operators.universe import Universe
from panelsmith.plans.markets import Markets
from panelsmith.scratch import materialize
from panelsmith.settings import Settings
from panelsmith.sources.landing import Landing
from panelsmith.sources.releases import Release


class RefreshBatch:
    """The selected runs of the given markets, with their members and downloads, each computed once.

    Members are resolved first so that downloads of non-member companies are never parsed.
    """

    def __init__(self, markets: Markets, select_runs: Callable[[Universe], Universe]):
        self.universe, self.markets = markets.for_members(select_runs)
        self.markets.stage_with_prices()

    @classmethod
    def latest(cls, landing: Landing, settings: Settings) -> Self:
        """Create a batch from the latest run of every index in both markets."""
        return cls(Markets(landing, settings).at_latest_runs(), Universe.latest)

    @cached_property
    def fresh(self) -> DataFrame:
        """The five ratios for each member download and period label."""
        return self.markets.fresh()

    def offered(self) -> DataFrame:
        """Join the ``fresh`` ratios to the members of each run."""
        return join_fresh_to_members(
            self.universe.members(), self.fresh, self.universe.demand
        )

    def store_fresh(self) -> None:
        """Materialize the ratios, for jobs that merge them in multiple passes."""
        self.fresh = materialize(self.fresh)

    def report(self, release: Release, universe: Universe) -> None:
        """Write the ``failures`` and ``runs`` tables for all or a subset of the selected runs."""
        failures = release.write("failures", self.markets.named_failures(universe))
        run_counts = compute_run_counts(universe, self.markets.periods(), failures)
        count_columns = ["n_members", "n_annual", "n_quarterly", "n_failed"]
        release.write(
            "runs", run_counts, **{name: F.sum(name) for name in count_columns}
        )
        release.verify(
            "failures", release.count("failures"), release.count("runs", "n_failed")
        )
