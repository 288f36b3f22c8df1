"""Jobs that fit models on the panels and publish the results."""

from pyspark.sql import DataFrame, SparkSession

from panelsmith.models import factors, loss_risk, styles
from panelsmith.models.imputation import impute_panels
from panelsmith.models.points import build_ranked_points
from panelsmith.operators.merge import merge_cells
from panelsmith.operators.splits import collect_ticker_splits
from panelsmith.plans.markets import UsMarket
from panelsmith.plans.panels import company_cells
from panelsmith.plans.runs import aligned_cells
from panelsmith.scratch import materialize
from panelsmith.settings import DEFAULTS, Settings
from panelsmith.sources.landing import Landing
from panelsmith.sources.releases import Output


def peer_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_path: str | None = None,
) -> DataFrame:
    """Cluster company-years into eight styles per market and return the cluster assignments.

    Publishes the centroids as ``centres``, and a ``convergence`` table that reports whether
    clustering converged for each market.
    """
    points = materialize(
        build_ranked_points(company_cells(spark, data_dir, stored_path))
    )
    model = styles.fit_styles(points)
    Output(spark, out_dir).publish(
        centres=styles.get_style_centroids(model),
        convergence=styles.check_convergence(points, model),
    )
    return styles.assign_styles(points, model)


def loss_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_path: str | None = None,
) -> DataFrame:
    """Publish a ``model`` predicting next-year losses, recent ``scores`` and holdout ``accuracy``."""
    examples = materialize(
        loss_risk.build_loss_examples(company_cells(spark, data_dir, stored_path))
    )
    with Output(spark, out_dir).new_release() as release:
        saved_model = release.write("model", loss_risk.train(examples))
        scores = release.write("scores", loss_risk.score(examples, saved_model))
        release.write("accuracy", loss_risk.evaluate_holdout(scores))
    return scores


def panel_gap_imputation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the refreshed panels as ``completed``, with missing values imputed and flagged.

    The result is written to a separate output, because an imputed value in the panel store would
    permanently prevent the actual value from being merged in.
    """
    panels = materialize(
        merge_cells(aligned_cells(spark, data_dir, stored_path, settings))
    )
    return Output(spark, out_dir).publish(completed=impute_panels(panels))


def us_factor_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the daily returns of the US market, size and value ``factors``."""
    returns = _compute_daily_returns(Landing(spark, data_dir), settings)
    return Output(spark, out_dir).publish(
        factors=factors.compute_factor_returns(returns)
    )


def us_factor_exposures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the daily ``factors`` and each US company's annual factor ``exposures``."""
    returns = _compute_daily_returns(Landing(spark, data_dir), settings)
    with Output(spark, out_dir).new_release() as release:
        factor_returns = release.write(
            "factors", factors.compute_factor_returns(returns)
        )
        return release.write(
            "exposures", factors.estimate_exposures(returns, factor_returns)
        )


def _compute_daily_returns(landing: Landing, settings: Settings) -> DataFrame:
    splits = collect_ticker_splits(landing.read("corporate_actions"), settings.as_of)
    return materialize(
        factors.compute_daily_returns(
            UsMarket(landing, settings).daily_valuation(), splits
        )
    )
