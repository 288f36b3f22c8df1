"""Validate approximate and model-based results against brute-force or held-out values."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from panelsmith.jobs import models
from panelsmith.models.imputation import impute_panels
from panelsmith.models.peers import find_nearest_peers
from panelsmith.models.points import build_ranked_points
from panelsmith.plans import panels, us
from panelsmith.sources.releases import Output
from tests.landed import bar, land_tables, sheet_cells
from tests.support import SqlModel, assert_rows, collect_sorted_rows

AXES = ["ROE", "ROA", "PBR", "PER"]


def make_ratio_cells(
    ratios: np.ndarray, market: str = "US", label: str = "2024"
) -> list[tuple]:
    cells = []
    for metric, values in zip(AXES, ratios.T.tolist()):
        rows = {f"T{i}": {label: value} for i, value in enumerate(values)}
        cells += sheet_cells(1, rows, metric, market=market)
    return cells


def related_ratios(count: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    roe = rng.normal(0.1, 0.1, count).round(3)
    pbr = np.exp(3 * roe + rng.normal(0, 0.3, count))
    return np.column_stack(
        [roe, roe * rng.uniform(0.1, 0.6, count), pbr, pbr / (roe + 1e-4)]
    )


def to_rank_coordinates(ratios: np.ndarray) -> np.ndarray:
    ranks = [np.searchsorted(np.sort(column), column) for column in ratios.T]
    return np.column_stack(ranks) / len(ratios)


@pytest.mark.parametrize("shape", ["related", "independent", "a third identical"])
def test_approx_nearest_peers_have_high_recall(spark, tmp_path, shape):
    ratios = related_ratios(3000)
    if shape == "independent":
        ratios = np.random.default_rng(6).random(ratios.shape)
    if shape == "a third identical":
        ratios[:1000] = ratios[0]
    points = build_ranked_points(
        panels.company_cells(
            spark, land_tables(tmp_path, stored_cells=make_ratio_cells(ratios))
        )
    )
    peers = collect_sorted_rows(
        find_nearest_peers(points, block_size=256),
        "ticker",
        "peer_no",
        "peer_ticker",
        "distance",
    )

    coords = to_rank_coordinates(ratios)
    distances = np.linalg.norm(coords[:, None] - coords[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    kth_distance = np.sort(distances, axis=1)[:, 4]
    assert (
        len({(ticker, peer) for ticker, _, peer, _ in peers})
        == len(peers)
        == 5 * len(ratios)
    )
    assert all(
        math.isclose(d, distances[int(ticker[1:]), int(peer[1:])])
        for ticker, _, peer, d in peers
    )
    assert all(a[3] <= b[3] for a, b in zip(peers, peers[1:]) if a[0] == b[0])
    assert (
        np.mean(
            [d <= kth_distance[int(ticker[1:])] + 1e-9 for ticker, _, _, d in peers]
        )
        > 0.93
    )


def test_small_groups_return_all_other_tickers_as_peers(spark, tmp_path):
    ratios = related_ratios(4)
    ratios[3, 0] = math.nan
    stored = make_ratio_cells(ratios) + make_ratio_cells(ratios[:1], "KR")
    stored += make_ratio_cells(ratios, label="TTM")
    peers = panels.approx_nearest_peers(
        spark, land_tables(tmp_path, stored_cells=stored)
    )
    expected = [(f"T{a}", f"T{b}") for a in range(3) for b in range(3) if a != b]
    assert collect_sorted_rows(peers, "ticker", "peer_ticker") == expected


def test_peer_clusters_are_compact_and_converge(spark, tmp_path):
    nearly_all_equal = np.repeat(
        np.maximum(np.arange(-2000.0, 110.0), 0)[:, None], 4, axis=1
    )
    ratios = {
        "US": related_ratios(800),
        "KR": nearly_all_equal,
        "XX": related_ratios(3),
    }
    stored = [
        cell for market in ratios for cell in make_ratio_cells(ratios[market], market)
    ]
    out = str(tmp_path / "out")
    result = models.peer_clusters(
        spark, land_tables(tmp_path, stored_cells=stored), out
    )
    assignments = {(m, t): (c, d) for m, _, t, c, d in collect_sorted_rows(result)}
    centroids = Output(spark, out).latest().read("centres")
    assert (
        Output(spark, out).latest().read("convergence").where("is_settled").count() == 3
    )
    assert [assignments["XX", f"T{i}"][1] for i in range(3)] == [0, 0, 0]

    for market in ("US", "KR"):
        coords = to_rank_coordinates(ratios[market])
        cluster_ids, distances = map(
            np.array, zip(*(assignments[market, f"T{n}"] for n in range(len(coords))))
        )
        assert set(cluster_ids) == set(range(8))
        means = np.array([coords[cluster_ids == i].mean(axis=0) for i in range(8)])
        distances_to_means = np.linalg.norm(coords[:, None] - means[None], axis=2)
        assert np.allclose(
            distances, distances_to_means[np.arange(len(coords)), cluster_ids]
        )
        assert np.mean(distances_to_means.argmin(axis=1) == cluster_ids) >= 0.95
        assert (distances**2).sum() <= 0.5 * ((coords - coords.mean(axis=0)) ** 2).sum()
        saved_centroids = collect_sorted_rows(
            centroids.where(centroids.market == market)
        )
        assert np.allclose([row[3:] for row in saved_centroids], means)


def roc_auc(labelled_scores: list[tuple[float, bool]]) -> float:
    positives = np.array([score for score, is_loss in labelled_scores if is_loss])[
        :, None
    ]
    negatives = np.array([score for score, is_loss in labelled_scores if not is_loss])
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def test_forecast_has_no_lookahead_bias(spark, tmp_path):
    rng = random.Random(4)
    history = {
        f"T{n}": {str(y): rng.gauss(n % 3 - 1, 1) for y in range(2020, 2024)}
        for n in range(60)
    }

    def run_forecast(future_value: float) -> list[tuple]:
        rows = {
            ticker: values | {"2024": future_value}
            for ticker, values in history.items()
        }
        data = land_tables(
            tmp_path / str(future_value),
            stored_cells=sheet_cells(1, rows) + sheet_cells(1, rows, "ROE"),
        )
        scores = models.loss_forecast(spark, data).where("period_label = '2023'")
        assert set(collect_sorted_rows(scores, "next_loss")) == {(future_value < 0,)}
        return scores.select("ticker", "p_loss")

    assert_rows(run_forecast(-5.0), collect_sorted_rows(run_forecast(0.0)))


def test_forecast_returns_probabilities_without_training_examples(spark, tmp_path):
    stored = sheet_cells(1, {"LOW": {"2024": -1e300}, "HIGH": {"2024": 0.3}}, "ROE")
    out = str(tmp_path / "out")
    scores = models.loss_forecast(
        spark, land_tables(tmp_path, stored_cells=stored), out
    )
    p_loss = dict(collect_sorted_rows(scores, "ticker", "p_loss"))
    assert 0 < p_loss["HIGH"] < p_loss["LOW"] < 1
    assert collect_sorted_rows(
        Output(spark, out).latest().read("model"), "is_trained"
    ) == [(False,)]


def test_forecast_trains_on_one_example_per_class(spark, tmp_path):
    stored = sheet_cells(
        1, {"A": {"2020": 0.3, "2024": 0.3}, "B": {"2020": 0, "2024": 0}}, "ROE"
    )
    stored += sheet_cells(1, {"A": {"2021": -1}, "B": {"2021": 1}})
    out = str(tmp_path / "out")
    scores = models.loss_forecast(
        spark, land_tables(tmp_path, stored_cells=stored), out
    )
    p_loss = dict(collect_sorted_rows(scores, "ticker", "p_loss"))
    assert p_loss["A"] > p_loss["B"]
    assert collect_sorted_rows(
        Output(spark, out).latest().read("model"), "is_trained"
    ) == [(True,)]


def test_imputation_uses_best_available_method(spark):
    stored = [
        *sheet_cells(
            1,
            {
                "A": {
                    "2021": 1,
                    "2022": None,
                    "2023": None,
                    "2024": 7,
                    "2025": None,
                    "TTM": None,
                }
            },
        ),
        *sheet_cells(1, {"A": {"2023": 10, "2024": 20}}, "ROE"),
        *sheet_cells(2, {"A": {"2025": 9}, "NEW": {"2025": None}}),
    ]
    schema = (
        "market string, index_id bigint, metric string, freq string, ticker string, "
        "period_label string, cell_value double"
    )
    cells = [(*cell[1:-1], cell[-1] and float(cell[-1])) for cell in stored]
    imputed = impute_panels(spark.createDataFrame(cells, schema)).where(
        "metric = 'EPS'"
    )
    assert_rows(
        imputed.drop("market", "metric", "freq"),
        [
            (1, "A", "2021", 1, False, "observed"),
            (1, "A", "2022", 3, True, "own_history"),
            (1, "A", "2023", 3.5, True, "related_ratios"),
            (1, "A", "2024", 7, False, "observed"),
            (1, "A", "2025", 9, True, "other_index"),
            (1, "A", "TTM", None, False, None),
            (2, "A", "2025", 9, False, "observed"),
            (2, "NEW", "2025", 9, True, "peer_median"),
        ],
    )


def test_imputation_preserves_refreshed_cells_and_fills_most_nulls(spark, data_root):
    data_dir = data_root / "sf0.01"
    imputed = models.panel_gap_imputation(spark, str(data_dir))
    refreshed = SqlModel(data_dir).query(
        "SELECT * EXCLUDE (stored_value, fresh_value) FROM merge_workings"
    )
    without_estimates = imputed.selectExpr(
        *imputed.columns[:6], "if(is_estimate, NULL, cell_value)"
    )
    assert_rows(without_estimates, collect_sorted_rows(refreshed))
    null_count = imputed.where("cell_value IS NULL").count()
    assert null_count < imputed.where("is_estimate").count() / 5


def test_imputation_method_priority_matches_holdout_accuracy(spark, data_root):
    backtest = panels.imputation_backtest(spark, str(data_root / "sf0.1"))
    errors = defaultdict(dict)
    for market, metric, method, error in collect_sorted_rows(
        backtest, "market", "metric", "method", "median_error"
    ):
        errors[market, metric][method] = error
    assert len(errors) == 10
    for error in errors.values():
        assert error["related_ratios"] < error["own_history"] < error["peer_median"]


def test_backtest_recovers_proportional_ratios_exactly(spark, tmp_path):
    rng = random.Random(9)
    roe = {
        f"T{n}": {str(y): rng.uniform(-1, 1) for y in range(2015, 2025)}
        for n in range(20)
    }
    roa = {
        ticker: {y: value / 4 for y, value in row.items()}
        for ticker, row in roe.items()
    }
    edge_cases = {None: {"2020": 1}, "ZERO": {"2020": 0, "2021": math.nan, "TTM": 1}}
    data = land_tables(
        tmp_path,
        stored_cells=sheet_cells(1, roe | edge_cases, "ROE")
        + sheet_cells(1, roa | edge_cases, "ROA"),
    )
    errors = collect_sorted_rows(
        panels.imputation_backtest(spark, data), "method", "median_error"
    )
    assert len(errors) == 6
    assert all(
        (error < 1e-12) == (method == "related_ratios") for method, error in errors
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    values = sorted(np.random.default_rng(8).standard_cauchy(20_000).tolist())
    rows = {f"T{i}": {"many": value} for i, value in enumerate(values)}
    data = land_tables(
        tmp_path,
        stored_cells=sheet_cells(1, rows)
        + sheet_cells(1, {"A": {"one": 0, "none": None}}),
    )
    large_group, singleton_group = collect_sorted_rows(
        panels.approx_ratio_quantiles(spark, data).drop("market", "metric", "freq")
    )
    assert singleton_group == ("one", 1, 0, 0, 0, 0, 0)
    assert large_group[1] == len(values)
    for probability, estimate in zip([0.05, 0.25, 0.5, 0.75, 0.95], large_group[2:]):
        assert abs(values.index(estimate) / len(values) - probability) < 0.005


def test_price_coverage_is_close_to_exact_counts(spark, data_root):
    data_dir = data_root / "sf0.1"
    exact_counts = SqlModel(data_dir).query("""
        SELECT span, count(*), count(DISTINCT ticker), count(DISTINCT (ticker, local_ts::DATE))
        FROM (
            SELECT *, unnest([strftime(local_ts, '%Y-%m'), strftime(local_ts, '%Y'), 'all']) AS span
            FROM bars_in_exchange_time WHERE close_px IS NOT NULL
        )
        GROUP BY span
        """)
    estimates = collect_sorted_rows(us.approx_price_coverage(spark, str(data_dir)))
    for estimate, expected in zip(
        estimates, collect_sorted_rows(exact_counts), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_price_coverage_counts_local_dates_with_a_close_price(spark, tmp_path):
    late_bar = bar("", "2024-12-31 23:00", 0.0)
    bars = [
        late_bar,
        late_bar,
        bar("", "2024-12-30", 1.0),
        bar("B", "2024-12-30", math.nan),
    ]
    coverage = us.approx_price_coverage(spark, land_tables(tmp_path, price_bars=bars))
    assert collect_sorted_rows(coverage) == [
        (span, 3, 1, 2) for span in ("2024", "2024-12", "all")
    ]
