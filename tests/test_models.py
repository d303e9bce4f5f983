"""Tests for fitted models against NumPy reference implementations, held-out labels and injected signals."""

import json
import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from barwright import schemas
from barwright.functions.clock import to_instant
from barwright.models.anomalies import anomaly_scores
from barwright.models.motifs import QUARTILES, recurring_patterns
from barwright.models.range_forecast import RangeModel, build_forecast_examples
from barwright.models.regimes import FEATURE_COLUMNS, RegimeModel, build_daily_features
from barwright.models.volatility import fit_volatility
from barwright.queries import learning
from barwright.schemas import BAR_KEY
from barwright.session import overridden
from tests.support import (
    assert_has_rows,
    assert_same_tables,
    group_by_series,
    closed_above_zero,
    make_flat_bars,
    make_df,
    get_physical_plan,
    random_walk,
    range_in_percent,
    read_records,
    records,
    make_consecutive_bars,
    collect_tuples,
)


def read_daily_bars(data_dir, predicate):
    bars_by_series = group_by_series(
        read_records(data_dir, "ohlc"),
        lambda bar: bar["timeframe"] == "1D" and predicate(bar),
    )
    return {symbol: history for (symbol, _), history in bars_by_series.items()}


def test_range_forecast_matches_ordinary_least_squares(spark, data_dir, tmp_path):
    examples = []
    for symbol, history in read_daily_bars(
        data_dir, lambda bar: (range_in_percent(bar) or 0) > 0
    ).items():
        y = np.log([range_in_percent(bar) for bar in history])
        for i in range(20, len(y)):
            examples.append(
                (
                    symbol,
                    history[i]["ts"],
                    y[i],
                    [1, y[i - 1], y[i - 5 : i].mean(), y[i - 20 : i].mean()],
                )
            )
    train_set = [
        example for example in examples if example[1] < to_instant("2025-01-01")
    ]
    test_set = [
        example for example in examples if example[1] >= to_instant("2025-01-01")
    ]
    weights = np.linalg.lstsq(
        [example[3] for example in train_set], [example[2] for example in train_set]
    )[0]

    expected = [
        (symbol, ts, math.exp(y), math.exp(weights @ features))
        for symbol, ts, y, features in test_set
    ]
    assert_has_rows(learning.range_forecast(spark, data_dir, tmp_path), expected)
    saved_model = RangeModel.load(spark, tmp_path / "range_model.json")
    assert [saved_model.intercept, *saved_model.slopes.values()] == pytest.approx(
        weights
    )
    rmse = math.sqrt(
        np.mean([(y - weights @ features) ** 2 for _, _, y, features in test_set])
    )
    report = json.loads((tmp_path / "range_forecast_report.json").read_text())
    assert report == {"later_log_range_rmse": pytest.approx(rmse)}


@pytest.mark.parametrize(
    "widths", [[1.1] * 80, [1, 2] * 40, [1, 2, 3, 5] * 5 + [8, 13]]
)
def test_range_model_fit_returns_none_for_rank_deficient_input(spark, widths):
    bars = make_df(
        spark,
        schemas.BARS,
        make_consecutive_bars([(1, 100 + width, 100, 1, 1) for width in widths]),
    )
    assert RangeModel.fit(build_forecast_examples(bars)) is None


def garch_loss(returns, alpha, beta):
    """Return the mean GARCH(1,1) loss and final variance. ``alpha`` and ``beta`` may be scalars or arrays."""
    long_run_variance = np.mean(returns**2)
    variance, loss = long_run_variance, 0
    for value in returns:
        loss = loss + np.log(variance) + value**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return loss / len(returns), variance


def test_volatility_model_minimises_loss_over_parameter_grid(spark, data_dir):
    returns = {}
    for symbol, history in read_daily_bars(data_dir, closed_above_zero).items():
        closes = np.array([float(bar["close"]) for bar in history])
        if len(closes) > 100:
            returns[symbol] = np.diff(closes) / closes[:-1] * 100
    alphas, betas = (
        np.array([(a, b) for a in range(50) for b in range(50 - a)]).T * 0.02
    )

    fits = records(learning.volatility_model(spark, data_dir))
    assert sorted(fit["symbol"] for fit in fits) == sorted(returns)
    for fit in fits:
        symbol_returns = returns[fit["symbol"]]
        loss, variance = garch_loss(symbol_returns, fit["alpha"], fit["beta"])
        assert fit["return_count"] == len(symbol_returns)
        assert 0 <= fit["alpha"] <= fit["alpha"] + fit["beta"] <= 0.999
        assert [fit["loss"], fit["next_volatility"]] == pytest.approx(
            [loss, math.sqrt(variance)], rel=1e-8
        )
        assert loss == pytest.approx(
            garch_loss(symbol_returns, alphas, betas)[0].min(), rel=1e-8
        )


def test_fit_volatility_skips_short_and_constant_series(spark):
    closes = {
        "STILL": [5] * 150,
        "SHORT": random_walk(1, 100),
        "ENOUGH": random_walk(2, 101),
    }
    bars = make_df(
        spark,
        schemas.BARS,
        [
            row
            for symbol, prices in closes.items()
            for row in make_flat_bars(prices, symbol)
        ],
    )
    assert collect_tuples(fit_volatility(bars), "symbol", "return_count") == [
        ("ENOUGH", 100)
    ]


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def assert_well_clustered(assignments):
    points = np.array([[row[name] for name in FEATURE_COLUMNS] for row in assignments])
    regimes = np.array([row["regime"] for row in assignments])
    assert set(regimes) == set(range(6))
    distances = squared_distances(
        points, np.array([points[regimes == k].mean(axis=0) for k in range(6)])
    )
    assert np.mean(distances.argmin(axis=1) == regimes) >= 0.95

    rng, costs = np.random.default_rng(0), []
    for _ in range(15):
        centroids = rng.choice(points, 6, replace=False)
        for _ in range(30):
            nearest = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[nearest == k].mean(axis=0) for k in set(nearest)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    assert distances[np.arange(len(points)), regimes].sum() <= 1.25 * min(costs)


def test_regime_clustering_cost_is_close_to_best_kmeans_restart(
    spark, data_dir, tmp_path
):
    def is_valid_bar(bar):
        body_prices = [bar["open"], bar["close"]]
        has_range = (range_in_percent(bar) or 0) > 0
        return (
            has_range
            and None not in body_prices
            and all(bar["low"] <= price <= bar["high"] for price in body_prices)
        )

    def build_feature_row(bar):
        levels = [
            (bar[name] - bar["low"]) / (bar["high"] - bar["low"])
            for name in ("open", "close")
        ]
        return bar["symbol"], bar["ts"], *levels, math.log(range_in_percent(bar))

    regimes_df = learning.trading_day_regimes(spark, data_dir, tmp_path)
    assert_has_rows(
        regimes_df.drop("regime"),
        [
            build_feature_row(bar)
            for history in read_daily_bars(data_dir, is_valid_bar).values()
            for bar in history
        ],
    )
    assert_well_clustered(records(regimes_df))
    assert len(RegimeModel.load(spark, tmp_path / "regime_centres.json").centres) == 6


def test_low_variance_features_still_produce_six_regimes(spark):
    jitter = np.random.default_rng(1).uniform(0, 0.1, (300, 3))
    bars = make_df(
        spark,
        schemas.BARS,
        make_consecutive_bars(
            [(102.1 + a, 110 + b, 100, 107.1 + c, 1) for a, b, c in jitter]
        ),
    )
    features_df = build_daily_features(bars)
    assert_well_clustered(records(RegimeModel.fit(features_df).assign(features_df)))


def test_regime_model_logs_non_convergence(spark, monkeypatch, caplog):
    monkeypatch.setattr("barwright.models.regimes._STEPS", 1)
    prices = np.random.default_rng(2).uniform(101, 109, (100, 2))
    bars = make_df(
        spark,
        schemas.BARS,
        make_consecutive_bars([(open_, 110, 100, close, 1) for open_, close in prices]),
    )
    RegimeModel.fit(build_daily_features(bars), attempts=1)
    assert "had not converged after 1 iterations" in caplog.text


@pytest.mark.usefixtures("finely_split")
def test_only_injected_anomalies_are_flagged(spark):
    rng = np.random.default_rng(4)
    closes = np.array(random_walk(4, 600, step=0.002))
    # A permanent level shift must not be flagged as an anomaly.
    closes[400:] *= 1.5
    values = [
        [c, c * (1 + rng.uniform(0, 0.003)), c * 0.999, c, int(rng.integers(50, 150))]
        for c in closes
    ]
    values[100][:4] = [price * 10 for price in values[100][:4]]
    values[200][1] *= 1.3
    values[300][4] *= 1_000
    values[500][1] = 1
    rows = make_consecutive_bars(values, timeframe="1m")
    volatile_rows = make_flat_bars(random_walk(5, 300, step=0.2), "WILD", "1m")

    scores = anomaly_scores(
        make_df(
            spark,
            schemas.BARS,
            rows + volatile_rows + make_flat_bars([1, 100, 1], "SHORT"),
        )
    )
    assert scores.count() == 599 + 300 + 3
    assert_has_rows(
        scores.filter("suspect").select("symbol", "ts", "reason"),
        [
            ("AAA", rows[100][0], "spike"),
            ("AAA", rows[200][0], "range"),
            ("AAA", rows[300][0], "volume"),
        ],
    )


def test_every_valid_bar_has_finite_anomaly_score(spark, data_dir):
    def is_valid_bar(bar):
        prices = [bar[name] for name in schemas.PRICE_COLUMNS]
        return (
            None not in prices
            and 0 < bar["low"] == min(prices)
            and bar["high"] == max(prices)
        )

    scores = learning.bar_anomaly_scores(spark, data_dir)
    valid_keys = [
        tuple(bar[name] for name in BAR_KEY)
        for bar in read_records(data_dir, "ohlc")
        if is_valid_bar(bar)
    ]
    assert_has_rows(scores.select(*BAR_KEY), valid_keys)
    assert all(0 <= score < math.inf for (score,) in collect_tuples(scores, "score"))


def test_pattern_counts_match_reference_sax_encoding(spark, awkward_dir, finely_split):
    symbols_by_word = defaultdict(list)
    for (symbol, _), history in group_by_series(
        read_records(awkward_dir, "ohlc"), closed_above_zero
    ).items():
        closes = [int(bar["close"] * 100_000) for bar in history]
        prev_word = None
        for window in sliding_window_view(closes, 24) if len(closes) >= 24 else []:
            segment_zscores = (
                window.reshape(6, 4).mean(axis=1) - window.mean()
            ) / window.std()
            word = "".join(
                "abcd"[i] for i in np.searchsorted(QUARTILES, segment_zscores)
            )
            if word != prev_word:
                symbols_by_word[word].append(symbol)
            prev_word = word

    def count_reversals(word):
        is_rising = [curr > prev for prev, curr in pairwise(word) if curr != prev]
        return sum(prev != curr for prev, curr in pairwise(is_rising))

    counts = [
        (word, len(symbols), len(set(symbols)), count_reversals(word))
        for word, symbols in symbols_by_word.items()
    ]
    expected = [row for row in counts if row[1] >= 3 and row[2] >= 2 and row[3]]
    patterns = learning.recurring_pattern_discovery(spark, awkward_dir)
    assert_has_rows(
        patterns.select("pattern", "occurrences", "symbol_count", "turns"), expected
    )


def test_injected_pattern_ranks_first_regardless_of_scale(spark):
    zigzag = np.repeat([3, -3, 0.6, -3, 3, -0.6], 4)
    rows = []
    for i in range(30):
        prefix = random_walk(i, 400)
        closes = [*prefix, *(prefix[-1] + zigzag * (i + 1) / 4)]
        rows += make_flat_bars(
            closes, f"S{i}", ["1H", "1D", "5m"][i % 3], f"{1990 + i}-01-01"
        )
    [top_pattern] = records(
        recurring_patterns(make_df(spark, schemas.BARS, rows)).limit(1)
    )
    assert (
        top_pattern["pattern"],
        top_pattern["timeframe_count"],
        top_pattern["significant"],
    ) == ("dacadb", 3, True)
    assert top_pattern["symbol_count"] == 30
    # One in 32 surrogates preserves the signs of all five jumps by chance, so the lift varies around 32.
    assert 10 < top_pattern["lift"] < 100


def test_random_walks_duplicated_across_symbols_have_no_significant_patterns(spark):
    rows = [
        row
        for i in range(32)
        for row in make_flat_bars(random_walk(i % 8, 1000), f"S{i}", "1H")
    ]
    significance_flags = collect_tuples(
        recurring_patterns(make_df(spark, schemas.BARS, rows)), "significant"
    )
    assert len(significance_flags) > 500
    assert set(significance_flags) == {(False,)}


def test_surrogates_avoid_explode_and_patterns_are_independent_of_batch_size(spark):
    rows = [
        row
        for i in range(4)
        for row in make_flat_bars([*random_walk(i, 300), *[5] * 40], f"S{i}")
    ]
    bars = make_df(spark, schemas.BARS, rows)
    patterns = recurring_patterns(bars)
    assert "Generate" not in get_physical_plan(patterns)
    expected = patterns.toArrow()
    assert len(expected) > 20
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_tables(recurring_patterns(bars).toArrow(), expected)
