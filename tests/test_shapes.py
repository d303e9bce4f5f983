"""Tests for price shapes, similarity search and the setup classifier."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from barwright import schemas
from barwright.functions.clock import to_instant
from barwright.models.classifier import CLASSES, SetupClassifier
from barwright.models.similarity import similar_setups
from barwright.operators.setups import PATTERNS
from barwright.queries import learning
from barwright.session import overridden
from barwright.sources.dataset import Dataset
from tests.awkward_tables import write_tables
from tests.support import (
    assert_has_rows,
    group_by_series,
    closed_above_zero,
    make_flat_bars,
    make_df,
    random_walk,
    read_records,
    records,
    collect_tuples,
)


def compute_expected_shapes(bars):
    """Return all standardised windows of 24 hourly or daily closes, keyed by symbol, timeframe and end timestamp."""
    shapes = {}
    for (symbol, timeframe), history in group_by_series(
        bars, closed_above_zero
    ).items():
        if timeframe in ("1H", "1D") and len(history) >= 24:
            windows = sliding_window_view([float(bar["close"]) for bar in history], 24)
            for bar, closes in zip(history[23:], windows, strict=True):
                if closes.min() < closes.max():
                    shapes[symbol, timeframe, bar["ts"]] = (
                        closes - closes.mean()
                    ) / closes.std()
    return shapes


def get_labeled_examples(labels, shapes, classes):
    """Return (label ID, shape key, class) for each label with a known class and a matching shape."""
    cleaned_labels = [
        (
            row["label_id"],
            (row["symbol"], row["timeframe"], row["end_ts"]),
            (row["label"] or "").strip(" ").upper(),
        )
        for row in labels
    ]
    return [
        (label_id, key, label)
        for label_id, key, label in cleaned_labels
        if label in classes and key in shapes
    ]


def check_matches_and_compute_recall(matches, labels, bars, factor=1.25):
    """Validate each label's matches against brute-force search and return the fraction within the distance tolerance."""
    shapes = compute_expected_shapes(bars)
    matches_by_label = defaultdict(list)
    within_tolerance = []
    symbols, timeframes, _ = map(np.array, zip(*shapes, strict=True))
    matrix = np.array(list(shapes.values()))
    for match in sorted(matches, key=lambda match: match["match_rank"]):
        matches_by_label[match["label_id"]].append(match)

    for label_id, (symbol, timeframe, ts), _ in get_labeled_examples(
        labels, shapes, PATTERNS
    ):
        query_shape, label_matches = shapes[
            symbol, timeframe, ts
        ], matches_by_label.pop(label_id, [])
        nearest_distances = np.sort(
            np.linalg.norm(
                matrix[(timeframes == timeframe) & (symbols != symbol)] - query_shape,
                axis=1,
            )
        )[:5]
        neighbours = [
            (match["distance"], match["match_symbol"], match["match_ts"])
            for match in label_matches
        ]
        assert [match["match_rank"] for match in label_matches] == list(
            range(1, len(nearest_distances) + 1)
        )
        assert neighbours == sorted(set(neighbours))
        for distance, match_symbol, match_ts in neighbours:
            assert match_symbol != symbol
            assert distance == pytest.approx(
                np.linalg.norm(shapes[match_symbol, timeframe, match_ts] - query_shape),
                abs=1e-7,
            )
            within_tolerance.append(distance <= factor * nearest_distances[-1] + 1e-7)
    assert not matches_by_label
    return np.mean(within_tolerance)


def make_setup_labels(spark, bars):
    rows = [
        (label_id, symbol, timeframe, None, ts, "W")
        for label_id, (ts, symbol, timeframe, *_) in enumerate(bars)
    ]
    return make_df(spark, schemas.SETUP_LABELS, rows)


def test_similar_setups_approximates_brute_force_search(spark, data_dir):
    matches = records(learning.similar_setups(spark, data_dir))
    labels = read_records(data_dir, "setup_labels")
    bars = read_records(data_dir, "ohlc")
    assert check_matches_and_compute_recall(matches, labels, bars) >= 0.95


def test_search_recall_stays_high_with_small_candidate_set(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        matches = records(
            similar_setups(dataset.setup_labels, dataset.ohlc, tile_size=32)
        )
    assert (
        check_matches_and_compute_recall(
            matches, records(dataset.setup_labels), records(dataset.ohlc)
        )
        >= 0.8
    )


def test_search_on_small_dataset_is_exact_and_may_return_fewer_matches(spark):
    lengths = {("A", "1D"): 40, ("B", "1D"): 26, ("A", "1H"): 30}
    series = [
        make_flat_bars(random_walk(length, length), *key)
        for key, length in lengths.items()
    ]
    bars = make_df(spark, schemas.BARS, [row for rows in series for row in rows])
    labels = make_setup_labels(spark, [rows[-1] for rows in series])
    matches = records(similar_setups(labels, bars))
    assert Counter(match["label_id"] for match in matches) == {0: 3, 1: 5}
    assert (
        check_matches_and_compute_recall(
            matches, records(labels), records(bars), factor=1
        )
        == 1
    )


def test_search_returns_full_top_k_when_query_symbol_dominates_candidates(spark):
    uptrend_rows = make_flat_bars(range(1, 400))
    bars = make_df(
        spark, schemas.BARS, uptrend_rows + make_flat_bars(range(60, 30, -1), "FALLS")
    )
    labels = make_setup_labels(spark, uptrend_rows[30::10])
    matches = records(similar_setups(labels, bars, tile_size=8, probes=1))
    assert (
        check_matches_and_compute_recall(matches, records(labels), records(bars)) == 1
    )


def test_classifier_scores_every_shape_and_beats_majority_class_baseline(
    spark, sample_dir, tmp_path
):
    shapes = compute_expected_shapes(read_records(sample_dir, "ohlc"))
    scores = records(learning.setup_classifier(spark, sample_dir, tmp_path))
    predictions = {
        (row["symbol"], row["timeframe"], row["ts"]): row["predicted"] for row in scores
    }
    assert len(scores) == len(shapes)
    assert predictions.keys() == shapes.keys()
    assert all(1 / 3 <= row["confidence"] <= 1 for row in scores)

    examples = get_labeled_examples(
        read_records(sample_dir, "setup_labels"), shapes, CLASSES
    )
    test_set = [
        (key, label) for _, key, label in examples if key[2] >= to_instant("2025-02-01")
    ]
    accuracy = np.mean([predictions[key] == label for key, label in test_set])
    assert (
        accuracy
        >= max(Counter(label for _, label in test_set).values()) / len(test_set) + 0.2
    )
    report = json.loads((tmp_path / "setup_classifier_report.json").read_text())
    assert report == {"later_accuracy": pytest.approx(accuracy)}
    assert SetupClassifier.load(
        spark, tmp_path / "setup_classifier.json"
    ).classes == list(CLASSES)


def test_classifier_learns_synthetic_setups_despite_noisy_and_malformed_labels(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    double_bottom = np.interp(range(24), [0, 6, 12, 18, 23], [3, 0, 2, 0, 3])
    templates = {"W": double_bottom, "M": -double_bottom, "NONE": np.linspace(0, 3, 24)}
    bars, labels, ground_truth = [], [], {}
    for i in range(180):
        true_label, is_train = list(templates)[i % 3], i < 120
        closes = (50 + templates[true_label] + rng.normal(0, 0.4, 24)) * rng.uniform(
            1, 100
        )
        bars += make_flat_bars(
            closes, f"S{i}", "1H", "2024-06-01" if is_train else "2025-03-01"
        )
        noisy_label = rng.choice(
            [
                true_label,
                f" {true_label.lower()} ",
                true_label,
                true_label,
                "M",
                "W?",
                "",
            ]
        )
        labels.append((i, f"S{i}", "1H", None, bars[-1][0], str(noisy_label)))
        if not is_train:
            ground_truth[f"S{i}"] = true_label

    scores = learning.setup_classifier(
        spark, write_tables(tmp_path, ohlc=bars, setup_labels=labels)
    )
    predictions = dict(collect_tuples(scores, "symbol", "predicted"))
    assert (
        np.mean(
            [
                predictions[symbol] == true_label
                for symbol, true_label in ground_truth.items()
            ]
        )
        >= 0.8
    )


def test_classifier_ignores_labels_after_training_cutoff(
    spark, awkward_dir, finely_split
):
    scores = learning.setup_classifier(spark, awkward_dir, train_before="1900-01-01")
    assert_has_rows(
        scores,
        [
            (*key, "NONE", 1)
            for key in compute_expected_shapes(read_records(awkward_dir, "ohlc"))
        ],
    )
