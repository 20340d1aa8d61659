"""Tests for the train/test split, model fitting and classification metrics."""

import numpy as np
import pytest

from tests.builders import collect_dicts, make_df
from tickloom.plans import sql
from tickloom.research.classifier import (
    FEATURES,
    VolatilityModel,
    compute_classification_metrics,
)
from tickloom.research.training import TARGET, label_balance, purged_split

SAMPLES_SCHEMA = f"timestamp BIGINT, past_range_bps_5m DOUBLE, {TARGET} INT"


def fit_reference_model(
    train_rows: list[dict], features
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit L2-regularized logistic regression by Newton's method; return means, scales and weights (intercept last)."""
    values = np.array(
        [[row[name] for name in features] for row in train_rows], dtype=float
    )
    labels = np.array([row[TARGET] for row in train_rows])
    means = values.mean(axis=0)
    scales = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), 1)
    design = np.column_stack([(values - means) / scales, np.ones(len(train_rows))])
    penalty = np.diag([1.0] * len(features) + [0.0])
    weights = np.zeros(len(features) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        weights -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty,
            design.T @ (p - labels) + penalty @ weights,
        )
    return means, scales, weights


def reference_metrics(
    scores_and_labels: list[tuple[float, int]], threshold: float
) -> dict:
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    precisions = [
        np.mean([label for score, label in scores_and_labels if score >= cutoff])
        for cutoff in positives
    ]
    tp, fp = (
        sum(score >= threshold for score in scores) for scores in (positives, negatives)
    )
    return {
        "row_count": len(scores_and_labels),
        "positives": len(positives),
        "roc_auc": np.mean(concordance) if concordance else None,
        "average_precision": np.mean(precisions) if precisions else None,
        "precision_rate": tp / max(tp + fp, 1),
        "recall_rate": tp / max(len(positives), 1),
        "true_positives": tp,
        "false_positives": fp,
        "false_negatives": len(positives) - tp,
        "true_negatives": len(negatives) - fp,
    }


def test_split_purges_exactly_five_minutes_and_keeps_ties_together(spark):
    timestamps = [0, 1, 2, 3, 4, 699_999, 700_000, 1_000_000, 1_000_000, 1_000_001]
    rows = (
        {"timestamp": ts, "past_range_bps_5m": 12.0 if ts < 5 else 11.9, TARGET: 1}
        for ts in timestamps
    )
    actual = collect_dicts(
        purged_split(make_df(spark, SAMPLES_SCHEMA, rows)), "timestamp"
    )
    assert [row["split"] for row in actual] == ["active"] * 5 + [
        "train",
        "purged",
        "test",
        "test",
        "test",
    ]


def test_empty_input_returns_empty_split_and_model(spark):
    samples = purged_split(make_df(spark, SAMPLES_SCHEMA, []))
    assert [tuple(row.values()) for row in collect_dicts(label_balance(samples))] == [
        (s, 0, 0, None) for s in ("all", "train", "test")
    ]
    assert (
        VolatilityModel.fit(samples, ["past_range_bps_5m"]).to_table(spark).count() == 0
    )


def test_single_class_training_data_yields_no_scores(spark):
    samples = make_df(
        spark,
        SAMPLES_SCHEMA,
        ({"timestamp": n, "past_range_bps_5m": float(n), TARGET: 1} for n in range(5)),
    )
    assert (
        VolatilityModel.fit(samples, ["past_range_bps_5m"]).score(samples).count() == 0
    )


def test_fit_converges_to_optimum_and_predicts_held_out_rows(spark):
    rng = np.random.default_rng(1)
    features = ["signal", "twin", "huge", "constant"]
    rows = [
        {
            "signal": x,
            "twin": 3 * x + 1,
            "huge": 1e9 * rng.normal(),
            "constant": 0.1,
            TARGET: int(x + rng.normal() / 3 > 0.5),
        }
        for x in rng.normal(size=600)
    ]
    schema = ", ".join([*(f"{name} DOUBLE" for name in features), f"{TARGET} INT"])
    model = VolatilityModel.fit(make_df(spark, schema, rows[:400]), features)
    means, scales, weights = fit_reference_model(rows[:400], features)
    assert [term.train_mean for term in model.terms] == pytest.approx([*means, 0])
    assert [term.train_scale for term in model.terms] == pytest.approx([*scales, 1])
    assert [term.weight for term in model.terms] == pytest.approx(weights, abs=1e-3)

    held_out = collect_dicts(
        VolatilityModel.from_table(model.to_table(spark)).score(
            make_df(spark, schema, rows[400:])
        )
    )
    assert np.mean([row["prediction"] == row[TARGET] for row in held_out]) > 0.85


def test_metrics_are_exact_with_ties_and_missing_classes(spark):
    rng = np.random.default_rng(2)
    groups = {
        "mixed": [
            (float(score), int(rng.random() < score / 20))
            for score in rng.integers(20, size=300)
        ],
        "all_positive": [(1.0, 1), (12.0, 1)],
        "all_negative": [(1.0, 0)],
    }
    rows = (
        {"key": key, "value": score, TARGET: label}
        for key, scores_and_labels in groups.items()
        for score, label in scores_and_labels
    )
    actual = collect_dicts(
        compute_classification_metrics(
            make_df(spark, f"key STRING, value DOUBLE, {TARGET} INT", rows),
            ["key"],
            "value",
            12.0,
        )
    )
    assert {row.pop("key"): row for row in actual} == {
        key: pytest.approx(reference_metrics(scores_and_labels, 12))
        for key, scores_and_labels in groups.items()
    }
