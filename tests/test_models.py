"""Test the fitted models against NumPy reference implementations and on held-out data."""

import math
from datetime import date

import numpy as np
import pytest

from tests.brute_force.data import by, group, drop_nulls, years
from tests.samples import make_df, leg, make_raw_df, report
from tests.support import Approx, assert_rows, collect_rows
from tradeloom.models import refusals, segments, unusual
from tradeloom.plans import models

EXAMPLE_SCHEMA = (
    "trade_id string, refused boolean, deal_date date,"
    " log_notional double, years double, no_broker double, venue string"
)
PROFILE_SCHEMA = "mean_log_notional double, mean_years double"
BEFORE = date(2025, 3, 26)
CUTOFF = models.TRAINING_CUTOFF


def area_under_roc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def logistic_baseline_auc(examples):
    """Return the held-out ROC AUC of a logistic regression fitted by Newton's method."""
    venues = list({example[6] for example in examples})
    features = np.array(
        [[1, *e[3:6], *(e[6] == venue for venue in venues)] for e in examples]
    )
    labels = np.array([example[1] for example in examples])
    train_mask = np.array([example[2] < CUTOFF for example in examples])
    x = features[train_mask]
    y = labels[train_mask]
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x + 0.001 * np.eye(len(weights))
        weights += np.linalg.solve(hessian, x.T @ (y - p) - 0.001 * weights)
    return area_under_roc(labels[~train_mask], features[~train_mask] @ weights)


def assert_scores(scored_df, examples):
    held_out = [example[:2] for example in examples if example[2] >= CUTOFF]
    rows = collect_rows(scored_df)
    assert sorted(row[:2] for row in rows) == sorted(held_out)
    labels = [row[1] for row in rows]
    scores = [row[2] for row in rows]
    assert all(0 <= score <= 1 for score in scores)
    if min(labels.count(True), labels.count(False)) >= 100:
        assert area_under_roc(labels, scores) >= logistic_baseline_auc(examples) - 0.02


def test_rejection_model_scores_every_held_out_example(spark, tables):
    examples = [
        (
            trade_id,
            versions[-1].clearing_status == "Refused",
            first.deal_date,
            math.log10(first.notional),
            years(first),
            float(first.broker is None),
            first.venue,
        )
        for trade_id, versions in tables.versions.items()
        for first in drop_nulls(versions, "deal_date notional")
        if first.sequence_no == 1 and first.notional > 0 and years(first) is not None
        if versions[-1].clearing_status in ("Cleared", "Refused")
    ]
    assert_scores(models.clearing_rejection_model(spark, tables.folder), examples)


def test_saved_model_predicts_held_out_rejections_and_writes_metrics(spark, folder):
    rng, examples = np.random.default_rng(1), []
    for n in range(2000):
        log_notional = rng.normal(6, 1)
        tenor = rng.uniform(1, 30)
        no_broker = float(n % 4 == 0)
        venue = ["RISKY", "SAFE", None, "UNSEEN"][rng.integers(3 if n < 1200 else 4)]
        odds = math.exp(
            log_notional - 8 + 0.05 * tenor + no_broker + 1.5 * (venue == "RISKY")
        )
        refused = bool(rng.random() < odds / (1 + odds))
        deal_date = BEFORE if n < 1200 else CUTOFF
        examples.append(
            (str(n), refused, deal_date, log_notional, tenor, no_broker, venue)
        )
    scored_df = refusals.train_and_score(
        make_df(spark, examples, EXAMPLE_SCHEMA), CUTOFF, folder
    )
    assert_scores(scored_df, examples)

    _, labels, scores = zip(*collect_rows(scored_df))
    [(refused, cleared, auc)] = collect_rows(spark.read.parquet(f"{folder}/quality"))
    assert (refused, cleared) == (sum(labels), 800 - sum(labels)) and refused >= 100
    assert auc == pytest.approx(area_under_roc(labels, scores), abs=0.001)


def test_single_class_training_set_yields_neutral_score(spark, folder):
    examples = [
        ("a", True, BEFORE, 6.0, 1.0, 0.0, "V"),
        ("b", False, CUTOFF, 6.0, 1.0, 0.0, "V"),
    ]
    scored_df = refusals.train_and_score(
        make_df(spark, examples, EXAMPLE_SCHEMA), CUTOFF, folder
    )
    assert_rows(scored_df, [("b", False, 0.5)])


def clustering_cost(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)


def best_kmeans_cost(points):
    """Return the lowest k-means cost over ten runs of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(200):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array([points[labels == n].mean(0) for n in set(labels)])
        costs.append(clustering_cost(points, labels))
    return min(costs)


def test_portfolio_segmentation_cost_is_close_to_kmeans_baseline(spark, tables):
    non_null_trades = drop_nulls(tables.current, "party1 notional")
    valid_trades = [
        trade
        for trade in non_null_trades
        if trade.notional > 0 and (years(trade) or 0) > 0
    ]
    profiles = [
        (
            *key,
            len(trades),
            Approx(np.mean([math.log10(trade.notional) for trade in trades])),
            Approx(np.mean([years(trade) for trade in trades])),
        )
        for key, trades in group(valid_trades, by("party1")).items()
        if len(trades) >= 3
    ]
    result = models.portfolio_segments(spark, tables.folder)
    assert_rows(result.drop("segment"), profiles)
    if len(profiles) >= 4:
        rows = collect_rows(result)
        points = np.array([row[2:4] for row in rows])
        labels = np.array([row[4] for row in rows])
        points = (points - points.mean(0)) / points.std(0)
        assert set(labels) == {0, 1, 2, 3}
        assert clustering_cost(points, labels) <= 1.2 * best_kmeans_cost(points)


def test_reloaded_model_assigns_few_distinct_points_to_separate_segments(spark):
    profiles_df = make_df(
        spark, [(6.0, 1.0), (6.0, 1.0), (6.0, 5.0), (6.0, 9.0)], PROFILE_SCHEMA
    )
    model = segments.SegmentationModel.from_table(
        segments.fit_segmentation(profiles_df).to_table(spark)
    )
    assert model.scales[0] == 0
    assignments_df = model.assign(profiles_df).select("mean_years", "segment")
    assert_rows(assignments_df, [(1.0, 0), (1.0, 0), (5.0, 1), (9.0, 2)])


def normal_reports(count):
    return [report(f"T{n}", legs=leg(notional=1_000_000 + n)) for n in range(count)]


ANOMALIES = {
    "currency": report("T0", legs=leg(currency="euro")),
    "initialValue": report("T0", legs=leg(notional="-5")),
    "header": report("T0", legs=leg(), sender=None),
}


def test_injected_anomalies_rank_first_with_field_paths(spark):
    features_df = unusual.extract_report_features(
        make_raw_df(spark, *ANOMALIES.values(), *normal_reports(150))
    )
    ranked_rows = collect_rows(
        unusual.rank_reports(features_df, unusual.fit_surprisals(features_df))
    )
    top_fields = {row[0]: row[4].rpartition("/")[2] for row in ranked_rows[:3]}
    assert top_fields == dict(enumerate(ANOMALIES, start=1))
    assert {row[2] for row in ranked_rows[3:]} == {0}


def test_joining_only_rare_features_preserves_ranking(spark):
    features_df = unusual.extract_report_features(
        make_raw_df(spark, *ANOMALIES.values(), *normal_reports(150))
    )
    model = unusual.fit_surprisals(features_df)
    ranked_rows = collect_rows(unusual.rank_reports(features_df, model, all_seen=True))
    assert {row[0] for row in ranked_rows if row[3]} == {1, 2, 3}
    assert ranked_rows == collect_rows(unusual.rank_reports(features_df, model))


def test_fitted_model_flags_unseen_feature_values(spark):
    model = unusual.fit_surprisals(
        unusual.extract_report_features(make_raw_df(spark, *normal_reports(20)))
    )
    new_features_df = unusual.extract_report_features(
        make_raw_df(spark, report("T77", legs=leg()), ANOMALIES["currency"])
    )
    ranked_df = unusual.rank_reports(new_features_df, model).select(
        "row_id", "place", "oddest_trait"
    )
    assert_rows(ranked_df, [(2, 1, "euro"), (1, 2, None)])
