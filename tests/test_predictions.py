"""Evaluate models against simple baselines on held-out rows, and test reloading a saved model."""

import math
from collections import defaultdict
from functools import partial
from statistics import fmean

import pandas as pd
import pytest
from pyspark.sql.functions import col, levenshtein

from tests.support import collect_by_key, run_sql, write_tables
from twinledger.definitions import Definitions
from twinledger.functions.text import canonical_id
from twinledger.operators import features, learning
from twinledger.operators.frames import observe_counts
from twinledger.plans import predictions
from twinledger.plans.inputs import Inputs
from twinledger.session import run_concurrently
from twinledger.sources.models import load_model

COMPARED_USERS_SQL = Definitions().sql("compared_users")
NOT_CANCELED_FILTER = (
    "NOT ifnull('CANCELED' IN (internal_status, billing_status), false)"
)
JOBS = [
    predictions.predict_late_activation,
    predictions.predict_cancellation,
    predictions.score_orphan_matches,
]


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.1")


def roc_auc(scores, labels):
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def assert_no_worse_than_baseline(baseline, labels, scored):
    """Check held-out ROC AUC against the baseline and mean probability against the positive rate."""
    held_out = [
        key for key, row in scored.items() if row.held_out and labels[key] is not None
    ]
    y_true = [labels[key] for key in held_out]
    y_prob = [scored[key].probability for key in held_out]
    baseline_auc = roc_auc([baseline[key] for key in held_out], y_true)
    assert roc_auc(y_prob, y_true) >= max(baseline_auc - 0.01, 0.55)
    assert abs(fmean(y_prob) - fmean(y_true)) <= 2 / math.sqrt(len(y_true))


def assert_beats_group_rate_baseline(scored_df, label_col, expected):
    """Compare predictions with a baseline of per-group positive rates from the training rows.

    Each row of ``expected`` holds a user ID, its label and the baseline's grouping values.
    """
    scored = collect_by_key(scored_df)
    labels = {user: label for user, label, *_ in expected}
    assert {user: row[label_col] for user, row in scored.items()} == labels
    assert all(
        row.held_out == (user[-1:] in tuple("0123456789"))
        for user, row in scored.items()
    )
    train_labels = defaultdict(list)
    for user, label, *group in expected:
        if not scored[user].held_out:
            train_labels[tuple(group)].append(label)
    overall_rate = fmean(
        label for group_labels in train_labels.values() for label in group_labels
    )
    group_rates = {
        group: fmean(group_labels) for group, group_labels in train_labels.items()
    }
    baseline = {
        user: group_rates.get(tuple(group), overall_rate)
        for user, _, *group in expected
    }
    assert_no_worse_than_baseline(baseline, labels, scored)


def test_late_activation_model_meets_baseline_and_reloads(spark, data_dir, warehouse):
    _, expected = run_sql(
        data_dir,
        "SELECT user_id, activation_timeliness = 'late_activation', plan, hour(payment_timestamp) "
        f"FROM ({COMPARED_USERS_SQL}) WHERE delay_us IS NOT NULL AND {NOT_CANCELED_FILTER}",
    )
    scored_df = predictions.predict_late_activation(spark, data_dir, warehouse.path)
    assert_beats_group_rate_baseline(scored_df, "is_late", expected)

    row = scored_df.first()
    user_df = (
        Inputs(spark, data_dir).compared_users().where(col("user_id") == row.user_id)
    )
    model = load_model(warehouse, predictions.LATE_ACTIVATION_MODEL)
    features_df = features.build_payment_features(
        user_df.select("plan", "payment_timestamp")
    )
    assert learning.score(model, features_df).first().probability == pytest.approx(
        row.probability
    )


def test_cancellation_model_meets_baseline(spark, data_dir):
    canceled_sql = (
        "SELECT customer_id FROM billing_changes JOIN status_mapping ON status = original_status "
        "WHERE mapped_status = 'CANCELED' AND NOT is_deleted AND customer_id IS NOT NULL"
    )
    _, expected = run_sql(
        data_dir,
        f"SELECT user_id, user_id IN ({canceled_sql}), plan, billing_status, activation_timeliness "
        f"FROM ({COMPARED_USERS_SQL}) WHERE NOT missing_in_billing AND {NOT_CANCELED_FILTER}",
    )
    scored_df = predictions.predict_cancellation(spark, data_dir)
    assert_beats_group_rate_baseline(scored_df, "will_cancel", expected)


def test_orphan_match_model_meets_edit_distance_baseline(spark, data_dir):
    distance = levenshtein(
        canonical_id(col("user_id")), canonical_id(col("customer_id"))
    )
    reviews = (
        Inputs(spark, data_dir)
        .table("match_reviews")
        .withColumn("edits", distance)
        .collect()
    )
    scored = collect_by_key(
        predictions.score_orphan_matches(spark, data_dir), "review_id"
    )
    assert {row[:3] for row in scored.values()} == {row[:3] for row in reviews}
    assert all(
        row.held_out == (review_id % 5 == 0) for review_id, row in scored.items()
    )
    pair_scores = {
        (row.user_id, row.customer_id, row.probability) for row in scored.values()
    }
    assert len(pair_scores) == len({row[1:3] for row in reviews})
    assert_no_worse_than_baseline(
        {row.review_id: -row.edits for row in reviews},
        {row.review_id: row.same_subscriber for row in reviews},
        scored,
    )


def test_ranks_long_ids_with_large_edit_distances(spark, tmp_path):
    # Synthetic IDs: edit distance is 5 to 7 for matches and 15 to 24 for non-matches.
    edits = {n: (5 + n % 3, 15 + n // 2 % 10)[n % 2] for n in range(400)}
    labels = {n: distance < 10 for n, distance in edits.items()}
    reviews = [(n, "A" * 24, ("B" * edits[n]).ljust(24, "A"), labels[n]) for n in edits]
    scored_df = predictions.score_orphan_matches(
        spark, write_tables(tmp_path, match_reviews=reviews)
    )
    assert_no_worse_than_baseline(
        {n: -edits[n] for n in edits}, labels, collect_by_key(scored_df, "review_id")
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    row_id = col("id")
    examples_df = learning.with_features(spark.range(200), {"kind": row_id % 3})
    examples_df = examples_df.withColumn("held_out", row_id >= 100)

    def fit_coefficients(label_expr):
        model = learning.train(examples_df.withColumn("outcome", label_expr), "outcome")
        return model.stages[-1].coefficients.toArray()

    label = row_id % 3 == 0
    assert fit_coefficients(label) == pytest.approx(
        fit_coefficients(label != col("held_out"))
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_scores_adversarial_and_empty_tables(spark, hostile_dir, empty_dir, job):
    # After its first observed action, a session can't be serialized to tasks as part of a model.
    observe_counts(spark.range(1))[0].collect()
    runs = (partial(job, spark, input_dir) for input_dir in (hostile_dir, empty_dir))
    adversarial_rows, empty_rows = (
        df.collect() for df in run_concurrently(spark, runs)
    )
    assert adversarial_rows and all(0 < row.probability < 1 for row in adversarial_rows)
    assert empty_rows == []
