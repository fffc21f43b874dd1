import random

import pytest

from callsift.operators import evaluation
from tests.builders import DAY_1, make_df, prediction, table
from tests.comparison import assert_same_rows

SCHEMA = "fraud_probability double, label int"


def test_metrics_match_expected_values_on_small_example(spark, any_group_size):
    scores_df = make_df(
        spark, [(0.9, 1), (0.8, 0), (0.6, 1), (0.4, 1), (0.4, 0), (0.1, 0)], SCHEMA
    )
    cumulative_counts_df = evaluation.cumulative_score_counts(scores_df, [])
    assert_same_rows(
        evaluation.classification_metrics(scores_df, []), [(2, 1, 1, 2, *[0.6667] * 4)]
    )
    assert_same_rows(evaluation.roc_auc(cumulative_counts_df, []), [(3, 3, 6.5 / 9)])
    assert_same_rows(
        evaluation.best_threshold(cumulative_counts_df, []), [(0.4, 5, 0.6, 1.0, 0.75)]
    )


def test_roc_auc_equals_fraction_of_concordant_pairs(spark):
    rng = random.Random(6)
    rows = [
        (round(rng.random() ** (2 - label), 1), label)
        for label in rng.choices([0, 1], k=300)
    ]
    concordance = [
        (a > b) + (a == b) / 2
        for a, is_positive in rows
        if is_positive
        for b, label in rows
        if not label
    ]
    auc = (
        evaluation.roc_auc(
            evaluation.cumulative_score_counts(make_df(spark, rows, SCHEMA), []), []
        )
        .first()
        .roc_auc
    )
    assert auc == pytest.approx(sum(concordance) / len(concordance))


def test_metrics_handle_single_class_groups(spark):
    rows = [
        ("honest", 0.2, 0),
        ("honest", 0.7, 0),
        ("fraud", 0.3, 1),
        ("fraud", 0.6, 1),
    ]
    cumulative_counts_df = evaluation.cumulative_score_counts(
        make_df(spark, rows, f"saw string, {SCHEMA}"), ["saw"]
    )
    assert_same_rows(
        evaluation.roc_auc(cumulative_counts_df, ["saw"]),
        [("honest", 0, 2, 0.0), ("fraud", 2, 0, None)],
    )
    thresholds_df = evaluation.best_threshold(cumulative_counts_df, ["saw"]).select(
        "saw", "best_threshold"
    )
    assert_same_rows(thresholds_df, [("honest", 0.2), ("fraud", 0.3)])


def test_evaluates_only_latest_prediction_per_model_and_day(spark):
    predictions = [
        prediction(1, 7, DAY_1, 0.1),
        prediction(3, 7, DAY_1, 1.0),
        prediction(2, 7, DAY_1, 0.2, model_version="v2"),
    ]
    reports_df = table(spark, "suspect_reports", [(7, "2025-07-01", "a")] * 2)
    calibration_df = evaluation.calibration(
        evaluation.labelled_predictions(
            table(spark, "prediction_log", predictions), reports_df
        ),
        ["model_version"],
    )
    assert_same_rows(
        calibration_df,
        [("v1", 9, 1, 1, 1.0, 1.0, 0.0), ("v2", 2, 1, 1, 0.2, 1.0, 0.64)],
    )
