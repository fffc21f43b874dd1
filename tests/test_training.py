"""End-to-end tests for the training jobs."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from callsift.models.ensemble import STANDARD_SETTINGS
from callsift.operators.features import daily_file_features
from callsift.operators.labels import TEST, filter_by_split
from callsift.plans import training
from callsift.queries.context import get_model_catalog
from callsift.schemas import MODEL_FEATURES, MODEL_METRICS
from callsift.sources import outputs
from callsift.sources.tables import read_table
from callsift.sources.warehouse import Warehouse
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    FAST_SETTINGS,
    EXAMPLE_LEGS,
    make_leg,
    table,
)
from tests.comparison import assert_same_rows, compute_roc_auc


def read_training_inputs(spark, tables):
    return read_table(spark, tables, "call_legs"), read_table(
        spark, tables, "suspect_reports"
    )


@pytest.fixture(scope="module")
def trained(spark, medium_tables, tmp_path_factory):
    """Train the standard ensemble once per module and return the run, model catalog and warehouse."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("trained")))
    catalog = get_model_catalog(spark, medium_tables, warehouse)
    return (
        training.train(*read_training_inputs(spark, medium_tables), catalog, warehouse),
        catalog,
        warehouse,
    )


def test_standard_ensemble_detects_fraud_on_test_split(trained):
    run, _, _ = trained
    rows = run.test_scores.collect()
    fraud_count = sum(row.label for row in rows)

    def compute_f1(threshold):
        flagged_labels = [
            row.label for row in rows if row.fraud_probability >= threshold
        ]
        return 2 * sum(flagged_labels) / (len(flagged_labels) + fraud_count)

    assert compute_roc_auc(rows) >= 0.85 and compute_f1(run.card["threshold"]) >= 0.55
    assert compute_f1(run.card["threshold"]) == pytest.approx(
        max(compute_f1(row.fraud_probability) for row in rows)
    )
    assert (run.card["f1"], run.card["roc_auc"]) == pytest.approx(
        (compute_f1(0.5), compute_roc_auc(rows)), abs=5e-5
    )
    for row in rows:
        assert row.fraud_probability == pytest.approx(
            (row.p_forest + row.p_boosted + row.p_logistic) / 3
        )
        assert row.is_fraud == (row.fraud_probability >= run.card["threshold"])


def test_new_model_is_active_and_reproduces_scores_after_reload(trained):
    run, catalog, warehouse = trained
    model = catalog.load()
    assert (model.version, model.features) == (run.version, tuple(MODEL_FEATURES))
    predictions_df = model.judge(
        filter_by_split(warehouse.read(outputs.TRAINING_SET), TEST)
    )
    assert_same_rows(predictions_df.select(run.test_scores.columns), run.test_scores)

    model_card = json.loads(
        Path(warehouse.models, run.version, "metrics.json").read_text()
    )
    assert model_card == dict(run.card) | {
        "trained_at": run.card["trained_at"].isoformat()
    }
    assert (
        warehouse.read(outputs.BASELINE_FEATURES).count()
        == run.splits["train"].caller_days
    )


def test_registration_logs_run_and_keeps_one_production_version(trained):
    run, catalog, warehouse = trained
    result = training.register_run(run, STANDARD_SETTINGS, catalog, warehouse).first()
    assert result.promoted == (result.f1 >= 0.8)
    assert result.production_version == (
        run.version if result.promoted else result.previous_production
    )
    assert result.previous_production < run.version
    assert (
        warehouse.read(outputs.MODEL_REGISTRY).filter("stage = 'Production'").count()
        == 1
    )
    assert (
        dict(
            warehouse.read(outputs.RUN_PARAMETERS)
            .select("parameter", "value")
            .collect()
        )["forest_trees"]
        == "100"
    )
    logged_metrics = dict(
        warehouse.read(outputs.RUN_METRICS).select("metric", "metric_value").collect()
    )
    assert logged_metrics == {name: result[name] for name in MODEL_METRICS}


def make_daily_legs(day, is_busy):
    """Build one day of legs for 40 callers; every fifth makes three extra calls. Busy days have many more, longer calls."""
    return [
        make_leg(
            caller,
            100 + n,
            f"{day} {n:02}:00:00",
            10 + 500 * is_busy + caller,
            batch_date=day,
        )
        for caller in range(40)
        for n in range(1 + 3 * (caller % 5 == 0) + 15 * is_busy)
    ]


def run_retraining(spark, tables, warehouse, is_busy_by_day, reported_days, days=None):
    legs_df = table(
        spark,
        "call_legs",
        [
            row
            for day, is_busy in is_busy_by_day.items()
            for row in make_daily_legs(day, is_busy)
        ],
    )
    reports = [
        (caller, str(day), "north")
        for day in reported_days
        for caller in range(0, 40, 5)
    ]
    baseline_df = daily_file_features(
        table(spark, "call_legs", make_daily_legs(DAY_1, False))
    )
    catalog = get_model_catalog(spark, tables, warehouse)
    results_df = training.retrain_on_drift(
        legs_df,
        table(spark, "suspect_reports", reports),
        baseline_df,
        catalog,
        warehouse,
        days,
        FAST_SETTINGS,
    )
    return results_df.orderBy("batch_date").collect()


def test_model_and_baseline_are_replaced_after_drift(spark, small_tables, warehouse):
    old_version = get_model_catalog(spark, small_tables).load().version
    is_busy_by_day = {DAY_1: False, DAY_2: True, DAY_3: False}
    results = run_retraining(
        spark, small_tables, warehouse, is_busy_by_day, is_busy_by_day
    )
    new_version = get_model_catalog(spark, small_tables, warehouse).load().version
    assert new_version > old_version
    assert [
        (row.drift_detected, row.retrained, row.model_version) for row in results
    ] == [
        (False, False, old_version),
        (True, True, old_version),
        (False, False, new_version),
    ]
    # Of the two days available at retraining time, only the first is in the training split.
    assert warehouse.read(outputs.BASELINE_FEATURES).agg(
        F.count("*"), F.max("call_count_1day")
    ).first() == (40, 4)


def test_retraining_waits_for_labels_and_respects_cooldown_across_runs(
    spark, small_tables, warehouse
):
    days = [DAY_1 + timedelta(days=offset) for offset in range(5)]
    is_busy_by_day = dict(zip(days, [True, True, True, False, True]))
    results = run_retraining(
        spark, small_tables, warehouse, is_busy_by_day, days, days[:4]
    )
    results += run_retraining(
        spark, small_tables, warehouse, is_busy_by_day, days, days[4:]
    )
    # From the third day on, the drift baseline reflects busy-day traffic.
    assert [row.drift_detected for row in results] == [True, True, False, True, True]
    assert [row.retrained for row in results] == [False, True, False, False, False]


def test_does_not_retrain_without_drift(spark, small_tables, warehouse):
    legs_df = table(spark, "call_legs", EXAMPLE_LEGS)
    catalog = get_model_catalog(spark, small_tables, warehouse)
    results_df = training.retrain_on_drift(
        legs_df,
        table(spark, "suspect_reports", []),
        daily_file_features(legs_df),
        catalog,
        warehouse,
    )
    assert_same_rows(
        results_df.select("batch_date", "drift_share", "retrained", "msisdns_scored"),
        [(DAY_1, 0.0, False, 3)],
    )
    assert not Path(warehouse.models).exists()
