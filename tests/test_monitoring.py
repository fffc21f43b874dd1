import math
from datetime import datetime, timedelta

import pytest

from callsift.operators import distributions, drift, panels
from callsift.plans import monitoring
from callsift.sources import outputs
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_model_artifact,
    make_df,
    prediction,
    table,
)
from tests.comparison import assert_same_rows, count_shuffled_rows

CALLS = "call_count_1day"
SHORT = "short_calls_1day"


def make_baseline_and_current(spark, baseline, current):
    return (
        make_df(spark, [(value,) for value in baseline], f"{CALLS} double"),
        make_df(
            spark,
            [(DAY_1, value) for value in current],
            f"snapshot_date date, {CALLS} double",
        ),
    )


def test_wasserstein_and_ks_statistics_for_unit_shift(spark):
    comparison = drift.compare_features(
        *make_baseline_and_current(
            spark, range(1, 7), [*range(2, 8), None, math.nan, math.inf]
        ),
        "snapshot_date",
    )
    result = drift.apply_test(comparison, drift.wasserstein()).first()
    assert (result.current_rows, result.distance, result.statistic) == pytest.approx(
        (6, 1, 0.585540), abs=1e-6
    )
    assert drift.apply_test(
        comparison, drift.kolmogorov_smirnov()
    ).first().statistic == pytest.approx(1 / 6)


@pytest.mark.parametrize(
    ("baseline", "current", "expected"),
    [
        ([0] * 1001, [1] * 5, ("jensen_shannon", math.sqrt(math.log(2)), None, True)),
        (list(range(7)) * 143, range(7), ("wasserstein", 0.0, None, False)),
        (range(1000), range(1000), ("ks", 0.0, 1.0, False)),
        ([1, 2, 3, 3], [1, 1, 2, 3], ("chi_square", 1.5, math.exp(-0.75), False)),
        ([1, 2], [1, 2, 3], ("chi_square", None, 0.0, True)),
        ([0] * 8, [1] * 8, ("z_test", 4.0, math.erfc(4 / math.sqrt(2)), True)),
        ([5] * 3, [5] * 4, ("z_test", 0.0, 1.0, False)),
    ],
)
def test_drift_test_is_selected_by_sample_size_and_cardinality(
    spark, baseline, current, expected
):
    results = drift.feature_drift(
        *make_baseline_and_current(spark, baseline, current), "snapshot_date"
    )
    assert_same_rows(
        results.select("test", "statistic", "p_value", "drifted"), [expected]
    )


def test_baseline_is_shuffled_once_regardless_of_day_count(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    baseline = spark.range(5000).toDF(CALLS)
    snapshots = spark.range(30).selectExpr(
        "date_from_unix_date(CAST(id AS int)) AS snapshot_date", f"id AS {CALLS}"
    )
    shuffled_1_day, shuffled_30_days = (
        count_shuffled_rows(
            drift.feature_drift(baseline, snapshots.limit(n), "snapshot_date")
        )
        for n in (1, 30)
    )
    assert 5000 < shuffled_1_day < shuffled_30_days < 5200


def test_profile_counts_missing_values_and_treats_signed_zeros_as_equal(spark):
    rows = [("a", value, None) for value in (1, 2, 3, 10, math.nan)] + [
        ("b", zero, 0.1) for zero in (0.0, -0.0, 0.0)
    ]
    profile = distributions.profile_features(
        make_df(spark, rows, "set string, x double, y double"), "set", ["x", "y"]
    )
    assert_same_rows(
        profile,
        [
            ("a", "x", 5, 1, 4, 4.0, math.sqrt(12.5), 1.0, 1.75, 2.5, 4.75, 10.0),
            ("a", "y", 5, 5, 0, *[None] * 7),
            ("b", "x", 3, 0, 1, *[0.0] * 7),
            ("b", "y", 3, 0, 1, 0.1, 0.0, *[0.1] * 5),
        ],
    )


def test_falls_back_to_score_drift_when_snapshot_is_missing(spark, warehouse):
    days = [DAY_1 + timedelta(days=offset) for offset in range(4)]
    log = table(
        spark,
        "prediction_log",
        [prediction(n, n, days[n], score) for n, score in enumerate([0.1, 0.3, 0.9])],
    )
    for _ in range(2):
        assert_same_rows(
            monitoring.monitor_drift_with_fallback(
                *make_baseline_and_current(spark, [0] * 20, [0] * 9),
                log,
                warehouse,
                days,
            ),
            [
                (DAY_1, "features", 9, 0.0, None, False, None),
                (DAY_2, "scores", 1, None, None, False, "no_baseline"),
                (DAY_3, "scores", 1, None, 7.0, True, None),
                (days[3], "none", 0, None, None, False, "no_data"),
            ],
        )
    drift_report = warehouse.read(outputs.DRIFT_REPORT)
    assert_same_rows(
        drift_report.select("report_date", "feature"),
        [(DAY_1, CALLS), (DAY_3, "fraud_probability")],
    )
    alerts = warehouse.read(outputs.DRIFT_ALERTS).select("subject", "source")
    assert_same_rows(alerts, [("Score drift detected — 2025-07-03", "scores")])
    points = warehouse.read(outputs.METRIC_POINTS).select(
        "metric_date", "metric_name", "metric_value"
    )
    no_drift_points = [(DAY_1, "DriftDetected", 0.0), (DAY_1, "FeatureDriftShare", 0.0)]
    assert_same_rows(points, [*no_drift_points, (DAY_3, "DriftDetected", 1.0)])


def test_monitor_drift_defaults_to_yesterday_and_reports_no_data_without_shared_features(
    spark, warehouse
):
    baseline, current = make_baseline_and_current(spark, [1], [1])
    verdicts = monitoring.monitor_drift(
        baseline.withColumnRenamed(CALLS, SHORT), current, warehouse
    )
    assert_same_rows(
        verdicts.select("report_date", "reason"),
        [(monitoring.utc_yesterday(), "no_data")],
    )


def test_collect_run_metrics_is_idempotent(spark, warehouse):
    artifacts = table(
        spark,
        "model_artifacts",
        [make_model_artifact("v/1", f1=0.5), make_model_artifact("bare")],
    )
    logs = table(spark, "prediction_log", [prediction(1, 1, DAY_1, 0.9)]), table(
        spark, "drift_report", []
    )
    for _ in range(2):
        run_metrics = monitoring.collect_run_metrics(artifacts, *logs, warehouse)
        assert_same_rows(
            run_metrics.groupBy("run_name").count(),
            [("train-v/1", 1), ("daily-2025-07-01-v1", 3)],
        )


@pytest.mark.parametrize("days", [0, 31])
def test_lookback_window_rejects_out_of_range_days(days):
    with pytest.raises(ValueError, match="1 to 30 days"):
        panels.Lookback(DAY_1, days)


def test_dashboard_refresh_overwrites_panels_even_when_window_is_empty(
    spark, warehouse
):
    log = table(
        spark,
        "prediction_log",
        [prediction(n, n, day, 0.3 * n) for n, day in enumerate([DAY_1, DAY_2, DAY_3])],
    )
    drift_report = table(
        spark,
        "drift_report",
        [(1, DAY_2, "a", None, True, None), (2, DAY_3, "b", 0.2, None, None)],
    )
    dashboard = monitoring.refresh_dashboard(
        log, drift_report, warehouse, panels.Lookback(DAY_3, 1), tiers=[]
    )
    assert_same_rows(dashboard["headline"], [(2, 1, 50.0, 0.6, 1)])
    assert_same_rows(
        dashboard["prediction_page"].select("place", "risk_tier"),
        [(1, "HIGH"), (2, "LOW")],
    )
    assert dashboard["wide_drift_matrix"].columns == [
        "feature",
        "2025-07-02",
        "2025-07-03",
    ]
    assert_same_rows(dashboard["wide_drift_matrix"], [("a", 1, 0), ("b", 0, 0)])

    dashboard = monitoring.refresh_dashboard(
        log, drift_report, warehouse, panels.Lookback(DAY_1.replace(year=2030))
    )
    assert_same_rows(dashboard.pop("headline"), [(0, 0, 0.0, 0.0, 0)])
    assert all(panel.isEmpty() for panel in dashboard.values())
