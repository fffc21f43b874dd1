"""Model monitoring jobs: drift detection, run metric tracking and dashboard refresh."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators import drift, metrics, panels
from callsift.operators.days import build_date_spine, distinct_days
from callsift.session import run_concurrently
from callsift.sources import files, outputs
from callsift.sources.scratch import materialize
from callsift.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

DRIFT_JOB = "drift"


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def utc_yesterday() -> date:
    return utc_today() - timedelta(days=1)


def publish_fraud_rates(
    fraud_rates: DataFrame, date_col: str, days: Sequence[date], warehouse: Warehouse
) -> None:
    """Publish each day's ``fraud_rate`` to the metric table that the fraud-rate alarm reads."""
    runs = fraud_rates.withColumn("job", F.lit("scoring"))
    metric_points = metrics.as_metric_points(
        runs, date_col, {metrics.FRAUD_RATE: "fraud_rate"}
    )
    warehouse.replace(
        outputs.METRIC_POINTS,
        metric_points,
        outputs.METRIC_POINTS.on(days, job="scoring"),
    )


def try_drift_tests(
    features: DataFrame, date_col: str, warehouse: Warehouse, baseline_path: str | None
) -> DataFrame | None:
    """Test ``features`` for drift against those at ``baseline_path`` (default: the warehouse baseline).

    Scores are valid without a drift check, so if the baseline is missing or unreadable, log it and return None.
    """
    path = baseline_path or warehouse.path(outputs.BASELINE_FEATURES)
    if not files.glob(warehouse.spark, path):
        logger.warning("there is no baseline at %s, so drift is not checked", path)
        return None
    try:
        return drift.feature_drift(
            warehouse.spark.read.parquet(path), features, date_col
        )
    except (PySparkException, Py4JJavaError):
        logger.exception("the drift check against %s could not run", path)
        return None


def log_drift(
    test_results: DataFrame,
    warehouse: Warehouse,
    jobs: Sequence[str],
    days: Sequence[date] | None,
    source: str,
) -> DataFrame:
    """Overwrite the drift log and alerts for these jobs and days, and return the drift result per ``job`` and day."""

    def overwrite_partitions(table: Table, df: DataFrame) -> None:
        warehouse.overwrite_summaries(table, df, {**table.on(days), "job": jobs})

    drift_log = materialize(drift.to_drift_log(test_results))
    daily_drift = drift.daily_drift(drift_log, keys=["job"])
    alerts = drift.drift_alerts(daily_drift, source, ["job"]).withColumn(
        "source", F.lit(source)
    )
    run_concurrently(
        warehouse.spark,
        partial(overwrite_partitions, outputs.DRIFT_REPORT, drift_log),
        partial(overwrite_partitions, outputs.DRIFT_ALERTS, alerts),
    )
    return daily_drift


def record_drift(
    test_results: DataFrame,
    date_col: str,
    days: Sequence[date],
    warehouse: Warehouse,
    job: str = DRIFT_JOB,
    source: str = drift.FEATURES,
) -> DataFrame:
    """Record the drift test results for ``days`` and return one drift result per day.

    Logs every test result, publishes metrics for each tested day, and writes an alert for each day with drift.
    A rerun overwrites what the same ``job`` wrote for these days.
    """
    job_results = test_results.filter(F.col(date_col).isin(list(days))).withColumns(
        {"report_date": F.col(date_col), "job": F.lit(job)}
    )
    daily_drift = log_drift(job_results, warehouse, [job], days, source)
    metric_cols = (
        metrics.DRIFT_FIGURES
        if source == drift.FEATURES
        else {metrics.DRIFT_DETECTED: "drift_detected"}
    )
    metric_points = metrics.as_metric_points(daily_drift, "report_date", metric_cols)
    warehouse.replace(
        outputs.METRIC_POINTS, metric_points, outputs.METRIC_POINTS.on(days, job=job)
    )
    return drift.with_untested_days(daily_drift.drop("job"), days)


def monitor_drift(
    baseline: DataFrame,
    snapshots: DataFrame,
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Run and record drift tests on the snapshots for ``days`` (default: yesterday), returning one result per day."""
    days = [utc_yesterday()] if days is None else list(days)
    test_results = drift.feature_drift(
        baseline, snapshots.filter(F.col("snapshot_date").isin(days)), "snapshot_date"
    )
    return record_drift(test_results, "snapshot_date", days, warehouse)


def monitor_drift_with_fallback(
    baseline: DataFrame,
    snapshots: DataFrame,
    prediction_log: DataFrame,
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Like ``monitor_drift``, but fall back to the logged probabilities for days without a snapshot.

    Returns each day's drift result with its ``source``, and a ``reason`` if no test could run.
    """
    days = [utc_yesterday()] if days is None else list(days)

    def count_rows_by_day(
        df: DataFrame, date_col: str, target_days: Sequence[date], source: str
    ) -> DataFrame:
        counts = (
            df.filter(F.col(date_col).isin(target_days))
            .groupBy(date_col)
            .count()
            .toDF("report_date", "current_rows")
        )
        return materialize(counts.withColumn("source", F.lit(source)))

    snapshot_counts = count_rows_by_day(
        snapshots, "snapshot_date", days, drift.FEATURES
    )
    score_counts = count_rows_by_day(
        prediction_log,
        "activity_date",
        sorted(set(days) - set(distinct_days(snapshot_counts, "report_date"))),
        drift.SCORES,
    )
    fallback_days = distinct_days(score_counts, "report_date")

    feature_drift = monitor_drift(
        baseline, snapshots, warehouse, sorted(set(days) - set(fallback_days))
    )
    daily_drift = feature_drift.withColumn("statistic", F.lit(None).cast("double"))
    if fallback_days:
        test_results = materialize(
            drift.run_score_drift_tests(
                prediction_log, fallback_days
            ).withColumnRenamed("activity_date", "report_date")
        )
        score_drift = record_drift(
            test_results, "report_date", fallback_days, warehouse, source=drift.SCORES
        )
        override_cols = {
            "drift_share": F.lit(None),
            "reason": F.when(F.isnotnull("reason"), "no_baseline"),
        }
        statistics = test_results.select("report_date", "statistic")
        daily_drift = daily_drift.unionByName(
            score_drift.withColumns(override_cols).join(
                statistics, "report_date", "left"
            )
        )

    daily_sources = build_date_spine(warehouse.spark, days, "report_date").join(
        snapshot_counts.union(score_counts), "report_date", "left"
    )
    return (
        daily_sources.fillna({"source": "none", "current_rows": 0})
        .join(daily_drift, "report_date")
        .select(
            "report_date",
            "source",
            "current_rows",
            "drift_share",
            F.col("statistic").alias("score_statistic"),
            "drift_detected",
            "reason",
        )
    )


def collect_run_metrics(
    model_cards: DataFrame,
    prediction_log: DataFrame,
    drift_log: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Write run metrics from the model cards, prediction log and drift log, overwriting runs already recorded."""
    run_metrics = metrics.training_metrics(model_cards).union(
        metrics.scoring_metrics(prediction_log)
    )
    return warehouse.replace(
        outputs.RUN_METRICS,
        run_metrics.union(metrics.drift_metrics(drift.daily_drift(drift_log))),
    )


def refresh_dashboard(
    prediction_log: DataFrame,
    drift_log: DataFrame,
    warehouse: Warehouse,
    lookback: panels.Lookback,
    tiers: Sequence[str] = panels.DEFAULT_TIERS,
) -> dict[str, DataFrame]:
    """Overwrite every panel table under ``panels/`` and return the tables by name."""
    prediction_log = lookback.select(prediction_log, "activity_date")
    drift_log = lookback.select(drift_log, "report_date")
    report_dates = distinct_days(drift_log, "report_date")
    tables = {
        "headline": panels.compute_headline_metrics(prediction_log, drift_log),
        "daily_fraud_rate": panels.compute_daily_fraud_rate(prediction_log),
        "tier_breakdown": panels.compute_tier_breakdown(prediction_log),
        "probability_histogram": panels.compute_probability_histogram(prediction_log),
        "top_risk": panels.get_top_risk_predictions(prediction_log),
        "prediction_page": panels.prediction_page(prediction_log, tiers),
        "drift_matrix": panels.build_drift_matrix(drift_log, report_dates),
        "wide_drift_matrix": panels.wide_drift_matrix(drift_log, report_dates),
        "most_drifted": panels.get_most_drifted_features(drift_log),
        "recent_drift": panels.get_recent_drift(drift_log),
    }
    write_tasks = (
        partial(write_panel, name, panel, warehouse) for name, panel in tables.items()
    )
    return dict(
        zip(tables, run_concurrently(warehouse.spark, *write_tasks), strict=True)
    )


def write_panel(name: str, panel: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.replace(Table(f"panels/{name}", dict(panel.dtypes)), panel)
