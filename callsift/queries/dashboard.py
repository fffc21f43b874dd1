"""Queries for the monitoring dashboard panels, over a lookback window ending on a given reporting date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callsift.operators import panels
from callsift.operators.days import distinct_days
from callsift.operators.panels import Lookback
from callsift.plans import monitoring
from callsift.queries.context import create_scratch_warehouse
from callsift.sources.tables import read_table

# Use a fixed date rather than today so that query results are reproducible.
DEFAULT_LOOKBACK = Lookback(as_of=date(2026, 3, 12))


def _read_predictions(
    spark: SparkSession, tables: str, lookback: Lookback
) -> DataFrame:
    return lookback.select(read_table(spark, tables, "prediction_log"), "activity_date")


def _read_drift_checks(
    spark: SparkSession, tables: str, lookback: Lookback
) -> DataFrame:
    return lookback.select(read_table(spark, tables, "drift_report"), "report_date")


def dashboard_refresh(
    spark: SparkSession, tables: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Write every panel's table and return the headline metrics."""
    prediction_log = read_table(spark, tables, "prediction_log")
    drift_log = read_table(spark, tables, "drift_report")
    return monitoring.refresh_dashboard(
        prediction_log, drift_log, create_scratch_warehouse(spark), lookback
    )["headline"]


def daily_fraud_rate(
    spark: SparkSession, tables: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the prediction count and fraud rate for each day."""
    return panels.compute_daily_fraud_rate(_read_predictions(spark, tables, lookback))


def tier_breakdown(
    spark: SparkSession, tables: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the distribution of predictions by risk tier."""
    return panels.compute_tier_breakdown(_read_predictions(spark, tables, lookback))


def probability_histogram(
    spark: SparkSession, tables: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return a histogram of fraud probabilities with 40 equal-width bins, grouped by fraud flag."""
    return panels.compute_probability_histogram(
        _read_predictions(spark, tables, lookback)
    )


def top_risk(
    spark: SparkSession, tables: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the ten flagged predictions with the highest fraud probability."""
    return panels.get_top_risk_predictions(_read_predictions(spark, tables, lookback))


def prediction_page(
    spark: SparkSession, tables: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the top 500 HIGH and MEDIUM tier predictions, ordered by date and then probability, both descending."""
    return panels.prediction_page(_read_predictions(spark, tables, lookback))


def drift_matrix(
    spark: SparkSession, tables: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the drift status per feature and day. Also write a pivoted table with one column per day."""
    drift_checks = _read_drift_checks(spark, tables, lookback)
    days = distinct_days(drift_checks, "report_date")
    monitoring.write_panel(
        "wide_drift_matrix",
        panels.wide_drift_matrix(drift_checks, days),
        create_scratch_warehouse(spark),
    )
    return panels.build_drift_matrix(drift_checks, days)


def most_drifted(
    spark: SparkSession, tables: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the eight features that drifted most often."""
    return panels.get_most_drifted_features(_read_drift_checks(spark, tables, lookback))


def recent_drift(
    spark: SparkSession, tables: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the twenty most recent drift detections."""
    return panels.get_recent_drift(_read_drift_checks(spark, tables, lookback))
