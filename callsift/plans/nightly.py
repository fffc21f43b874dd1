"""Nightly job: write activity features to the feature store, score them as records, and check for drift."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.values import total
from callsift.models.model import Model
from callsift.operators.cleaning import filter_legs_by_days
from callsift.operators.metrics import scoring_metrics
from callsift.operators.records import activity_to_records, validate_records
from callsift.operators.verdicts import stamp_for_log
from callsift.plans.incremental import store_activity
from callsift.plans.monitoring import record_drift, try_drift_tests
from callsift.plans.scoring import predict_records
from callsift.schemas import ACTIVITY_COLUMNS, VERDICT
from callsift.session import run_concurrently
from callsift.sources import outputs
from callsift.sources.feeds import read_feeds
from callsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ORIGIN = "nightly"


@dataclass(frozen=True)
class FeatureBuildResult:
    """The stored features for a run's dates, with counts of clean legs loaded and feature rows written."""

    features: DataFrame
    legs_loaded: int
    rows_written: int


def _store_activity(
    legs: DataFrame, warehouse: Warehouse, day: date | None
) -> DataFrame:
    days = [day] if day else None
    return store_activity(filter_legs_by_days(legs, days), warehouse, days)


def build_feature_store(
    source: str, warehouse: Warehouse, day: date | None = None, multiline: bool = False
) -> FeatureBuildResult:
    """Build and store activity features for ``day`` (default: all days) from a directory of CSV files."""
    legs = read_feeds(
        warehouse.spark, [source], ACTIVITY_COLUMNS, strict=True, multiline=multiline
    )
    features = _store_activity(legs, warehouse, day)
    result = FeatureBuildResult(
        features, *features.agg(total("total_calls_1day"), F.count("*")).first()
    )
    log.info(
        "loaded %d legs and wrote %d feature rows",
        result.legs_loaded,
        result.rows_written,
    )
    return result


def _score_activity(
    features: DataFrame, days: list[date], model: Model, warehouse: Warehouse
) -> DataFrame:
    records = activity_to_records(features)
    validated = validate_records(records)
    invalid = validated.filter(~F.col("is_valid"))
    warehouse.replace(
        outputs.INVALID_ACTIVITY,
        invalid,
        outputs.INVALID_ACTIVITY.on(days),
        clustered=True,
    )

    predictions = predict_records(
        validated.filter("is_valid").select(*records.columns), model
    )
    log_rows = stamp_for_log(
        predictions.withColumn("batch_date", F.col("activity_date")),
        ORIGIN,
        features.count(),
    )
    partitions = outputs.PREDICTION_LOG.on(
        days, origin=ORIGIN, model_version=model.version
    )
    prediction_log = warehouse.replace(outputs.PREDICTION_LOG, log_rows, partitions)
    warehouse.replace(outputs.RUN_METRICS, scoring_metrics(prediction_log, ORIGIN))
    return prediction_log.select(
        "msisdn", F.col("activity_date").alias("call_date"), *VERDICT
    )


def _check_drift(
    features: DataFrame, days: list[date], warehouse: Warehouse, baseline: str | None
) -> None:
    if (
        test_results := try_drift_tests(features, "call_date", warehouse, baseline)
    ) is not None:
        record_drift(test_results, "call_date", days, warehouse, ORIGIN)


def run_nightly(
    legs: DataFrame,
    baseline: str | None,
    model: Model,
    warehouse: Warehouse,
    day: date | None = None,
) -> DataFrame:
    """Run the nightly job for ``day`` (default: all days) and return the logged scores.

    Numbers that only receive calls are scored too. Drift is tested on the three activity features that also exist
    at the ``baseline`` path (default: the warehouse baseline). Scoring still runs if the baseline is missing.
    """
    features = _store_activity(legs, warehouse, day)
    days = [day] if day else warehouse.days(outputs.ACTIVITY_FEATURES)
    scores, _ = run_concurrently(
        warehouse.spark,
        lambda: _score_activity(features, days, model, warehouse),
        lambda: _check_drift(features, days, warehouse, baseline),
    )
    return scores
