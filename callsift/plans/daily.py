"""Daily scoring: turn a daily call leg file into a report, feature snapshot, prediction log rows and run summary.

Each stage reads the table written by the previous stage and overwrites only the partitions for its own
dates, so a run that fails at any point can safely be restarted.
"""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.keys import batch_date_of
from callsift.functions.values import safe_ratio
from callsift.models.model import Model
from callsift.operators import metrics
from callsift.operators.cleaning import (
    call_days,
    clean_legs,
    filter_legs_by_days,
    filter_parseable_legs,
)
from callsift.operators.days import build_date_spine, distinct_days
from callsift.operators.features import daily_file_features, model_features
from callsift.operators.verdicts import stamp_for_log
from callsift.plans.intake import read_extracts, read_landed_legs, write_extracts
from callsift.plans.monitoring import publish_fraud_rates, record_drift, try_drift_tests
from callsift.schemas import EXTRACT_COLUMNS, STITCH_COLUMNS, VERDICT
from callsift.session import run_concurrently
from callsift.sources import outputs
from callsift.sources.landing import Landing
from callsift.sources.scratch import materialize
from callsift.sources.warehouse import Partitions, Warehouse

ORIGIN = "daily"
BACKFILL_DAYS_PER_STEP = 31
RUN_METRIC_NAMES = (
    "msisdns_scored",
    "fraud_flagged",
    "fraud_rate_pct",
    "drift_detected",
    "drift_share",
)


def _read_snapshots(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    return warehouse.read(outputs.FEATURE_SNAPSHOTS, outputs.FEATURE_SNAPSHOTS.on(days))


def _daily_log_partitions(model: Model, days: Sequence[date] | None) -> Partitions:
    return outputs.PREDICTION_LOG.on(days, origin=ORIGIN, model_version=model.version)


def read_daily_scores(
    warehouse: Warehouse, model: Model, days: Sequence[date] | None = None
) -> DataFrame:
    """Read this model's logged predictions for the daily files of ``days`` (default: all days)."""
    prediction_log = warehouse.read(
        outputs.PREDICTION_LOG, _daily_log_partitions(model, days)
    )
    return prediction_log.select(
        "batch_date", "msisdn", F.col("activity_date").alias("call_date"), *VERDICT
    )


def write_snapshots(
    legs: DataFrame, days: Sequence[date], warehouse: Warehouse
) -> DataFrame:
    """Compute and write a separate feature snapshot for each batch date in ``days``.

    A late-arriving leg counts toward the file it arrived in, so no file can overwrite another's results.
    """
    features = daily_file_features(legs).withColumnRenamed(
        "batch_date", "snapshot_date"
    )
    return warehouse.replace(
        outputs.FEATURE_SNAPSHOTS, features, outputs.FEATURE_SNAPSHOTS.on(days)
    )


def score_stored_snapshots(
    days: Sequence[date], model: Model, warehouse: Warehouse
) -> DataFrame:
    """Score the stored snapshots for ``days``, write the prediction log and fraud reports, and return the scores."""
    predictions = model.judge(_read_snapshots(warehouse, days))
    log_rows = predictions.withColumnsRenamed(
        {"snapshot_date": "batch_date", "call_date": "activity_date"}
    )
    warehouse.replace(
        outputs.PREDICTION_LOG,
        stamp_for_log(log_rows, ORIGIN),
        _daily_log_partitions(model, days),
    )

    scores = read_daily_scores(warehouse, model, days)
    report = scores.withColumnsRenamed({"msisdn": "MSISDN", "call_date": "DATE"})
    warehouse.replace(
        outputs.FRAUD_REPORTS, report, outputs.FRAUD_REPORTS.on(days), clustered=True
    )
    return scores


def score_legs(
    legs: DataFrame, days: Sequence[date], model: Model, warehouse: Warehouse
) -> DataFrame:
    """Write snapshots, prediction log rows and reports for the batch dates in ``days``, and return the scores."""
    write_snapshots(legs, days, warehouse)
    return score_stored_snapshots(days, model, warehouse)


def score_daily_files(
    landing: Landing,
    model: Model,
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Score the landed files for the given batch dates (default: all). Files that share a date are combined."""
    files = landing.daily_files(days)
    return score_legs(
        landing.daily_legs(files),
        sorted({file.batch_date for file in files}),
        model,
        warehouse,
    )


def score_file(
    landing: Landing,
    file_key: str,
    model: Model,
    warehouse: Warehouse,
    baseline: str | None = None,
) -> DataFrame:
    """Score the batch date of the file at ``file_key`` end to end and return the run summary."""
    days = [landing.batch_date(file_key)]
    score_daily_files(landing, model, warehouse, days)
    return finalize_runs(days, model, warehouse, baseline)


def score_landed_legs(
    landing: Landing, model: Model, warehouse: Warehouse
) -> DataFrame:
    """Score unvalidated landed files of any layout and return the scores joined to their features.

    Files missing a required column or a batch date are skipped.
    """
    legs = read_landed_legs(landing, incomplete_files="skip")
    dated_legs = legs.select(
        *STITCH_COLUMNS, batch_date_of(F.col("file_key")).alias("batch_date")
    )
    dated_legs = materialize(dated_legs.dropna(subset=["batch_date"]))
    days = distinct_days(dated_legs, "batch_date")
    features = write_snapshots(dated_legs, days, warehouse).withColumnRenamed(
        "snapshot_date", "batch_date"
    )
    return features.join(
        score_stored_snapshots(days, model, warehouse),
        ["batch_date", "msisdn", "call_date"],
    )


def _check_drift(
    days: Sequence[date], warehouse: Warehouse, baseline: str | None
) -> DataFrame:
    """Return each day's drift result. If the check cannot run, report no drift and a null drift share."""
    test_results = try_drift_tests(
        _read_snapshots(warehouse, days), "snapshot_date", warehouse, baseline
    )
    if test_results is None:
        default_cols = {
            "drift_detected": F.lit(False),
            "drift_share": F.lit(None).cast("double"),
        }
        return build_date_spine(warehouse.spark, days, "batch_date").withColumns(
            default_cols
        )
    daily_drift = record_drift(test_results, "snapshot_date", days, warehouse)
    return daily_drift.select(
        F.col("report_date").alias("batch_date"), "drift_detected", "drift_share"
    )


def finalize_runs(
    days: Sequence[date],
    model: Model,
    warehouse: Warehouse,
    baseline: str | None = None,
) -> DataFrame:
    """Check the scored files for ``days`` for drift, record run metrics, and return one summary row per day.

    ``baseline`` is the path to the training features and defaults to those stored in the warehouse.
    """
    snapshot_counts = (
        _read_snapshots(warehouse, days)
        .groupBy("snapshot_date")
        .count()
        .toDF("batch_date", "msisdns_scored")
    )
    scores_by_day = read_daily_scores(warehouse, model, days).groupBy("batch_date")
    log_counts = scores_by_day.agg(
        F.count_if("is_fraud").alias("fraud_flagged"), F.count("*").alias("rows_logged")
    )
    date_spine = build_date_spine(warehouse.spark, days, "batch_date")
    counts = (
        date_spine.join(snapshot_counts, "batch_date", "left")
        .join(log_counts, "batch_date", "left")
        .fillna(0)
    )
    fraud_rate = safe_ratio(F.col("fraud_flagged"), F.col("msisdns_scored"))
    summary = materialize(
        counts.join(
            _check_drift(days, warehouse, baseline), "batch_date", "left"
        ).select(
            "batch_date",
            "msisdns_scored",
            "fraud_flagged",
            F.bround(fraud_rate * 100, 2).alias("fraud_rate_pct"),
            F.lit(model.version).alias("model_version"),
            "rows_logged",
            "drift_detected",
            "drift_share",
        )
    )

    run_name = metrics.run_name("file", "batch_date", "model_version")
    run_metrics = metrics.as_run_metrics(
        summary, run_name, "batch_date", RUN_METRIC_NAMES
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(outputs.RUN_METRICS, run_metrics),
        lambda: publish_fraud_rates(
            summary.withColumn("fraud_rate", fraud_rate), "batch_date", days, warehouse
        ),
    )
    return summary


def run_daily_pipeline(
    legs: DataFrame,
    model: Model,
    warehouse: Warehouse,
    run_id: str,
    day: date | None = None,
) -> DataFrame:
    """Write unsampled extracts of the feed legs, score them, and publish each day's fraud rate for alerting.

    Rerunning with the same ``run_id`` resumes after the last completed stage.
    """
    progress = warehouse.progress(f"daily_chain-{run_id}")
    days = [day] if day else call_days(legs)
    if not progress.has("extracted"):
        write_extracts(
            clean_legs(filter_legs_by_days(legs, days), EXTRACT_COLUMNS),
            warehouse,
            days,
            clustered=True,
        )
        progress.mark("extracted")

    extracts = read_extracts(warehouse, days)
    if not progress.has(f"scored-{model.version}"):
        score_legs(extracts, days, model, warehouse)
        progress.mark(f"scored-{model.version}")

    daily_stats = (
        read_daily_scores(warehouse, model, days)
        .groupBy("call_date")
        .agg(
            F.count("*").alias("scored"),
            F.count_if("is_fraud").alias("fraud"),
            F.avg("fraud_probability").alias("mean_probability"),
        )
    )
    fraud_rates = metrics.with_fraud_rate(daily_stats)
    publish_fraud_rates(fraud_rates, "call_date", days, warehouse)
    extract_counts = extracts.groupBy(F.col("batch_date").alias("call_date")).agg(
        F.count("*").alias("extract_rows")
    )
    return extract_counts.join(fraud_rates, "call_date")


def backfill(
    legs: DataFrame,
    model: Model,
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
    force: bool = False,
    days_per_step: int = BACKFILL_DAYS_PER_STEP,
) -> DataFrame:
    """Score the call dates in ``days`` (default: all) using all their legs, including late-arriving ones.

    Dates already completed for this model are skipped unless ``force`` is set. Raw legs are read once and
    partitioned by day, so each step reads only its own partitions.
    """
    days = call_days(legs) if days is None else days
    progress = warehouse.progress(f"backfill-{model.version}")
    pending_days = [day for day in days if force or not progress.has(day)]
    table = outputs.BACKFILLED_SCORES
    if len(pending_days) > days_per_step and "call_date" not in legs.columns:
        legs = materialize(
            filter_parseable_legs(
                filter_legs_by_days(legs, pending_days).select(*STITCH_COLUMNS)
            ),
            partition_by="call_date",
        )
    for step_days in batched(pending_days, days_per_step):
        features = model_features(
            filter_legs_by_days(legs, step_days), peer_day="call_date"
        )
        warehouse.replace(
            table,
            model.judge(features),
            table.on(step_days, model_version=model.version),
        )
        progress.mark(*step_days)
    return warehouse.read(table, table.on(days, model_version=model.version))
