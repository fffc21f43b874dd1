"""Training pipeline: fit, tune, save and register an ensemble from call legs and suspect lists."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from callsift.models.catalog import ModelCatalog, model_stages
from callsift.models.ensemble import (
    STANDARD_SETTINGS,
    Settings,
    fit_ensemble,
    score_with_pipeline,
)
from callsift.models.model import LEARNERS, vote_column
from callsift.operators import drift, evaluation, labels
from callsift.operators.days import EARLY_SPLIT_FRACTION, distinct_days
from callsift.operators.labels import TEST, TRAIN, filter_by_split
from callsift.operators.metrics import run_name, scoring_summary, training_metrics
from callsift.operators.verdicts import REPORTED_DECIMALS
from callsift.plans.daily import score_stored_snapshots, write_snapshots
from callsift.plans.monitoring import record_drift
from callsift.schemas import MODEL_FEATURES, MODEL_METRICS, SUBSCRIBER_DAY
from callsift.session import run_concurrently
from callsift.sources import outputs
from callsift.sources.feeds import read_feeds, read_suspect_lists
from callsift.sources.scratch import materialize
from callsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Drift tends to persist, and retraining with only a few more days of labels would produce a near-identical model.
RETRAIN_COOLDOWN_DAYS = 10


@dataclass(frozen=True)
class TrainingRun:
    """Result of a training run: the published model card, per-split statistics and test set predictions."""

    card: Mapping[str, Any]
    splits: Mapping[str, Row]
    test_scores: DataFrame

    @property
    def version(self) -> str:
        return self.card["model_version"]


def write_training_set(
    legs: DataFrame, reports: DataFrame, warehouse: Warehouse
) -> DataFrame:
    return warehouse.replace(
        outputs.TRAINING_SET,
        labels.build_training_set(legs, reports),
        {"split": [TRAIN, TEST]},
    )


def write_baseline(labelled_df: DataFrame, warehouse: Warehouse) -> None:
    """Write the train split's features as the baseline for drift detection."""
    warehouse.replace(outputs.BASELINE_FEATURES, filter_by_split(labelled_df, TRAIN))


def _compute_metrics(scores: DataFrame) -> dict[str, float | None]:
    """Compute classification metrics at a 0.5 threshold, ROC AUC, and the threshold that maximizes F1."""
    cumulative_counts = evaluation.cumulative_score_counts(scores, [])
    metrics_row, auc_row, threshold_row = run_concurrently(
        scores.sparkSession,
        evaluation.classification_metrics(scores, [])
        .select("accuracy", "precision_score", "recall", "f1")
        .first,
        evaluation.roc_auc(cumulative_counts, [])
        .select(F.bround("roc_auc", REPORTED_DECIMALS))
        .first,
        evaluation.best_threshold(cumulative_counts, []).first,
    )
    return metrics_row.asDict() | {
        "roc_auc": auc_row[0],
        "threshold": threshold_row.best_threshold,
    }


def train(
    legs: DataFrame,
    reports: DataFrame,
    catalog: ModelCatalog,
    warehouse: Warehouse,
    settings: Settings = STANDARD_SETTINGS,
) -> TrainingRun:
    """Fit the ensemble on the earlier days, tune its threshold on the later ones, and publish it with its baseline."""
    return _fit_and_publish(
        write_training_set(legs, reports, warehouse), catalog, warehouse, settings
    )


def _fit_and_publish(
    labelled_df: DataFrame,
    catalog: ModelCatalog,
    warehouse: Warehouse,
    settings: Settings,
) -> TrainingRun:
    """Fit, evaluate and publish the ensemble, and write its drift baseline.

    The test split is scored with the model reloaded from storage, so the model card describes the artifact
    used for inference.
    """
    split_stats, pipeline = run_concurrently(
        warehouse.spark,
        labels.compute_label_balance(labelled_df).collect,
        lambda: fit_ensemble(filter_by_split(labelled_df, TRAIN), settings),
    )
    for row in split_stats:
        log.info(
            "%(split)s: %(first_date)s to %(last_date)s, %(caller_days)d rows, %(frauds)d frauds",
            row.asDict(),
        )

    now = datetime.now(timezone.utc)
    version = catalog.new_version(now)
    catalog.save_pipeline(version, pipeline)
    scored_df = score_with_pipeline(
        catalog.load_pipeline(version), filter_by_split(labelled_df, TEST)
    )
    scores = materialize(
        scored_df.select(
            *SUBSCRIBER_DAY, "label", *map(vote_column, LEARNERS), "fraud_probability"
        )
    )

    card = {
        "model_version": version,
        "trained_at": now,
        "feature_cols": list(MODEL_FEATURES),
        **_compute_metrics(scores),
    }
    catalog.publish(card)
    write_baseline(labelled_df, warehouse)
    threshold = F.lit(card["threshold"])
    predictions = scores.withColumns(
        {"threshold": threshold, "is_fraud": F.col("fraud_probability") >= threshold}
    )
    return TrainingRun(card, {row.split: row for row in split_stats}, predictions)


def train_from_csv(
    feeds: Sequence[str],
    suspect_lists: Mapping[str, str],
    warehouse: Warehouse,
    settings: Settings = STANDARD_SETTINGS,
    multiline: bool = False,
) -> TrainingRun:
    """Train on regional feeds and named suspect lists, and save the model to the warehouse."""
    spark = warehouse.spark
    legs = read_feeds(spark, feeds, multiline=multiline)
    reports = read_suspect_lists(spark, suspect_lists, multiline)
    return train(
        legs,
        reports,
        ModelCatalog(spark, trained=warehouse.models),
        warehouse,
        settings,
    )


def update_registry(catalog: ModelCatalog, warehouse: Warehouse) -> DataFrame:
    """Register the catalog's models. Stages are derived from the model cards, so this is idempotent."""
    return warehouse.replace(outputs.MODEL_REGISTRY, model_stages(catalog.cards()))


def register_run(
    run: TrainingRun, settings: Settings, catalog: ModelCatalog, warehouse: Warehouse
) -> DataFrame:
    """Record a run's parameters and metrics, register its model, and return a single-row summary."""
    is_new = F.col("model_version") == run.version
    card = catalog.cards().filter(is_new)
    params = asdict(settings) | {
        "train_share": EARLY_SPLIT_FRACTION,
        "features": len(MODEL_FEATURES),
    }
    params_map = F.create_map(
        *(F.lit(str(item)) for pair in params.items() for item in pair)
    )
    run_name_col = run_name("train", "model_version").alias("run_name")
    params_df = card.select(
        run_name_col, F.explode(params_map).alias("parameter", "value")
    )
    *_, registry = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(outputs.RUN_PARAMETERS, params_df),
        lambda: warehouse.replace(outputs.RUN_METRICS, training_metrics(card)),
        lambda: update_registry(catalog, warehouse),
    )

    version = F.col("model_version")
    row_counts = {
        "train_rows": run.splits[TRAIN].caller_days,
        "test_rows": run.splits[TEST].caller_days,
        "test_frauds": run.splits[TEST].frauds,
    }
    return registry.agg(
        F.lit(run.version).alias("model_version"),
        *(
            F.lit(count).cast("bigint").alias(name)
            for name, count in row_counts.items()
        ),
        *(
            F.lit(run.card[name]).cast("double").alias(name)
            for name in (*MODEL_METRICS, "threshold")
        ),
        F.bool_or(is_new & F.col("promoted")).alias("promoted"),
        F.max(F.when(~is_new & F.col("promoted"), version)).alias(
            "previous_production"
        ),
        F.max(F.when(F.col("stage") == "Production", version)).alias(
            "production_version"
        ),
    )


def train_and_register(
    legs: DataFrame,
    reports: DataFrame,
    catalog: ModelCatalog,
    warehouse: Warehouse,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Train a model, register the run and return its summary."""
    return register_run(
        train(legs, reports, catalog, warehouse, settings), settings, catalog, warehouse
    )


def _build_training_set_as_of(
    day: date, legs: DataFrame, reports: DataFrame
) -> DataFrame | None:
    """Build a point-in-time training set as of ``day``, or return None if either split is missing a class."""
    known_reports = (
        labels.filter_valid_reports(reports)
        .filter(F.col("report_date") <= day)
        .drop("report_date")
    )
    labelled_df = materialize(
        labels.build_training_set(
            legs.filter(F.col("batch_date") <= day), known_reports
        )
    )
    if labelled_df.select("split", "label").distinct().count() == 4:
        return labelled_df
    log.warning(
        "%s drifted, but the labels known by then are too few to train and tune on", day
    )
    return None


def retrain_on_drift(
    legs: DataFrame,
    reports: DataFrame,
    baseline: DataFrame,
    catalog: ModelCatalog,
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
    settings: Settings = STANDARD_SETTINGS,
    cooldown_days: int = RETRAIN_COOLDOWN_DAYS,
) -> DataFrame:
    """Score the daily batches for ``days`` (default: all) in date order, retraining when drift is detected.

    The new model is trained only on data available on the day of the drift. It is used for scoring from the next
    day, and its train split becomes the baseline. Retraining is skipped if the last one, in this run or an earlier
    one, was fewer than ``cooldown_days`` days ago, or if there are too few labels. Returns one row per day.
    """
    days = distinct_days(legs, "batch_date") if days is None else sorted(days)
    snapshots = write_snapshots(
        legs.filter(F.col("batch_date").isin(days)), days, warehouse
    )
    retrain_history = warehouse.progress("retrained")

    def find_retrain_trigger(
        drift_tests: DataFrame,
    ) -> tuple[date | None, DataFrame | None]:
        results = drift_tests.withColumnsRenamed(
            {"snapshot_date": "report_date", "drifted": "drift_detected"}
        )
        for day in distinct_days(
            drift.daily_drift(results).filter("drift_detected"), "report_date"
        ):
            cooldown_elapsed = not any(
                retrain_history.has(day - timedelta(days=offset))
                for offset in range(cooldown_days)
            )
            if (
                cooldown_elapsed
                and (labelled_df := _build_training_set_as_of(day, legs, reports))
                is not None
            ):
                return day, labelled_df
        return None, None

    # Each iteration processes days that share one model and baseline. Retraining invalidates the drift tests for all
    # later days, so the lookahead stops at the day on which the next retraining may be due.
    daily_results = []
    while days or not daily_results:
        lookahead_days = days[: max(cooldown_days, 1)]
        current_snapshots = snapshots.filter(
            F.col("snapshot_date").isin(lookahead_days)
        )
        drift_tests = materialize(
            drift.feature_drift(baseline, current_snapshots, "snapshot_date")
        )
        trigger_day, labelled_df = find_retrain_trigger(drift_tests)
        batch_days = (
            days[: days.index(trigger_day) + 1] if trigger_day else lookahead_days
        )
        drift_status = record_drift(
            drift_tests, "snapshot_date", batch_days, warehouse
        ).select(
            F.col("report_date").alias("batch_date"),
            "drift_share",
            "drift_detected",
            F.col("report_date").eqNullSafe(trigger_day).alias("retrained"),
        )
        scores = score_stored_snapshots(batch_days, catalog.load(), warehouse)
        summary = scoring_summary(scores, ["batch_date", "model_version", "threshold"])
        daily_results.append(drift_status.join(summary, "batch_date", "left"))
        if trigger_day:
            register_run(
                _fit_and_publish(labelled_df, catalog, warehouse, settings),
                settings,
                catalog,
                warehouse,
            )
            retrain_history.mark(trigger_day)
            baseline = warehouse.read(outputs.BASELINE_FEATURES)
        days = days[len(batch_days) :]
    return reduce(DataFrame.union, daily_results)
