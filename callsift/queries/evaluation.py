"""Queries that evaluate each model version's logged predictions, using the suspect lists as ground truth."""

from pyspark.sql import DataFrame, SparkSession

from callsift.operators import evaluation
from callsift.sources.tables import read_table

_MODEL_KEYS = ["model_version"]


def _read_labelled_log(spark: SparkSession, tables: str) -> DataFrame:
    prediction_log = read_table(spark, tables, "prediction_log")
    reports = read_table(spark, tables, "suspect_reports")
    return evaluation.labelled_predictions(prediction_log, reports)


def _compute_cumulative_score_counts(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.cumulative_score_counts(
        _read_labelled_log(spark, tables), _MODEL_KEYS
    )


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 at both 0.5 and the tuned threshold."""
    return evaluation.metrics_at_both_cutoffs(
        _read_labelled_log(spark, tables), _MODEL_KEYS
    )


def pr_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision and recall at every distinct logged score."""
    return evaluation.pr_curve(
        _compute_cumulative_score_counts(spark, tables), _MODEL_KEYS
    )


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return evaluation.roc_auc(
        _compute_cumulative_score_counts(spark, tables), _MODEL_KEYS
    )


def best_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Find the threshold that maximizes F1 on the logged predictions."""
    return evaluation.best_threshold(
        _compute_cumulative_score_counts(spark, tables), _MODEL_KEYS
    )


def score_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Compare predicted probabilities with the observed rate of reported subscriber-days."""
    return evaluation.calibration(_read_labelled_log(spark, tables), _MODEL_KEYS)
