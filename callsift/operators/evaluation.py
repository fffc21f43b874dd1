"""Exact evaluation metrics for model scores against labels.

The input has ``fraud_probability``, a 0/1 ``label`` and any grouping ``keys`` that identify the models to evaluate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.values import probability_bin, safe_ratio
from callsift.operators.labels import with_label
from callsift.operators.ordered import with_running_totals
from callsift.operators.verdicts import (
    DEFAULT_THRESHOLD,
    LOG_KEY,
    REPORTED_DECIMALS,
    get_latest_per_key,
)

# Keeps the F1 of a candidate threshold defined when precision and recall are both 0.
F1_SMOOTHING = 1e-10
CALIBRATION_BINS = 10


def labelled_predictions(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each model's latest logged score per subscriber-day, labelled from the suspect lists."""
    latest = get_latest_per_key(
        log, [*LOG_KEY, "model_version"], "log_id", ["fraud_probability", "threshold"]
    )
    return with_label(latest, reports, "activity_date")


def confusion_counts(flagged: Column) -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    fraud = F.col("label") == 1
    cells = {
        "tp": flagged & fraud,
        "fp": flagged & ~fraud,
        "fn": ~flagged & fraud,
        "tn": ~flagged & ~fraud,
    }
    return [F.count_if(condition).alias(name) for name, condition in cells.items()]


def confusion_ratios() -> dict[str, Column]:
    """Return accuracy, precision, recall and F1 from the confusion counts. Each is 0 if its denominator is 0."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": safe_ratio(tp + tn, tp + fp + fn + tn),
        "precision_score": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
    }


def classification_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    threshold: Column | float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts and rounded metrics, treating scores at or above ``threshold`` as positive."""
    counts = predictions.groupBy(*keys).agg(
        *confusion_counts(F.col("fraud_probability") >= threshold)
    )
    return counts.withColumns(
        {
            name: F.bround(ratio, REPORTED_DECIMALS)
            for name, ratio in confusion_ratios().items()
        }
    )


def metrics_at_both_cutoffs(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``classification_metrics`` at the default threshold ('half') and each row's ``threshold`` ('tuned')."""
    cutoffs = F.create_map(
        F.lit("half"), F.lit(DEFAULT_THRESHOLD), F.lit("tuned"), "threshold"
    )
    exploded = predictions.select("*", F.explode(cutoffs).alias("cutoff", "level"))
    return classification_metrics(exploded, [*keys, "cutoff"], F.col("level"))


def cumulative_score_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct ``score``, with running and overall totals.

    Running totals start at the highest score. The result is the input to ``pr_curve``, ``best_threshold``
    and ``roc_auc``.
    """
    counts = predictions.groupBy(*keys, F.col("fraud_probability").alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    return with_running_totals(
        counts, keys, "score", ["positives", "negatives"], descending=True
    )


def pr_curve(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision and recall using each distinct score as an inclusive threshold."""
    true_positives = F.col("positives_so_far")
    flagged = true_positives + F.col("negatives_so_far")
    return score_counts.select(
        *keys,
        "score",
        flagged.alias("flagged"),
        true_positives.alias("true_positives"),
        (true_positives / flagged).alias("precision_score"),
        safe_ratio(true_positives, F.col("positives_total")).alias("recall"),
    )


def best_threshold(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the threshold that maximises F1, breaking ties by the lowest score."""
    precision = F.col("precision_score")
    recall = F.col("recall")
    curve = pr_curve(score_counts, keys).withColumn(
        "f1", 2 * precision * recall / (precision + recall + F1_SMOOTHING)
    )
    point = F.struct(
        F.col("score").alias("best_threshold"), "flagged", precision, recall, "f1"
    )
    best = curve.groupBy(*keys).agg(
        F.max_by(point, F.struct("f1", -F.col("score"))).alias("best")
    )
    return best.select(*keys, "best.*")


def roc_auc(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC AUC as the probability that a positive scores higher than a negative, with ties counting half.

    The result is 0 if there are no positives, and null if there are positives but no negatives.
    """
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    u_statistic = F.sum(
        F.col("negatives") * (F.col("positives_so_far") - F.col("positives") / 2)
    )
    auc = F.when(
        positives > 0, F.try_divide(u_statistic, positives.cast("double") * negatives)
    ).otherwise(0.0)
    return score_counts.groupBy(*keys).agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("roc_auc")
    )


def calibration(
    predictions: DataFrame, keys: Sequence[str], num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean predicted probability, observed positive rate and Brier score per probability bin."""
    probability = F.col("fraud_probability")
    label = F.col("label")
    return predictions.groupBy(
        *keys, probability_bin(probability, num_bins).alias("band")
    ).agg(
        F.count("*").alias("scored"),
        F.sum(label).alias("positives"),
        F.avg(probability).alias("mean_probability"),
        F.avg(label).alias("observed_rate"),
        F.avg(F.pow(probability - label, 2)).alias("brier_score"),
    )
