"""Convert fraud probabilities to verdicts, and build and query the prediction log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.ordered import with_serial_id
from callsift.schemas import VERDICT

DEFAULT_THRESHOLD = 0.5
# The MEDIUM tier starts at this fraction of the threshold.
MEDIUM_THRESHOLD_RATIO = 0.6
REPORTED_DECIMALS = 4

LOG_KEY = ("msisdn", "activity_date")


def risk_tier(probability: Column, threshold: float) -> Column:
    is_low_risk = probability < threshold * MEDIUM_THRESHOLD_RATIO
    return (
        F.when(is_low_risk, "LOW")
        .when(probability < threshold, "MEDIUM")
        .otherwise("HIGH")
    )


def with_verdict(scored: DataFrame, model_version: str, threshold: float) -> DataFrame:
    """Classify ``fraud_probability`` against the threshold, and record the model version and threshold used."""
    probability = F.col("fraud_probability")
    return scored.withColumns(
        {
            "is_fraud": probability >= threshold,
            "risk_tier": risk_tier(probability, threshold),
            "model_version": F.lit(model_version),
            "threshold": F.lit(threshold),
        }
    )


def round_probability(predictions: DataFrame) -> DataFrame:
    """Round the probability for reporting. Verdicts use the unrounded value, so the two may appear inconsistent."""
    return predictions.withColumn(
        "fraud_probability", F.bround("fraud_probability", REPORTED_DECIMALS)
    )


def stamp_for_log(
    predictions: DataFrame, origin: Column | str, max_rows: int = 0
) -> DataFrame:
    """Add the prediction log's audit columns: source job, source record, timestamp and ``log_id``.

    The ID is unique, and orders the predictions for a subscriber-day by time and then by ``batch_date``.
    ``max_rows``, if known, is used to size the tasks that assign the IDs.
    """
    record_id = (
        F.col("record_id") if "record_id" in predictions.columns else F.lit(None)
    )
    audit_cols = {
        "origin": F.lit(origin),
        "record_id": record_id,
        "predicted_at": F.current_timestamp(),
    }
    order_cols = ["batch_date", "origin", "activity_date"]
    return with_serial_id(
        predictions.withColumns(audit_cols), "log_id", "msisdn", order_cols, max_rows
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the highest ``order_col`` per key. ``order_col`` must be unique per key."""
    return df.groupBy(*keys).agg(
        *(F.max_by(name, order_col).alias(name) for name in columns)
    )


def filter_unlogged(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Keep the candidates whose subscriber-day has not been logged for the same model version."""
    join_keys = [*LOG_KEY, "model_version"]
    return candidates.join(log.select(*join_keys).distinct(), join_keys, "left_anti")


def find_tier_changes(log: DataFrame, threshold: float) -> DataFrame:
    """Return the log rows whose verdict or risk tier would change under ``threshold``."""
    probability = F.col("fraud_probability")
    return log.select(
        "log_id",
        *LOG_KEY,
        probability,
        F.lit(threshold).alias("new_threshold"),
        F.col("is_fraud").alias("old_is_fraud"),
        (probability >= threshold).alias("new_is_fraud"),
        F.col("risk_tier").alias("old_tier"),
        risk_tier(probability, threshold).alias("new_tier"),
    ).filter(
        (F.col("old_is_fraud") != F.col("new_is_fraud"))
        | (F.col("old_tier") != F.col("new_tier"))
    )


def current_verdicts(log: DataFrame) -> DataFrame:
    """The newest scoring of each subscriber-day. An unknown time is the oldest; a repeated row counts once."""
    latest = F.max(F.struct("predicted_at", "log_id", *VERDICT))
    verdicts = log.groupBy(*LOG_KEY).agg(
        latest.alias("newest"),
        F.count_distinct("log_id").alias("scorings"),
        (F.min("is_fraud") != F.max("is_fraud")).alias("verdict_changed"),
    )
    return verdicts.select(*LOG_KEY, "newest.*", "scorings", "verdict_changed").drop(
        "predicted_at"
    )


def get_flag_events(log: DataFrame) -> DataFrame:
    return log.filter("is_fraud").select(*LOG_KEY, "log_id", "fraud_probability")


def confirmed_flags(events: DataFrame) -> DataFrame:
    """Return the subscriber-days that were both flagged and reported.

    ``events`` is the union of flags, which have a ``log_id``, and reports, which have a ``feed``. Aggregating
    the union avoids a many-to-many join between each day's flags and reports.
    """
    aggregated = events.groupBy(*LOG_KEY).agg(
        F.count_distinct("log_id").alias("flag_rows"),
        F.max("fraud_probability").alias("peak_probability"),
        F.sort_array(F.collect_set("feed")).alias("feeds"),
    )
    return aggregated.filter((F.col("flag_rows") > 0) & (F.size("feeds") > 0))
