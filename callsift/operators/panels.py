"""Tables for the monitoring dashboard. Repeated predictions and drift checks are not deduplicated."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.values import format_percent, probability_bin, safe_ratio
from callsift.operators.days import explode_days
from callsift.operators.ordered import rank_top_n

DEFAULT_LOOKBACK_DAYS = 14
MAX_LOOKBACK_DAYS = 30
DEFAULT_TIERS = ("HIGH", "MEDIUM")


@dataclass(frozen=True)
class Lookback:
    """A date filter for rows at most ``days`` before ``as_of``. There is no upper bound."""

    as_of: date
    days: int = DEFAULT_LOOKBACK_DAYS

    def __post_init__(self) -> None:
        if not 1 <= self.days <= MAX_LOOKBACK_DAYS:
            raise ValueError(
                f"the lookback must be 1 to {MAX_LOOKBACK_DAYS} days, not {self.days}"
            )

    def select(self, log: DataFrame, date_col: str) -> DataFrame:
        return log.filter(F.col(date_col) >= self.as_of - timedelta(days=self.days))


def compute_headline_metrics(log: DataFrame, drift_log: DataFrame) -> DataFrame:
    """Return one row of summary metrics. Each is 0 if it has no input rows."""
    scored_count = F.count("*")
    fraud_count = F.count_if("is_fraud")
    avg_confidence = F.avg(F.when(F.col("is_fraud"), F.col("fraud_probability")))
    drift_days = drift_log.filter("drift_detected").agg(F.count_distinct("report_date"))
    return log.agg(
        scored_count.alias("total_scored"),
        fraud_count.alias("total_fraud"),
        (safe_ratio(fraud_count, scored_count) * 100).alias("fraud_rate_pct"),
        F.coalesce(avg_confidence, F.lit(0.0)).alias("avg_fraud_confidence"),
    ).withColumn("drift_days", drift_days.scalar())


def compute_daily_fraud_rate(log: DataFrame) -> DataFrame:
    scored_count = F.count("*")
    fraud_count = F.count_if("is_fraud")
    return log.groupBy("activity_date").agg(
        scored_count.alias("scored"),
        fraud_count.alias("fraud"),
        (fraud_count / scored_count * 100).alias("rate"),
    )


def compute_tier_breakdown(log: DataFrame) -> DataFrame:
    tier_counts = log.groupBy("risk_tier").agg(F.count("*").alias("scored"))
    return tier_counts.withColumn(
        "share", F.col("scored") / F.sum("scored").over(Window.partitionBy())
    )


def compute_probability_histogram(log: DataFrame, num_bins: int = 40) -> DataFrame:
    bin_index = F.col("bin")
    counts = log.groupBy(
        probability_bin(F.col("fraud_probability"), num_bins).alias("bin"), "is_fraud"
    ).count()
    return counts.select(
        bin_index,
        "is_fraud",
        (bin_index / num_bins).alias("bin_start"),
        ((bin_index + 1) / num_bins).alias("bin_end"),
        F.col("count").alias("scored"),
    )


def get_top_risk_predictions(log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the flagged predictions with the highest fraud probability. An ``msisdn`` can appear more than once."""
    top = rank_top_n(
        log.filter("is_fraud"),
        [F.desc("fraud_probability"), "msisdn", "activity_date", "log_id"],
        limit,
    )
    probability_text = format_percent(F.col("fraud_probability"), 2).alias(
        "probability_text"
    )
    return top.select(
        "place",
        "msisdn",
        "activity_date",
        "fraud_probability",
        "risk_tier",
        probability_text,
    )


def prediction_page(
    log: DataFrame, tiers: Sequence[str] = DEFAULT_TIERS, limit: int = 500
) -> DataFrame:
    """Return the top predictions in ``tiers`` by latest date, then highest probability. Empty ``tiers`` means all."""
    filtered = log.filter(F.col("risk_tier").isin(*tiers)) if tiers else log
    page = rank_top_n(
        filtered,
        [F.desc("activity_date"), F.desc("fraud_probability"), "msisdn", "log_id"],
        limit,
    )
    return page.select(
        "place",
        "activity_date",
        "msisdn",
        "fraud_probability",
        "risk_tier",
        "model_version",
    )


def _collect_drifted_days(drift_log: DataFrame) -> DataFrame:
    drifted_day = F.when(F.col("drift_detected"), F.col("report_date"))
    return drift_log.groupBy("feature").agg(
        F.collect_set(drifted_day).alias("drifted_on")
    )


def build_drift_matrix(drift_log: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return one row per logged feature and day in ``days``: 1 if any check that day detected drift, else 0."""
    feature_days = _collect_drifted_days(drift_log).withColumn(
        "report_date", explode_days(days)
    )
    drifted = F.array_contains("drifted_on", F.col("report_date")).cast("int")
    return feature_days.select("feature", "report_date", drifted.alias("drifted"))


def wide_drift_matrix(drift_log: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the drift matrix in wide format, with one row per feature and one column per day."""
    columns = (
        F.array_contains("drifted_on", F.lit(day)).cast("int").alias(day.isoformat())
        for day in days
    )
    return _collect_drifted_days(drift_log).select("feature", *columns)


def get_most_drifted_features(drift_log: DataFrame, limit: int = 8) -> DataFrame:
    counts = (
        drift_log.filter("drift_detected")
        .groupBy("feature")
        .agg(F.count("*").alias("drifted_rows"))
    )
    return rank_top_n(counts, [F.desc("drifted_rows"), "feature"], limit).select(
        "place", "feature", "drifted_rows"
    )


def get_recent_drift(drift_log: DataFrame, limit: int = 20) -> DataFrame:
    latest = rank_top_n(
        drift_log.filter("drift_detected"),
        [F.desc("report_date"), "feature", "report_id"],
        limit,
    )
    return latest.select("place", "report_date", "feature", "drift_score")
