"""Detect drift by testing each day's features against a baseline.

All features and days are tested in one job, using exact counts per distinct value. Nulls, NaN and
infinities are excluded, and a feature is skipped for a day if either the baseline or that day has no values.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from callsift.functions.values import format_percent
from callsift.operators.days import build_date_spine, distinct_days, split_days
from callsift.operators.distributions import compare_distributions
from callsift.operators.ordered import with_serial_id
from callsift.schemas import MODEL_FEATURES

# Drift thresholds: a feature's minimum distance or maximum p-value, and a day's minimum fraction of drifted features.
DISTANCE_THRESHOLD = 0.1
SIGNIFICANCE = 0.05
DRIFTED_FRACTION_THRESHOLD = 0.5
# Above this baseline size even tiny differences are significant, so distance metrics replace significance tests.
LARGE_BASELINE_ROWS = 1000
# Features with at most this many distinct values are tested as categorical.
LOW_CARDINALITY_LIMIT = 5
# Lower bound on the standard deviation used to normalize a distance.
MIN_STDDEV = 0.001

SAMPLE_SIZE_COLUMNS = ("baseline_rows", "current_rows")

# Drift sources and their alert subject prefixes.
FEATURES, SCORES = "features", "scores"
_ALERT_SUBJECTS = {
    FEATURES: "Feature drift detected — ",
    SCORES: "Score drift detected — ",
}


def shared_features(baseline: DataFrame, current: DataFrame) -> list[str]:
    """Return the model features present in both DataFrames, in model order."""
    shared_columns = set(baseline.columns) & set(current.columns)
    return [name for name in MODEL_FEATURES if name in shared_columns]


def low_cardinality_features(baseline: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the features that may have low cardinality, so that categorical tests can skip reading the others."""
    estimates = baseline.agg(
        F.array(*(F.approx_count_distinct(name, 0.2) for name in features))
    ).first()[0]
    return [
        name
        for name, estimate in zip(features, estimates)
        if estimate <= 4 * LOW_CARDINALITY_LIMIT
    ]


def compare_features(
    baseline: DataFrame, current: DataFrame, day_column: str
) -> DataFrame:
    """Compute the comparison statistics that the drift tests use, for every shared model feature."""
    return compare_distributions(
        baseline, current, day_column, shared_features(baseline, current)
    )


def _test_result(
    test_name: str,
    statistic: Column,
    p_value: Column,
    threshold: float,
    drifted: Column,
) -> Column:
    return F.struct(
        F.lit(test_name).alias("test"),
        statistic.alias("statistic"),
        p_value.alias("p_value"),
        F.lit(threshold).alias("threshold"),
        drifted.alias("drifted"),
    )


def _distance_test_result(
    test_name: str, statistic: Column, threshold: float
) -> Column:
    return _test_result(
        test_name,
        statistic,
        F.lit(None).cast("double"),
        threshold,
        statistic >= threshold,
    )


def wasserstein(threshold: float = DISTANCE_THRESHOLD) -> Column:
    """Test the Wasserstein distance (the area between the two CDFs), normalized by the baseline standard deviation."""
    statistic = F.col("distance") / F.greatest("baseline_spread", F.lit(MIN_STDDEV))
    return _distance_test_result("wasserstein", statistic, threshold)


def jensen_shannon(threshold: float = DISTANCE_THRESHOLD) -> Column:
    """Test the Jensen-Shannon distance (the square root of the divergence) of value frequencies, using natural logs."""
    return _distance_test_result(
        "jensen_shannon", F.sqrt(F.greatest("divergence", F.lit(0.0))), threshold
    )


def kolmogorov_smirnov(significance: float = SIGNIFICANCE) -> Column:
    """Test the two-sample Kolmogorov-Smirnov statistic (the maximum CDF gap), using its asymptotic p-value."""
    statistic = F.col("largest_gap")
    p_value = kolmogorov_tail(
        statistic / F.sqrt(1 / F.col("baseline_rows") + 1 / F.col("current_rows"))
    )
    return _test_result("ks", statistic, p_value, significance, p_value <= significance)


def chi_square(significance: float = SIGNIFICANCE) -> Column:
    """Test goodness of fit to the baseline proportions. A value absent from the baseline always counts as drift."""
    statistic = F.col("chi_square")
    p_value = F.coalesce(
        chi_square_tail(statistic, (F.col("distinct_values") - 1).cast("int")),
        F.lit(0.0),
    )
    return _test_result(
        "chi_square", statistic, p_value, significance, p_value < significance
    )


def z_test(significance: float = SIGNIFICANCE) -> Column:
    """Build the pooled two-proportion z-test, for features with at most two distinct values."""
    p_value = normal_two_sided_tail(F.col("z"))
    return _test_result(
        "z_test", F.col("z"), p_value, significance, p_value < significance
    )


def select_drift_test(
    threshold: float = DISTANCE_THRESHOLD, significance: float = SIGNIFICANCE
) -> Column:
    """Select one of the five drift tests based on the baseline size and the feature's cardinality."""
    is_large_baseline = F.col("baseline_rows") > LARGE_BASELINE_ROWS
    cardinality = F.col("distinct_values")
    return (
        F.when(
            is_large_baseline & (cardinality > LOW_CARDINALITY_LIMIT),
            wasserstein(threshold),
        )
        .when(is_large_baseline, jensen_shannon(threshold))
        .when(cardinality > LOW_CARDINALITY_LIMIT, kolmogorov_smirnov(significance))
        .when(cardinality > 2, chi_square(significance))
        .otherwise(z_test(significance))
    )


def apply_test(comparison: DataFrame, test: Column) -> DataFrame:
    """Add a test's ``test``, ``statistic``, ``p_value``, ``threshold`` and ``drifted`` columns to a comparison."""
    return comparison.select("*", F.inline(F.array(test)))


def feature_drift(
    baseline: DataFrame, current: DataFrame, day_column: str, test: Column | None = None
) -> DataFrame:
    """Test every shared model feature for drift on each day, selecting the test automatically by default."""
    results = apply_test(
        compare_features(baseline, current, day_column),
        select_drift_test() if test is None else test,
    )
    return results.select(
        day_column,
        "feature",
        *SAMPLE_SIZE_COLUMNS,
        "distinct_values",
        "test",
        "statistic",
        "p_value",
        "threshold",
        "drifted",
    )


def run_score_drift_tests(
    log: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Test the logged probabilities of the later days, optionally limited to ``days``, against the earlier days."""
    baseline_days, later_days = split_days(distinct_days(log, "activity_date"))
    test_days = later_days if days is None else sorted(set(later_days) & set(days))
    baseline, current = (
        log.filter(F.col("activity_date").isin(period))
        for period in (baseline_days, test_days)
    )
    return apply_test(
        compare_distributions(
            baseline, current, "activity_date", ["fraud_probability"]
        ),
        wasserstein(),
    )


def score_drift(log: DataFrame) -> DataFrame:
    """Report the drift in logged probabilities for each later day, using the earlier days as the baseline."""
    return run_score_drift_tests(log).select(
        "activity_date",
        *SAMPLE_SIZE_COLUMNS,
        F.col("current_mean").alias("mean_probability"),
        "distance",
        "statistic",
        "drifted",
    )


def to_drift_log(test_results: DataFrame) -> DataFrame:
    """Convert test results that have ``job`` and ``report_date`` columns into drift log rows.

    ``drift_score`` is the value compared with the threshold: the p-value if there is one, else the statistic.
    """
    return with_serial_id(
        test_results, "report_id", "feature", ["report_date", "job"]
    ).withColumns(
        {
            "drift_score": F.coalesce("p_value", "statistic"),
            "drift_detected": F.col("drifted"),
            "created_at": F.current_timestamp(),
        }
    )


def daily_drift(
    drift_log: DataFrame,
    fraction_threshold: float = DRIFTED_FRACTION_THRESHOLD,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Summarize the drift log per day. A feature counts as drifted if any of its rows for that day detected drift."""
    drifted_names = F.sort_array(
        F.collect_set(F.when(F.col("drift_detected"), F.col("feature")))
    )
    tested_count = F.size(F.collect_set("feature"))
    drifted_count = F.size(drifted_names)
    return drift_log.groupBy(*keys, "report_date").agg(
        tested_count.alias("features_tested"),
        drifted_count.alias("features_drifted"),
        (drifted_count / tested_count).alias("drift_share"),
        (drifted_count / tested_count >= fraction_threshold).alias("drift_detected"),
        drifted_names.alias("drifted_columns"),
    )


def with_untested_days(daily_summary: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return a summary row for each of ``days``, marking untested days as not drifted with ``reason`` 'no_data'."""
    all_days = build_date_spine(daily_summary.sparkSession, days, "report_date").join(
        daily_summary, "report_date", "left"
    )
    return all_days.withColumns(
        {
            "drifted_columns": F.coalesce("drifted_columns", F.array()),
            "reason": F.when(F.isnull("drift_share"), "no_data"),
        }
    ).fillna({"features_tested": 0, "features_drifted": 0, "drift_detected": False})


def drift_alerts(
    daily_summary: DataFrame, source: str = FEATURES, keys: Sequence[str] = ()
) -> DataFrame:
    """Build an alert for each day on which drift was detected."""
    return daily_summary.filter("drift_detected").select(
        *keys,
        "report_date",
        F.concat(
            F.lit(_ALERT_SUBJECTS[source]), F.col("report_date").cast("string")
        ).alias("subject"),
        F.col("features_drifted").alias("drifted_count"),
        F.array_join("drifted_columns", ", ").alias("drifted_names"),
        "drift_share",
        format_percent(F.col("drift_share"), 1).alias("share_text"),
    )
