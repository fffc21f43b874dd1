"""Audit logged scores: check that they covered all of a day's legs, and explain which features led to a flag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.times import utc_day
from callsift.functions.values import is_not_true, total
from callsift.models.model import Model
from callsift.operators.cleaning import filter_parseable_legs
from callsift.operators.days import distinct_days
from callsift.operators.distributions import profile_features, with_feature_names
from callsift.operators.verdicts import LOG_KEY
from callsift.schemas import CALLEE, CALLER, MODEL_FEATURES
from callsift.sources.scratch import materialize

RESCORE_STATUSES = ("unscored", "stale")


def reconcile_log(legs: DataFrame, log: DataFrame) -> DataFrame:
    """Check whether the latest scoring of each caller-day included all of its legs.

    Covers every caller-day with a leg or a log row, on days that have calls. A daily file becomes available on the
    day after its batch date. The ``status`` is 'unscored' if there is no log row, 'no_calls' if there are no legs,
    'stale' if legs arrived after the latest scoring or the scoring time is unknown, and 'current' otherwise.
    """
    leg_counts = (
        filter_parseable_legs(legs.dropna(subset=[CALLER, CALLEE]))
        .groupBy(CALLER, "call_date", "batch_date")
        .count()
    )
    leg_counts = materialize(leg_counts.toDF(*LOG_KEY, "batch_date", "legs"))
    log_in_scope = log.filter(
        F.col("activity_date").isin(distinct_days(leg_counts, "activity_date"))
    )
    scoring_stats = log_in_scope.groupBy(*LOG_KEY).agg(
        F.count("*").alias("scorings"),
        utc_day(F.max("predicted_at")).alias("last_scored"),
    )
    reconciled = (
        leg_counts.join(scoring_stats, list(LOG_KEY), "full")
        .groupBy(*LOG_KEY)
        .agg(
            total("legs").alias("legs"),
            F.coalesce(F.max("scorings"), F.lit(0)).alias("scorings"),
            F.max("last_scored").alias("last_scored"),
            total(
                "legs", is_not_true(F.col("batch_date") < F.col("last_scored"))
            ).alias("unseen_legs"),
        )
    )
    status = (
        F.when(F.col("scorings") == 0, "unscored")
        .when(F.col("legs") == 0, "no_calls")
        .when(F.col("unseen_legs") > 0, "stale")
        .otherwise("current")
    )
    return reconciled.withColumn("status", status)


def explain_flags(features: DataFrame, model: Model, baseline: DataFrame) -> DataFrame:
    """Rescore each flagged row once per feature, with only that feature replaced by its baseline median.

    The non-feature columns of ``features`` form the row key. ``place`` ranks a row's features from 1, starting with
    the one whose median lowers the probability most. Features with no baseline values rank last.
    """
    feature_names = list(MODEL_FEATURES)
    keys = [name for name in features.columns if name not in feature_names]
    baseline_profile = profile_features(
        baseline.withColumn("dataset", F.lit("baseline")), "dataset", feature_names
    )
    medians = dict(baseline_profile.select("feature", "p50").collect())
    median_array = F.array(
        *(F.lit(medians.get(name)).cast("double") for name in feature_names)
    )

    # Repartition by key before the explode; the ranking window below reuses this partitioning.
    flagged = (
        model.judge(features)
        .filter("is_fraud")
        .withColumnRenamed("fraud_probability", "actual")
        .repartition(*keys)
    )
    values = F.posexplode(F.array(*feature_names).cast("array<double>")).alias(
        "feature", "feature_value"
    )
    variants = flagged.select(*keys, *feature_names, "actual", values).withColumn(
        "typical_value", F.get(median_array, "feature")
    )
    replacements = {
        name: F.coalesce(
            F.when(F.col("feature") == index, F.col("typical_value")), name
        )
        for index, name in enumerate(feature_names)
    }
    explanations = with_feature_names(
        model.score(variants.withColumns(replacements)), feature_names
    ).select(
        *keys,
        "feature",
        "feature_value",
        "typical_value",
        F.col("actual").alias("fraud_probability"),
        F.when(F.isnotnull("typical_value"), F.col("fraud_probability")).alias(
            "probability_if_typical"
        ),
    )
    # Round so that floating-point noise counts as a tie, then break ties by feature name.
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("probability_if_typical", 10).asc_nulls_last(), "feature"
    )
    return explanations.withColumn("place", F.row_number().over(rank_window))
