"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.values import is_present
from callsift.operators.cleaning import filter_parseable_legs
from callsift.operators.days import explode_periods
from callsift.operators.distributions import unpivot_features, with_feature_names
from callsift.operators.features import CALLS, TALK_TIME, compute_call_volume
from callsift.schemas import CALL_RECORD, CALLEE, CALLER

# Maps each reach metric to the column whose distinct values it counts.
REACH_COLUMNS = {
    "callers": CALLER,
    "callees": CALLEE,
    "handsets": "imei",
    "cells": "globalcellid",
}
PERCENTILES = (50, 75, 95, 99)

# 2^15 HyperLogLog registers give a standard error of 0.6% in at most 32 kB.
_REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Enough quantiles to approximate a CDF to within 0.25%.
_NUM_QUANTILES = 200
# Enough counters to keep the error in an MSISDN's leg count below 0.1% of the day's legs.
_MAX_TRACKED_ITEMS = 4096
# Halfway between the 1% share that must be detected and the 0.8% share that must not be reported.
_HEAVY_HITTER_MIN_SHARE = 0.009
_MAX_HEAVY_HITTERS = 125


def build_reach_sketches(legs: DataFrame) -> DataFrame:
    """Return the leg count and a mergeable HyperLogLog sketch of each reach column per ``call_date``."""
    sketches = (
        F.hll_sketch_agg(
            F.when(is_present(column, CALL_RECORD[column]), F.col(column)),
            _REGISTER_BITS,
        ).alias(name)
        for name, column in REACH_COLUMNS.items()
    )
    return (
        filter_parseable_legs(legs)
        .groupBy("call_date")
        .agg(F.count("*").alias("legs"), *sketches)
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct callers, callees, handsets and cells per day and overall, using only the sketches."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in REACH_COLUMNS
    )
    by_period = sketches.withColumn("period", explode_periods("call_date")).groupBy(
        "period"
    )
    return by_period.agg(F.sum("legs").alias("legs"), *estimates)


def estimate_activity_cutoffs(
    calls: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of call count and talk time per caller-day, for each day and overall."""
    fractions = [pct / 100 for pct in percentiles]
    cutoffs = F.arrays_zip(
        F.lit(list(percentiles)),
        *(
            F.percentile_approx(F.col(name).cast("double"), fractions, _RANK_ACCURACY)
            for name in (CALLS, TALK_TIME)
        ),
    )
    return (
        compute_call_volume(calls)
        .withColumn("period", explode_periods("call_date"))
        .groupBy("period")
        .agg(F.count("*").alias("caller_days"), cutoffs.alias("cutoffs"))
        .select(
            "period",
            "caller_days",
            F.inline("cutoffs").alias("pct", "calls_cutoff", "duration_cutoff"),
        )
        .select("period", "pct", "caller_days", "calls_cutoff", "duration_cutoff")
    )


def build_quantile_summary(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the count of finite values and evenly spaced quantiles for each group and feature."""
    midpoints = ", ".join(
        str((index + 0.5) / _NUM_QUANTILES) for index in range(_NUM_QUANTILES)
    )
    quantiles = F.percentile_approx(
        "value", F.expr(f"array({midpoints})"), _RANK_ACCURACY
    )
    grouped = unpivot_features(df, keys, features).groupBy(*keys, "feature")
    return with_feature_names(
        grouped.agg(F.count("*").alias("rows"), quantiles.alias("quantiles")), features
    )


def estimate_drift(
    baseline_summary: DataFrame,
    current: DataFrame,
    date_col: str,
    features: Sequence[str],
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic per day and feature from baseline and current quantile summaries."""

    def to_cdf_steps(quantiles_col: str, sign: int) -> Column:
        return F.transform(
            quantiles_col,
            lambda value: F.struct(value.alias("value"), F.lit(sign).alias("step")),
        )

    expected = baseline_summary.withColumnsRenamed(
        {"rows": "baseline_rows", "quantiles": "expected"}
    )
    observed = build_quantile_summary(current, [date_col], features).withColumnRenamed(
        "rows", "current_rows"
    )
    joined = observed.join(expected, "feature")
    group_cols = [date_col, "feature", "baseline_rows", "current_rows"]
    # The default window frame includes all tied values, as a CDF does.
    cdf_diff = (
        F.abs(F.sum("step").over(Window.partitionBy(*group_cols).orderBy("value")))
        / _NUM_QUANTILES
    )
    return (
        joined.select(
            *group_cols,
            F.inline(
                F.concat(to_cdf_steps("expected", 1), to_cdf_steps("quantiles", -1))
            ),
        )
        .withColumn("gap", cdf_diff)
        .groupBy(*group_cols)
        .agg(F.max("gap").alias("ks_estimate"))
    )


def find_heavy_hitters(legs: DataFrame) -> DataFrame:
    """Find MSISDNs that make or receive about 1% or more of a day's legs, using a frequent-items sketch."""
    parties = filter_parseable_legs(legs).select(
        "call_date", F.col(CALLER).alias("made"), F.col(CALLEE).alias("received")
    )
    top_k = F.call_function(
        "approx_top_k",
        F.col("msisdn"),
        F.lit(_MAX_HEAVY_HITTERS),
        F.lit(_MAX_TRACKED_ITEMS),
    )
    return (
        parties.unpivot("call_date", ["made", "received"], "direction", "msisdn")
        .dropna()
        .groupBy("call_date", "direction")
        .agg(top_k.alias("top"), F.count("*").alias("day_legs"))
        .select(
            "call_date",
            "direction",
            F.inline("top").alias("msisdn", "estimated_legs"),
            "day_legs",
        )
        .filter(F.col("estimated_legs") >= _HEAVY_HITTER_MIN_SHARE * F.col("day_legs"))
    )
