"""Rolling 7-day aggregates per caller, with exact distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.values import total
from callsift.operators.skew import TASK, transform_by_skew, profile_skew
from callsift.schemas import CALLEE, CALLER
from callsift.sources.scratch import materialize

DAYS_PER_WEEK = 7


def _count_daily_usage(calls: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Count the distinct callees, cells and handsets per caller and day, grouped by days since their last use."""
    null = F.lit(None)
    value_cols = ["facet", "number", "name"]
    stack_args = [
        F.lit(CALLEE),
        CALLEE,
        null,
        F.lit("globalcellid"),
        null,
        "globalcellid",
        F.lit("imei"),
        null,
        "imei",
    ]
    daily = (
        calls.select(
            CALLER,
            *scope,
            "call_date",
            "duration",
            F.stack(F.lit(3), *stack_args).alias(*value_cols)
        )
        .dropna(how="all", subset=["number", "name"])
        .groupBy(CALLER, *scope, "call_date", *value_cols)
        .agg(F.count("*").alias("calls"), F.sum("duration").alias("seconds"))
    )
    # Each window partition has at most one row per day, regardless of the caller's volume.
    last_used_date = F.lag("call_date").over(
        Window.partitionBy(CALLER, *scope, *value_cols).orderBy("call_date")
    )
    return (
        daily.withColumn(
            "unused_for",
            F.least(F.datediff("call_date", last_used_date), F.lit(DAYS_PER_WEEK)),
        )
        .groupBy(CALLER, *scope, "call_date", "facet", "unused_for")
        .agg(
            F.count("*").alias("values"),
            F.sum("calls").alias("calls"),
            F.sum("seconds").alias("seconds"),
        )
    )


def _compute_weekly_totals(calls: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum daily usage over each trailing 7-day window.

    A value is counted only on the first day it appears in a window. This turns distinct counts into sums,
    so only daily subtotals, rather than calls, are replicated across the seven windows containing their day.
    """
    usage = _count_daily_usage(calls, scope).withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
    )
    age = F.col("age")
    is_callee = F.col("facet") == CALLEE

    def is_first_in_week(facet: str) -> Column:
        return (F.col("facet") == facet) & (age + F.col("unused_for") >= DAYS_PER_WEEK)

    return (
        usage.groupBy(
            *scope,
            F.col(CALLER).alias("msisdn"),
            F.date_add("call_date", age).alias("call_date")
        )
        .agg(
            F.bit_count(F.bit_or(F.expr("shiftleft(1, age)")))
            .cast("bigint")
            .alias("active_days_7day"),
            total("calls", is_callee).alias("call_count_7day"),
            total("seconds", is_callee).alias("outgoing_duration_7day"),
            total("values", is_first_in_week(CALLEE)).alias("unique_recipients_7day"),
            total("values", is_first_in_week("globalcellid")).alias(
                "cell_diversity_7day"
            ),
            total("values", is_first_in_week("imei")).alias("device_diversity_7day"),
            total("values", is_first_in_week(CALLEE) & (age == 0)).alias(
                "new_recipients_1day"
            ),
            F.bool_or(age == 0).alias("active"),
        )
        .filter("active")
        .drop("active", *scope)
    )


def compute_trailing_week_totals(calls: DataFrame) -> DataFrame:
    """For each day on which a caller made a call, compute its totals over that day and the previous six.

    Rows are partitioned by caller across all days, so each task holds only its own callers' windows. A hot caller's
    values are spread across many partitions.
    """
    calls = materialize(
        calls.select(CALLER, CALLEE, "call_date", "duration", "globalcellid", "imei")
    )
    dummy_day = F.lit(0)
    skew_profile = profile_skew(calls, dummy_day, [CALLER])
    return transform_by_skew(
        calls,
        *skew_profile.hot,
        lambda df: _compute_weekly_totals(
            skew_profile.deal(df, dummy_day, CALLER), [TASK]
        ),
        _compute_weekly_totals
    )
