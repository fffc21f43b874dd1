"""Approximate queries based on sketches and compact summaries."""

from pyspark.sql import DataFrame, SparkSession

from callsift.operators import sketches
from callsift.operators.stitching import stitch_calls
from callsift.plans import summaries
from callsift.queries.context import create_scratch_warehouse
from callsift.sources.tables import read_table


def approx_daily_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct counts of callers, callees, handsets and cells per day and overall, to within a few percent."""
    warehouse = create_scratch_warehouse(spark)
    summaries.store_reach_sketches(read_table(spark, tables, "call_legs"), warehouse)
    return summaries.estimate_stored_reach(warehouse)


def approx_activity_cutoffs(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the 50th, 75th, 95th and 99th percentiles of call count and talk time per caller-day."""
    return sketches.estimate_activity_cutoffs(
        stitch_calls(read_table(spark, tables, "call_legs"))
    )


def approx_feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each feature's daily Kolmogorov-Smirnov statistic against a stored summary of the baseline."""
    warehouse = create_scratch_warehouse(spark)
    summaries.store_baseline_summary(
        read_table(spark, tables, "baseline_features"), warehouse
    )
    return summaries.screen_for_drift(
        read_table(spark, tables, "feature_snapshots"), warehouse
    )


def approx_heavy_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Find each day's heavy hitters: high-volume callers (diallers) and callees (service lines)."""
    return sketches.find_heavy_hitters(read_table(spark, tables, "call_legs"))
