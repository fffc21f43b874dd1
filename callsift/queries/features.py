"""Queries that derive calls and features from call legs and usage records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import activity, features, records, stitching, weekly
from callsift.operators.cleaning import filter_parseable_legs
from callsift.plans import incremental
from callsift.queries.context import create_scratch_warehouse
from callsift.schemas import SUBSCRIBER_DAY, USAGE_RECORD
from callsift.sources import outputs
from callsift.sources.tables import read_table


def stitch_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Merge contiguous legs into complete calls."""
    return stitching.stitch_calls(read_table(spark, tables, "call_legs"))


def call_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return each caller's daily timeline of legs and the gaps between them."""
    return activity.call_gaps(read_table(spark, tables, "call_legs"))


def model_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 21 model features per caller and day."""
    return features.model_features(read_table(spark, tables, "call_legs"))


def high_activity_cutoffs(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the cutoffs for the high-activity flag, for systems that set the flag themselves."""
    return features.compute_high_activity_cutoffs(stitch_calls(spark, tables))


def record_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 21 model features for each valid pre-aggregated record."""
    valid_df = records.validate_records(
        read_table(spark, tables, "usage_records")
    ).filter("is_valid")
    return records.compute_record_features(valid_df.select(*USAGE_RECORD))


def train_serve_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the skew between each feature's values in training and in daily scoring."""
    return features.compute_train_serve_skew(read_table(spark, tables, "call_legs"))


def trailing_week_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each caller's rolling seven-day totals and daily count of new recipients."""
    return weekly.compute_trailing_week_totals(stitch_calls(spark, tables))


def merge_late_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Build the feature store from on-time legs, merge in late-arriving legs, and return it with each row's changes."""
    warehouse = create_scratch_warehouse(spark)
    legs = filter_parseable_legs(read_table(spark, tables, "call_legs"))
    is_late = F.col("call_date") < F.col("batch_date")
    incremental.store_activity(legs.filter(~is_late), warehouse)
    changes = incremental.merge_late_legs(legs.filter(is_late), "late", warehouse)
    feature_store = warehouse.read(outputs.ACTIVITY_FEATURES)
    return feature_store.join(changes, list(SUBSCRIBER_DAY), "left").fillna(
        {"added_legs": 0, "merge_action": "unchanged"}
    )
