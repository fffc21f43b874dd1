"""Pre-aggregated records: subscriber-day totals sent by external systems instead of raw legs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.values import safe_ratio
from callsift.operators.features import with_ratios
from callsift.schemas import MEASURES, MODEL_FEATURES

# Maps each measure to its model feature.
MEASURE_TO_MODEL_FEATURE = {
    "outgoing_duration": "outgoing_duration_1day",
    "avg_call_duration": "avg_call_duration_1day",
    "total_calls": "call_count_1day",
    "max_call_duration": "max_call_duration_1day",
    "unique_recipients": "unique_recipients_1day",
    "unique_cell_ids": "cell_diversity_1day",
    "imei_count": "device_diversity_1day",
    "short_call_count": "short_calls_1day",
    "active_hours": "active_hours_1day",
    "received_duration": "received_duration_within_dataset_1day",
    "received_calls": "received_calls_within_dataset_1day",
    "high_activity_flag": "high_activity_flag",
}

# Maps measures to their source activity features. Unlisted measures cannot be derived and use their defaults.
MEASURE_TO_ACTIVITY_FEATURE = {
    "outgoing_duration": "outgoing_duration_1day",
    "total_calls": "total_calls_1day",
    "unique_recipients": "unique_recipients_1day",
    "unique_cell_ids": "unique_cell_ids_1day",
    "imei_count": "imei_count_1day",
    "short_call_count": "short_call_count_1day",
    "received_duration": "incoming_duration_1day",
}

# Each measure's minimum valid value, which is also its default.
_MIN_VALUES = dict.fromkeys(MEASURES, 0) | {"active_hours": 1}
_MAX_VALUES = {"high_activity_flag": 1}


def is_in_range(measure: str, value: Column) -> Column:
    """Return whether ``value`` is within the measure's valid range, or null if ``value`` is null."""
    within_upper_bound = (
        value <= _MAX_VALUES[measure]
        if measure in _MAX_VALUES
        else value < float("inf")
    )
    return (value >= _MIN_VALUES[measure]) & within_upper_bound


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``errors`` (the invalid columns), ``is_valid`` and ``defaults_used`` (the number of null measures)."""
    checks = [F.when(F.isnull(name), name) for name in ("msisdn", "activity_date")]
    checks += [F.when(~is_in_range(name, F.col(name)), name) for name in MEASURES]
    validated = records.withColumns(
        {
            "errors": F.array_compact(F.array(*checks)),
            "defaults_used": sum(F.isnull(name).cast("int") for name in MEASURES),
        }
    )
    return validated.withColumn("is_valid", F.size("errors") == 0)


def fill_defaults(
    records: DataFrame, measures: Iterable[str] = tuple(MEASURES)
) -> DataFrame:
    """Fill null measures with their default values."""
    return records.fillna({name: _MIN_VALUES[name] for name in measures})


def compute_record_features(records: DataFrame) -> DataFrame:
    """Replace the measures of valid records with the 21 model features.

    A null ``avg_call_duration`` is derived from the totals. The scoring jobs fill in all defaults
    first, so in those jobs a missing average is 0 instead.
    """
    filled = fill_defaults(
        records, (name for name in MEASURES if name != "avg_call_duration")
    )
    avg_duration = F.coalesce(
        "avg_call_duration",
        safe_ratio(F.col("outgoing_duration"), F.col("total_calls")),
    )
    totals = filled.withColumn("avg_call_duration", avg_duration).withColumnsRenamed(
        MEASURE_TO_MODEL_FEATURE
    )
    return with_ratios(totals).select(
        *(name for name in records.columns if name not in MEASURES), *MODEL_FEATURES
    )


def activity_to_records(activity: DataFrame) -> DataFrame:
    """Convert activity features to the record schema expected by the record scorer."""
    measures = (
        (
            F.col(MEASURE_TO_ACTIVITY_FEATURE[name])
            if name in MEASURE_TO_ACTIVITY_FEATURE
            else F.lit(None).cast(dtype)
        ).alias(name)
        for name, dtype in MEASURES.items()
    )
    return activity.select(
        "msisdn", F.col("call_date").alias("activity_date"), *measures
    )
