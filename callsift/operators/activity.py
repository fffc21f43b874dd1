"""Daily activity from unstitched call legs: nightly batch features and per-caller timelines."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.times import is_night, second_of_day
from callsift.functions.values import is_short_call, safe_ratio, total
from callsift.operators.cleaning import clean_legs, is_complete, filter_parseable_legs
from callsift.operators.ordered import cumulative_window
from callsift.operators.skew import TASK, transform_by_skew, find_hot_keys, profile_skew
from callsift.schemas import (
    ACTIVITY_COLUMNS,
    ACTIVITY_FEATURES,
    CALLEE,
    CALLER,
    SUBSCRIBER_DAY,
)

_BY_HOUR, _BY_CALLEE, _BY_CELL, _BY_CALLING_HANDSET = range(4)
# An outgoing leg can create up to three subtotal groups: by hour, by callee and by cell.
_SUBTOTALS_PER_DIRECTION = 3


def activity_legs(legs: DataFrame) -> DataFrame:
    """Clean and deduplicate legs on the six activity columns."""
    return clean_legs(legs, ACTIVITY_COLUMNS)


def usable_legs(legs: DataFrame) -> DataFrame:
    """Return the same legs as ``activity_legs``, but without deduplication."""
    return filter_parseable_legs(
        legs.select(*ACTIVITY_COLUMNS).filter(is_complete(ACTIVITY_COLUMNS))
    )


def _explode_directions(legs: DataFrame) -> DataFrame:
    """Explode each leg into an outgoing (``made``) and an incoming row, with the columns needed to deduplicate."""
    # Given the parsed start time, the format of the raw timestamp identifies the string and is far cheaper to shuffle.
    with_format = legs.withColumn(
        "spelling", F.translate("datetimeofcall", "123456789", "0" * 9)
    )
    with_second = with_format.withColumn("second", second_of_day(F.col("started_at")))
    directions = F.stack(
        F.lit(2), CALLER, CALLEE, F.lit(True), CALLEE, CALLER, F.lit(False)
    ).alias("msisdn", "other", "made")
    return with_second.select(
        "call_date",
        directions,
        "second",
        "duration",
        "imei",
        "globalcellid",
        "spelling",
    )


def _daily_totals(directed_legs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate both directions in one pass: by hour, callee, cell and calling handset, then by subscriber-day.

    Each grouping set carries only the measures it needs, so callees and cells are shuffled as keys only.
    """
    null = F.lit(None)
    grouping_sets = [
        (F.lit(_BY_HOUR), F.floor(F.col("second") / 3600), null, "duration", "second"),
        (F.lit(_BY_CALLEE), "other", null, null, null),
        (F.lit(_BY_CELL), null, "globalcellid", null, null),
        (F.lit(_BY_CALLING_HANDSET), null, "imei", "duration", null),
    ]
    stacked = F.stack(F.lit(len(grouping_sets)), *chain(*grouping_sets)).alias(
        "view", "number", "name", "duration", "second"
    )
    subtotals = (
        directed_legs.distinct()
        .select(*scope, *SUBSCRIBER_DAY, "made", stacked)
        .filter(F.col("made") != (F.col("view") == _BY_CALLING_HANDSET))
        .groupBy(*scope, *SUBSCRIBER_DAY, "view", "number", "name")
        .agg(
            F.count("second").alias("legs"),
            F.sum("duration").alias("seconds"),
            F.count_if(is_short_call(F.col("duration"))).alias("short_legs"),
            F.min("second").alias("first_start"),
            F.max("second").alias("last_start"),
        )
    )
    grouping_id = F.col("view")
    is_outgoing = grouping_id == _BY_HOUR
    is_incoming = grouping_id == _BY_CALLING_HANDSET
    return (
        subtotals.groupBy(*scope, *SUBSCRIBER_DAY)
        .agg(
            total("seconds", is_outgoing).alias("outgoing_duration_1day"),
            total("legs").alias("total_calls_1day"),
            F.count_if(grouping_id == _BY_CALLEE).alias("unique_recipients_1day"),
            F.count_if(grouping_id == _BY_CELL).alias("unique_cell_ids_1day"),
            total("short_legs", is_outgoing).alias("short_call_count_1day"),
            total("seconds", is_incoming).alias("incoming_duration_1day"),
            F.count_if(is_incoming).alias("imei_count_1day"),
            total("legs", is_outgoing & is_night(F.col("number"))).alias("night_legs"),
            F.max("legs").alias("busiest_hour"),
            (F.max("last_start") - F.min("first_start")).alias("span"),
        )
        .drop(*scope)
    )


def summarize_activity(legs: DataFrame) -> DataFrame:
    """Compute the 15 activity features from complete, parseable legs, counting duplicates once.

    Each subscriber-day is aggregated in one task after a single shuffle. Only hot keys use multi-stage aggregation.
    """
    directed_legs = _explode_directions(legs)
    call_date = F.col("call_date")
    skew_profile = profile_skew(directed_legs, call_date, list(SUBSCRIBER_DAY))
    totals = transform_by_skew(
        directed_legs,
        *skew_profile.hot,
        lambda df: _daily_totals(
            skew_profile.deal(
                df, call_date, "msisdn", fan_out=_SUBTOTALS_PER_DIRECTION
            ),
            [TASK],
        ),
        _daily_totals,
    )
    outgoing_calls = F.col("total_calls_1day")
    talk_time = F.col("outgoing_duration_1day") + F.col("incoming_duration_1day")
    ratios = {
        "night_call_ratio_1day": safe_ratio(F.col("night_legs"), outgoing_calls),
        # The gaps in a day sum to the span between its first and last start times, so no sort is needed.
        "avg_call_gap_seconds_1day": safe_ratio(F.col("span"), outgoing_calls),
        "outgoing_pct_1day": safe_ratio(F.col("outgoing_duration_1day"), talk_time)
        * 100,
        "short_call_ratio_1day": safe_ratio(
            F.col("short_call_count_1day"), outgoing_calls
        ),
        "call_burst_ratio_1day": safe_ratio(F.col("busiest_hour"), outgoing_calls),
        "call_to_unique_ratio": outgoing_calls / (F.col("unique_recipients_1day") + 1),
        "duration_per_call": safe_ratio(talk_time, outgoing_calls),
        "cell_id_density": F.col("unique_cell_ids_1day") / (outgoing_calls + 1),
    }
    return totals.withColumns(ratios).select(*SUBSCRIBER_DAY, *ACTIVITY_FEATURES)


def activity_features(legs: DataFrame) -> DataFrame:
    """Compute the 15 activity features for every subscriber-day with an outgoing or incoming leg.

    Unlike the model's device count, ``imei_count_1day`` counts the handsets that called the number.
    """
    return summarize_activity(usable_legs(legs))


def _add_leg_sequence(legs: DataFrame, partition_keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy("second", CALLEE, "duration")
    return legs.withColumns(
        {
            "leg_no": F.row_number().over(window),
            "previous": F.lag("second").over(window),
        }
    )


def call_gaps(legs: DataFrame) -> DataFrame:
    """Build each caller's daily timeline: one row per leg, with the seconds since the previous leg started.

    To avoid skew, a hot caller's legs are numbered within each second, then offset by the count of earlier legs.
    """
    hot_callers = find_hot_keys(legs.dropna(subset=[CALLER]), [CALLER])
    with_second = activity_legs(legs).withColumn(
        "second", second_of_day(F.col("started_at"))
    )
    caller_day_keys = [CALLER, "call_date"]
    if hot_callers:
        slice_keys = [*caller_day_keys, "slice"]
        sliced = with_second.withColumn(
            "slice", F.when(hot_callers.match, F.col("second")).otherwise(0)
        )
        window = Window.partitionBy(*caller_day_keys).orderBy("slice")
        slice_offsets = (
            sliced.filter(hot_callers.match)
            .groupBy(*slice_keys)
            .count()
            .select(
                *slice_keys,
                (F.sum("count").over(cumulative_window(window)) - F.col("count")).alias(
                    "legs_before"
                ),
                F.lag("slice").over(window).alias("second_before"),
            )
        )
        numbered = (
            _add_leg_sequence(sliced, slice_keys)
            .join(slice_offsets, slice_keys, "left")
            .withColumns(
                {
                    "leg_no": F.col("leg_no") + F.coalesce("legs_before", F.lit(0)),
                    "previous": F.coalesce("previous", "second_before"),
                }
            )
        )
    else:
        numbered = _add_leg_sequence(with_second, caller_day_keys)

    hour = F.hour("started_at")
    return numbered.select(
        *caller_day_keys,
        F.col("leg_no").cast("bigint"),
        CALLEE,
        "started_at",
        "duration",
        F.coalesce(F.col("second") - F.col("previous"), F.lit(0))
        .cast("bigint")
        .alias("gap_seconds"),
        hour.alias("call_hour"),
        is_short_call(F.col("duration")).alias("is_short_call"),
        is_night(hour).alias("is_night"),
    )
