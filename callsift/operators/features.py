"""Compute the 21 model features per caller-day from stitched calls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.values import is_short_call, safe_ratio, total
from callsift.operators.days import ALL_DAYS, explode_periods
from callsift.operators.ordered import exact_percentile
from callsift.operators.skew import SkewProfile
from callsift.operators.stitching import stitch_calls, stitch_clean_calls
from callsift.schemas import CALLEE, CALLER, MODEL_FEATURES, SUBSCRIBER_DAY
from callsift.session import run_concurrently
from callsift.sources.scratch import materialize

HIGH_ACTIVITY_PERCENTILE = 0.75
# Added to the denominators of three ratios. Stored models were trained with it.
SMOOTHING = 1e-5

CALLS = "call_count_1day"
TALK_TIME = "outgoing_duration_1day"


def caller_day_totals(calls: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate outgoing and incoming calls per caller (``msisdn``) and day.

    ``only_cell`` is set if the caller used exactly one cell.

    Calls are pre-aggregated with grouping sets: by caller and cell, by caller and handset, and by callee. This
    needs one scan and no join, and gives exact distinct counts without collecting a number's values in one task.
    """
    day_keys = [*scope, "call_date"]
    grouping_sets = [
        [*day_keys, CALLER, "globalcellid"],
        [*day_keys, CALLER, "imei"],
        [*day_keys, CALLEE],
    ]
    subtotals = calls.groupingSets(
        grouping_sets, *day_keys, CALLER, CALLEE, "globalcellid", "imei"
    ).agg(
        (F.grouping("globalcellid") == 0).alias("made"),
        F.count("*").alias("calls"),
        F.sum("duration").alias("seconds"),
        F.max("duration").alias("longest"),
        F.count_if(F.col("call_no") == 1).alias("first_calls"),
        F.count_if(is_short_call(F.col("duration"))).alias("short_calls"),
        F.bit_or(F.expr("shiftleft(1, hour(started_at))")).alias("hour_bits"),
    )

    is_outgoing = F.col("made")
    is_incoming = F.isnotnull(CALLEE)
    totals = subtotals.groupBy(
        F.coalesce(CALLER, CALLEE).alias("msisdn"), *day_keys
    ).agg(
        total("seconds", is_outgoing).alias(TALK_TIME),
        total("calls", is_outgoing).alias(CALLS),
        F.max(F.when(is_outgoing, F.col("longest"))).alias("max_call_duration_1day"),
        total("first_calls", is_outgoing).alias("unique_recipients_1day"),
        F.count("globalcellid").alias("cell_diversity_1day"),
        F.count("imei").alias("device_diversity_1day"),
        total("short_calls", is_outgoing).alias("short_calls_1day"),
        F.bit_count(F.bit_or(F.when(is_outgoing, F.col("hour_bits"))))
        .cast("bigint")
        .alias("active_hours_1day"),
        total("seconds", is_incoming).alias("received_duration_within_dataset_1day"),
        total("calls", is_incoming).alias("received_calls_within_dataset_1day"),
        F.when(F.count("globalcellid") == 1, F.max("globalcellid")).alias("only_cell"),
    )
    return totals.filter(F.col(CALLS) > 0).withColumn(
        "avg_call_duration_1day", F.try_divide(TALK_TIME, CALLS)
    )


def with_ratios(totals: DataFrame) -> DataFrame:
    """Add the nine features derived from daily totals, whether computed from calls or received pre-aggregated."""
    calls = F.col(CALLS).cast("double")
    recipients = F.col("unique_recipients_1day").cast("double")
    seconds_out = F.col(TALK_TIME)
    seconds_in = F.col("received_duration_within_dataset_1day")
    calls_in = F.col("received_calls_within_dataset_1day")
    return totals.withColumns(
        {
            "recipient_uniqueness_ratio": recipients / (calls + SMOOTHING),
            "short_call_percent": F.col("short_calls_1day") / (calls + SMOOTHING) * 100,
            "calls_per_active_hour": calls / (F.col("active_hours_1day") + SMOOTHING),
            "received_duration_percent_within_dataset": safe_ratio(
                seconds_in, seconds_out + seconds_in
            )
            * 100,
            "received_calls_percent_within_dataset": safe_ratio(
                calls_in, calls + calls_in
            )
            * 100,
            "call_to_unique_ratio": calls / (recipients + 1),
            "duration_to_calls_ratio": (seconds_out + seconds_in) / (calls + 1),
            "cell_diversity": F.col("cell_diversity_1day") / (calls + 1),
            "received_outgoing_interaction": seconds_in * seconds_out,
        }
    )


def _high_activity_cutoffs(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    cutoffs = exact_percentile(
        totals, keys, [CALLS, TALK_TIME], HIGH_ACTIVITY_PERCENTILE
    )
    return cutoffs.select(*keys, F.struct(CALLS, TALK_TIME).alias("cutoff"))


def _exceeds_cutoffs(cutoff: Column) -> Column:
    return (F.col(CALLS) > cutoff[CALLS]) & (F.col(TALK_TIME) > cutoff[TALK_TIME])


def with_high_activity_flag(
    totals: DataFrame, peer_day: str | None = None
) -> DataFrame:
    """Flag caller-days whose call count and talk time both exceed the exact 75th percentile of their peer group.

    Peer groups are defined by the ``peer_day`` column (a date or file key). If it is None, all rows form one group.
    """
    totals = materialize(totals)
    if peer_day is None:
        with_cutoffs = totals.withColumn(
            "cutoff", _high_activity_cutoffs(totals, []).scalar()
        )
    else:
        # Safe to broadcast: one row per calendar day or file in a step, regardless of the number of callers.
        with_cutoffs = totals.join(
            F.broadcast(_high_activity_cutoffs(totals, [peer_day])), peer_day
        )
    return with_cutoffs.withColumn(
        "high_activity_flag", _exceeds_cutoffs(F.col("cutoff")).cast("int")
    ).drop("cutoff")


def _compute_call_features(
    calls: DataFrame, scope: Sequence[str] = (), peer_day: str | None = None
) -> DataFrame:
    totals = caller_day_totals(calls, scope).drop("only_cell")
    return with_ratios(with_high_activity_flag(totals, peer_day)).select(
        *scope, *SUBSCRIBER_DAY, *MODEL_FEATURES
    )


def model_features(
    legs: DataFrame,
    scope: Sequence[str] = (),
    peer_day: str | None = None,
    skew_profile: SkewProfile | None = None,
) -> DataFrame:
    """Compute the model features per ``scope``, caller (``msisdn``) and ``call_date``, without cleaning the legs."""
    return _compute_call_features(
        stitch_calls(legs, scope, skew_profile), scope, peer_day
    )


def compute_training_features(legs: DataFrame) -> DataFrame:
    """Compute the training features from cleaned legs, with all days in one peer group."""
    return _compute_call_features(stitch_clean_calls(legs))


def daily_file_features(legs: DataFrame) -> DataFrame:
    """Compute the daily scoring features from uncleaned legs, separately for each ``batch_date``."""
    return model_features(legs, scope=["batch_date"], peer_day="batch_date")


def compute_call_volume(calls: DataFrame) -> DataFrame:
    """Compute call count and talk time, the inputs to the high-activity flag, per caller and day."""
    return calls.groupBy(CALLER, "call_date").agg(
        F.count("*").alias(CALLS), F.sum("duration").alias(TALK_TIME)
    )


def compute_high_activity_cutoffs(calls: DataFrame) -> DataFrame:
    """Compute the daily and overall high-activity cutoffs, and count the caller-days that exceed each pair."""
    volume = materialize(compute_call_volume(calls).drop(CALLER)).withColumn(
        "period", explode_periods("call_date")
    )
    cutoffs = materialize(_high_activity_cutoffs(volume, ["period"]))
    overall_cutoff = (
        cutoffs.filter(F.col("period") == ALL_DAYS).select("cutoff").scalar()
    )
    return (
        # Safe to broadcast: one row per calendar day, plus the overall row.
        volume.join(F.broadcast(cutoffs), "period")
        .withColumn("overall", overall_cutoff)
        .groupBy("period")
        .agg(
            F.count("*").alias("caller_days"),
            F.max(F.col("cutoff")[CALLS]).alias("calls_q75"),
            F.max(F.col("cutoff")[TALK_TIME]).alias("duration_q75"),
            F.count_if(_exceeds_cutoffs(F.col("cutoff"))).alias("high_activity"),
            F.count_if(_exceeds_cutoffs(F.col("overall"))).alias(
                "high_activity_overall"
            ),
        )
    )


def compute_train_serve_skew(legs: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Compare training and daily scoring values per feature, returning the mismatch count and both means."""
    training, serving = run_concurrently(
        legs.sparkSession,
        lambda: compute_training_features(legs),
        lambda: daily_file_features(legs),
    )
    on_time = serving.filter(F.col("call_date") == F.col("batch_date"))
    joined = training.alias("training").join(
        on_time.alias("serving"), list(SUBSCRIBER_DAY)
    )

    def compare_feature(feature: str) -> Column:
        training_value = F.col(f"training.{feature}")
        serving_value = F.col(f"serving.{feature}")
        differs = F.abs(training_value - serving_value) > tolerance * F.greatest(
            F.abs(training_value), F.lit(1)
        )
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count("*").alias("compared"),
            F.count_if(differs).alias("differing"),
            F.avg(training_value).alias("mean_training"),
            F.avg(serving_value).alias("mean_serving"),
        )

    return joined.agg(
        F.array(*map(compare_feature, MODEL_FEATURES)).alias("features")
    ).select(F.inline("features"))
