"""Views for fraud analysts: the review queue, detection lead times, and SIM box detection and locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.times import lacks_seconds, second_of_day
from callsift.functions.values import is_not_true, total
from callsift.operators.activity import activity_legs
from callsift.operators.cleaning import is_complete, filter_parseable_legs
from callsift.operators.features import (
    CALLS,
    TALK_TIME,
    caller_day_totals,
    with_high_activity_flag,
    with_ratios,
)
from callsift.operators.labels import (
    filter_legs_by_caller,
    with_membership_flag,
    get_reported_days,
    filter_valid_reports,
)
from callsift.operators.ordered import cumulative_window
from callsift.operators.skew import find_hot_keys, salted_join
from callsift.operators.verdicts import LOG_KEY, get_latest_per_key
from callsift.schemas import ACTIVITY_COLUMNS, CALLEE, CALLER, SUBSCRIBER_DAY
from callsift.sources.scratch import materialize

# A SIM box rarely calls the same number twice.
SIMBOX_UNIQUENESS = 0.9

_SECONDS_PER_DAY = 86_400


def _first_report_dates(reports: DataFrame) -> DataFrame:
    return (
        filter_valid_reports(reports)
        .groupBy("msisdn")
        .agg(F.min("report_date").alias("first_reported"))
    )


def review_queue(
    log: DataFrame, reports: DataFrame, daily_limit: int = 10
) -> DataFrame:
    """Return each day's highest-risk flagged numbers not yet reported by that day, using their latest score."""
    flagged = get_latest_per_key(
        log, LOG_KEY, "log_id", ["fraud_probability", "is_fraud", "model_version"]
    ).filter("is_fraud")
    first_reported = F.col("first_reported")
    unreported = flagged.join(_first_report_dates(reports), "msisdn", "left").filter(
        first_reported.isNull() | (first_reported > F.col("activity_date"))
    )
    # Spark also applies a small rank limit before the shuffle, so no task has to process a whole day.
    rank = F.row_number().over(
        Window.partitionBy("activity_date").orderBy(
            F.desc("fraud_probability"), "msisdn"
        )
    )
    return unreported.select(
        "activity_date",
        rank.alias("place"),
        "msisdn",
        "fraud_probability",
        "model_version",
        first_reported.isNotNull().alias("reported_later"),
    ).filter(F.col("place") <= daily_limit)


def flag_streaks(log: DataFrame) -> DataFrame:
    """Return the streaks of consecutive days on which a number was flagged by any model or rerun."""
    flagged_days = (
        log.filter("is_fraud")
        .groupBy(*LOG_KEY)
        .agg(F.max("fraud_probability").alias("peak"))
    )
    # Gaps and islands: the date minus its row number is constant within a streak.
    rank = F.row_number().over(Window.partitionBy("msisdn").orderBy("activity_date"))
    streaks = (
        flagged_days.withColumn("run", F.date_sub("activity_date", rank))
        .groupBy("msisdn", "run")
        .agg(
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
            F.count("*").cast("int").alias("streak_days"),
            F.max("peak").alias("peak_probability"),
        )
    )
    streak_no = (
        F.row_number()
        .over(Window.partitionBy("msisdn").orderBy("first_date"))
        .alias("streak_no")
    )
    return streaks.select(
        "msisdn",
        "first_date",
        "last_date",
        streak_no,
        "streak_days",
        "peak_probability",
    )


def detection_lead_time(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the days from each reported number's first flag to its first report."""
    scoring_history = log.groupBy("msisdn").agg(
        F.min(F.when(F.col("is_fraud"), F.col("activity_date"))).alias("first_flagged"),
        F.count_distinct("activity_date").alias("days_scored"),
    )
    lead_days = F.datediff("first_reported", "first_flagged")
    outcome = (
        F.when(lead_days > 0, "early")
        .when(lead_days == 0, "same_day")
        .when(lead_days < 0, "late")
        .when(F.col("days_scored") > 0, "missed")
        .otherwise("unscored")
    )
    return (
        _first_report_dates(reports)
        .join(scoring_history, "msisdn", "left")
        .fillna({"days_scored": 0})
        .select(
            "msisdn",
            "first_reported",
            "first_flagged",
            lead_days.alias("lead_days"),
            "days_scored",
            outcome.alias("outcome"),
        )
    )


def fraud_exposure(legs: DataFrame, log: DataFrame, reports: DataFrame) -> DataFrame:
    """Sum each reported number's call seconds up to and after its first flag.

    A day is only scored after it ends, so calls on the first flagged day could not have been stopped.
    Calls on later days count as avoidable: blocking the number at its first flag would have prevented them.
    """
    suspects = materialize(
        detection_lead_time(log, reports).select(
            "msisdn", "first_reported", "first_flagged"
        )
    )
    suspect_legs = filter_legs_by_caller(legs.select(*ACTIVITY_COLUMNS), suspects)
    caller_days = activity_legs(suspect_legs).groupBy(
        F.col(CALLER).alias("msisdn"), "call_date"
    )
    is_avoidable = F.col("call_date") > F.col("first_flagged")
    return (
        suspects.join(
            caller_days.agg(F.sum("duration").alias("seconds")), "msisdn", "left"
        )
        .groupBy(*suspects.columns)
        .agg(
            F.count("call_date").alias("active_days"),
            total("seconds", is_not_true(is_avoidable)).alias("undetected_seconds"),
            total("seconds", is_avoidable).alias("avoidable_seconds"),
        )
    )


def overlapping_calls(legs: DataFrame) -> DataFrame:
    """Find caller-days with concurrent calls to different callees, which indicate a gateway rather than a handset.

    Each leg is an interval of whole seconds, truncated at midnight. A leg with a minute-precision timestamp may have
    started up to 59 seconds later, so only the seconds when it was certainly active count. Start and end events are
    summed per second first, so each sweep-line pass sorts at most one row per key and second, regardless of leg count.
    """
    caller_day_key = [CALLER, "call_date"]
    earliest_start = second_of_day(F.col("started_at"))
    valid_legs = filter_parseable_legs(
        legs.filter(
            is_complete([CALLER, CALLEE, "duration"]) & (F.col("duration") >= 1)
        )
    )
    start = earliest_start + F.when(
        lacks_seconds(F.col("datetimeofcall")), 59
    ).otherwise(0)
    end = F.floor(F.least(earliest_start + F.col("duration"), F.lit(_SECONDS_PER_DAY)))
    intervals = valid_legs.filter(start < end)
    events = intervals.select(
        *caller_day_key,
        CALLEE,
        F.explode(F.create_map(start, F.lit(1), end, F.lit(-1))),
    )

    def with_open_count(deltas: DataFrame, keys: list[str]) -> DataFrame:
        net_deltas = deltas.groupBy(*keys, "second").agg(
            F.sum("change").alias("change")
        )
        return net_deltas.withColumn(
            "open",
            F.sum("change").over(
                cumulative_window(Window.partitionBy(*keys).orderBy("second"))
            ),
        )

    # Duplicate and overlapping legs of the same caller-callee pair count as a single line.
    pair_counts = with_open_count(
        events.withColumnsRenamed({"key": "second", "value": "change"}),
        [*caller_day_key, CALLEE],
    )
    line_delta = F.signum("open") - F.signum(F.col("open") - F.col("change"))
    line_counts = with_open_count(
        pair_counts.withColumn("change", line_delta.cast("int")), caller_day_key
    )
    seconds_to_next = F.lead("second").over(
        Window.partitionBy(*caller_day_key).orderBy("second")
    ) - F.col("second")
    return (
        line_counts.withColumn("lasts", seconds_to_next)
        .filter(F.col("open") > 1)
        .groupBy(F.col(CALLER).alias("msisdn"), "call_date")
        .agg(F.max("open").alias("peak_lines"), F.sum("lasts").alias("overlap_seconds"))
    )


def detect_simboxes(calls: DataFrame, reports: DataFrame) -> DataFrame:
    """Find caller-days with the SIM box profile: high activity, one cell, mostly unique callees, no incoming calls."""
    features = with_ratios(with_high_activity_flag(caller_day_totals(calls)))
    matches = features.filter(
        (F.col("received_duration_percent_within_dataset") == 0)
        & (F.col("recipient_uniqueness_ratio") > SIMBOX_UNIQUENESS)
        & (F.col("cell_diversity_1day") == 1)
        & (F.col("high_activity_flag") == 1)
    ).select(
        *SUBSCRIBER_DAY,
        CALLS,
        TALK_TIME,
        "recipient_uniqueness_ratio",
        "device_diversity_1day",
        F.col("only_cell").alias("globalcellid"),
    )
    return with_membership_flag(
        matches, get_reported_days(reports, "call_date"), "reported"
    )


def cell_hotspots(legs: DataFrame, log: DataFrame) -> DataFrame:
    """Return the cells that carried legs of flagged subscriber-days, with the flagged share of their traffic."""
    caller_day_key = [CALLER, "call_date"]
    traffic = (
        activity_legs(legs)
        .groupBy(*caller_day_key, "globalcellid", "imei")
        .agg(F.count("*").alias("legs"), F.sum("duration").alias("seconds"))
    )
    flagged_days = (
        log.filter("is_fraud")
        .select(*LOG_KEY, "is_fraud")
        .distinct()
        .toDF(*caller_day_key, "flagged")
    )
    hot_callers = find_hot_keys(legs.dropna(subset=[CALLER]), [CALLER])
    is_flagged = F.col("flagged")
    return (
        salted_join(traffic, flagged_days, caller_day_key, hot_callers, "left")
        .groupBy("globalcellid")
        .agg(
            F.sum("legs").alias("legs"),
            F.count_distinct(CALLER).alias("callers"),
            total("legs", is_flagged).alias("flagged_legs"),
            F.count_distinct(F.when(is_flagged, F.col(CALLER))).alias(
                "flagged_callers"
            ),
            F.count_distinct(F.when(is_flagged, F.col("imei"))).alias(
                "flagged_handsets"
            ),
            total("seconds", is_flagged).alias("flagged_seconds"),
        )
        .filter(F.col("flagged_legs") > 0)
        .withColumn("flagged_share", F.col("flagged_legs") / F.col("legs"))
    )
