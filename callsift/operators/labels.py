"""Derive labels from the suspect lists and build the labelled training set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.times import parse_report_date
from callsift.operators.cleaning import is_complete, filter_parseable_legs
from callsift.operators.days import EARLY_SPLIT_FRACTION, distinct_days, split_days
from callsift.operators.features import compute_training_features
from callsift.operators.skew import find_hot_keys, salted_join
from callsift.schemas import CALLER, MODEL_FEATURES, RECORD_COLUMNS, SUBSCRIBER_DAY
from callsift.session import month_first
from callsift.sources.scratch import materialize

TRAIN, TEST = "train", "test"


def with_report_date(reports: DataFrame) -> DataFrame:
    """Add the parsed ``report_date`` and a rejection ``reason``, which is null for valid reports."""
    parsed = reports.withColumn(
        "report_date",
        parse_report_date(F.col("reportdate"), month_first(reports.sparkSession)),
    )
    reason = F.when(F.isnull("msisdn"), "no_number").when(
        F.isnull("report_date"), "unreadable_date"
    )
    return parsed.withColumn("reason", reason)


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with an ``msisdn`` and a parseable date, which is added as ``report_date``."""
    return with_report_date(reports).filter(F.isnull("reason")).drop("reason")


def get_reported_days(reports: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Return the distinct pairs of ``msisdn`` and report date, with the date aliased to ``date_col``."""
    return (
        filter_valid_reports(reports)
        .select("msisdn", F.col("report_date").alias(date_col))
        .distinct()
    )


def get_reported_numbers(reports: DataFrame) -> DataFrame:
    """Return the distinct numbers on the suspect lists, regardless of report date."""
    return reports.select("msisdn").dropna().distinct()


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Count the reports and collect their regional feeds for each reported subscriber-day."""
    return (
        filter_valid_reports(reports)
        .groupBy("msisdn", "report_date")
        .agg(
            F.count("*").alias("reports"),
            F.sort_array(F.collect_set("feed")).alias("feeds"),
        )
    )


def with_membership_flag(df: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` for whether each row has a match in ``members``.

    All columns of ``members`` form the join key, and its rows must be distinct.
    """
    return df.join(
        members.withColumn(flag_col, F.lit(True)), members.columns, "left"
    ).fillna({flag_col: False})


def with_label(
    df: DataFrame, reports: DataFrame, date_col: str = "call_date"
) -> DataFrame:
    """Add ``label``: 1 if the number was reported for the date in ``date_col``, else 0."""
    flagged = with_membership_flag(df, get_reported_days(reports, date_col), "label")
    return flagged.withColumn("label", F.col("label").cast("int"))


def with_time_split(
    df: DataFrame, train_fraction: float = EARLY_SPLIT_FRACTION
) -> DataFrame:
    """Add ``split``: 'train' for the earliest ``train_fraction`` of the distinct days, 'test' for the rest."""
    train_days, _ = split_days(distinct_days(df, "call_date"), train_fraction)
    is_train = F.col("call_date") <= train_days[-1] if train_days else F.lit(False)
    return df.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))


def build_training_set(legs: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the model features from cleaned legs, with labels and a time-based train/test split."""
    labelled = with_label(with_time_split(compute_training_features(legs)), reports)
    return labelled.select(*SUBSCRIBER_DAY, *MODEL_FEATURES, "label", "split")


def filter_by_split(labelled: DataFrame, split: str) -> DataFrame:
    return labelled.filter(F.col("split") == split)


def compute_label_balance(labelled: DataFrame) -> DataFrame:
    """Compute the date range, fraud rate and balanced class weights per split and overall ('all')."""
    row_count = F.count("*")
    fraud_count = F.count_if(F.col("label") == 1)
    return (
        labelled.rollup("split")
        .agg(
            F.min("call_date").alias("first_date"),
            F.max("call_date").alias("last_date"),
            F.count_distinct("call_date").alias("dates"),
            row_count.alias("caller_days"),
            fraud_count.alias("frauds"),
            (fraud_count / row_count * 100).alias("fraud_pct"),
            F.try_divide(row_count, 2 * fraud_count).alias("fraud_weight"),
            F.try_divide(row_count, 2 * (row_count - fraud_count)).alias(
                "honest_weight"
            ),
        )
        .fillna({"split": "all"})
    )


def filter_legs_by_caller(legs: DataFrame, numbers: DataFrame) -> DataFrame:
    """Keep legs whose caller is in ``numbers``, which must hold distinct ``msisdn`` values.

    The join is salted to spread high-volume callers, such as autodiallers, across tasks.
    """
    hot_callers = find_hot_keys(legs.dropna(subset=[CALLER]), [CALLER])
    return salted_join(
        legs, numbers.select(F.col("msisdn").alias(CALLER)), [CALLER], hot_callers
    )


def compute_suspect_coverage(legs: DataFrame, reports: DataFrame) -> DataFrame:
    """Return whether each reported subscriber-day becomes a training label and, if not, why."""
    reported_days = materialize(get_reported_days(reports))
    legs = legs.select(*RECORD_COLUMNS)
    suspects = materialize(reported_days.select("msisdn").distinct())
    leg_counts = materialize(
        filter_parseable_legs(filter_legs_by_caller(legs, suspects))
        .groupBy(F.col(CALLER).alias("msisdn"), F.col("call_date").alias("report_date"))
        .agg(
            F.count("*").alias("raw_legs"),
            F.count_distinct(
                F.when(is_complete(RECORD_COLUMNS), True), *RECORD_COLUMNS
            ).alias("clean_legs"),
        )
    )
    coverage = reported_days.join(leg_counts, ["msisdn", "report_date"], "left").fillna(
        0, ["raw_legs", "clean_legs"]
    )
    status = (
        F.when(F.col("clean_legs") > 0, "labelled")
        .when(F.col("raw_legs") > 0, "cleaned_away")
        .when(
            ~F.col("report_date").isin(
                distinct_days(filter_parseable_legs(legs), "call_date")
            ),
            "no_calls_that_date",
        )
        .when(F.col("ever_called"), "other_days_only")
        .otherwise("unseen")
    )
    return with_membership_flag(
        coverage, leg_counts.select("msisdn").distinct(), "ever_called"
    ).select("msisdn", "report_date", "raw_legs", "clean_legs", status.alias("status"))
