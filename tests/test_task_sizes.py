"""Tests that jobs shuffle call legs once and that task count, rather than task size, grows with the input."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from callsift.operators.cleaning import clean_legs, validate_legs
from callsift.operators.skew import profile_skew
from callsift.operators.stitching import (
    stitch_calls,
    stitch_clean_calls,
    prepare_legs_for_stitching,
)
from callsift.operators.weekly import compute_trailing_week_totals
from callsift.plans import daily, incremental, intake, nightly
from callsift.schemas import EXTRACT_COLUMNS
from callsift.session import MAX_GROUP_ROWS_KEY, ROWS_PER_TASK_KEY
from callsift.sources import outputs
from callsift.sources.feeds import read_feeds
from callsift.streaming import legs as streams
from callsift.streaming.runner import read_input_stream
from tests.builders import (
    DAY_1,
    DAY_2,
    CALL_COUNT_MODEL,
    make_leg,
    make_edge_case_legs,
    table,
    write_csv,
)
from tests.comparison import assert_same_rows, get_physical_plan

LEGS = [
    make_leg(number, number + 1, f"{day} 10:00:00", 30)
    for number in range(300)
    for day in (DAY_1, DAY_2)
]


@pytest.fixture(autouse=True)
def small_tasks(configure) -> None:
    configure("spark.sql.shuffle.partitions", 2)
    configure(ROWS_PER_TASK_KEY, 100)


@pytest.fixture
def shuffles(monkeypatch) -> dict[str, int]:
    """Record the number of shuffles in the most recent write to each warehouse table."""
    shuffle_counts = {}
    original_save = DataFrameWriter.save

    def counting_save(writer, path, *args, **kwargs):
        shuffle_counts[Path(path).stem] = get_physical_plan(writer._df).count(
            ") Exchange"
        )
        original_save(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", counting_save)
    return shuffle_counts


def max_partition_rows(df: DataFrame) -> int:
    return max(
        Counter(
            row[-1] for row in df.select("*", F.spark_partition_id()).collect()
        ).values()
    )


def max_file_rows(df: DataFrame) -> int:
    return max(Counter(df.select(F.input_file_name()).collect()).values())


@pytest.mark.parametrize("count", [500, 3000])
def test_repartitioning_bounds_partition_size_for_skewed_days(spark, count):
    df = spark.range(count)
    day = F.least(F.col("id") % 10, F.lit(2))
    repartitioned_df = profile_skew(df, day).deal(df, day, "id")
    assert_same_rows(repartitioned_df.select("id"), df)
    assert max_partition_rows(repartitioned_df) < 150


def test_repartitioning_keeps_days_missing_from_sample(spark):
    df = spark.range(400)
    day = F.floor(F.col("id") / 100)
    for sample_size in (0, 300):
        assert_same_rows(
            profile_skew(spark.range(sample_size), day)
            .deal(df, day, "id")
            .select("id"),
            df,
        )


def test_activity_merge_deduplicates_on_raw_timestamp_in_one_shuffle(
    spark, warehouse, shuffles
):
    times = [
        "2025-07-01 10:00:00",
        "2025-07-01 10:00",
        "01-07-2025 10:00",
        " 2025-07-01 10:00",
        "2025-07-01 10:00 ",
    ]
    incremental.merge_activity(
        table(spark, "call_legs", [make_leg(1, 1, time, 5) for time in times] * 2),
        "a",
        warehouse,
    )
    features_df = warehouse.read(outputs.ACTIVITY_FEATURES)
    assert_same_rows(
        features_df.select("total_calls_1day", "incoming_duration_1day"), [(5, 25.0)]
    )
    assert shuffles["activity_features"] == 1


@pytest.mark.parametrize(
    ("group_rows", "expected"),
    [(10_000, 1), (100, 1), (2, 2)],
    ids=["small batch", "large batch", "hot copies"],
)
def test_stream_deduplicates_within_and_across_batches_in_one_pass(
    spark, warehouse, tmp_path, shuffles, configure, group_rows, expected
):
    configure(MAX_GROUP_ROWS_KEY, group_rows)
    input_dir = str(tmp_path / "in")
    for rows in (LEGS[:400] + LEGS[:2] * 5, LEGS[200:] * 2):
        table(spark, "call_legs", rows).write.parquet(input_dir, mode="append")
        streams.clean_legs(
            read_input_stream(spark, input_dir, "call_legs"), warehouse
        ).awaitTermination()
    batch_counts_df = warehouse.read(outputs.STREAMED_LEGS).groupBy("increment").count()
    assert_same_rows(batch_counts_df, [("clean_legs-0", 400), ("clean_legs-1", 200)])
    assert shuffles["streamed_legs"] == expected


def test_feature_job_aggregates_large_day_across_multiple_tasks(warehouse, tmp_path):
    run = nightly.build_feature_store(write_csv(tmp_path / "legs.csv", LEGS), warehouse)
    assert (run.legs_loaded, run.rows_written) == (600, 602)
    assert max_file_rows(run.features) < 100


def test_nightly_run_aggregates_single_day_across_multiple_tasks(spark, warehouse):
    scores_df = nightly.run_nightly(
        table(spark, "call_legs", LEGS), None, CALL_COUNT_MODEL, warehouse, DAY_1
    )
    assert scores_df.count() == 301
    assert max_file_rows(warehouse.read(outputs.ACTIVITY_FEATURES)) < 100


def test_batch_is_stitched_and_written_in_one_shuffle(spark, warehouse, shuffles):
    incremental.CALLS.merge(
        prepare_legs_for_stitching(table(spark, "call_legs", LEGS)), "a", warehouse
    )
    calls_df = warehouse.read(outputs.STITCHED_CALLS)
    assert (calls_df.count(), shuffles["stitched_calls"]) == (600, 1)
    assert max_file_rows(calls_df) < 150 and len(calls_df.inputFiles()) <= 7


def test_training_cleans_and_stitches_in_one_shuffle(spark, any_group_size):
    assert (
        get_physical_plan(stitch_clean_calls(table(spark, "call_legs", LEGS))).count(
            ") Exchange"
        )
        == 1
    )
    edge_cases_df = table(
        spark,
        "call_legs",
        make_edge_case_legs(800, seed=3)
        + [make_leg(1, 2, "10:00:00", 0, mscid=switch_id) for switch_id in "aab"],
    )
    assert_same_rows(
        stitch_clean_calls(edge_cases_df), stitch_calls(clean_legs(edge_cases_df))
    )


def test_large_late_batch_rewrites_partitions_without_staging_changes(
    spark, warehouse, shuffles, configure
):
    configure(ROWS_PER_TASK_KEY, 100_000)
    template_df = table(spark, "call_legs", [make_leg(0, 0, "10:00:00", 30)]).drop(
        "callingmsisdn"
    )
    legs_df = spark.range(1, 120_001).toDF("callingmsisdn").crossJoin(template_df)
    incremental.store_activity(legs_df.filter("callingmsisdn > 11000"), warehouse)
    changes_df = incremental.merge_late_legs(
        legs_df.filter("callingmsisdn <= 11500"), "late", warehouse
    )
    assert_same_rows(
        changes_df.groupBy("merge_action").count(),
        [("inserted", 11_000), ("updated", 1)],
    )
    assert (
        warehouse.read(outputs.ACTIVITY_FEATURES)
        .agg(F.sum("total_calls_1day"))
        .first()[0]
        == 120_000
    )
    assert (
        "activity_features_changes" not in shuffles
        and shuffles["activity_features"] == 1
    )


def test_legs_are_cleaned_and_written_in_one_shuffle_with_bounded_task_size(
    spark, warehouse, shuffles
):
    clean_df, counts = intake.write_clean_legs(
        table(spark, "call_legs", LEGS + LEGS[:50]), warehouse
    )
    assert counts == {"incomplete": 0, "repeated": 50, "unreadable": 0, "kept": 600}
    assert max_file_rows(clean_df) < 150 and shuffles["clean_legs"] == 1


def test_single_file_feed_is_cleaned_across_multiple_tasks(spark, tmp_path):
    feed_df = read_feeds(
        spark,
        [write_csv(tmp_path / "feed.csv", LEGS * 2)],
        EXTRACT_COLUMNS,
        multiline=True,
    )
    clean_df = clean_legs(feed_df, EXTRACT_COLUMNS)
    assert clean_df.count() == 600 and max_partition_rows(clean_df) < 100


def test_deduplication_uses_one_shuffle_one_sort_and_no_aggregate(spark):
    legs_df = table(spark, "call_legs", LEGS * 2)
    for deduplicated_df in (
        clean_legs(legs_df, EXTRACT_COLUMNS),
        validate_legs(legs_df),
    ):
        plan = get_physical_plan(deduplicated_df)
        assert (
            plan.count(") Exchange"),
            plan.count(") Sort"),
            plan.count("Aggregate"),
        ) == (1, 1, 0)
        assert deduplicated_df.count() == 600


def test_duplicate_counts_handle_null_nan_and_signed_zero(spark, any_group_size):
    durations = {
        1: [0.0, -0.0],
        2: [-0.0, 0.0],
        3: [-0.0],
        4: [None] * 3,
        5: [float("nan")] * 4,
        6: [1, 2, 1],
    }
    rows = [
        make_leg(caller, 0, "10:00:00", duration)
        for caller in durations
        for duration in durations[caller]
    ]
    validated_df = validate_legs(table(spark, "call_legs", rows))
    assert_same_rows(
        validated_df.select(
            "callingmsisdn", F.col("duration").cast("string"), "copies"
        ),
        [
            (1, "0.0", 2),
            (2, "0.0", 2),
            (3, "0.0", 1),
            (4, None, 3),
            (5, "NaN", 4),
            (6, "1.0", 2),
            (6, "2.0", 1),
        ],
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    legs_df = table(
        spark,
        "call_legs",
        [
            make_leg(7, None, "10:00:00", 5, imei="a"),
            make_leg(None, 7, "10:00:00", 5, imei="a"),
        ]
        * 2,
    )
    assert legs_df.select(F.xxhash64(*legs_df.columns)).distinct().count() == 1
    assert_same_rows(
        validate_legs(legs_df).select("callingmsisdn", "calledmsisdn", "copies"),
        [(7, None, 2), (None, 7, 2)],
    )


def test_trailing_week_totals_are_partitioned_by_caller(spark, any_group_size):
    dialler_legs = [
        make_leg(999, number % 5, f"{day} 10:00:00", 1)
        for number in range(8)
        for day in (DAY_1, DAY_2)
    ]
    weekly_totals_df = compute_trailing_week_totals(
        stitch_calls(table(spark, "call_legs", LEGS + dialler_legs))
    )
    assert (
        weekly_totals_df.count() == 602 and max_partition_rows(weekly_totals_df) < 150
    )
    expected = [
        (999, DAY_1, 1, 8, 8.0, 5, 1, 1, 5),
        (999, DAY_2, 2, 16, 16.0, 5, 1, 1, 0),
    ]
    assert_same_rows(weekly_totals_df.filter("msisdn = 999"), expected)


def test_daily_pipeline_cleans_and_extracts_in_one_shuffle(spark, warehouse, shuffles):
    rates_df = daily.run_daily_pipeline(
        table(spark, "call_legs", LEGS * 2), CALL_COUNT_MODEL, warehouse, "a"
    )
    assert_same_rows(
        rates_df.select("call_date", "extract_rows", "scored"),
        [(DAY_1, 300, 300), (DAY_2, 300, 300)],
    )
    assert shuffles["extracts"] == 1


def test_unskewed_pairs_are_stitched_without_window_or_aggregate(spark):
    rows = [
        make_leg(1, 2, "10:00:00", 30, imei=None),
        make_leg(1, 2, "10:00:30", 0.5, imei="b"),
        make_leg(1, 2, "10:00:31", None),
    ]
    calls_df = stitch_calls(table(spark, "call_legs", rows))
    assert "Window" not in get_physical_plan(
        calls_df
    ) and "Aggregate" not in get_physical_plan(calls_df)
    actual_df = calls_df.select("call_no", "duration", "legs", F.col("imei") == "b")
    assert_same_rows(actual_df, [(1, 30.5, 2, True), (2, 0.0, 1, False)])
    assert_same_rows(
        stitch_calls(table(spark, "call_legs", rows[:1])).select("call_no", "imei"),
        [(1, None)],
    )


def test_training_deduplicates_without_shuffling_flag_columns(spark):
    rows = [
        make_leg(1, 2, "10:00:00", 5, mscid=switch_id, causeofterm=cause)
        for switch_id, cause in [("a", "bc"), ("ab", "c")]
    ]
    calls_df = stitch_clean_calls(table(spark, "call_legs", rows * 2))
    exchange_input = (
        get_physical_plan(calls_df).partition(") Exchange")[2].partition("Arguments")[0]
    )
    assert (
        "imei" in exchange_input
        and "flag" not in exchange_input
        and "causeofterm" not in exchange_input
    )
    assert_same_rows(calls_df.select("call_no", "legs"), [(1, 1), (2, 1)])


def test_activity_task_size_accounts_for_partial_aggregates(
    spark, warehouse, configure
):
    configure(ROWS_PER_TASK_KEY, 600)
    features_df = incremental.store_activity(table(spark, "call_legs", LEGS), warehouse)
    # Each MSISDN here has four partial aggregates: one each for its hour, callee, cell and calling handset.
    assert features_df.count() == 602 and 4 * max_file_rows(features_df) <= 600


def test_nightly_log_id_assignment_scales_beyond_shuffle_partitions(
    spark, warehouse, monkeypatch
):
    captured_dfs = []
    original_stamp_for_log = nightly.stamp_for_log

    def spy_stamp_for_log(*args):
        captured_dfs.append(original_stamp_for_log(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(nightly, "stamp_for_log", spy_stamp_for_log)
    nightly.run_nightly(
        table(spark, "call_legs", LEGS), None, CALL_COUNT_MODEL, warehouse
    )
    assert max_partition_rows(*captured_dfs) < 150
    log_ids = {
        (row.msisdn, row.activity_date): row.log_id
        for row in warehouse.read(outputs.PREDICTION_LOG).collect()
    }
    assert len(set(log_ids.values())) == 602 and all(
        log_ids[msisdn, DAY_1] < log_ids[msisdn, DAY_2] for msisdn in range(301)
    )
