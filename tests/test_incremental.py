"""Incrementally maintained tables match a batch recompute, even when input is split, replayed or interrupted."""

from dataclasses import replace
from datetime import datetime, timezone

import pytest

from callsift.operators.activity import activity_features
from callsift.operators.stitching import stitch_calls, prepare_legs_for_stitching
from callsift.plans import incremental, nightly
from callsift.sources import outputs
from tests.builders import (
    DAY_1,
    DAY_2,
    CALL_COUNT_MODEL,
    EXAMPLE_LEGS,
    list_data_files,
    make_leg,
    prediction,
    table,
)
from tests.comparison import assert_same_rows

# Enough unrelated traffic that a few late-arriving legs count as a small increment.
UNRELATED_LEGS = [make_leg(100 + n, 2, "12:00:00", 30) for n in range(50)]


def test_older_prediction_never_overwrites_newer_one(spark, warehouse):
    noon = datetime(2025, 7, 2, 12, tzinfo=timezone.utc)
    newest = [prediction(2, 1, DAY_1, 0.9, predicted_at=noon)]
    older = [
        prediction(1, 1, DAY_1, 0.1, predicted_at=noon),
        prediction(3, 1, DAY_1, 0.2),
        prediction(4, 2, DAY_2, 0.3),
    ]
    for batch_id, rows in [
        ("a", newest),
        ("b", older),
        ("b", older),
        ("b again", older),
        ("nothing", []),
    ]:
        incremental.VERDICTS.merge(
            table(spark, "prediction_log", rows), batch_id, warehouse
        )
    verdicts = warehouse.read(outputs.CURRENT_VERDICTS).select(
        "msisdn", "log_id", "scorings", "verdict_changed"
    )
    assert_same_rows(verdicts, [(1, 2, 3, True), (2, 4, 1, False)])


def test_small_increment_recomputes_only_affected_keys(spark, warehouse):
    input_counts = []
    calls = replace(
        incremental.CALLS,
        derive=lambda legs: input_counts.append(legs.count())
        or incremental.CALLS.derive(legs),
    )
    late_legs = [make_leg(1, 2, "10:01:15", 1)]
    for batch_id, rows in [
        ("bulk", EXAMPLE_LEGS + UNRELATED_LEGS),
        ("late", late_legs),
    ]:
        calls.merge(
            prepare_legs_for_stitching(table(spark, "call_legs", rows)),
            batch_id,
            warehouse,
        )
    assert input_counts == [59, 6]
    all_legs = table(spark, "call_legs", EXAMPLE_LEGS + UNRELATED_LEGS + late_legs)
    assert_same_rows(warehouse.read(outputs.STITCHED_CALLS), stitch_calls(all_legs))


def test_small_increments_write_only_affected_keys_until_partition_is_compacted(
    spark, warehouse
):
    calls = replace(incremental.CALLS, most_changes=3)
    merged_legs = EXAMPLE_LEGS + UNRELATED_LEGS[::-1]

    def merge_and_count_changes(rows):
        merged_legs.extend(rows)
        calls.merge(
            prepare_legs_for_stitching(table(spark, "call_legs", rows)),
            str(len(merged_legs)),
            warehouse,
        )
        assert_same_rows(
            warehouse.read(calls.table),
            stitch_calls(table(spark, "call_legs", merged_legs)),
        )
        return warehouse.read(calls.table.changes).count()

    calls.merge(
        prepare_legs_for_stitching(table(spark, "call_legs", merged_legs)),
        "bulk",
        warehouse,
    )
    callers = [
        row.callingmsisdn
        for row in warehouse.read(calls.ledger, calls.ledger.on([DAY_1])).collect()
    ]
    assert callers == sorted(callers)

    base_files = list_data_files(warehouse.path(calls.table))
    assert merge_and_count_changes([make_leg(100, 2, "12:00:40", 5)]) == 2
    assert merge_and_count_changes([make_leg(100, 2, "12:00:30", 10)]) == 2 + 1
    assert list_data_files(warehouse.path(calls.table)) == base_files
    assert merge_and_count_changes([make_leg(101, 2, "13:00:00", 5)]) == 0
    assert merge_and_count_changes([make_leg(100, 2, "11:00:00", 5)]) == 2
    assert merge_and_count_changes(UNRELATED_LEGS) == 0


def test_retry_restores_partition_lost_by_failed_merge(spark, warehouse):
    log = table(
        spark, "prediction_log", [prediction(n, n, DAY_1, 0.1) for n in range(30)]
    )
    incremental.VERDICTS.merge(log.filter("log_id > 0"), "bulk", warehouse)

    def clear_partition_and_fail(df):
        empty_df = incremental.VERDICTS.derive(df.limit(0))
        warehouse.replace(
            outputs.CURRENT_VERDICTS, empty_df, outputs.CURRENT_VERDICTS.on([DAY_1])
        )
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        replace(incremental.VERDICTS, derive=clear_partition_and_fail).merge(
            log.filter("log_id = 0"), "one", warehouse
        )
    incremental.VERDICTS.merge(log.filter("log_id = 0"), "one", warehouse)
    assert_same_rows(
        warehouse.read(outputs.CURRENT_VERDICTS), incremental.VERDICTS.derive(log)
    )


def test_late_legs_upsert_caller_and_callee_without_rewriting_other_partitions(
    spark, warehouse
):
    nightly.run_nightly(
        table(spark, "call_legs", EXAMPLE_LEGS + UNRELATED_LEGS),
        None,
        CALL_COUNT_MODEL,
        warehouse,
    )
    day_2_files = list_data_files(
        f"{warehouse.path(outputs.ACTIVITY_FEATURES)}/call_date={DAY_2}"
    )
    late_legs = [
        make_leg(7, 2, "11:00:00", 5),
        make_leg(7, 7, "11:00:00", 5),
        EXAMPLE_LEGS[4],
    ] * 2
    for _ in range(2):
        changes = incremental.merge_late_legs(
            table(spark, "call_legs", late_legs), "late", warehouse
        )
        assert_same_rows(changes, [(7, DAY_1, 2, "inserted"), (2, DAY_1, 1, "updated")])
    assert incremental.merge_late_legs(
        table(spark, "call_legs", late_legs), "resent", warehouse
    ).isEmpty()

    all_legs = table(spark, "call_legs", EXAMPLE_LEGS + UNRELATED_LEGS + late_legs)
    stored_features = spark.read.parquet(
        warehouse.path(outputs.ACTIVITY_FEATURES)
    ).select(*outputs.ACTIVITY_FEATURES.schema)
    assert_same_rows(stored_features, activity_features(all_legs))
    assert day_2_files and day_2_files < list_data_files(
        warehouse.path(outputs.ACTIVITY_FEATURES)
    )

    incremental.store_activity(
        table(spark, "call_legs", EXAMPLE_LEGS + UNRELATED_LEGS), warehouse
    )
    assert_same_rows(
        warehouse.read(outputs.ACTIVITY_FEATURES), activity_features(all_legs)
    )
