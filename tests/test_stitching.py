import math
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from callsift.operators.stitching import find_hot_pairs, stitch_calls
from callsift.session import MAX_GROUP_ROWS_KEY
from tests.builders import (
    DAY_1,
    DAY_2,
    EXAMPLE_LEGS,
    make_leg,
    make_edge_case_legs,
    table,
)
from tests.comparison import assert_same_rows


def parse_timestamp(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%d-%m-%Y %H:%M:%S"):
        try:
            return datetime.strptime((text or "").strip(), fmt)
        except ValueError:
            continue
    return None


def stitch_sequentially(legs):
    groups = defaultdict(list)
    for row in legs:
        start = parse_timestamp(row["datetimeofcall"])
        duration = row["duration"]
        if start and row["callingmsisdn"] and row["calledmsisdn"]:
            seconds = (
                duration if duration is not None and math.isfinite(duration) else None
            )
            attributes = [
                row[name] or None
                for name in ("globalcellid", "imei", "callingpartyimsi")
            ]
            groups[row["callingmsisdn"], row["calledmsisdn"], start.date()].append(
                (start, seconds, *attributes)
            )
    for key, group in groups.items():
        calls = []
        for leg in sorted(
            group, key=lambda values: [(value is None, value) for value in values]
        ):
            if (
                not calls
                or (leg[0] - calls[-1][-1][0]).total_seconds() != calls[-1][-1][1]
            ):
                calls.append([])
            calls[-1].append(leg)
        for call_no, call_legs in enumerate(calls, 1):
            starts, durations, *attributes = zip(*call_legs)
            first_non_null_values = [
                next(filter(None, values), None) for values in attributes
            ]
            yield *key, call_no, starts[0], float(sum(filter(None, durations))), len(
                call_legs
            ), *first_non_null_values


def test_merges_only_contiguous_legs_on_same_day(spark):
    calls_df = stitch_calls(table(spark, "call_legs", EXAMPLE_LEGS))
    assert_same_rows(
        calls_df.select(
            "callingmsisdn", "calledmsisdn", "call_date", "call_no", "duration", "legs"
        ),
        [
            (1, 2, DAY_1, 1, 75.0, 3),
            (1, 2, DAY_1, 2, 15.0, 1),
            (1, 2, DAY_1, 3, 30.0, 1),
            (1, 2, DAY_2, 1, 20.0, 1),
            (1, 3, DAY_1, 1, 16.0, 1),
            (1, 3, DAY_1, 2, 30.0, 1),
            (2, 1, DAY_1, 1, 40.0, 1),
        ],
    )


def test_legs_overlapping_by_one_nanosecond_are_not_merged(spark):
    legs = [make_leg(1, 2, "23:00:00", 60 + 1e-9), make_leg(1, 2, "23:01:00", 5)]
    assert stitch_calls(table(spark, "call_legs", legs)).count() == 2


@pytest.mark.parametrize("seed", [1, 2])
def test_edge_case_legs_match_sequential_reference(spark, any_group_size, seed):
    legs = make_edge_case_legs(400, seed)
    assert_same_rows(
        stitch_calls(table(spark, "call_legs", legs).repartition(3)),
        stitch_sequentially(legs),
    )


def test_duplicate_legs_are_preserved(spark, configure):
    configure(MAX_GROUP_ROWS_KEY, 50)
    legs = (
        [make_leg(1, 2, "10:00:00", 0)] * 150
        + [make_leg(1, 2, "10:00:00", 60)] * 150
        + EXAMPLE_LEGS
    )
    legs_df = table(spark, "call_legs", legs)
    assert len(find_hot_pairs(legs_df).hashes) == 1
    assert_same_rows(stitch_calls(legs_df), stitch_sequentially(legs))


@pytest.mark.parametrize("seconds", [1, 80_000])
def test_hot_pair_does_not_cause_partition_skew(spark, configure, seconds):
    configure(MAX_GROUP_ROWS_KEY, 500)
    start_time = F.lit(DAY_1).cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.col("id") % seconds
    )
    template_df = table(spark, "call_legs", [make_leg(1, 2, None, 1.5)])
    legs_df = template_df.withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(40_000)))
    )
    calls_df = stitch_calls(
        legs_df.withColumn("datetimeofcall", start_time.cast("string"))
    )
    partition_sizes = [
        size for _, size in calls_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000


def test_legs_from_different_files_are_not_merged_when_scoped_by_batch_date(spark):
    legs_df = table(
        spark,
        "call_legs",
        [
            make_leg(1, 2, "10:00:00", 60),
            make_leg(1, 2, "10:01:00", 5, batch_date=DAY_2),
        ],
    )
    assert (
        stitch_calls(legs_df).count(),
        stitch_calls(legs_df, ["batch_date"]).count(),
    ) == (1, 2)
