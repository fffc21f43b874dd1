"""Tests that date filtering returns all matching call legs and skips other days' files where possible."""

from datetime import date, timedelta

import pytest

from callsift.operators.cleaning import filter_legs_by_days
from tests.comparison import assert_same_rows, count_scanned_rows

TARGET_DAY = date(2025, 7, 2)
TARGET_DAY_TIMESTAMPS = [
    ["2025-07-02 10:00"] * 3,
    ["02-07-2025 11:00:00", None],
    ["  2025-07-02 12:00", " 2025-07-03 12:00"],
]
OTHER_DAY_TIMESTAMPS = [["2025-07-01 10:00"] * 50, ["03-07-2025 10:00"] * 50]
EXPECTED_ROWS = [("2025-07-02 10:00",)] * 3 + [
    ("02-07-2025 11:00:00",),
    ("  2025-07-02 12:00",),
]


@pytest.fixture(scope="module")
def raw_legs(spark, tmp_path_factory):
    legs_dir = str(tmp_path_factory.mktemp("legs"))
    for timestamps in TARGET_DAY_TIMESTAMPS + OTHER_DAY_TIMESTAMPS:
        spark.createDataFrame(timestamps, "string").toDF("datetimeofcall").repartition(
            1
        ).write.parquet(legs_dir, "append")
    return spark.read.parquet(legs_dir)


def test_predicate_pushdown_skips_other_days_and_keeps_padded_timestamps(raw_legs):
    assert_same_rows(filter_legs_by_days(raw_legs, [TARGET_DAY]), EXPECTED_ROWS)
    assert count_scanned_rows(filter_legs_by_days(raw_legs, [TARGET_DAY])) == sum(
        map(len, TARGET_DAY_TIMESTAMPS)
    )


def test_returns_only_matching_legs_for_any_number_of_days(raw_legs):
    assert filter_legs_by_days(raw_legs, []).isEmpty()
    for num_days in (31, 1000):
        assert_same_rows(
            filter_legs_by_days(
                raw_legs, [TARGET_DAY + timedelta(2 * n) for n in range(num_days)]
            ),
            EXPECTED_ROWS,
        )
