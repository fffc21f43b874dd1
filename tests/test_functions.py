import csv
import io
import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callsift.functions import csv_text, keys, tails, times, values
from tests.builders import make_df


def apply_column_function(spark, function, inputs, data_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"value {data_type}").select(
        function(F.col("value"))
    )
    return [row[0] for row in df.collect()]


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_parse_call_time_accepts_only_four_supported_formats(spark):
    valid_cases = {
        "2025-07-01 10:05:09": datetime(2025, 7, 1, 10, 5, 9),
        "2025-07-01 10:05": datetime(2025, 7, 1, 10, 5),
        "01-07-2025 23:59:59": datetime(2025, 7, 1, 23, 59, 59),
        "  29-02-2024 00:00 ": datetime(2024, 2, 29),
    }
    # Intentionally malformed.
    invalid_inputs = [
        *(
            "2025-02-29 10:00",
            "31-04-2025 10:00",
            "2025-07-01 24:00",
            "2025-07-01 10:00:60",
            "0000-01-01 00:00",
        ),
        *(
            "2025-7-1 10:00",
            "2025-07-01T10:00",
            "2025-07-01  10:00",
            "2025-07-01 10:00\n",
            "\t2025-07-01 10:00",
        ),
        *("2025-07-01 10:00:00.5", "٢٠٢٥-07-01 10:00", "2025-07-01", "", None),
    ]
    assert_maps(
        spark, times.parse_call_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_call_time_supports_month_first_dates(spark):
    cases = {"01-07-2025 10:00": datetime(2025, 1, 7, 10), "13-07-2025 10:00": None}
    assert_maps(
        spark, lambda text: times.parse_call_time(text, month_first=True), cases
    )


def test_wall_clock_time_is_preserved_in_daylight_saving_gap(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    assert_maps(
        spark,
        lambda text: times.second_of_day(times.parse_call_time(text)),
        {"2026-03-08 02:30": 9000},
    )


def test_parse_report_date_treats_time_as_optional(spark):
    day = date(2025, 7, 1)
    cases = {
        "2025-07-01": day,
        " 01-07-2025": day,
        "01-07-2025 23:59": day,
        "2025-07-01 25:00": None,
        "2025-07": None,
    }
    assert_maps(spark, times.parse_report_date, cases)


def test_utc_day_starts_exactly_at_midnight(spark):
    cases = {
        datetime(2025, 7, 1, tzinfo=timezone.utc): date(2025, 7, 1),
        datetime(2025, 6, 30, 23, 59, 59, 999_999, tzinfo=timezone.utc): date(
            2025, 6, 30
        ),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc): date(1969, 12, 31),
    }
    assert_maps(spark, times.utc_day, cases, "timestamp")


def test_batch_date_must_directly_follow_key_prefix(spark):
    cases = {
        "cdrs/2025-07-01.csv": date(2025, 7, 1),
        "cdrs/2025-07-01/north.tmp": date(2025, 7, 1),
        **dict.fromkeys(
            ["cdrs/2025-02-30.csv", "cdrs/late/2025-07-01.csv", "logs/2025-07-01.csv"]
        ),
    }
    assert_maps(spark, keys.batch_date_of, cases)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=5), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        apply_column_function(
            spark, csv_text.csv_fields, buffer.getvalue().splitlines()
        )
        == rows
    )


def test_csv_fields_handles_very_long_quoted_field(spark):
    assert apply_column_function(
        spark, csv_text.csv_fields, ['1,"' + 'a"",' * 50_000 + '",']
    ) == [["1", 'a",' * 50_000, ""]]


def test_numeric_csv_fields_are_parsed_strictly(spark):
    invalid_numbers = dict.fromkeys(["12.5", "-1", " 12", "1e3", "9" * 19, ""])
    assert_maps(
        spark,
        csv_text.phone_number,
        {"012": 12, "9" * 18 + ".0": 10**18 - 1} | invalid_numbers,
    )
    assert_maps(
        spark,
        csv_text.plain_decimal,
        {"-1.5": -1.5, "7": 7.0} | dict.fromkeys(["NaN", "1e3", "+1", "1 "]),
    )


def test_format_percent_rounds_half_to_even(spark):
    cases = {0.5625: "56.2%", 0.6875: "68.8%", 1.0: "100.0%", 0.0: "0.0%"}
    assert_maps(
        spark, lambda fraction: values.format_percent(fraction, 1), cases, "double"
    )


def test_normal_two_sided_tail_matches_erfc(spark):
    z_scores = [0.0, 0.01, 1.0, 1.959964, 4.0, 9.9, 50.0, 1e150]
    expected = [math.erfc(z / math.sqrt(2)) for z in z_scores]
    assert apply_column_function(
        spark, tails.normal_two_sided_tail, z_scores, "double"
    ) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(
    ("degrees", "critical"),
    [(2, 5.991465), (3, 7.814728), (4, 9.487729), (10, 18.307038)],
)
def test_chi_square_tail_is_five_percent_at_critical_values(spark, degrees, critical):
    p_values = apply_column_function(
        spark,
        lambda x: tails.chi_square_tail(x, F.lit(degrees)),
        [0.0, critical, None],
        "double",
    )
    assert p_values == [1.0, pytest.approx(0.05, abs=1e-7), None]


def test_kolmogorov_tail_matches_reference_values(spark):
    p_values = apply_column_function(
        spark, tails.kolmogorov_tail, [0.0, 0.2, 0.5, 1.3580986, 30.0], "double"
    )
    assert p_values == pytest.approx([1.0, 1.0, 0.9639452, 0.05, 0.0], abs=1e-7)
