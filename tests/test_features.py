from datetime import date, timedelta

import pytest

from callsift.operators.activity import activity_features, call_gaps
from callsift.operators.cleaning import (
    clean_legs,
    feed_quality,
    filter_legs_by_days,
    union_feeds,
)
from callsift.operators.features import (
    daily_file_features,
    model_features,
    compute_train_serve_skew,
)
from callsift.operators.labels import (
    compute_label_balance,
    compute_suspect_coverage,
    with_label,
    with_time_split,
)
from callsift.operators.records import MEASURE_TO_MODEL_FEATURE, compute_record_features
from callsift.operators.stitching import stitch_calls
from callsift.operators.weekly import compute_trailing_week_totals
from callsift.queries import features_sql, intake_sql
from callsift.schemas import ACTIVITY_COLUMNS, MODEL_FEATURES
from callsift.session import MONTH_FIRST_KEY
from callsift.sources.tables import read_table, get_table_path
from tests.builders import (
    DAY_1,
    DAY_2,
    EXAMPLE_LEGS,
    make_df,
    make_leg,
    make_edge_case_legs,
    table,
)
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("odd"))
    table(spark, "call_legs", make_edge_case_legs(1500, seed=3)).write.parquet(
        get_table_path(tables_dir, "call_legs")
    )
    return tables_dir


def test_model_features_for_example_legs(spark, any_group_size):
    features = model_features(table(spark, "call_legs", EXAMPLE_LEGS))
    assert features.dtypes[2:] == list(MODEL_FEATURES.items())
    checked_columns = [
        name for name in MODEL_FEATURES if name.endswith(("_1day", "_flag"))
    ]
    assert_same_rows(
        features.select("msisdn", "call_date", *checked_columns),
        [
            (1, DAY_1, 166.0, 33.2, 5, 75.0, 2, 1, 1, 1, 3, 40.0, 1, 1),
            (1, DAY_2, 20.0, 20.0, 1, 20.0, 1, 1, 1, 0, 1, 0.0, 0, 0),
            (2, DAY_1, 40.0, 40.0, 1, 40.0, 1, 1, 1, 0, 1, 120.0, 3, 0),
        ],
    )


def test_record_features_match_model_features(spark):
    features = model_features(
        table(spark, "call_legs", make_edge_case_legs(200, seed=11))
    )
    records = features.select(
        *(
            features[feature].alias(measure)
            for measure, feature in MEASURE_TO_MODEL_FEATURE.items()
        )
    )
    assert_same_rows(compute_record_features(records), features.select(*MODEL_FEATURES))


@pytest.mark.parametrize(
    ("month_first", "callers"), [("false", [0, 1]), ("true", [0, 2])]
)
def test_day_filter_matches_iso_and_configured_date_formats(
    spark, configure, month_first, callers
):
    configure(MONTH_FIRST_KEY, month_first)
    start_times = [
        " 2025-07-01 10:00",
        "01-07-2025 10:00",
        "07-01-2025 10:00",
        "2025-07-02 10:00",
        "2025-07-01 late",
        None,
    ]
    legs = table(
        spark,
        "call_legs",
        [make_leg(caller, 9, start, 5) for caller, start in enumerate(start_times)],
    )
    filtered = clean_legs(filter_legs_by_days(legs, [DAY_1])).select(
        "callingmsisdn", "call_date"
    )
    assert_same_rows(filtered, [(caller, DAY_1) for caller in callers])


def test_activity_features_count_legs_and_include_receive_only_numbers(spark):
    rows = {
        row[:2]: row
        for row in activity_features(
            table(spark, "call_legs", EXAMPLE_LEGS * 2)
        ).collect()
    }
    assert set(rows) == {(1, DAY_1), (2, DAY_1), (3, DAY_1), (1, DAY_2), (2, DAY_2)}
    caller = rows[1, DAY_1]
    assert (caller.total_calls_1day, caller.short_call_count_1day) == (7, 3)
    assert (caller.night_call_ratio_1day, caller.call_burst_ratio_1day) == (
        3 / 7,
        4 / 7,
    )
    assert caller.avg_call_gap_seconds_1day == 50370 / 7
    callee = {
        name: value for name, value in rows[3, DAY_1].asDict().items() if value != 0
    }
    assert callee == {
        "msisdn": 3,
        "call_date": DAY_1,
        "incoming_duration_1day": 46.0,
        "imei_count_1day": 1,
    }


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        pytest.param(
            daily_file_features,
            features_sql.DAILY_FILE_FEATURES,
            id="daily_file_features",
        ),
        pytest.param(
            activity_features, features_sql.ACTIVITY_FEATURES, id="activity_features"
        ),
        pytest.param(call_gaps, features_sql.CALL_GAPS, id="call_gaps"),
        pytest.param(feed_quality, intake_sql.FEED_QUALITY, id="feed_quality"),
    ],
)
def test_operator_matches_sql_on_edge_case_legs(
    spark, odd_tables, any_group_size, operator, sql
):
    assert_matches_sql(
        operator(read_table(spark, odd_tables, "call_legs")), sql, odd_tables
    )


def test_deduplication_and_completeness_checks_use_selected_columns(spark):
    base_leg = make_leg(1, 2, "2025-07-01 10:00:00", 5)
    overrides = [
        {},
        {"mscid": "other"},
        {"smsflag": ""},
        {"datetimeofcall": "01-07-2025 10:00"},
    ]
    legs = table(
        spark, "call_legs", [base_leg] + [base_leg | override for override in overrides]
    )
    assert (clean_legs(legs).count(), clean_legs(legs, ACTIVITY_COLUMNS).count()) == (
        3,
        2,
    )
    assert_same_rows(clean_legs(clean_legs(legs)), clean_legs(legs))


def test_cleaning_drops_rows_from_feed_with_missing_column(spark):
    complete, partial = (
        table(spark, "call_legs", [make_leg(caller, 9, "10:00:00", 5)])
        for caller in (1, 2)
    )
    assert [
        row.callingmsisdn
        for row in clean_legs(union_feeds([partial.drop("mscid"), complete])).collect()
    ] == [1]


def test_recipient_counts_as_new_again_after_seven_days(spark):
    days = [DAY_1 + timedelta(days=offset) for offset in (0, 6, 13)]
    calls = stitch_calls(
        table(spark, "call_legs", [make_leg(1, 2, f"{day} 10:00", 5) for day in days])
    )
    totals = compute_trailing_week_totals(calls).select(
        "call_date", "call_count_7day", "unique_recipients_7day", "new_recipients_1day"
    )
    assert_same_rows(
        totals, [(days[0], 1, 1, 1), (days[1], 2, 1, 0), (days[2], 1, 1, 1)]
    )


def test_train_serve_skew_returns_one_row_per_feature_for_empty_input(spark):
    assert_same_rows(
        compute_train_serve_skew(table(spark, "call_legs", [])),
        [(name, 0, 0, None, None) for name in MODEL_FEATURES],
    )


def test_label_join_matches_on_report_date_without_duplicating_rows(spark):
    caller_days = make_df(
        spark, [(1, DAY_1), (1, DAY_2)], "msisdn bigint, call_date date"
    )
    reports = table(
        spark,
        "suspect_reports",
        [
            (1, "2025-07-01", "a"),
            (1, "01-07-2025 09:00", "b"),
            (None, "2025-07-02", "a"),
        ],
    )
    assert_same_rows(with_label(caller_days, reports), [(1, DAY_1, 1), (1, DAY_2, 0)])


@pytest.mark.parametrize(("days", "train_days"), [(1, 0), (15, 10), (30, 21), (90, 62)])
def test_time_split_assigns_earliest_seventy_percent_of_days_to_train(
    spark, days, train_days
):
    df = make_df(
        spark,
        [(DAY_1 + timedelta(days=2 * index), 0) for index in range(days)] * 2,
        "call_date date, label int",
    )
    splits = {
        row.split: row for row in compute_label_balance(with_time_split(df)).collect()
    }
    assert (splits["test"].dates, splits["test"].first_date) == (
        days - train_days,
        DAY_1 + timedelta(days=2 * train_days),
    )
    assert (
        splits["all"].caller_days,
        splits["all"].fraud_weight,
        splits["all"].honest_weight,
    ) == (2 * days, None, 0.5)


def test_suspect_coverage_gives_reason_for_each_unlabelled_report(spark):
    legs = [
        make_leg(1, 4, "10:00:00", 5),
        make_leg(2, 4, "10:00:00", 5, imei=None),
        make_leg(3, 4, "2025-07-02 10:00", 5),
    ]
    reports = [(number, "2025-07-01", "a") for number in (1, 2, 3, 4)] + [
        (1, "2025-08-01", "a")
    ]
    assert_same_rows(
        compute_suspect_coverage(
            table(spark, "call_legs", legs * 2),
            table(spark, "suspect_reports", reports),
        ),
        [
            (1, DAY_1, 2, 1, "labelled"),
            (2, DAY_1, 2, 0, "cleaned_away"),
            (3, DAY_1, 0, 0, "other_days_only"),
            (4, DAY_1, 0, 0, "unseen"),
            (1, date(2025, 8, 1), 0, 0, "no_calls_that_date"),
        ],
    )
