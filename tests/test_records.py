"""Tests for usage records and JSON scoring requests. Payloads are synthetic, and many are intentionally invalid."""

import json
import math
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from callsift.errors import InvalidRecordsError
from callsift.models.model import Model
from callsift.operators.records import compute_record_features, validate_records
from callsift.operators.requests import check_requests
from callsift.operators.verdicts import round_probability, with_verdict
from callsift.plans import scoring
from callsift.schemas import MODEL_FEATURES
from callsift.sources import outputs
from tests.builders import (
    DAY_1,
    DAY_2,
    CALL_COUNT_MODEL,
    list_data_files,
    make_df,
    prediction,
    table,
)
from tests.comparison import assert_same_rows, get_physical_plan


def make_usage_records(spark, *overrides):
    defaults = {"msisdn": 1, "activity_date": "2025-07-01"}
    return table(
        spark,
        "usage_records",
        [
            defaults | {"record_id": index} | override
            for index, override in enumerate(overrides)
        ],
    )


def make_requests(spark, bodies):
    return table(
        spark,
        "api_requests",
        [{"request_id": index, "payload": body} for index, body in enumerate(bodies)],
    )


def make_request_body(*extra_fields):
    return (
        '{"records": ['
        + ", ".join(
            f'{{"msisdn": 1, "date": "any"{fields}}}' for fields in extra_fields
        )
        + "]}"
    )


@pytest.mark.parametrize(
    ("measures", "feature", "expected"),
    [
        (
            {"unique_recipients": 80, "total_calls": 100},
            "recipient_uniqueness_ratio",
            80 / 100.00001,
        ),
        (
            {"short_call_count": 30, "total_calls": 100},
            "short_call_percent",
            30 / 100.00001 * 100,
        ),
        (
            {"outgoing_duration": 900, "received_duration": 300},
            "received_duration_percent_within_dataset",
            25,
        ),
        (
            {"total_calls": 80, "received_calls": 20},
            "received_calls_percent_within_dataset",
            20,
        ),
        (
            {"total_calls": 2**63 - 1, "received_calls": 2**63 - 1},
            "received_calls_percent_within_dataset",
            50,
        ),
        (
            {"outgoing_duration": 1000, "received_duration": 200},
            "received_outgoing_interaction",
            200_000,
        ),
        ({"total_calls": 90, "unique_recipients": 45}, "call_to_unique_ratio", 90 / 46),
        ({"total_calls": 4, "outgoing_duration": 100}, "avg_call_duration_1day", 25),
        ({"total_calls": 4}, "calls_per_active_hour", 4 / 1.00001),
    ],
)
def test_feature_is_derived_from_measures(spark, measures, feature, expected):
    assert compute_record_features(make_usage_records(spark, measures)).first()[
        feature
    ] == pytest.approx(expected, rel=1e-12)


def test_record_without_measures_gets_defaults_for_all_features(spark):
    features_df = compute_record_features(make_usage_records(spark, {}))
    assert features_df.dtypes[3:] == list(MODEL_FEATURES.items())
    assert features_df.select(*MODEL_FEATURES).first().asDict() == dict.fromkeys(
        MODEL_FEATURES, 0
    ) | {"active_hours_1day": 1}


def test_errors_list_invalid_columns_in_schema_order(spark):
    invalid_record = {
        "msisdn": None,
        "received_duration": math.inf,
        "outgoing_duration": math.nan,
        "total_calls": -1,
    }
    validated_df = validate_records(
        make_usage_records(
            spark,
            {"activity_date": ""},
            invalid_record,
            {"active_hours": 0, "high_activity_flag": 2},
        )
    )
    assert_same_rows(
        validated_df.select("record_id", "is_valid", "errors", "defaults_used"),
        [
            (0, True, [], 12),
            (
                1,
                False,
                ["msisdn", "outgoing_duration", "total_calls", "received_duration"],
                9,
            ),
            (2, False, ["active_hours", "high_activity_flag"], 10),
        ],
    )


def test_invalid_records_are_quarantined_or_raise_in_strict_mode(spark, warehouse):
    records_df = make_usage_records(spark, {}, {"imei_count": -2})
    with pytest.raises(InvalidRecordsError, match="record 1 has bad imei_count"):
        scoring.validate_and_write_records(records_df, warehouse, strict=True)
    assert warehouse.read(outputs.VALID_RECORDS).isEmpty()
    scoring.validate_and_write_records(records_df, warehouse)
    assert_same_rows(
        warehouse.read(outputs.VALID_RECORDS).select(
            "record_id", "active_hours", "total_calls"
        ),
        [(0, 1, 0)],
    )
    assert_same_rows(
        warehouse.read(outputs.INVALID_RECORDS).select("record_id", "errors"),
        [(1, ["imei_count"])],
    )


def test_verdicts_use_unrounded_probability(spark):
    scores_df = make_df(
        spark, [(0.29,), (0.30,), (0.49996,), (0.50,)], "fraud_probability double"
    )
    assert_same_rows(
        round_probability(with_verdict(scores_df, "v1", 0.5)).drop(
            "model_version", "threshold"
        ),
        [
            (0.29, False, "LOW"),
            (0.3, False, "MEDIUM"),
            (0.5, False, "MEDIUM"),
            (0.5, True, "HIGH"),
        ],
    )


def test_request_validation_assigns_expected_status(spark):
    bodies_by_status = {
        "malformed": [
            *(
                None,
                "",
                "records=1",
                "[]",
                '{"records": {}}',
                '{"records": null}',
                '{"records": "[]"}',
                '{"Records": []}',
            ),
            *(
                make_request_body("")[:-1],
                make_request_body("") + " x",
                make_request_body("") + "," + make_request_body(""),
                make_request_body("") + "]",
                make_request_body(', "total_calls": NaN'),
            ),
        ],
        "empty": ['{"records": []}'],
        "invalid": [
            *(
                '{"records": [7]}',
                '{"records": [null]}',
                '{"records": [{"msisdn": 1}]}',
                make_request_body(', "date": 20250701'),
            ),
            *(
                make_request_body(f', "total_calls": {value}')
                for value in ("null", '"3"', "true", "[1]", "1.5", "-1", 2**63, "1e-30")
            ),
            *(
                make_request_body(', "received_duration": 1e999'),
                make_request_body(', "active_hours": 0'),
                make_request_body(', "high_activity_flag": 2'),
            ),
            make_request_body(', "msisdn": "1"'),
        ],
        "accepted": [
            *(
                make_request_body(f', "total_calls": {value}')
                for value in ("3", "3.0", "1e2", 2**63 - 1)
            ),
            *(
                make_request_body(', "Total_Calls": -1, "note": {"total_calls": null}'),
                make_request_body(', "outgoing_duration": 1.5'),
            ),
            make_request_body(', "total_calls": -1, "total_calls": 1'),
            "\n " + make_request_body("") + "\n",
        ],
    }
    expected = {
        body: status for status, bodies in bodies_by_status.items() for body in bodies
    }
    validated_rows = (
        check_requests(make_requests(spark, expected)).orderBy("request_id").collect()
    )
    assert (
        dict(zip(expected, (row.status for row in validated_rows), strict=True))
        == expected
    )


def test_request_validation_reports_invalid_record_count_and_first_index(spark):
    validated_df = check_requests(
        make_requests(
            spark,
            [
                make_request_body("", ', "imei_count": -1', "", ', "date": null'),
                make_request_body(""),
                "{",
            ],
        )
    )
    assert_same_rows(
        validated_df.select("record_count", "bad_records", "first_bad"),
        [(4, 2, 1), (1, 0, None), (None,) * 3],
    )


def test_response_preserves_record_order_and_is_overwritten_on_rerun(spark, warehouse):
    call_counts = [7, 1, 4] * 4
    requests_df = make_requests(
        spark,
        [
            make_request_body(*(f', "total_calls": {count}' for count in call_counts)),
            '{"records": []}',
        ],
    )
    for _ in range(2):
        assert scoring.process_requests(
            requests_df, CALL_COUNT_MODEL, warehouse, "first"
        ).count() == len(call_counts)

    lines = [
        line
        for path in list_data_files(warehouse.path(outputs.RESPONSES))
        for line in Path(path).read_text().splitlines()
    ]
    (response,) = map(json.loads, lines)
    assert (
        response["request_id"],
        response["model_version"],
        response["threshold_used"],
    ) == (0, "by-calls", 0.5)
    assert [result["risk_tier"] for result in response["results"]] == [
        "HIGH",
        "LOW",
        "MEDIUM",
    ] * 4
    assert_same_rows(
        warehouse.read(outputs.REJECTED_REQUESTS).select("request_id", "status"),
        [(1, "empty")],
    )


def test_scoring_defaults_missing_average_duration_to_zero(spark, warehouse):
    avg_duration_model = Model(
        "v",
        lambda df: df.withColumn("fraud_probability", F.col("avg_call_duration_1day")),
    )
    scored_df = scoring.score_records(
        make_usage_records(spark, {"total_calls": 4, "outgoing_duration": 2.0}),
        avg_duration_model,
        warehouse,
    )
    assert scored_df.first().fraud_probability == 0


def test_log_appends_only_latest_record_per_subscriber_day_not_yet_scored_by_model(
    spark, warehouse
):
    existing_predictions = [
        prediction(10, 1, DAY_1, 0.9, model_version="by-calls"),
        prediction(11, 1, DAY_2, 0.9),
    ]
    scoring.import_log(table(spark, "prediction_log", existing_predictions), warehouse)
    second_day = {"activity_date": "2025-07-02"}
    records_df = make_usage_records(
        spark,
        {},
        second_day,
        second_day | {"total_calls": 2},
        {"activity_date": " 2025-07-03"},
    )
    for _ in range(2):
        log_df = scoring.append_to_log(records_df, CALL_COUNT_MODEL, warehouse)
        assert_same_rows(
            log_df.select(
                "origin",
                "record_id",
                "activity_date",
                "fraud_probability",
                F.isnotnull("predicted_at"),
            ),
            [
                ("logged", None, DAY_1, 0.9, False),
                ("logged", None, DAY_2, 0.9, False),
                ("appended", 2, DAY_2, 0.2, True),
            ],
        )
    assert_same_rows(warehouse.read(outputs.UNDATED_SCORES).select("record_id"), [(3,)])
    plan = get_physical_plan(scoring.read_log_for_days(warehouse, [DAY_2]))
    assert (
        re.search(r"PartitionFilters: .*batch_date#\d+ = 2025-07-02", plan)
        and "EqualTo(activity_date," in plan
    )
