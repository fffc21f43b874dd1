"""Streaming tests: input arrives in two increments, and the query fails once between a batch's write and commit."""

import os
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callsift.operators.activity import activity_features
from callsift.operators.cleaning import clean_legs, with_reject_reason
from callsift.operators.stitching import stitch_calls
from callsift.plans.daily import read_daily_scores
from callsift.schemas import ACTIVITY_COLUMNS, MODEL_FEATURES
from callsift.sources import outputs
from callsift.sources.landing import Landing
from callsift.sources.receipts import ProcessedFileLog
from callsift.streaming import legs, monitoring, scoring
from callsift.streaming.runner import read_input_stream
from tests.builders import (
    DAY_1,
    DAY_2,
    CALL_COUNT_MODEL,
    list_data_files,
    make_leg,
    make_edge_case_legs,
    prediction,
    table,
    write_csv,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a table's input directory and returns a stream over that directory."""

    def append_rows(table_name, rows):
        table(spark, table_name, rows).coalesce(1).write.parquet(
            str(tmp_path / table_name), mode="append"
        )
        return read_input_stream(spark, str(tmp_path / table_name), table_name)

    return append_rows


@pytest.fixture
def run_with_crash(monkeypatch):
    def run(start_query: Callable[[], StreamingQuery]) -> None:
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, process_batch):
            def process_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise OSError("lost before the commit")

            return original_foreach_batch(writer, process_then_fail)

        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.mark.parametrize(
    ("job", "output", "batch_twin"),
    [
        (legs.clean_legs, outputs.STREAMED_LEGS, clean_legs),
        (legs.stitch_calls, outputs.STITCHED_CALLS, stitch_calls),
        (legs.activity_features, outputs.ACTIVITY_FEATURES, activity_features),
    ],
)
def test_leg_stream_output_matches_batch_equivalent(
    spark, warehouse, deliver, run_with_crash, job, output, batch_twin
):
    rows = make_edge_case_legs(1200, seed=9)
    job(deliver("call_legs", rows[:600]), warehouse).awaitTermination()
    stream = deliver("call_legs", rows[600:])
    run_with_crash(lambda: job(stream, warehouse))

    all_legs_df = table(spark, "call_legs", rows)
    assert_same_rows(
        warehouse.read(output).drop("increment", "digest"), batch_twin(all_legs_df)
    )
    if job is legs.clean_legs:
        reject_reasons_df = with_reject_reason(all_legs_df).select("reason").dropna()
        assert_same_rows(
            warehouse.read(outputs.QUARANTINED_LEGS).select("reason"), reject_reasons_df
        )


def test_landed_files_are_scored_once_and_same_day_files_are_combined(
    spark, warehouse, tmp_path, run_with_crash
):
    landing_dir = tmp_path / "landing"
    write_csv(landing_dir / "cdrs/2025-07-01.csv", [make_leg(1, 2, "10:00:00", 60)])
    write_csv(
        landing_dir / "cdrs/2025-07-02/north.csv", [make_leg(1, 2, "10:01:00", 60)]
    )
    write_csv(landing_dir / "cdrs/2025-07-02.csv.tmp", [make_leg(8, 9, "10:00:00", 60)])
    write_csv(
        landing_dir / "cdrs/2025-07-04.csv",
        [make_leg(8, 9, "10:00:00", 60)],
        ["callingmsisdn"],
    )
    write_csv(landing_dir / "other/2025-07-03.csv", [make_leg(8, 9, "10:00:00", 60)])

    def start_query():
        return scoring.score_files(
            Landing(spark, str(landing_dir)), lambda: CALL_COUNT_MODEL, warehouse
        )

    start_query().awaitTermination()
    first_report_files = list_data_files(
        f"{warehouse.path(outputs.FRAUD_REPORTS)}/batch_date={DAY_1}"
    )
    write_csv(
        landing_dir / "cdrs/2025-07-02/south.csv",
        [make_leg(1, 2, "10:02:00", 60), make_leg(1, 3, "12:00:00", 5)],
    )
    os.utime(landing_dir / "cdrs/2025-07-02/south.csv", (1e9, 1e9))
    run_with_crash(start_query)

    scores_df = read_daily_scores(warehouse, CALL_COUNT_MODEL).select(
        "batch_date", "msisdn", "call_date", "fraud_probability"
    )
    assert_same_rows(scores_df, [(DAY_1, 1, DAY_1, 0.1), (DAY_2, 1, DAY_1, 0.2)])
    assert first_report_files and first_report_files < list_data_files(
        warehouse.path(outputs.FRAUD_REPORTS)
    )


COLUMNS_WITHOUT_IMEI = [name for name in ACTIVITY_COLUMNS if name != "imei"]
HIDDEN = "cdrs/2025-07-01/_north.csv"
SOUTH = "cdrs/2025-07-01/south.csv"
INCOMPLETE = "cdrs/2025-07-02.csv"


@pytest.fixture
def odd_landing(spark, warehouse, tmp_path):
    """Return a landing zone of five files containing the same leg, and store a baseline that each drifts from."""
    extreme_baseline_df = table(
        spark, "baseline_features", [dict.fromkeys(MODEL_FEATURES, 10**6)] * 50
    )
    warehouse.replace(outputs.BASELINE_FEATURES, extreme_baseline_df)
    for key in (HIDDEN, SOUTH, "cdrs/undated.csv", "notes.txt"):
        write_csv(tmp_path / "in" / key, [make_leg(1, 2, "10:00:00", 60)])
    write_csv(
        tmp_path / "in" / INCOMPLETE,
        [make_leg(1, 2, "10:00:00", 60)],
        COLUMNS_WITHOUT_IMEI,
    )
    return Landing(spark, str(tmp_path / "in"))


@pytest.mark.parametrize(
    ("job", "receipts"),
    [
        (scoring.score_files, outputs.SCORED_FILES),
        (scoring.process_files, outputs.FILE_RUNS),
    ],
)
def test_empty_file_is_rejected_then_scored_once_populated(
    spark, warehouse, tmp_path, job, receipts
):
    def run_and_get_statuses():
        job(
            Landing(spark, str(tmp_path / "in")), lambda: CALL_COUNT_MODEL, warehouse
        ).awaitTermination()
        return (
            ProcessedFileLog(warehouse, receipts)
            .read()
            .select("file_key", "status", "reason")
        )

    key = "cdrs/2025-07-01/a +%20é.csv"
    path = tmp_path / "in" / key
    path.parent.mkdir(parents=True)
    path.touch()
    path.with_name("_SUCCESS").touch()
    assert_same_rows(run_and_get_statuses(), [(key, "rejected", "the file is empty")])

    write_csv(path, [make_leg(1, 2, "10:00:00", 60)])
    assert_same_rows(run_and_get_statuses(), [(key, "accepted", None)])
    assert warehouse.read(outputs.PREDICTION_LOG).count() == 1


def test_score_files_records_every_file_status_and_finalizes_every_run(
    odd_landing, warehouse, tmp_path
):
    def run_and_get_statuses():
        scoring.score_files(
            odd_landing, lambda: CALL_COUNT_MODEL, warehouse
        ).awaitTermination()
        processed_files = (
            ProcessedFileLog(warehouse, outputs.SCORED_FILES).read().collect()
        )
        return {row.file_key: (row.status, row.reason) for row in processed_files}

    assert run_and_get_statuses() == {
        HIDDEN: ("accepted", None),
        SOUTH: ("accepted", None),
        INCOMPLETE: ("rejected", "lacks IMEI"),
        "cdrs/undated.csv": ("skipped", "no date follows cdrs/"),
        "notes.txt": ("skipped", "the key is not cdrs/*.csv"),
    }
    metrics_df = warehouse.read(outputs.METRIC_POINTS).select(
        "metric_name", "metric_value"
    )
    assert_same_rows(
        metrics_df,
        [("FraudRate", 0.0), ("DriftDetected", 1.0), ("FeatureDriftShare", 1.0)],
    )
    assert [
        warehouse.read(output).count()
        for output in (outputs.RUN_METRICS, outputs.DRIFT_REPORT)
    ] == [5, 21]

    write_csv(tmp_path / "in" / INCOMPLETE, [make_leg(1, 2, "10:00:00", 60)])
    assert run_and_get_statuses()[INCOMPLETE] == ("accepted", None)
    scores_df = read_daily_scores(warehouse, CALL_COUNT_MODEL).select(
        "batch_date", "fraud_probability"
    )
    assert_same_rows(scores_df, [(DAY_1, 0.2), (DAY_2, 0.1)])


def test_per_file_runs_are_idempotent_across_restart(
    odd_landing, warehouse, tmp_path, monkeypatch
):
    def run_and_get_file_runs():
        scoring.process_files(
            odd_landing, lambda: CALL_COUNT_MODEL, warehouse, files_per_step=3
        ).awaitTermination()
        return (
            ProcessedFileLog(warehouse, outputs.FILE_RUNS)
            .read()
            .select(*outputs.FILE_RUN_SCHEMA)
        )

    def simulate_crash(*_):
        raise OSError("lost before the receipt")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before the receipt"
    ):
        patch.setattr(ProcessedFileLog, "record", simulate_crash)
        run_and_get_file_runs()
    accepted_run = ("accepted", DAY_1, 1, 0, 0.0, "by-calls", 1, True, 1.0)
    unchanged_runs = [
        (HIDDEN, *accepted_run),
        (SOUTH, *accepted_run),
        ("cdrs/undated.csv", "accepted", None, 1, 0, 0.0, "by-calls", 0, None, None),
        ("notes.txt", "skipped", *[None] * 8),
    ]
    assert_same_rows(
        run_and_get_file_runs(),
        [*unchanged_runs, (INCOMPLETE, "rejected", DAY_2, *[None] * 7)],
    )

    write_csv(tmp_path / "in" / INCOMPLETE, [])
    assert_same_rows(
        run_and_get_file_runs(),
        [
            *unchanged_runs,
            (INCOMPLETE, "accepted", DAY_2, 0, 0, 0.0, "by-calls", 0, False, None),
        ],
    )
    output_tables = (
        outputs.FILE_REPORTS,
        outputs.FILE_SNAPSHOTS,
        outputs.PREDICTION_LOG,
        outputs.DRIFT_ALERTS,
    )
    assert [
        warehouse.read(output).count()
        for output in (*output_tables, outputs.METRIC_POINTS)
    ] == [3, 3, 2, 2, 7]


def test_requests_are_processed_exactly_once_and_malformed_ones_do_not_stop_stream(
    warehouse, deliver, run_with_crash
):
    # Synthetic payloads; the second is intentionally truncated.
    valid_body = '{"records": [{"msisdn": 1, "date": "2025-07-01", "total_calls": 6}]}'
    stream = deliver(
        "api_requests", [(1, None, valid_body), (2, None, valid_body[:20])]
    )
    scoring.score_requests(
        stream, lambda: CALL_COUNT_MODEL, warehouse
    ).awaitTermination()
    deliver("api_requests", [(3, None, valid_body)])
    run_with_crash(
        lambda: scoring.score_requests(stream, lambda: CALL_COUNT_MODEL, warehouse)
    )
    assert_same_rows(
        warehouse.read(outputs.REQUEST_SCORES).select("request_id", "risk_tier"),
        [(1, "HIGH"), (3, "HIGH")],
    )
    assert_same_rows(
        warehouse.read(outputs.REJECTED_REQUESTS).select("request_id", "status"),
        [(2, "malformed")],
    )


def test_late_rows_update_fraud_rate_and_can_clear_alarm(
    warehouse, deliver, run_with_crash
):
    stream = deliver(
        "prediction_log",
        [prediction(n, n, DAY_1, 0.9) for n in range(3)]
        + [prediction(3, 3, DAY_2, 0.9)],
    )
    monitoring.fraud_rate(stream, warehouse).awaitTermination()
    deliver("prediction_log", [prediction(n, n, DAY_1, 0.1) for n in range(10, 27)])
    run_with_crash(lambda: monitoring.fraud_rate(stream, warehouse))
    daily_metrics_df = warehouse.read(outputs.DAILY_FRAUD_FIGURES)
    assert_same_rows(
        daily_metrics_df,
        [(DAY_1, 20, 3, 17, 0, 3, 0.15, False), (DAY_2, 1, 1, 0, 0, 1, 1.0, True)],
    )


def test_flags_and_reports_join_in_either_arrival_order_across_restart(
    warehouse, deliver, run_with_crash
):
    log_stream = deliver(
        "prediction_log",
        [
            prediction(1, 1, DAY_1, 0.6),
            prediction(2, 1, DAY_1, 0.8),
            prediction(3, 3, DAY_1, 0.1),
        ],
    )
    report_stream = deliver(
        "suspect_reports",
        [
            (2, "02-07-2025", "south"),
            (3, "2025-07-01", "south"),
            (None, "soon", "south"),
        ],
    )
    monitoring.stream_confirmed_flags(
        log_stream, report_stream, warehouse
    ).awaitTermination()
    assert warehouse.read(outputs.CONFIRMED_FLAGS).isEmpty()

    deliver(
        "prediction_log", [prediction(4, 2, DAY_2, 0.7), prediction(5, 2, DAY_1, 0.7)]
    )
    deliver(
        "suspect_reports",
        [(1, "2025-07-01", feed) for feed in ("south", "north", "north")],
    )
    run_with_crash(
        lambda: monitoring.stream_confirmed_flags(log_stream, report_stream, warehouse)
    )
    confirmed_df = warehouse.read(outputs.CONFIRMED_FLAGS)
    assert_same_rows(
        confirmed_df,
        [(1, DAY_1, 2, 0.8, ["north", "south"]), (2, DAY_2, 1, 0.7, ["south"])],
    )
