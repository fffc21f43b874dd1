"""Tests for the outputs and rerun behavior of the daily, nightly and backfill jobs."""

from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from callsift.errors import MissingColumnsError
from callsift.operators.cleaning import clean_legs
from callsift.plans import daily, nightly
from callsift.plans.intake import write_extracts
from callsift.schemas import MODEL_FEATURES, RECORD_COLUMNS
from callsift.sources import files, outputs
from callsift.sources.landing import Landing
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    CALL_COUNT_MODEL,
    EXAMPLE_LEGS,
    list_data_files,
    make_leg,
    table,
    write_csv,
)
from tests.comparison import assert_same_rows, get_physical_plan


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def make_failing_model(fail_after: int):
    """Return a copy of ``CALL_COUNT_MODEL`` that raises ``SimulatedCrash`` after ``fail_after`` scorer calls."""
    remaining_calls = iter(range(fail_after))

    def scorer(df):
        if next(remaining_calls, None) is None:
            raise SimulatedCrash
        return CALL_COUNT_MODEL.scorer(df)

    return replace(CALL_COUNT_MODEL, scorer=scorer)


def select_scores(df, *key_columns):
    return df.select(*key_columns, "msisdn", "call_date", "fraud_probability")


def test_corrected_file_overwrites_only_its_own_outputs(spark, warehouse, tmp_path):
    first_key = "cdrs/2025-07-01.csv"
    second_key = "cdrs/2025-07-02.csv"
    write_csv(tmp_path / "in" / first_key, EXAMPLE_LEGS)
    write_csv(
        tmp_path / "in" / second_key,
        [make_leg(1, 2, "10:01:31", 5)],
        RECORD_COLUMNS[::-1],
    )
    landing = Landing(spark, str(tmp_path / "in"))
    first_file_scores = [
        (DAY_1, 1, DAY_1, 0.5),
        (DAY_1, 1, DAY_2, 0.1),
        (DAY_1, 2, DAY_1, 0.1),
    ]
    log_df = daily.score_daily_files(landing, CALL_COUNT_MODEL, warehouse)
    assert_same_rows(
        select_scores(log_df, "batch_date"),
        [*first_file_scores, (DAY_2, 1, DAY_1, 0.1)],
    )
    assert (
        warehouse.read(outputs.PREDICTION_LOG).select("log_id").distinct().count() == 4
    )
    (report_path,) = list_data_files(
        f"{warehouse.path(outputs.FRAUD_REPORTS)}/batch_date={DAY_1}"
    )
    assert (
        Path(report_path)
        .read_text()
        .startswith(
            "MSISDN,DATE,fraud_probability,is_fraud,risk_tier,model_version,threshold\n"
        )
    )

    write_csv(tmp_path / "in" / second_key, [])
    summary_df = daily.score_file(
        landing,
        second_key,
        CALL_COUNT_MODEL,
        warehouse,
        baseline=str(tmp_path / "nowhere"),
    )
    assert_same_rows(summary_df, [(DAY_2, 0, 0, 0.0, "by-calls", 0, False, None)])
    assert_same_rows(
        select_scores(
            daily.read_daily_scores(warehouse, CALL_COUNT_MODEL), "batch_date"
        ),
        first_file_scores,
    )
    assert [
        warehouse.read(output).count()
        for output in (outputs.FRAUD_REPORTS, outputs.FEATURE_SNAPSHOTS)
    ] == [3, 3]
    assert Path(report_path).exists()
    with pytest.raises(FileNotFoundError):
        daily.score_file(landing, "cdrs/2025-07-09.csv", CALL_COUNT_MODEL, warehouse)


def test_daily_files_resolve_headers_in_spark_job_and_are_parsed_once(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.delattr(files, "first_line")
    configure("spark.sql.files.maxPartitionBytes", 300)
    write_csv(
        tmp_path / "cdrs/2025-07-01.csv/part-0", EXAMPLE_LEGS, [*RECORD_COLUMNS, "imei"]
    )
    write_csv(
        tmp_path / "cdrs/2025-07-01.csv/part-1", EXAMPLE_LEGS, RECORD_COLUMNS[::-1]
    )
    landing = Landing(spark, str(tmp_path))
    legs_df = landing.daily_legs(landing.daily_files())
    assert "csv" not in get_physical_plan(legs_df)
    assert_same_rows(
        legs_df, table(spark, "call_legs", EXAMPLE_LEGS * 2).select(legs_df.columns)
    )

    write_csv(tmp_path / "cdrs/2025-07-02.csv", EXAMPLE_LEGS, ["imei", "duration"])
    with pytest.raises(
        MissingColumnsError, match="CALLEDMSISDN, GLOBALCELLID, DATETIMEOFCALL"
    ):
        landing.daily_legs(landing.daily_files([DAY_2]))


def test_daily_pipeline_scores_only_dates_in_its_input(spark, warehouse):
    write_extracts(clean_legs(table(spark, "call_legs", EXAMPLE_LEGS)), warehouse)
    legs_df = table(spark, "call_legs", [make_leg(5, 6, "2025-07-03 10:00", 5)])
    assert_same_rows(
        daily.run_daily_pipeline(legs_df, CALL_COUNT_MODEL, warehouse, "next").select(
            "call_date"
        ),
        [(DAY_3,)],
    )


def test_backfill_resumes_without_rewriting_completed_dates_or_other_model_versions(
    spark, warehouse
):
    legs_df = table(spark, "call_legs", EXAMPLE_LEGS)
    output_dir = warehouse.path(outputs.BACKFILLED_SCORES)
    with pytest.raises(SimulatedCrash):
        daily.backfill(legs_df, make_failing_model(1), warehouse, days_per_step=1)
    completed_files = list_data_files(output_dir)
    assert completed_files

    resumed_df = daily.backfill(
        legs_df, make_failing_model(1), warehouse, days_per_step=1
    )
    assert_same_rows(
        select_scores(resumed_df), [(1, DAY_1, 0.5), (2, DAY_1, 0.1), (1, DAY_2, 0.1)]
    )
    daily.backfill(
        legs_df, replace(CALL_COUNT_MODEL, version="other"), warehouse, [DAY_1]
    )
    assert completed_files < list_data_files(output_dir)
    assert warehouse.read(outputs.BACKFILLED_SCORES).count() == 5


def test_feature_store_is_overwritten_per_date_partition(warehouse, tmp_path):
    source_dir = tmp_path / "legs"
    write_csv(source_dir / "a.csv", EXAMPLE_LEGS * 2)
    run = nightly.build_feature_store(str(source_dir), warehouse)
    assert (run.legs_loaded, run.rows_written) == (9, 5)

    write_csv(
        source_dir / "b.csv",
        [make_leg(8, 9, "10:00:00", 5), make_leg(8, 9, "2025-07-02 10:00", 5)],
    )
    run = nightly.build_feature_store(str(source_dir), warehouse, DAY_2)
    assert (run.legs_loaded, run.rows_written) == (2, 4)
    assert_same_rows(
        warehouse.read(outputs.ACTIVITY_FEATURES).groupBy("call_date").count(),
        [(DAY_1, 3), (DAY_2, 4)],
    )

    write_csv(tmp_path / "partial" / "c.csv", EXAMPLE_LEGS, RECORD_COLUMNS[1:])
    with pytest.raises(MissingColumnsError, match="CALLINGMSISDN"):
        nightly.build_feature_store(str(tmp_path / "partial"), warehouse)


def test_log_ids_increase_across_files_and_runs(spark, warehouse):
    legs_df = table(
        spark,
        "call_legs",
        [
            make_leg(1, 2, "10:00:00", 5, batch_date=day)
            for day in (DAY_1, DAY_2, DAY_3)
        ],
    )
    daily.score_legs(legs_df, [DAY_1, DAY_2, DAY_3], CALL_COUNT_MODEL, warehouse)
    daily.score_stored_snapshots([DAY_1], CALL_COUNT_MODEL, warehouse)
    log_rows = warehouse.read(outputs.PREDICTION_LOG).orderBy("log_id").collect()
    assert [row.batch_date for row in log_rows] == [DAY_2, DAY_3, DAY_1]


def test_unreadable_baseline_skips_drift_check_but_write_failure_raises(
    spark, warehouse, tmp_path
):
    daily.score_legs(
        table(spark, "call_legs", EXAMPLE_LEGS), [DAY_1], CALL_COUNT_MODEL, warehouse
    )
    (tmp_path / "baseline").write_text("deliberately not Parquet")
    summary_df = daily.finalize_runs(
        [DAY_1], CALL_COUNT_MODEL, warehouse, str(tmp_path / "baseline")
    )
    assert_same_rows(
        summary_df.select("rows_logged", "drift_detected", "drift_share"),
        [(3, False, None)],
    )

    warehouse.progress("tables").mark(outputs.DRIFT_REPORT.name)
    Path(warehouse.path(outputs.DRIFT_REPORT)).write_text("a file in the way")
    with pytest.raises(Py4JJavaError):
        daily.finalize_runs(
            [DAY_1],
            CALL_COUNT_MODEL,
            warehouse,
            warehouse.path(outputs.FEATURE_SNAPSHOTS),
        )


def test_nightly_job_is_idempotent(spark, warehouse):
    legs_df = table(spark, "call_legs", [*EXAMPLE_LEGS, make_leg(8, 9, "10:00:00", -1)])
    baseline_df = table(
        spark, "baseline_features", [dict.fromkeys(MODEL_FEATURES, 1)] * 3
    )
    warehouse.replace(outputs.BASELINE_FEATURES, baseline_df)
    for _ in range(2):
        log_df = nightly.run_nightly(legs_df, None, CALL_COUNT_MODEL, warehouse, DAY_1)
        assert_same_rows(
            select_scores(log_df), [(1, DAY_1, 0.7), (2, DAY_1, 0.1), (3, DAY_1, 0.0)]
        )
    assert warehouse.read(outputs.PREDICTION_LOG).count() == 3
    invalid_df = warehouse.read(outputs.INVALID_ACTIVITY).select("msisdn", "errors")
    assert_same_rows(
        invalid_df, [(8, ["outgoing_duration"]), (9, ["received_duration"])]
    )
    flagged_metric_df = warehouse.read(outputs.RUN_METRICS).filter(
        F.col("metric") == "fraud_flagged"
    )
    assert_same_rows(
        flagged_metric_df.select("run_date", "metric_value"), [(DAY_1, 1.0)]
    )
    checked_features = [
        row.feature for row in warehouse.read(outputs.DRIFT_REPORT).collect()
    ]
    assert sorted(checked_features) == [
        "call_to_unique_ratio",
        "outgoing_duration_1day",
        "unique_recipients_1day",
    ]
