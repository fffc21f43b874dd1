"""End-to-end tests that run the CLI commands in sequence, as a scheduler would."""

import shlex
from pathlib import Path

import pytest

from callsift.cli import main
from callsift.schemas import MODEL_FEATURES
from callsift.sources import outputs
from callsift.sources.tables import get_table_path
from tests.builders import (
    DAY_1,
    EXAMPLE_LEGS,
    make_model_artifact,
    list_data_files,
    prediction,
    table,
    write_csv,
)


@pytest.fixture
def callsift(spark, capsys):
    def run_command(command: str) -> str:
        main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


def test_scoring_output_can_be_monitored_and_queried(
    spark, callsift, small_tables, warehouse, tmp_path
):
    write_csv(tmp_path / "in/cdrs/2025-07-01.csv", EXAMPLE_LEGS)
    summary = callsift(
        f"score-file --warehouse {warehouse.root} --landing {tmp_path}/in --key cdrs/2025-07-01.csv"
        f" --imported-models {small_tables}/model_artifacts.parquet --baseline {small_tables}/baseline_features.parquet"
    )
    assert "msisdns_scored" in summary
    assert (
        warehouse.read(outputs.DRIFT_REPORT).select("report_id").distinct().count()
        == 21
    )

    callsift(
        f"dashboard --warehouse {warehouse.root} --date 2025-07-03 --lookback 2 --tiers"
    )
    assert (
        spark.read.parquet(f"{warehouse.root}/panels/prediction_page.parquet").count()
        == 3
    )
    callsift(
        f"query --tables {warehouse.root} --name fraud_rate_alarm --output {tmp_path}/alarms"
    )
    assert [row[:2] for row in spark.read.parquet(f"{tmp_path}/alarms").collect()] == [
        (DAY_1, 1)
    ]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Create a directory with a few synthetic rows per table, a landing-zone CSV and a suspect list."""
    input_dir = tmp_path_factory.mktemp("inputs")
    features = dict.fromkeys(MODEL_FEATURES, 1)
    rows_by_table = {
        "call_legs": EXAMPLE_LEGS,
        "suspect_reports": [(1, "2025-07-01", "north")],
        "usage_records": [{"record_id": 1, "msisdn": 1, "activity_date": "2025-07-01"}],
        "api_requests": [
            (1, None, '{"records": [{"msisdn": 1, "date": "2025-07-01"}]}')
        ],
        "prediction_log": [prediction(1, 1, DAY_1, 0.9)],
        "baseline_features": [features],
        "feature_snapshots": [features | {"snapshot_date": DAY_1}],
        "model_artifacts": [make_model_artifact("v1")],
    }
    for table_name, rows in rows_by_table.items():
        table(spark, table_name, rows).coalesce(1).write.parquet(
            get_table_path(str(input_dir), table_name)
        )
    write_csv(input_dir / "in/cdrs/2025-07-01.csv", EXAMPLE_LEGS)
    write_csv(
        input_dir / "north.csv",
        [{"msisdn": 1, "reportdate": "2025-07-01"}],
        ["msisdn", "reportdate"],
    )
    return input_dir


TABLES = "--tables {0}"
FEED = "--feed {0}/in/cdrs"
SUSPECTS = "--suspects {0}/north.csv"
IMPORTED_MODEL_ARGS = "--imported-models {0}/model_artifacts.parquet"
TRAINING_ARGS = "--forest-trees 2 --boost-stages 1 --logistic-iterations 2"


@pytest.mark.parametrize(
    ("line", "output", "rows"),
    [
        (f"extract {FEED} --date 2025-07-01 --size 4", outputs.EXTRACTS, 4),
        ("ingest --landing {0}/in", outputs.LANDED_LEGS, 9),
        (f"load-suspects {SUSPECTS}", outputs.SUSPECTS, 1),
        (
            "features --input {0}/in/cdrs --date 2025-07-02",
            outputs.ACTIVITY_FEATURES,
            2,
        ),
        (f"merge-late {FEED} --run-id late", outputs.ACTIVITY_FEATURES, 5),
        (
            f"daily-chain {FEED} {IMPORTED_MODEL_ARGS} --run-id first --date 2025-07-01",
            outputs.PREDICTION_LOG,
            2,
        ),
        (
            f"nightly-run {TABLES} {IMPORTED_MODEL_ARGS} --date 2025-07-02",
            outputs.PREDICTION_LOG,
            2,
        ),
        (
            f"nightly-run {FEED} {IMPORTED_MODEL_ARGS} --date 2025-07-02",
            outputs.PREDICTION_LOG,
            2,
        ),
        (f"audit-log {TABLES}", outputs.RESCORING_LIST, 3),
        (
            f"backfill {FEED} {IMPORTED_MODEL_ARGS} --from 2025-07-02 --to 2025-07-05",
            outputs.BACKFILLED_SCORES,
            1,
        ),
        (f"check-records {TABLES} --strict", outputs.VALID_RECORDS, 1),
        (
            f"score-records {TABLES} {IMPORTED_MODEL_ARGS} --model-version v1",
            outputs.PREDICTION_LOG,
            1,
        ),
        (
            f"score-requests {TABLES} {IMPORTED_MODEL_ARGS} --run-id first",
            outputs.RESPONSES,
            1,
        ),
        (f"train {FEED} {SUSPECTS} {TRAINING_ARGS}", outputs.MODEL_REGISTRY, 1),
        (
            f"retrain {TABLES} {IMPORTED_MODEL_ARGS} {TRAINING_ARGS} --date 2025-07-01",
            outputs.PREDICTION_LOG,
            3,
        ),
        (f"drift {TABLES} --date 2025-07-01", outputs.DRIFT_REPORT, 21),
        (
            f"stream-files --landing {{0}}/in {IMPORTED_MODEL_ARGS}",
            outputs.FRAUD_REPORTS,
            3,
        ),
        (
            f"stream-files --each-file --landing {{0}}/in {IMPORTED_MODEL_ARGS}",
            outputs.FILE_REPORTS,
            3,
        ),
        (f"stream-requests {TABLES} {IMPORTED_MODEL_ARGS}", outputs.REQUEST_SCORES, 1),
        (f"stream-confirmations {TABLES}", outputs.CONFIRMED_FLAGS, 1),
        (f"stream-view {TABLES} --view current-verdicts", outputs.CURRENT_VERDICTS, 1),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_writes_output_table(callsift, inputs, warehouse, line, output, rows):
    callsift(f"{line.format(inputs)} --warehouse {warehouse.root}")
    assert warehouse.read(output).count() == rows


def test_nightly_run_on_landed_legs_prunes_other_date_partitions(
    callsift, inputs, warehouse
):
    callsift(f"ingest --landing {inputs}/in --warehouse {warehouse.root}")
    for path in list_data_files(
        f"{warehouse.path(outputs.LANDED_LEGS)}/call_date={DAY_1}"
    ):
        Path(path).write_text("deliberately corrupted")
    callsift(
        f"nightly-run --landed --date 2025-07-02 {IMPORTED_MODEL_ARGS.format(inputs)} --warehouse {warehouse.root}"
    )
    callsift(f"compact --warehouse {warehouse.root}")
    assert warehouse.read(outputs.PREDICTION_LOG).count() == 2


def test_unknown_query_error_lists_available_queries(callsift, small_tables):
    with pytest.raises(SystemExit, match="model_features"):
        callsift(f"query --tables {small_tables} --name nonsense")


@pytest.mark.parametrize(
    "line",
    [
        "",
        "extract --warehouse w",
        "backfill --warehouse w --from today --to 2025-07-01",
    ],
)
def test_rejects_missing_or_invalid_arguments(callsift, line):
    with pytest.raises(SystemExit, match="2"):
        callsift(line)
