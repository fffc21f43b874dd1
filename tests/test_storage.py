import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, DataFrameWriter

from callsift.cli import main
from callsift.errors import MissingColumnsError
from callsift.plans.scoring import import_log
from callsift.schemas import ACTIVITY_COLUMNS, RECORD_COLUMNS
from callsift.session import run_concurrently
from callsift.sources import files, scratch
from callsift.sources.database import LogDatabase
from callsift.sources.feeds import read_feeds
from callsift.sources.warehouse import Table
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_df,
    make_leg,
    prediction,
    table,
    write_csv,
)
from tests.comparison import assert_same_rows

NOTES_SCHEMA = {"owner": "string", "day": "date", "note": "string"}
NOTES_DDL = "owner string, day date, note string"


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_table_preserves_special_characters_and_overwrites_only_target_partitions(
    spark, warehouse, file_format
):
    notes_table = Table("notes", NOTES_SCHEMA, ("owner", "day"), file_format)
    owner = "v{1,2}/ *é"
    unchanged_rows = [("", DAY_1, ' a,"b"\r\n\\ '), (owner, DAY_3, "later")]
    assert warehouse.read(notes_table).isEmpty()
    warehouse.replace(
        notes_table,
        make_df(
            spark,
            [*unchanged_rows, (owner, DAY_1, "old"), (owner, DAY_2, "gone")],
            NOTES_DDL,
        ),
    )

    written_df = warehouse.replace(
        notes_table,
        make_df(spark, [(owner, DAY_1, "new")], NOTES_DDL),
        notes_table.on([DAY_1, DAY_2], owner=owner),
    )
    assert_same_rows(written_df, [(owner, DAY_1, "new")])
    assert_same_rows(
        warehouse.read(notes_table), [*unchanged_rows, (owner, DAY_1, "new")]
    )
    assert warehouse.days(notes_table, notes_table.on(owner="")) == [DAY_1]
    assert warehouse.read(notes_table, notes_table.on([])).isEmpty()


def test_append_ignores_uncommitted_files_from_killed_job(spark, warehouse):
    notes_table = Table("notes", NOTES_SCHEMA)
    warehouse.append(notes_table, make_df(spark, [("a", DAY_1, "first")], NOTES_DDL))
    second_df = make_df(spark, [("a", DAY_1, "second")], NOTES_DDL)
    second_df.write.parquet(
        f"{warehouse.path(notes_table)}/_temporary/0/task_1_0001_m_000000"
    )
    warehouse.append(notes_table, second_df)
    assert_same_rows(
        warehouse.read(notes_table).select("note"), [("first",), ("second",)]
    )


def test_unmanaged_directory_is_never_overwritten(spark, warehouse):
    notes_table = Table("notes", NOTES_SCHEMA)
    spark.range(2).write.parquet(warehouse.path(notes_table))
    with pytest.raises(FileExistsError, match="left alone"):
        warehouse.replace(notes_table, make_df(spark, [], NOTES_DDL))
    assert spark.read.parquet(warehouse.path(notes_table)).count() == 2


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(1))
        )
        assert scoped_df.count() == 1
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (unscoped_df, scoped_df)
    ] == [True, False]


def test_intermediate_results_are_written_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    assert all(
        Path(path.removeprefix("file:")).is_relative_to(checkpoint_dir)
        for path in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, spark.range(3))


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_create_session_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_session_folder(spark, str(tmp_path))


def test_feeds_are_unioned_by_name_regardless_of_column_order_and_compression(
    spark, tmp_path
):
    first_leg = make_leg(1, 2, "10:00:00", 5, causeofterm=' "busy", again ')
    second_leg = make_leg(3, 4, "11:00:00", 1e-5, imei="007")
    uncompressed_path = write_csv(
        tmp_path / "north.csv", [first_leg | {"callingmsisdn": "1.0"}]
    )
    reordered_path = Path(
        write_csv(tmp_path / "south.csv", [second_leg], RECORD_COLUMNS[::-1])
    )
    (tmp_path / "south.csv.gz").write_bytes(
        gzip.compress(reordered_path.read_text().encode("utf-8-sig"))
    )
    legs_df = read_feeds(spark, [uncompressed_path, str(tmp_path / "*.gz")])
    assert_same_rows(
        legs_df,
        table(spark, "call_legs", [first_leg, second_leg]).select(*RECORD_COLUMNS),
    )


def test_read_feeds_handles_unnamed_index_column_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "north.csv").write_bytes(b",IMEI,DURATION\r\n0,007,5\r\n")
    assert_same_rows(
        read_feeds(spark, [str(tmp_path)], ["imei", "duration"]), [("007", 5.0)]
    )


def test_missing_column_is_null_or_raises_in_strict_mode(spark, tmp_path):
    path = write_csv(
        tmp_path / "north.csv",
        [make_leg(1, 2, "10:00:00", 5)],
        ["callingmsisdn", "duration"],
    )
    assert_same_rows(read_feeds(spark, [path], ["imei", "duration"]), [(None, 5.0)])
    with pytest.raises(MissingColumnsError, match="CALLEDMSISDN, IMEI"):
        read_feeds(spark, [path], ACTIVITY_COLUMNS, strict=True)
    with pytest.raises(FileNotFoundError):
        read_feeds(spark, [str(tmp_path / "nowhere")])


def test_header_mismatch_within_directory_raises_instead_of_misaligning_columns(
    spark, tmp_path
):
    write_csv(
        tmp_path / "a.csv",
        [make_leg(1, 2, "10:00:00", 5)],
        ["callingmsisdn", "calledmsisdn"],
    )
    write_csv(
        tmp_path / "deeper" / "b.csv",
        [make_leg(3, 4, "10:00:00", 5)],
        ["calledmsisdn", "callingmsisdn"],
    )
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_feeds(spark, [str(tmp_path)], ["callingmsisdn", "calledmsisdn"]).collect()


@pytest.fixture
def database(spark, monkeypatch):
    """Return a mocked log database with one row per table, and a dict that records its JDBC reads and writes."""
    predictions_df = table(spark, "prediction_log", [prediction(1, 1, DAY_1, 0.9)])
    drift_checks_df = table(spark, "drift_report", [(1, DAY_1, "a", 0.2, True, None)])
    db_tables = {
        "prediction_log": predictions_df.withColumnsRenamed(
            {"log_id": "id", "activity_date": "date"}
        ),
        "drift_report": drift_checks_df.withColumnRenamed("report_id", "id"),
    }
    jdbc_calls = {}

    def fake_jdbc_read(_, url, name, predicates, properties):
        jdbc_calls["read"] = name, predicates
        return db_tables[name]

    def fake_jdbc_write(writer, url, name, mode, properties):
        jdbc_calls["written"] = jdbc_calls[name] = (
            name,
            mode,
            [row[:4] for row in writer._df.collect()],
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    # The JDBC URL is a placeholder; no connection is opened.
    return LogDatabase(spark, "jdbc:example:logs"), jdbc_calls


def test_add_predictions_reads_by_date_and_appends_only_new_rows(spark, database):
    log_db, jdbc_calls = database
    log_db.add_predictions(
        table(
            spark,
            "prediction_log",
            [prediction(0, 1, day, 0.1) for day in (DAY_1, DAY_2)],
        )
    )
    assert jdbc_calls["read"] == (
        "prediction_log",
        ["date = DATE '2025-07-01'", "date = DATE '2025-07-02'"],
    )
    assert jdbc_calls["written"] == (
        "prediction_log",
        "append",
        [(1, DAY_2, 0.1, False)],
    )


def test_add_drift_checks_appends_only_new_rows(spark, database):
    log_db, jdbc_calls = database
    log_db.add_drift_checks(
        table(
            spark,
            "drift_report",
            [(0, DAY_1, feature, 0.0, False, None) for feature in "ab"],
        )
    )
    assert jdbc_calls["written"] == (
        "drift_report",
        "append",
        [(DAY_1, "b", 0.0, False)],
    )


def test_cli_exports_logs_and_builds_dashboard_from_database(
    spark, database, warehouse
):
    log_db, jdbc_calls = database
    import_log(
        table(spark, "prediction_log", [prediction(5, 2, DAY_2, 0.1)]), warehouse
    )
    cli_args = [
        "--warehouse",
        warehouse.root,
        "--database",
        log_db.url,
        "--date",
        str(DAY_2),
    ]
    main(["export-logs", *cli_args])
    assert jdbc_calls["prediction_log"] == (
        "prediction_log",
        "append",
        [(2, DAY_2, 0.1, False)],
    )
    main(["dashboard", *cli_args])
    assert_same_rows(
        spark.read.parquet(f"{warehouse.root}/panels/headline.parquet"),
        [(1, 1, 100.0, 0.9, 1)],
    )
