"""Tests for the intake jobs. The landing files are synthetic, and many lines are intentionally malformed."""

import csv
import gzip
import os
import re
from datetime import datetime
from pathlib import Path

import pytest

from callsift.errors import MissingColumnsError
from callsift.operators.cleaning import filter_legs_by_days
from callsift.plans import intake
from callsift.schemas import EXTRACT_COLUMNS, RECORD_COLUMNS
from callsift.sources import outputs
from callsift.sources.landing import Landing
from callsift.sources.receipts import ProcessedFileLog
from callsift.sources.scratch import get_checkpoint_dir
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    EXAMPLE_LEGS,
    list_data_files,
    make_leg,
    table,
    write_csv,
)
from tests.comparison import assert_same_rows, get_physical_plan

HEADER = "CALLINGMSISDN,CALLEDMSISDN,IMEI,GLOBALCELLID,DURATION,DATETIMEOFCALL"
FIRST = "cdrs/2025-07-02/a +%20é.csv"
SECOND = "cdrs/2025-07-02/b.csv"
LANDING_FILES = {
    FIRST: [
        HEADER,
        "1,2,h,c,60,2025-07-01 10:00",
        "",
        "  ",
        HEADER,
        "1.0,2,h,c,60.0,2025-07-01 10:00",
        "3,4",
    ],
    SECOND: [
        "NOTE,DATETIMEOFCALL,DURATION,GLOBALCELLID,IMEI,CALLEDMSISDN,CALLINGMSISDN,IMEI",
        "x,2025-07-01 10:00,60,c,h,2,1,ignored",
        '"a,b",02-07-2025 09:00,-1.5," c""1",007,6,5,ignored,surplus',
    ],
    "cdrs/idle.csv": [HEADER],
    "cdrs/2025-07-03.csv": [
        HEADER.replace("IMEI", "imei"),
        "7,8,h,c,1,2025-07-03 10:00",
    ],
    "cdrs/2025-07-03.CSV": [HEADER, "9,9,h,c,1,2025-07-03 10:00"],
    "other/2025-07-03.csv": [HEADER, "9,9,h,c,1,2025-07-03 10:00"],
}


def write_landing_files(landing_dir: Path, files: dict[str, list[str]]) -> None:
    for key, lines in files.items():
        (landing_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / key).write_text("\n".join(lines) + "\n", encoding="utf-8")


@pytest.fixture
def landing(spark, tmp_path):
    write_landing_files(tmp_path / "drop zone", LANDING_FILES)
    return Landing(spark, str(tmp_path / "drop zone"))


def test_columns_are_resolved_from_each_file_header(landing):
    legs = intake.read_landed_legs(landing).select(
        "file_key", "callingmsisdn", "imei", "globalcellid", "duration", "started_at"
    )
    ten_am = datetime(2025, 7, 1, 10)
    assert_same_rows(
        legs,
        [
            *[(FIRST, 1, "h", "c", 60.0, ten_am)] * 2,
            (FIRST, None, "IMEI", "GLOBALCELLID", None, None),
            (FIRST, 3, None, None, None, None),
            (SECOND, 1, "h", "c", 60.0, ten_am),
            (SECOND, 5, "007", ' c"1', -1.5, datetime(2025, 7, 2, 9)),
            ("cdrs/2025-07-03.csv", 7, None, "c", 1.0, datetime(2025, 7, 3, 10)),
        ],
    )
    with pytest.raises(
        MissingColumnsError, match="cdrs/2025-07-03.csv lacks the required columns IMEI"
    ):
        intake.read_landed_legs(landing, incomplete_files="fail")


def test_reading_multiple_splits_and_part_files_drops_only_headers(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    lines = [f"{n},2,h,c,1,2025-07-01 10:00" for n in range(300)]
    write_landing_files(
        tmp_path,
        {
            "cdrs/big.csv/part-0": [HEADER, *lines[:200]],
            "cdrs/big.csv/part-1": [HEADER, *lines[200:]],
        },
    )
    legs = intake.read_landed_legs(Landing(spark, str(tmp_path)))
    assert_same_rows(
        legs.select("file_key", "callingmsisdn"),
        [("cdrs/big.csv", n) for n in range(300)],
    )


def test_ingest_reconciles_line_counts_and_deduplicates_legs(landing, warehouse):
    expected_report = [
        (FIRST, DAY_2, 4, 2, 1, 1, 1, 60.0),
        (SECOND, DAY_2, 2, 0, 1, 1, 0, -1.5),
        ("cdrs/idle.csv", None, 0, 0, 0, 0, 0, 0.0),
    ]
    assert_same_rows(intake.ingest_landing(landing, warehouse), expected_report)

    write_landing_files(
        Path(landing.folder),
        {
            "cdrs/0.csv": [
                HEADER,
                LANDING_FILES[FIRST][1],
                "1,2,h,c,61,2025-07-01 10:00",
            ]
        },
    )
    smallest_key_row = ("cdrs/0.csv", None, 2, 0, 0, 2, 0, 121.0)
    assert_same_rows(intake.ingest_landing(landing, warehouse), [smallest_key_row])
    assert_same_rows(
        intake.build_ingest_report(warehouse),
        [smallest_key_row, (FIRST, DAY_2, 4, 2, 2, 0, 0, 0.0), *expected_report[1:]],
    )
    assert warehouse.read(outputs.LANDED_LEGS).count() == 3
    assert_same_rows(
        ProcessedFileLog(warehouse, outputs.INGESTED_FILES)
        .read()
        .dropna(subset=["reason"])
        .select("file_key", "status"),
        [
            ("cdrs/2025-07-03.csv", "rejected"),
            ("cdrs/2025-07-03.CSV", "skipped"),
            ("other/2025-07-03.csv", "skipped"),
        ],
    )
    reasons = dict(
        warehouse.read(outputs.QUARANTINED_LINES)
        .select("line_text", "reason")
        .collect()
    )
    assert (
        reasons["3,4"]
        == "missing or unreadable: imei, globalcellid, duration, datetimeofcall"
    )


def test_ingest_loads_hidden_files_and_skips_uncommitted_writes(
    spark, warehouse, tmp_path
):
    keys = [
        "cdrs/2025-07-01/_north é.csv",
        "cdrs/.old/-south.csv",
        "cdrs/_a=b.csv",
        "cdrs/x.csv/_temporary/part-0.csv",
    ]
    write_landing_files(
        tmp_path / "in",
        {key: [HEADER, f"{n},2,h,c,1,2025-07-01 10:00"] for n, key in enumerate(keys)},
    )
    report = intake.ingest_landing(Landing(spark, str(tmp_path / "in")), warehouse)
    assert_same_rows(
        report.select("file_key", "data_lines", "loaded"),
        [(key, 1, 1) for key in keys[:3]],
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_hidden_files_are_read_in_place(spark, tmp_path, configure, multiline):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_files = set(checkpoint_dir.rglob("*.csv*"))
    configure(
        "spark.sql.sources.parallelPartitionDiscovery.threshold", 1 if multiline else 32
    )
    landing_dir = tmp_path / "drop zone"
    leg_text = "2,h,c,1,2025-07-01 10:00"
    keys = [
        f"cdrs/{DAY_1}/{name}"
        for name in ("_A +%20é[1],${x}.csv", "_b.csv", "_B.csv", ".old/c.csv")
    ]
    write_landing_files(
        landing_dir,
        {key: [HEADER, f"{n},{leg_text}"] for n, key in enumerate(keys[:3])},
    )
    (landing_dir / keys[3]).mkdir(parents=True)
    (landing_dir / keys[3] / "part-0.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n3,{leg_text}\n".encode())
    )
    landing = Landing(spark, str(landing_dir), multiline)
    daily_files = landing.daily_files()
    assert sorted(file.key for file in daily_files) == sorted(keys)
    assert_same_rows(
        landing.daily_legs(daily_files).select("callingmsisdn", "batch_date"),
        [(n, DAY_1) for n in range(4)],
    )
    assert (
        checkpoint_dir.is_dir()
        and set(checkpoint_dir.rglob("*.csv*")) <= existing_files
    )


def test_ingest_logs_empty_files_and_ignores_empty_part_files(
    spark, warehouse, tmp_path
):
    write_landing_files(
        tmp_path / "in",
        {"cdrs/parts é.csv/part-0.csv": [HEADER, "1,2,h,c,1,2025-07-01 10:00"]},
    )
    for key in (
        "cdrs/parts é.csv/part-1.csv",
        "cdrs/parts é.csv/_SUCCESS",
        "cdrs/empty.csv",
        "empty.txt",
    ):
        (tmp_path / "in" / key).touch()
    landing = Landing(spark, str(tmp_path / "in"))
    assert landing.listing(with_empty=True).count() == 4
    assert_same_rows(
        intake.ingest_landing(landing, warehouse).select("file_key", "loaded"),
        [("cdrs/parts é.csv", 1)],
    )
    assert_same_rows(
        ProcessedFileLog(warehouse, outputs.INGESTED_FILES)
        .read()
        .select("file_key", "status"),
        [
            ("cdrs/parts é.csv", "accepted"),
            ("cdrs/empty.csv", "rejected"),
            ("empty.txt", "skipped"),
        ],
    )


def test_file_is_reprocessed_only_when_its_metadata_changes(landing, warehouse):
    intake.ingest_landing(landing, warehouse)
    path = Path(landing.folder, SECOND)
    original_mtime_ns = path.stat().st_mtime_ns
    path.write_text(path.read_text().replace("007", "008"))
    os.utime(path, ns=(original_mtime_ns, original_mtime_ns))
    assert (
        intake.ingest_landing(landing, warehouse).isEmpty()
        and warehouse.read(outputs.LANDED_LEGS).count() == 2
    )

    write_landing_files(
        Path(landing.folder),
        {"cdrs/2025-07-03.csv": [HEADER, "7,8,h,c,1,2025-07-03 10:00"]},
    )
    assert_same_rows(
        intake.ingest_landing(landing, warehouse),
        [("cdrs/2025-07-03.csv", DAY_3, 1, 0, 0, 1, 0, 1.0)],
    )
    day_3_legs = filter_legs_by_days(warehouse.read(outputs.LANDED_LEGS), [DAY_3])
    assert day_3_legs.count() == 1 and re.search(
        r"PartitionFilters: .*call_date#\d+ = 2025-07-03", get_physical_plan(day_3_legs)
    )


def test_extract_writes_sampled_csv_and_rerun_overwrites_only_its_partition(
    warehouse, tmp_path
):
    day_first_leg = make_leg(7, 8, "02-07-2025 08:00", 5, causeofterm='a, "b"')
    feeds = [
        write_csv(tmp_path / "north.csv", EXAMPLE_LEGS),
        write_csv(
            tmp_path / "south.csv",
            [EXAMPLE_LEGS[0] | {"mscid": "other"}, day_first_leg],
            RECORD_COLUMNS[::-1],
        ),
    ]
    assert_same_rows(
        intake.extract_feeds(feeds, warehouse, size=3), [(DAY_1, 8, 3), (DAY_2, 2, 2)]
    )
    day_2_files = list_data_files(
        f"{warehouse.path(outputs.EXTRACTS)}/call_date={DAY_2}"
    )
    rows = [
        row
        for path in day_2_files
        for row in csv.DictReader(Path(path).read_text().splitlines())
    ]
    normalized_leg = day_first_leg | {"datetimeofcall": "2025-07-02 08:00:00"}
    assert {name.upper(): str(normalized_leg[name]) for name in EXTRACT_COLUMNS} in rows

    assert_same_rows(
        intake.extract_feeds(feeds, warehouse, DAY_1, size=5), [(DAY_1, 8, 5)]
    )
    assert intake.extract_feeds(feeds, warehouse, DAY_3).isEmpty()
    assert day_2_files < list_data_files(warehouse.path(outputs.EXTRACTS))
    assert warehouse.days(outputs.EXTRACTS) == [DAY_1, DAY_2]


def test_cleaning_counts_reconcile_with_input_rows(spark, warehouse):
    legs = (
        [make_leg(1, 2, "10:00:00", 5)] * 3
        + [make_leg(1, 2, "soon", 5)] * 2
        + [make_leg(1, None, "10:00:00", 5)] * 2
    )
    cleaned, counts = intake.write_clean_legs(
        table(spark, "call_legs", legs), warehouse
    )
    assert (cleaned.count(), counts) == (
        1,
        {"incomplete": 2, "repeated": 3, "unreadable": 1, "kept": 1},
    )
    _, counts = intake.write_clean_legs(table(spark, "call_legs", []), warehouse)
    assert set(counts.values()) == {0}


def test_suspect_lists_are_merged_and_invalid_reports_quarantined(warehouse, tmp_path):
    north_lines = ["MSISDN,REPORTDATE", "1,2025-07-01", ",2025-07-01", "2,soon"]
    write_landing_files(
        tmp_path,
        {
            "n.csv": north_lines,
            "s.csv": [
                "REPORTDATE,NOTE,MSISDN",
                "01-07-2025 10:00,x,1",
                "2025-07-01,y,1",
            ],
        },
    )
    suspects = intake.load_suspect_lists(
        {"north": str(tmp_path / "n.csv"), "south": str(tmp_path / "s.csv")}, warehouse
    )
    assert_same_rows(suspects, [(1, DAY_1, 3, ["north", "south"])])
    assert_same_rows(
        warehouse.read(outputs.UNUSABLE_REPORTS).select("reason"),
        [("no_number",), ("unreadable_date",)],
    )
