"""Ingestion jobs: daily extracts, cleaning, landed files and suspect lists."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from callsift.errors import MissingColumnsError
from callsift.operators import landed
from callsift.operators.cleaning import (
    clean_legs,
    cleaning_counts,
    validate_legs,
    filter_legs_by_days,
)
from callsift.operators.days import distinct_days
from callsift.operators.labels import summarize_reports, with_report_date
from callsift.operators.sampling import DAILY_SAMPLE_ROWS, SEED, sample_per_day
from callsift.schemas import ACTIVITY_COLUMNS, EXTRACT_COLUMNS, RECORD_COLUMNS
from callsift.session import run_concurrently
from callsift.sources import outputs
from callsift.sources.feeds import read_feeds, read_suspect_lists
from callsift.sources.landing import Landing
from callsift.sources.receipts import ProcessedFileLog
from callsift.sources.scratch import materialize, scratch_scope
from callsift.sources.tables import empty_table
from callsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_extracts(
    cleaned_legs: DataFrame,
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
    clustered: bool = False,
) -> None:
    """Write cleaned legs as one CSV extract per call date, with timestamps normalized to a single format.

    ``clustered`` indicates that the legs still have the partitioning from ``clean_legs``, which avoids a shuffle.
    """
    normalized = cleaned_legs.withColumn(
        "datetimeofcall", F.col("started_at").cast("string")
    )
    renamed = normalized.withColumnsRenamed(
        {name: name.upper() for name in EXTRACT_COLUMNS}
    )
    warehouse.overwrite(outputs.EXTRACTS, renamed, outputs.EXTRACTS.on(days), clustered)


def read_extracts(
    warehouse: Warehouse, days: Sequence[date] | None = None
) -> DataFrame:
    """Read legs from the stored extracts. Each extract is a daily file, so its date is the ``batch_date``."""
    return warehouse.read(outputs.EXTRACTS, outputs.EXTRACTS.on(days)).toDF(
        *EXTRACT_COLUMNS, "batch_date"
    )


def extract_feeds(
    feeds: Sequence[str],
    warehouse: Warehouse,
    day: date | None = None,
    size: int = DAILY_SAMPLE_ROWS,
    seed: int = SEED,
    multiline: bool = False,
) -> DataFrame:
    """Union and clean the CSV feeds, then write a sample of ``size`` legs for ``day`` (default: each day).

    Returns the clean and written row counts for each day that has at least one clean leg.
    """
    days = [day] if day else None
    legs = filter_legs_by_days(
        read_feeds(warehouse.spark, feeds, EXTRACT_COLUMNS, multiline=multiline), days
    )
    sample = materialize(
        sample_per_day(clean_legs(legs, EXTRACT_COLUMNS), EXTRACT_COLUMNS, size, seed)
    )
    write_extracts(sample, warehouse, days)

    clean_counts = sample.groupBy("call_date").agg(
        F.max("day_rows").alias("clean_rows")
    )
    extracts_by_day = read_extracts(warehouse, days).groupBy(
        F.col("batch_date").alias("call_date")
    )
    return clean_counts.join(
        extracts_by_day.agg(F.count("*").alias("written_rows")), "call_date"
    )


def write_clean_legs(
    legs: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, dict[str, int]]:
    """Write the cleaned legs partitioned by call date, and return them with the number of rows each rule dropped."""
    observation = Observation()
    # Observe after the last shuffle so the counts stay exact when tasks are retried.
    validated = validate_legs(legs).observe(observation, *cleaning_counts())
    cleaned_legs = warehouse.replace(
        outputs.CLEAN_LEGS, validated.filter(F.isnull("reason")), clustered=True
    )
    log.info("cleaned the legs: %s", observation.get)
    return cleaned_legs, observation.get


def parse_landed_files(
    landing: Landing, listing: DataFrame, accepted_only: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the routing status of each listed call file, and the files' data lines parsed into typed legs."""
    lines = landing.lines(listing)
    layouts = landed.detect_file_layouts(lines, "file_path").withColumn(
        "file_key", landing.key_of(F.col("file_path"))
    )
    layouts = materialize(layouts)
    file_statuses = landed.route_files(layouts)
    if accepted_only:
        layouts = layouts.join(
            landed.filter_accepted_files(file_statuses), "file_key", "left_semi"
        )
    return file_statuses, landed.parse_lines(lines, layouts, "file_path")


def read_landed_legs(landing: Landing, incomplete_files: str = "read") -> DataFrame:
    """Read every data line of the landed call files as a typed leg with its ``file_key``, regardless of layout.

    ``incomplete_files`` controls how to handle a file missing a required column: 'read' it with nulls
    for the missing columns, 'skip' it, or 'fail'.
    """
    if incomplete_files not in ("read", "skip", "fail"):
        raise ValueError(
            f"incomplete_files must be 'read', 'skip' or 'fail', not {incomplete_files!r}"
        )
    file_statuses, legs = parse_landed_files(
        landing, landing.listing(), accepted_only=incomplete_files == "skip"
    )
    if incomplete_files == "fail" and (
        first_rejected := file_statuses.filter("status = 'rejected'")
        .orderBy("file_key")
        .first()
    ):
        raise MissingColumnsError(
            first_rejected.file_key, first_rejected.missing_columns
        )
    return legs.select("file_key", *RECORD_COLUMNS, "started_at")


def _upsert_legs(legs: DataFrame, warehouse: Warehouse) -> list[date]:
    """Insert legs not yet in the table and return the input's call dates, which are the only partitions read.

    If a leg is already stored under a greater file key, the smaller key replaces it and its partition is rewritten.
    """
    table = outputs.LANDED_LEGS
    key_cols = list(ACTIVITY_COLUMNS)
    days = distinct_days(legs, "call_date")
    new_legs = landed.deduplicate_legs(legs)
    if warehouse.days(table, table.on(days)):
        existing = warehouse.read(table, table.on(days)).select(
            *key_cols, F.col("file_key").alias("holder")
        )
        joined = materialize(new_legs.join(existing, key_cols, "left"))
        updates = joined.filter(F.col("file_key") < F.col("holder")).drop("holder")
        if days_to_rewrite := distinct_days(updates, "call_date"):
            combined = warehouse.read(table, table.on(days_to_rewrite)).unionByName(
                updates
            )
            warehouse.replace(
                table, landed.deduplicate_legs(combined), table.on(days_to_rewrite)
            )
        new_legs = joined.filter(F.isnull("holder"))
    warehouse.append(table, new_legs)
    return days


def _ingest_files(
    landing: Landing, listing: DataFrame, file_log: ProcessedFileLog
) -> list[date]:
    warehouse = file_log.warehouse
    is_invalid = F.isnotnull("reason")
    file_statuses, legs = parse_landed_files(landing, listing)
    parsed = materialize(
        landed.with_quarantine_reason(legs).withColumn(
            "line_text", F.when(is_invalid, F.col("line_text"))
        )
    )
    file_hash = F.xxhash64("file_key").alias("file_hash")
    partitions = {
        "file_hash": [value for (value,) in file_statuses.select(file_hash).collect()]
    }
    _, days = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            outputs.QUARANTINED_LINES,
            parsed.filter(is_invalid).select("*", file_hash),
            partitions,
        ),
        lambda: _upsert_legs(parsed.filter(~is_invalid), warehouse),
    )
    file_log.record(listing, file_statuses)
    return days


def build_ingest_report(
    warehouse: Warehouse, days: Sequence[date] | None = None
) -> DataFrame:
    """Summarize the load outcome of each accepted file's lines. Loaded legs are read for ``days`` (default: all)."""
    file_statuses = ProcessedFileLog(warehouse, outputs.INGESTED_FILES).read()
    quarantined = warehouse.read(outputs.QUARANTINED_LINES)
    return landed.build_load_report(
        file_statuses,
        quarantined,
        warehouse.read(outputs.LANDED_LEGS, outputs.LANDED_LEGS.on(days)),
    )


def ingest_landing(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Load new and changed landed files into the leg table without duplicates, and return their ingest report.

    Every file, even a skipped or rejected one, is recorded in ``ingested_files`` and is not read again.
    """
    file_log = ProcessedFileLog(warehouse, outputs.INGESTED_FILES)
    processed_files = empty_table(warehouse.spark, {"file_key": "string"})
    days = set()
    for listing in file_log.steps(landing):
        with scratch_scope(warehouse.spark):
            days.update(_ingest_files(landing, listing, file_log))
        processed_files = processed_files.union(listing.select("file_key"))
    return build_ingest_report(warehouse, sorted(days)).join(
        processed_files, "file_key", "left_semi"
    )


def load_suspect_lists(
    list_paths: Mapping[str, str], warehouse: Warehouse, multiline: bool = False
) -> DataFrame:
    """Union the named CSV lists into the table of reported subscriber-days, quarantining unusable reports."""
    reports = read_suspect_lists(warehouse.spark, list_paths, multiline)
    _, suspects = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            outputs.UNUSABLE_REPORTS,
            with_report_date(reports).dropna(subset=["reason"]),
        ),
        lambda: warehouse.replace(outputs.SUSPECTS, summarize_reports(reports)),
    )
    return suspects
