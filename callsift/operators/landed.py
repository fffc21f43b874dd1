"""Parse landed CSV files line by line, so that each file can have its own layout and every line is accounted for.

Input rows have a ``line_no``, a ``line_text`` and a column that identifies their file. Headers are joined to
lines, so no file has to be collected in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.csv_text import csv_fields, phone_number, plain_decimal
from callsift.functions.keys import batch_date_of, is_call_file
from callsift.functions.values import with_pushdown_barrier, total
from callsift.operators.cleaning import with_start_time
from callsift.operators.skew import find_hot_keys, salted_join
from callsift.schemas import ACTIVITY_COLUMNS, CALL_RECORD, RECORD_COLUMNS

_PARSERS = {
    "bigint": phone_number,
    "double": plain_decimal,
    "string": lambda text: F.when(text != "", text),
}


def _is_non_blank(column: str) -> Column:
    return F.trim(column) != ""


def detect_file_layouts(lines: DataFrame, file_col: str = "file_key") -> DataFrame:
    """Return each file's header line number, ``data_lines`` count and 1-based record column positions."""
    headers = lines.groupBy(file_col).agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header"),
        F.count_if(_is_non_blank("line_text")).alias("lines"),
    )
    expected_columns = F.split(F.lit(",".join(RECORD_COLUMNS).upper()), ",")
    return headers.withColumn("names", csv_fields(F.col("header"))).select(
        file_col,
        "header_no",
        (F.col("lines") - _is_non_blank("header").cast("int")).alias("data_lines"),
        F.transform(
            expected_columns, lambda name: F.array_position("names", name).cast("int")
        ).alias("positions"),
    )


def _column_position(column: str) -> Column:
    """Return the 1-based position of a record column in its file, or 0 if the column is missing."""
    return F.col("positions")[RECORD_COLUMNS.index(column)]


def route_files(
    layouts: DataFrame, required: Sequence[str] = ACTIVITY_COLUMNS
) -> DataFrame:
    """Classify each file as 'skipped' (not a call file key), 'rejected' (has ``missing_columns``) or 'accepted'."""
    key = F.col("file_key")
    missing = F.array_compact(
        F.array(
            *(
                F.when(F.min(_column_position(name)) == 0, name.upper())
                for name in required
            )
        )
    )
    status = (
        F.when(~is_call_file(key), "skipped")
        .when(F.size(missing) > 0, "rejected")
        .otherwise("accepted")
    )
    return layouts.groupBy(key).agg(
        status.alias("status"),
        batch_date_of(key).alias("batch_date"),
        missing.alias("missing_columns"),
        F.sum("data_lines").alias("data_lines"),
    )


def filter_accepted_files(routes: DataFrame) -> DataFrame:
    return routes.filter(F.col("status") == "accepted")


def parse_lines(
    lines: DataFrame, layouts: DataFrame, file_col: str = "file_key"
) -> DataFrame:
    """Parse the data lines of the files in ``layouts`` into typed legs with ``file_key``, ``line_text`` and start time."""
    joined = salted_join(
        lines.filter(_is_non_blank("line_text")),
        layouts,
        [file_col],
        find_hot_keys(lines, [file_col]),
    )
    data_lines = joined.filter(F.col("line_no") > F.col("header_no"))
    with_fields = data_lines.withColumn(
        "fields", with_pushdown_barrier(csv_fields(F.col("line_text")))
    )
    values = (
        _PARSERS[dtype](F.get("fields", _column_position(name) - 1)).alias(name)
        for name, dtype in CALL_RECORD.items()
    )
    return with_start_time(with_fields.select("file_key", "line_text", *values))


def with_quarantine_reason(legs: DataFrame) -> DataFrame:
    """Add ``reason``, which lists the required columns that are missing or unparseable, and is null for valid lines."""
    parsed_names = {"datetimeofcall": "started_at"}
    invalid = F.concat_ws(
        ", ",
        *(
            F.when(F.isnull(parsed_names.get(name, name)), name)
            for name in ACTIVITY_COLUMNS
        )
    )
    return legs.withColumn(
        "reason",
        F.when(invalid != "", F.concat(F.lit("missing or unreadable: "), invalid)),
    )


def deduplicate_legs(legs: DataFrame) -> DataFrame:
    """Deduplicate legs, keeping the record with the smallest ``file_key``."""
    dedup_keys = [*ACTIVITY_COLUMNS, "started_at", "call_date"]
    details = F.struct(
        "file_key", *(name for name in RECORD_COLUMNS if name not in dedup_keys)
    )
    return (
        legs.groupBy(*dedup_keys)
        .agg(F.min(details).alias("details"))
        .select(*dedup_keys, "details.*")
    )


def build_load_report(
    routes: DataFrame, quarantined: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Reconcile line counts per accepted file. Lines that were neither quarantined nor loaded count as duplicates."""
    quarantine_counts = quarantined.groupBy("file_key").agg(
        F.count("*").alias("quarantined")
    )
    load_stats = loaded.groupBy("file_key", "call_date").agg(
        F.count("*").alias("legs"), F.sum("duration").alias("seconds")
    )
    load_stats = load_stats.groupBy("file_key").agg(
        F.sum("legs").alias("loaded"),
        total("legs", F.col("call_date") < batch_date_of(F.col("file_key"))).alias(
            "late"
        ),
        F.sum("seconds").alias("loaded_seconds"),
    )
    duplicate_count = F.col("data_lines") - F.col("quarantined") - F.col("loaded")
    return (
        filter_accepted_files(routes)
        .join(quarantine_counts, "file_key", "left")
        .join(load_stats, "file_key", "left")
        .fillna(0)
        .select(
            "file_key",
            "batch_date",
            "data_lines",
            "quarantined",
            duplicate_count.alias("repeats"),
            "loaded",
            "late",
            "loaded_seconds",
        )
    )
