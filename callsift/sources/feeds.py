"""Readers for CSV exports with a header: regional call leg feeds, daily files and suspect lists.

Spark binds CSV columns by position, so files with different column orders would silently mix up values.
Each path is therefore read with a schema built from its own header, and every file under it is validated against it.
"""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from callsift.errors import MissingColumnsError
from callsift.functions.csv_text import phone_number
from callsift.operators.cleaning import union_feeds
from callsift.schemas import (
    CALL_RECORD,
    RECORD_COLUMNS,
    SUSPECT_REPORT,
    Schema,
    select_fields,
)
from callsift.sources import files
from callsift.sources.tables import empty_table

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _cast_column(column: Column, data_type: str) -> Column:
    return (
        F.coalesce(column.try_cast(data_type), phone_number(column))
        if data_type == "bigint"
        else column.try_cast(data_type)
    )


def _read_csv_with_header(
    spark: SparkSession,
    paths: list[str],
    header: Sequence[str],
    schema: Schema,
    verified: bool,
    options: Mapping,
) -> DataFrame:
    # For duplicate column names, use the first occurrence. Spark's header validation needs the original names,
    # so duplicates are only renamed when the headers are already verified.
    unique_names = [
        name if header.index(name) == position else f"{name} {position}"
        for position, name in enumerate(header)
    ]
    read_schema = StructType(
        [
            StructField(name, StringType())
            for name in (unique_names if verified else header)
        ]
    )
    reader = spark.read.options(
        **CSV_OPTIONS, **options, enforceSchema=verified, recursiveFileLookup=True
    )
    return reader.csv(paths, read_schema).select(
        *(
            _cast_column(
                F.col(name) if name in header else F.lit(None), data_type
            ).alias(name)
            for name, data_type in schema.items()
        ),
        F.col("_metadata.file_path").alias("file_path"),
    )


def read_csv_by_header(
    spark: SparkSession,
    paths_by_header: Mapping[tuple[str, ...], list[str]],
    schema: Schema,
    multiline: bool,
    verified: bool,
    **reader_options: str,
) -> DataFrame:
    """Read CSV paths grouped by header, returning the columns of ``schema`` plus ``file_path``.

    A file with a mismatched header fails the read, unless ``verified`` indicates that all headers were already checked.
    """
    options = {**reader_options, "multiLine": multiline}
    dfs = [
        _read_csv_with_header(spark, paths, header, schema, verified, options)
        for header, paths in paths_by_header.items()
    ]
    return (
        union_feeds(dfs)
        if dfs
        else empty_table(spark, {**schema, "file_path": "string"})
    )


def parse_header(line: str) -> tuple[str, ...]:
    return tuple(name.lower() for name in next(csv.reader([line])))


def read_header(spark: SparkSession, path: str) -> tuple[str, ...] | None:
    """Return the lowercase column names of the first data file at or under a path, or None if there is none."""
    first_file = files.find_first_data_file(spark, path)
    return first_file and parse_header(files.first_line(spark, first_file))


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: Schema,
    required_columns: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read files, folders or globs and union them by name, returning the columns of ``schema`` plus ``file_path``.

    Missing optional columns and values that cannot be cast become null. ``multiline`` allows line breaks in
    quoted values, at the cost of reading each file in a single task.
    """
    paths_by_header = defaultdict(list)
    for path in paths:
        header = read_header(spark, path)
        if header is None:
            continue
        if missing_columns := [
            name.upper() for name in required_columns if name not in header
        ]:
            raise MissingColumnsError(path, missing_columns)
        paths_by_header[header].append(path)
    return read_csv_by_header(spark, paths_by_header, schema, multiline, verified=False)


def read_feeds(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str] = RECORD_COLUMNS,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read call legs from multiple feeds. With ``strict``, raise an error if a feed is missing any of ``columns``."""
    legs_df = read_csv(
        spark,
        paths,
        select_fields(CALL_RECORD, columns),
        columns if strict else (),
        multiline,
    )
    return legs_df.drop("file_path")


def read_suspect_lists(
    spark: SparkSession, paths_by_feed: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read and union the suspect lists, adding each list's name as the ``feed`` column."""
    dfs = [
        read_csv(
            spark, [path], SUSPECT_REPORT, list(SUSPECT_REPORT), multiline
        ).withColumn("feed", F.lit(feed))
        for feed, path in paths_by_feed.items()
    ]
    return (
        union_feeds(dfs).drop("file_path")
        if dfs
        else empty_table(spark, SUSPECT_REPORT | {"feed": "string"})
    )
