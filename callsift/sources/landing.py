"""The landing zone, where call files arrive under keys such as ``cdrs/2026-03-12/north.csv``.

A key is a path relative to the landing folder. A Spark-written folder ``<name>.csv`` of part files is treated as
the single file ``<name>.csv``. Spark readers ignore names that start with ``_`` or ``.``, so these files are
listed through Hadoop, and tasks read them in place through ViewFs links with non-hidden names.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.errors import MissingColumnsError
from callsift.functions.keys import CALL_FILE_PREFIX, batch_date_of, is_call_file
from callsift.schemas import (
    ACTIVITY_COLUMNS,
    CALL_RECORD,
    STITCH_COLUMNS,
    to_ddl,
    select_fields,
)
from callsift.sources import files
from callsift.sources.feeds import parse_header, read_csv_by_header
from callsift.sources.scratch import materialize
from callsift.sources.tables import empty_table

log = logging.getLogger(__name__)

_FILE_LISTING_SCHEMA = {"file_path": "string", "size": "bigint", "modified": "bigint"}
_LINE_SCHEMA = {"file_path": "string", "line_no": "bigint", "line_text": "string"}
_PART_FILE_PATTERN = r"(?<=\.csv)/part-[^/]*\z"
# A link name is the hex-encoded relative path plus the file extension, from which Spark infers the compression codec.
_VIEWFS_MOUNT_TABLE = "callsift-hidden"
_VIEWFS_ROOT = f"viewfs://{_VIEWFS_MOUNT_TABLE}/"
_VIEWFS_PATH_PATTERN = f"^{_VIEWFS_ROOT}([0-9a-f]+)"
_LATER_SPLIT_LINE_OFFSET = 1 << 62


@dataclass(frozen=True)
class DailyFile:
    """A dated call file, or one of its part files, with a ``path`` that Spark can read."""

    key: str
    batch_date: date
    path: str
    header: tuple[str, ...]

    @property
    def missing_columns(self) -> list[str]:
        return [name.upper() for name in ACTIVITY_COLUMNS if name not in self.header]


class Landing:
    """Lists and reads the files in a landing folder."""

    def __init__(
        self, spark: SparkSession, folder: str, multiline: bool = False
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.multiline = multiline
        self._root = files.to_uri(spark, folder).rstrip("/") + "/"

    def _within_folder(self, uri: Column) -> Column:
        link_target = F.unhex(F.regexp_extract(uri, _VIEWFS_PATH_PATTERN, 1)).cast(
            "string"
        )
        return F.when(
            uri.startswith(self._root), F.substr(uri, F.lit(len(self._root) + 1))
        ).otherwise(link_target)

    def key_of(self, uri: Column) -> Column:
        """Derive the file key from a ``_metadata.file_path`` value. This is too expensive to evaluate per line."""
        encoded_path = F.replace(self._within_folder(uri), F.lit("+"), F.lit("%2B"))
        return F.regexp_replace(F.url_decode(encoded_path), _PART_FILE_PATTERN, "")

    def listing(self, pattern: str = "", with_empty: bool = False) -> DataFrame:
        """Return the ``file_path``, ``size``, ``modified`` time and ``file_key`` of every non-empty file.

        ``with_empty`` also includes empty files, with ``modified`` set to 0, except hidden markers such as ``_SUCCESS``.
        """
        listing_df = empty_table(self.spark, _FILE_LISTING_SCHEMA)
        if paths := files.expand_glob(self.spark, f"{self.folder}/{pattern}"):
            visible_df = self.spark.read.format("binaryFile").load(
                paths, recursiveFileLookup=True
            )
            listing_df = visible_df.select(
                "_metadata.file_path", "length", F.unix_millis("modificationTime")
            ).toDF(*_FILE_LISTING_SCHEMA)
            if with_empty:
                listing_df = (
                    files.list_input_files(visible_df)
                    .join(listing_df, "file_path", "full")
                    .fillna(0)
                )
        if hidden_files := files.list_hidden_files(
            self.spark, f"{self.folder}/{pattern}"
        ):
            listing_df = listing_df.union(
                self.spark.createDataFrame(hidden_files, to_ddl(_FILE_LISTING_SCHEMA))
            ).distinct()
        return listing_df.withColumn("file_key", self.key_of(F.col("file_path")))

    def _readable(self, uri: str) -> str:
        """Return a path that Spark can read: a ViewFs link if the file is hidden, otherwise its glob-escaped path."""
        relative_path = uri.removeprefix(self._root)
        if any(map(files.is_hidden, unquote(relative_path).split("/"))):
            return (
                _VIEWFS_ROOT
                + relative_path.encode().hex()
                + re.search(r"(\.[a-z0-9_]+)?\Z", relative_path.lower())[0]
            )
        return files.escape_glob(unquote(uri))

    def _link_options(self, paths: Iterable[str]) -> dict[str, str]:
        """Build the reader options needed to resolve any ViewFs links in ``paths``."""
        link_targets = {
            path.removeprefix(_VIEWFS_ROOT): self._root
            + bytes.fromhex(link_match[1]).decode()
            for path in paths
            if (link_match := re.match(_VIEWFS_PATH_PATTERN, path))
        }
        return files.build_viewfs_options(_VIEWFS_MOUNT_TABLE, link_targets)

    def _lines(self, listing_df: DataFrame) -> DataFrame:
        """Read call files as lines. Large files are read in parallel splits, with later splits numbered after the first."""
        call_files = (
            listing_df.filter(is_call_file(F.col("file_key")))
            .filter("size > 0")
            .select("file_path")
            .collect()
        )
        if not call_files:
            return empty_table(self.spark, _LINE_SCHEMA)
        paths = [self._readable(uri) for (uri,) in call_files]
        text_df = self.spark.read.options(**self._link_options(paths)).text(
            paths, recursiveFileLookup=True
        )
        split_offset = F.when(
            F.col("_metadata.file_block_start") > 0, _LATER_SPLIT_LINE_OFFSET
        ).otherwise(0)
        return text_df.select(
            "_metadata.file_path",
            F.monotonically_increasing_id() + split_offset,
            "value",
        ).toDF(*_LINE_SCHEMA)

    def lines(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed call files as ``file_path``, ``line_no`` and ``line_text``.

        The header has the lowest ``line_no`` in each file. Line numbers depend on how splits are assigned to
        tasks, so the result is materialized to keep them stable.
        """
        return materialize(self._lines(listing_df))

    def daily_files(self, days: Sequence[date] | None = None) -> list[DailyFile]:
        """List the dated call files, optionally limited to ``days``. All headers are read in a single Spark job."""
        if days is not None and not days:
            return []
        lines_df = self._lines(
            self.listing(
                CALL_FILE_PREFIX + (f"{{{','.join(map(str, days))}}}*" if days else "")
            )
        )
        # Data rows contain a year and no column name, so nearly all lines are aggregated away before the shuffle.
        line = F.col("line_text")
        header_candidate = F.when(
            ~line.rlike(r"\d{4}") | line.rlike("(?i)msisdn"), line
        ).otherwise("")
        grouped_by_candidate = lines_df.groupBy(
            "file_path", header_candidate.alias("header")
        )
        grouped_by_file = grouped_by_candidate.agg(
            F.min("line_no").alias("line_no")
        ).groupBy("file_path")
        key_column = self.key_of(F.col("file_path"))
        headers_df = grouped_by_file.agg(
            key_column, batch_date_of(key_column), F.min_by("header", "line_no")
        )

        dated_files = []
        for uri, key, batch_date, header in headers_df.collect():
            if batch_date:
                dated_files.append(
                    DailyFile(
                        key,
                        batch_date,
                        files.escape_glob(unquote(uri)),
                        parse_header(header),
                    )
                )
            else:
                log.warning(
                    "%s has no date after %s, so it is no daily file",
                    key,
                    CALL_FILE_PREFIX,
                )
        return dated_files

    def batch_date(self, key: str) -> date:
        """Return the batch date of the file at ``key``, which must exist and be a dated call file."""
        (day,) = (
            self.spark.range(1)
            .select(F.when(is_call_file(F.lit(key)), batch_date_of(F.lit(key))))
            .first()
        )
        if not day or not files.exists(self.spark, f"{self.folder}/{key}"):
            raise FileNotFoundError(
                f"{self.folder} has no call file {key} of the form {CALL_FILE_PREFIX}<date>*.csv"
            )
        return day

    def daily_legs(self, daily_files: Sequence[DailyFile]) -> DataFrame:
        """Parse and materialize the call legs in these files, with the columns needed for stitching plus ``batch_date``."""
        paths_by_header = defaultdict(list)
        for file in daily_files:
            if file.missing_columns:
                raise MissingColumnsError(file.key, file.missing_columns)
            paths_by_header[file.header].append(file.path)
        schema = select_fields(CALL_RECORD, STITCH_COLUMNS)
        link_options = self._link_options(file.path for file in daily_files)
        legs_df = read_csv_by_header(
            self.spark,
            paths_by_header,
            schema,
            self.multiline,
            verified=True,
            **link_options,
        )
        batch_date = F.substring(
            self._within_folder(F.col("file_path")), len(CALL_FILE_PREFIX) + 1, 10
        ).cast("date")
        return materialize(
            legs_df.withColumn("batch_date", batch_date).drop("file_path")
        )
