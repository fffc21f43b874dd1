"""Track the processing status of each landed file, so that a job only processes new and changed files.

A log entry is appended after a file's outputs are written, so if a run fails in between, the file is reprocessed.
A corrected file that is redelivered under the same key has a different fingerprint (``stamp``) and is also reprocessed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.keys import (
    CALL_FILE_PREFIX,
    CALL_FILE_SUFFIX,
    batch_date_of,
    is_call_file,
)
from callsift.operators.verdicts import get_latest_per_key
from callsift.sources.landing import Landing
from callsift.sources.scratch import materialize
from callsift.sources.warehouse import Table, Warehouse

# Limit the batch size because each step's file paths are collected to the driver.
FILES_PER_STEP = 1000


@dataclass(frozen=True)
class ProcessedFileLog:
    """An append-only log of the files that a job has processed."""

    warehouse: Warehouse
    table: Table

    def read(self) -> DataFrame:
        """Return the latest log entry for each ``file_key``."""
        value_columns = [name for name in self.table.schema if name != "file_key"]
        return get_latest_per_key(
            self.warehouse.read(self.table), ["file_key"], "answered_at", value_columns
        )

    def pending(self, landing: Landing) -> DataFrame:
        """List new and changed files by comparing ``stamp``, a hash of part count, size and modification time."""
        listing_df = landing.listing(with_empty=True)
        fingerprints_df = listing_df.groupBy("file_key").agg(
            F.xxhash64(F.count("*"), F.sum("size"), F.max("modified")).alias("stamp")
        )
        return materialize(
            listing_df.join(
                fingerprints_df.join(self.read(), ["file_key", "stamp"], "left_anti"),
                "file_key",
            )
        )

    def steps(
        self, landing: Landing, files_per_step: int = FILES_PER_STEP
    ) -> Iterator[DataFrame]:
        """Yield the pending files in batches of approximately ``files_per_step``."""
        pending_df = self.pending(landing)
        num_steps = math.ceil(pending_df.count() / files_per_step)
        for step in range(num_steps):
            yield pending_df.filter(
                F.pmod(F.xxhash64("file_key"), F.lit(num_steps)) == step
            )

    def record(self, listing_df: DataFrame, results_df: DataFrame) -> None:
        """Append a log entry for each listed file, using the ``status`` and ``missing_columns`` in ``results_df``.

        Files with no result are marked as rejected if they are empty call files, and as skipped otherwise.
        """
        file_key = F.col("file_key")
        is_empty = is_call_file(file_key) & (F.col("size") == 0)
        reason = (
            F.when(
                ~is_call_file(file_key),
                f"the key is not {CALL_FILE_PREFIX}*{CALL_FILE_SUFFIX}",
            )
            .when(is_empty, "the file is empty")
            .when(
                F.size("missing_columns") > 0,
                F.concat(F.lit("lacks "), F.array_join("missing_columns", ", ")),
            )
            .when(F.isnull("status"), f"no date follows {CALL_FILE_PREFIX}")
        )
        file_sizes_df = listing_df.groupBy("file_key", "stamp").agg(
            F.sum("size").alias("size")
        )
        entries_df = file_sizes_df.join(results_df, "file_key", "left")
        columns = {
            "reason": reason,
            "status": F.coalesce(
                "status", F.when(is_empty, "rejected").otherwise("skipped")
            ),
            "batch_date": batch_date_of(file_key),
            "answered_at": F.current_timestamp(),
        }
        self.warehouse.append(self.table, entries_df.withColumns(columns))
