"""The output warehouse: table definitions, partition-level overwrites, upserts and progress markers."""

import re
import secrets
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from callsift.schemas import Schema, to_ddl
from callsift.sources import files
from callsift.sources.feeds import CSV_OPTIONS
from callsift.sources.tables import conform_to_schema, empty_table

# A partition filter: maps a subset of the partition columns to their allowed values.
Partitions = Mapping[str, Sequence[object]]

# CSV is read back in multiline mode, which is not splittable, so cap the number of records per file.
_WRITE_OPTIONS = {"csv": CSV_OPTIONS | {"maxRecordsPerFile": "1000000"}}
_READ_OPTIONS = {"csv": CSV_OPTIONS | {"multiLine": "true", "lineSep": "\n"}}

# In partition folder names, Spark escapes these characters as %XX and replaces an empty string with a placeholder.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Files are sorted by the ``sort_by`` column so that lookups can skip most pages. A date-partitioned table
    with a ``key`` supports upserts, which accumulate in its ``changes`` table until the partition is compacted.
    """

    name: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    sort_by: str | None = None
    key: tuple[str, ...] = ()

    @property
    def changes(self) -> "Table":
        return Table(
            f"{self.name}_changes",
            {**self.schema, "change_no": "bigint"},
            self.partition_by,
        )

    @property
    def day(self) -> str | None:
        """The name of the date partition column, if any."""
        return next(
            (name for name in self.partition_by if self.schema[name] == "date"), None
        )

    def on(
        self, days: Sequence[date] | None = None, **partition_values: object
    ) -> Partitions:
        """Build a partition filter for ``days`` (all days if None) and the given values of other partition columns."""
        return {name: [value] for name, value in partition_values.items()} | (
            {} if days is None else {self.day: days}
        )


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks a job's completed steps with marker files on shared storage, so that reruns can skip them."""

    spark: SparkSession
    folder: str

    def _path(self, step: object) -> str:
        return f"{self.folder}/{quote(str(step), safe='')}.mark"

    def has(self, step: object) -> bool:
        return files.exists(self.spark, self._path(step))

    def mark(self, *steps: object) -> None:
        for step in steps:
            files.write_text(self.spark, self._path(step), "")


def _escape_partition_value(value: object) -> str:
    return (
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
        or _DEFAULT_PARTITION_NAME
    )


def _build_partition_glob(values: Iterable[object]) -> str:
    """Build a glob for these values. Sorting groups common prefixes, so a name is not tested against every value."""
    return (
        "{"
        + ",".join(
            sorted(
                files.escape_glob(_escape_partition_value(value)) for value in values
            )
        )
        + "}"
    )


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes tables under a root folder. Concurrent writes to the same partition are not supported."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.{table.format}"

    @property
    def models(self) -> str:
        """The folder that stores this warehouse's trained models."""
        return f"{self.root}/models"

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/_checkpoints/{stream_name}"

    def progress(self, job_name: str) -> ProgressTracker:
        return ProgressTracker(
            self.spark, f"{self.root}/_progress/{quote(job_name, safe='')}"
        )

    def _pattern(self, table: Table, partitions: Partitions) -> str:
        segments = (
            f"{name}={_build_partition_glob(partitions[name]) if name in partitions else '*'}"
            for name in table.partition_by
        )
        return "/".join([self.path(table), *segments])

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read a table with its upserts merged in, listing only ``partitions`` if given. A missing table reads as empty."""
        base_df = self._read_files(table, partitions)
        if not table.key or not self.days(table.changes, partitions):
            return base_df
        key_columns = list(table.key)
        changes_df = self._read_files(table.changes, partitions)
        latest_versions_df = changes_df.groupBy(*key_columns).agg(
            F.max("change_no").alias("change_no")
        )
        latest_changes_df = changes_df.join(
            latest_versions_df, [*key_columns, "change_no"], "left_semi"
        ).drop("change_no")
        return (
            base_df.join(latest_versions_df, key_columns, "left_anti")
            .unionByName(latest_changes_df)
            .select(*table.schema)
        )

    def _read_files(self, table: Table, partitions: Partitions | None) -> DataFrame:
        paths = files.expand_glob(
            self.spark,
            self._pattern(table, partitions) if partitions else self.path(table),
        )
        if not paths:
            return empty_table(self.spark, table.schema)
        reader = self.spark.read.format(table.format).options(
            **_READ_OPTIONS.get(table.format, {})
        )
        df = reader.load(
            paths, schema=to_ddl(table.schema), basePath=self.path(table)
        ).select(*table.schema)
        # Partition values are never null, but Spark reads empty strings back as null.
        return df.fillna("", table.partition_by) if table.partition_by else df

    def days(self, table: Table, partitions: Partitions | None = None) -> list[date]:
        """List the table's partition dates from the folder names, without reading any data."""
        segment_index = table.partition_by.index(table.day) - len(table.partition_by)
        folders = {
            path.split("/")[segment_index]
            for path in files.glob(self.spark, self._pattern(table, partitions or {}))
        }
        return sorted(
            date.fromisoformat(folder.partition("=")[2]) for folder in folders
        )

    def _claim(self, table: Table) -> None:
        """Register the table as managed by this warehouse, raising an error if its path holds unmanaged data."""
        managed_tables = self.progress("tables")
        if not managed_tables.has(table.name):
            if files.exists(self.spark, self.path(table)):
                raise FileExistsError(
                    f"{self.path(table)} was not made by this warehouse, so it is left alone"
                )
            managed_tables.mark(table.name)

    def _writer(self, table: Table, df: DataFrame, clustered: bool) -> DataFrameWriter:
        self._claim(table)
        output_df = conform_to_schema(df, table.schema)
        if table.day and not clustered:
            # Rebalance for even file sizes: small date partitions share a task, and large ones are split across tasks.
            output_df = output_df.hint("rebalance", table.day)
        if table.sort_by:
            output_df = output_df.sortWithinPartitions(
                *table.partition_by, table.sort_by
            )
        writer = output_df.write.format(table.format).options(
            **_WRITE_OPTIONS.get(table.format, {})
        )
        return writer.partitionBy(*table.partition_by)

    def append(self, table: Table, df: DataFrame) -> None:
        # Use a unique staging folder. With the shared default, an append would commit files left by a killed run.
        staging_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))
        }
        self._writer(table, df, clustered=False).options(**staging_options).save(
            self.path(table), mode="append"
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Partitions | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Call ``overwrite`` and read back the result."""
        self.overwrite(table, df, partitions, clustered)
        return self.read(table, partitions)

    def overwrite_summaries(
        self, table: Table, df: DataFrame, partitions: Partitions
    ) -> None:
        """Overwrite partitions with few rows per run. Folder creation dominates the cost, so spread it across all cores."""
        run_column = table.partition_by[0]
        num_tasks = min(
            len(partitions[run_column]), self.spark.sparkContext.defaultParallelism
        )
        self.overwrite(
            table,
            df.repartition(num_tasks, run_column) if num_tasks > 1 else df,
            partitions,
            clustered=num_tasks > 1,
        )

    def overwrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Partitions | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        ``partitions`` selects every partition this run is responsible for, so that existing ones that receive
        no new rows are truncated. Set ``clustered`` to skip a shuffle when each task holds only one or two
        dates, such as after reading a date-partitioned table.
        """
        if table.key and not partitions:
            raise ValueError(
                f"{table.name} takes upserts, so the days to replace must be named"
            )
        folders = (
            files.glob(self.spark, self._pattern(table, partitions))
            if partitions
            else []
        )
        old_file_by_folder = {
            folder: files.find_first_data_file(self.spark, files.escape_glob(folder))
            for folder in folders
        }
        self._writer(table, df, clustered).save(
            self.path(table), mode="overwrite", partitionOverwriteMode="dynamic"
        )
        for folder, old_file in old_file_by_folder.items():
            if old_file and files.exists(self.spark, old_file):
                empty_df = empty_table(self.spark, table.schema).drop(
                    *table.partition_by
                )
                empty_df.write.save(
                    folder,
                    table.format,
                    "overwrite",
                    **_WRITE_OPTIONS.get(table.format, {}),
                )
        if table.key and (stale_days := list(self._change_numbers(table, partitions))):
            self.overwrite(
                table.changes,
                empty_table(self.spark, table.changes.schema),
                table.changes.on(stale_days),
            )

    def _change_numbers(
        self, table: Table, partitions: Partitions | None
    ) -> dict[date, list[int]]:
        if not self.days(table.changes, partitions):
            return {}
        return dict(
            self.read(table.changes, partitions)
            .groupBy(table.day)
            .agg(F.collect_set("change_no"))
            .collect()
        )

    def upsert(
        self, table: Table, df: DataFrame, days: Sequence[date]
    ) -> dict[date, int]:
        """Upsert ``df``, replacing all rows with matching keys, and return the number of uncompacted upserts per day."""
        change_numbers_by_day = self._change_numbers(table, table.on(days))
        change_no = 1 + max(map(max, change_numbers_by_day.values()), default=0)
        self.append(table.changes, df.withColumn("change_no", F.lit(change_no)))
        return {day: len(change_numbers_by_day.get(day, ())) + 1 for day in days}

    def compact(self, table: Table, days: Sequence[date] | None = None) -> None:
        """Merge the pending changes for ``days`` (all days if None) into the base table."""
        if changed_days := list(self._change_numbers(table, table.on(days))):
            self.replace(
                table, self.read(table, table.on(changed_days)), table.on(changed_days)
            )
