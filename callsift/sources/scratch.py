"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They are on shared storage, so a lost executor costs only the tasks it was running.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from callsift.session import is_local
from callsift.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may leave it unset, and then uses a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="callsift-"))
    return sc.getCheckpointDir()


def _new_unique_path(parent: str) -> str:
    return f"{parent.rstrip('/')}/callsift-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, deleted when the enclosing ``scratch_scope`` or the application exits."""
    if scope_dir := _current_scope.get():
        return _new_unique_path(scope_dir)
    scratch_dir = _new_unique_path(get_checkpoint_dir(spark))
    files.create_session_folder(spark, scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate in long-running jobs."""
    with files.temporary_folder(
        spark, _new_unique_path(get_checkpoint_dir(spark))
    ) as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Besides truncating the lineage, this gives the optimizer accurate size statistics, so joins only
    broadcast the table if it is small. It also enables column pruning in later steps.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark)
    df.write.mode("append").parquet(scratch_dir, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, preserving its partitioning and row order."""
    spark = df.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
