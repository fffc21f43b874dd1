"""Checkpoint the results of long-running stages so that an interrupted job can resume."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.sources import files

log = logging.getLogger(__name__)

_COMPLETION_MARKER = "/_FINISHED"


def fingerprint_inputs(tables: Iterable[DataFrame], settings: str) -> str:
    """Return a hash of ``settings`` and the path, size and modification time of every input file that contains rows."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    hashes = [
        table.select(file_hash.alias("hash"))
        .distinct()
        .agg(F.bit_xor("hash"))
        .first()[0]
        for table in tables
    ]
    return hashlib.sha256(f"{hashes}|{settings}".encode()).hexdigest()[:16]


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the completed result from ``checkpoint_dir``, computing and writing it first if none exists.

    Each attempt writes to its own subdirectory and adds a completion marker last, so results are never overwritten
    and partial output is never read.
    """
    if markers := files.glob(
        spark, f"{files.escape_glob(checkpoint_dir)}/*{_COMPLETION_MARKER}"
    ):
        attempt_dir = min(markers).removesuffix(_COMPLETION_MARKER)
        log.info("taking up %s", attempt_dir)
    else:
        attempt_dir = f"{checkpoint_dir}/{uuid.uuid4().hex}"
        compute().write.parquet(attempt_dir)
        files.write_text(spark, attempt_dir + _COMPLETION_MARKER, "")
    return spark.read.parquet(files.escape_glob(attempt_dir))
