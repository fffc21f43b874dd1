"""Spark session setup, callsift configuration and concurrent job submission."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.callsift.maxGroupRows"
ROWS_PER_TASK_KEY = "spark.callsift.taskRows"
MONTH_FIRST_KEY = "spark.callsift.monthFirst"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A skewed join key costs more than the extra shuffle that splitting it may add.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job has more stages than the default codegen cache holds, and streams rerun them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans four times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Task scheduling and file listing are cheap in local mode, so even small inputs should use all cores.
_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("callsift").config(map=_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_DEFAULTS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks for sorting or joining."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "200000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task when repartitioning legs for sorting or aggregation."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "400000"))


def month_first(spark: SparkSession) -> bool:
    """Return whether ``01-07-2025`` is parsed as 7 January rather than the default, 1 July."""
    return spark.conf.get(MONTH_FIRST_KEY, "false").lower() == "true"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit the Spark jobs of independent steps concurrently and return the results in input order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
