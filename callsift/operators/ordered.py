"""Exact running totals and percentiles over groups of any size.

A window function sorts each group in a single task. Large groups are therefore split into range buckets;
each bucket is summed independently and then offset by the totals of the preceding buckets.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callsift.session import (
    get_max_group_rows,
    get_shuffle_partitions,
    get_rows_per_task,
)
from callsift.sources.scratch import materialize

_BUCKETS_PER_PARTITION = 4
_MAX_ROWS_PER_BUCKET = 1_000_000


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from its first row to the current row, excluding later rows that tie with it."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _groups_are_small(df: DataFrame, keys: Sequence[str]) -> bool:
    return (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > get_max_group_rows(df.sparkSession))
        .isEmpty()
    )


def _with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
    descending: bool,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(
        F.desc(value_col) if descending else F.asc(value_col)
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        F.lag(value_col).over(window).alias("previous"),
        *(
            F.sum(name).over(cumulative_window(window)).alias(f"{name}_so_far")
            for name in sum_cols
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"{name}_total")
            for name in sum_cols
        ),
    )


def bucket_by_value(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> tuple[DataFrame, list[float]]:
    """Add each row's range bucket as ``slice``, and return the result with the bucket boundaries.

    A single bucket is used if all groups are small.
    """
    if _groups_are_small(counts, keys):
        return counts.withColumn("slice", F.lit(0)), [-math.inf, math.inf]
    spark = counts.sparkSession
    num_rows = counts.count()
    min_buckets = min(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark),
        math.ceil(num_rows / get_max_group_rows(spark)),
    )
    num_buckets = max(min_buckets, num_rows // _MAX_ROWS_PER_BUCKET)
    discretizer = QuantileDiscretizer(
        inputCol=value_col,
        outputCol="slice",
        numBuckets=num_buckets,
        relativeError=0.25 / num_buckets,
    )
    bucketizer = discretizer.fit(counts)
    return bucketizer.transform(counts).withColumn(
        "slice", F.col("slice").cast("int")
    ), list(bucketizer.getSplits())


def with_running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add running totals per group, ordered by ``value_col``.

    Each of ``sum_cols`` gets a running total (``_so_far``) and a group total (``_total``); ``previous`` is the
    preceding value. ``counts`` must have one row per group and value, finite numeric values and no nulls.
    """
    bucketed, bounds = bucket_by_value(materialize(counts), keys, value_col)
    if len(bounds) == 2:
        return _with_window_totals(
            bucketed.drop("slice"), keys, value_col, sum_cols, descending
        )

    bucket_keys = [*keys, "slice"]
    last_value = F.min(value_col) if descending else F.max(value_col)
    subtotals = bucketed.groupBy(*bucket_keys).agg(
        last_value.alias(value_col), *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = _with_window_totals(
        subtotals, keys, value_col, sum_cols, descending
    ).select(*bucket_keys, F.struct("*").alias("carry"))

    carry = F.col("carry")
    return (
        _with_window_totals(bucketed, bucket_keys, value_col, sum_cols, descending)
        .join(offsets, bucket_keys)
        .withColumns(
            {"previous": F.coalesce("previous", carry["previous"])}
            | {
                f"{name}_so_far": F.col(f"{name}_so_far")
                + carry[f"{name}_so_far"]
                - carry[name]
                for name in sum_cols
            }
            | {f"{name}_total": carry[f"{name}_total"] for name in sum_cols}
        )
        .drop("slice", "carry")
    )


def percentile_from_running_totals(
    fraction: float, condition: Column | None = None
) -> Column:
    """Return an aggregate expression for the linearly interpolated percentile.

    It applies to the output of ``with_running_totals`` for a ``count`` per ``value``.
    """
    # Use the row whose rank range contains ceil(position). If the range also contains floor(position), the
    # percentile is that row's value; otherwise interpolate between it and the previous value.
    position = (F.col("count_total") - 1) * fraction
    first_rank = F.col("count_so_far") - F.col("count")
    interpolated = (first_rank - position) * F.col("previous") + (
        position - (first_rank - 1)
    ) * F.col("value")
    percentile = F.when(position >= first_rank, F.col("value")).otherwise(interpolated)
    is_target_row = F.ceil(position).between(first_rank, F.col("count_so_far") - 1)
    return F.max(
        F.when(
            is_target_row if condition is None else is_target_row & condition,
            percentile,
        )
    )


def exact_percentile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], fraction: float
) -> DataFrame:
    """Return one row per group with the exact, linearly interpolated percentile of each column.

    ``df`` is scanned twice. Spark's built-in ``percentile`` collects a group's values in a single task, so it is
    only used when all groups are small.
    """
    if _groups_are_small(df, keys):
        return df.groupBy(*keys).agg(
            *(F.percentile(name, fraction).alias(name) for name in columns)
        )

    values = df.select(*keys, *(F.col(name).cast("double") for name in columns))
    counts = (
        values.unpivot(list(keys), list(columns), "measure", "value")
        .groupBy(*keys, "measure", "value")
        .count()
    )
    ranked = with_running_totals(counts, [*keys, "measure"], "value", ["count"])
    percentiles = (
        percentile_from_running_totals(fraction, F.col("measure") == name).alias(name)
        for name in columns
    )
    return ranked.groupBy(*keys).agg(*percentiles)


def rank_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their 1-based rank in ``place``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_serial_id(
    df: DataFrame, id_col: str, key: str, order_by: Sequence[str], max_rows: int = 0
) -> DataFrame:
    """Add a unique ID that increases across runs and, within a run, follows ``order_by`` for each ``key``.

    IDs count up from the run's start time in nanoseconds and are interleaved across hash buckets, so no shared
    counter is needed. A run writes less than one row per nanosecond, so the next run's IDs are always higher.
    Pass ``max_rows``, an upper bound on the row count, to limit the size of each sort task even when the session
    has few shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_tasks = math.ceil(max_rows / get_rows_per_task(df.sparkSession))
    num_buckets = (
        num_tasks
        if num_tasks > num_partitions
        else _BUCKETS_PER_PARTITION * num_partitions
    )
    bucket = F.col(id_col)
    bucketed = df.withColumn(
        id_col, F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
    )
    if num_tasks > num_partitions:
        bucketed = bucketed.repartitionById(num_tasks, bucket)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*order_by, key))
        .cast("bigint")
    )
    return bucketed.withColumn(
        id_col,
        F.unix_micros(F.current_timestamp()) * 1000 + row_number * num_buckets + bucket,
    )
