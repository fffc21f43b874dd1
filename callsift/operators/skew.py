"""Data skew handling: hot key detection, salted joins, and repartitioning into partitions of bounded size.

A single dialler can make a third of all calls. Aggregations handle this through partial aggregation before
the shuffle; sorts and joins do not, so they use this module to decide which keys to split. That decision only
affects the execution plan: results are the same whichever keys are treated as hot.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.session import (
    get_max_group_rows,
    get_shuffle_partitions,
    get_rows_per_task,
)

# The column holding the ID of the partition a row was assigned to.
TASK = "task"

# Any key outside the 10,000 largest holds less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
# The expected number of sampled rows for a key right at the hot threshold.
_SAMPLED_ROWS = 100
# A filter with more values than this would match nearly every page of a file anyway.
_MAX_PUSHDOWN_VALUES = 1000
# Spark writes a shuffle without buffering up to this many partitions, so let them grow a little before adding more.
_UNBUFFERED_TASKS = 200
_MAX_TASK_GROWTH = 4
_MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the skewed values of a set of key columns. Falsy if there are none."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def match(self) -> Column:
        return F.xxhash64(*self.columns).isin(*self.hashes)


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Sample the key columns to find keys with too many rows for a single task."""
    max_group_rows = get_max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS / max_group_rows)
    key_counts = (
        df.sample(fraction, seed=0).groupBy(F.xxhash64(*columns).alias("key")).count()
    )
    top_keys = (
        key_counts.filter(F.col("count") > max_group_rows * fraction)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return HotKeys(tuple(columns), tuple(row.key for row in top_keys.collect()))


@dataclass(frozen=True)
class SkewProfile:
    """Sample-based skew statistics: estimated row counts by day hash, and the ``hot`` values of each key."""

    day_rows: Mapping[int, int]
    hot: tuple[HotKeys, ...]

    def _tasks(self, spark: SparkSession, fan_out: int) -> int:
        total_rows = sum(self.day_rows.values())
        full_tasks = total_rows * fan_out / get_rows_per_task(spark)
        usable_cores = min(
            spark.sparkContext.defaultParallelism, total_rows / _MIN_ROWS_PER_TASK
        )
        return math.ceil(
            max(
                1,
                usable_cores,
                min(full_tasks, _UNBUFFERED_TASKS),
                full_tasks / _MAX_TASK_GROWTH,
            )
        )

    def deal(
        self, df: DataFrame, day: Column, *key_cols: Column | str, fan_out: int = 1
    ) -> DataFrame:
        """Repartition into balanced, bounded partitions, co-locating rows by day and ``key_cols``, and add ``TASK``.

        Aggregations and windows keyed on ``TASK`` need no further shuffle. Neither does a write partitioned by day,
        because small days share a partition and a large day gets several of its own. ``fan_out`` is the number of
        rows a task may have to hold per input row.
        """
        day_sizes = list(self.day_rows.values())
        num_partitions = self._tasks(df.sparkSession, fan_out)
        day_hashes, counts, offsets = (
            F.expr(f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)")
            for values in (
                self.day_rows,
                [sum(day_sizes) or 1, *day_sizes],
                [0, *accumulate(day_sizes, initial=0)],
            )
        )
        # A day missing from the sample gets index 0 and is spread across all partitions.
        day_index = F.array_position(day_hashes, F.xxhash64(day)).cast("int")
        row_offset = F.get(offsets, TASK) + F.pmod(
            F.xxhash64(*key_cols), F.get(counts, TASK)
        )
        partition_id = F.floor(
            row_offset * num_partitions / (sum(day_sizes) or 1)
        ).cast("int")
        return (
            df.withColumn(TASK, day_index)
            .withColumn(TASK, partition_id)
            .repartitionById(num_partitions, F.col(TASK))
        )


def profile_skew(df: DataFrame, day: Column, *keys: Sequence[str]) -> SkewProfile:
    """Estimate the row count per day and find the hot values of each of the ``keys``, using a single sample."""
    max_group_rows = get_max_group_rows(df.sparkSession)
    fraction = min(
        1.0, _SAMPLED_ROWS / min(max_group_rows, get_rows_per_task(df.sparkSession))
    )
    hashes = F.posexplode(
        F.array(F.xxhash64(day), *(F.xxhash64(*key) for key in keys))
    ).alias("kind", "hash")
    hash_counts = (
        df.sample(fraction, seed=0).select(hashes).groupBy("kind", "hash").count()
    )
    days_and_hot_keys = hash_counts.filter(
        (F.col("kind") == 0) | (F.col("count") > max_group_rows * fraction)
    )
    day_rows, *hot_counts = counts_by_kind = [{} for _ in range(1 + len(keys))]
    for kind, hash_value, count in (
        days_and_hot_keys.orderBy(F.desc("count"), "hash")
        .limit(_MAX_HOT_KEYS)
        .collect()
    ):
        counts_by_kind[kind][hash_value] = round(count / fraction)
    return SkewProfile(
        day_rows,
        tuple(
            HotKeys(tuple(key), tuple(values)) for key, values in zip(keys, hot_counts)
        ),
    )


def transform_by_skew(
    df: DataFrame,
    hot_keys: HotKeys,
    non_hot_fn: Callable[[DataFrame], DataFrame],
    hot_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``hot_fn`` to rows with hot keys and ``non_hot_fn`` to the rest, and union the results."""
    return (
        non_hot_fn(df.filter(~hot_keys.match)).unionByName(
            hot_fn(df.filter(hot_keys.match))
        )
        if hot_keys
        else non_hot_fn(df)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their fact rows across partitions.

    ``lookup`` must have one row per key; hot key rows are replicated once per salt. The salt is a hash of
    the fact row, so it is stable across retries, but duplicate fact rows should be merged beforehand.
    """
    if not hot_keys:
        return facts.join(lookup, list(on), how)
    num_salts = F.when(
        hot_keys.match, 4 * get_shuffle_partitions(facts.sparkSession)
    ).otherwise(1)
    salted_facts = facts.withColumn("salt", F.pmod(F.hash(*facts.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*on, "salt"], how).drop("salt")


def prefilter_scan(
    df: DataFrame, columns: Sequence[str], values_df: DataFrame
) -> DataFrame:
    """Return a superset of the rows where any of ``columns`` has a value in ``values_df``, ahead of an exact join.

    A small set of values is pushed down as a scan filter, which skips non-matching pages of sorted files.
    """
    values = [
        value
        for (value,) in values_df.distinct().limit(_MAX_PUSHDOWN_VALUES + 1).collect()
    ]
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return df
    return df.filter(reduce(or_, (F.col(name).isin(values) for name in columns)))
