"""Drop incomplete, duplicate and unparseable call legs, and report data quality metrics on what was dropped."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.times import parse_call_time
from callsift.functions.values import (
    all_of,
    with_pushdown_barrier,
    is_not_true,
    is_present,
    total,
)
from callsift.operators.days import distinct_days
from callsift.operators.ordered import cumulative_window
from callsift.operators.skew import TASK, transform_by_skew, profile_skew
from callsift.schemas import (
    ACTIVITY_COLUMNS,
    CALL_RECORD,
    CALLEE,
    CALLER,
    EXTRACT_COLUMNS,
    RECORD_COLUMNS,
)
from callsift.session import month_first

# Each day adds two predicates to the pushed-down filter, so longer lists of days are only filtered after the scan.
_MAX_PUSHDOWN_DAYS = 31
# Enough columns to detect a heavily duplicated leg without reading the whole row.
DEDUP_KEY = (CALLER, CALLEE, "datetimeofcall")


def union_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union all feeds by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if a leg has a value in all the given record columns, else false or null.

    Use it in filters as a bare conjunction. Wrapped in any function it becomes a single constraint, and propagating
    that constraint through a rename takes the optimizer time exponential in the number of columns.
    """
    return all_of(is_present(name, CALL_RECORD[name]) for name in columns)


def leg_call_date(legs: DataFrame) -> Column:
    """Return the ``call_date`` expression for raw legs, for use when only a few rows need it."""
    return parse_call_time(
        F.col("datetimeofcall"), month_first(legs.sparkSession)
    ).cast("date")


def with_start_time(legs: DataFrame) -> DataFrame:
    """Add ``started_at`` and ``call_date``, both null where the timestamp cannot be parsed."""
    started_at = parse_call_time(
        F.col("datetimeofcall"), month_first(legs.sparkSession)
    )
    return legs.withColumn("started_at", with_pushdown_barrier(started_at)).withColumn(
        "call_date", F.col("started_at").cast("date")
    )


def filter_parseable_legs(legs: DataFrame) -> DataFrame:
    """Keep the legs with a parseable timestamp, adding ``started_at`` and ``call_date``."""
    return with_start_time(legs).filter(F.isnotnull("started_at"))


def filter_legs_by_days(legs: DataFrame, days: Sequence[date] | None) -> DataFrame:
    """Keep the legs whose timestamp starts with one of ``days``, regardless of source file, or all legs if None.

    Tables partitioned by ``call_date`` use partition pruning. Raw legs are filtered by string prefix, so timestamps
    of other days are never parsed, but some matching rows may be unparseable. Predicate pushdown lets Parquet skip
    row groups and pages whose min/max range can contain neither these days nor a space-padded timestamp.
    """
    if days is None:
        return legs
    if "call_date" in legs.columns:
        return legs.filter(F.col("call_date").isin(list(days)))
    year_last_format = "%m-%d-%Y" if month_first(legs.sparkSession) else "%d-%m-%Y"
    date_prefixes = [
        prefix
        for day in days
        for prefix in (day.isoformat(), day.strftime(year_last_format))
    ]
    raw_time = F.col("datetimeofcall")
    if len(days) <= _MAX_PUSHDOWN_DAYS:
        legs = legs.filter(reduce(or_, map(raw_time.startswith, [" ", *date_prefixes])))
    return legs.filter(F.substring(F.ltrim(raw_time), 1, 10).isin(date_prefixes))


def call_days(legs: DataFrame) -> list[date]:
    """Return the distinct days on which legs start."""
    return distinct_days(
        legs if "call_date" in legs.columns else filter_parseable_legs(legs),
        "call_date",
    )


def _sum_duplicate_counts(partitioned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns`` and sum ``copies``, using a single sort per task.

    Nearly all legs are distinct, so a groupBy would hold a task's rows twice, in the partial and final hash tables.
    """
    # Sorting by hash first avoids most column comparisons. The columns alone still determine what is a duplicate.
    duplicate_window = Window.partitionBy("row_hash", TASK, *columns).orderBy("copies")
    summed = partitioned.withColumn("row_hash", F.xxhash64(*columns)).withColumns(
        {
            "is_last": F.isnull(F.lead("copies").over(duplicate_window)),
            "copies": F.sum("copies").over(cumulative_window(duplicate_window)),
        }
    )
    deduplicated = summed.filter("is_last").select(*columns, "copies")
    # Adding zero normalizes -0.0 to 0.0, so the result does not depend on which of two such duplicates sorted last.
    float_types = {
        name: dtype
        for name, dtype in deduplicated.dtypes
        if dtype in ("double", "float")
    }
    return deduplicated.withColumns(
        {
            name: F.col(name) + F.lit(0).cast(dtype)
            for name, dtype in float_types.items()
        }
    )


def _deduplicate_with_counts(legs: DataFrame, condition: Column) -> DataFrame:
    """Deduplicate rows matching ``condition`` and count their ``copies``, in size-bounded tasks of one or two days.

    Map-side aggregation would hold a whole input split in memory, so only hot keys are aggregated before the shuffle.
    """
    date_prefix = F.substring(F.ltrim("datetimeofcall"), 1, 10)
    columns = legs.columns
    skew_profile = profile_skew(
        legs, date_prefix, [name for name in DEDUP_KEY if name in columns]
    )
    partial_counts = transform_by_skew(
        legs.filter(condition),
        *skew_profile.hot,
        lambda df: df.withColumn("copies", F.lit(1)),
        lambda df: df.groupBy(*columns).agg(F.count("*").alias("copies")),
    )
    return _sum_duplicate_counts(
        skew_profile.deal(partial_counts, date_prefix, *columns), columns
    )


def clean_legs(legs: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Return the distinct, complete and parseable rows of ``columns``, with ``started_at`` and ``call_date``.

    Deduplication compares raw values, so the same instant in two timestamp formats yields two rows. Each output
    partition holds only one or two days.
    """
    return filter_parseable_legs(
        _deduplicate_with_counts(legs.select(*columns), is_complete(columns)).drop(
            "copies"
        )
    )


def with_reject_reason(legs: DataFrame) -> DataFrame:
    """Add the start time and ``reason``: 'incomplete', else 'unreadable', or null for a valid leg."""
    reason = F.when(is_not_true(is_complete(RECORD_COLUMNS)), "incomplete").when(
        F.isnull("started_at"), "unreadable"
    )
    return with_start_time(legs).withColumn("reason", reason)


def validate_legs(legs: DataFrame) -> DataFrame:
    """Deduplicate records and add their ``copies`` and reject ``reason``, which is null for clean legs."""
    return with_reject_reason(
        _deduplicate_with_counts(legs.select(*RECORD_COLUMNS), F.lit(True))
    )


def cleaning_counts() -> list[Column]:
    """Return aggregates over ``validate_legs`` that count every input row once, in the order the rules apply."""
    reason, copies = F.col("reason"), F.col("copies")
    is_incomplete = reason.eqNullSafe("incomplete")
    return [
        total(copies, is_incomplete).alias("incomplete"),
        total(copies - 1, ~is_incomplete).alias("repeated"),
        F.count_if(reason == "unreadable").alias("unreadable"),
        F.count_if(reason.isNull()).alias("kept"),
    ]


def feed_quality(legs: DataFrame) -> DataFrame:
    """Count, per feed and daily file, the legs with each quality issue and the legs each job's cleaning would keep.

    Each job's columns are a subset of the previous job's, so the rows are aggregated in stages, and each
    stage counts the distinct rows of one job.
    """
    file_key = ["feed", "batch_date"]

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    training_rows = legs.groupBy(*file_key, *RECORD_COLUMNS).agg(
        F.count("*").alias("legs")
    )
    extract_rows = training_rows.groupBy(*file_key, *EXTRACT_COLUMNS).agg(
        *sum_columns("legs"),
        total("legs", is_not_true(is_complete(RECORD_COLUMNS))).alias("incomplete"),
        F.count_if(is_complete(RECORD_COLUMNS)).alias("kept_training"),
    )
    activity_rows = extract_rows.groupBy(*file_key, *ACTIVITY_COLUMNS).agg(
        *sum_columns("legs", "incomplete", "kept_training"),
        F.count_if(is_complete(EXTRACT_COLUMNS)).alias("kept_extract"),
    )

    is_parseable = F.isnotnull("started_at")
    delay_days = F.datediff("batch_date", "call_date")
    per_file = with_start_time(activity_rows).groupBy(*file_key)
    return per_file.agg(
        *sum_columns("legs", "incomplete"),
        total("legs", is_complete(["datetimeofcall"]) & ~is_parseable).alias(
            "unreadable"
        ),
        total("legs", delay_days > 0).alias("late"),
        F.greatest(F.max(delay_days), F.lit(0)).alias("max_delay_days"),
        total("kept_training", is_parseable).alias("kept_training"),
        total("kept_extract", is_parseable).alias("kept_extract"),
        F.count_if(is_complete(ACTIVITY_COLUMNS) & is_parseable).alias("kept_activity"),
    )
