"""Reconstruct long calls that switches have split into consecutive legs.

For a given caller, callee and day, a leg continues a call only if it starts exactly when the previous leg
ends. Both a one-second gap and an overlap start a new call, so this is not a session window.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callsift.functions.times import second_of_day
from callsift.functions.values import is_present, total
from callsift.operators.cleaning import (
    is_complete,
    filter_parseable_legs,
    leg_call_date,
)
from callsift.operators.ordered import cumulative_window
from callsift.operators.skew import (
    TASK,
    SkewProfile,
    HotKeys,
    transform_by_skew,
    profile_skew,
)
from callsift.schemas import CALL_RECORD, CALLEE, CALLER, RECORD_COLUMNS
from callsift.session import get_max_group_rows, get_shuffle_partitions

# For each of these columns, a call takes the first non-null value among its legs.
_PASSTHROUGH_COLUMNS = ("globalcellid", "imei", "callingpartyimsi")
_LEG_SORT_COLUMNS = ("started_at", "duration", *_PASSTHROUGH_COLUMNS)
# The number of consecutive calls of a hot pair that are merged in one task.
_CALLS_PER_BLOCK = 10_000


def profile_pair_skew(legs: DataFrame) -> SkewProfile:
    """Estimate the row count per day and find the callers and pairs with too many legs to sort in one task."""
    day = (
        leg_call_date(legs) if "datetimeofcall" in legs.columns else F.col("call_date")
    )
    return profile_skew(
        legs.dropna(subset=[CALLER, CALLEE]), day, [CALLER], [CALLER, CALLEE]
    )


def find_hot_pairs(legs: DataFrame) -> HotKeys:
    """Find the caller-callee pairs with too many legs to sort in one task."""
    _, hot_pairs = profile_pair_skew(legs).hot
    return hot_pairs


def _repartition_pairs(legs: DataFrame, skew_profile: SkewProfile) -> DataFrame:
    """Repartition by caller and day so calls can be aggregated without another shuffle. Split hot callers by callee."""
    hot_callers, _ = skew_profile.hot
    callee_key = [F.when(hot_callers.match, F.col(CALLEE))] if hot_callers else []
    return skew_profile.deal(legs, F.col("call_date"), CALLER, *callee_key)


def prepare_legs_for_stitching(legs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep legs with a caller, a callee and a parseable start time, and normalize missing values to null."""
    value_cols = (
        F.when(is_present(name, CALL_RECORD[name]), F.col(name)).alias(name)
        for name in ("duration", *_PASSTHROUGH_COLUMNS)
    )
    parseable_legs = filter_parseable_legs(legs.dropna(subset=[CALLER, CALLEE]))
    return parseable_legs.select(
        *scope, CALLER, CALLEE, "call_date", "started_at", *value_cols
    )


def _leg_sort_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in _LEG_SORT_COLUMNS]


def _start_second() -> Column:
    return second_of_day(F.col("started_at"))


def _end_second() -> Column:
    """Return the second of the day at which a leg ends, or null if fractional, since legs start on whole seconds."""
    duration = F.col("duration")
    return F.when(duration == F.rint(duration), _start_second() + duration)


def _starts_new_call(window: WindowSpec) -> Column:
    return (~_start_second().eqNullSafe(F.lag(_end_second()).over(window))).cast("int")


def _merge_legs(numbered_legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per ``call_no``. Each input row has a ``legs`` count and a sort ``position``."""
    return numbered_legs.groupBy(*keys, "call_no").agg(
        F.min("started_at").alias("started_at"),
        total("duration").alias("duration"),
        F.sum("legs").alias("legs"),
        *(
            F.min_by(name, F.when(F.isnotnull(name), F.col("position"))).alias(name)
            for name in _PASSTHROUGH_COLUMNS
        ),
    )


def _change_mask(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any of ``columns``. Nulls compare equal."""
    changed = np.arange(len(table)) == 0
    for values in table.select(columns).columns:
        current, previous = values[1:], values[:-1]
        changed[1:] |= pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        ).to_numpy()
    return changed


def _stitch_sorted_legs(legs: pa.Table, group_cols: Sequence[str]) -> pa.Table:
    """Merge legs into calls. The legs must be sorted by pair, day and ``_LEG_SORT_COLUMNS``."""
    start_seconds = legs["started_at"].cast(pa.int64()).to_numpy() // 1_000_000
    durations = legs["duration"].to_numpy()
    is_group_start = _change_mask(legs, group_cols)
    call_offsets = np.flatnonzero(
        is_group_start | np.append(True, np.diff(start_seconds) != durations[:-1])
    )
    first_legs = legs.select([*group_cols, "started_at"]).take(call_offsets)
    call_index = np.arange(len(call_offsets))

    def first_non_null(name: str) -> pa.ChunkedArray:
        indices = np.minimum.reduceat(
            np.where(legs[name].is_null(), len(legs), np.arange(len(legs))),
            call_offsets,
        )
        return legs[name].take(pa.array(indices, mask=indices == len(legs)))

    return pa.table(
        {
            **{name: first_legs[name] for name in group_cols},
            "call_no": 1
            + call_index
            - np.maximum.accumulate(call_index * is_group_start[call_offsets]),
            "started_at": first_legs["started_at"],
            "duration": 0.0 + np.add.reduceat(np.nan_to_num(durations), call_offsets),
            "legs": np.diff(call_offsets, append=len(legs)),
            **{name: first_non_null(name) for name in _PASSTHROUGH_COLUMNS},
        }
    )


def _stitch_non_hot_pairs(
    partitioned_legs: DataFrame, group_cols: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Sort each partition once and merge adjacent legs into calls. Repartitioning has bounded the partition size.

    Most pairs have one leg per day, so per-group overhead would dominate with windows and an aggregation.
    """
    legs = partitioned_legs.drop(TASK)
    leading_cols = [CALLER, *group_cols, *_LEG_SORT_COLUMNS]
    sort_cols = list(dict.fromkeys([*leading_cols, *legs.columns]))

    def stitch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if len(batch)]:
            sorted_legs = (
                pa.Table.from_batches(non_empty)
                .combine_chunks()
                .sort_by([(name, "ascending") for name in sort_cols])
            )
            legs_to_stitch = (
                sorted_legs.filter(_change_mask(sorted_legs, sort_cols))
                if distinct
                else sorted_legs
            )
            yield from _stitch_sorted_legs(legs_to_stitch, group_cols).to_batches(
                _CALLS_PER_BLOCK
            )

    call_no, leg_count = (
        F.lit(0).cast("bigint").alias(name) for name in ("call_no", "legs")
    )
    output_template = legs.select(
        *group_cols, call_no, "started_at", "duration", leg_count, *_PASSTHROUGH_COLUMNS
    )
    return legs.mapInArrow(stitch_partition, output_template.schema)


def _has_nonzero_duration() -> Column:
    """Check for a nonzero or null duration. Only a zero-duration leg can be continued within the same second."""
    return ~F.col("duration").eqNullSafe(0)


def _get_first_call_per_second(runs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the call number of the first leg in each second. There are at most 86,400 rows per pair and day."""
    last_duration = F.when(F.bool_and(F.isnotnull("duration")), F.max("duration"))
    per_second = runs.groupBy(*group_cols, "started_at").agg(
        F.sum("breaks").alias("breaks"), last_duration.alias("duration")
    )
    window = Window.partitionBy(*group_cols).orderBy("started_at")
    additional_calls = F.col("breaks") - _has_nonzero_duration().cast("int")
    call_counts = per_second.withColumn(
        "opened", _starts_new_call(window) + additional_calls
    )
    first_call = F.sum("opened").over(cumulative_window(window)) - additional_calls
    return call_counts.select(*group_cols, "started_at", first_call.alias("first_call"))


def _stitch_hot_pairs(legs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Produce the same calls as ``_stitch_non_hot_pairs`` without sorting a whole pair-day in one task.

    Duplicate legs are run-length encoded before any shuffle. The runs in each second are numbered
    independently, starting from that second's first call number. Runs are exploded into individual
    calls only after being repartitioned by call number.
    """
    second_keys = [*group_cols, "started_at"]
    runs = legs.groupBy(*legs.columns).agg(
        F.when(_has_nonzero_duration(), F.count("*")).otherwise(0).alias("breaks"),
        F.when(_has_nonzero_duration(), 1).otherwise(F.count("*")).alias("legs"),
    )
    window = Window.partitionBy(*second_keys).orderBy(*_leg_sort_order())
    ranked_runs = runs.withColumns(
        {
            "position": F.shiftleft(_start_second().cast("bigint"), 32)
            + F.row_number().over(window),
            "breaks_before": F.sum("breaks").over(cumulative_window(window))
            - F.col("breaks"),
        }
    )
    numbered_runs = ranked_runs.join(
        _get_first_call_per_second(runs, group_cols), second_keys
    )

    block_size = min(_CALLS_PER_BLOCK, get_max_group_rows(legs.sparkSession))
    block = F.col("block")
    first_call = F.col("first_call") + F.col("breaks_before")
    last_call = F.greatest(first_call, first_call + F.col("breaks") - 1)
    blocks = numbered_runs.withColumn(
        "block",
        F.explode(
            F.sequence(
                F.floor(first_call / block_size), F.floor(last_call / block_size)
            )
        ),
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(legs.sparkSession), *group_cols, block
    )
    calls_in_block = F.sequence(
        F.greatest(first_call, block * block_size),
        F.least(last_call, (block + 1) * block_size - 1),
    )
    return _merge_legs(
        repartitioned.withColumn("call_no", F.explode(calls_in_block)),
        [*group_cols, "block"],
    ).drop("block")


def stitch(
    legs: DataFrame, scope: Sequence[str] = (), skew_profile: SkewProfile | None = None
) -> DataFrame:
    """Merge the output of ``prepare_legs_for_stitching`` into calls.

    Except for hot pairs, each output partition holds only one or two days.
    """
    skew_profile = skew_profile or profile_pair_skew(legs)
    (_, hot_pairs), group_cols = skew_profile.hot, [*scope, CALLER, CALLEE, "call_date"]
    return transform_by_skew(
        legs,
        hot_pairs,
        lambda df: _stitch_non_hot_pairs(
            _repartition_pairs(df, skew_profile), group_cols
        ),
        lambda df: _stitch_hot_pairs(df, group_cols),
    )


def stitch_calls(
    legs: DataFrame, scope: Sequence[str] = (), skew_profile: SkewProfile | None = None
) -> DataFrame:
    """Merge raw ``legs`` into calls, numbered from 1 per caller, callee and day. Legs are not deduplicated.

    Legs that differ in a ``scope`` column, such as the source file, are never merged. If ``legs`` is expensive
    to compute twice, pass the ``profile_pair_skew`` result for a cheaper superset of the legs.
    """
    return stitch(
        prepare_legs_for_stitching(legs, scope),
        scope,
        skew_profile or profile_pair_skew(legs),
    )


def stitch_clean_calls(legs: DataFrame) -> DataFrame:
    """Clean raw ``legs`` as ``clean_legs`` does and merge them into calls.

    Duplicates share a pair and day, so one shuffle serves both deduplication and stitching.
    """
    skew_profile = profile_pair_skew(legs)
    (_, hot_pairs), group_cols = skew_profile.hot, [CALLER, CALLEE, "call_date"]
    required_cols = [*group_cols, *_LEG_SORT_COLUMNS]
    # The other columns are only needed for deduplication, so shuffle a 64-bit hash of them instead.
    other_cols_hash = F.xxhash64(
        *(name for name in RECORD_COLUMNS if name not in required_cols)
    ).alias("rest")
    return transform_by_skew(
        filter_parseable_legs(
            legs.select(*RECORD_COLUMNS).filter(is_complete(RECORD_COLUMNS))
        ),
        hot_pairs,
        lambda df: _stitch_non_hot_pairs(
            _repartition_pairs(
                df.select(*required_cols, other_cols_hash), skew_profile
            ),
            group_cols,
            distinct=True,
        ),
        lambda df: _stitch_hot_pairs(df.distinct().select(*required_cols), group_cols),
    )
