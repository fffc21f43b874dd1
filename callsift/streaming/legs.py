"""Streaming jobs that clean call legs, stitch them into calls and aggregate activity features.

Legs can arrive days late and none may be dropped, so a watermark could never evict state. The output
tables hold the state instead, and each micro-batch reads only the dates for which it contains legs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsift.operators.cleaning import DEDUP_KEY, with_reject_reason
from callsift.operators.days import distinct_days
from callsift.operators.skew import (
    TASK,
    transform_by_skew,
    prefilter_scan,
    profile_skew,
)
from callsift.operators.stitching import prepare_legs_for_stitching
from callsift.plans import incremental
from callsift.schemas import ACTIVITY_COLUMNS, CALLER, RECORD_COLUMNS
from callsift.session import run_concurrently, get_max_group_rows
from callsift.sources import outputs
from callsift.sources.scratch import materialize
from callsift.sources.warehouse import Warehouse
from callsift.streaming.runner import start


def _append_new_legs(legs: DataFrame, increment: str, warehouse: Warehouse) -> None:
    """Append the legs that are not yet in the table, deduplicating by the SHA-256 digest of each record.

    Only the digests of existing rows are shuffled, and the batch is shuffled only once.
    """
    table = outputs.STREAMED_LEGS
    digest = F.unhex(F.sha2(F.to_json(F.struct(*RECORD_COLUMNS)), 256))
    existing_df = warehouse.read(
        table, table.on(distinct_days(legs, "call_date"))
    ).filter(F.col("increment") != increment)
    existing_df = prefilter_scan(existing_df, [CALLER], legs.select(CALLER))
    day = F.col("call_date")
    if legs.count() <= get_max_group_rows(warehouse.spark):
        # Semi-join against the broadcast digests of a small batch to avoid shuffling the table.
        existing_df = existing_df.join(
            F.broadcast(legs.select(digest.alias("digest"))), "digest", "left_semi"
        )
        skew_profile = profile_skew(legs, day, DEDUP_KEY)
    else:
        skew_profile = profile_skew(
            legs.select(day, *DEDUP_KEY).union(existing_df.select(day, *DEDUP_KEY)),
            day,
            DEDUP_KEY,
        )

    incoming_df = transform_by_skew(
        legs, *skew_profile.hot, lambda df: df, lambda df: df.distinct()
    ).withColumn("digest", digest)
    combined_df = skew_profile.deal(
        incoming_df.unionByName(
            existing_df.select(day, "digest"), allowMissingColumns=True
        ),
        day,
        "digest",
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest", TASK).orderBy(F.asc_nulls_first("increment"))
    )
    new_df = combined_df.withColumn("place", row_number).filter(
        (F.col("place") == 1) & F.isnotnull("increment")
    )
    warehouse.overwrite(table, new_df, table.on(increment=increment), clustered=True)


def clean_legs(
    legs: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each distinct valid leg once, however late its duplicates arrive, and quarantine invalid rows."""

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        validated_df = materialize(
            with_reject_reason(batch_df.select(*RECORD_COLUMNS))
        ).withColumn("increment", F.lit(increment))
        is_valid = F.isnull("reason")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                outputs.QUARANTINED_LEGS,
                validated_df.filter(~is_valid),
                {"increment": [increment]},
            ),
            lambda: _append_new_legs(
                validated_df.filter(is_valid), increment, warehouse
            ),
        )

    return start(legs, "clean_legs", process_batch, warehouse, every)


def stitch_calls(
    legs: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the stitched calls. A late leg can extend, merge, split or renumber existing calls."""

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        incremental.CALLS.merge(batch_df, increment, warehouse)

    return start(
        prepare_legs_for_stitching(legs),
        "stitch_calls",
        process_batch,
        warehouse,
        every,
    )


def activity_features(
    legs: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the activity features of each subscriber-day."""

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        incremental.merge_activity(batch_df, increment, warehouse)

    return start(
        legs.select(*ACTIVITY_COLUMNS),
        "activity_features",
        process_batch,
        warehouse,
        every,
    )
