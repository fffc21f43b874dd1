"""Deterministic sampling with exact sample sizes.

Rows are selected in order of a seeded hash of their values, so a sample does not depend on the order
or partitioning of the input, and a retried task selects the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.operators.ordered import with_running_totals, cumulative_window

DAILY_SAMPLE_ROWS = 10_000
SEED = 42


def sample_per_day(
    legs: DataFrame,
    columns: Sequence[str],
    size: int = DAILY_SAMPLE_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``size`` rows per ``call_date``, or all if there are fewer, and add ``draw_no`` and ``day_rows``.

    ``legs`` must be unique on ``columns``. A log-scale histogram of the row hashes gives a cutoff for each
    day, so only about twice ``size`` rows per day are sorted.
    """
    if size < 1:
        raise ValueError(f"the sample size must be at least 1, not {size}")
    hashed = legs.withColumn(
        "ticket", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)
    )
    # Keep this non-nullable, or the join would push a filter into one branch and the two could not share their input.
    hashed = hashed.withColumn(
        "magnitude", F.coalesce(F.floor(F.log2("ticket")), F.lit(0))
    )

    day_window = Window.partitionBy("call_date")
    rows_in_lower_buckets = F.sum("count").over(
        cumulative_window(day_window.orderBy("magnitude"))
    ) - F.col("count")
    daily_cutoffs = (
        hashed.groupBy("call_date", "magnitude")
        .count()
        .withColumn("needed", F.when(rows_in_lower_buckets < size, F.col("magnitude")))
        .groupBy("call_date")
        .agg(F.max("needed").alias("needed"), F.sum("count").alias("day_rows"))
    )
    return (
        # Safe to broadcast: one row per calendar day, regardless of the number of legs.
        hashed.join(F.broadcast(daily_cutoffs), "call_date")
        .filter(F.col("magnitude") <= F.col("needed"))
        .withColumn(
            "draw_no", F.row_number().over(day_window.orderBy("ticket", *columns))
        )
        .filter(F.col("draw_no") <= size)
        .drop("ticket", "magnitude", "needed")
    )


def with_holdout_flag(df: DataFrame, percent: int = 20, seed: int = SEED) -> DataFrame:
    """Add ``held_out``, which is true for all rows of ``percent`` percent of the distinct MSISDNs, rounded up."""
    # Hashing a single 64-bit integer is a permutation, so MSISDN hashes never collide.
    msisdn_hash = F.xxhash64(F.lit(seed), "msisdn").alias("ticket")
    hashed_msisdns = (
        df.select("msisdn")
        .distinct()
        .select("msisdn", msisdn_hash, F.lit(1).alias("numbers"))
    )
    is_held_out = (F.col("numbers_so_far") - 1) * 100 < F.col("numbers_total") * percent
    holdout_flags = with_running_totals(
        hashed_msisdns, [], "ticket", ["numbers"]
    ).select("msisdn", is_held_out.alias("held_out"))
    return df.join(holdout_flags, "msisdn")
