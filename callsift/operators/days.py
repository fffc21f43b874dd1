"""Helpers for lists of calendar days. These grow with the date range, not data volume, so they are safe to collect."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EARLY_SPLIT_FRACTION = 0.7
ALL_DAYS = "all"


def distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct non-null values of a date column, in ascending order."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def day_range(start: date, end: date) -> list[date]:
    """Return every day from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def split_days(
    days: Sequence[date], early_fraction: float = EARLY_SPLIT_FRACTION
) -> tuple[list[date], list[date]]:
    """Split sorted days into the first ``early_fraction``, rounded down, and the rest."""
    split_index = int(len(days) * early_fraction)
    return list(days[:split_index]), list(days[split_index:])


def explode_days(days: Sequence[date]) -> Column:
    """Return a generator expression that emits one row for each of ``days``."""
    return F.explode(F.lit([day.isoformat() for day in days]).cast("array<date>"))


def build_date_spine(
    spark: SparkSession, days: Sequence[date], column: str
) -> DataFrame:
    """Build a DataFrame with one row per day, so that reports can include days without data."""
    return spark.range(1, numPartitions=1).select(explode_days(days).alias(column))


def explode_periods(column: str) -> Column:
    """Return a generator expression that emits each row twice: with its date as a string, and with ``ALL_DAYS``."""
    return F.explode(F.array(F.col(column).cast("string"), F.lit(ALL_DAYS)))
