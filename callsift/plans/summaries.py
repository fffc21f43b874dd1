"""Stored sketches and quantile summaries for approximate queries without rescanning the source data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from callsift.operators import sketches
from callsift.operators.cleaning import filter_legs_by_days
from callsift.schemas import MODEL_FEATURES
from callsift.sources import outputs
from callsift.sources.warehouse import Warehouse


def store_reach_sketches(
    legs: DataFrame, warehouse: Warehouse, days: Sequence[date] | None = None
) -> None:
    """Store distinct-count sketches for ``days`` (default: every day that has legs)."""
    table = outputs.REACH_SKETCHES
    warehouse.replace(
        table,
        sketches.build_reach_sketches(filter_legs_by_days(legs, days)),
        table.on(days),
    )


def estimate_stored_reach(
    warehouse: Warehouse, days: Sequence[date] | None = None
) -> DataFrame:
    """Estimate reach from the stored sketches, for each of ``days`` and for all of them combined."""
    return sketches.estimate_reach(
        warehouse.read(outputs.REACH_SKETCHES, outputs.REACH_SKETCHES.on(days))
    )


def store_baseline_summary(baseline: DataFrame, warehouse: Warehouse) -> None:
    warehouse.replace(
        outputs.BASELINE_SUMMARY,
        sketches.build_quantile_summary(baseline, [], list(MODEL_FEATURES)),
    )


def screen_for_drift(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Estimate each day's feature drift against the stored quantile summary of the baseline."""
    summary = warehouse.read(outputs.BASELINE_SUMMARY)
    return sketches.estimate_drift(
        summary, snapshots, "snapshot_date", list(MODEL_FEATURES)
    )
