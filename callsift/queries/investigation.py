"""Queries for analysts investigating fraud flags and suspect reports."""

from pyspark.sql import DataFrame, SparkSession

from callsift.operators import cases, graph
from callsift.operators.stitching import stitch_calls
from callsift.sources.tables import read_table


def review_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's ten highest-risk flagged numbers that are not yet on a suspect list."""
    return cases.review_queue(
        read_table(spark, tables, "prediction_log"),
        read_table(spark, tables, "suspect_reports"),
    )


def flag_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Group daily flags into cases, one per streak of consecutive days on which a number was flagged."""
    return cases.flag_streaks(read_table(spark, tables, "prediction_log"))


def detection_lead_time(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each reported number as flagged before, on or after its first report date, missed or unscored."""
    log_df = read_table(spark, tables, "prediction_log")
    reports_df = read_table(spark, tables, "suspect_reports")
    return cases.detection_lead_time(log_df, reports_df)


def fraud_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Sum each reported number's call duration up to its first flag, and the duration blocking it then would have saved."""
    input_dfs = (
        read_table(spark, tables, name)
        for name in ("call_legs", "prediction_log", "suspect_reports")
    )
    return cases.fraud_exposure(*input_dfs)


def overlapping_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Find caller-days with concurrent calls, which are typical of gateways and cloned SIM cards."""
    return cases.overlapping_calls(read_table(spark, tables, "call_legs"))


def simbox_screen(spark: SparkSession, tables: str) -> DataFrame:
    """Find caller-days that match the classic SIM-box profile, using rules rather than a model."""
    calls_df = stitch_calls(read_table(spark, tables, "call_legs"))
    return cases.detect_simboxes(calls_df, read_table(spark, tables, "suspect_reports"))


def cell_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Return traffic statistics for the cells that carried flagged calls."""
    return cases.cell_hotspots(
        read_table(spark, tables, "call_legs"),
        read_table(spark, tables, "prediction_log"),
    )


def handset_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Find rings (connected components) of numbers linked by shared handsets, and mark their reported members."""
    return graph.find_handset_rings(
        read_table(spark, tables, "call_legs"),
        read_table(spark, tables, "suspect_reports"),
    )


def suspicion_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Score each number's proximity to reported numbers in the call graph, using personalized PageRank."""
    return graph.compute_suspicion_rank(
        read_table(spark, tables, "call_legs"),
        read_table(spark, tables, "suspect_reports"),
    )
