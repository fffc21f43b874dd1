"""Streaming views of the prediction log: the daily fraud rate, current verdicts and confirmed fraud."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsift.operators.labels import filter_valid_reports
from callsift.operators.metrics import with_fraud_rate
from callsift.operators.verdicts import get_flag_events
from callsift.plans import incremental
from callsift.sources import outputs
from callsift.sources.warehouse import Warehouse
from callsift.streaming.runner import start


def fraud_rate(
    prediction_log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily counts, fraud rate and alarm. The state store holds one row per calendar day."""
    daily_counts = prediction_log.groupBy("activity_date").agg(
        F.count("*").alias("scored"),
        F.count_if("is_fraud").alias("fraud"),
        *(
            F.count_if(F.col("risk_tier") == tier).alias(tier.lower())
            for tier in ("LOW", "MEDIUM", "HIGH")
        ),
    )

    def process_batch(daily_metrics_df: DataFrame, _: str) -> None:
        warehouse.replace(outputs.DAILY_FRAUD_FIGURES, daily_metrics_df)

    return start(
        with_fraud_rate(daily_counts),
        "fraud_rate",
        process_batch,
        warehouse,
        every,
        output_mode="complete",
    )


def current_verdicts(
    prediction_log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest verdict for each subscriber-day."""

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        incremental.VERDICTS.merge(batch_df, increment, warehouse)

    return start(prediction_log, "current_verdicts", process_batch, warehouse, every)


def stream_confirmed_flags(
    prediction_log: DataFrame,
    reports: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the subscriber-days that were both flagged and reported, regardless of arrival order or delay."""
    report_events = filter_valid_reports(reports).select(
        "msisdn", F.col("report_date").alias("activity_date"), "feed"
    )
    events = get_flag_events(prediction_log).unionByName(
        report_events, allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        incremental.FLAGS.merge(batch_df, increment, warehouse)

    return start(events, "confirmed_flags", process_batch, warehouse, every)
