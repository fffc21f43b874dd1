"""Ingestion queries for landed files, raw call legs, API requests and usage records."""

from pyspark.sql import DataFrame, SparkSession

from callsift.operators import cleaning, landed, requests, sampling
from callsift.plans.intake import write_clean_legs
from callsift.plans.scoring import validate_and_write_records
from callsift.queries.context import create_scratch_warehouse
from callsift.schemas import RECORD_COLUMNS
from callsift.sources.tables import read_table


def route_landed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return each landed file's batch date and routing status, based on its key and header."""
    return landed.route_files(
        landed.detect_file_layouts(read_table(spark, tables, "cdr_file_lines"))
    )


def clean_call_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the deduplicated, complete and parseable call legs used for model training."""
    clean_df, _ = write_clean_legs(
        read_table(spark, tables, "call_legs"), create_scratch_warehouse(spark)
    )
    return clean_df


def feed_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Count incomplete, unparseable and late-arriving legs per feed and daily file."""
    return cleaning.feed_quality(read_table(spark, tables, "call_legs"))


def daily_sample(spark: SparkSession, tables: str, size: int = 100) -> DataFrame:
    """Return a small, deterministic sample of each day's clean legs for manual inspection."""
    sample_df = sampling.sample_per_day(
        cleaning.clean_legs(read_table(spark, tables, "call_legs")),
        RECORD_COLUMNS,
        size,
    )
    return sample_df.select("call_date", "draw_no", "day_rows", *RECORD_COLUMNS)


def validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Validate JSON requests and return the status and error details of each."""
    validated_df = requests.check_requests(read_table(spark, tables, "api_requests"))
    return validated_df.select(
        "request_id", "status", "record_count", "bad_records", "first_bad"
    )


def validate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Validate pre-aggregated records and list the invalid columns of each."""
    return validate_and_write_records(
        read_table(spark, tables, "usage_records"), create_scratch_warehouse(spark)
    )
