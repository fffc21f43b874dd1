"""Schemas and readers for the input tables, stored in one folder as files or subfolders named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from callsift import schemas
from callsift.schemas import Schema

_TREES_DDL = (
    "array<array<struct<feature: string, cut: double, lo: int, hi: int, leaf: double>>>"
)

INPUT_TABLES: dict[str, Schema] = {
    "call_legs": schemas.CALL_RECORD | {"feed": "string", "batch_date": "date"},
    "cdr_file_lines": {
        "file_key": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "suspect_reports": schemas.SUSPECT_REPORT | {"feed": "string"},
    "usage_records": schemas.USAGE_RECORD,
    "api_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "payload": "string",
    },
    "prediction_log": schemas.PREDICTION_LOG_SCHEMA,
    "baseline_features": schemas.MODEL_FEATURES,
    "feature_snapshots": {"snapshot_date": "date"} | schemas.MODEL_FEATURES,
    "metric_points": {
        "metric_name": "string",
        "published_at": "timestamp",
        "metric_value": "double",
    },
    "drift_report": schemas.DRIFT_LOG_SCHEMA,
    "model_artifacts": {
        **schemas.MODEL_CARD_SCHEMA,
        "forest": _TREES_DDL,
        "boosted": _TREES_DDL,
        "boost_start": "double",
        "weights": "array<double>",
        "intercept": "double",
    },
}


def get_table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = INPUT_TABLES[name]
    return (
        spark.read.schema(schemas.to_ddl(schema))
        .parquet(get_table_path(folder, name))
        .select(*schema)
    )


def build_file_stream_reader(
    spark: SparkSession, file_format: str, schema: Schema, files_per_batch: int | None
) -> DataStreamReader:
    """Build a file stream reader that also picks up files more than a week old, which Spark ignores by default."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schemas.to_ddl(schema))
        .option("maxFileAge", "36500d")
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )
