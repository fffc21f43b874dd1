"""Schemas, defined as ordered ``{name: SQL type}`` mappings that can be merged with ``|``."""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

CALLER = "callingmsisdn"
CALLEE = "calledmsisdn"

# Schema of a call leg as exported by the switches. Column names are uppercase in CSV headers.
CALL_RECORD = {
    CALLER: "bigint",
    CALLEE: "bigint",
    "callingpartyimsi": "string",
    "imei": "string",
    "globalcellid": "string",
    "duration": "double",
    "datetimeofcall": "string",
    "mscid": "string",
    "mocallflag": "string",
    "mtcallflag": "string",
    "postpaidflag": "string",
    "prepaidflag": "string",
    "nationalinroamerflag": "string",
    "internationalinroamerflag": "string",
    "forwardingflag": "string",
    "callconfflag": "string",
    "smsflag": "string",
    "voiceflag": "string",
    "causeofterm": "string",
    "datastitchflag": "string",
}

# Each job's column set determines which legs it treats as incomplete or as duplicates.
RECORD_COLUMNS = tuple(CALL_RECORD)
EXTRACT_COLUMNS = tuple(name for name in CALL_RECORD if name != "mscid")
ACTIVITY_COLUMNS = (
    CALLER,
    CALLEE,
    "imei",
    "globalcellid",
    "duration",
    "datetimeofcall",
)
STITCH_COLUMNS = (*ACTIVITY_COLUMNS, "callingpartyimsi")

CALL_START = {"started_at": "timestamp_ntz", "call_date": "date"}
SUBSCRIBER_DAY = {"msisdn": "bigint", "call_date": "date"}
SUSPECT_REPORT = {"msisdn": "bigint", "reportdate": "string"}

# Input features for all models, in the order used for training.
MODEL_FEATURES = {
    "outgoing_duration_1day": "double",
    "avg_call_duration_1day": "double",
    "call_count_1day": "bigint",
    "max_call_duration_1day": "double",
    "unique_recipients_1day": "bigint",
    "cell_diversity_1day": "bigint",
    "device_diversity_1day": "bigint",
    "short_calls_1day": "bigint",
    "active_hours_1day": "bigint",
    "recipient_uniqueness_ratio": "double",
    "short_call_percent": "double",
    "calls_per_active_hour": "double",
    "received_duration_within_dataset_1day": "double",
    "received_calls_within_dataset_1day": "bigint",
    "received_duration_percent_within_dataset": "double",
    "received_calls_percent_within_dataset": "double",
    "call_to_unique_ratio": "double",
    "duration_to_calls_ratio": "double",
    "cell_diversity": "double",
    "received_outgoing_interaction": "double",
    "high_activity_flag": "int",
}

# Columns of the nightly feature store.
ACTIVITY_FEATURES = {
    "outgoing_duration_1day": "double",
    "total_calls_1day": "bigint",
    "unique_recipients_1day": "bigint",
    "unique_cell_ids_1day": "bigint",
    "short_call_count_1day": "bigint",
    "night_call_ratio_1day": "double",
    "avg_call_gap_seconds_1day": "double",
    "incoming_duration_1day": "double",
    "imei_count_1day": "bigint",
    "outgoing_pct_1day": "double",
    "short_call_ratio_1day": "double",
    "call_burst_ratio_1day": "double",
    "call_to_unique_ratio": "double",
    "duration_per_call": "double",
    "cell_id_density": "double",
}

# Subscriber-day aggregates that external systems submit for scoring.
MEASURES = {
    "outgoing_duration": "double",
    "avg_call_duration": "double",
    "total_calls": "bigint",
    "max_call_duration": "double",
    "unique_recipients": "bigint",
    "unique_cell_ids": "bigint",
    "imei_count": "bigint",
    "short_call_count": "bigint",
    "active_hours": "bigint",
    "received_duration": "double",
    "received_calls": "bigint",
    "high_activity_flag": "int",
}
USAGE_RECORD = {
    "record_id": "bigint",
    "msisdn": "bigint",
    "activity_date": "string",
} | MEASURES

VERDICT = {
    "fraud_probability": "double",
    "is_fraud": "boolean",
    "risk_tier": "string",
    "model_version": "string",
    "threshold": "double",
}
PREDICTION_LOG_SCHEMA = {
    "log_id": "bigint",
    "msisdn": "bigint",
    "activity_date": "date",
    "predicted_at": "timestamp",
} | VERDICT

DRIFT_LOG_SCHEMA = {
    "report_id": "bigint",
    "report_date": "date",
    "feature": "string",
    "drift_score": "double",
    "drift_detected": "boolean",
    "created_at": "timestamp",
}

MODEL_METRICS = ("accuracy", "precision_score", "recall", "f1", "roc_auc")
MODEL_CARD_SCHEMA = {
    "model_version": "string",
    "trained_at": "timestamp",
    "threshold": "double",
    **dict.fromkeys(MODEL_METRICS, "double"),
    "feature_cols": "array<string>",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def select_fields(schema: Schema, names: Iterable[str]) -> dict[str, str]:
    """Return the named fields of ``schema``, in the order given."""
    return {name: schema[name] for name in names}
