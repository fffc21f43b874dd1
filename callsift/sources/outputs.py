"""Output table definitions. A table with the same name as an input table can be queried as that input."""

from callsift import schemas
from callsift.schemas import (
    CALL_RECORD,
    CALL_START,
    CALLEE,
    CALLER,
    SUBSCRIBER_DAY,
    VERDICT,
    select_fields,
)
from callsift.sources.warehouse import Table

_INCREMENT_FIELD = {"increment": "string"}
_JOB_FIELD = {"job": "string"}
_REASON_FIELD = {"reason": "string"}
_FILE_STATUS_FIELDS = {"file_key": "string", "status": "string", "batch_date": "date"}
_AUDIT_FIELDS = _REASON_FIELD | {"stamp": "bigint", "answered_at": "timestamp"}
_ERRORS_FIELD = {"errors": "array<string>"}
_LOG_KEY_FIELDS = {"msisdn": "bigint", "activity_date": "date"}
_PAIR_DAY_FIELDS = {CALLER: "bigint", CALLEE: "bigint", "call_date": "date"}
_TIMING_FIELDS = {"started_at": "timestamp_ntz", "duration": "double"}
_EQUIPMENT_FIELDS = select_fields(
    CALL_RECORD, ["globalcellid", "imei", "callingpartyimsi"]
)
_RESULT_DDL = "msisdn bigint, date string, fraud_probability double, is_fraud boolean, risk_tier string"

# Ingestion

EXTRACTS = Table(
    "extracts",
    {name.upper(): CALL_RECORD[name] for name in schemas.EXTRACT_COLUMNS}
    | {"call_date": "date"},
    ("call_date",),
    "csv",
)
CLEAN_LEGS = Table("clean_legs", CALL_RECORD | CALL_START, ("call_date",))
LANDED_LEGS = Table(
    "landed_legs", {"file_key": "string"} | CALL_RECORD | CALL_START, ("call_date",)
)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    {"file_key": "string", "line_text": "string", "file_hash": "bigint"}
    | _REASON_FIELD,
    ("file_hash",),
)
INGESTED_FILES = Table(
    "ingested_files", _FILE_STATUS_FIELDS | {"data_lines": "bigint"} | _AUDIT_FIELDS
)
SUSPECTS = Table(
    "suspects",
    {
        "msisdn": "bigint",
        "report_date": "date",
        "reports": "bigint",
        "feeds": "array<string>",
    },
)
UNUSABLE_REPORTS = Table(
    "unusable_reports", schemas.SUSPECT_REPORT | {"feed": "string"} | _REASON_FIELD
)

# Features

ACTIVITY_FEATURES = Table(
    "activity_features",
    SUBSCRIBER_DAY | schemas.ACTIVITY_FEATURES,
    ("call_date",),
    key=tuple(SUBSCRIBER_DAY),
)
FEATURE_SNAPSHOTS = Table(
    "feature_snapshots",
    {"snapshot_date": "date"} | SUBSCRIBER_DAY | schemas.MODEL_FEATURES,
    ("snapshot_date",),
)
TRAINING_SET = Table(
    "training_set",
    SUBSCRIBER_DAY | schemas.MODEL_FEATURES | {"label": "int", "split": "string"},
    ("split",),
)
BASELINE_FEATURES = Table("baseline_features", schemas.MODEL_FEATURES)

# Scoring

FRAUD_REPORTS = Table(
    "fraud_reports",
    {"MSISDN": "bigint", "DATE": "date"} | VERDICT | {"batch_date": "date"},
    ("batch_date",),
    "csv",
)
SCORED_FILES = Table("scored_files", _FILE_STATUS_FIELDS | _AUDIT_FIELDS)
FILE_SNAPSHOTS = Table(
    "file_snapshots",
    {"file_key": "string", "batch_date": "date"}
    | SUBSCRIBER_DAY
    | schemas.MODEL_FEATURES
    | _JOB_FIELD,
    ("job",),
)
FILE_REPORTS = Table(
    "file_reports",
    {"MSISDN": "bigint", "DATE": "date"} | VERDICT | _JOB_FIELD,
    ("job",),
    "csv",
)
FILE_RUN_SCHEMA = _FILE_STATUS_FIELDS | {
    "msisdns_scored": "bigint",
    "fraud_flagged": "bigint",
    "fraud_rate_pct": "double",
    "model_version": "string",
    "rows_logged": "bigint",
    "drift_detected": "boolean",
    "drift_share": "double",
}
FILE_RUNS = Table("file_runs", FILE_RUN_SCHEMA | _JOB_FIELD | _AUDIT_FIELDS)
PREDICTION_LOG = Table(
    "prediction_log",
    schemas.PREDICTION_LOG_SCHEMA
    | {"record_id": "bigint", "origin": "string", "batch_date": "date"},
    ("origin", "model_version", "batch_date"),
)
BACKFILLED_SCORES = Table(
    "backfilled_scores",
    SUBSCRIBER_DAY | {"high_activity_flag": "int"} | VERDICT,
    ("model_version", "call_date"),
)
RESCORING_LIST = Table(
    "rescoring_list",
    _LOG_KEY_FIELDS | {"status": "string", "unseen_legs": "bigint"},
    ("activity_date",),
)
UNSCORABLE_SNAPSHOTS = Table(
    "unscorable_snapshots", {"snapshot_date": "date"} | schemas.MODEL_FEATURES
)
VALID_RECORDS = Table("valid_records", schemas.USAGE_RECORD)
INVALID_RECORDS = Table("invalid_records", schemas.USAGE_RECORD | _ERRORS_FIELD)
INVALID_ACTIVITY = Table(
    "invalid_activity",
    _LOG_KEY_FIELDS | schemas.MEASURES | _ERRORS_FIELD,
    ("activity_date",),
)
UNDATED_SCORES = Table(
    "undated_scores",
    select_fields(schemas.USAGE_RECORD, ["record_id", "msisdn", "activity_date"])
    | VERDICT,
)
REQUEST_SCORES = Table(
    "request_scores",
    {
        "request_id": "bigint",
        "record_no": "int",
        "msisdn": "bigint",
        "activity_date": "string",
    }
    | VERDICT
    | _INCREMENT_FIELD,
    ("increment",),
)
REJECTED_REQUESTS = Table(
    "rejected_requests",
    {
        "request_id": "bigint",
        "payload": "string",
        "status": "string",
        "bad_records": "int",
        "first_bad": "int",
        **_INCREMENT_FIELD,
    },
    ("increment",),
)
RESPONSES = Table(
    "responses",
    {
        "request_id": "bigint",
        "results": f"array<struct<{_RESULT_DDL}>>",
        "model_version": "string",
        "threshold_used": "double",
        **_INCREMENT_FIELD,
    },
    ("increment",),
    "json",
)

# Monitoring and tracking

DRIFT_REPORT = Table(
    "drift_report",
    schemas.DRIFT_LOG_SCHEMA | {"test": "string", "threshold": "double"} | _JOB_FIELD,
    ("job", "report_date"),
)
DRIFT_ALERTS = Table(
    "drift_alerts",
    {
        "report_date": "date",
        "subject": "string",
        "drifted_count": "int",
        "drifted_names": "string",
        "drift_share": "double",
        "share_text": "string",
        "source": "string",
        **_JOB_FIELD,
    },
    ("job", "report_date"),
)
METRIC_POINTS = Table(
    "metric_points",
    {
        "metric_name": "string",
        "published_at": "timestamp",
        "metric_value": "double",
        "metric_date": "date",
    }
    | _JOB_FIELD,
    ("job", "metric_date"),
)
RUN_METRICS = Table(
    "run_metrics",
    {
        "run_name": "string",
        "metric": "string",
        "run_date": "date",
        "model_version": "string",
        "metric_value": "double",
    },
    ("run_name",),
)
RUN_PARAMETERS = Table(
    "run_parameters",
    {"run_name": "string", "parameter": "string", "value": "string"},
    ("run_name",),
)
MODEL_REGISTRY = Table(
    "model_registry",
    {
        "model_version": "string",
        "f1": "double",
        "promoted": "boolean",
        "stage": "string",
        "is_active": "boolean",
        "threshold": "double",
        "feature_count": "int",
    },
)
REACH_SKETCHES = Table(
    "reach_sketches",
    {"call_date": "date", "legs": "bigint"}
    | dict.fromkeys(["callers", "callees", "handsets", "cells"], "binary"),
    ("call_date",),
)
BASELINE_SUMMARY = Table(
    "baseline_summary",
    {"feature": "string", "rows": "bigint", "quantiles": "array<double>"},
)

# Incrementally maintained tables, each with a ledger of its source rows

ACTIVITY_LEDGER = Table(
    "activity_ledger",
    select_fields(CALL_RECORD, schemas.ACTIVITY_COLUMNS)
    | CALL_START
    | _INCREMENT_FIELD,
    ("call_date", "increment"),
    sort_by=CALLER,
)
LATE_LEG_CHANGES = Table(
    "late_leg_changes",
    SUBSCRIBER_DAY
    | {"added_legs": "bigint", "merge_action": "string"}
    | _INCREMENT_FIELD,
    ("increment",),
)
STITCH_LEDGER = Table(
    "stitch_ledger",
    _PAIR_DAY_FIELDS | _TIMING_FIELDS | _EQUIPMENT_FIELDS | _INCREMENT_FIELD,
    ("call_date", "increment"),
    sort_by=CALLER,
)
STITCHED_CALLS = Table(
    "stitched_calls",
    _PAIR_DAY_FIELDS
    | {"call_no": "bigint"}
    | _TIMING_FIELDS
    | {"legs": "bigint"}
    | _EQUIPMENT_FIELDS,
    ("call_date",),
    key=tuple(_PAIR_DAY_FIELDS),
)
VERDICT_LEDGER = Table(
    "verdict_ledger",
    schemas.PREDICTION_LOG_SCHEMA | _INCREMENT_FIELD,
    ("activity_date", "increment"),
    sort_by="msisdn",
)
CURRENT_VERDICTS = Table(
    "current_verdicts",
    _LOG_KEY_FIELDS
    | {"log_id": "bigint"}
    | VERDICT
    | {"scorings": "bigint", "verdict_changed": "boolean"},
    ("activity_date",),
    key=tuple(_LOG_KEY_FIELDS),
)
FLAG_LEDGER = Table(
    "flag_ledger",
    _LOG_KEY_FIELDS
    | {"log_id": "bigint", "fraud_probability": "double", "feed": "string"}
    | _INCREMENT_FIELD,
    ("activity_date", "increment"),
    sort_by="msisdn",
)
CONFIRMED_FLAGS = Table(
    "confirmed_flags",
    _LOG_KEY_FIELDS
    | {"flag_rows": "bigint", "peak_probability": "double", "feeds": "array<string>"},
    ("activity_date",),
    key=tuple(_LOG_KEY_FIELDS),
)

# Other streaming outputs

STREAMED_LEGS = Table(
    "streamed_legs",
    CALL_RECORD | CALL_START | {"digest": "binary"} | _INCREMENT_FIELD,
    ("call_date", "increment"),
    sort_by=CALLER,
)
QUARANTINED_LEGS = Table(
    "quarantined_legs", CALL_RECORD | _REASON_FIELD | _INCREMENT_FIELD, ("increment",)
)
DAILY_FRAUD_FIGURES = Table(
    "daily_fraud_figures",
    {
        "activity_date": "date",
        **dict.fromkeys(["scored", "fraud", "low", "medium", "high"], "bigint"),
        "fraud_rate": "double",
        "in_alarm": "boolean",
    },
)
