"""Scoring jobs for pre-aggregated inputs: records, JSON requests and stored feature snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.errors import InvalidRecordsError
from callsift.functions.times import parse_iso_date
from callsift.functions.values import is_not_true
from callsift.models.model import Model
from callsift.operators import audit, requests
from callsift.operators.days import distinct_days
from callsift.operators.records import (
    fill_defaults,
    compute_record_features,
    validate_records,
)
from callsift.operators.verdicts import (
    LOG_KEY,
    get_latest_per_key,
    filter_unlogged,
    round_probability,
    stamp_for_log,
)
from callsift.schemas import MEASURES, VERDICT
from callsift.session import run_concurrently
from callsift.sources import outputs
from callsift.sources.scratch import materialize
from callsift.sources.warehouse import Warehouse

IMPORTED, APPENDED = "logged", "appended"


def predict_records(records: DataFrame, model: Model) -> DataFrame:
    """Score valid records, replacing their measure columns with the model's prediction columns."""
    predictions = model.judge(compute_record_features(fill_defaults(records)))
    return round_probability(predictions).select(
        *(name for name in records.columns if name not in MEASURES), *VERDICT
    )


def _quarantine_invalid_records(
    validated: DataFrame, warehouse: Warehouse, strict: bool
) -> None:
    invalid = warehouse.replace(
        outputs.INVALID_RECORDS, validated.filter(~F.col("is_valid"))
    )
    if strict and (first_invalid := invalid.orderBy("record_id").first()):
        quarantine_path = warehouse.path(outputs.INVALID_RECORDS)
        raise InvalidRecordsError(
            f"record {first_invalid.record_id} has bad {', '.join(first_invalid.errors)}; see all in {quarantine_path}"
        )


def validate_and_write_records(
    records: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Write valid records with defaults filled in, quarantine the rest, and return each record's validation result.

    With ``strict``, any invalid record raises an error and no valid records are written.
    """
    validated = validate_records(records)
    _quarantine_invalid_records(validated, warehouse, strict)
    warehouse.replace(
        outputs.VALID_RECORDS, fill_defaults(validated.filter("is_valid"))
    )
    return validated.select("record_id", "is_valid", "errors", "defaults_used")


def score_records(
    records: DataFrame, model: Model, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Score the valid records and quarantine the others."""
    validated = validate_records(records)
    _quarantine_invalid_records(validated, warehouse, strict)
    return predict_records(validated.filter("is_valid").select(*records.columns), model)


def import_log(prediction_log: DataFrame, warehouse: Warehouse) -> None:
    """Import an existing prediction log into the warehouse without changing its predictions."""
    metadata_cols = {
        "origin": F.lit(IMPORTED),
        "batch_date": F.col("activity_date"),
        "record_id": F.lit(None),
    }
    warehouse.replace(
        outputs.PREDICTION_LOG,
        prediction_log.withColumns(metadata_cols),
        outputs.PREDICTION_LOG.on(origin=IMPORTED),
    )


def read_log_for_days(
    warehouse: Warehouse, days: Sequence[date], **partitions: str
) -> DataFrame:
    """Read the prediction log rows whose activity date is in ``days``.

    Imported and appended rows are partitioned by that date, so other partitions are pruned. A daily file can
    contain any activity date, so for those rows data skipping relies on Parquet file statistics.
    """
    prediction_log = warehouse.read(
        outputs.PREDICTION_LOG, outputs.PREDICTION_LOG.on(**partitions)
    )
    partition_filter = ~F.col("origin").isin(IMPORTED, APPENDED) | F.col(
        "batch_date"
    ).isin(list(days))
    return prediction_log.filter(
        partition_filter & F.col("activity_date").isin(list(days))
    )


def append_to_log(records: DataFrame, model: Model, warehouse: Warehouse) -> DataFrame:
    """Score records, append the latest for each subscriber-day this model has not logged, and return the log.

    Rows logged by an earlier attempt are filtered out, so retries are idempotent.
    """
    scores = materialize(score_records(records, model, warehouse))
    activity_date = parse_iso_date(F.col("activity_date"))
    warehouse.replace(outputs.UNDATED_SCORES, scores.filter(activity_date.isNull()))

    dated_scores = scores.withColumn("activity_date", activity_date).dropna(
        subset=["activity_date"]
    )
    latest_scores = get_latest_per_key(
        dated_scores, LOG_KEY, "record_id", ["record_id", *VERDICT]
    )
    existing_log = read_log_for_days(
        warehouse,
        distinct_days(dated_scores, "activity_date"),
        model_version=model.version,
    )
    new_rows = filter_unlogged(latest_scores, existing_log).withColumn(
        "batch_date", F.col("activity_date")
    )
    warehouse.append(outputs.PREDICTION_LOG, stamp_for_log(new_rows, APPENDED))
    return warehouse.read(outputs.PREDICTION_LOG)


def audit_log(
    legs: DataFrame, prediction_log: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Reconcile the prediction log with the legs, and overwrite the caller-days to rescore for those legs' dates."""
    reconciled = materialize(audit.reconcile_log(legs, prediction_log))
    partitions = outputs.RESCORING_LIST.on(distinct_days(reconciled, "activity_date"))
    warehouse.replace(
        outputs.RESCORING_LIST,
        reconciled.filter(F.col("status").isin(*audit.RESCORE_STATUSES)),
        partitions,
    )
    return reconciled


def process_requests(
    request_bodies: DataFrame, model: Model, warehouse: Warehouse, increment: str
) -> DataFrame:
    """Write a JSON response for each valid request, quarantine the others, and return each record's score.

    ``increment`` identifies this batch of requests; reprocessing it overwrites only its own outputs.
    """
    partitions = {"increment": [increment]}
    partition_cols = {"increment": F.lit(increment)}
    validated = requests.check_requests(request_bodies)
    rejected = requests.filter_rejected_requests(validated)
    predictions = predict_records(requests.explode_accepted_records(validated), model)
    _, scores = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            outputs.REJECTED_REQUESTS, rejected.withColumns(partition_cols), partitions
        ),
        lambda: warehouse.replace(
            outputs.REQUEST_SCORES, predictions.withColumns(partition_cols), partitions
        ),
    )
    warehouse.replace(
        outputs.RESPONSES,
        requests.build_responses(scores).withColumns(partition_cols),
        partitions,
    )
    return scores.drop("increment")


def score_snapshots(
    snapshots: DataFrame, model: Model, warehouse: Warehouse
) -> DataFrame:
    """Add each base learner's score to stored feature rows, quarantining rows with a missing feature."""
    is_scorable = model.can_score(snapshots)
    warehouse.replace(
        outputs.UNSCORABLE_SNAPSHOTS, snapshots.filter(is_not_true(is_scorable))
    )
    return model.score(snapshots.filter(is_scorable)).withColumn(
        "model_version", F.lit(model.version)
    )
