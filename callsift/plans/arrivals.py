"""Process each landed file: either reject it with a reason, or score it and finalize its run.

When several files share a batch date, ``score_arrived_days`` treats them as parts of one daily file, while
``process_arrivals`` treats each as a separate run.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.keys import batch_date_of, is_call_file
from callsift.functions.values import safe_ratio
from callsift.models.model import Model
from callsift.operators import drift, landed, metrics
from callsift.operators.days import distinct_days
from callsift.operators.features import model_features
from callsift.operators.verdicts import stamp_for_log
from callsift.plans.daily import RUN_METRIC_NAMES, finalize_runs, score_legs
from callsift.plans.intake import parse_landed_files
from callsift.plans.monitoring import log_drift, try_drift_tests
from callsift.schemas import STITCH_COLUMNS
from callsift.session import run_concurrently
from callsift.sources import outputs
from callsift.sources.landing import Landing
from callsift.sources.receipts import FILES_PER_STEP, ProcessedFileLog
from callsift.sources.scratch import materialize, scratch_scope
from callsift.sources.tables import empty_table
from callsift.sources.warehouse import Warehouse

# Called for every step, so that a long-running job picks up a newly published model.
ModelLoader = Callable[[], Model]

DAYS_PER_STEP = 31

_ROUTE_SCHEMA = pa.schema(
    {
        "file_key": pa.string(),
        "status": pa.string(),
        "missing_columns": pa.list_(pa.string()),
    }
)


def score_arrived_days(
    landing: Landing,
    load_model: ModelLoader,
    warehouse: Warehouse,
    baseline: str | None = None,
    days_per_step: int = DAYS_PER_STEP,
) -> None:
    """Score each batch date that has a new or changed file, using all of its valid files, and finalize its run."""
    file_log = ProcessedFileLog(warehouse, outputs.SCORED_FILES)
    pending = file_log.pending(landing)
    batch_date = F.when(
        is_call_file(F.col("file_key")), batch_date_of(F.col("file_key"))
    )
    if not pending.filter(batch_date.isNull()).isEmpty():
        file_log.record(
            pending.filter(batch_date.isNull()),
            warehouse.spark.createDataFrame(_ROUTE_SCHEMA.empty_table()),
        )

    for days in batched(
        distinct_days(pending.select(batch_date.alias("day")), "day"), days_per_step
    ):
        with scratch_scope(warehouse.spark):
            files = landing.daily_files(days)
            missing_by_key = {
                file.key: file.missing_columns for file in files if file.missing_columns
            }
            if valid_files := [
                file for file in files if file.key not in missing_by_key
            ]:
                scored_days, model = (
                    sorted({file.batch_date for file in valid_files}),
                    load_model(),
                )
                score_legs(
                    landing.daily_legs(valid_files), scored_days, model, warehouse
                )
                finalize_runs(scored_days, model, warehouse, baseline)

            keys = sorted({file.key for file in files})
            statuses = [
                "rejected" if key in missing_by_key else "accepted" for key in keys
            ]
            routes = pa.table(
                [keys, statuses, [missing_by_key.get(key, []) for key in keys]],
                schema=_ROUTE_SCHEMA,
            )
            file_log.record(
                pending.filter(batch_date.isin(*days)),
                warehouse.spark.createDataFrame(routes),
            )


def _with_job_id(df: DataFrame) -> DataFrame:
    """Add the ``job`` ID that partitions a file's outputs. ``file_key`` itself may be too long for a directory name."""
    return df.withColumn(
        "job", F.concat(F.lit("file-"), F.sha2("file_key", 256).substr(1, 32))
    )


def _write_reports_and_log(
    snapshots: DataFrame, job_ids: Sequence[str], model: Model, warehouse: Warehouse
) -> DataFrame:
    """Write each file's report, log its predictions if it has a batch date, and return the counts per file."""
    scores = materialize(model.judge(snapshots).drop(*model.features))
    report = scores.withColumnsRenamed({"msisdn": "MSISDN", "call_date": "DATE"})
    dated_scores = scores.withColumnRenamed("call_date", "activity_date").dropna(
        subset=["batch_date"]
    )
    log_rows = stamp_for_log(dated_scores, F.col("job")).hint("rebalance", "origin")
    _, logged = run_concurrently(
        warehouse.spark,
        partial(warehouse.overwrite, outputs.FILE_REPORTS, report, {"job": job_ids}),
        partial(
            warehouse.replace,
            outputs.PREDICTION_LOG,
            log_rows,
            {"origin": job_ids},
            clustered=True,
        ),
    )
    rows_logged = logged.groupBy("origin").count().toDF("job", "rows_logged")
    return metrics.scoring_summary(scores, ["job"]).join(rows_logged, "job", "left")


def _check_drift(
    snapshots: DataFrame,
    job_ids: Sequence[str],
    warehouse: Warehouse,
    baseline: str | None,
) -> DataFrame:
    drift_tests = try_drift_tests(
        snapshots.dropna(subset=["batch_date"]), "file_key", warehouse, baseline
    )
    if drift_tests is None:
        return empty_table(
            warehouse.spark,
            {"job": "string", "drift_detected": "boolean", "drift_share": "double"},
        )
    dated_tests = _with_job_id(drift_tests).withColumn(
        "report_date", batch_date_of(F.col("file_key"))
    )
    return log_drift(dated_tests, warehouse, job_ids, None, drift.FEATURES).select(
        "job", "drift_detected", "drift_share"
    )


def _process_files(
    landing: Landing,
    listing: DataFrame,
    model: Model,
    warehouse: Warehouse,
    baseline: str | None,
) -> DataFrame:
    """Score each listed call file independently, overwrite its outputs, and return its route and run metrics."""
    routes, legs = parse_landed_files(landing, listing)
    routes = _with_job_id(routes)
    job_ids = [job_id for (job_id,) in routes.select("job").collect()]
    features = model_features(
        materialize(legs.select("file_key", *STITCH_COLUMNS)), ["file_key"], "file_key"
    )
    features = (
        _with_job_id(features)
        .withColumn("batch_date", batch_date_of(F.col("file_key")))
        .hint("rebalance", "job")
    )
    # Materialize, because reading the written snapshots back would list a directory and open a file for every run.
    snapshots = materialize(features)
    _, counts, drift_results = run_concurrently(
        warehouse.spark,
        partial(
            warehouse.overwrite, outputs.FILE_SNAPSHOTS, snapshots, {"job": job_ids}
        ),
        partial(_write_reports_and_log, snapshots, job_ids, model, warehouse),
        partial(_check_drift, snapshots, job_ids, warehouse, baseline),
    )

    accepted = (
        landed.filter_accepted_files(routes)
        .select("job", "batch_date")
        .join(counts, "job", "left")
        .fillna(0)
    )
    metric_cols = {
        "fraud_rate": safe_ratio(F.col("fraud_flagged"), F.col("msisdns_scored")),
        "fraud_rate_pct": F.bround("fraud_rate_pct", 2),
        "model_version": F.lit(model.version),
        "drift_detected": F.when(
            F.isnotnull("batch_date"), F.coalesce("drift_detected", F.lit(False))
        ),
    }
    runs = materialize(
        accepted.join(drift_results, "job", "left").withColumns(metric_cols)
    )
    published_metrics = {metrics.FRAUD_RATE: "fraud_rate"} | metrics.DRIFT_FIGURES
    runs_to_publish = runs.withColumn(
        "drift_detected", F.when(F.isnotnull("drift_share"), F.col("drift_detected"))
    )
    metric_points = metrics.as_metric_points(
        runs_to_publish, "batch_date", published_metrics
    ).dropna()
    run_metrics = metrics.as_run_metrics(
        runs, F.col("job"), "batch_date", RUN_METRIC_NAMES
    )
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.overwrite_summaries,
            outputs.METRIC_POINTS,
            metric_points,
            {"job": job_ids},
        ),
        partial(
            warehouse.overwrite_summaries,
            outputs.RUN_METRICS,
            run_metrics,
            {"run_name": job_ids},
        ),
    )
    return routes.join(runs.drop("batch_date"), "job", "left")


def process_arrivals(
    landing: Landing,
    load_model: ModelLoader,
    warehouse: Warehouse,
    baseline: str | None = None,
    files_per_step: int = FILES_PER_STEP,
) -> None:
    """Process each new or changed file as a separate run, and record it in the file runs table.

    A file without a batch date is scored and reported, but neither logged nor tested for drift.
    """
    file_log = ProcessedFileLog(warehouse, outputs.FILE_RUNS)
    for listing in file_log.steps(landing, files_per_step):
        with scratch_scope(warehouse.spark):
            file_log.record(
                listing,
                _process_files(landing, listing, load_model(), warehouse, baseline),
            )
