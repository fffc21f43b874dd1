"""Queries that score data with the stored models and maintain the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.models.model import LEARNERS, vote_column
from callsift.operators import audit, verdicts
from callsift.operators.days import distinct_days
from callsift.operators.features import CALLS, TALK_TIME, daily_file_features
from callsift.plans import daily, nightly, scoring
from callsift.queries.context import load_active_model, create_scratch_warehouse
from callsift.schemas import VERDICT
from callsift.sources.tables import read_table, get_table_path


def ensemble_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every complete feature snapshot with the active model, including each base learner's probability."""
    snapshots_df = read_table(spark, tables, "feature_snapshots")
    scored_df = scoring.score_snapshots(
        snapshots_df, load_active_model(spark, tables), create_scratch_warehouse(spark)
    )
    vote_columns = map(vote_column, LEARNERS)
    return scored_df.select(
        "snapshot_date",
        CALLS,
        TALK_TIME,
        *vote_columns,
        "fraud_probability",
        "model_version"
    )


def score_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fraud probability and risk tier of every valid pre-aggregated record."""
    records_df = read_table(spark, tables, "usage_records")
    return scoring.score_records(
        records_df, load_active_model(spark, tables), create_scratch_warehouse(spark)
    )


def score_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fraud probability and risk tier of every record in the accepted JSON requests."""
    requests_df = read_table(spark, tables, "api_requests")
    return scoring.process_requests(
        requests_df,
        load_active_model(spark, tables),
        create_scratch_warehouse(spark),
        "all",
    )


def daily_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the scored, flagged and logged caller-day counts and the feature drift status of each daily file."""
    model = load_active_model(spark, tables)
    warehouse = create_scratch_warehouse(spark)
    legs_df = read_table(spark, tables, "call_legs")
    batch_dates = distinct_days(legs_df, "batch_date")
    daily.score_legs(legs_df, batch_dates, model, warehouse)
    return daily.finalize_runs(
        batch_dates, model, warehouse, get_table_path(tables, "baseline_features")
    )


def nightly_activity_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Run the nightly job and return the scores it logs for every number that made or received a call."""
    legs_df = read_table(spark, tables, "call_legs")
    baseline_path = get_table_path(tables, "baseline_features")
    return nightly.run_nightly(
        legs_df,
        baseline_path,
        load_active_model(spark, tables),
        create_scratch_warehouse(spark),
    )


def feeds_to_fraud_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily extract and scoring pipeline on the feeds and return each day's fraud rate and alarm status."""
    legs_df = read_table(spark, tables, "call_legs")
    rates_df = daily.run_daily_pipeline(
        legs_df,
        load_active_model(spark, tables),
        create_scratch_warehouse(spark),
        "all",
    )
    return rates_df.select(
        "call_date",
        "extract_rows",
        "scored",
        "fraud",
        "mean_probability",
        "fraud_rate",
        "in_alarm",
    )


def backfill_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Rescore the full history, day by day, with the active model."""
    return daily.backfill(
        read_table(spark, tables, "call_legs"),
        load_active_model(spark, tables),
        create_scratch_warehouse(spark),
    )


def retier_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the logged predictions whose fraud flag or risk tier would change under the active model's threshold."""
    return verdicts.find_tier_changes(
        read_table(spark, tables, "prediction_log"),
        load_active_model(spark, tables).threshold,
    )


def append_prediction_log(spark: SparkSession, tables: str) -> DataFrame:
    """Append scored records not yet logged for the active model and return the updated prediction log."""
    warehouse = create_scratch_warehouse(spark)
    scoring.import_log(read_table(spark, tables, "prediction_log"), warehouse)
    log_df = scoring.append_to_log(
        read_table(spark, tables, "usage_records"),
        load_active_model(spark, tables),
        warehouse,
    )
    return log_df.select(
        "origin",
        F.coalesce("record_id", "log_id").alias("origin_id"),
        *verdicts.LOG_KEY,
        *VERDICT
    )


def reconcile_prediction_log(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each caller-day has a logged prediction, and whether late-arriving legs have made it stale."""
    legs_df = read_table(spark, tables, "call_legs")
    log_df = read_table(spark, tables, "prediction_log")
    return scoring.audit_log(legs_df, log_df, create_scratch_warehouse(spark))


def explain_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Explain each flag in the daily files by rescoring it with one feature at a time set to its baseline median."""
    features_df = daily_file_features(read_table(spark, tables, "call_legs"))
    return audit.explain_flags(
        features_df,
        load_active_model(spark, tables),
        read_table(spark, tables, "baseline_features"),
    )
