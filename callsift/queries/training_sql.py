"""DuckDB SQL for the training queries that do not fit a model."""

from callsift.queries.features_sql import TRAINING_FEATURES
from callsift.queries.intake_sql import CLEAN_LEGS, TIMED_LEGS, VALID_REPORTS
from callsift.queries.scoring_sql import score_rows_sql

TRAINING_SET = f"""
    SELECT features.*, (report_date IS NOT NULL)::INT AS label,
        if(dense_rank() OVER (ORDER BY call_date) <= floor(count(DISTINCT call_date) OVER () * 0.7::DOUBLE), 'train',
            'test') AS split
    FROM ({TRAINING_FEATURES}) AS features
    LEFT JOIN (SELECT DISTINCT msisdn, report_date FROM ({VALID_REPORTS})) AS reports
        ON reports.msisdn = features.msisdn AND report_date = call_date"""

LABEL_BALANCE = f"""
    SELECT split, min(call_date) AS first_date, max(call_date) AS last_date, count(DISTINCT call_date) AS dates,
        count(*) AS caller_days, sum(label)::BIGINT AS frauds, frauds / caller_days * 100 AS fraud_pct,
        caller_days / nullif(2 * frauds, 0) AS fraud_weight,
        caller_days / nullif(2 * (caller_days - frauds), 0) AS honest_weight
    FROM (SELECT unnest([split, 'all']) AS split, call_date, label FROM ({TRAINING_SET})) GROUP BY split"""

SUSPECT_COVERAGE = f"""
    WITH raw AS MATERIALIZED (FROM ({TIMED_LEGS}) WHERE call_date IS NOT NULL), clean AS MATERIALIZED ({CLEAN_LEGS}),
        counted AS (
        SELECT msisdn, report_date,
            (SELECT count(*) FROM raw WHERE callingmsisdn = msisdn AND call_date = report_date) AS raw_legs,
            (SELECT count(*) FROM clean WHERE callingmsisdn = msisdn AND call_date = report_date) AS clean_legs
        FROM (SELECT DISTINCT msisdn, report_date FROM ({VALID_REPORTS}))
    )
    SELECT *, CASE WHEN clean_legs > 0 THEN 'labelled' WHEN raw_legs > 0 THEN 'cleaned_away'
        WHEN report_date NOT IN (SELECT call_date FROM raw) THEN 'no_calls_that_date'
        WHEN msisdn IN (SELECT callingmsisdn FROM raw) THEN 'other_days_only' ELSE 'unseen' END AS status
    FROM counted"""

_TEST_SCORES = score_rows_sql(
    f"FROM ({TRAINING_SET}) WHERE split = 'test'", "FROM model_artifacts"
)
BACKTEST = f"""
    WITH verdicts AS (
        SELECT model_version, label, fraud_probability, is_fraud,
            arg_max(is_fraud, model_version) OVER (PARTITION BY msisdn, call_date) AS active_verdict
        FROM ({_TEST_SCORES})
    )
    SELECT model_version, coalesce(threshold, 0.5) AS threshold,
        count(*) FILTER (is_fraud AND label = 1) AS tp, count(*) FILTER (is_fraud AND label = 0) AS fp,
        count(*) FILTER (NOT is_fraud AND label = 1) AS fn, count(*) FILTER (NOT is_fraud AND label = 0) AS tn,
        if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) AS f1, avg(fraud_probability) AS mean_probability,
        count(*) FILTER (is_fraud <> active_verdict) AS disagreements
    FROM (SELECT model_version, threshold FROM model_artifacts) LEFT JOIN verdicts USING (model_version)
    GROUP BY model_version, threshold"""

MODEL_STAGES = """
    SELECT model_version, f1, coalesce(f1 >= 0.8::DOUBLE, false) AS promoted,
        CASE WHEN model_version = (SELECT max(model_version) FROM model_artifacts WHERE f1 >= 0.8::DOUBLE)
            THEN 'Production'
            WHEN promoted THEN 'Archived' ELSE 'None' END AS stage,
        model_version = (SELECT max(model_version) FROM model_artifacts) AS is_active,
        coalesce(threshold, 0.5) AS threshold, len(feature_cols)::INT AS feature_count
    FROM model_artifacts"""
