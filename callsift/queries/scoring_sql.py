"""DuckDB SQL for the scoring queries. Decision trees are traversed with a recursive CTE."""

from callsift.queries.drift_sql import feature_drift_sql
from callsift.queries.features_sql import (
    ACTIVITY_FEATURES,
    DAILY_FILE_FEATURES,
    leg_features_sql,
    record_features_sql,
    unpivot_features_sql,
)
from callsift.queries.intake_sql import (
    EXTRACT_LEGS,
    REQUEST_ELEMENTS,
    REQUEST_VALIDATION_RESULTS,
    TIMED_LEGS,
    VALID_RECORDS,
    parse_iso_date_sql,
)
from callsift.schemas import MEASURES, MODEL_FEATURES

ACTIVE_MODEL = "FROM model_artifacts ORDER BY model_version DESC LIMIT 1"
_VERDICT_COLUMNS = "fraud_probability, is_fraud, risk_tier, model_version, threshold"


def _risk_tier_sql(probability: str, threshold: str) -> str:
    return f"""
        CASE WHEN {probability} < {threshold} * 0.6::DOUBLE THEN 'LOW'
            WHEN {probability} < {threshold} THEN 'MEDIUM' ELSE 'HIGH' END"""


def score_rows_sql(rows_sql: str, models_sql: str = ACTIVE_MODEL) -> str:
    """Build SQL that scores each row once per model, adding learner and ensemble probabilities, flag and risk tier."""
    feature_exprs = ", ".join(f"{name}::DOUBLE" for name in MODEL_FEATURES)
    return f"""
        WITH RECURSIVE models AS MATERIALIZED (SELECT *, row_number() OVER () AS model_no FROM ({models_sql})),
        inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id, [{feature_exprs}] AS vector FROM ({rows_sql})),
        trees AS MATERIALIZED (
            SELECT *, (sum(len(tree)) OVER (ORDER BY model_no, tree_no) - len(tree))::INT AS root
            FROM (
                SELECT model_no, feature_cols, unnest(forest || boosted) AS tree,
                    generate_subscripts(forest || boosted, 1) AS tree_no, len(forest) AS forest_size
                FROM models
            )
        ), nodes AS MATERIALIZED (
            SELECT (root + node_no)::INT AS node_id, model_no, tree_no <= forest_size AS in_forest, node.cut, node.leaf,
                list_position(feature_cols, node.feature) AS slot, root + node.lo AS lo, root + node.hi AS hi
            FROM (SELECT *, unnest(tree) AS node, generate_subscripts(tree, 1) - 1 AS node_no FROM trees)
        ), cells AS MATERIALIZED (
            SELECT row_id * 100 + generate_subscripts(vector, 1) AS cell, unnest(vector) AS value FROM inputs
        ), walk AS (
            SELECT row_id, unnest((SELECT list(root) FROM trees)) AS node_id FROM inputs
            UNION ALL
            SELECT row_id, if(value <= cut, lo, hi)
            FROM walk JOIN nodes USING (node_id) JOIN cells ON cell = row_id * 100 + slot
        ), leaves AS MATERIALIZED (
            SELECT row_id, model_no, avg(leaf) FILTER (in_forest) AS p_forest, sum(leaf) FILTER (NOT in_forest) AS boost
            FROM walk JOIN nodes USING (node_id) WHERE slot IS NULL GROUP BY ALL
        )
        SELECT inputs.* EXCLUDE (row_id, vector), p_forest, 1 / (1 + exp(-(boost_start + boost))) AS p_boosted,
            1 / (1 + exp(-(intercept + list_dot_product(weights, vector)))) AS p_logistic,
            (p_forest + p_boosted + p_logistic) / 3 AS fraud_probability, fraud_probability >= cutoff AS is_fraud,
            {_risk_tier_sql("fraud_probability", "cutoff")} AS risk_tier, model_version, cutoff AS threshold
        FROM inputs JOIN leaves USING (row_id)
        JOIN (SELECT * EXCLUDE (forest, boosted, threshold), coalesce(threshold, 0.5) AS cutoff FROM models)
            USING (model_no)"""


def _score_records_sql(records_sql: str, key_columns: str) -> str:
    return f"""
        SELECT {key_columns}, round_even(fraud_probability, 4) AS fraud_probability, is_fraud, risk_tier, model_version,
            threshold
        FROM ({score_rows_sql(record_features_sql(records_sql, key_columns))})"""


_ALL_FINITE = " AND ".join(f"isfinite({name}::DOUBLE)" for name in MODEL_FEATURES)
ENSEMBLE_SCORES = f"""
    SELECT snapshot_date, call_count_1day, outgoing_duration_1day, p_forest, p_boosted, p_logistic, fraud_probability,
        model_version
    FROM ({score_rows_sql(f"FROM feature_snapshots WHERE {_ALL_FINITE}")})"""

RECORD_SCORES = _score_records_sql(VALID_RECORDS, "record_id, msisdn, activity_date")

_ACCEPTED_RECORDS = f"""
    SELECT request_id, record_no, try_cast(element ->> '$.msisdn' AS BIGINT) AS msisdn,
        element ->> '$.date' AS activity_date,
        {", ".join(f"try_cast(element ->> '$.{name}' AS {sql_type}) AS {name}" for name, sql_type in MEASURES.items())}
    FROM ({REQUEST_ELEMENTS})
    WHERE request_id IN (SELECT request_id FROM ({REQUEST_VALIDATION_RESULTS}) WHERE status = 'accepted')"""
REQUEST_SCORES = _score_records_sql(
    _ACCEPTED_RECORDS, "request_id, record_no, msisdn, activity_date"
)

_ACTIVITY_RECORDS = f"""
    SELECT msisdn, call_date, outgoing_duration_1day AS outgoing_duration, total_calls_1day AS total_calls,
        unique_recipients_1day AS unique_recipients, unique_cell_ids_1day AS unique_cell_ids,
        imei_count_1day AS imei_count,
        short_call_count_1day AS short_call_count, incoming_duration_1day AS received_duration, 1 AS active_hours,
        0 AS avg_call_duration, 0 AS max_call_duration, 0 AS received_calls, 0 AS high_activity_flag
    FROM ({ACTIVITY_FEATURES}) WHERE outgoing_duration_1day >= 0 AND incoming_duration_1day >= 0"""
NIGHTLY_SCORES = _score_records_sql(_ACTIVITY_RECORDS, "msisdn, call_date")

DAILY_FILE_SCORES = f"SELECT batch_date, msisdn, call_date, {_VERDICT_COLUMNS} FROM ({score_rows_sql(DAILY_FILE_FEATURES)})"

BACKFILLED_SCORES = f"""
    SELECT msisdn, call_date, high_activity_flag, {_VERDICT_COLUMNS}
    FROM ({score_rows_sql(leg_features_sql(TIMED_LEGS, peer_day="call_date"))})"""

DAILY_RUN_SUMMARIES = f"""
    WITH counts AS (
        SELECT batch_date, count(msisdn) AS scored, count(*) FILTER (is_fraud) AS flagged
        FROM (SELECT DISTINCT batch_date FROM call_legs) LEFT JOIN ({DAILY_FILE_SCORES}) USING (batch_date) GROUP BY ALL
    ), drift AS (
        SELECT snapshot_date AS batch_date, avg(drifted::INT) AS drift_share
        FROM ({feature_drift_sql(f"SELECT *, batch_date AS snapshot_date FROM ({DAILY_FILE_FEATURES})")}) GROUP BY ALL
    )
    SELECT batch_date, scored AS msisdns_scored, flagged AS fraud_flagged,
        if(scored > 0, round_even(flagged / scored * 100, 2), 0) AS fraud_rate_pct,
        (SELECT max(model_version) FROM model_artifacts) AS model_version, scored AS rows_logged,
        coalesce(drift_share >= 0.5, false) AS drift_detected, drift_share
    FROM counts LEFT JOIN drift USING (batch_date)"""

EXTRACT_FRAUD_RATES = f"""
    SELECT call_date, extract_rows, count(*) AS scored, count(*) FILTER (is_fraud) AS fraud,
        avg(fraud_probability) AS mean_probability, fraud / scored AS fraud_rate, fraud_rate > 0.15::DOUBLE AS in_alarm
    FROM ({score_rows_sql(leg_features_sql(EXTRACT_LEGS, peer_day="call_date"))})
    JOIN (SELECT call_date, count(*) AS extract_rows FROM ({EXTRACT_LEGS}) GROUP BY ALL) USING (call_date)
    GROUP BY call_date, extract_rows"""

CHANGED_TIERS = f"""
    SELECT log_id, msisdn, activity_date, fraud_probability, new_threshold, is_fraud AS old_is_fraud,
        fraud_probability >= new_threshold AS new_is_fraud, risk_tier AS old_tier,
        {_risk_tier_sql("fraud_probability", "new_threshold")} AS new_tier
    FROM (SELECT *, (SELECT coalesce(model.threshold, 0.5) FROM ({ACTIVE_MODEL}) AS model) AS new_threshold
        FROM prediction_log)
    WHERE is_fraud <> new_is_fraud OR risk_tier <> new_tier"""

EXTENDED_LOG = f"""
    WITH dated AS (
        SELECT record_id, msisdn, {parse_iso_date_sql("activity_date")} AS activity_date, {_VERDICT_COLUMNS} FROM ({RECORD_SCORES})
    ), candidates AS (
        FROM dated WHERE activity_date IS NOT NULL
        QUALIFY record_id = max(record_id) OVER (PARTITION BY msisdn, activity_date)
    )
    SELECT 'logged' AS origin, log_id AS origin_id, msisdn, activity_date, {_VERDICT_COLUMNS} FROM prediction_log
    UNION ALL
    SELECT 'appended', * FROM candidates ANTI JOIN prediction_log USING (msisdn, activity_date, model_version)"""

RECONCILED_LOG = f"""
    WITH made AS MATERIALIZED (
        SELECT callingmsisdn AS msisdn, call_date AS activity_date, batch_date FROM ({TIMED_LEGS})
        WHERE callingmsisdn IS NOT NULL AND calledmsisdn IS NOT NULL AND call_date IS NOT NULL
    ), logged AS (
        SELECT msisdn, activity_date, count(*) AS log_rows,
            max(make_timestamp(epoch_us(predicted_at))::DATE) AS last_scored
        FROM prediction_log WHERE activity_date IN (SELECT activity_date FROM made) GROUP BY ALL
    )
    SELECT msisdn, activity_date, count(batch_date) AS legs, coalesce(log_rows, 0) AS scorings, last_scored,
        count(batch_date) FILTER (last_scored IS NULL OR batch_date >= last_scored) AS unseen_legs,
        CASE WHEN scorings = 0 THEN 'unscored' WHEN legs = 0 THEN 'no_calls' WHEN unseen_legs > 0 THEN 'stale'
            ELSE 'current' END AS status
    FROM (FROM made FULL JOIN logged USING (msisdn, activity_date))
    GROUP BY msisdn, activity_date, log_rows, last_scored"""

_FLAGGED_ROWS = f"FROM ({score_rows_sql(DAILY_FILE_FEATURES)}) WHERE is_fraud"
_BASELINE_MEDIANS = f"""
    SELECT feature, median(value) AS typical_value FROM ({unpivot_features_sql("FROM baseline_features")}) GROUP BY ALL"""
_MEDIAN_SUBSTITUTIONS = (
    f"coalesce(if(feature = '{name}', typical_value, NULL), {name}) AS {name}"
    for name in MODEL_FEATURES
)
_ABLATION_VARIANTS = f"""
    SELECT batch_date, msisdn, call_date, feature, feature_value, typical_value, fraud_probability AS actual,
        {", ".join(_MEDIAN_SUBSTITUTIONS)}
    FROM (
        SELECT *, unnest({list(MODEL_FEATURES)}) AS feature,
            unnest([{", ".join(MODEL_FEATURES)}]::DOUBLE[]) AS feature_value
        {_FLAGGED_ROWS}
    ) LEFT JOIN ({_BASELINE_MEDIANS}) USING (feature)"""
FLAG_EXPLANATIONS = f"""
    SELECT batch_date, msisdn, call_date, feature, feature_value, typical_value, actual AS fraud_probability,
        CASE WHEN typical_value IS NOT NULL THEN variants.fraud_probability END AS probability_if_typical,
        row_number() OVER (
            PARTITION BY batch_date, msisdn, call_date ORDER BY round(probability_if_typical, 10) NULLS LAST, feature
        )::INT AS place
    FROM ({score_rows_sql(_ABLATION_VARIANTS)}) AS variants"""
