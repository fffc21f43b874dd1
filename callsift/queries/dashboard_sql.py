"""DuckDB reference SQL for the dashboard panels, over the default lookback window."""

_PREDICTIONS = "(FROM prediction_log WHERE activity_date >= DATE '2026-02-26')"
_DRIFT_CHECKS = "(FROM drift_report WHERE report_date >= DATE '2026-02-26')"

HEADLINE_METRICS = f"""
    SELECT count(*) AS total_scored, count(*) FILTER (is_fraud) AS total_fraud,
        coalesce(avg(is_fraud::INT) * 100, 0) AS fraud_rate_pct,
        coalesce(avg(fraud_probability) FILTER (is_fraud), 0) AS avg_fraud_confidence,
        (SELECT count(DISTINCT report_date) FROM {_DRIFT_CHECKS} WHERE drift_detected) AS drift_days
    FROM {_PREDICTIONS}"""

DAILY_FRAUD_RATE = f"""
    SELECT activity_date, count(*) AS scored, count(*) FILTER (is_fraud) AS fraud, fraud / scored * 100 AS rate
    FROM {_PREDICTIONS} GROUP BY activity_date"""

TIER_BREAKDOWN = f"""
    SELECT risk_tier, count(*) AS scored, scored / (SELECT count(*) FROM {_PREDICTIONS}) AS share
    FROM {_PREDICTIONS} GROUP BY risk_tier"""

PROBABILITY_HISTOGRAM = f"""
    SELECT bin, is_fraud, bin / 40 AS bin_start, (bin + 1) / 40 AS bin_end, count(*) AS scored
    FROM (SELECT least(floor(fraud_probability * 40), 39)::INT AS bin, is_fraud FROM {_PREDICTIONS})
    GROUP BY bin, is_fraud"""

TOP_RISK = f"""
    SELECT row_number() OVER (ORDER BY fraud_probability DESC, msisdn, activity_date, log_id)::INT AS place,
        msisdn, activity_date, fraud_probability, risk_tier,
        printf('%.2f%%', round_even(fraud_probability * 100, 2)) AS probability_text
    FROM {_PREDICTIONS} WHERE is_fraud QUALIFY place <= 10"""

PREDICTION_PAGE = f"""
    SELECT row_number() OVER (ORDER BY activity_date DESC, fraud_probability DESC, msisdn, log_id)::INT AS place,
        activity_date, msisdn, fraud_probability, risk_tier, model_version
    FROM {_PREDICTIONS} WHERE risk_tier IN ('HIGH', 'MEDIUM') QUALIFY place <= 500"""

DRIFT_MATRIX = f"""
    SELECT feature, report_date, coalesce(max(drift_detected::INT), 0) AS drifted
    FROM (
        SELECT feature, unnest((SELECT list(DISTINCT report_date) FROM {_DRIFT_CHECKS})) AS report_date
        FROM (SELECT DISTINCT feature FROM {_DRIFT_CHECKS})
    ) LEFT JOIN {_DRIFT_CHECKS} USING (feature, report_date) GROUP BY ALL"""

MOST_DRIFTED = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, feature)::INT AS place, feature, count(*) AS drifted_rows
    FROM {_DRIFT_CHECKS} WHERE drift_detected GROUP BY feature QUALIFY place <= 8"""

RECENT_DRIFT = f"""
    SELECT row_number() OVER (ORDER BY report_date DESC, feature, report_id)::INT AS place, report_date, feature,
        drift_score
    FROM {_DRIFT_CHECKS} WHERE drift_detected QUALIFY place <= 20"""
