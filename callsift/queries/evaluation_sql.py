"""DuckDB reference SQL for the evaluation queries."""

from callsift.queries.intake_sql import VALID_REPORTS

_LABELLED_PREDICTIONS = f"""
    SELECT model_version, fraud_probability AS score, threshold,
        EXISTS (FROM ({VALID_REPORTS}) AS report WHERE report.msisdn = logged.msisdn AND report_date = activity_date)
            AS positive
    FROM prediction_log AS logged
    QUALIFY log_id = max(log_id) OVER (PARTITION BY msisdn, activity_date, model_version)"""

CLASSIFICATION_METRICS = f"""
    SELECT *, round_even((tp + tn) / (tp + fp + fn + tn), 4) AS accuracy,
        if(tp > 0, round_even(tp / (tp + fp), 4), 0) AS precision_score,
        if(tp > 0, round_even(tp / (tp + fn), 4), 0) AS recall,
        if(tp > 0, round_even(2 * tp / (2 * tp + fp + fn), 4), 0) AS f1
    FROM (
        SELECT model_version, cutoff, count(*) FILTER (flagged AND positive) AS tp,
            count(*) FILTER (flagged AND NOT positive) AS fp,
            count(*) FILTER (NOT flagged AND positive) AS fn, count(*) FILTER (NOT flagged AND NOT positive) AS tn
        FROM (SELECT *, unnest(['half', 'tuned']) AS cutoff, unnest([score >= 0.5, score >= threshold]) AS flagged
            FROM ({_LABELLED_PREDICTIONS}))
        GROUP BY ALL
    )"""

PR_CURVE = f"""
    SELECT DISTINCT model_version, score, count(*) OVER descending AS flagged,
        count(*) FILTER (positive) OVER descending AS true_positives, true_positives / flagged AS precision_score,
        coalesce(true_positives / nullif(count(*) FILTER (positive) OVER (PARTITION BY model_version), 0), 0) AS recall
    FROM ({_LABELLED_PREDICTIONS}) WINDOW descending AS (PARTITION BY model_version ORDER BY score DESC)"""

BEST_THRESHOLD = f"""
    SELECT model_version, score AS best_threshold, flagged, precision_score, recall,
        2 * precision_score * recall / (precision_score + recall + 1e-10) AS f1
    FROM ({PR_CURVE}) QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, score) = 1"""

ROC_AUC = f"""
    SELECT model_version, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
        if(positives = 0, 0, (sum(midrank) FILTER (positive) - positives * (positives + 1) / 2) /
            nullif(positives * negatives, 0)) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY model_version ORDER BY score)
            + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2 AS midrank
        FROM ({_LABELLED_PREDICTIONS})
    ) GROUP BY model_version"""

CALIBRATION = f"""
    SELECT model_version, least(floor(score * 10), 9)::INT AS band, count(*) AS scored,
        count(*) FILTER (positive) AS positives,
        avg(score) AS mean_probability, positives / scored AS observed_rate,
        avg(pow(score - positive::INT, 2)) AS brier_score
    FROM ({_LABELLED_PREDICTIONS}) GROUP BY model_version, band"""
