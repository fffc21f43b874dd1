"""DuckDB SQL for the investigation queries."""

from callsift.queries.features_sql import CALLER_DAY_FEATURES, STITCHED_CALLS
from callsift.queries.intake_sql import ACTIVITY_LEGS, TIMED_LEGS, VALID_REPORTS

REVIEW_QUEUE = f"""
    WITH reports AS MATERIALIZED ({VALID_REPORTS}), newest AS (
        FROM prediction_log QUALIFY log_id = max(log_id) OVER (PARTITION BY msisdn, activity_date)
    )
    SELECT activity_date,
        row_number() OVER (PARTITION BY activity_date ORDER BY fraud_probability DESC, msisdn)::INT AS place,
        msisdn, fraud_probability, model_version,
        EXISTS (FROM reports WHERE reports.msisdn = newest.msisdn AND report_date > activity_date) AS reported_later
    FROM newest
    WHERE is_fraud AND NOT EXISTS (FROM reports WHERE reports.msisdn = newest.msisdn AND report_date <= activity_date)
    QUALIFY place <= 10"""

FLAG_STREAKS = """
    WITH days AS (
        SELECT msisdn, activity_date, max(fraud_probability) AS peak,
            lag(activity_date) OVER (PARTITION BY msisdn ORDER BY activity_date) IS DISTINCT FROM activity_date - 1
                AS opens
        FROM prediction_log WHERE is_fraud GROUP BY msisdn, activity_date
    )
    SELECT msisdn, min(activity_date) AS first_date, max(activity_date) AS last_date, streak_no,
        count(*)::INT AS streak_days, max(peak) AS peak_probability
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY msisdn ORDER BY activity_date)::INT AS streak_no FROM days)
    GROUP BY msisdn, streak_no"""

DETECTION_LEAD_TIME = f"""
    SELECT msisdn, first_reported, min(activity_date) FILTER (is_fraud) AS first_flagged,
        (first_reported - first_flagged)::INT AS lead_days, count(DISTINCT activity_date) AS days_scored,
        CASE WHEN days_scored = 0 THEN 'unscored' WHEN lead_days IS NULL THEN 'missed' WHEN lead_days > 0 THEN 'early'
            WHEN lead_days = 0 THEN 'same_day' ELSE 'late' END AS outcome
    FROM (SELECT msisdn, min(report_date) AS first_reported FROM ({VALID_REPORTS}) GROUP BY msisdn)
    LEFT JOIN prediction_log USING (msisdn) GROUP BY msisdn, first_reported"""

FRAUD_EXPOSURE = f"""
    SELECT msisdn, first_reported, first_flagged, count(DISTINCT call_date) AS active_days,
        coalesce(sum(duration) FILTER (first_flagged IS NULL OR call_date <= first_flagged), 0) AS undetected_seconds,
        coalesce(sum(duration) FILTER (call_date > first_flagged), 0) AS avoidable_seconds
    FROM ({DETECTION_LEAD_TIME}) LEFT JOIN ({ACTIVITY_LEGS}) ON callingmsisdn = msisdn GROUP BY ALL"""

OVERLAPPING_CALLS = f"""
    WITH ticks AS (
        SELECT callingmsisdn AS msisdn, calledmsisdn, call_date,
            started_at + to_seconds(unnest(
                range(if(datetimeofcall LIKE '%:%:%', 0, 59), floor(least(duration, 86400))::INT)
            )) AS tick
        FROM ({TIMED_LEGS}) WHERE isfinite(duration) AND duration >= 1
    ), seconds AS (
        SELECT msisdn, call_date, count(DISTINCT calledmsisdn) AS lines
        FROM ticks WHERE msisdn IS NOT NULL AND tick::DATE = call_date GROUP BY msisdn, call_date, tick
    )
    SELECT msisdn, call_date, max(lines) AS peak_lines, count(*) AS overlap_seconds
    FROM seconds WHERE lines > 1 GROUP BY ALL"""

SIMBOX_SCREEN = f"""
    WITH cells AS (
        SELECT DISTINCT callingmsisdn AS msisdn, call_date, globalcellid FROM ({STITCHED_CALLS})
        WHERE globalcellid IS NOT NULL
    )
    SELECT msisdn, call_date, call_count_1day, outgoing_duration_1day, recipient_uniqueness_ratio,
        device_diversity_1day, globalcellid,
        EXISTS (FROM ({VALID_REPORTS}) AS report WHERE report.msisdn = features.msisdn AND report_date = call_date)
            AS reported
    FROM ({CALLER_DAY_FEATURES}) AS features JOIN cells USING (msisdn, call_date)
    WHERE received_duration_percent_within_dataset = 0 AND recipient_uniqueness_ratio > 0.9::DOUBLE
        AND cell_diversity_1day = 1 AND high_activity_flag = 1"""

CELL_HOTSPOTS = f"""
    SELECT globalcellid, count(*) AS legs, count(DISTINCT callingmsisdn) AS callers,
        count(*) FILTER (flagged) AS flagged_legs,
        count(DISTINCT callingmsisdn) FILTER (flagged) AS flagged_callers,
        count(DISTINCT imei) FILTER (flagged) AS flagged_handsets,
        sum(duration) FILTER (flagged) AS flagged_seconds, flagged_legs / legs AS flagged_share
    FROM (
        SELECT *, EXISTS (FROM prediction_log WHERE is_fraud AND msisdn = callingmsisdn AND activity_date = call_date)
            AS flagged
        FROM ({ACTIVITY_LEGS})
    ) GROUP BY globalcellid HAVING flagged_legs > 0"""

HANDSET_RINGS = """
    WITH RECURSIVE used AS MATERIALIZED (
        SELECT DISTINCT callingmsisdn AS msisdn, imei FROM call_legs
        WHERE callingmsisdn IS NOT NULL AND NOT regexp_full_match(imei, '0*')
    ), reach AS (
        SELECT msisdn, msisdn AS origin FROM used
        UNION
        SELECT other.msisdn, origin
        FROM reach JOIN used USING (msisdn) JOIN used AS other USING (imei) WHERE origin < other.msisdn
    ), members AS (
        SELECT msisdn, min(origin) AS ring_id,
            coalesce(msisdn IN (SELECT msisdn FROM suspect_reports), false) AS reported
        FROM reach GROUP BY msisdn
    ), rings AS (
        SELECT ring_id, count(DISTINCT msisdn) AS ring_size, count(DISTINCT imei) AS ring_handsets,
            count(DISTINCT msisdn) FILTER (reported) AS ring_reported
        FROM members JOIN used USING (msisdn) GROUP BY ring_id
    )
    SELECT msisdn, ring_id, ring_size, ring_handsets, reported, ring_reported FROM members JOIN rings USING (ring_id)
    WHERE ring_size > 1"""

SUSPICION_RANK = """
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT unnest([callingmsisdn, calledmsisdn]) AS msisdn, unnest([calledmsisdn, callingmsisdn]) AS other
        FROM call_legs WHERE callingmsisdn <> calledmsisdn
    ), numbers AS MATERIALIZED (
        SELECT *, if(reported, 1 / count(*) FILTER (reported) OVER (), 0) AS seed
        FROM (
            SELECT msisdn, count(*) AS neighbours,
                coalesce(msisdn IN (SELECT msisdn FROM suspect_reports), false) AS reported
            FROM links GROUP BY msisdn
        )
    ), scores AS (
        SELECT 0 AS step, msisdn, neighbours, reported, seed AS suspicion FROM numbers
        UNION ALL
        SELECT step + 1, target.msisdn, target.neighbours, target.reported,
            0.15 * seed + 0.85 * sum(suspicion / scores.neighbours)
        FROM scores JOIN links USING (msisdn) JOIN numbers AS target ON target.msisdn = other
        WHERE step < 10 GROUP BY step, target.msisdn, target.neighbours, target.reported, seed
    )
    SELECT msisdn, neighbours, reported, suspicion FROM scores WHERE step = 10"""
