"""DuckDB reference SQL for the feature queries."""

from callsift.queries.intake_sql import (
    ACTIVITY_LEGS,
    CLEAN_LEGS,
    TIMED_LEGS,
    VALID_RECORDS,
    clean_legs_sql,
)
from callsift.schemas import ACTIVITY_COLUMNS, MODEL_FEATURES


def stitch_calls_sql(legs: str, extra_key: str = "") -> str:
    """Build SQL that merges timestamped legs into calls. ``extra_key`` is empty or a column with a trailing comma."""
    group_keys = f"{extra_key} callingmsisdn, calledmsisdn, call_date"
    return f"""
        WITH usable AS (
            SELECT {group_keys}, started_at, CASE WHEN isfinite(duration) THEN duration END AS seconds,
                nullif(globalcellid, '') AS cell, nullif(imei, '') AS handset, nullif(callingpartyimsi, '') AS sim
            FROM ({legs}) WHERE callingmsisdn IS NOT NULL AND calledmsisdn IS NOT NULL AND started_at IS NOT NULL
        ), ordered AS (
            SELECT *, row_number() OVER legs AS place,
                (epoch(started_at) - epoch(lag(started_at) OVER legs) = lag(seconds) OVER legs) IS NOT TRUE AS opens
            FROM usable WINDOW legs AS (PARTITION BY {group_keys} ORDER BY started_at, seconds, cell, handset, sim)
        ), numbered AS (
            SELECT *, sum(opens::INT) OVER (PARTITION BY {group_keys} ORDER BY place)::BIGINT AS call_no FROM ordered
        )
        SELECT {group_keys}, call_no, min(started_at) AS started_at, coalesce(sum(seconds), 0) AS duration,
            count(*) AS legs,
            any_value(cell ORDER BY place) AS globalcellid, any_value(handset ORDER BY place) AS imei,
            any_value(sim ORDER BY place) AS callingpartyimsi
        FROM numbered GROUP BY {group_keys}, call_no"""


_FEATURE_EXPRESSIONS = """
    talk AS outgoing_duration_1day, average AS avg_call_duration_1day, n AS call_count_1day,
    longest AS max_call_duration_1day, u AS unique_recipients_1day, c AS cell_diversity_1day,
    handsets AS device_diversity_1day, s AS short_calls_1day, h AS active_hours_1day,
    u / (n + 1e-5) AS recipient_uniqueness_ratio, s / (n + 1e-5) * 100 AS short_call_percent,
    n / (h + 1e-5) AS calls_per_active_hour,
    rd AS received_duration_within_dataset_1day, rn AS received_calls_within_dataset_1day,
    if(talk + rd > 0, rd / (talk + rd) * 100, 0) AS received_duration_percent_within_dataset,
    if(n + rn > 0, rn / (n + rn) * 100, 0) AS received_calls_percent_within_dataset,
    n / (u + 1) AS call_to_unique_ratio, (talk + rd) / (n + 1) AS duration_to_calls_ratio,
    c / (n + 1) AS cell_diversity, rd * talk AS received_outgoing_interaction, flag::INT AS high_activity_flag"""


def leg_features_sql(legs: str, extra_key: str = "", peer_day: str = "") -> str:
    partition_clause = f"PARTITION BY {peer_day}" if peer_day else ""
    return f"""
        WITH calls AS MATERIALIZED ({stitch_calls_sql(legs, extra_key)}), made AS (
            SELECT {extra_key} callingmsisdn AS msisdn, call_date, sum(duration) AS talk, avg(duration) AS average,
                count(*) AS n, max(duration) AS longest, count(DISTINCT calledmsisdn) AS u,
                count(DISTINCT globalcellid) AS c, count(DISTINCT imei) AS handsets,
                count(*) FILTER (duration <= 15) AS s, count(DISTINCT hour(started_at)) AS h
            FROM calls GROUP BY ALL
        ), received AS (
            SELECT {extra_key} calledmsisdn AS msisdn, call_date, sum(duration) AS seconds_in, count(*) AS calls_in
            FROM calls GROUP BY ALL
        ), totals AS (
            SELECT *, coalesce(seconds_in, 0) AS rd, coalesce(calls_in, 0) AS rn,
                n > quantile_cont(n, 0.75) OVER ({partition_clause}) AND talk > quantile_cont(talk, 0.75) OVER ({partition_clause}) AS flag
            FROM made LEFT JOIN received USING ({extra_key} msisdn, call_date)
        )
        SELECT {extra_key} msisdn, call_date, {_FEATURE_EXPRESSIONS} FROM totals"""


def record_features_sql(
    records: str, keys: str, default_avg_duration: str = "0"
) -> str:
    return f"""
        SELECT {keys}, {_FEATURE_EXPRESSIONS}
        FROM (
            SELECT {keys}, coalesce(outgoing_duration, 0) AS talk, coalesce(total_calls, 0) AS n,
                coalesce(avg_call_duration, {default_avg_duration}) AS average, coalesce(max_call_duration, 0) AS longest,
                coalesce(unique_recipients, 0) AS u, coalesce(unique_cell_ids, 0) AS c,
                coalesce(imei_count, 0) AS handsets,
                coalesce(short_call_count, 0) AS s, coalesce(active_hours, 1) AS h,
                coalesce(received_duration, 0) AS rd,
                coalesce(received_calls, 0) AS rn, coalesce(high_activity_flag, 0) AS flag
            FROM ({records})
        )"""


def unpivot_features_sql(source: str, keys: str = "") -> str:
    """Build SQL that unpivots features to one row per finite value. ``keys`` is empty or ends with a comma."""
    values = ", ".join(f"{name}::DOUBLE" for name in MODEL_FEATURES)
    return f"""
        SELECT * FROM (SELECT {keys} unnest({list(MODEL_FEATURES)}) AS feature, unnest([{values}]) AS value
            FROM ({source}))
        WHERE isfinite(value)"""


STITCHED_CALLS = stitch_calls_sql(TIMED_LEGS)
CALLER_DAY_FEATURES = leg_features_sql(TIMED_LEGS)
TRAINING_FEATURES = leg_features_sql(CLEAN_LEGS)
DAILY_FILE_FEATURES = leg_features_sql(TIMED_LEGS, "batch_date,", "batch_date")
RECORD_FEATURES = record_features_sql(
    VALID_RECORDS, "record_id, msisdn, activity_date", "if(n > 0, talk / n, 0)"
)

CALL_GAPS = f"""
    SELECT callingmsisdn, call_date, row_number() OVER timeline AS leg_no, calledmsisdn, started_at, duration,
        coalesce(date_diff('second', lag(started_at) OVER timeline, started_at), 0) AS gap_seconds,
        hour(started_at)::INT AS call_hour, duration <= 15 AS is_short_call, call_hour NOT BETWEEN 6 AND 21 AS is_night
    FROM ({ACTIVITY_LEGS})
    WINDOW timeline AS (PARTITION BY callingmsisdn, call_date ORDER BY started_at, calledmsisdn, duration)"""

ACTIVITY_FEATURES = f"""
    WITH legs AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY callingmsisdn, date_trunc('hour', started_at)) AS in_hour
        FROM ({ACTIVITY_LEGS})
    ), made AS (
        SELECT callingmsisdn AS msisdn, call_date, sum(duration) AS talk, count(*) AS n,
            count(DISTINCT calledmsisdn) AS u,
            count(DISTINCT globalcellid) AS c, count(*) FILTER (duration <= 15) AS s, max(in_hour) AS peak,
            count(*) FILTER (hour(started_at) NOT BETWEEN 6 AND 21) AS night,
            date_diff('second', min(started_at), max(started_at)) AS span
        FROM legs GROUP BY ALL
    ), received AS (
        SELECT calledmsisdn AS msisdn, call_date, sum(duration) AS inc, count(DISTINCT imei) AS handsets FROM legs
        GROUP BY ALL
    ), totals AS (
        SELECT msisdn, call_date, coalesce(COLUMNS(* EXCLUDE (msisdn, call_date)), 0)
        FROM made FULL JOIN received USING (msisdn, call_date)
    )
    SELECT msisdn, call_date, talk AS outgoing_duration_1day, n AS total_calls_1day, u AS unique_recipients_1day,
        c AS unique_cell_ids_1day, s AS short_call_count_1day, if(n > 0, night / n, 0) AS night_call_ratio_1day,
        if(n > 0, span / n, 0) AS avg_call_gap_seconds_1day, inc AS incoming_duration_1day, handsets AS imei_count_1day,
        if(talk + inc > 0, talk / (talk + inc) * 100, 0) AS outgoing_pct_1day,
        if(n > 0, s / n, 0) AS short_call_ratio_1day,
        if(n > 0, peak / n, 0) AS call_burst_ratio_1day, n / (u + 1) AS call_to_unique_ratio,
        if(n > 0, (talk + inc) / n, 0) AS duration_per_call, c / (n + 1) AS cell_id_density
    FROM totals"""

REPAIRED_FEATURE_STORE = f"""
    WITH on_time AS MATERIALIZED ({clean_legs_sql(ACTIVITY_COLUMNS, f"FROM ({TIMED_LEGS}) WHERE call_date >= batch_date")}),
    added AS (
        SELECT msisdn, call_date, count(*) AS added_legs
        FROM (
            SELECT unnest(list_distinct([callingmsisdn, calledmsisdn])) AS msisdn, call_date
            FROM (({ACTIVITY_LEGS}) EXCEPT FROM on_time)
        ) GROUP BY ALL
    ), earlier AS (
        SELECT DISTINCT unnest([callingmsisdn, calledmsisdn]) AS msisdn, call_date, true AS existed FROM on_time
    )
    SELECT store.*, coalesce(added_legs, 0) AS added_legs,
        CASE WHEN existed IS NULL THEN 'inserted' WHEN added_legs > 0 THEN 'updated'
            ELSE 'unchanged' END AS merge_action
    FROM ({ACTIVITY_FEATURES}) AS store LEFT JOIN added USING (msisdn, call_date)
    LEFT JOIN earlier USING (msisdn, call_date)"""

VOLUME_BY_PERIOD = f"""
    SELECT unnest([call_date::VARCHAR, 'all']) AS period, n, talk
    FROM (SELECT call_date, count(*) AS n, sum(duration) AS talk FROM ({STITCHED_CALLS})
        GROUP BY callingmsisdn, call_date)"""

HIGH_ACTIVITY_CUTOFFS = f"""
    WITH volume AS MATERIALIZED ({VOLUME_BY_PERIOD}), cutoffs AS (
        SELECT period, quantile_cont(n, 0.75) AS calls_q75, quantile_cont(talk, 0.75) AS duration_q75 FROM volume
        GROUP BY period
    )
    SELECT period, count(*) AS caller_days, calls_q75, duration_q75,
        count(*) FILTER (n > calls_q75 AND talk > duration_q75) AS high_activity,
        count(*) FILTER (
            n > (SELECT calls_q75 FROM cutoffs WHERE period = 'all')
                AND talk > (SELECT duration_q75 FROM cutoffs WHERE period = 'all')
        ) AS high_activity_overall
    FROM volume JOIN cutoffs USING (period) GROUP BY period, calls_q75, duration_q75"""

_SERVED_ON_TIME = f"FROM ({DAILY_FILE_FEATURES}) WHERE call_date = batch_date"
TRAIN_SERVE_SKEW = f"""
    WITH pairs AS (
        SELECT feature, training.value AS trained, serving.value AS served
        FROM ({unpivot_features_sql(TRAINING_FEATURES, "msisdn, call_date,")}) AS training
        JOIN ({unpivot_features_sql(_SERVED_ON_TIME, "msisdn, call_date,")}) AS serving USING (msisdn, call_date, feature)
    )
    SELECT feature, count(trained) AS compared,
        count(*) FILTER (abs(trained - served) > 1e-9 * greatest(1, abs(trained))) AS differing,
        avg(trained) AS mean_training, avg(served) AS mean_serving
    FROM (SELECT unnest({list(MODEL_FEATURES)}) AS feature) LEFT JOIN pairs USING (feature) GROUP BY feature"""

TRAILING_WEEK = f"""
    WITH calls AS MATERIALIZED ({STITCHED_CALLS}),
        days AS (SELECT DISTINCT callingmsisdn AS msisdn, call_date AS today FROM calls)
    SELECT msisdn, today AS call_date, count(DISTINCT calls.call_date) AS active_days_7day, count(*) AS call_count_7day,
        sum(duration) AS outgoing_duration_7day, count(DISTINCT calledmsisdn) AS unique_recipients_7day,
        count(DISTINCT globalcellid) AS cell_diversity_7day, count(DISTINCT imei) AS device_diversity_7day,
        count(DISTINCT calledmsisdn) - count(DISTINCT calledmsisdn) FILTER (calls.call_date < today)
            AS new_recipients_1day
    FROM days JOIN calls ON callingmsisdn = msisdn AND calls.call_date BETWEEN today - 6 AND today
    GROUP BY msisdn, today"""
