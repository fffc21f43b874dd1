"""DuckDB reference SQL for the drift and monitoring queries."""

from callsift.queries.features_sql import unpivot_features_sql
from callsift.schemas import MODEL_FEATURES, MODEL_METRICS


def _two_sided_p_value_sql(z: str) -> str:
    """Build SQL for the two-sided standard normal p-value, using the midpoint rule on Craig's integral."""
    return f"list_avg([exp(-pow({z} / sin((step + 0.5) * pi() / 40000), 2) / 2) FOR step IN range(20000)])"


def _all_tests_sql(baseline: str, current: str) -> str:
    """Build SQL for all drift test statistics per day and feature. Both inputs must be in long format."""
    return f"""
        WITH expected AS MATERIALIZED ({baseline}), observed AS MATERIALIZED ({current}), sizes AS MATERIALIZED (
            FROM (SELECT feature, count(*) AS n, stddev_pop(value) AS spread FROM expected GROUP BY ALL)
            JOIN (SELECT snapshot_date, feature, count(*) AS m, avg(value) AS mean FROM observed
                GROUP BY ALL) USING (feature)
        ), counts AS (
            SELECT snapshot_date, feature, value, count(*) FILTER (is_baseline) AS a,
                count(*) FILTER (NOT is_baseline) AS b
            FROM (
                SELECT snapshot_date, feature, value, true AS is_baseline FROM expected JOIN sizes USING (feature)
                UNION ALL SELECT snapshot_date, feature, value, false FROM observed
            ) GROUP BY ALL
        ), steps AS (
            SELECT *, a / n AS p, b / m AS q, lead(value) OVER ascending - value AS width,
                abs(sum(a) OVER ascending / n - sum(b) OVER ascending / m) AS gap
            FROM counts JOIN sizes USING (snapshot_date, feature)
            WINDOW ascending AS (PARTITION BY snapshot_date, feature ORDER BY value)
        ), figures AS (
            SELECT snapshot_date, feature, n AS baseline_rows, m AS current_rows, mean, count(*) AS distinct_values,
                coalesce(sum(gap * width), 0) AS distance, distance / greatest(spread, 0.001) AS wasserstein,
                sqrt(greatest(0, sum(
                    coalesce(p * ln(nullif(p, 0) / ((p + q) / 2)), 0) + coalesce(q * ln(nullif(q, 0) / ((p + q) / 2)),
                        0)
                ) / 2)) AS jensen_shannon,
                max(gap) AS ks, ks * sqrt(n * m / (n + m)) AS scaled_ks,
                CASE WHEN min(a) > 0 THEN sum(pow(b - a * m / n, 2) / nullif(a * m / n, 0)) END AS chi_square,
                arg_max(a + b, value) / (n + m) AS pooled,
                if(count(*) = 1, 0, abs(arg_max(p - q, value)) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)))
                    AS z_test
            FROM steps GROUP BY snapshot_date, feature, n, m, mean, spread
        )
        SELECT *,
            if(scaled_ks < 0.01, 1,
                2 * list_sum([pow(-1, k - 1) * exp(-2 * pow(k * scaled_ks, 2)) FOR k IN range(1, 1000)])) AS ks_p,
            coalesce(CASE distinct_values
                WHEN 3 THEN exp(-chi_square / 2)
                WHEN 4 THEN {_two_sided_p_value_sql("sqrt(chi_square)")} + sqrt(2 * chi_square / pi()) * exp(-chi_square / 2)
                WHEN 5 THEN exp(-chi_square / 2) * (1 + chi_square / 2)
            END, 0) AS chi_square_p,
            CASE WHEN distinct_values <= 2 THEN {_two_sided_p_value_sql("z_test")} END AS z_test_p
        FROM figures"""


_BASELINE = unpivot_features_sql("FROM baseline_features")
_COMPARISON_COLUMNS = "snapshot_date, feature, baseline_rows, current_rows"


def feature_drift_sql(snapshots: str) -> str:
    return f"""
        SELECT {_COMPARISON_COLUMNS}, distinct_values,
            CASE WHEN baseline_rows > 1000 THEN if(distinct_values > 5, 'wasserstein', 'jensen_shannon')
                WHEN distinct_values > 5 THEN 'ks' WHEN distinct_values > 2 THEN 'chi_square' ELSE 'z_test' END AS test,
            CASE test WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN jensen_shannon WHEN 'ks' THEN ks
                WHEN 'chi_square' THEN chi_square ELSE z_test END AS statistic,
            CASE test WHEN 'ks' THEN ks_p WHEN 'chi_square' THEN chi_square_p WHEN 'z_test'
                THEN z_test_p END AS p_value,
            if(baseline_rows > 1000, 0.1, 0.05)::DOUBLE AS threshold,
            CASE WHEN baseline_rows > 1000 THEN statistic >= threshold WHEN test = 'ks' THEN p_value <= threshold
                ELSE p_value < threshold END AS drifted
        FROM ({_all_tests_sql(_BASELINE, unpivot_features_sql(snapshots, "snapshot_date,"))})"""


def _alarm_sql(metric_name: str, agg_expr: str, alarm_condition: str) -> str:
    return f"""
        WITH dated AS (SELECT *, make_timestamp(epoch_us(published_at))::DATE AS alarm_date FROM metric_points),
            calendar AS (
            SELECT unnest(generate_series(min(alarm_date), max(alarm_date), INTERVAL 1 DAY))::DATE AS alarm_date
            FROM dated
        )
        SELECT alarm_date, count(metric_value) AS points, {agg_expr}, coalesce({alarm_condition}, false) AS in_alarm
        FROM calendar LEFT JOIN (FROM dated
            WHERE metric_name = '{metric_name}' AND isfinite(metric_value)) USING (alarm_date)
        GROUP BY alarm_date"""


_TESTS = _all_tests_sql(
    _BASELINE, unpivot_features_sql("FROM feature_snapshots", "snapshot_date,")
)

FEATURE_DRIFT = feature_drift_sql("FROM feature_snapshots")
WASSERSTEIN = f"SELECT {_COMPARISON_COLUMNS}, distance, wasserstein AS statistic, statistic >= 0.1 AS drifted FROM ({_TESTS})"
KOLMOGOROV_SMIRNOV = f"SELECT {_COMPARISON_COLUMNS}, ks AS statistic, ks_p AS p_value, ks_p <= 0.05 AS drifted FROM ({_TESTS})"
JENSEN_SHANNON = f"""
    SELECT {_COMPARISON_COLUMNS}, jensen_shannon AS statistic, statistic >= 0.1 AS drifted FROM ({_TESTS})
    WHERE distinct_values <= 5"""
CHI_SQUARE = f"""
    SELECT {_COMPARISON_COLUMNS}, (distinct_values - 1)::INT AS degrees, chi_square AS statistic, chi_square_p AS p_value,
        p_value < 0.05 AS drifted
    FROM ({_TESTS}) WHERE distinct_values BETWEEN 3 AND 5"""
TWO_PROPORTIONS = f"""
    SELECT {_COMPARISON_COLUMNS}, z_test AS statistic, z_test_p AS p_value, p_value < 0.05 AS drifted FROM ({_TESTS})
    WHERE distinct_values <= 2"""

DAILY_VERDICTS = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
        FROM feature_snapshots
    )
    SELECT snapshot_date AS report_date, count(feature)::INT AS features_tested,
        (count(*) FILTER (drifted))::INT AS features_drifted, avg(drifted::INT) AS drift_share,
        coalesce(drift_share >= 0.5, false) AS drift_detected,
        coalesce(list(feature ORDER BY feature) FILTER (drifted), []) AS drifted_columns,
        CASE WHEN features_tested = 0 THEN 'no_data' END AS reason
    FROM calendar LEFT JOIN ({FEATURE_DRIFT}) USING (snapshot_date) GROUP BY snapshot_date"""

_SCORES = """
    SELECT activity_date AS snapshot_date, 'score' AS feature, fraud_probability AS value,
        dense_rank() OVER (ORDER BY activity_date) <= floor(count(DISTINCT activity_date) OVER () * 0.7::DOUBLE)
            AS early
    FROM prediction_log"""
SCORE_DRIFT = f"""
    SELECT snapshot_date AS activity_date, baseline_rows, current_rows, mean AS mean_probability, distance,
        wasserstein AS statistic, statistic >= 0.1 AS drifted
    FROM ({_all_tests_sql(f"SELECT feature, value FROM ({_SCORES}) WHERE early", f"FROM ({_SCORES}) WHERE NOT early")})"""

VERDICTS_WITH_FALLBACK = f"""
    WITH snapshots AS (SELECT snapshot_date AS report_date, count(*) AS features FROM feature_snapshots GROUP BY ALL),
    scorings AS (SELECT activity_date AS report_date, count(*) AS scores FROM prediction_log GROUP BY ALL),
    calendar AS (
        SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date
        FROM (FROM snapshots UNION ALL FROM scorings)
    )
    SELECT report_date, CASE WHEN features > 0 THEN 'features' WHEN scores > 0 THEN 'scores' ELSE 'none' END AS source,
        coalesce(features, scores, 0) AS current_rows, drift_share,
        CASE source WHEN 'scores' THEN statistic END AS score_statistic,
        coalesce(if(source = 'scores', drifted, by_features.drift_detected), false) AS drift_detected,
        CASE WHEN coalesce(drift_share, score_statistic) IS NULL THEN if(source = 'scores', 'no_baseline', 'no_data')
            END AS reason
    FROM calendar LEFT JOIN snapshots USING (report_date) LEFT JOIN scorings USING (report_date)
    LEFT JOIN ({DAILY_VERDICTS}) AS by_features USING (report_date)
    LEFT JOIN ({SCORE_DRIFT}) ON activity_date = report_date"""

FEATURE_PROFILES = f"""
    WITH cells AS (
        SELECT coalesce(snapshot_date::VARCHAR, 'baseline') AS dataset, unnest({list(MODEL_FEATURES)}) AS feature,
            unnest([{", ".join(MODEL_FEATURES)}]::DOUBLE[]) AS cell
        FROM (FROM baseline_features UNION ALL BY NAME FROM feature_snapshots)
    )
    SELECT dataset, feature, count(*) AS total_rows, count(*) - count(value) AS missing_rows,
        count(DISTINCT value) AS distinct_values, avg(value) AS mean_value, stddev_pop(value) AS std_value,
        min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
        quantile_cont(value, 0.75) AS p75, max(value) AS max_value
    FROM (SELECT *, CASE WHEN isfinite(cell) THEN cell END AS value FROM cells) GROUP BY ALL"""

_LOGGED_DAYS = """
    SELECT report_date, list(feature ORDER BY feature) FILTER (drifted) AS names, avg(drifted::INT) AS drift_share
    FROM (SELECT report_date, feature, bool_or(drift_detected IS TRUE) AS drifted FROM drift_report GROUP BY ALL)
    GROUP BY report_date"""
DRIFT_ALERTS = f"""
    SELECT report_date, 'Feature drift detected — ' || report_date AS subject, len(names)::INT AS drifted_count,
        array_to_string(names, ', ') AS drifted_names, drift_share,
        printf('%.1f%%', round_even(drift_share * 100, 1)) AS share_text
    FROM ({_LOGGED_DAYS}) WHERE drift_share >= 0.5"""

DRIFT_ALARM = _alarm_sql(
    "DriftDetected", "sum(metric_value) AS drift_sum", "drift_sum >= 1"
)
FRAUD_RATE_ALARM = _alarm_sql(
    "FraudRate", "avg(metric_value) AS mean_rate", "mean_rate > 0.15::DOUBLE"
)

RUN_METRICS = f"""
    FROM (
        SELECT 'train-' || model_version AS run_name, unnest({list(MODEL_METRICS)}) AS metric,
            make_timestamp(epoch_us(trained_at))::DATE AS run_date, model_version,
            unnest([{", ".join(MODEL_METRICS)}]) AS metric_value
        FROM model_artifacts
        UNION ALL
        SELECT concat_ws('-', 'daily', activity_date, model_version),
            unnest(['msisdns_scored', 'fraud_flagged', 'fraud_rate_pct']),
            activity_date, model_version, unnest([count(*), count(*) FILTER (is_fraud), avg(is_fraud::INT) * 100])
        FROM prediction_log GROUP BY activity_date, model_version
        UNION ALL
        SELECT 'drift-' || report_date, unnest(['drift_share', 'drift_detected']), report_date, NULL,
            unnest([drift_share, (drift_share >= 0.5)::INT])
        FROM ({_LOGGED_DAYS})
    ) WHERE metric_value IS NOT NULL"""
