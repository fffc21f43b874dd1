"""Check that every query expressible in SQL returns the same columns and rows as its reference SQL in DuckDB."""

import pytest

from callsift.queries import (
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    investigation,
    investigation_sql,
    scoring,
    scoring_sql,
)
from callsift.session import MAX_GROUP_ROWS_KEY
from tests.comparison import assert_matches_sql, get_physical_plan

REFERENCE_SQL = {
    intake.route_landed_files: intake_sql.FILE_ROUTES,
    intake.clean_call_legs: intake_sql.CLEAN_LEGS,
    intake.feed_quality: intake_sql.FEED_QUALITY,
    intake.validate_requests: intake_sql.REQUEST_VALIDATION_RESULTS,
    intake.validate_records: intake_sql.RECORD_VALIDATION_RESULTS,
    features.stitch_calls: features_sql.STITCHED_CALLS,
    features.call_gaps: features_sql.CALL_GAPS,
    features.model_features: features_sql.CALLER_DAY_FEATURES,
    features.high_activity_cutoffs: features_sql.HIGH_ACTIVITY_CUTOFFS,
    features.record_features: features_sql.RECORD_FEATURES,
    features.train_serve_skew: features_sql.TRAIN_SERVE_SKEW,
    features.trailing_week_activity: features_sql.TRAILING_WEEK,
    features.merge_late_legs: features_sql.REPAIRED_FEATURE_STORE,
    scoring.ensemble_scores: scoring_sql.ENSEMBLE_SCORES,
    scoring.score_records: scoring_sql.RECORD_SCORES,
    scoring.score_requests: scoring_sql.REQUEST_SCORES,
    scoring.daily_run_summary: scoring_sql.DAILY_RUN_SUMMARIES,
    scoring.nightly_activity_scoring: scoring_sql.NIGHTLY_SCORES,
    scoring.feeds_to_fraud_rate: scoring_sql.EXTRACT_FRAUD_RATES,
    scoring.backfill_scores: scoring_sql.BACKFILLED_SCORES,
    scoring.retier_predictions: scoring_sql.CHANGED_TIERS,
    scoring.append_prediction_log: scoring_sql.EXTENDED_LOG,
    scoring.reconcile_prediction_log: scoring_sql.RECONCILED_LOG,
    scoring.explain_flags: scoring_sql.FLAG_EXPLANATIONS,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.pr_curve: evaluation_sql.PR_CURVE,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.score_calibration: evaluation_sql.CALIBRATION,
    dashboard.dashboard_refresh: dashboard_sql.HEADLINE_METRICS,
    dashboard.daily_fraud_rate: dashboard_sql.DAILY_FRAUD_RATE,
    dashboard.tier_breakdown: dashboard_sql.TIER_BREAKDOWN,
    dashboard.probability_histogram: dashboard_sql.PROBABILITY_HISTOGRAM,
    dashboard.top_risk: dashboard_sql.TOP_RISK,
    dashboard.prediction_page: dashboard_sql.PREDICTION_PAGE,
    dashboard.drift_matrix: dashboard_sql.DRIFT_MATRIX,
    dashboard.most_drifted: dashboard_sql.MOST_DRIFTED,
    dashboard.recent_drift: dashboard_sql.RECENT_DRIFT,
    investigation.review_queue: investigation_sql.REVIEW_QUEUE,
    investigation.flag_streaks: investigation_sql.FLAG_STREAKS,
    investigation.detection_lead_time: investigation_sql.DETECTION_LEAD_TIME,
    investigation.fraud_exposure: investigation_sql.FRAUD_EXPOSURE,
    investigation.overlapping_calls: investigation_sql.OVERLAPPING_CALLS,
    investigation.simbox_screen: investigation_sql.SIMBOX_SCREEN,
    investigation.cell_hotspots: investigation_sql.CELL_HOTSPOTS,
    investigation.handset_rings: investigation_sql.HANDSET_RINGS,
    investigation.suspicion_rank: investigation_sql.SUSPICION_RANK,
}

GROUP_SPLITTING_QUERIES = [
    features.call_gaps,
    features.high_activity_cutoffs,
    evaluation.pr_curve,
    investigation.fraud_exposure,
    investigation.cell_hotspots,
    investigation.suspicion_rank,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql_without_cross_joins_or_python_udfs(
    spark, small_tables, query
):
    result = query(spark, small_tables)
    plan = get_physical_plan(result)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    assert_matches_sql(result, REFERENCE_SQL[query], small_tables)


@pytest.mark.parametrize("query", GROUP_SPLITTING_QUERIES)
def test_splitting_large_groups_preserves_results(
    spark, small_tables, configure, query
):
    configure(MAX_GROUP_ROWS_KEY, 10)
    assert_matches_sql(query(spark, small_tables), REFERENCE_SQL[query], small_tables)


@pytest.mark.parametrize("query", [features.call_gaps, intake.validate_requests])
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, small_tables, configure, query
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    configure("spark.sql.ansi.enabled", "false")
    assert_matches_sql(query(spark, small_tables), REFERENCE_SQL[query], small_tables)


def test_stitching_shuffles_once_and_prunes_unused_columns(spark, small_tables):
    plan = get_physical_plan(features.stitch_calls(spark, small_tables))
    assert plan.count(") Exchange") == 1
    assert "causeofterm" not in plan


def test_sampling_reuses_cleaned_legs_exchange_across_passes(spark, small_tables):
    sample_df = intake.daily_sample(spark, small_tables)
    sample_df.collect()
    assert "ReusedExchange" in get_physical_plan(sample_df)


def test_top_risk_pushes_down_lookback_filter_and_avoids_global_sort(
    spark, small_tables
):
    plan = get_physical_plan(dashboard.top_risk(spark, small_tables))
    assert "GreaterThanOrEqual(activity_date,2026-02-26)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
