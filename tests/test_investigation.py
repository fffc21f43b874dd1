import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from callsift.operators import audit, cases, graph, labels
from callsift.operators.features import daily_file_features
from callsift.plans.scoring import audit_log
from callsift.session import MAX_GROUP_ROWS_KEY
from callsift.sources import outputs
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    CALL_COUNT_MODEL,
    EXAMPLE_LEGS,
    make_df,
    make_leg,
    prediction,
    table,
)
from tests.comparison import assert_same_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(8)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = (
        [(n, n + 1) for n in range(100)]
        + list(zip(shuffled, shuffled[1:]))
        + [(599, n) for n in range(500, 599)]
    )
    edges += [tuple(rng.sample(range(-200, -1), 2)) for _ in range(120)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    actual = graph.connected_components(
        make_df(spark, edges * 2 + [(7000, 7000), (1, None)], "a bigint, b bigint"),
        "a",
        "b",
    )
    assert_same_rows(
        actual, [(node, min(members)) for node, members in component_by_node.items()]
    )


def test_handset_rings_ignore_placeholder_imeis(spark, any_group_size):
    callers_by_imei = {
        "A": [1, 2, 3],
        "B": [3, 4],
        "C": [4],
        "000": [4, 5],
        "": [5, 6],
        None: [6, 1],
        "D": [7, None],
    }
    legs = [
        make_leg(caller, 9, None, None, imei=imei)
        for imei, callers in callers_by_imei.items()
        for caller in callers
    ]
    rings = graph.find_handset_rings(
        table(spark, "call_legs", legs * 2),
        table(spark, "suspect_reports", [(2, "never", "a")] * 2),
    )
    assert_same_rows(
        rings, [(number, 1, 4, 3, number == 2, 1) for number in (1, 2, 3, 4)]
    )


@pytest.mark.parametrize(
    ("reported", "expected"), [(1, [0.15, 0.85, 0.0]), (9, [0.0, 0.0, 0.0])]
)
def test_suspicion_rank_after_one_iteration(spark, reported, expected):
    legs = [
        make_leg(caller, callee, None, None)
        for caller, callee in [(1, 2), (2, 1), (3, 2), (3, 3), (9, 9), (9, None)]
    ]
    ranks = graph.compute_suspicion_rank(
        table(spark, "call_legs", legs),
        table(spark, "suspect_reports", [(reported, None, "a")]),
        1,
    )
    assert_same_rows(
        ranks.select("msisdn", "neighbours", "suspicion"),
        zip([1, 2, 3], [1, 2, 1], expected),
    )


def test_unflagged_or_unscored_day_ends_streak(spark):
    scores = [(0, 0.6), (1, 0.9), (1, 0.1), (2, 0.1), (3, 0.7), (5, 0.8)]
    log = [
        prediction(n, 1, DAY_1 + timedelta(days=offset), score)
        for n, (offset, score) in enumerate(scores)
    ]
    streaks = cases.flag_streaks(table(spark, "prediction_log", log)).select(
        "streak_no", "streak_days", "peak_probability"
    )
    assert_same_rows(streaks, [(1, 2, 0.9), (2, 1, 0.7), (3, 1, 0.8)])


def test_overlaps_require_distinct_callees_and_are_clipped_at_midnight(spark):
    legs = [make_leg(1, 2, "10:00:00", 60)] * 3 + [
        make_leg(1, 2, "10:00:10", 5),
        make_leg(1, 3, "10:00:50", 20.9),
    ]
    legs += [
        make_leg(1, 4, "10:00:55", 1),
        make_leg(1, 5, "10:01:10", 9),
        make_leg(1, 6, "10:00:30", float("inf")),
    ]
    legs += [
        make_leg(7, 2, "23:59:00", 1e300),
        make_leg(7, 3, "23:59:58", 60),
        make_leg(8, 2, "10:00:00", 5),
    ]
    assert_same_rows(
        cases.overlapping_calls(table(spark, "call_legs", legs)),
        [(1, DAY_1, 3, 10), (7, DAY_1, 2, 2)],
    )


def test_minute_precision_timestamps_count_only_guaranteed_overlap(spark):
    sequential_legs = [make_leg(1, callee, f"{DAY_1} 10:00", 20) for callee in (2, 3)]
    concurrent_legs = [
        make_leg(5, 2, f" {DAY_1} 10:00", 100),
        make_leg(5, 3, "10:00:30", 60),
    ]
    legs = table(spark, "call_legs", sequential_legs + concurrent_legs)
    assert_same_rows(cases.overlapping_calls(legs), [(5, DAY_1, 2, 31)])


def test_caller_filter_spreads_hot_key_across_partitions_without_aqe_or_broadcast(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MAX_GROUP_ROWS_KEY, 1000)
    legs = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS callingmsisdn", "id AS calledmsisdn"
    )
    partition_counts = (
        labels.filter_legs_by_caller(legs, spark.range(30_000).toDF("msisdn"))
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 30_000 and max(sizes) < 1.6 * sum(sizes) / len(sizes)


def test_caller_day_is_stale_if_file_arrived_on_or_after_last_prediction(
    spark, warehouse
):
    legs = [make_leg(caller, 9, "10:00:00", 5) for caller in (1, 2, 3, 4)] + [
        make_leg(2, 9, "11:00:00", 5, batch_date=DAY_2)
    ]
    midnight = datetime(2025, 7, 2, tzinfo=timezone.utc)
    log = [
        prediction(n, n, DAY_1, 0.1, predicted_at=None if n == 3 else midnight)
        for n in (1, 2, 3, 9)
    ]
    log.append(prediction(10, 1, DAY_3, 0.1))
    audited = audit_log(
        table(spark, "call_legs", legs), table(spark, "prediction_log", log), warehouse
    )
    assert_same_rows(
        audited.select("msisdn", "legs", "unseen_legs", "status"),
        [
            (1, 1, 0, "current"),
            (2, 2, 1, "stale"),
            (3, 1, 1, "stale"),
            (4, 1, 1, "unscored"),
            (9, 0, 0, "no_calls"),
        ],
    )
    assert_same_rows(
        warehouse.read(outputs.RESCORING_LIST).select("msisdn"), [(2,), (3,), (4,)]
    )
    audit_log(
        table(spark, "call_legs", legs[:1]),
        table(spark, "prediction_log", log),
        warehouse,
    )
    assert warehouse.read(outputs.RESCORING_LIST).isEmpty()


def test_explain_flags_ranks_top_contributing_feature_first(spark):
    features = daily_file_features(table(spark, "call_legs", EXAMPLE_LEGS))
    baseline = table(
        spark,
        "baseline_features",
        [{"call_count_1day": n, "cell_diversity": 0.5} for n in (1, 2)],
    )
    explanations = (
        audit.explain_flags(features, CALL_COUNT_MODEL, baseline)
        .orderBy("place")
        .collect()
    )
    assert len(explanations) == 21 and explanations[0][3:] == (
        "call_count_1day",
        5.0,
        1.5,
        0.5,
        0.15,
        1,
    )
    assert [(row.feature, row.probability_if_typical) for row in explanations[1:3]] == [
        ("cell_diversity", 0.5),
        ("active_hours_1day", None),
    ]


def test_fraud_exposure_counts_only_calls_after_first_flagged_day_as_avoidable(spark):
    legs = [
        make_leg(caller, 9, f"{day} 10:00", 10 * day.day)
        for caller in (1, 2, 4)
        for day in (DAY_1, DAY_2, DAY_3)
    ]
    log = table(
        spark,
        "prediction_log",
        [prediction(1, 1, DAY_2, 0.9), prediction(2, 2, DAY_1, 0.1)],
    )
    reports = table(
        spark, "suspect_reports", [(number, str(DAY_3), "a") for number in (1, 1, 2, 3)]
    )
    assert_same_rows(
        cases.fraud_exposure(table(spark, "call_legs", legs * 2), log, reports),
        [
            (1, DAY_3, DAY_2, 3, 30.0, 30.0),
            (2, DAY_3, None, 3, 60.0, 0.0),
            (3, DAY_3, None, 0, 0.0, 0.0),
        ],
    )


def test_review_queue_excludes_already_reported_and_no_longer_flagged_numbers(spark):
    log = [prediction(n, n, DAY_2, 0.9) for n in (1, 2, 3, 4)] + [
        prediction(9, 4, DAY_2, 0.1)
    ]
    reports = table(
        spark,
        "suspect_reports",
        [(1, str(DAY_2), "a"), (1, str(DAY_3), "a"), (2, str(DAY_3), "a")],
    )
    queue = cases.review_queue(table(spark, "prediction_log", log), reports)
    assert_same_rows(
        queue.select("place", "msisdn", "reported_later"), [(1, 2, True), (2, 3, False)]
    )
