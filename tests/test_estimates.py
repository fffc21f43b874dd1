"""Tests that approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from callsift.operators import sketches
from callsift.queries import drift_sql, estimates, features_sql, intake_sql
from tests.builders import DAY_1, make_leg, table
from tests.comparison import assert_same_rows, connect_duckdb


def run_reference_sql(tables_dir, sql):
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_reach_is_within_five_percent(spark, medium_tables):
    sql = f"""
        SELECT coalesce(call_date::VARCHAR, 'all'), count(*), count(DISTINCT callingmsisdn),
            count(DISTINCT calledmsisdn),
            count(DISTINCT nullif(imei, '')), count(DISTINCT nullif(globalcellid, ''))
        FROM ({intake_sql.TIMED_LEGS}) WHERE call_date IS NOT NULL GROUP BY ROLLUP (call_date)"""
    estimated_rows = sorted(
        estimates.approx_daily_reach(spark, medium_tables).collect()
    )
    for actual, expected in zip(
        estimated_rows, sorted(run_reference_sql(medium_tables, sql)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(actual[2:], expected[2:])
        )


def test_reach_ignores_missing_values_and_deduplicates_across_days(spark):
    legs = [
        make_leg(1, None, "10:00:00", 5, imei=""),
        make_leg(1, 2, "2025-07-02 10:00", 5, imei=None),
        make_leg(3, 4, "never", 5),
    ]
    reach_df = sketches.estimate_reach(
        sketches.build_reach_sketches(table(spark, "call_legs", legs))
    )
    assert_same_rows(
        reach_df,
        [
            ("2025-07-01", 1, 1, 0, 0, 1),
            ("2025-07-02", 1, 1, 1, 0, 1),
            ("all", 2, 1, 1, 0, 1),
        ],
    )


def test_approx_cutoff_rank_error_is_within_half_a_percent(spark, medium_tables):
    sql = f"""
        SELECT period, list(n ORDER BY n), list(talk ORDER BY talk)
        FROM ({features_sql.VOLUME_BY_PERIOD}) GROUP BY period"""
    values_by_period = {
        period: metrics for period, *metrics in run_reference_sql(medium_tables, sql)
    }
    rows = estimates.approx_activity_cutoffs(spark, medium_tables).collect()
    assert len(rows) == 4 * len(values_by_period)
    for period, percentile, size, *cutoffs in rows:
        for cutoff, values in zip(cutoffs, values_by_period[period]):
            assert size == len(values)
            assert bisect_left(values, cutoff) <= (percentile / 100 + 0.005) * size + 1
            assert bisect_right(values, cutoff) >= (percentile / 100 - 0.005) * size - 1


def test_approx_ks_statistic_is_within_tolerance(spark, medium_tables):
    estimated_rows = sorted(
        estimates.approx_feature_drift(spark, medium_tables).collect()
    )
    for actual, expected in zip(
        estimated_rows,
        sorted(run_reference_sql(medium_tables, drift_sql.KOLMOGOROV_SMIRNOV)),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert abs(actual.ks_estimate - expected[4]) <= 0.02


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    caller = (
        F.when(bucket < 3000, -1)
        .when(bucket < 3100, -2)
        .when(bucket < 3179, -3)
        .otherwise(F.col("id"))
    )
    legs_df = spark.range(200_000).select(
        caller.alias("callingmsisdn"),
        F.when(bucket == 0, 5).cast("bigint").alias("calledmsisdn"),
        F.lit("2025-07-01 10:00").alias("datetimeofcall"),
    )
    true_counts = {
        (DAY_1, "made", -1, 200_000): 60_000,
        (DAY_1, "made", -2, 200_000): 2000,
        (DAY_1, "received", 5, 20): 20,
    }
    estimated_counts = {
        (*row[:3], row.day_legs): row.estimated_legs
        for row in sketches.find_heavy_hitters(legs_df).collect()
    }
    assert estimated_counts.keys() == true_counts.keys()
    assert all(
        abs(estimated_counts[key] - count) <= 0.002 * key[-1]
        for key, count in true_counts.items()
    )
