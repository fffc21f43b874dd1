"""Operators that sort or join by group return exact results, whether or not they split large groups."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from callsift.operators.ordered import exact_percentile, with_running_totals
from callsift.operators.sampling import sample_per_day, with_holdout_flag
from callsift.operators.skew import find_hot_keys, salted_join
from callsift.session import MAX_GROUP_ROWS_KEY
from tests.builders import DAY_1, DAY_2, make_df
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals(spark, any_group_size, descending):
    rng = random.Random(4)
    groups = {
        "wide": [rng.gauss(0, 1e6) for _ in range(60)],
        "narrow": [1 + k * 1e-12 for k in range(40)],
        "one": [0.0],
    }
    rows, expected = [], []
    for key, values in groups.items():
        values, amounts = sorted(values, reverse=descending), [
            rng.randrange(5) for _ in values
        ]
        for value, amount, previous, running_total in zip(
            values, amounts, [None, *values], accumulate(amounts)
        ):
            rows.append((key, value, amount))
            expected.append((key, value, amount, previous, running_total, sum(amounts)))
    counts = make_df(spark, rows, "key string, value double, amount bigint")
    assert_same_rows(
        with_running_totals(counts, ["key"], "value", ["amount"], descending), expected
    )


@pytest.mark.parametrize("fraction", [0.0, 0.75, 1.0])
def test_exact_percentile_matches_numpy_interpolation(spark, any_group_size, fraction):
    rng = random.Random(5)
    groups = {
        size: [(rng.randrange(4), rng.uniform(-5, 5)) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 50)
    }
    df = make_df(
        spark,
        [(size, *pair) for size, pairs in groups.items() for pair in pairs],
        "size int, a int, b double",
    )
    expected = [
        (size, *np.quantile(pairs, fraction, axis=0).tolist())
        for size, pairs in groups.items()
    ]
    assert_same_rows(exact_percentile(df, ["size"], ["a", "b"], fraction), expected)


def test_salted_join_spreads_hot_key_and_preserves_all_rows(spark, configure):
    configure(MAX_GROUP_ROWS_KEY, 500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    facts = spark.range(6000).withColumn("key", F.least("id", F.lit(3000)))
    lookup = spark.range(0, 3001, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    joined = salted_join(facts, lookup, ["key"], find_hot_keys(facts, ["key"]), "left")
    assert_same_rows(joined, facts.join(lookup, "key", "left"))
    assert (
        max(
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1500
    )


@pytest.fixture
def population(spark):
    return make_df(
        spark,
        [(DAY_1, n) for n in range(4000)] + [(DAY_2, n) for n in range(7)],
        "call_date date, n bigint",
    )


def test_daily_sample_is_uniform_and_has_exact_size(population):
    sample = sample_per_day(population, ["n"], size=400).collect()
    large_day, small_day = (
        [row for row in sample if row.call_date == day] for day in (DAY_1, DAY_2)
    )
    assert (
        sorted(row.draw_no for row in large_day) == list(range(1, 401))
        and len({row.n for row in large_day}) == 400
    )
    assert sorted(row.n for row in small_day) == list(range(7))
    assert {(row.call_date, row.day_rows) for row in sample} == {
        (DAY_1, 4000),
        (DAY_2, 7),
    }
    assert all(
        70 < count < 130
        for count in Counter(row.n // 1000 for row in large_day).values()
    )


def test_daily_sample_depends_on_seed_but_not_on_partitioning_or_other_days(population):
    is_day_1 = F.col("call_date") == DAY_1
    sample = sample_per_day(population, ["n"], size=50).filter(is_day_1).collect()
    assert_same_rows(
        sample_per_day(population.filter(is_day_1).repartition(5), ["n"], size=50),
        sample,
    )
    assert_same_rows(
        sample_per_day(population, ["n"], size=4000)
        .filter(is_day_1)
        .filter("draw_no <= 50"),
        sample,
    )
    assert set(
        sample_per_day(population, ["n"], size=50, seed=7).filter(is_day_1).collect()
    ) != set(sample)


@pytest.mark.parametrize(("numbers", "held_out"), [(15, 3), (16, 4)])
def test_holdout_splits_by_msisdn_and_takes_twenty_percent_rounded_up(
    spark, any_group_size, numbers, held_out
):
    rows = with_holdout_flag(
        make_df(spark, [(n,) for n in range(numbers)] * 3, "msisdn bigint")
    ).collect()
    assert len(rows) == 3 * numbers and len(set(rows)) == numbers
    assert sum(row.held_out for row in set(rows)) == held_out
