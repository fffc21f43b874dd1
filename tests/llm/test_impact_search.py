import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from callsift.llm import queries, queries_sql
from callsift.llm.impact_search import ImpactIndex, quantize_vector, top_inner_products
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        products = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        scores = {
            vec_id: min(max(product, -(2**63)), 2**63 - 1)
            for vec_id, product in products.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def matrix_strategy(max_value):
    return arrays(
        np.int64,
        (70, 5),
        elements=st.integers(-3, 3) | st.integers(-max_value - 1, max_value),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.one_of(matrix_strategy(3), matrix_strategy(10**9), matrix_strategy(2**63 - 1)),
    st.integers(1, 3),
)
def test_shard_search_is_exact_across_int64_range(vectors, k):
    actual = ImpactIndex(np.arange(70), vectors).search(0, vectors[0], k)
    expected = brute_force_top_k(dict(enumerate(vectors.tolist())), [0], k)
    assert actual.tolist() == [[0, vec_id, score] for _, _, vec_id, score in expected]


def test_posting_scan_terminates_early_with_few_candidates():
    vectors = (np.random.default_rng(0).standard_normal((4000, 64)) * 128).astype(
        np.int64
    )
    index = ImpactIndex(np.arange(4000), vectors)
    candidates, postings_read = index.possible_members(
        vectors[0], np.arange(1, 4000), 10
    )
    assert 10 <= len(candidates) <= 160 and postings_read < 0.8 * len(index.postings)


def test_multiple_shards_and_blocks_with_hot_vector_match_brute_force(spark):
    random_vectors = np.random.default_rng(1).integers(-50, 50, (600, 8)).tolist()
    vectors = {
        n: random_vectors[0] if n % 3 == 0 else vector
        for n, vector in enumerate(random_vectors)
    }
    df = spark.createDataFrame(vectors.items(), "vec_id bigint, vector array<bigint>")
    actual = top_inner_products(
        df.filter("vec_id % 20 = 0"), df, k=4, shard_rows=150, block_rows=12
    )
    assert_same_rows(actual, brute_force_top_k(vectors, range(0, 600, 20), 4))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (0, [1.0, -0.5]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [-0.001]),
        (4, [1.0, -0.5]),
        (4, [1.0, -0.5]),
    ]
    valid_rows += [(9, [-1e30]), (10, [2.0**40])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [math.inf]),
        (None, [1.0]),
    ]
    raw_df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, "vec_id int, x array<float>"),
        "shard",
    )
    df = raw_df.withColumn("vector", quantize_vector(F.col("x"), 4))
    vectors = {
        0: [4, -2],
        1: [0, 0],
        2: [],
        3: [-1],
        4: [4, -2],
        9: [-(2**63)],
        10: [2**42],
    }
    assert_same_rows(
        top_inner_products(df, df), brute_force_top_k(vectors, vectors, 10)
    )
    assert (
        top_inner_products(df.limit(0), df).isEmpty()
        and top_inner_products(df, df.limit(0)).isEmpty()
    )


def test_top_neighbours_of_sample_embeddings_match_sql(spark, medium_tables):
    assert_matches_sql(
        queries.top_neighbours(spark, medium_tables),
        queries_sql.TOP_INNER_PRODUCTS,
        medium_tables,
    )
