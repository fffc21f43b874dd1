import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from callsift.llm import queries
from callsift.llm.sharding import (
    assign_shards,
    add_shard_metrics,
    place_groups,
    write_shards,
)
from tests.llm.corpus import (
    make_documents,
    preserves_input_columns,
    generate_text,
    with_conflicting_columns,
)


def get_sorted_totals(rows, column):
    totals_by_shard = Counter()
    for row in rows:
        totals_by_shard[row.shard] += row[column] if column else 1
    return sorted(totals_by_shard.values())


def assert_gapless_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigns_group_to_shard_least_loaded_in_its_dominant_dimension():
    shard_loads = np.array([[10.0, 90, 10], [10, 10, 90]])
    total_load = np.array([200.0, 200, 200])
    assert place_groups(np.array([[1.0, 9, 1]]), shard_loads, total_load).tolist() == [
        1
    ]
    assert place_groups(np.array([[1.0, 1, 9]]), shard_loads, total_load).tolist() == [
        0
    ]


@given(
    st.lists(
        st.tuples(st.integers(1, 1000), st.integers(0, 300), st.integers(1, 50)),
        min_size=1,
        max_size=60,
    )
)
def test_shard_size_is_at_most_mean_plus_largest_group(groups):
    group_loads = np.array(groups, float)
    shard_sizes = np.bincount(
        place_groups(group_loads, np.zeros((4, 3)), group_loads.sum(axis=0)),
        group_loads[:, 0],
        4,
    )
    assert shard_sizes.max() <= shard_sizes.mean() + group_loads[:, 0].max()


def test_sample_corpus_shards_are_balanced_by_size_tokens_and_rows(
    spark, medium_tables
):
    rows = queries.balanced_shards(spark, medium_tables).collect()
    texts = dict(
        queries.read(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {(row.doc_id, row.size, row.text_crc32) for row in rows} == expected and len(
        rows
    ) == len(texts)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    for column, max_ratio in (("size", 1.005), ("tokens", 1.02), (None, 1.15)):
        shard_loads = get_sorted_totals(rows, column)
        assert len(shard_loads) == 8 and shard_loads[-1] <= max_ratio * shard_loads[0]
    assert_gapless_slots(rows)


def test_hot_key_is_not_split_and_shards_stay_balanced_across_partitions(spark):
    docs_df = make_documents(
        spark,
        [
            (n, "copy" if n % 3 == 0 else generate_text(n, 1 + n % 40))
            for n in range(3000)
        ],
    )
    rows = assign_shards(add_shard_metrics(docs_df), 3).collect()
    assert len({row.shard for row in rows if row.text == "copy"}) == 1
    assert (
        get_sorted_totals(rows, "size")[-1]
        <= 1.005 * get_sorted_totals(rows, "size")[0]
    )
    assert_gapless_slots(rows)
    assert sorted(rows) == sorted(
        assign_shards(add_shard_metrics(docs_df.repartition(5)), 3).collect()
    )


def test_oversized_group_does_not_skew_other_shards(spark):
    docs_df = make_documents(
        spark,
        [
            (0, "long " * 200_000),
            *((n, generate_text(n, 1 + n % 40)) for n in range(1, 600)),
        ],
    )
    *other_sizes, largest_size = get_sorted_totals(
        assign_shards(add_shard_metrics(docs_df).drop("text"), 4).collect(), "size"
    )
    assert largest_size == 1_000_001 and other_sizes[-1] <= 1.01 * other_sizes[0]


def test_handles_edge_cases_and_column_name_conflicts(spark):
    docs_df = make_documents(
        spark, [(1, None), (2, ""), (None, "é"), (3, "same"), (3, "same")]
    )
    rows = assign_shards(
        add_shard_metrics(
            with_conflicting_columns(docs_df, "size", "shard", "rows", "identity")
        ),
        8,
    ).collect()
    assert sorted((row.size, row.tokens) for row in rows) == [
        (1, 0),
        (1, 0),
        (3, 1),
        (5, 1),
        (5, 1),
    ]
    assert preserves_input_columns(rows)
    assert_gapless_slots(rows)
    assert assign_shards(add_shard_metrics(make_documents(spark, [])), 8).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(add_shard_metrics(docs_df), 0)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        add_shard_metrics(
            make_documents(spark, [(n, generate_text(n, 5)) for n in range(40)])
        ),
        2,
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=8)
    assert [
        row.slot
        for row in spark.read.parquet(f"{tmp_path}/shards/shard=1/part=1").collect()
    ] == [*range(8, 16)]
    assert (
        spark.read.parquet(f"{tmp_path}/shards").select("text").distinct().count() == 40
    )
