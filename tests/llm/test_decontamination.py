import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from callsift.llm import queries
from callsift.llm.decontamination import (
    BenchmarkIndex,
    LeakSearchConfig,
    drop_leaks,
    find_leaks,
)
from callsift.llm.edit_lsh import WalkHashes, find_best_match_end
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_documents,
    preserves_input_columns,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = "How many apples does a farmer keep if three of seven are sold?"


def compute_edit_distances(passage, words):
    """Return the minimum edit distance from ``passage`` to a span ending at each position, by dynamic programming."""
    row = [0] * (len(words) + 1)
    for i, passage_word in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != passage_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def corrupt_text(text, num_edits, rng):
    """Deliberately corrupted for the test: words are dropped, replaced or added."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [
                [],
                [generate_text(rng.random(), 1)],
                [generate_text(rng.random(), 1), words[pos]],
            ]
        )
    return " ".join(words)


def make_benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 4), max_size=90),
)
def test_bit_vector_edit_distance_matches_dynamic_programming(passage, words):
    distances = compute_edit_distances(passage, words)
    assert find_best_match_end(passage, words) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_embedding_is_similar_for_shifted_window_but_not_reversed_window():
    window = np.arange(2, 42)
    windows = np.array(
        [window, np.append(np.delete(window, 3), 99), window[::-1]], np.uint32
    )
    original, shifted, reversed_window = (
        WalkHashes.draw(40, 200, np.random.default_rng(0)).embed(windows).T
    )
    assert (windows[0] == windows[1]).mean() < 0.1
    assert (original == shifted).mean() > 0.6 and (
        original == reversed_window
    ).mean() < 0.1


def test_recall_against_brute_force_meets_target():
    rng = random.Random(2)
    items = [generate_text(("item", n), 10 + 3 * n) for n in range(18)]
    injected_ids = [rng.randrange(18) for _ in range(300)]
    texts = []
    for n, item_id in enumerate(injected_ids):
        edits = len(items[item_id].split()) // 5 + rng.choice([-1, 0, 0, 0, 3])
        texts.append(
            f"{generate_text(n, rng.randrange(20))} {corrupt_text(items[item_id], edits, rng)} {generate_text(-n, n % 9)}"
        )
    distances = [
        min(compute_edit_distances(items[item_id].split(), text.split()))
        for item_id, text in zip(injected_ids, texts)
    ]
    expected = {
        (n, item_id, distances[n])
        for n, item_id in enumerate(injected_ids)
        if distances[n] <= len(items[item_id].split()) // 5
    }

    leaks = BenchmarkIndex(enumerate(items), LeakSearchConfig()).leaks(texts)
    actual = {
        (n, item_id, edits)
        for n, text_leaks in enumerate(leaks)
        for item_id, edits, *_ in text_leaks
    }
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 200


def test_ignores_case_and_punctuation_and_reports_exact_span(spark):
    noisy_item = "HOW!! many | apples does a\nfarmer keep, if FOUR of seven are sold"
    text = f"Straße İ 😀 {noisy_item}. More."
    (leak,) = find_leaks(
        make_documents(spark, [(1, text)]), make_benchmark(spark, [(7, BENCHMARK_ITEM)])
    ).collect()
    assert (
        leak.doc_id,
        leak.item_id,
        leak.edits,
        leak.words,
        text[leak.start : leak.end],
    ) == (1, 7, 1, 13, noisy_item)


def test_leaks_do_not_cross_document_boundaries():
    index = BenchmarkIndex([(1, BENCHMARK_ITEM)], LeakSearchConfig())
    assert index.leaks(
        [BENCHMARK_ITEM[:29], None, BENCHMARK_ITEM[29:], "", BENCHMARK_ITEM]
    ) == [[], [], [], [], [(1, 0, 13, 0, len(BENCHMARK_ITEM) - 1)]]


def test_matches_long_items_and_scripts_without_spaces():
    long_item = generate_text("long", 500)
    chinese_item = "这是一个为测试而编造的问题"
    index = BenchmarkIndex([(1, long_item), (2, chinese_item)], LeakSearchConfig())
    excerpt_leaks, chinese_leaks = index.leaks(
        [" ".join(long_item.split()[200:340]), f"前文{chinese_item}后文"]
    )
    assert [leak[:2] for leak in excerpt_leaks] == [(1, 0)] and chinese_leaks == [
        (2, 0, 13, 2, 15)
    ]


def test_splitting_benchmark_into_blocks_finds_same_leaks(spark):
    items = make_benchmark(
        spark, [(n, generate_text(("item", n), 20)) for n in range(12)]
    )
    docs = make_documents(
        spark,
        [
            (n, f"{generate_text(n, 9)} {generate_text(('item', n), 20)}")
            for n in range(20)
        ],
    )
    config = LeakSearchConfig(block_chars=600)
    assert_same_rows(
        find_leaks(docs, items, config).select("doc_id", "item_id"),
        [(n, n) for n in range(12)],
    )
    assert_same_rows(drop_leaks(docs, items, config), docs.filter("doc_id >= 12"))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    items = make_benchmark(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (2, None),
            (3, ""),
            (4, "too short"),
        ],
    )
    texts = [
        (1, None),
        (2, ""),
        (5, "too short"),
        (None, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (4, "word " * 500_000 + BENCHMARK_ITEM),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "item_id", "edits")
    expected = [
        (doc_id, item_id) for doc_id in (None, 3, 3, 4) for item_id in (1, None)
    ]
    assert_same_rows(find_leaks(docs, items).select("doc_id", "item_id"), expected)
    clean_rows = drop_leaks(docs, items).collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        1,
        2,
        5,
    ] and preserves_input_columns(clean_rows)
    assert (
        find_leaks(docs, items.limit(0)).isEmpty()
        and find_leaks(docs.limit(0), items).isEmpty()
    )
    with pytest.raises(ValueError):
        LeakSearchConfig(recall=1)


def test_finds_sample_corpus_leaks_without_shuffle(spark, medium_tables):
    docs, items = (
        queries.read(spark, medium_tables, name).collect()
        for name in ("documents", "benchmark")
    )
    exact_matches = [
        (doc.doc_id, item.item_id, 0)
        for doc in docs
        for item in items
        if item.text.upper() in doc.text.upper()
    ]
    leaks = queries.benchmark_leaks(spark, medium_tables)
    assert exact_matches and "Exchange" not in get_physical_plan(leaks)
    assert_same_rows(leaks.select("doc_id", "item_id", "edits"), exact_matches)
