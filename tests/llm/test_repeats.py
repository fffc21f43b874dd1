import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callsift.llm import queries
from callsift.llm.repeats import DedupUnits, remove_duplicate_spans
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    make_documents,
    preserves_input_columns,
    generate_text,
    with_conflicting_columns,
)

LINE = "One two three, four five six."


def collect_cleaned_texts(docs_df, *args, **kwargs):
    return {
        row.doc_id: row.text
        for row in remove_duplicate_spans(docs_df, *args, **kwargs).collect()
    }


def test_line_dedup_matches_sequential_reference(spark):
    rng = random.Random(1)
    line_pool = [generate_text(n, 1 + n % 9) for n in range(60)] + ["", "  "]
    texts = [
        "\n".join(
            rng.choice([str, str.upper])(rng.choice(line_pool)) for _ in range(n % 7)
        )
        for n in range(80)
    ]
    line_counts = Counter(
        tuple(line.lower().split()) for text in texts for line in text.splitlines()
    )
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        lines, is_duplicate = text.splitlines(keepends=True), []
        non_blank_lines = [
            (line_index, tuple(line.lower().split()))
            for line_index, line in enumerate(lines)
            if line.strip()
        ]
        for _, words in non_blank_lines:
            is_duplicate.append(words in seen)
            seen.add(words)
        for n, (line_index, words) in enumerate(non_blank_lines):
            is_isolated = (
                len(non_blank_lines) > 1
                and sum(is_duplicate[max(n - 1, 0) : n + 2]) == 1
            )
            if is_duplicate[n] and not (
                len(words) < 3 and line_counts[words] < 5 and is_isolated
            ):
                lines[line_index] = ""
        expected[doc_id] = "".join(lines)
    assert (
        collect_cleaned_texts(
            make_documents(spark, enumerate(texts)),
            DedupUnits(sentences=False, min_words=3),
        )
        == expected
    )


@pytest.mark.parametrize("footer", ["Back to top", "Share", "* * *"])
def test_keeps_only_first_occurrence_of_frequent_short_line(spark, footer):
    texts = {n: f"{generate_text(n, 9)}\n{footer}" for n in range(5)}
    assert collect_cleaned_texts(make_documents(spark, texts.items())) == {
        n: f"{generate_text(n, 9)}\n" for n in texts
    } | {0: texts[0]}


def test_keeps_rare_short_line_despite_duplicate_rows(spark):
    texts = {n: f"{generate_text(n, 9)}\nThank you" for n in range(4)}
    assert collect_cleaned_texts(make_documents(spark, [*texts.items()] * 3)) == texts


def test_removes_rare_short_lines_when_consecutive_or_entire_document(spark):
    menu = "Home\nOur shop\n\nContact us\n"
    docs_df = make_documents(
        spark,
        [(1, menu), (2, f"Mine\n{menu}Also mine"), (3, "Not found"), (4, "Not found")],
    )
    assert collect_cleaned_texts(docs_df) == {
        1: menu,
        2: "Mine\n\nAlso mine",
        3: "Not found",
        4: "",
    }


def test_plan_applies_partial_window_group_limit_before_shuffle(spark):
    assert re.search(
        "dense_rank.*, 5, Partial",
        get_physical_plan(remove_duplicate_spans(make_documents(spark, [(1, LINE)]))),
    )


def test_removed_spans_are_offsets_into_original_text(spark):
    text = f"😀 first\n{LINE.upper()}\none  two three four five six\nlast\n{LINE}"
    row = (
        remove_duplicate_spans(make_documents(spark, [(1, LINE), (2, text)]))
        .filter("doc_id = 2")
        .first()
    )
    assert row.text == "😀 first\nlast\n"
    removed_texts = [text[span.start : span.end] for span in row.removed]
    assert removed_texts == [f"{LINE.upper()}\none  two three four five six\n", LINE]


def test_sentence_dedup_removes_passage_within_line(spark):
    passage = (
        f"{generate_text(1, 20)}. {generate_text(2, 20)}! {generate_text(3, 20)}. "
    )
    docs_df = make_documents(
        spark, [(1, f"Start. {passage}End."), (2, f"Other. {passage}Rest.\nNext")]
    )
    assert collect_cleaned_texts(docs_df) == {
        1: f"Start. {passage}End.",
        2: "Other. Rest.\nNext",
    }
    assert remove_duplicate_spans(docs_df).filter("doc_id = 2").first().removed == [
        (7, 7 + len(passage), "sentence")
    ]
    assert (
        collect_cleaned_texts(docs_df, DedupUnits(sentences=False))[2]
        == f"Other. {passage}Rest.\nNext"
    )


# These sentences are synthetic test data.
@pytest.mark.parametrize(
    "sentence", ["今天的天气很好，我们一起去公园散步。", "きょうはコーヒーをのみます。"]
)
def test_counts_each_character_as_a_word_in_unspaced_scripts(spark, sentence):
    docs_df = make_documents(
        spark, [(1, f"好的。{sentence}甲"), (2, f"好的。{sentence}乙"), (3, sentence)]
    )
    assert collect_cleaned_texts(docs_df) == {
        1: f"好的。{sentence}甲",
        2: "好的。乙",
        3: "",
    }


def test_paragraph_dedup_ignores_line_wrapping(spark):
    docs_df = make_documents(
        spark, [(1, "a b c\nd e f\n\nmine"), (2, "yours\n \na b\nc d e f")]
    )
    assert collect_cleaned_texts(docs_df, DedupUnits("paragraph")) == {
        1: "a b c\nd e f\n\nmine",
        2: "yours\n \n",
    }


def test_keeps_occurrence_with_lowest_rank_nulls_last(spark):
    rows = [(1, LINE, None), (2, LINE, 9), (3, LINE, 5), (4, LINE, 5)]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, day int")
    assert collect_cleaned_texts(docs_df, rank=F.col("day")) == {
        1: "",
        2: "",
        3: LINE,
        4: "",
    }


def test_handles_edge_cases_and_column_name_conflicts(spark):
    long_text = f"{LINE}\n" * 40_000
    docs_df = make_documents(
        spark, [(1, None), (2, ""), (None, LINE), (3, LINE), (3, LINE), (4, long_text)]
    )
    rows = (
        remove_duplicate_spans(
            with_conflicting_columns(docs_df, "removed", "digest", "unit")
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed) for row in rows] == [
        ("", [(0, len(LINE), "line")]),
        (None, []),
        ("", []),
        (LINE, []),
        (LINE, []),
        ("", [(0, len(long_text), "line")]),
    ]
    assert preserves_input_columns(rows)
    assert remove_duplicate_spans(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        DedupUnits("page")


def test_removes_only_previously_seen_text_from_sample_corpus(spark, small_tables):
    original_texts = dict(
        queries.read(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = sorted(queries.repeated_lines(spark, small_tables).collect())
    assert [row.doc_id for row in rows] == sorted(original_texts) and any(
        row.removed for row in rows
    )

    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    seen_text = ""
    for row in rows:
        text = original_texts[row.doc_id]
        assert len(row.text) + row.removed_chars == len(text)
        for start, end, _ in row.removed:
            preceding_text = f"{seen_text} {normalize(text[: end - 1])}"
            assert all(
                normalize(sentence) in preceding_text
                for sentence in re.split(r"[.!?\n]", text[start:end])
            )
        seen_text += f" {normalize(text)}"
