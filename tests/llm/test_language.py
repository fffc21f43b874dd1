import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from callsift.llm import language, queries
from callsift.llm.language import (
    Landmarks,
    fit_language_model,
    identify_language,
    filter_by_language_score,
    hash_ngrams,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    preserves_input_columns,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(n, 40, lang), lang)
        for lang, count in zip(SYLLABLES, (300, 20, 5))
        for n in range(count)
    ]
    edge_cases = [
        (None, "aa"),
        ("123", "digits"),
        (generate_text(0, 9, "bb"), None),
        *[rows[0]] * 200,
    ]
    return spark.createDataFrame(rows + edge_cases, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(
        with_conflicting_columns(labelled), rows_per_language=30, landmarks=12
    )


def grams(text):
    padded = f" {text} "
    return {
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    } - {" "}


def test_kernel_counts_shared_ngrams_and_folds_into_linear_weights():
    passages = [generate_text(n, 10, lang) for n, lang in enumerate(SYLLABLES)]
    texts = [generate_text(9, 30), "berg ka", "zzz"]
    expected = [
        [
            len(grams(a) & grams(b)) / (len(grams(a)) * len(grams(b))) ** 0.5
            for b in passages
        ]
        for a in texts
    ]
    landmarks = Landmarks(passages, 3)
    coefficients = np.random.default_rng(0).random((3, 2))
    ((presence, _),) = landmarks.presence(texts)
    assert np.allclose(landmarks.kernel(texts), expected, atol=1e-6)
    assert np.allclose(
        presence @ landmarks.fold(coefficients), expected @ coefficients, atol=1e-6
    )


def test_chunked_text_produces_same_ngram_hashes(monkeypatch):
    expected = hash_ngrams(generate_text(1, 200), 4)
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 7)
    assert (
        hash_ngrams(generate_text(1, 200).upper() + " 12!", 4).tolist()
        == expected.tolist()
    )


def test_learns_rare_languages_from_bounded_sample(spark, labelled, model):
    assert model.languages == ("aa", "bb", "cc") and len(model.landmarks.sizes) == 12
    assert dict(
        language._sample_per_language(labelled, 10).groupBy("lang").count().collect()
    ) == {"aa": 10, "bb": 10, "cc": 5}
    held_out = [
        (generate_text(("new", n), 12, lang), lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    rows = identify_language(
        spark.createDataFrame(held_out, "text string, truth string"), model
    ).collect()
    assert all(row.lang_pred == row.truth and 0.5 < row.score <= 1 for row in rows)


def test_predictions_match_with_and_without_weight_folding(model, monkeypatch):
    texts = [None, *(generate_text(n, 3, lang) for n in range(5) for lang in SYLLABLES)]
    languages, scores = zip(*model.predict(texts))
    monkeypatch.setattr(language, "_MOST_FOLDED_WEIGHTS", 0)
    assert list(zip(*model.predict(texts))) == [
        languages,
        pytest.approx(scores, abs=2e-4),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    digit_prefixed_text = "1 " * 1_000_000 + generate_text(1, 50, "cc")
    texts = [
        (None, generate_text(2, 20)),
        (1, None),
        (2, ""),
        (3, "12 ½ _!"),
        (4, "漢字"),
        (5, digit_prefixed_text),
        (5, digit_prefixed_text),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "lang_pred")
    rows = identify_language(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == [
        "aa",
        "und",
        "und",
        "und",
        "aa",
        "cc",
        "cc",
    ]
    assert [row.score for row in rows[1:5]] == [0, 0, 0, 0] and preserves_input_columns(
        rows
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [None, 5, 5]
    assert identify_language(make_documents(spark, []), model).isEmpty()


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, [(1, "words"), (2, "42")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    empty_model = fit_language_model(docs)
    assert (
        identify_language(docs, empty_model).select("lang_pred", "score").collect()
        == [("und", 0.0)] * 2
    )
    assert [
        row.doc_id for row in filter_by_language_score(docs, empty_model).collect()
    ] == [1]


def test_held_out_accuracy_on_sample_corpus(spark, medium_tables):
    labels = dict(
        queries.read(spark, medium_tables, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.document_languages(spark, medium_tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
