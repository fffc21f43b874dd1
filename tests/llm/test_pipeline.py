import os
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from callsift.llm import queries
from callsift.llm.simhash import fingerprint
from callsift.sources.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    preserves_input_columns,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 25)
# Synthetic email address.
EMAIL_ADDRESS = "someone@example.org"
CLEAN_DOCS = [
    (n, generate_text(n, 80, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 10)
]
LONG_TEXT = generate_text("long", 30_000)
EDGE_CASE_DOCS = [
    (100, None, "aa"),
    (101, "", None),
    (102, "1234 !!!", "bb"),
    (103, CLEAN_DOCS[0][1].upper(), "aa"),
    (104, LONG_TEXT, "aa"),
    (105, f"{LONG_TEXT} kalo", "aa"),
    (106, f"{generate_text(106, 40)} {BENCHMARK_ITEM} {generate_text(-106, 40)}", "aa"),
    (107, f"{generate_text(107, 80)} {EMAIL_ADDRESS}", None),
    (None, generate_text("no id", 80), "aa"),
    CLEAN_DOCS[1],
]


def write_tables(spark, tables_dir, rows):
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    with_conflicting_columns(
        docs_df, "length", "fingerprint", "pii_kinds"
    ).write.parquet(f"{tables_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN_DOCS + EDGE_CASE_DOCS
    )


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, tables):
    docs_df = queries.read(spark, tables, "documents")
    columns = docs_df.columns
    remaining_ids = {row[0] for row in CLEAN_DOCS + EDGE_CASE_DOCS}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, tables))
        rows = docs_df.collect()
        assert docs_df.columns == columns and preserves_input_columns(rows)
        dropped_by_stage.append(remaining_ids - {row.doc_id for row in rows})
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{100, 101, 102}, {103, 105}, {106}, set()] and len(
        rows
    ) == len(remaining_ids)


def test_packed_tokens_decode_to_retained_documents(spark, tables):
    tokens_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, tables).orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }

    pseudonymized_text = texts.pop(107)
    assert (
        pseudonymized_text.startswith(generate_text(107, 80))
        and "@" in pseudonymized_text
        and EMAIL_ADDRESS not in pseudonymized_text
    )
    assert texts == {doc_id: text for doc_id, text, _ in CLEAN_DOCS} | {
        104: LONG_TEXT,
        None: generate_text("no id", 80),
    }


def test_cli_writes_full_length_sequences(spark, tables, tmp_path):
    corpus_pipeline.main(["--tables", tables, "--output", str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert {len(row.ids) for row in sequences} == {4 * 2048}
    assert (
        len({doc_id for row in sequences for doc_id in row.doc_ids})
        == len(CLEAN_DOCS) + 3
    )


def test_supports_string_document_and_item_ids(spark, tables, tmp_path):
    for table_name, id_col in ("documents", "doc_id"), ("benchmark", "item_id"):
        string_id_df = queries.read(spark, tables, table_name).withColumn(
            id_col, F.concat(F.lit("urn:"), id_col)
        )
        string_id_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    leaks_df = queries.benchmark_leaks(spark, str(tmp_path)).select("doc_id", "item_id")
    assert leaks_df.collect() == [("urn:106", "urn:1")]
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    }
    assert retained_ids == {
        None,
        "urn:104",
        "urn:107",
        *(f"urn:{doc_id}" for doc_id, _, _ in CLEAN_DOCS),
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('some words'))"
    pickled_func = cloudpickle.dumps(fingerprint)
    stdout = subprocess.check_output(
        [sys.executable, "-E", "-c", script], input=pickled_func, cwd=tmp_path
    )
    assert int(stdout) == fingerprint("some words")
