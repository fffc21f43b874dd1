"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. Its result is materialized
as Parquet. All stages except the last preserve their input columns, regardless of name. Every stage accepts an
empty table, and texts are never truncated.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import queries
from callsift.llm.decontamination import drop_leaks
from callsift.llm.language import fit_language_model, filter_by_language_score
from callsift.llm.packing import build_sequences, pack_pieces
from callsift.llm.pseudonyms import pseudonymize_text
from callsift.llm.resuming import fingerprint_inputs, load_or_compute
from callsift.llm.simhash import drop_near_duplicates
from callsift.session import build_session
from callsift.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents where no language scores above 0.5.

    Null texts and texts without letters are dropped. Rows with a null label are excluded from training but are not
    dropped for that reason. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to one row with the smallest id, even if it is repeated. Null ids sort last."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_leaks(docs, queries.read(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows, text lengths and nulls."""
    return docs.withColumn(
        "text",
        pseudonymize_text(F.col("text"), queries.get_pseudonym_key(spark))["text"],
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with token ``ids`` and positions for ``build_sequences``. Null text counts as empty."""
    return pack_pieces(queries.tokenize_with_checksums(docs)).select(
        *queries.PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``. Their results lie in ``spark.checkpoint.dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like ``run``, but persist each stage's result under ``work`` so that a rerun skips completed stages.

    Changing the input tables or the pseudonym key reruns every stage. Results before the ``pii`` stage contain PII.
    """
    docs, benchmark = (
        queries.read(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    fingerprint = fingerprint_inputs(
        [docs, benchmark], queries.get_pseudonym_key(spark)
    )
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{work}/{fingerprint}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into padded training sequences."
    )
    parser.add_argument(
        "--master", help="such as 'local[*]'; under spark-submit, leave it out"
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the sequences"
    )
    parser.add_argument(
        "--work",
        help="a shared folder that keeps each stage's result, so that a stopped run resumes",
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    packed_df = (
        run_resumable(spark, args.tables, args.work)
        if args.work
        else run(spark, args.tables)
    )
    build_sequences(packed_df, pad_id=queries.END_OF_DOCUMENT).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
