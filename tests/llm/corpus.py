"""Small synthetic corpora for testing the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "ta", "ro", "shi", "ke"),
    "bb": ("berg", "zel", "ung", "dorf", "ich", "wä", "pf", "en"),
    "cc": ("eau", "qué", "oi", "ette", "çon", "vie", "aux", "è"),
}

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "bucket",
    "document",
    "key",
    "place",
    "prediction",
    "rank",
    "Result",
    "row",
    "salt",
    "score",
    "slice",
    "winners",
)


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, "a.b", *extra_columns)}
    )


def preserves_input_columns(rows: Iterable) -> bool:
    return all(
        row[name] == "mine"
        for row in rows
        for name in ("document", "Result", "place", "bucket", "a.b")
    )
