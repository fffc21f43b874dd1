"""Predefined corpus queries that run each operator with its production settings on a directory of tables.

The tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding)
and ``pages`` (page_id, url).
"""

import logging
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import packing, sharding
from callsift.llm.decontamination import find_leaks
from callsift.llm.impact_search import quantize_vector, top_inner_products
from callsift.llm.language import fit_language_model, identify_language
from callsift.llm.licenses import scan_licenses
from callsift.llm.pseudonyms import pseudonymize
from callsift.llm.repeats import SENTENCE, remove_duplicate_spans
from callsift.llm.simhash import group_near_duplicates
from callsift.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from callsift.sources.tables import get_table_path

log = logging.getLogger(__name__)

SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

PSEUDONYM_SECRET_CONF = "spark.callsift.pseudonymSecret"
# Placeholder key for trying out the queries. It is public and provides no protection.
_DEMO_KEY = "trial key"

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(tables_dir, name))


def get_pseudonym_key(spark: SparkSession) -> str:
    if key := spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        return key
    log.warning(
        "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_SECRET_CONF
    )
    return _DEMO_KEY


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of token ids and checksum each. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.tokenize_and_split(docs, tokenizer_path, END_OF_DOCUMENT).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight balanced shards, keeping identical texts in the same shard."""
    metrics_df = sharding.add_shard_metrics(
        read(spark, tables_dir, "documents").select("doc_id", "text")
    )
    manifest = metrics_df.withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    ).drop("text")
    return sharding.assign_shards(manifest, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate lines and sentences across the corpus, returning each cleaned document and its removed spans.

    Whole lines are mostly boilerplate or copies, so ``passage_chars`` separately counts text removed within a line.
    """

    def total_span_length(spans: Column) -> Column:
        return F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )

    deduped_df = remove_duplicate_spans(
        read(spark, tables_dir, "documents").select("doc_id", "text")
    )
    passages = F.filter("removed", lambda span: span["kind"] == SENTENCE)
    return deduped_df.withColumns(
        {
            "removed_chars": total_span_length(F.col("removed")),
            "passage_chars": total_span_length(passages),
        }
    )


def top_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten neighbours of every hundredth embedding by fixed-point inner product, excluding itself."""
    vectors = read(spark, tables_dir, "embeddings").select(
        "vec_id", quantize_vector(F.col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return the position of each piece."""
    pieces = tokenize_with_checksums(read(spark, tables_dir, "documents")).drop("ids")
    return packing.pack_pieces(pieces).select(*PIECE_COLUMNS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, with the matching span and the number of changed words."""
    return find_leaks(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the matching passages."""
    return scan_licenses(read(spark, tables_dir, "documents")).select(
        "doc_id", "license", "dice", "licenses"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with 20% of the documents held out."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read(spark, tables_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key in ``spark.callsift.pseudonymSecret``."""
    pseudonymized_df = pseudonymize(
        read(spark, tables_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized_df.select(
        "doc_id", "text", F.size("pii_kinds").alias("pii_count"), "pii_kinds"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return apply_url_rules(
        read(spark, tables_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read(spark, tables_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
