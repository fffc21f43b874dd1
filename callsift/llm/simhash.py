"""Near-duplicate detection for documents, based on the Hamming distance between SimHash fingerprints.

Distinct fingerprints are split into tiles that share a popcount. Two tiles are compared exhaustively (XOR and
popcount) unless their popcounts differ by more than the radius. Each comparison emits a spanning forest instead of
every matching pair, so its output for a large cluster of near-duplicates is bounded by the size of the cluster.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.llm.arrays import iter_texts
from callsift.llm.columns import document_key, unique_column_name
from callsift.operators.graph import connected_components
from callsift.operators.skew import find_hot_keys, salted_join
from callsift.session import get_max_group_rows, get_shuffle_partitions
from callsift.sources.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_COMPARISON_BATCH_SIZE = 1 << 16
_TILES_PER_ZONE = 32
_LINKS_SCHEMA = "node bigint, root bigint"


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed 64-bit integer: the bitwise majority of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle is treated as a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_votes = np.zeros(_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each pair of nodes in place, leaving every node pointing to the smallest node in its component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _forest_to_batch(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> pa.RecordBatch:
    """Compare two tiles and return a spanning forest of the fingerprint pairs within the Hamming radius."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    batch_rows = max(_COMPARISON_BATCH_SIZE // len(right), 1)
    for start in range(0, len(left), batch_rows):
        distances = np.bitwise_count(left[start : start + batch_rows, None] ^ right)
        if distances.min() <= radius:
            row, column = np.divmod(np.flatnonzero(distances <= radius), len(right))
            _union_components(
                roots, node_indices[start + row], node_indices[len(left) + column]
            )
    return _forest_to_batch(nodes, roots)


def _merge_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, node_indices = np.unique(
            np.concatenate([edges["node"], edges["root"]]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        _union_components(roots, *np.split(node_indices, 2))
        yield _forest_to_batch(nodes, roots)


def _assign_zones(num_tiles: float, radius: int) -> Column:
    """Return a fingerprint's zones (blocking keys). Tiles are only compared within a zone.

    Small inputs use a single zone. For larger ones an all-pairs comparison would be quadratic in the corpus size,
    so zones are the values of radius + 1 disjoint bit bands. By the pigeonhole principle, two fingerprints within
    the radius agree on at least one band, so they always share a zone.
    """
    num_bands = radius + 1
    width = min(
        math.ceil(math.log2(max(num_tiles / _TILES_PER_ZONE, 1))),
        _BITS // num_bands,
        32,
    )
    if 1 << width <= num_bands:
        return F.array(F.lit(0))
    mask = (1 << width) - 1
    values = (
        F.shiftrightunsigned("fingerprint", band * width).bitwiseAND(mask)
        for band in range(num_bands)
    )
    return F.array(*(value * num_bands + band for band, value in enumerate(values)))


def tile_pairs(distinct_df: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return the candidate tile pairs (``left``, ``right``) whose popcounts differ by at most the radius."""
    zone = F.explode(_assign_zones(distinct_df.count() / tile_rows, radius))
    bucketed = distinct_df.select(
        "fingerprint", zone.alias("zone"), F.bit_count("fingerprint").alias("ones")
    )
    tile_counts = materialize(
        bucketed.groupBy("zone", "ones").agg(
            F.ceil(F.count("*") / tile_rows).alias("tiles")
        )
    )
    tile_keys = ["zone", "ones", "tile"]
    tiles = materialize(
        salted_join(
            bucketed, tile_counts, tile_keys[:2], find_hot_keys(bucketed, tile_keys[:2])
        )
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
        .groupBy(*tile_keys)
        .agg(F.collect_list("fingerprint").alias("right"))
    )

    # Pair each tile with itself, later tiles of the same popcount, and all tiles of the next ``radius`` popcounts.
    left_tiles = tiles.select(
        "zone",
        F.col("right").alias("left"),
        F.col("tile").alias("own_tile"),
        F.posexplode(F.sequence("ones", F.col("ones") + radius)).alias("gap", "ones"),
    )
    right_tile_ids = F.sequence(
        F.when(F.col("gap") == 0, F.col("own_tile")).otherwise(0), F.col("tiles") - 1
    )
    candidates = left_tiles.join(tile_counts, tile_keys[:2]).withColumn(
        "tile", F.explode(right_tile_ids)
    )
    # Pairs are small but CPU-intensive, so repartition explicitly to stop Spark from coalescing partitions by size.
    return (
        candidates.join(tiles, tile_keys)
        .select("left", "right")
        .repartition(get_shuffle_partitions(distinct_df.sparkSession))
    )


def link_fingerprints(
    distinct_df: DataFrame, radius: int = HAMMING_RADIUS, tile_rows: int = 8192
) -> DataFrame:
    """Map each ``fingerprint`` that has a near-duplicate to ``root``, the smallest in its connected component."""
    if not 0 <= radius < _BITS:
        raise ValueError(f"the radius must be 0 to {_BITS - 1} bits")

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )

    edges = materialize(
        tile_pairs(distinct_df, radius, tile_rows).mapInArrow(
            compare_batches, _LINKS_SCHEMA
        )
    )
    # Merging as many edges as fit in a task avoids most of the distributed connected-components iterations.
    num_partitions = math.ceil(
        max(edges.count(), 1) / get_max_group_rows(distinct_df.sparkSession)
    )
    merged = edges.repartition(num_partitions, "node").mapInArrow(
        _merge_forests, _LINKS_SCHEMA
    )
    return connected_components(merged, "node", "root").toDF("fingerprint", "root")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in iter_texts(texts)], pa.int64()
        )

    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), document_key().alias("key")
    )
    return materialize(
        docs.select(
            sort_key.alias("rank"), fingerprint_udf("text").alias("fingerprint")
        )
    )


def _find_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the key of the first document in its cluster."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    )
    linked = materialize(
        distinct_df.join(
            link_fingerprints(distinct_df.select("fingerprint"), radius), "fingerprint"
        )
    )
    min_ranks = linked.groupBy("root").agg(F.min("rank").alias("first"))
    clustered = salted_join(
        linked.drop("rank"), min_ranks, ["root"], find_hot_keys(linked, ["root"])
    )
    representative = F.coalesce("first", "rank")["key"]
    return distinct_df.join(clustered, "fingerprint", "left").select(
        "fingerprint", representative.alias("leader")
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match if they differ in at most ``radius`` bits. Null and empty texts have fingerprint 0, which is
    matched like any other, and long texts are not truncated. Duplicate rows are preserved. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Empty input returns an empty result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    # With both sides materialized, Spark can also split skewed groups of duplicates that are too small to be salted.
    representatives = materialize(_find_representatives(fingerprints, radius))
    clustered = salted_join(
        fingerprints,
        representatives,
        ["fingerprint"],
        find_hot_keys(fingerprints, ["fingerprint"]),
    )
    return clustered.select(
        "rank.key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` cluster, preserving all columns.

    Ties on id are broken by the hash of the text. If the text is also identical, an arbitrary row is kept.
    """
    key_col = unique_column_name(docs, "document")
    row_num_col = unique_column_name(docs, "place")
    # Cast the join key to string on both sides so the window and the join share one shuffle of the documents.
    join_key = F.col("leader").cast("string").alias(key_col)
    representatives = (
        _find_representatives(_compute_fingerprints(docs, shingle_words), radius)
        .select(join_key)
        .distinct()
    )
    keyed = docs.withColumn(key_col, document_key().cast("string"))
    deduplicated = keyed.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    ).filter(F.col(row_num_col) == 1)
    return deduplicated.join(materialize(representatives), key_col, "left_semi").drop(
        key_col, row_num_col
    )
