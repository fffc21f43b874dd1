"""Pack tokenised documents into training sequences with little padding.

``tokenize_and_split`` splits documents into pieces, ``pack_pieces`` assigns each piece a sequence and offset, and
``build_sequences`` concatenates the token ids. Only the histogram of piece lengths is collected to the driver, where
``packing_plan`` turns it into a small placement table.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.arrays import iter_text_chunks
from callsift.llm.numbering import add_group_index
from callsift.llm.packing_plan import PackingPattern, plan_packing
from callsift.llm.tokens import ID_TYPE, Encoder
from callsift.sources.scratch import materialize

WINDOW = 2048

_PIECE_FIELDS = dict.fromkeys(["start", "length", "doc_tokens"], pa.int64()) | {
    "ids": pa.binary()
}
_PLACEMENT_TYPE = pa.struct(
    dict.fromkeys(
        ["length", "first", "last", "together", "sequence", "offset"], pa.int64()
    )
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split only documents longer than the context window.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its
    ``ids`` as little-endian uint32 values. A null or empty text produces only the EOS token. Every row is a separate
    document, even if its id (numeric or string) is null or duplicated. The tokenizer file is read on the driver and
    shipped to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_suffix = np.array([eos_id], ID_TYPE)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            doc_ids = iter(batch["doc_id"].to_pylist())
            piece_type = pa.struct({"doc_id": batch["doc_id"].type} | _PIECE_FIELDS)
            for texts in iter_text_chunks(batch["text"]):
                pieces = []
                for text, doc_id in zip(texts, doc_ids):
                    ids = np.concatenate([encoder.encode(text or ""), eos_suffix])
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        pieces.append(
                            (doc_id, start, len(piece), len(ids), piece.tobytes())
                        )
                yield pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))

    texts = docs.select("doc_id", "text").toDF("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def _build_placement_table(patterns: Iterable[PackingPattern]) -> pa.Table:
    """Map each length's piece indices ``first`` to ``last`` onto sequences, with ``together`` pieces per sequence."""
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for length_counts, repeats in patterns:
        offset = 0
        for length, count in length_counts.items():
            placements.append(
                (
                    length,
                    assigned_counts[length],
                    assigned_counts[length] + count * repeats - 1,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.Table.from_struct_array(pa.array(placements, _PLACEMENT_TYPE))


def pack_pieces(
    pieces: DataFrame, window: int = WINDOW, max_depth: int = 4
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` within that sequence, both contiguous from 0.

    Reads ``doc_id``, ``start`` and ``length``, and passes other columns through. ``max_depth`` is the maximum number
    of pieces in a pattern considered by the least-squares solver. Pieces of equal length are assigned in hash order,
    so the result does not depend on input order. Duplicate pieces are each placed, and empty input returns an empty
    result. A length that is null or outside the window raises an error; ``tokenize_and_split`` never produces one.
    """
    columns = (
        F.struct("*").alias("piece"),
        F.xxhash64("doc_id", "start").alias("identity"),
        "length",
    )
    materialized = materialize(pieces.drop("sequence_id", "offset").select(*columns))
    histogram = {
        length or 0: count
        for length, count in materialized.groupBy("length").count().collect()
    }
    solved_patterns, residual_patterns = plan_packing(histogram, window, max_depth)
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(solved_patterns + residual_patterns)
    )

    relative_index = F.col("number") - F.col("first")
    return (
        add_group_index(materialized, "length", histogram, ["identity"], "number")
        .join(F.broadcast(placements), "length")
        .filter(F.col("number").between(F.col("first"), F.col("last")))
        .select(
            "piece.*",
            (F.col("sequence") + F.floor(relative_index / F.col("together"))).alias(
                "sequence_id"
            ),
            (
                F.col("offset") + relative_index % F.col("together") * F.col("length")
            ).alias("offset"),
        )
    )


def build_sequences(packed: DataFrame, pad_id: int, window: int = WINDOW) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to the window and the pieces' ``lengths`` and ``doc_ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("pieces.length").alias("lengths"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )
