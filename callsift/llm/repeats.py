"""Hash-based deduplication of lines or paragraphs across a corpus.

Units are normalized and hashed, and the first few occurrences of each digest are ranked. Only first occurrences and
the other occurrences of rare digests are joined back to their documents, which is enough to determine what to remove.
This avoids skew: a line shared by a third of the corpus is reduced within each task and is never used as a join key.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.llm.arrays import iter_texts
from callsift.llm.columns import document_key, unique_column_name

LINE = "line"
PARAGRAPH = "paragraph"
SENTENCE = "sentence"

_DELIMITER_PATTERNS = {
    LINE: re.compile(r"\n"),
    PARAGRAPH: re.compile(r"\n\s*\n"),
    SENTENCE: re.compile(r"[.!?]\s+|[。！？]"),
}
# Kana and Chinese characters are written without spaces, so each character counts as a word.
_CJK_RANGES = r"぀-ヿ㐀-鿿豈-﫿ｦ-ﾟ\U00020000-\U0003ffff"
_WORD_PATTERN = re.compile(rf"[^\W{_CJK_RANGES}]+|\w")

_SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
)
_DEDUP_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("removed", pa.list_(_SPAN_TYPE))]
)


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _normalized_words(unit: str) -> list[str]:
    return _WORD_PATTERN.findall(unit.casefold())


def _split_spans(text: str, start: int, end: int, kind: str) -> list[Span]:
    boundaries = [
        start,
        *(
            match.end()
            for match in _DELIMITER_PATTERNS[kind].finditer(text, start, end)
        ),
        end,
    ]
    return [
        Span(left, right, kind) for left, right in pairwise(boundaries) if left < right
    ]


@dataclass(frozen=True)
class DedupUnits:
    """Defines the unit of deduplication: a ``line`` or ``paragraph``, compared by its words, ignoring case and punctuation.

    With ``sentences``, the sentences within a unit are also compared, which detects passages pasted into the middle of
    a line. Punctuation-only units are compared by their punctuation, and blank units are always kept. Each kana or
    Chinese character counts as a word.

    Text shorter than ``min_words`` words can repeat by coincidence, so sentences that short are ignored. A line or
    paragraph that short is kept if it occurs fewer than ``common_copies`` times in the corpus, is not adjacent to
    another duplicate, and is not the entire text of its document.
    """

    kind: str = LINE
    sentences: bool = True
    min_words: int = 6
    common_copies: int = 5

    def __post_init__(self) -> None:
        if self.kind not in (LINE, PARAGRAPH) or self.min_words < 1:
            raise ValueError(
                f"a unit is a {LINE} or a {PARAGRAPH} of at least one word"
            )
        if self.common_copies < 2:
            raise ValueError("it takes at least two copies to make a unit common")

    def spans(self, text: str) -> Iterator[Span]:
        """Yield each unit's span, including its trailing delimiter, followed by its sentence spans if it has several."""
        for unit in _split_spans(text, 0, len(text), self.kind):
            yield unit
            if self.sentences:
                sentences = _split_spans(
                    text,
                    unit.start,
                    unit.start + len(text[unit.start : unit.end].rstrip()),
                    SENTENCE,
                )
                yield from sentences if len(sentences) > 1 else ()

    def digest(self, unit: str, kind: str = LINE) -> bytes | None:
        words = _normalized_words(unit)
        if kind == SENTENCE and len(words) < self.min_words:
            return None
        normalized = " ".join(words or unit.split())
        return xxhash.xxh3_128_digest(normalized.encode()) if normalized else None

    def digests(self, text: str) -> list[bytes | None]:
        return [
            self.digest(text[start:end], kind) for start, end, kind in self.spans(text)
        ]

    def _losers(
        self, text: str, first_indices: set[int], rare_indices: set[int]
    ) -> Iterator[Span]:
        """Yield duplicate spans, except coincidental ones. Duplicates separated only by whitespace form a run."""
        runs, position = [], 0
        for index, span in enumerate(self.spans(text)):
            if (
                index in first_indices
                or span.start < position
                or not self.digest(text[span.start : span.end], span.kind)
            ):
                continue
            if not runs or text[position : span.start].strip():
                runs.append([])
            runs[-1].append((index, span))
            position = span.end
        full_text = text.strip()
        for run in runs:
            for index, span in run:
                unit = text[span.start : span.end].strip()
                if (
                    len(run) > 1
                    or index not in rare_indices
                    or unit == full_text
                    or len(_normalized_words(unit)) >= self.min_words
                ):
                    yield span

    def cut(
        self, text: str | None, first_indices: set[int], rare_indices: set[int]
    ) -> tuple[str | None, list[Span]]:
        """Return the deduplicated text and the removed spans, merging adjacent spans of the same kind."""
        if text is None:
            return None, []
        kept_segments, removed, position = [], [], 0
        for span in self._losers(text, first_indices, rare_indices):
            kept_segments.append(text[position : span.start])
            extends_previous = removed and (removed[-1].end, removed[-1].kind) == (
                span.start,
                span.kind,
            )
            removed.append(
                removed.pop()._replace(end=span.end) if extends_previous else span
            )
            position = span.end
        return "".join([*kept_segments, text[position:]]), removed


def remove_duplicate_spans(
    docs: DataFrame, units: DedupUnits = DedupUnits(), rank: Column | None = None
) -> DataFrame:
    """Remove all but the first occurrence of each unit from ``text``, and add a column of the ``removed`` spans.

    Occurrences are ordered by ascending ``rank`` (such as a crawl date), then ``doc_id``, then position in the text,
    with nulls last. Each span has a ``start`` and an exclusive ``end``, in code points of the original text, and the
    ``kind`` of its units. See ``DedupUnits`` for which short duplicates are treated as coincidental and kept.

    All rows and other columns are preserved. Null and empty texts are unchanged, and long texts are not truncated.
    Rows with the same id and text are treated as one document and get the same result. Different texts with the same
    id are ordered by their hash. Empty input produces empty output.
    """

    @F.arrow_udf("array<binary>")
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [units.digests(text or "") for text in iter_texts(texts)],
            pa.list_(pa.binary()),
        )

    @F.arrow_udf(
        "struct<text: string, removed: array<struct<start: int, end: int, kind: string>>>"
    )
    def remove_spans(
        texts: pa.Array, first_indices: pa.Array, rare_indices: pa.Array
    ) -> pa.Array:
        results = (
            units.cut(text, set(first.as_py() or ()), set(rare.as_py() or ()))
            for text, first, rare in zip(iter_texts(texts), first_indices, rare_indices)
        )
        return pa.array(results, _DEDUP_RESULT_TYPE, size=len(texts))

    key_col, first_col, rare_col, result_col = (
        unique_column_name(docs, name)
        for name in ("document", "winners", "rare", "result")
    )
    sort_keys = (
        [F.col("doc_id").isNull()]
        if rank is None
        else [rank.isNull(), rank, F.col("doc_id").isNull()]
    )
    occurrences = docs.select(
        F.struct(*sort_keys).alias("rank"),
        document_key().alias("key"),
        compute_digests("text").alias("digests"),
    ).select("rank", "key", F.posexplode_outer("digests").alias("unit", "digest"))
    # dense_rank counts identical rows once, and Spark also applies the rank limit before the shuffle.
    digest_window = Window.partitionBy("digest")
    is_first = F.col("copy") == 1
    first_or_rare_df = (
        occurrences.filter(F.col("digest").isNotNull())
        .withColumn(
            "copy", F.dense_rank().over(digest_window.orderBy("rank", "key", "unit"))
        )
        .filter(F.col("copy") <= units.common_copies)
        .withColumn("is_rare", F.max("copy").over(digest_window) < units.common_copies)
        .filter(is_first | F.col("is_rare"))
    )
    unit_indices_df = first_or_rare_df.groupBy(F.col("key").alias(key_col)).agg(
        F.collect_set(F.when(is_first, F.col("unit"))).alias(first_col),
        F.collect_set(F.when(~is_first, F.col("unit"))).alias(rare_col),
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(unit_indices_df, key_col, "left")
        .withColumn(result_col, remove_spans("text", first_col, rare_col))
        .withColumns({name: F.col(result_col)[name] for name in ("text", "removed")})
        .drop(key_col, first_col, rare_col, result_col)
    )
