"""Benchmark decontamination: find exact and approximate matches of benchmark items in a corpus.

Item-sized sliding windows start at every word of a text and are hashed with ``edit_lsh``. A window that shares an LSH
key with an item is verified by exact edit distance. Windows that provably cannot match are pruned before hashing. The
corpus is never shuffled: the benchmark index is sent to the executors in blocks of bounded size.
"""

import math
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from callsift.llm.arrays import concat_ranges, sorted_distinct, iter_text_chunks
from callsift.llm.edit_lsh import (
    FIRST_WORD,
    UNKNOWN,
    find_best_match_end,
    tune_hashes_for_recall,
)
from callsift.sources.scratch import materialize

# Kana and Chinese characters are written without spaces, so each character is tokenized as a word.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(f"[^\\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")

_PASSAGE_WORDS = 64
_WINDOW_BATCH_SIZE = 1024
_MATCH_FIELDS = dict.fromkeys(["edits", "words", "start", "end"], pa.int32())


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for leak detection. Matching ignores case and punctuation.

    ``edit_share`` is the maximum fraction of an item's words that may differ. Exact copies are always found, and
    ``recall`` is the detection rate at the maximum edit distance. Items shorter than ``min_words`` are skipped because
    they match by chance. Items over 64 words are split into equal passages, and a match on any passage is a leak.
    Each pass over the corpus searches about ``block_chars`` characters of the benchmark.
    """

    edit_share: float = 0.2
    recall: float = 0.95
    min_words: int = 5
    block_chars: int = 4_000_000

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share < 0.5 and 0 < self.recall < 1 and self.min_words >= 3
        ):
            raise ValueError(
                "edit_share must be below 0.5, recall between 0 and 1, and min_words at least 3"
            )


class _Passage(NamedTuple):
    item_id: Hashable
    words: list[int]
    allowed_edits: int


class _HashFilter:
    """Bloom-style membership filter for 32-bit hashes, with false positives but no false negatives."""

    def __init__(self, members: np.ndarray) -> None:
        self.shift = 32 - min(len(members).bit_length() + 6, 22)
        self.table = np.zeros(1 << 32 - self.shift, bool)
        self.table[members >> self.shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self.table.take(hashes >> self.shift)


def _hash_trigrams(tokens: np.ndarray) -> np.ndarray:
    return (
        tokens[:-2] * 0x9E3779B1 + tokens[1:-1] * 0x85EBCA77 + tokens[2:] * 0xC2B2AE3D
    )


def _window_size(num_words: int) -> int:
    """Round a passage length down by at most an eighth, so passages of similar length share a window size."""
    dropped_bits = max(num_words.bit_length() - 4, 0)
    return num_words >> dropped_bits << dropped_bits


class _WindowSizeIndex:
    """LSH index of the passages that share a window size."""

    def __init__(
        self, size: int, passages: dict[int, _Passage], config: LeakSearchConfig
    ) -> None:
        token_lists = [passage.words for passage in passages.values()]
        self.hashes = tune_hashes_for_recall(
            token_lists, size, config.edit_share, config.recall
        )
        keys = self.hashes.keys(
            np.array([tokens[:size] for tokens in token_lists], np.uint32)
        ).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.numbers = np.array(list(passages))[order % len(passages)]
        self.filter = _HashFilter(keys)
        # An edit alters at most three trigrams, so a leak has at least `trigrams` benchmark trigrams in `reach` words.
        self.reach = max(
            len(passage.words) + passage.allowed_edits for passage in passages.values()
        )
        self.trigrams = min(
            len(passage.words) - 2 - 3 * passage.allowed_edits
            for passage in passages.values()
        )

    def collisions(
        self, tokens: np.ndarray, cumulative_hits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of window-passage LSH collisions, each encoded as ``passage_id * len(tokens) + start``."""
        trigram_hits = (
            cumulative_hits[self.reach - 2 :] - cumulative_hits[: 2 - self.reach]
        )
        candidate_starts = np.flatnonzero(trigram_hits >= self.trigrams)
        windows = sliding_window_view(tokens, self.hashes.size)
        for offset in range(0, len(candidate_starts), _WINDOW_BATCH_SIZE):
            starts = candidate_starts[offset : offset + _WINDOW_BATCH_SIZE]
            keys = self.hashes.keys(windows[starts]).ravel()
            key_indices = np.flatnonzero(self.filter.may_hold(keys))
            low, high = (
                self.keys.searchsorted(keys[key_indices], side)
                for side in ("left", "right")
            )
            passage_ids = self.numbers[concat_ranges(low, high - low)]
            yield sorted_distinct(
                passage_ids * len(tokens)
                + starts[key_indices % len(starts)].repeat(high - low)
            )


def _word_char_spans(text: str) -> np.ndarray:
    """Return each word's start and end offsets in the original text, correcting for expansion by case folding."""
    casefolded = text.casefold()
    spans = np.array([match.span() for match in _WORD_PATTERN.finditer(casefolded)])
    if len(casefolded) == len(text):
        return spans
    return np.cumsum(
        [0, *(len(character.casefold()) for character in text)]
    ).searchsorted(spans)


class BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self, items: Iterable[tuple[Hashable, str]], config: LeakSearchConfig
    ) -> None:
        self.symbols: dict[str, int] = {}
        self.passages: list[_Passage] = []
        for item_id, text in items:
            words = _WORD_PATTERN.findall(text.casefold())
            if len(words) >= config.min_words:
                tokens = [
                    self.symbols.setdefault(word, FIRST_WORD + len(self.symbols))
                    for word in words
                ]
                for part in np.array_split(
                    tokens, math.ceil(len(tokens) / _PASSAGE_WORDS)
                ):
                    self.passages.append(
                        _Passage(
                            item_id, part.tolist(), int(config.edit_share * len(part))
                        )
                    )

        by_size: dict[int, dict[int, _Passage]] = defaultdict(dict)
        for passage_id, passage in enumerate(self.passages):
            by_size[_window_size(len(passage.words))][passage_id] = passage
        self.classes = [
            _WindowSizeIndex(size, passages, config)
            for size, passages in by_size.items()
        ]
        all_tokens = np.array(
            [token for passage in self.passages for token in passage.words], np.uint32
        )
        self.trigrams = _HashFilter(_hash_trigrams(all_tokens))

    def _suspect_stretches(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[_Passage, int, int]]:
        """Yield the candidate spans around each passage's colliding windows, merging overlapping spans."""
        cumulative_hits = np.append(
            0, self.trigrams.may_hold(_hash_trigrams(tokens))
        ).cumsum(dtype=np.int32)
        batches = [
            batch
            for size_index in self.classes
            for batch in size_index.collisions(tokens, cumulative_hits)
        ]
        collisions = sorted_distinct(np.concatenate([np.empty(0, int), *batches]))
        for group in filter(
            len,
            np.split(
                collisions, np.flatnonzero(np.diff(collisions) > _PASSAGE_WORDS) + 1
            ),
        ):
            passage_ids, starts = np.divmod(group, len(tokens))
            for passage_id in set(passage_ids.tolist()):
                passage = self.passages[passage_id]
                passage_starts = starts[passage_ids == passage_id]
                margin = 2 * passage.allowed_edits
                yield passage, max(passage_starts[0] - margin, 0), passage_starts[
                    -1
                ] + len(passage.words) + margin

    def leaks(self, texts: list[str | None]) -> list[list[tuple]]:
        """For each text, return the best match per leaked item as ``(item_id, edits, words, start, end)``."""
        tokenized = [
            np.fromiter(
                map(
                    self.symbols.get,
                    _WORD_PATTERN.findall((text or "").casefold()),
                    repeat(UNKNOWN),
                ),
                np.uint32,
            )
            for text in texts
        ]
        offsets = np.cumsum([0, *map(len, tokenized)])
        tokens = np.concatenate(
            [*tokenized, np.full(2 * _PASSAGE_WORDS, UNKNOWN, np.uint32)]
        )

        best_matches: list[dict] = [{} for _ in texts]
        for passage, low, high in self._suspect_stretches(tokens):
            first_row = offsets.searchsorted(low, "right") - 1
            span_bounds = offsets[first_row : offsets.searchsorted(high) + 1].clip(
                low, high
            )
            for row, (left, right) in enumerate(pairwise(span_bounds), first_row):
                span = tokens[left:right].tolist()
                edits, end = find_best_match_end(passage.words, span)
                if edits <= passage.allowed_edits:
                    _, length = find_best_match_end(
                        passage.words[::-1],
                        span[:end][::-1][: len(passage.words) + edits],
                    )
                    last = left - offsets[row] + end - 1
                    leak = edits, last - length + 1, last, len(passage.words)
                    best_matches[row][passage.item_id] = min(
                        leak, best_matches[row].get(passage.item_id, leak)
                    )
        return [
            _to_char_offsets(text, leaks) if leaks else []
            for text, leaks in zip(texts, best_matches)
        ]


def _to_char_offsets(text: str, leaks: dict) -> list[tuple]:
    spans = _word_char_spans(text).tolist()
    return [
        (item, edits, size, spans[first][0], spans[last][1])
        for item, (edits, first, last, size) in leaks.items()
    ]


def _leaks_in_text(items: pa.Table, config: LeakSearchConfig) -> Column:
    index = BenchmarkIndex(
        zip(items["item_id"].to_pylist(), items["text"].to_pylist()), config
    )
    return_type = pa.list_(
        pa.struct({"item_id": items["item_id"].type} | _MATCH_FIELDS)
    )

    @F.arrow_udf(from_arrow_type(return_type))
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                leaks
                for chunk in iter_text_chunks(texts)
                for leaks in index.leaks(chunk)
            ],
            return_type,
        )

    return find_leaks_udf("text")


def _iter_block_searches(
    benchmark_df: DataFrame, config: LeakSearchConfig
) -> Iterator[tuple[Column, bool]]:
    """For each benchmark block, yield a column of its leaks in ``text`` and whether more blocks remain."""
    items_df = (
        benchmark_df.select("item_id", "text")
        .where(F.col("text").isNotNull())
        .distinct()
    )
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / config.block_chars
    )
    for block in range(num_blocks):
        block_items = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        yield _leaks_in_text(
            block_items.sort_by("text"), config
        ), block + 1 < num_blocks


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark_df`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``edits`` (word-level edit distance), ``words`` (length of the matched item
    or passage), and the leak's ``start`` and exclusive ``end`` in code points. If an item matches more than once, the
    earliest match with the fewest edits is returned. Ids may be numeric or strings, and their types are preserved.

    Null and empty texts never match, and long texts are not truncated. Each row of ``docs_df`` is processed on its own,
    even with a null or duplicate id. Benchmark items are deduplicated. If either input is empty, the result is empty.
    """
    block_dfs = []
    for leaks_col, has_more in _iter_block_searches(benchmark_df, config):
        leaks_df = docs_df.select("doc_id", F.inline(leaks_col))
        block_dfs.append(materialize(leaks_df) if has_more else leaks_df)
    return reduce(DataFrame.union, block_dfs)


def drop_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Filter out the documents that ``find_leaks`` would report, preserving all columns."""
    for leaks_col, has_more in _iter_block_searches(benchmark_df, config):
        clean_df = docs_df.where(F.size(leaks_col) == 0)
        docs_df = materialize(clean_df) if has_more else clean_df
    return docs_df
