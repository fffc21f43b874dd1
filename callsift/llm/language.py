"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts share,
normalised so that self-similarity is 1. The Nyström method approximates the kernel with a few hundred landmark
passages, and a one-vs-rest regression is fitted for each language.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.llm.arrays import iter_texts, sorted_distinct
from callsift.llm.columns import unique_column_name
from callsift.sources.scratch import materialize

UNDETERMINED = "und"

# Word characters except digits and underscores. A few numeric symbols, such as fractions, still match.
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_HASH_BASE = 0x9E3779B97F4A7C15
_CHARS_AT_ONCE = 1 << 20
_MATRIX_CELLS = 1 << 20
_MOST_FOLDED_WEIGHTS = 1 << 23

_LANDMARK_CHARS = 2000
_MAX_LANGUAGES = 1000
_ROWS_PER_FIT_TASK = 500
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def hash_ngrams(text: str | None, max_ngram_length: int) -> np.ndarray:
    """Return the sorted, distinct character n-gram hashes of the text's words, lowercased and padded with single spaces."""
    if not text or not any(map(str.isalpha, text)):
        return np.empty(0, np.uint64)
    normalised = f" {' '.join(_LETTERS_PATTERN.findall(text.lower()))} "
    hashes = np.empty(0, np.uint64)
    for start in range(0, len(normalised), _CHARS_AT_ONCE):
        chunk = normalised[start : start + _CHARS_AT_ONCE + max_ngram_length - 1]
        ngrams = [np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.uint64)]
        for length in range(1, max_ngram_length):
            ngrams.append(ngrams[-1][:-1] * _HASH_BASE + ngrams[0][length:])
        hashes = sorted_distinct(np.concatenate([hashes, *ngrams]))
    return hashes[hashes != ord(" ")]


class Landmarks:
    """The n-grams of the landmark passages, stored as a sparse matrix with L2-normalised rows."""

    def __init__(self, passages: Iterable[str], max_ngram_length: int) -> None:
        ngram_sets = [
            ngrams
            for passage in passages
            if len(ngrams := hash_ngrams(passage, max_ngram_length))
        ]
        self.longest = max_ngram_length
        self.sizes = np.array([len(ngrams) for ngrams in ngram_sets], int)
        self.grams, self.columns = np.unique(
            np.concatenate([np.empty(0, np.uint64), *ngram_sets]), return_inverse=True
        )

    def presence(
        self, texts: Iterable[str | None]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per batch, a normalised presence matrix of landmark n-grams and a mask of texts containing letters."""
        for batch in batched(texts, max(_MATRIX_CELLS // len(self.grams), 1)):
            matrix = np.zeros((len(batch), len(self.grams)), np.float32)
            has_letters = np.zeros(len(batch), bool)
            for row, text in enumerate(batch):
                if len(ngrams := hash_ngrams(text, self.longest)):
                    indices = self.grams[:-1].searchsorted(ngrams)
                    matrix[row, indices[self.grams[indices] == ngrams]] = (
                        len(ngrams) ** -0.5
                    )
                    has_letters[row] = True
            yield matrix, has_letters

    def project(self, presence: np.ndarray) -> np.ndarray:
        """Project a ``presence`` matrix onto the landmarks."""
        starts = self.sizes.cumsum() - self.sizes
        return np.array(
            [np.add.reduceat(row.take(self.columns), starts) for row in presence]
        ) / np.sqrt(self.sizes)

    def kernel(self, texts: Iterable[str]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return np.vstack(
            [self.project(presence) for presence, _ in self.presence(texts)]
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Precompute weights so that the much cheaper ``presence @ weights`` equals ``kernel @ coefficients``."""
        scaled = coefficients.T / np.sqrt(self.sizes)
        return np.column_stack(
            [np.bincount(self.columns, row.repeat(self.sizes)) for row in scaled]
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """The fitted one-vs-rest regressions. Model size is bounded by the number of landmarks and languages."""

    languages: tuple[str, ...]
    landmarks: Landmarks
    coefficients: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        # Precomputed weights give the same outputs faster, but their size is O(n-grams * languages).
        precompute = (
            len(self.landmarks.grams) * len(self.languages) <= _MOST_FOLDED_WEIGHTS
        )
        weights = (
            self.landmarks.fold(self.coefficients) if precompute else self.coefficients
        )
        for presence, has_letters in self.landmarks.presence(texts):
            outputs = (
                (presence if precompute else self.landmarks.project(presence)) @ weights
            ).astype(float)
            clipped = outputs.clip(min=0)
            scores = (
                clipped.max(axis=1) / np.maximum(clipped.sum(axis=1), 1e-12)
            ).round(4)
            for lang_index, score, is_valid in zip(
                outputs.argmax(axis=1), scores, has_letters
            ):
                yield (
                    (self.languages[lang_index], score)
                    if is_valid
                    else (UNDETERMINED, 0.0)
                )

    def prediction(self, text: Column) -> Column:
        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(list(self.predict(iter_texts(texts))), _PREDICTION_TYPE)

        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        return predict(text) if self.languages else undetermined


def _sample_per_language(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample up to ``rows_per_language`` distinct texts per language by hash, adding their rank as ``place``."""
    labelled = docs.select("text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"the column lang has over {_MAX_LANGUAGES} values")

    # Prefilter to avoid shuffling the whole corpus. The generous oversampling margin leaves the final sample unchanged.
    rates = F.create_map(
        *(
            F.lit(x)
            for lang, count in lang_counts
            for x in (lang, (1.5 * rows_per_language + 30) / count)
        )
    )
    sample_key = F.pmod(F.hash("text"), F.lit(1 << 30)) / (1 << 30)
    prefiltered = labelled.filter(
        sample_key < F.try_element_at(rates.cast("map<string, double>"), F.col("lang"))
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text"))
    return materialize(
        prefiltered.withColumn("place", rank).filter(
            F.col("place") <= rows_per_language
        )
    )


def _build_normal_equations(
    sample: DataFrame, rows: int, landmarks: Landmarks, languages: tuple[str, ...]
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the sample-by-landmark kernel matrix and Y holds the one-hot language labels."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernel = landmarks.kernel(iter_texts(batch["text"]))
            targets = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages, object
            )
            yield pa.record_batch(
                {"sums": [(kernel.T @ np.hstack([kernel, targets])).tobytes()]}
            )

    num_partitions = min(math.ceil(rows / _ROWS_PER_FIT_TASK), 64)
    partial_sums = (
        sample.repartition(num_partitions)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    return sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(landmarks.sizes), -1
    )


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 1000,
    landmarks: int = 256,
    max_ngram_length: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a classifier for ``lang`` on a sample of at most ``rows_per_language`` full texts per language.

    Rows with a null language or no letters are ignored, and duplicates are dropped. Landmarks are passages of up to
    2000 characters taken from anywhere in the sampled texts, with the same number for each language. If there are no
    usable rows, the model has no languages.
    """
    sample = _sample_per_language(docs, rows_per_language)
    lang_counts = dict(sample.groupBy("lang").count().collect())
    languages = tuple(sorted(lang_counts))

    cleaned_text = F.regexp_replace("text", r"\P{L}+", " ")
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length(cleaned_text) - _LANDMARK_CHARS, F.lit(1))
    )
    landmark_docs = sample.filter(
        F.col("place") <= math.ceil(landmarks / max(len(languages), 1))
    )
    passage_rows = landmark_docs.select(
        F.substr(cleaned_text, start, F.lit(_LANDMARK_CHARS))
    ).collect()
    passages = sorted(
        {passage for (passage,) in passage_rows if any(map(str.isalpha, passage))}
    )
    basis = Landmarks(passages, max_ngram_length)
    if not passages:
        return LanguageModel((), basis, np.empty((0, 0)))

    gram, moments = np.hsplit(
        _build_normal_equations(sample, sum(lang_counts.values()), basis, languages),
        [len(passages)],
    )
    coefficients, *_ = np.linalg.lstsq(
        gram + ridge * basis.kernel(passages), moments, rcond=1e-10
    )
    return LanguageModel(languages, basis, coefficients)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` for each full text, and ``score``, that language's share of all positive model outputs.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    A text that shares no n-gram with the landmarks scores 0. Ties are broken by language sort order.
    All rows, including duplicates, and all other columns are preserved. Empty input returns an empty result.
    """
    prediction_col = unique_column_name(docs, "prediction")
    predicted = docs.withColumn(prediction_col, model.prediction(F.col("text")))
    return predicted.withColumns(
        {name: F.col(prediction_col)[name] for name in _PREDICTION_TYPE.names}
    ).drop(prediction_col)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language ``score`` is above ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(model.prediction(F.col("text"))["score"] > min_score)
