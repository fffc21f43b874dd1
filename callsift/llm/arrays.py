"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2 << 20


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str | None]]:
    """Yield the texts of an Arrow batch in order, in chunks of a few megabytes to limit memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (sizes.cumsum() - sizes) // _CHUNK_BYTES
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield texts[start:end].to_pylist()


def iter_texts(texts: pa.Array) -> Iterator[str | None]:
    for chunk in iter_text_chunks(texts):
        yield from chunk


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` for each start and size."""
    return np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. On integers this is several times faster than the hash-based ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
