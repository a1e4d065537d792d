"""Words of whole texts as 64-bit hashes, worked out a column batch at a time.

A word is a run of characters other than ``[\\x20\\x09-\\x0D]``. The functions take Arrow string
columns, as Arrow functions of Spark get them, and return flat numpy arrays for all texts of the
batch together with offsets: the words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``.
A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Text worked on at once; the arrays made from it take many times its size.
SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive parts of a text column that hold ``size`` bytes or a single text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = int(ends[start - 1]) if start else 0
        stop = max(int(np.searchsorted(ends, before + size, side="right")), start + 1)
        yield start, stop - start
        start = stop


def by_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut down to `slices` of their column ``text``."""
    for batch in batches:
        for start, length in slices(batch.column("text"), size):
            yield batch.slice(start, length)


def sliced(work: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """``work`` on a text column, done slice by slice."""

    def whole(texts: pa.Array) -> pa.Array:
        parts = [work(texts.slice(start, length)) for start, length in slices(texts)]
        return pa.concat_arrays(parts) if parts else work(texts)

    return whole


def count_words(text: Column) -> Column:
    """Number of words of a text column, 0 for null, without leaving the JVM."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_words(text: Column) -> Column:
    """The words of a text column as an array, without leaving the JVM. The text must hold a word."""
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), "[\\x20\\x09-\\x0D]+")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of each text as one flat Arrow array, and the offsets of each text's words."""
    texts = pc.fill_null(texts, "")
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    offsets = pieces.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    filled = pc.greater(pc.binary_length(flat), 0)
    if not pc.all(filled).as_py() and len(flat):
        before = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
        flat, offsets = flat.filter(filled), before[offsets]
    return flat, offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes on every machine."""
    coded = words.dictionary_encode()
    values = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    if not len(values):
        return np.zeros(0, np.uint64)
    return hash_array(values, categorize=False)[coded.indices.to_numpy()]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, and the offsets of each text's words."""
    words, offsets = split_words(texts)
    return hash_words(words), offsets


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one (the finalizer of SplitMix64)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; positions near the end are left out.

    Windows that run from one text into the next are included: mask them with `window_starts`.
    """
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(size):
            total += words[k : k + count] * factors[k]
    return mix(total)


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """For each position where a window of ``size`` words fits into the batch, whether it fits into its text."""
    inside = np.zeros(max(int(offsets[-1]) - size + 1, 0) + 1, np.int64)
    lengths = np.diff(offsets)
    full = lengths >= size
    np.add.at(inside, offsets[:-1][full], 1)
    np.add.at(inside, offsets[1:][full] - size + 1, -1)
    return np.cumsum(inside)[:-1] > 0


def owners(offsets: np.ndarray) -> np.ndarray:
    """The number of the text that each word belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
