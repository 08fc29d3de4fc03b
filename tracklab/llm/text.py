"""Words of whole texts as flat numpy arrays, for functions that run inside tasks.

Texts arrive in Arrow batches.  Words are found and hashed on the UTF-8 bytes
of a slice of texts at once, so no Python string is made for a word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.sources.tables import read_table

SLICE_BYTES = 4_000_000
BLOCK = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)

# Bytes between words: white space only, or everything but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
PUNCTUATION = np.array([b < 48 or 58 <= b <= 64 or 91 <= b <= 96 or 123 <= b <= 127 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**64, 256, np.uint64, endpoint=False)
_POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(BLOCK, STEP)]))


class Words(NamedTuple):
    """Words of several texts: byte spans in `data`, hashes, and words per text."""
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def firsts(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    @property
    def places(self) -> np.ndarray:
        """Each word's number within its text, from 0."""
        return np.arange(len(self.hashes)) - np.repeat(self.firsts, self.counts)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """STEP to the powers 0 to n - 1."""
    if n <= len(_POWERS):
        return _POWERS[:n]
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, STEP)]))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about `limit` bytes of `column`, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array, gaps: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Words of every text, where `gaps` marks the bytes between words.

    A null text has no words.  `lower` folds A-Z.  Equal words have equal
    hashes; hashes are 64 bits wide.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~gaps[data]
    begins, ends = inside[:-1].copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    counts = np.diff(np.searchsorted(begins, offsets))
    return Words(data, begins, ends, hash_spans(data, begins, ends, _BYTE_VALUES), counts)


def split_lines(texts: pa.Array) -> Words:
    """Every text cut at its line feeds; a null text counts as empty, and an empty one has one empty line."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    counts = 1 + np.diff(np.searchsorted(breaks, offsets))
    return Words(data, starts, ends, mix(hash_spans(data, starts, ends, _BYTE_VALUES) ^ MIX), counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               table: np.ndarray | None = None) -> np.ndarray:
    """Hash of each span of 64-bit values (or of bytes, looked up in `table`).

    Starts and ends must rise.  A hash is a polynomial of the span's values,
    taken from running sums over blocks of the array.
    """
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + BLOCK - 1)))
        low, high = int(starts[a]), int(ends[b - 1])
        block, power = values[low:high], powers(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((block if table is None else table[block]) * power[:-1], out=sums[1:])
        # Bring every span to the same power, that of its own start.
        out[a:b] = (sums[ends[a:b] - low] - sums[starts[a:b] - low]) * power[high - starts[a:b]]
        out[a:b] *= np.uint64(pow(int(STEP), low - high, 1 << 64))
        a = b
    return mix(out)


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every k consecutive values, by the place of the first; k - 1 fewer than values."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * STEP + hashes[j:j + n]
    return mix(out + np.uint64(k))


def whole_shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (in the flat arrays) and hashes of the k-word shingles that lie in one text."""
    grams = shingles(words.hashes, k)
    left = np.repeat(words.counts, words.counts) - words.places
    at = np.flatnonzero(left[:len(grams)] >= k)
    return at, grams[at]


def binary_rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Rows of raw bytes, `counts` values each."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])
