"""Words of texts as 64-bit hashes, computed for a whole Arrow column at a time.

A word is a run of characters other than space and the control characters from tab to
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = b" \t\n\x0b\x0c\r"
SEPARATOR_PATTERN = "[\\x20\\x09-\\x0D]+"
SLICE_BYTES = 4 << 20

_IS_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[list(SEPARATORS)] = 0
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def words_column(text: Column) -> Column:
    """The words of a text as an array; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR_PATTERN), "")


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each part stay near the limit (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(text).fill_null("")
        ends = np.cumsum(np.diff(text_bytes(sizes)[1]))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and the offsets of its texts in them."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte position of each word, and the index of each text's first word (one more entry at the end)."""
    separator = _IS_SEPARATOR[data]
    before = np.ones(len(data) + 1, bool)
    before[1:] = separator
    before[offsets] = True
    starts = np.flatnonzero(before[:-1] & ~separator)
    return starts, np.searchsorted(starts, offsets)


def word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte position after each word."""
    separator = _IS_SEPARATOR[data]
    after = np.ones(len(data) + 1, bool)
    after[:-1] = separator
    after[offsets] = True
    return np.flatnonzero(after[1:] & ~separator) + 1


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the index of each text's first word (one more entry at the end).

    Null texts have no words.  With fold_case, A-Z count as a-z.
    """
    data, offsets = text_bytes(texts.fill_null(""))
    starts, first = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    lengths = np.diff(np.append(starts, len(data)))
    at = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _FACTOR))
    terms = _CODES[fold_case][data[starts[0] :]]
    terms *= powers[at]
    return mix(np.add.reduceat(terms, starts - starts[0])), first


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of so many consecutive words, by its first word's index."""
    count = max(0, len(words) - length + 1)
    out = np.full(count, length, np.uint64)
    for k in range(length):
        out *= _FACTOR
        out += words[k : k + count]
        out ^= out >> np.uint64(29)
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """For each word the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
