"""Periodic runs: stretches of words that repeat at a short distance, found and collapsed."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.words import mix, owners, sequence_hashes, slices, word_hashes

#: A smaller set is put into a larger one by single inserts if it is so many times smaller.
_INSERT_FACTOR = 64


def collapse_periodic_runs(documents: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Find the periodic runs of each text and keep only their first period.

    A run is a stretch of words in which words a period apart are the same, which no
    neighbouring word extends, and which holds at least min_words words and min_repeats
    periods; period means the smallest one.  Suffixes of the text are united into classes by
    decreasing length of their common prefixes.  Whenever two positions become neighbours in a
    class and lie no further apart than their common prefix is long, they start a run.

    Takes doc_id and text; other columns are ignored.  Returns one row per input row: doc_id,
    n_words, runs (start, length and period in words, by start and period) and text, the kept
    words joined by one space.  A null text counts as empty.  Words are compared by 64-bit
    hashes.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            runs, kept = _collapsed(part.column("text"), min_words, min_repeats)
            n_words = [len(k) for k in kept]
            texts = [b" ".join(np.array(t, object)[k]) if found else b" ".join(t) for t, k, found in zip(_words(part.column("text")), kept, runs, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(runs, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "text"],
            )

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    return documents.select("doc_id", "text").mapInArrow(collapse, schema)


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first of equal ones, null if there is none."""
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, none, lambda best, run: F.when(more(best, run), run).otherwise(best))


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    return ((text.as_buffer().to_pybytes() if text.is_valid else b"").split() for text in texts)


def _collapsed(texts: pa.Array, min_words: int, min_repeats: int) -> tuple[list[list[dict]], list[np.ndarray]]:
    """The runs of each text, and which of its words stay."""
    words, first = word_hashes(texts)
    text = owners(first)
    runs: list[list[dict]] = [[] for _ in texts]
    kept = np.ones(len(words), bool)
    # Words a period apart in a run begin common prefixes of at least this length.
    shortest = min_words - min_words // min_repeats
    places = np.flatnonzero(np.isin(text, _repetitive(words, text, shortest)))
    if len(places):
        # Words of different texts count as different, so that no common prefix leaves its text.
        found = periodic_runs(mix(words[places] ^ mix(text[places].astype(np.uint64))), shortest, min_words, min_repeats)
        for start, length, period in found:
            at = places[start]
            runs[text[at]].append({"start": int(at - first[text[at]]), "length": length, "period": period})
            kept[at + period : at + length] = False
    return runs, np.split(kept, first[1:-1]) if len(texts) else []


def _repetitive(words: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """The texts that hold a sequence of so many words twice."""
    hashes = sequence_hashes(words, length)
    inside = np.flatnonzero(text[: len(hashes)] == text[len(words) - len(hashes) :])
    keys = mix(hashes[inside] ^ mix(text[inside].astype(np.uint64)))
    order = np.argsort(keys)
    return np.unique(text[inside[order[1:][keys[order[1:]] == keys[order[:-1]]]]])


def periodic_runs(words: np.ndarray, shortest: int, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by start and period.

    shortest is a length that the common prefix of positions one period apart has at least.
    """
    order, rank = _suffixes(words)
    symbols = rank_of(words).tolist()
    common = _common_prefixes(symbols, order.tolist(), rank.tolist())
    edges = np.flatnonzero(common >= shortest)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    root = list(range(len(symbols)))
    classes: dict[int, list[int]] = {}
    periods: dict[tuple[int, int], int] = {}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b, prefix in zip(order[edges - 1].tolist(), order[edges].tolist(), common[edges].tolist(), strict=True):
        a, b = find(a), find(b)
        large, small = classes.pop(a, None) or [a], classes.pop(b, None) or [b]
        if len(large) < len(small):
            large, small, a, b = small, large, b, a
        reach = prefix // (min_repeats - 1) if min_repeats > 1 else prefix
        for x in small:
            at = bisect_left(large, x)
            for start, end in ((large[at - 1], x) if at else (0, 0), (x, large[at]) if at < len(large) else (0, 0)):
                period = end - start
                # A run begins where the words before both positions differ.  Neighbours that others
                # will part have a multiple of the smallest period, which the same run gives too.
                if 0 < period <= reach and period + prefix >= min_words and (not start or symbols[start - 1] != symbols[end - 1]):
                    run = (start, period + prefix)
                    periods[run] = min(period, periods.get(run, period))
        if len(small) * _INSERT_FACTOR < len(large):
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
        root[b] = a
        classes[a] = large
    return sorted((start, length, period) for (start, length), period in periods.items())


def rank_of(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions in order of the text from there on, and the place of each position in that order."""
    rank, step, n = rank_of(words), 1, len(words)
    while rank.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        rank = rank_of(rank * (n + 1) + after)
        step *= 2
    return np.argsort(rank), rank


def _common_prefixes(symbols: list[int], order: list[int], rank: list[int]) -> np.ndarray:
    """The length of the common prefix of each position in the order with the one before it."""
    n, length = len(symbols), 0
    common = np.zeros(n, np.int64)
    for here, place in enumerate(rank):
        if not place:
            length = 0
            continue
        other = order[place - 1]
        most = n - max(here, other)
        while length < most and symbols[here + length] == symbols[other + length]:
            length += 1
        common[place] = length
        length = max(length - 1, 0)
    return common
