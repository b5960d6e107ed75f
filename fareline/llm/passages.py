"""Removal of passages that documents repeat from earlier documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.words import mix, owners, sequence_hashes, slices, text_bytes, word_hashes

WINDOW_WORDS = 13
# Any number modulo the period is the difference of two cover positions.  So whatever the
# places i and j of a passage in two documents, some shift below the period takes both i and
# j to a cover position: anchors taken there only are enough to find the pair.
PERIOD = 7
COVER = (0, 1, 3)
_LAST_ID = 2**63 - 1


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word inside a window of consecutive words that an earlier document holds too.

    "Earlier" means a smaller doc_id; windows are those of the input, not of what is left.
    Short anchors at difference-cover positions find the places that documents share.  Each
    shared anchor is extended to the full windows around it, which are compared by 64-bit
    hash.  Within a slice of documents one holder of an anchor or window stands for all, so
    a passage that very many documents share stays a small group.  Exact copies of an
    earlier text repeat all their windows, so theirs aren't compared.

    Takes doc_id and text; other columns are ignored.  Returns one row per input row: doc_id,
    n_words, n_removed, kept_text (the kept words joined by one space).  A null text has no
    words; a null doc_id counts as the largest; of rows with one doc_id neither is earlier.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    holders = Window.partitionBy("place")
    known = F.col("place").bitwiseAND(1) == 1

    texts = docs.select("key", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc"), F.struct(F.xxhash64("text"), F.hash("text")).alias("same"))
    originals = texts.groupBy("same").agg(F.min("doc").alias("original"))
    copies = texts.join(originals, "same").where("original < doc").select("key", F.lit(True).alias("copy")).distinct()

    shared = (
        docs.mapInArrow(lambda x: _anchors(x, window), "key long, place long")
        .withColumn("shared", F.min("key").over(holders) < F.max("key").over(holders))
        .where(known | F.col("shared"))
        .groupBy("key")
        .agg(F.collect_set("place").alias("places"))
        .join(copies, "key", "left_anti")
    )
    repeated = (
        docs.join(shared.hint("shuffle_hash"), "key")
        .mapInArrow(lambda x: _windows(x, window), "key long, doc long, place long")
        .withColumn("earliest", F.min("doc").over(holders))
        .where(known | (F.col("earliest") < F.col("doc")))
        .groupBy("key")
        .agg(F.collect_set("place").alias("places"))
    )
    found = repeated.join(copies, "key", "full")
    return docs.join(found.hint("shuffle_hash"), "key", "left").mapInArrow(
        lambda x: _cut(x, window), "doc_id long, n_words long, n_removed long, kept_text string"
    )


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once the passages of earlier documents are removed."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each document, once per document; those that documents of the slice share are known to be shared."""
    length = window - PERIOD + 1
    for part in slices(batches):
        words, first = word_hashes(part.column("text"))
        places = np.flatnonzero(_whole(first, length) & _at_cover(first))
        hashes, text = sequence_hashes(words, length)[places], owners(first)[places]
        key = part.column("key").to_numpy()
        order, group, once = _groups(hashes, text)
        start = np.flatnonzero(np.diff(group, prepend=-1))
        keys = key[text[order]]
        known = np.minimum.reduceat(keys, start) < np.maximum.reduceat(keys, start) if len(start) else keys[:0] < 0
        asks = np.diff(group, prepend=-1) > 0  # one of each group
        yield _rows(_short(hashes), key, text, places - first[text], order[once], known[group[once]], asks[once])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The full windows around shared anchors, once per document; known are those that an earlier document of the slice holds."""
    length = window - PERIOD + 1
    for part in slices(batches):
        words, first = word_hashes(part.column("text"))
        near = _same_places(_short(sequence_hashes(words, length)), first, part.column("places"))
        near &= _at_cover(first)
        reach = np.cumsum(np.append(0, near))
        ends = np.minimum(np.arange(len(near)) + PERIOD, len(near))
        places = np.flatnonzero(_whole(first, window) & (reach[ends] > reach[:-1]))
        hashes, text = sequence_hashes(words, window)[places], owners(first)[places]
        key, doc = part.column("key").to_numpy(), part.column("doc_id").fill_null(_LAST_ID).to_numpy()
        order, group, once = _groups(hashes, text)
        docs = doc[text[order]]
        start = np.flatnonzero(np.diff(group, prepend=-1))
        known = docs > np.minimum.reduceat(docs, start)[group] if len(start) else docs > 0
        yield _rows(hashes, key, text, places - first[text], order[once], known[once], ~known[once], doc)


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The texts without the words of the windows that start at the given places."""
    for part in slices(batches):
        words, first = word_hashes(part.column("text"))
        starts = np.flatnonzero(_same_places(sequence_hashes(words, window), first, part.column("places")))
        covered = np.zeros(len(words) + 1, np.int64)
        covered[starts] += 1
        covered[starts + window] -= 1
        whole_copy = part.column("copy").fill_null(False).to_numpy(zero_copy_only=False) & (np.diff(first) >= window)
        keep = (np.cumsum(covered)[:-1] == 0) & ~np.repeat(whole_copy, np.diff(first))
        kept_before = np.append(0, np.cumsum(keep))[first]
        data, offsets = text_bytes(part.column("text"))
        kept = [
            b" ".join(compress(data[a:b].tobytes().split(), keep[i:j])).decode()
            for a, b, i, j in zip(offsets, offsets[1:], first, first[1:], strict=False)
        ]
        n_words = np.diff(first)
        yield pa.record_batch(
            [part.column("doc_id"), pa.array(n_words), pa.array(n_words - np.diff(kept_before)), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def _whole(first: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether a run of that length from it stays in its text."""
    return np.arange(first[-1]) + length <= np.repeat(first[1:], np.diff(first))


def _at_cover(first: np.ndarray) -> np.ndarray:
    """For each word, whether it stands at a cover position of its text."""
    return np.isin((np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))) % PERIOD, COVER)


def _groups(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that brings equal hashes together, each entry's group in it, and which are a text's first in the group."""
    order = np.argsort(hashes, kind="stable")
    new = np.diff(hashes[order], prepend=np.uint64(0)) != 0
    new[:1] = True
    return order, np.cumsum(new) - 1, new | (np.diff(text[order], prepend=-1) != 0)


def _short(hashes: np.ndarray) -> np.ndarray:
    """48 bits are enough for anchors: a chance match only means a few more windows to compare."""
    return hashes >> np.uint64(15)


def _rows(hashes, key, text, at, chosen, known, asks, doc=None) -> pa.RecordBatch:
    """Rows in document order that name places by one number, which the shuffle compresses well.

    A place that asks the other slices is named by its hash, with a last bit of 0.  A place
    already known to be repeated is named by its word's index in the text and a last bit
    of 1, below a few bits that spread such rows over the partitions.
    """
    asked, told = np.sort(chosen[asks]), np.sort(chosen[known])
    spread = mix(key[text[told]].view(np.uint64) + at[told].astype(np.uint64)) >> np.uint64(48)
    index = at[told].astype(np.uint64)
    place = np.append(hashes[asked] & ~np.uint64(1), spread << np.uint64(33) | index << np.uint64(1) | np.uint64(1))
    rows = text[np.append(asked, told)]
    columns = {"key": key[rows]} | ({} if doc is None else {"doc": doc[rows]}) | {"place": place.view(np.int64)}
    return pa.RecordBatch.from_pydict(columns)


def _same_places(hashes: np.ndarray, first: np.ndarray, places: pa.Array) -> np.ndarray:
    """For each word, whether its text has the run of words that starts there at one of the text's given places."""
    counts = places.value_lengths().fill_null(0).to_numpy()
    text = np.repeat(np.arange(len(counts)), counts)
    place = places.flatten().to_numpy().view(np.uint64)
    told = place & np.uint64(1) == 1
    index = (place >> np.uint64(1) & np.uint64(2**32 - 1)).astype(np.int64) + first[text]
    place = np.where(told, hashes[np.where(told, index, 0)] if len(hashes) else place, place) & ~np.uint64(1)
    out = np.zeros(first[-1], bool)
    out[: len(hashes)] = np.isin(_own(hashes & ~np.uint64(1), owners(first)[: len(hashes)]), _own(place, text))
    return out


def _own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(hashes ^ mix(text.astype(np.uint64)))
