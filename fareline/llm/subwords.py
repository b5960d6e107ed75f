"""Subword encoding with merge dropout, and its inverse."""

from __future__ import annotations

import heapq
import os
import re
import sys
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.words import mix, slices

SPACE = "▁"
#: Stands for the character SPACE itself while a text is encoded; no text can hold it.
_LITERAL = "\udfff"
DROPOUT = 0.1
#: Chunks of up to this length are merged many at a time, longer ones each with an agenda.
_SHORT = 48
#: Pieces of segmentations that are kept from one batch to the next.
_CACHED_PIECES = 2_000_000
#: Texts that are encoded at a time have so many bytes, and so many rows are decoded at a time.
_ENCODED_BYTES, _DECODED_ROWS = 1 << 20, 256
#: Comes after every merge.
_NO_MERGE = np.iinfo(np.int32).max
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class MergeModel:
    """The merges of a SentencePiece BPE model with byte fallback, spaces kept as they are."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = {model.id_to_piece(i): i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # By character; one outside the vocabulary has its negative code.
        self.char_ids = -np.arange(1, sys.maxunicode + 2, dtype=np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        self.char_ids[ord(_LITERAL)] = -ord(SPACE) - 1
        self.bytes_of = [b""] * len(model)
        for piece, i in pieces.items():
            self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        self.texts = pa.array(self.bytes_of, pa.binary())
        ranked = sorted((p for p in pieces if len(p) > 1), key=lambda p: -model.get_score(pieces[p]))
        merges = {
            (pieces[p[:k]] << 32 | pieces[p[k:]]): (rank, pieces[p])
            for rank, p in enumerate(ranked)
            for k in range(1, len(p))
            if p[:k] in pieces and p[k:] in pieces
        }
        self.merges = merges
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks, self.merged = (np.array([merges[k][j] for k in self.pairs.tolist()], np.int64) for j in (0, 1))

    def symbols(self, text: str) -> np.ndarray:
        """Piece ids of characters; a character outside the vocabulary is its negative code."""
        return self.char_ids[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]

    def with_bytes(self, ids: list[int]) -> list[int]:
        """Replace characters outside the vocabulary by the pieces of their bytes."""
        if min(ids, default=0) >= 0:
            return ids
        return list(chain.from_iterable([i] if i >= 0 else self.byte_ids[list(chr(-i - 1).encode())].tolist() for i in ids))


def skipped(key: np.ndarray, merge: np.ndarray, dropout: float) -> np.ndarray:
    """Whether dropout skips a merge (place << 32 | piece) in the occurrence of a chunk that has this key."""
    return (mix(key + merge.astype(np.uint64)) >> np.uint64(11)).astype(np.float64) < dropout * 2.0**53


def merge_short(model: MergeModel, chunks: list[str], barred: list[tuple[int, ...]]) -> tuple[np.ndarray, ...]:
    """Merge all chunks side by side, without the merges barred in each: every turn does the best merge of each chunk.

    Returns the pieces and how many each chunk has, the merges done in order and how many each chunk has.
    """
    lengths = np.array([len(c) for c in chunks], np.int64)
    symbol = model.symbols("".join(chunks))
    chunk = np.repeat(np.arange(len(chunks), dtype=np.int32), lengths)
    start = (np.arange(len(chunk)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
    closed = np.repeat(np.arange(len(chunks)) << 38, [len(merges) for merges in barred])
    closed = np.sort(closed | np.fromiter(chain.from_iterable(barred), np.int64, len(closed)))
    none = np.zeros(0, np.int64)
    done, steps = [(none.astype(np.int32), none.astype(np.int32))], [(none, none)]
    # The merge of each symbol with the next one: its place in the order of merges, and the piece it makes.
    turn, piece = np.empty(len(symbol), np.int32), np.empty(len(symbol), np.int32)
    new = np.arange(len(symbol))
    while len(symbol):
        turn[new] = _NO_MERGE
        new = new[new < len(symbol) - 1]
        new = new[(chunk[new] == chunk[new + 1]) & (symbol[new] >= 0) & (symbol[new + 1] >= 0)]
        pair = symbol[new].astype(np.int64) << 32 | symbol[new + 1]
        at = np.minimum(np.searchsorted(model.pairs, pair), len(model.pairs) - 1)
        free = model.pairs[at] == pair
        if len(closed):
            code = chunk[new].astype(np.int64) << 38 | start[new].astype(np.int64) << 32 | model.merged[at]
            free &= closed[np.minimum(np.searchsorted(closed, code), len(closed) - 1)] != code
        new, at = new[free], at[free]
        turn[new], piece[new] = model.ranks[at] << 8 | start[new], model.merged[at]

        first = np.flatnonzero(np.diff(chunk, prepend=-1))
        sizes = np.diff(first, append=len(chunk))
        least = np.minimum.reduceat(turn, first)
        keep = np.repeat(least != _NO_MERGE, sizes)
        best = np.flatnonzero((turn == np.repeat(least, sizes)) & keep)
        steps.append((chunk[best], start[best].astype(np.int64) << 32 | piece[best]))
        done.append((chunk[~keep], symbol[~keep]))
        symbol[best] = piece[best]
        keep[best + 1] = False
        symbol, chunk, start, turn, piece = (x[keep] for x in (symbol, chunk, start, turn, piece))
        new = (np.cumsum(keep) - 1)[best]
        new = np.concatenate([new, new[new > 0] - 1])
    out: list[np.ndarray] = []
    for found in (done, steps):
        chunk, value = (np.concatenate([d[k] for d in found]) for k in (0, 1))
        order = np.argsort(chunk, kind="stable")
        chunk, value = chunk[order], value[order]
        if found is done and (value < 0).any():
            parts = [model.with_bytes([v]) for v in value[value < 0].tolist()]
            sizes = np.ones(len(value), np.int64)
            sizes[value < 0] = [len(p) for p in parts]
            chunk, value = np.repeat(chunk, sizes), np.repeat(value, sizes)
            value[value < 0] = list(chain.from_iterable(parts))
        out += [value, np.bincount(chunk, minlength=len(chunks))]
    return tuple(out)


def merge_long(model: MergeModel, chunk: str, key: int, dropout: float) -> list[int]:
    """Merge one chunk with an agenda of candidates, best first."""
    symbol = model.symbols(chunk).tolist()
    keys = np.array([key], np.uint64)
    after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def propose(i: int) -> None:
        j = after[i] if i >= 0 else len(symbol)
        if j < len(symbol) and symbol[i] >= 0 and symbol[j] >= 0 and (found := model.merges.get(symbol[i] << 32 | symbol[j])):
            if not (dropout and skipped(keys, np.array([i << 32 | found[1]]), dropout)[0]):
                heapq.heappush(agenda, (found[0], i, found[1], symbol[i], symbol[j]))

    for i in range(len(symbol)):
        propose(i)
    while agenda:
        _, i, piece, left, right = heapq.heappop(agenda)
        j = after[i]
        if symbol[i] != left or j >= len(symbol) or symbol[j] != right:
            continue
        symbol[i], symbol[j], after[i] = piece, None, after[j]
        if after[j] < len(symbol):
            before[after[j]] = i
        propose(before[i])
        propose(i)
    return model.with_bytes([s for s in symbol if s is not None])


class Encoder:
    """Encodes texts, with other draws for every occurrence of a chunk.

    Keeps the merges of each chunk and of its variants, in which some merges are barred;
    they don't depend on the draws.  An occurrence starts with the chunk's own merges.  If
    its draws skip one of them, it goes on to the variant without that merge.
    """

    def __init__(self, model_file: str, dropout: float):
        self.model, self.dropout = load(model_file), dropout
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.forks: dict[int, int] = {}
        self.chunks: list[str] = []
        self.barred: list[tuple[int, ...]] = []
        # Both have room at the end, for the next ones.
        self.pieces, self.merges = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64)
        self.piece_ends, self.merge_ends = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _add(self, chunks: list[str], barred: list[tuple[int, ...]], found: tuple[np.ndarray, ...]) -> range:
        first = len(self.chunks)
        self.chunks += chunks
        self.barred += barred
        pieces, n_pieces, merges, n_merges = found
        self.pieces, self.merges = _put(self.pieces, self.piece_ends[-1], pieces), _put(self.merges, self.merge_ends[-1], merges)
        self.piece_ends = np.concatenate([self.piece_ends, self.piece_ends[-1] + np.cumsum(n_pieces)])
        self.merge_ends = np.concatenate([self.merge_ends, self.merge_ends[-1] + np.cumsum(n_merges)])
        return range(first, len(self.chunks))

    def segment(self, chunks: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all chunks, and how many each has.  A chunk's key decides its draws."""
        if self.piece_ends[-1] > _CACHED_PIECES:
            self._clear()
        state = np.fromiter(map(self.known.get, chunks, repeat(-1)), np.int64, len(chunks))
        absent = np.flatnonzero(state < 0)
        found = [chunks[i] for i in absent.tolist()]
        new = [c for c in dict.fromkeys(found) if len(c) <= _SHORT]
        self.known.update(zip(new, self._add(new, [()] * len(new), merge_short(self.model, new, [()] * len(new))), strict=True))
        state[absent] = np.fromiter(map(self.known.get, found, repeat(-1)), np.int64, len(found))
        long = np.flatnonzero(state < 0)
        if len(long):
            found = [merge_long(self.model, chunks[i], int(keys[i]), self.dropout) for i in long]
            counts = np.array([len(f) for f in found])
            flat = np.fromiter(chain.from_iterable(found), np.int32)
            state[long] = self._add([""] * len(long), [()] * len(long), (flat, counts, np.zeros(0, np.int64), np.zeros(len(long), np.int64)))
        open_ = np.arange(len(chunks)) if self.dropout else long[:0]
        while len(open_):
            which, at = _ranges(self.merge_ends, state[open_])
            hit = np.flatnonzero(skipped(keys[open_][which], self.merges[at], self.dropout))
            hit = hit[np.diff(which[hit], prepend=-1) != 0]
            open_, at = open_[which[hit]], at[hit]
            # A merge's place among all merges tells the variant that it belongs to.
            forks, back = np.unique(at, return_inverse=True)
            new_forks = [f for f in forks.tolist() if f not in self.forks]
            if new_forks:
                parents = (np.searchsorted(self.merge_ends, new_forks, side="right") - 1).tolist()
                texts = [self.chunks[p] for p in parents]
                barred = [(*self.barred[p], int(self.merges[f])) for p, f in zip(parents, new_forks, strict=True)]
                self.forks.update(zip(new_forks, self._add(texts, barred, merge_short(self.model, texts, barred)), strict=True))
            state[open_] = np.array([self.forks[f] for f in forks.tolist()], np.int64)[back]
        return self.pieces[_ranges(self.piece_ends, state)[1]], np.diff(self.piece_ends)[state]

    def encode(self, texts: list[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts, and where each text's end (from 0)."""
        split = [_CHUNK.findall(SPACE + t.replace(SPACE, _LITERAL).replace(" ", SPACE)) if t else [] for t in texts]
        counts = np.array([len(x) for x in split], np.int64)
        ends = np.append(0, np.cumsum(counts))
        place = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
        keys = mix(mix(np.repeat(draws.view(np.uint64), counts)) + place.astype(np.uint64))
        pieces, sizes = self.segment(list(chain.from_iterable(split)), keys)
        return pieces, np.append(0, np.cumsum(sizes))[ends]


def _put(values: np.ndarray, end: int, more: np.ndarray) -> np.ndarray:
    """Write more values at the end of those in use, in an array of twice the size if they don't fit."""
    if end + len(more) > len(values):
        values = np.concatenate([values[:end], np.zeros(end + 2 * len(more), values.dtype)])
    values[end : end + len(more)] = more
    return values


def _ranges(ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions in the chosen ranges, one range after the other, each with its range's index in the choice."""
    sizes = ends[chosen + 1] - ends[chosen]
    which = np.repeat(np.arange(len(chosen)), sizes)
    return which, np.arange(len(which)) + (ends[chosen] - np.cumsum(sizes) + sizes)[which]


@cache
def load(model_file: str) -> MergeModel:
    return MergeModel(model_file)


def encode_documents(
    documents: DataFrame, model_file: str | None = None, seed: int = 0, dropout: float = DROPOUT
) -> DataFrame:
    """Add the column piece_ids: the text's SentencePiece ids, with varied segmentations.

    Pieces are merged best first, as the model says; a keyed hash skips some of the merges.
    Its key is the seed, the whole row and the word's place in the text.  So a word is cut
    anew wherever it occurs, and copies of a text differ if a column tells them apart (their
    doc_id, or a copy number), while reruns agree.  Columns with maps don't count.
    With dropout 0 the ids are those of the model itself,
    but for the character U+2581: the model takes it for a space, here its bytes are kept.
    `decode_documents` gives back the exact text.

    The model file (BPE with byte fallback) must be readable on every executor; it defaults
    to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.  Null and empty texts
    have no pieces.  Other columns are kept, but for one named piece_ids.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path, dropout)
        for part in slices(batches, limit=_ENCODED_BYTES):
            pieces, ends = encoder.encode(part.column("text").fill_null("").to_pylist(), part.column("piece_draw").to_numpy())
            column = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(pieces.astype(np.int32)))
            yield part.drop_columns(["piece_draw"]).append_column("piece_ids", column)

    kept = documents.drop("piece_ids", "piece_draw")
    schema = kept.withColumn("piece_ids", F.lit(None).cast("array<int>")).schema
    row = [F.col(f"`{name}`") for name, kind in kept.dtypes if "map<" not in kind]
    return kept.withColumn("piece_draw", F.xxhash64(F.lit(seed), *row)).mapInArrow(encode, schema)


def joined_pieces(model: MergeModel, ids: pa.ListArray) -> pa.Array:
    """The text that each list of pieces stands for, without the space that encoding puts first; empty for null."""
    ends = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    # The bytes of all pieces lie one after the other, so texts are only other cuts of them.
    _, offsets, data = model.texts.take(ids.flatten()).buffers()
    if not ends[-1]:
        return pa.array([""] * len(ids), pa.string())
    cuts = np.frombuffer(offsets, np.int32)[ends]
    filled = np.diff(ends) > 0
    data = np.delete(np.frombuffer(data, np.uint8)[: cuts[-1]], cuts[:-1][filled])
    cuts = (cuts - np.append(0, np.cumsum(filled))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts), pa.py_buffer(data)]).cast(pa.string())


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Replace the column piece_ids by decoded_text, the exact text that was encoded (empty for null)."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODED_ROWS):
                part = batch.slice(start, _DECODED_ROWS)
                texts = joined_pieces(load(path), part.column("piece_ids"))
                yield part.drop_columns(["piece_ids"]).append_column("decoded_text", texts)

    schema = encoded.drop("piece_ids").withColumn("decoded_text", F.lit("")).schema
    return encoded.mapInArrow(decode, schema)


def subwords_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The subword ids of every document, with merge dropout, and the text decoded from them."""
    encoded = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    encoded = encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), F.col("piece_ids").alias("ids"), "piece_ids")
    return decode_documents(encoded).withColumnRenamed("ids", "piece_ids")
