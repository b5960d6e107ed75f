"""Scores of texts by a class-based bigram model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.storage import cut_lineage
from fareline.llm.words import mix, slices, text_bytes, word_hashes

CLASSES = 64
#: The most frequent words, which are moved between classes until none moves any more.
LEADING_WORDS = 1024
#: Classes and counts of so many frequent words are at hand in every task; those of the others are joined.
KNOWN_WORDS = 1 << 16
_END = np.uint64(0x5851F42D4C957F2D)
_PRIOR = 5.0
_UNKNOWN = 255


def score_texts(documents: DataFrame, training: Column, leading: int = LEADING_WORDS, known: int = KNOWN_WORDS) -> DataFrame:
    """Score every text by the base-10 logarithm of its probability.

    Each word belongs to a class.  The model multiplies the probability of a class after the
    class before it by that of the word within its class.  Exchange clustering finds the
    classes of the leading words: they move, one at a time, to where they raise the likelihood
    of the training texts most.  Then every other training word joins the class where it
    raises that likelihood most, judged by all words that it stands beside.  How often one
    class follows another is then counted over all training texts.  Words that don't occur in
    training count as one more word of the class with the most words.

    `training` tells which documents the model learns from.  A-Z count as a-z; an end token
    follows the last word of each text.  Takes doc_id and text; other columns are ignored.
    Returns one row per input row: doc_id, trained, n_tokens, n_known (tokens that occur in
    training), train_tokens, base_score (of a smoothed model of single words), score.  A
    null text has no words; one with a null `training` isn't learnt from.  `known` changes
    how much is joined, not the result.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("trained"))
    seen = docs.where("trained").select("text")
    counts = cut_lineage(seen.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end = int(_END.view(np.int64))
    top = counts.where(F.col("word") != end).orderBy(F.desc("n"), "word").limit(leading - 1).toArrow()
    leaders = np.append(end, top.column("word").to_numpy())

    context = documents.sparkSession.sparkContext
    order = np.argsort(leaders)
    shared = context.broadcast((leaders[order], order))
    pairs = seen.mapInArrow(lambda x: _neighbours(x, shared.value), "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    size = len(leaders) + 1
    together = np.bincount(pairs.column("pair").to_numpy(), pairs.column("n").to_numpy(), size * size).reshape(size, size)
    classes = exchange(together[:-1, :-1], together.sum(axis=0)[:-1])
    member = np.eye(CLASSES + 1)[np.append(classes, CLASSES)]
    table = member.T @ together @ member

    placing = context.broadcast((leaders[order], classes[order], table))
    beside = seen.mapInArrow(lambda x: _contexts(x, placing.value), "word long, beside int, n long").repartition("word")
    beside = beside.groupBy("word", "beside").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("beside", "n")).alias("beside"))
    placed = cut_lineage(beside.mapInArrow(lambda x: _place(x, placing.value[2]), "word long, class int, n long"))
    members = placed.groupBy("class").count().toArrow()
    types = np.bincount(classes, minlength=CLASSES)
    types[members.column("class").to_numpy()] += members.column("count").to_numpy()

    common = placed.orderBy(F.desc("n"), "word").limit(known).toArrow()
    words = np.append(leaders, common.column("word").to_numpy())
    order = np.argsort(words)
    n = np.append(together.sum(axis=0)[:-1], common.column("n").to_numpy())
    of = np.append(classes, common.column("class").to_numpy())
    model = context.broadcast((words[order], n[order], of[order]))
    found = cut_lineage(
        docs.select("doc_id", "trained", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
            lambda x: _classified(x, model.value),
            "doc_id long, trained boolean, row long, n_tokens long, known long, emitted double, classes binary, rare array<struct<word: long, at: long>>",
        )
    )
    rare = found.select("row", F.inline("rare")).join(placed, "word", "left")
    place = F.col("at") * CLASSES + F.coalesce("class", F.lit(int(np.argmax(types))))
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_emitted"), F.collect_list(place).alias("places")
    )
    whole = found.join(rare, "row", "left").select(
        "doc_id",
        "trained",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("emitted") + F.coalesce("rare_emitted", F.lit(0.0))).alias("emitted"),
        "classes",
        F.coalesce("places", F.array().cast("array<long>")).alias("places"),
    )
    scored = "doc_id long, trained boolean, n_tokens long, n_known long, emitted double"
    whole = cut_lineage(whole.mapInArrow(_completed, f"{scored}, classes binary"))
    follow = whole.where("trained").select("classes").mapInArrow(_transitions, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.bincount(follow.column("pair").to_numpy(), follow.column("n").to_numpy(), CLASSES * CLASSES).reshape(CLASSES, CLASSES)
    costs = context.broadcast(_class_costs(table, types))
    return whole.mapInArrow(lambda x: _costs(x, *costs.value), f"{scored}, cost double").select(
        "doc_id",
        "trained",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("emitted") - F.col("n_tokens") * float(np.log10(total + 0.5 * (different + 1)))).alias("base_score"),
        (F.col("emitted") - F.col("cost")).alias("score"),
    )


def text_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model that a fifth of them, chosen by doc_id, takes no part in."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exchange(together: np.ndarray, tokens: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of each unit, given how often units follow each other.

    Starts with the most frequent units apart.  A unit is taken out of its class and put
    where the likelihood of the class bigrams becomes largest, until a pass moves none.  Gains
    below a billionth of the likelihood's size don't count: they may be rounding.
    """
    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    units = len(together)
    order = np.argsort(-tokens, kind="stable")
    of = np.empty(units, np.int64)
    of[order] = np.arange(units) % classes
    member = np.eye(classes)[of]
    table = member.T @ together @ member
    after, before = together @ member, together.T @ member
    every = np.arange(classes)
    least = 1e-9 * float(gain(together.sum()))
    moved = True
    while moved:
        moved = False
        for u in order[tokens[order] > 0]:
            old, loop = of[u], together[u, u]
            follows, leads = after[u].copy(), before[u].copy()
            follows[old] -= loop
            leads[old] -= loop
            table[old] -= follows
            table[:, old] -= leads
            table[old, old] -= loop
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            better = (gain(table + follows) - gain(table)).sum(axis=1) + (gain(table + leads[:, None]) - gain(table)).sum(axis=0)
            corner = table[every, every]
            better += gain(corner + follows + leads + loop) - gain(corner + follows) - gain(corner + leads) + gain(corner)
            # The word's neighbours keep their places, so their classes' totals include it wherever it goes.
            rows, columns = rows + leads, columns + follows
            better -= gain(rows + follows.sum() + loop) - gain(rows) + gain(columns + leads.sum() + loop) - gain(columns)
            new = int(np.argmax(better))
            if better[new] <= better[old] + least:
                new = old
            table[new] += follows
            table[:, new] += leads
            table[new, new] += loop
            if new != old:
                moved = True
                of[u] = new
                after[:, old] -= together[:, u]
                after[:, new] += together[:, u]
                before[:, old] -= together[u]
                before[:, new] += together[u]
    return of


def _class_costs(table: np.ndarray, types: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Negative log10 of the class transitions, and log10 of what word counts are divided by in each class."""
    share = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    moves = (table + _PRIOR * share) / (table.sum(axis=1, keepdims=True) + _PRIOR)
    new = np.arange(CLASSES) == np.argmax(types)
    return -np.log10(moves), np.log10(np.maximum(table.sum(axis=0) + 0.5 * (types + new), 0.5))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the index of each text's first one."""
    words, first = word_hashes(texts, fold_case=True)
    return np.insert(words, first[1:], _END).view(np.int64), first + np.arange(len(first))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        word, n = np.unique(_tokens(part.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": word, "n": n})


def _look_up(words: np.ndarray, known: np.ndarray, values: np.ndarray, other: int) -> np.ndarray:
    """The value of each word in a sorted list of words."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, values[at], other)


def _before(unit: np.ndarray) -> np.ndarray:
    """The token before each one.  All texts end alike, so the one before a text's first word is any text's last."""
    return np.roll(unit, 1)


def _neighbours(batches: Iterator[pa.RecordBatch], leaders: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often one leading word, or any other word, follows another in the texts of this task."""
    size = len(leaders[0]) + 1
    counts = np.zeros(size * size, np.int64)
    for part in slices(batches):
        unit = _look_up(_tokens(part.column("text"))[0], *leaders, size - 1)
        counts += np.bincount(_before(unit) * size + unit, minlength=size * size)
    pair = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"pair": pair.astype(np.int32), "n": counts[pair]})


def _contexts(batches: Iterator[pa.RecordBatch], leaders: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    """The classes before and after each word that isn't a leading one, as one number."""
    for part in slices(batches):
        words, _ = _tokens(part.column("text"))
        of = _look_up(words, *leaders[:2], CLASSES)
        beside = _before(of) * (CLASSES + 1) + np.roll(of, -1)
        other = of == CLASSES
        words, beside = words[other], beside[other]
        _, at, n = np.unique(mix(words.view(np.uint64) + mix(beside.astype(np.uint64) + _END)), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words[at], "beside": beside[at].astype(np.int32), "n": n})


def _place(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The class and count of each word.

    A word's counts are small beside those of a class.  So the likelihood gained is the sum, over
    the word's neighbours, of the logarithm of how often the class has such neighbours.
    """
    size = CLASSES + 1
    after = np.log((table[:-1] + 1) / (table[:-1].sum(axis=1, keepdims=True) + size))
    before = np.log((table[:, :-1] + 1) / (table[:, :-1].sum(axis=0) + size))
    for batch in batches:
        found, rows = batch.column("beside"), batch.num_rows
        row = np.repeat(np.arange(rows), found.value_lengths().to_numpy())
        beside, n = (found.flatten().field(k).to_numpy() for k in (0, 1))
        leads = np.bincount(row * size + beside // size, n, rows * size).reshape(rows, size)
        follows = np.bincount(row * size + beside % size, n, rows * size).reshape(rows, size)
        of = np.argmax(leads @ before + follows @ after.T, axis=1)
        total = np.bincount(row, n, rows).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"word": batch.column("word"), "class": of.astype(np.int32), "n": total})


def _classified(batches: Iterator[pa.RecordBatch], model: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    """The class of each token, one byte each, and what the known words of each text add to its score.  Lists the other words."""
    known, counts, classes = model
    for part in slices(batches):
        words, first = _tokens(part.column("text"))
        rows, text = part.num_rows, np.repeat(np.arange(part.num_rows), np.diff(first))
        of = _look_up(words, known, classes, _UNKNOWN)
        common = of != _UNKNOWN
        n = _look_up(words[common], known, counts, 0)
        rare = np.flatnonzero(~common)
        ends = np.append(0, np.cumsum(np.bincount(text[rare], minlength=rows)))
        columns = {c: part.column(c) for c in ("doc_id", "trained", "row")}
        columns |= {"n_tokens": np.diff(first), "known": np.bincount(text[common][n > 0], minlength=rows)}
        columns |= {"emitted": np.bincount(text[common], np.log10(n + 0.5), rows).astype(float), "classes": _binary(of, first)}
        others = pa.StructArray.from_arrays([pa.array(words[rare]), pa.array(rare - first[text[rare]])], ["word", "at"])
        yield pa.RecordBatch.from_pydict(columns | {"rare": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), others)})


def _binary(of: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(of.astype(np.uint8))])


def _completed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill in the classes of the words that were looked up apart."""
    for batch in batches:
        of, first = text_bytes(batch.column("classes"))
        places = batch.column("places")
        found = places.flatten().to_numpy()
        of = of.copy()
        of[np.repeat(first[:-1], places.value_lengths().to_numpy()) + found // CLASSES] = found % CLASSES
        columns = {c: batch.column(c) for c in ("doc_id", "trained", "n_tokens", "n_known", "emitted")}
        yield pa.RecordBatch.from_pydict(columns | {"classes": _binary(of, first)})


def _transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often one class follows another in the texts of this task."""
    counts = np.zeros(CLASSES * CLASSES, np.int64)
    for batch in batches:
        of = text_bytes(batch.column("classes"))[0].astype(np.int64)
        counts += np.bincount(_before(of) * CLASSES + of, minlength=CLASSES * CLASSES)
    pair = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"pair": pair.astype(np.int32), "n": counts[pair]})


def _costs(batches: Iterator[pa.RecordBatch], moves: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What the classes of each text take from its score."""
    for batch in batches:
        if not batch.num_rows:
            continue
        of, first = text_bytes(batch.column("classes"))
        cost = np.add.reduceat(moves[_before(of), of] + sizes[of], first[:-1])
        columns = {c: batch.column(c) for c in ("doc_id", "trained", "n_tokens", "n_known", "emitted")}
        yield pa.RecordBatch.from_pydict(columns | {"cost": cost})
