"""Groups of documents whose texts are nearly the same."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.storage import cut_lineage
from fareline.llm.words import mix, owners, sequence_hashes, slices, word_hashes

BANDS, ROWS = 32, 8
#: How often the members of a bucket are compared with one of them before the rest is compared in blocks.
HUB_TURNS = 2
#: Shingles that one side of a block holds, each text counted as a thousand more.
BLOCK_SHINGLES = 1_000_000
_EMPTY = np.uint64(2**64 - 1)


def link_near_copies(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents that are linked by the Jaccard similarity of their word shingles.

    Documents with equal shingle sets form one class.  Every class gets a sketch of fixed
    size, whose bands name candidates.  In each band bucket all members are compared with
    one of them, a few times over.  Where a bucket still holds several groups afterwards, the
    members outside its largest group are compared with all others, in blocks of bounded
    size.  Each link is confirmed on the full shingle sets (64-bit hashes).

    Takes doc_id and text; A-Z count as a-z.  A text shorter than a shingle is one shingle;
    a text without words (or null) has none and is linked with nothing.  Returns one row per
    input row: doc_id, n_shingles, component_id (smallest doc_id of the group) and kept
    (doc_id = component_id).  In a group without any doc_id, component_id is null and all
    rows are kept.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    percent = round(similarity * 100)
    sketches = cut_lineage(
        docs.mapInArrow(
            lambda x: _sketches(x, shingle_words), "doc_id long, key long, n_shingles long, class long, bands array<long>"
        )
    )
    classes = sketches.where("n_shingles > 0").groupBy("class").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    members = classes.select("class", "key", "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band")
    members = cut_lineage(members.join(shared, "band"))

    near = F.least("n", "other.n") * 100 >= F.greatest("n", "other.n") * percent
    links, groups = None, members.select("class", F.col("class").alias("group")).distinct()
    for turn in range(HUB_TURNS + 1):
        placed = members.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
        if turn < HUB_TURNS:
            hub = F.min(F.struct(F.xxhash64("class", F.lit(turn)), "class", "key", "n", "group")).alias("other")
            bands = placed.groupBy("band").agg(hub, (F.min("group") < F.max("group")).alias("open")).where("open")
            pairs = placed.join(bands.select("band", "other"), "band").where(near & (F.col("group") != F.col("other.group")))
            pairs = pairs.select("class", "key", "other.class", "other.key").toDF("class", "key", "other", "other_key")
            found = _confirmed(pairs.distinct(), docs, shingle_words, percent)
        else:
            found = _linked_in_blocks(placed, docs, shingle_words, percent)
        links = cut_lineage(found if links is None else links.union(found))
        groups = connect(links)

    placed = sketches.select("doc_id", "n_shingles", "class").join(groups, "class", "left")
    placed = placed.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("group", "class")))
    smallest = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    found = placed.join(smallest, "group", "left")
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    )


def near_copies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return link_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=3, similarity=0.85)


def connect(links: DataFrame) -> DataFrame:
    """The connected groups of links (class, other): each class with its group's smallest class.

    Alternates two steps until nothing changes: hang each node's larger neighbours on its
    smallest one, then its smaller ones.  The number of rounds grows with the logarithm of
    the longest chain.
    """
    edges = cut_lineage(
        links.select(F.greatest("class", "other").alias("node"), F.least("class", "other").alias("to")).where("node != to").distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        hung = both.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        smallest = hung.groupBy("node").agg(F.min("to").alias("least"))
        moved = hung.join(smallest, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = cut_lineage(moved.union(smallest.select("node", F.col("least").alias("to"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("to").alias("class")).distinct()
    return edges.select(F.col("node").alias("class"), F.col("to").alias("group")).union(roots.select("class", F.col("class").alias("group")))


def _shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, in order of text, with the index of the text."""
    words, first = word_hashes(texts, fold_case=True)
    hashes, text = [], []
    for n in range(1, length + 1):
        counts = np.diff(first)
        chosen = counts >= n if n == length else counts == n
        runs, owner = sequence_hashes(words, n), owners(first)
        starts = np.flatnonzero(np.arange(len(words)) + n <= np.repeat(first[1:], counts))
        starts = starts[chosen[owner[starts]]]
        hashes.append(runs[starts])
        text.append(owner[starts])
    hashes, text = np.concatenate(hashes), np.concatenate(text)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = (np.diff(hashes, prepend=np.uint64(0)) != 0) | (np.diff(text, prepend=-1) != 0)
    return hashes[new], text[new]


def _sketches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        hashes, text = _shingles(part.column("text"), length)
        n = np.bincount(text, minlength=part.num_rows)
        total = np.zeros(part.num_rows, np.uint64)
        np.add.at(total, text, mix(hashes))
        table = fast_sketches(hashes, text, part.num_rows).reshape(-1, BANDS, ROWS)
        bands = mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(1)) + np.zeros((part.num_rows, 1), np.uint64)
        for k in range(ROWS):
            bands = mix(bands ^ table[:, :, k])
        offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": part.column("doc_id"),
                "key": part.column("key"),
                "n_shingles": n,
                "class": mix(total ^ mix(n.astype(np.uint64))).view(np.int64),
                "bands": pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
            }
        )


def fast_sketches(items: np.ndarray, owner: np.ndarray, count: int, bins: int = BANDS * ROWS) -> np.ndarray:
    """One row of hashed bins per set; two sets agree in a bin with their Jaccard similarity.

    In each round every item is hashed into one bin, and bins that are still empty take the
    smallest value that falls into them.  Large sets fill all bins in the first rounds.  For
    whatever is left after as many rounds as bins, a second series of rounds sends all items
    to one given bin each, so every bin of a non-empty set is filled in the end.
    """
    table = np.full(count * bins, _EMPTY)
    for turn in range(2 * bins):
        if not len(items):
            break
        value = mix(items ^ mix(np.full(1, turn + 1, np.uint64)))
        spot = (value >> np.uint64(40)).astype(np.int64) * bins >> 24 if turn < bins else turn - bins
        cell = owner * bins + spot
        free = table[cell] == _EMPTY
        np.minimum.at(table, cell[free], _rank(value[free]))
        full = ~(table.reshape(count, bins) == _EMPTY).any(axis=1)
        going = ~full[owner]
        items, owner = items[going], owner[going]
    return table.reshape(count, bins)


def _rank(value: np.ndarray) -> np.ndarray:
    """A value below that of an empty bin, independent of the bin."""
    return mix(value) >> np.uint64(1)


def _texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row (key, text) for each of the keys."""
    return docs.select("key", "text").join(keys.distinct().hint("shuffle_hash"), "key").dropDuplicates(["key"])


def _linked_in_blocks(placed: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Pairs (class, other) that connect what is similar across the groups of each bucket.

    The members outside a bucket's largest group ask, all members answer.  Either side is
    dealt into blocks, and each block of askers meets each block of answers in one group of
    rows.  Members of the largest group never ask, so one large group costs no more than its size.
    """
    weight = F.sum(F.col("n") + 1000).alias("weight")
    sizes = placed.groupBy("band", "group").agg(weight)
    largest = F.max(F.struct("weight", "group")).alias("largest")
    bands = sizes.groupBy("band").agg(largest, F.sum("weight").alias("weight"), F.count("*").alias("groups")).where("groups > 1")
    blocks = lambda weight: F.ceil(weight / BLOCK_SHINGLES)
    bands = bands.select("band", "largest.group", blocks(F.col("weight") - F.col("largest.weight")).alias("asking"), blocks(F.col("weight")).alias("answering"))
    dealt = cut_lineage(placed.join(bands.withColumnRenamed("group", "largest"), "band"))

    own = lambda count: F.pmod(F.xxhash64("class"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    asking = dealt.where("group != largest").select("band", "class", "key", F.lit(True).alias("asks"), own("asking").alias("a"), every("answering").alias("b"))
    answering = dealt.select("band", "class", "key", F.lit(False).alias("asks"), every("asking").alias("a"), own("answering").alias("b"))
    rows = asking.union(answering).join(_texts(docs, dealt.select("key")), "key").drop("key")
    return rows.groupBy("band", "a", "b").applyInArrow(lambda block: _linked(block, length, percent), "class long, other long").distinct()


def _linked(block: pa.Table, length: int, percent: int) -> pa.Table:
    """Each text that is similar to others, with one text of its connected group in this block."""
    asks = block.column("asks").to_numpy()
    name = block.column("class").to_numpy()
    hashes, row = _shingles(block.column("text").combine_chunks(), length)
    n = np.bincount(row, minlength=len(name))
    _, item = np.unique(hashes, return_inverse=True)
    order = np.argsort(item, kind="stable")
    item, row = item[order], row[order]
    common = np.zeros((asks.sum(), (~asks).sum()), np.float32)
    different = int(item[-1]) + 1
    width = min(different, max(1, (4 << 20) // len(name)))
    for start in range(0, different, width):
        part = slice(*np.searchsorted(item, (start, start + width)))
        held = np.zeros((len(name), width), np.float32)
        held[row[part], item[part] - start] = 1
        common += held[asks] @ held[~asks].T
    similar = 100 * common >= percent * (n[asks][:, None] + n[~asks] - common)

    last = similar.shape[1]
    group, before = np.arange(last), None
    while before is None or (group != before).any():
        before = group
        asked = np.where(similar, group, last).min(axis=1, initial=last)
        group = np.minimum(group, np.where(similar, asked[:, None], last).min(axis=0, initial=last))
    found = asked < last
    left = np.concatenate([name[asks][found], name[~asks]])
    right = name[~asks][np.concatenate([asked[found], group])]
    return pa.table({"class": left[left != right], "other": right[left != right]})


def _confirmed(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (class, other) whose full shingle sets are similar enough."""
    pairs = cut_lineage(pairs)
    texts = _texts(docs, pairs.select("key").union(pairs.select("other_key")))
    both = pairs.join(texts, "key").drop("key").join(texts.select(F.col("key").alias("other_key"), F.col("text").alias("other_text")), "other_key")
    return both.select("class", "other", "text", "other_text").mapInArrow(
        lambda x: _similar(x, length, percent), "class long, other long"
    )


def _similar(batches: Iterator[pa.RecordBatch], length: int, percent: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        left, left_row = _shingles(part.column("text"), length)
        right, right_row = _shingles(part.column("other_text"), length)
        own = [mix(h ^ mix(row.astype(np.uint64))) for h, row in ((left, left_row), (right, right_row))]
        common = np.bincount(left_row[np.isin(*own)], minlength=part.num_rows)
        union = np.bincount(left_row, minlength=part.num_rows) + np.bincount(right_row, minlength=part.num_rows) - common
        yield part.select(["class", "other"]).filter(pa.array(100 * common >= percent * union))
