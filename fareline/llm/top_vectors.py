"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.storage import cut_lineage

SCALE = 256
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
#: Final scores are resolved once no more than so many vectors beyond the wanted ones are open.
_OPEN = 64


def top_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The candidates with the highest integer inner products for each query.

    Components x become floor(256 * x).  Queries meet candidates in blocks of bounded size.
    In a block every component has a list of the vectors, sorted by its value.  The lists
    are read in order, each from the end that helps the query.  What is read gives bounds of
    every score; once no other vector can reach the best ones, their scores are resolved.
    Vectors are never looked up before that.  The bounds are looked at whenever half of what
    was unread has been read.

    Both tables have vec_id and embedding; other columns are ignored.  Returns query_id, rank
    (from 1), vec_id, score; of equal scores the smaller vec_id is first.  A query isn't
    compared with vectors of its own vec_id.  Rows without vec_id, null vectors and vectors
    with null or non-finite components take no part; repeated rows count once; components
    that one of two vectors lacks count as 0.
    """
    found = cut_lineage(_usable(vectors))
    asked = cut_lineage(_usable(queries))
    blocks = max(1, math.ceil(found.count() / BLOCK_VECTORS))
    parts = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    own = F.xxhash64("vec_id", "numbers")
    found = found.withColumn("block", F.pmod(own, F.lit(blocks))).withColumn("part", F.expr(f"explode(sequence(0L, {parts - 1}L))"))
    asked = asked.withColumn("part", F.pmod(own, F.lit(parts))).withColumn("block", F.expr(f"explode(sequence(0L, {blocks - 1}L))"))
    best = (
        found.groupBy("block", "part")
        .cogroup(asked.groupBy("block", "part"))
        .applyInArrow(lambda x, q: _best_of_block(x, q, count), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def top_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def _usable(vectors: DataFrame) -> DataFrame:
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", numbers.alias("numbers")).distinct()


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = table.column("numbers").combine_chunks()
    lengths = numbers.value_lengths().to_numpy()
    out = np.zeros((table.num_rows, width), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = numbers.flatten().to_numpy()
    return table.column("vec_id").to_numpy(), out


def _best_of_block(vectors: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    found = []
    if vectors.num_rows and queries.num_rows:
        width = max(1, *(max(t.column("numbers").combine_chunks().value_lengths().to_pylist()) for t in (vectors, queries)))
        ids, x = _matrix(vectors, width)
        names, q = _matrix(queries, width)
        found = search_lists(ids, x, names, q, count)
    query, vector, score = (np.concatenate([f[k] for f in found]) if found else np.zeros(0) for k in range(3))
    return pa.table({"query_id": query.astype(np.int64), "vec_id": vector.astype(np.int64), "score": score.astype(np.int64)})


def search_lists(ids: np.ndarray, x: np.ndarray, names: np.ndarray, q: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, vector ids and scores of the best vectors of each query, in parts."""
    lists = np.sort(x, axis=0).astype(float)
    # Bounds are sums of doubles; scores are sums of integers.
    values, weights, unread = x.astype(float), q.astype(float), len(x)
    rounding = np.abs(weights) @ np.abs(values).max(axis=0) * (4 * x.shape[1] * np.finfo(float).eps)
    out = []
    while len(q):
        unread //= 2
        low, high = _bounds(values, lists, weights, len(x) - unread)
        own = names[:, None] == ids
        low[own] = high[own] = -np.inf
        enough = np.partition(low, -count, axis=1)[:, -count] if len(x) > count else np.full(len(q), -np.inf)
        candidates = (high >= (enough - rounding)[:, None]) & ~own
        settled = (candidates.sum(axis=1) <= count + _OPEN) | (unread == 0)
        for k in np.flatnonzero(settled):
            at = np.flatnonzero(candidates[k])
            score = x[at] @ q[k]
            best = np.lexsort((ids[at], -score))[:count]
            out.append((np.full(len(best), names[k]), ids[at[best]], score[best]))
        names, q, weights, rounding = (a[~settled] for a in (names, q, weights, rounding))
    return out


def _bounds(x: np.ndarray, lists: np.ndarray, q: np.ndarray, read: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest possible scores after so many entries of each list.

    An unread component lies between the last entry read and the far end of its list.
    """
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    last_up, last_down = lists[-read], lists[read - 1]
    from_top, from_bottom = x >= last_up, x <= last_down
    low = up @ np.where(from_top, x, lists[0]).T + down @ np.where(from_bottom, x, lists[-1]).T
    high = up @ np.where(from_top, x, last_up).T + down @ np.where(from_bottom, x, last_down).T
    return low, high
