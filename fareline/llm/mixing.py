"""Mixing of sources to target weights, measured in words."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.columns import brought_back, set_aside
from fareline.llm.storage import cut_lineage
from fareline.llm.words import words_column

MOST_REPEATS = 3
#: Words of each source's budget that are left to the exact fit.
FITTED_WORDS = 4096


def repeating_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3 ... for the sources in their order."""
    return [1.0 + k % 3 for k in range(len(sources))]


def mix_sources(
    documents: DataFrame,
    weights: Callable[[Sequence[str | None]], Sequence[float]] = repeating_weights,
    seed: int = 0,
) -> DataFrame:
    """Decide how often a mix takes each document, so that sources reach their shares of words.

    The mix is as large as the input.  A source's target is its weight's share of it, but at
    most three times the source; what is over goes to the other sources by weight.  A source
    is taken whole as often as its target holds it.  The rest of its budget is spent on a
    seeded choice: the documents are counted by exact length, every length gives its share,
    and a bounded knapsack over the counts fits the last few thousand words.  Of each length
    the documents with the smallest seeded hashes are taken; the hash's first 12 bits find
    the range where the choice ends, so no large group is sorted whole.

    Takes doc_id, text and source.  `weights` gets the sources in code point order, null
    last.  There is one row per source on the driver.  Returns one row per input row with
    the input's columns and size, source_size, target (of the source), times, taken (words);
    input columns with these names are replaced.
    A null text has size 0; repeated rows are separate documents.  Reruns agree.
    """
    added = ["size", "source_size", "target", "times", "taken"]
    used = ("doc_id", "text", "source")
    others = [c for c in documents.columns if c.lower() not in added]
    docs = set_aside(documents, *used)
    docs = docs.withColumn("size", F.size(words_column(F.col("text"))).cast("long"))
    docs = docs.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    docs = docs.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")))
    docs = docs.withColumn("range", F.shiftright("draw", 52))

    counts = cut_lineage(docs.groupBy("name", "size", "range").agg(F.count("*").alias("n")))
    spark = documents.sparkSession
    sizes = {r["name"]: int(r["words"]) for r in counts.groupBy("name").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    names = sorted(sizes, key=lambda name: (name == "", name))
    goals = targets([sizes[n] for n in names], weights([n[1:] if n else None for n in names]))
    sources = spark.createDataFrame(
        [(n, sizes[n], float(t)) for n, t in zip(names, goals, strict=True)], "name string, source_size long, target double"
    )

    lengths = counts.groupBy("name", "size").agg(F.sum("n").alias("n")).join(F.broadcast(sources), "name")
    plan = lengths.groupBy("name").applyInPandas(_plan, "name string, size long, source_size long, target double, whole int, extra long")
    running = Window.partitionBy("name", "size").orderBy("range")
    upto = counts.withColumn("upto", F.sum("n").over(running))
    cuts = upto.join(plan.select("name", "size", "extra"), ["name", "size"]).where("upto >= extra and upto - n < extra")
    cuts = cuts.select("name", "size", F.col("range").alias("end"), (F.col("extra") - F.col("upto") + F.col("n")).alias("first"))
    plan = cut_lineage(plan.join(cuts, ["name", "size"], "left"))

    placed = docs.join(plan, ["name", "size"])
    # Only the rows of the range where the choice ends are put in order; equal rows are told apart by their number.
    at_end = F.coalesce(F.col("range") == F.col("end"), F.lit(False))
    number = F.row_number().over(Window.partitionBy("name", "size").orderBy("draw"))
    sure = placed.where(~at_end).withColumn("more", F.coalesce(F.col("range") < F.col("end"), F.lit(False)))
    chosen = placed.where(at_end).withColumn("more", number <= F.col("first"))
    mixed = sure.union(chosen).withColumn("times", F.col("whole") + F.col("more").cast("int")).withColumn("taken", F.col("times") * F.col("size"))
    return mixed.select(*brought_back(others, *used), *added)


def source_mix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def targets(sizes: Sequence[int], weights: Sequence[float], most: int = MOST_REPEATS) -> list[float]:
    """Share the sum of the sizes by weight; shares stop at `most` times their size, the excess goes to the others."""
    left, free, out = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while free:
        unit = left / sum(weights[i] for i in free)
        over = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in over or free:
            out[i] = float(most * sizes[i]) if over else unit * weights[i]
        left -= sum(out[i] for i in over)
        free = free - over if over else set()
    return out


def fit_budget(budget: int, sizes: Sequence[int], counts: Sequence[int]) -> list[int]:
    """How many items of each size to take so that their sum comes closest to the budget from below.

    Bounded knapsack: the bits of a number say which sums can be reached; counts are split
    into powers of two, and the choices are read back from the last sum.
    """
    reach, steps, mask = 1, [], (1 << (budget + 1)) - 1
    for k, (size, count) in enumerate(zip(sizes, counts, strict=True)):
        count = min(count, budget // size) if size else 0
        part = 1
        while count:
            part = min(part, count)
            steps.append((k, part, reach))
            reach |= reach << (part * size) & mask
            count -= part
            part *= 2
    at, taken = reach.bit_length() - 1, [0] * len(sizes)
    for k, part, before in reversed(steps):
        if not before >> at & 1:
            taken[k] += part
            at -= part * sizes[k]
    return taken


def _plan(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source, how many documents of each length to take besides taking all of them `whole` times."""
    lengths = lengths.sort_values("size", ascending=False, ignore_index=True)
    size, n = lengths["size"].to_numpy(), lengths["n"].to_numpy()
    total, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
    whole = min(int(target // total), MOST_REPEATS) if total else 0
    budget = round(target - whole * total) if whole < MOST_REPEATS else 0
    share = max(0, budget - FITTED_WORDS) / total if total else 0.0
    extra, spent, due = np.zeros(len(size), np.int64), 0, 0.0
    for k in range(len(size)):
        due += share * float(size[k]) * float(n[k])
        extra[k] = min(int(n[k]), max(0, int((due - spent) // size[k]))) if size[k] else 0
        spent += int(extra[k]) * int(size[k])
    if budget > spent:
        extra += fit_budget(budget - spent, size.tolist(), (n - extra).tolist())
    return lengths[["name", "size", "source_size", "target"]].assign(whole=whole, extra=extra)
