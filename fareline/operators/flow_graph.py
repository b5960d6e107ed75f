"""Importance of locations in the trip flow graph (PageRank weighted by trip counts).

Links ``a -> b`` carry the trips from a to b.  A walker follows an out-link with
probability ``damping`` in proportion to its weight, and otherwise (or from a node
without out-links) jumps to a uniformly chosen node.  Because dangling nodes jump
with the same uniform distribution as the teleport, the scores are proportional to
the solution of the linear system ``y = damping * P^T y + 1/n`` (P without rows for
dangling nodes).  Its Jacobi iteration needs no global sum per step: each step is
one join of the link table with the current vector and one aggregation by target.
The vector is normalised once at the end.  Lineage is cut with ``checkpoint()``
every few steps, where convergence of the normalised scores is also measured.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import row_count
from fareline.session import checkpoint_root

DAMPING = 0.85
# Stop when no normalised score moved by more than this relative amount in a block of
# steps; the remaining error is then a small multiple of it.
TOLERANCE = 1e-9
MAX_ITERATIONS = 400
STEPS_PER_CHECKPOINT = 10
# Links handled per partition of the iteration; the graph is small (locations are a
# fixed domain), so a few partitions avoid scheduling many near-empty tasks per step.
LINKS_PER_PARTITION = 500_000


def flow_links(staged: DataFrame) -> DataFrame:
    """Weighted links ``src -> dst`` from trips with both locations known."""
    return (staged.where(F.col("pickup_location_id").isNotNull()
                         & F.col("dropoff_location_id").isNotNull())
            .groupBy(F.col("pickup_location_id").alias("src"),
                     F.col("dropoff_location_id").alias("dst"))
            .agg(row_count().alias("weight")))


def normalized_change(y: DataFrame, prev: DataFrame) -> float:
    """Largest relative change of any normalised score between two vectors.

    With ratios r = y / prev and R = sum(y) / sum(prev), node i's normalised score
    changes by |r_i / R - 1|; one aggregation gives the extreme ratios and both sums."""
    r = y.join(prev.withColumnRenamed("y", "prev"), "id").agg(
        F.max(F.col("y") / F.col("prev")).alias("hi"), F.min(F.col("y") / F.col("prev")).alias("lo"),
        F.sum("y").alias("sy"), F.sum("prev").alias("sp")).first()
    ratio = r["sy"] / r["sp"]
    return max(r["hi"] / ratio - 1.0, 1.0 - r["lo"] / ratio)


def flow_rank(staged: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE,
              max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """``location_id, score, out_trips, in_trips`` for every node; scores sum to 1.

    The transition table is hash-partitioned by source once and kept; each step's
    aggregation by target produces the vector hash-partitioned the same way, so the
    next join reads both sides in place: one shuffle (of at most one row per link)
    per step and no broadcast.  Partitions are sized to the number of links.  Every node also sends itself a zero so that nodes
    without in-links keep their row."""
    spark = staged.sparkSession
    checkpoint_root(spark)
    links = flow_links(staged).checkpoint()
    parts = max(1, math.ceil(links.count() / LINKS_PER_PARTITION))
    out_w = links.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("out_trips"))
    in_w = links.groupBy(F.col("dst").alias("id")).agg(F.sum("weight").alias("in_trips"))
    nodes = (links.select(F.col("src").alias("id"))
             .union(links.select(F.col("dst").alias("id"))).distinct()
             .repartition(parts, "id")).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame(
            [], "location_id bigint, score double, out_trips bigint, in_trips bigint")
    transition = (links.join(out_w, links["src"] == out_w["id"])
                  .select(F.col("src").alias("id"), "dst",
                          (F.col("weight") / F.col("out_trips")).alias("p"))
                  .repartition(parts, "id")).checkpoint()
    zeros = nodes.select("id", F.lit(0.0).alias("inflow"))
    base = 1.0 / n
    # Each location's share of incoming trips is close to its score, up to the common factor.
    arriving = F.coalesce("in_trips", F.lit(0)) / F.lit(links.agg(F.sum("weight")).first()[0])
    y = (nodes.join(in_w, "id", "left")
         .select("id", (arriving * damping / (1 - damping) + F.lit(base)).alias("y")))
    done = 0
    while done < max_iterations:
        prev = y
        for _ in range(STEPS_PER_CHECKPOINT):
            flow = (transition.join(y, "id")
                    .select(F.col("dst").alias("id"),
                            (F.col("p") * F.col("y")).alias("inflow")))
            y = (flow.unionByName(zeros).repartition(parts, "id").groupBy("id")
                 .agg((F.lit(damping) * F.sum("inflow") + F.lit(base)).alias("y")))
        y = y.checkpoint()
        done += STEPS_PER_CHECKPOINT
        if normalized_change(y, prev) < tolerance:
            break
    else:
        raise RuntimeError(f"flow rank: not converged after {done} steps")
    total = y.agg(F.sum("y")).first()[0]
    return (y.join(out_w, "id", "left").join(in_w, "id", "left")
            .select(F.col("id").alias("location_id"), (F.col("y") / F.lit(total)).alias("score"),
                    F.coalesce("out_trips", F.lit(0)).cast("bigint").alias("out_trips"),
                    F.coalesce("in_trips", F.lit(0)).cast("bigint").alias("in_trips")))
