"""Joins against small dimension tables such as the zone lookup.

A lookup is broadcast only after its size has been checked (a bounded count: at most
``max_rows + 1`` rows are read); a larger lookup falls back to a shuffled join, where
adaptive execution still splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(lookup)`` when it holds at most ``max_rows`` rows, else ``lookup``."""
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def join_lookup(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                how: str = "left", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``fact_key == lookup_key``; the lookup key column
    is dropped from the output.  With a unique lookup key a left join neither loses nor
    repeats a fact row."""
    side = bounded_broadcast(lookup, max_rows)
    joined = facts.join(side, facts[fact_key] == side[lookup_key], how)
    return joined.drop(side[lookup_key])


def zone_columns(zones: DataFrame, prefix: str, *cols: str) -> DataFrame:
    """Zone lookup restricted to ``location_id`` and ``cols``, renamed with a prefix."""
    return zones.select(F.col("location_id").alias(f"{prefix}location_id"),
                        *[F.col(c).alias(f"{prefix}{c}") for c in cols])
