"""How far the values of each monthly batch have moved from those of the batch before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import share
from fareline.operators.running import running_sums
from fareline.schemas import LANDED_PERIOD
from fareline.session import checkpoint_root

# Amounts are compared by the greatest difference between their running shares, codes by
# the share of rows that would have to change their code.
DRIFT_AMOUNTS = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
DRIFT_CODES = ["VendorID", "RatecodeID", "payment_type", "PULocationID", "DOLocationID"]


def batch_drift(landed: DataFrame) -> DataFrame:
    """Per batch but the earliest, and per column: the shares of missing values in the nearest
    earlier batch and in this one, and the shift between both distributions of the others.

    The shift runs from 0 (same distribution) to 1 (nothing in common) and is null if either
    batch has no value.  Null and NaN are missing.  The trips are read once, to count each
    value of each column and batch; all else works on these counts."""
    checkpoint_root(landed.sparkSession)
    entry = lambda c: F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
    by, bm = LANDED_PERIOD
    values = landed.select(F.col(by).alias("year"), F.col(bm).alias("month"),
                           F.inline(F.array(*map(entry, DRIFT_AMOUNTS + DRIFT_CODES))))
    value = F.when(~F.isnan("value"), F.col("value"))
    counts = (values.groupBy("year", "month", "column_name", value.alias("value"))
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())

    # One row per batch: its number is bounded by the months.
    in_order = Window.orderBy("year", "month")
    pairs = counts.select("year", "month").distinct().select(
        "year", "month", F.lag("year").over(in_order).alias("year_before"), F.lag("month").over(in_order).alias("month_before"))
    pairs = F.broadcast(pairs.where("year_before is not null").checkpoint())
    now = counts.join(pairs, ["year", "month"]).select("year", "month", "column_name", "value", "n", F.lit(0).cast("bigint").alias("before"))
    before = counts.withColumnsRenamed({"year": "year_before", "month": "month_before"}).join(
        pairs, ["year_before", "month_before"]).select("year", "month", "column_name", "value", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("before"))
    keys = ["year", "month", "column_name"]
    both = now.union(before).groupBy(*keys, "value").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))

    known = F.col("value").isNotNull()
    sums = lambda c: (F.sum(c).alias(f"{c}_rows"), F.coalesce(F.sum(F.when(known, F.col(c))), F.lit(0)).alias(f"{c}_known"))
    totals = both.groupBy(*keys).agg(*sums("n"), *sums("before")).checkpoint()
    apart = F.abs(share(F.col("n"), F.col("n_known")) - share(F.col("before"), F.col("before_known")))
    found = both.where(known)
    codes = found.where(F.col("column_name").isin(DRIFT_CODES))
    steps = running_sums(found.where(F.col("column_name").isin(DRIFT_AMOUNTS)).withColumn("dollar", F.floor("value")),
                         keys, "dollar", "value", ["n", "before"])
    shifts = codes.join(totals, keys).groupBy(*keys).agg((F.sum(apart) / 2).alias("shift")).union(
        steps.join(totals, keys).groupBy(*keys).agg(F.max(apart).alias("shift")))
    missing = lambda c: (F.col(f"{c}_rows") - F.col(f"{c}_known")) / F.col(f"{c}_rows")
    return totals.join(shifts, keys, "left").select(
        *keys, missing("before").alias("missing_before"), missing("n").alias("missing_now"), "shift")
