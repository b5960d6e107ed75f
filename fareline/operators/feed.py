"""Trips that vendors sent more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import nan_to_null


def changed_totals(feed: DataFrame) -> DataFrame:
    """Trips whose versions hold at least two different totals, with the first and the last one.

    Versions are ordered by ``sent_at`` (null first), then ``delivery_id``; those without a
    total are counted but give none.  Equal totals of a trip are summed up first, then the
    trip: a trip that is sent over and over ships one row per total and task."""
    total = nan_to_null("total_amount")
    at = F.struct("sent_at", "delivery_id")
    by_total = (feed.where("trip_id is not null").groupBy("trip_id", total.alias("total"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first"), F.max(at).alias("last")))
    sent = lambda which: F.when(F.col("total").isNotNull(), F.struct(which, "total"))
    trips = by_total.groupBy("trip_id").agg(
        F.sum("n").alias("versions"), F.count("total").alias("amounts"),
        F.min(sent("first"))["total"].alias("first_total"), F.max(sent("last"))["total"].alias("last_total"))
    return trips.where("amounts > 1").withColumn("change", F.col("last_total") - F.col("first_total"))


def restated_months(feed: DataFrame) -> DataFrame:
    """Per month, its trips and revenue when its books were closed and now, and what made the
    difference: trips that belong to it only now (late), only then (lost), or both times with
    another total (corrected).

    A trip's version at a month's close is the last one sent before the month's end (or at an
    unknown time).  A trip belongs to a month if that version has its pickup in it and isn't
    voided.  Of the versions sent within one month only the last can count at any close, so
    each trip is reduced to one version per month of sending first."""
    total = F.coalesce(nan_to_null("total_amount"), F.lit(0.0))
    version = F.struct("sent_at", "delivery_id", F.trunc("tpep_pickup_datetime", "month").alias("month"),
                       F.coalesce("voided", F.lit(False)).alias("voided"), total.alias("total"))
    sent = feed.where("trip_id is not null").groupBy("trip_id", F.trunc("sent_at", "month").alias("sent_month")).agg(F.max(version).alias("version"))
    trips = sent.groupBy("trip_id").agg(F.array_sort(F.collect_list("version")).alias("versions"))
    month = F.explode(F.array_distinct(F.transform("versions", lambda v: v["month"]))).alias("month")
    trips = trips.select("versions", month).where("month is not null")
    closes = F.add_months("month", 1).cast("timestamp_ntz")
    then = F.filter("versions", lambda v: v["sent_at"].isNull() | (v["sent_at"] < closes))
    trips = trips.select("month", F.element_at("versions", -1).alias("now"), F.try_element_at(then, F.lit(-1)).alias("then"))
    belongs = lambda v: F.coalesce((F.col(f"{v}.month") == F.col("month")) & ~F.col(f"{v}.voided"), F.lit(False))
    trips = trips.select("month", belongs("now").alias("open"), belongs("then").alias("closed"), "now.total", F.col("then.total").alias("old"))
    cents = lambda value, when: F.round(F.sum(F.when(when, value).otherwise(0.0)), 2)
    now, closed = F.col("open"), F.col("closed")
    return trips.where(now | closed).groupBy("month").agg(
        F.count_if(closed).alias("closed_trips"), cents(F.col("old"), closed).alias("closed_revenue"),
        cents(F.col("total"), now & ~closed).alias("late_revenue"), cents(F.col("old"), closed & ~now).alias("lost_revenue"),
        cents(F.col("total") - F.col("old"), now & closed).alias("corrected_revenue"),
        F.count_if(now).alias("current_trips"), cents(F.col("total"), now).alias("current_revenue"))
