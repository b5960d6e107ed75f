"""Trip analytics over staged, enriched and landed rows.

Every report aggregates first and applies windows or joins only to the aggregated
rows, whose number is bounded by the grouping keys (dates, locations, hours, bands),
never by the number of trips.  Aggregations are partial in each scan task, so the hot
airport location never concentrates its trips in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import (
    row_count,
    duration_micros,
    mean_duration_minutes,
    nan_to_null,
    pickup_date,
    share,
)
from fareline.operators.staging import staging_predicate
from fareline.session import checkpoint_root
from fareline.schemas import LANDED_PERIOD




def hourly_demand_by_weekday(enriched: DataFrame) -> DataFrame:
    """Trips, average fare and duration, and tipped share per weekday and hour."""
    return (enriched.where(F.col("pickup_datetime").isNotNull())
            .groupBy("pickup_day_of_week", "pickup_hour")
            .agg(row_count().alias("trips"),
                 F.avg("fare_amount").alias("avg_fare"),
                 mean_duration_minutes("pickup_datetime", "dropoff_datetime")
                 .alias("avg_trip_duration_minutes"),
                 share(F.count_if(F.col("tipped_amount")), F.count("tipped_amount"))
                 .alias("tipped_share")))


def payment_type_mix_by_month(staged: DataFrame) -> DataFrame:
    """Trips, revenue and tips per pickup month and payment type, with the type's share
    of the month's trips (the window runs over the few aggregated rows of a month)."""
    ts = F.col("pickup_datetime")
    agg = (staged.where(ts.isNotNull())
           .groupBy(F.year(ts).alias("pickup_year"), F.month(ts).alias("pickup_month"),
                    "payment_type")
           .agg(row_count().alias("trips"), F.sum("total_amount").alias("total_revenue"),
                F.sum("tip_amount").alias("total_tips")))
    month = Window.partitionBy("pickup_year", "pickup_month")
    return agg.withColumn("trip_share", F.col("trips") / F.sum("trips").over(month))


def tip_rate_by_location(staged: DataFrame) -> DataFrame:
    """Card trips per pickup location: share tipped and mean tip as a percent of fare."""
    tip = F.col("tip_amount")
    return (staged.where(F.col("payment_type") == 1)
            .groupBy("pickup_location_id")
            .agg(row_count().alias("card_trips"),
                 share(F.count_if(tip > 0), F.count(tip)).alias("tipped_share"),
                 F.avg(F.when(tip.isNotNull(), 100 * tip / F.col("fare_amount")))
                 .alias("avg_tip_pct")))


def vendor_monthly_summary(landed: DataFrame) -> DataFrame:
    """Per batch and vendor: trips, revenue and the share of store-and-forward records
    among rows whose trimmed, upper-cased flag is Y or N."""
    by, bm = LANDED_PERIOD
    flag = F.upper(F.trim(F.col("store_and_fwd_flag")))
    return landed.groupBy(by, bm, "VendorID").agg(
        row_count().alias("trips"),
        F.sum(nan_to_null("total_amount")).alias("total_revenue"),
        share(F.count_if(flag == "Y"), F.count_if(flag.isin("Y", "N")))
        .alias("stored_forward_share"))


def monthly_revenue_trend(staged: DataFrame) -> DataFrame:
    """Revenue per pickup month and the change from the previous calendar month.

    Each month's totals are sent to itself and to the following month, and one
    aggregation per month collects both: a single pass over the trips, with no join and
    no window that would see all months in one task."""
    ts = F.col("pickup_datetime")
    months = (staged.where(ts.isNotNull())
              .groupBy((F.year(ts) * 12 + F.month(ts) - 1).alias("_idx"))
              .agg(row_count().alias("trips"), F.sum("total_amount").alias("total_revenue")))
    sent = months.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("_k"), "*")
    own = F.col("_k") == 0
    merged = (sent.groupBy((F.col("_idx") + F.col("_k")).alias("_idx"))
              .agg(F.max(own).alias("_own"),
                   F.sum(F.when(own, F.col("trips"))).alias("trips"),
                   F.sum(F.when(own, F.col("total_revenue"))).alias("total_revenue"),
                   F.sum(F.when(~own, F.col("total_revenue"))).alias("prev_revenue"))
              .where(F.col("_own")))
    p = F.col("prev_revenue")
    return merged.select(
        F.floor(F.col("_idx") / 12).cast("int").alias("pickup_year"),
        (F.col("_idx") % 12 + 1).cast("int").alias("pickup_month"),
        F.col("trips").cast("bigint").alias("trips"), "total_revenue", "prev_revenue",
        F.when(p.isNotNull() & (p != 0), 100 * (F.col("total_revenue") - p) / p)
        .alias("change_pct"))


ROLLING_DAYS = 7


def daily_revenue_rolling_7d(daily: DataFrame) -> DataFrame:
    """Each dated row of the daily mart with trailing seven-calendar-day totals.

    Every day's totals are sent to the seven dates they count towards and summed
    there, the day itself marking that it has a row: one distributed aggregation,
    instead of an ordered window over all dates or a second pass joined back."""
    dated = daily.where(F.col("pickup_date").isNotNull())
    spread = dated.select(
        F.explode(F.sequence(F.lit(0), F.lit(ROLLING_DAYS - 1))).alias("_k"),
        "pickup_date", "total_trips", "total_revenue")
    own = F.col("_k") == 0
    rolled = (spread.groupBy(F.date_add("pickup_date", F.col("_k")).alias("pickup_date"))
              .agg(F.max(own).alias("_own"),
                   F.sum(F.when(own, F.col("total_trips"))).alias("total_trips"),
                   F.sum(F.when(own, F.col("total_revenue"))).alias("total_revenue"),
                   F.sum("total_trips").alias("rolling_7d_trips"),
                   F.sum("total_revenue").alias("rolling_7d_revenue"))
              .where(F.col("_own")))
    return rolled.select("pickup_date", F.col("total_trips").cast("bigint").alias("total_trips"),
                         "total_revenue",
                         F.col("rolling_7d_trips").cast("bigint").alias("rolling_7d_trips"),
                         "rolling_7d_revenue")


TOP_LOCATIONS = 5


def top_pickup_locations_per_day(staged: DataFrame, top: int = TOP_LOCATIONS) -> DataFrame:
    """The ``top`` busiest pickup locations of each day; tied locations share a rank."""
    ts = F.col("pickup_datetime")
    per_day = (staged.where(ts.isNotNull() & F.col("pickup_location_id").isNotNull())
               .groupBy(pickup_date(ts).alias("pickup_date"), "pickup_location_id")
               .agg(row_count().alias("trips"), F.sum("total_amount").alias("total_revenue")))
    day = Window.partitionBy("pickup_date").orderBy(F.desc("trips"))
    return (per_day.withColumn("rank", F.rank().over(day))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.col("rank").cast("int")))


def busiest_hour_per_location(enriched: DataFrame) -> DataFrame:
    """Per pickup location: the hour with most trips (smallest hour on a tie), its trips,
    and all the location's trips.  Two aggregations, no window."""
    hourly = (enriched.where(F.col("pickup_hour").isNotNull()
                             & F.col("pickup_location_id").isNotNull())
              .groupBy("pickup_location_id", "pickup_hour").agg(row_count().alias("trips")))
    best = F.max(F.struct(F.col("trips"), (-F.col("pickup_hour")).alias("neg_hour")))
    return (hourly.groupBy("pickup_location_id")
            .agg(best.alias("_best"), F.sum("trips").alias("total_trips"))
            .select("pickup_location_id",
                    (-F.col("_best.neg_hour")).cast("int").alias("busiest_hour"),
                    F.col("_best.trips").alias("trips"),
                    F.col("total_trips").cast("bigint").alias("total_trips")))


# Distance bands in miles: label and lower bound; each band runs to the next bound.
DISTANCE_BANDS: list[tuple[str, float]] = [
    ("0-1", 0.0), ("1-2", 1.0), ("2-5", 2.0), ("5-10", 5.0), ("10-20", 10.0), ("20+", 20.0),
]


def distance_band(distance: str) -> F.Column:
    """Band label of a positive distance in miles."""
    d = F.col(distance)
    out = F.when(d < DISTANCE_BANDS[1][1], DISTANCE_BANDS[0][0])
    for (label, lower), (_, upper) in zip(DISTANCE_BANDS[1:-1], DISTANCE_BANDS[2:]):
        out = out.when(d < upper, label)
    return out.otherwise(DISTANCE_BANDS[-1][0])


def fare_per_mile_by_distance_band(enriched: DataFrame) -> DataFrame:
    """Trips, mean fare, mean revenue per mile and mean duration per distance band."""
    return (enriched.groupBy(distance_band("trip_distance").alias("band"))
            .agg(row_count().alias("trips"), F.avg("fare_amount").alias("avg_fare"),
                 F.avg("revenue_per_mile").alias("avg_revenue_per_mile"),
                 mean_duration_minutes("pickup_datetime", "dropoff_datetime")
                 .alias("avg_trip_duration_minutes")))


HISTOGRAM_STEP_MIN = 5
HISTOGRAM_MAX_MIN = 180


def trip_duration_histogram(enriched: DataFrame) -> DataFrame:
    """Trips per five-minute duration bucket; reversed trips in bucket -5, trips of
    180 minutes or more in bucket 180.  The share divides by all counted trips (the
    window sees at most 38 aggregated buckets)."""
    us = duration_micros("pickup_datetime", "dropoff_datetime")
    step_us = HISTOGRAM_STEP_MIN * 60_000_000
    bucket = (F.when(us < 0, F.lit(-HISTOGRAM_STEP_MIN))
               .when(us >= HISTOGRAM_MAX_MIN * 60_000_000, F.lit(HISTOGRAM_MAX_MIN))
               .otherwise(F.floor(us / F.lit(step_us)) * HISTOGRAM_STEP_MIN))
    agg = (enriched.where(us.isNotNull())
           .groupBy(bucket.cast("int").alias("bucket_start"))
           .agg(row_count().alias("trips")))
    return agg.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def passenger_count_distribution(landed: DataFrame) -> DataFrame:
    """Trips per batch and passenger count (missing its own value), with the share of
    the batch's rows."""
    by, bm = LANDED_PERIOD
    agg = landed.groupBy(by, bm, nan_to_null("passenger_count").alias("passenger_count")) \
        .agg(row_count().alias("trips"))
    batch = Window.partitionBy(by, bm)
    return agg.withColumn("share", F.col("trips") / F.sum("trips").over(batch))


def rate_code_summary(fact: DataFrame) -> DataFrame:
    """Trips, mean fare and distance, and revenue per rate code over staged rows."""
    return (fact.where(staging_predicate())
            .groupBy(nan_to_null("RatecodeID").alias("RatecodeID"))
            .agg(row_count().alias("trips"),
                 F.avg("fare_amount").alias("avg_fare"),
                 F.avg("trip_distance").alias("avg_trip_distance"),
                 F.sum(nan_to_null("total_amount")).alias("total_revenue")))


def pickup_location_daily_counts(staged: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup location and day."""
    ts = F.col("pickup_datetime")
    return (staged.where(ts.isNotNull())
            .groupBy("pickup_location_id", pickup_date(ts).alias("pickup_date"))
            .agg(row_count().alias("trips"), F.sum("total_amount").alias("total_revenue"),
                 F.avg("trip_distance").alias("avg_trip_distance")))


def surcharge_daily_totals(fact: DataFrame) -> DataFrame:
    """Congestion, airport and central-district surcharges per pickup date of staged rows."""
    ts = F.col("tpep_pickup_datetime")
    cbd = nan_to_null("cbd_congestion_fee")
    return (fact.where(staging_predicate() & ts.isNotNull())
            .groupBy(pickup_date(ts).alias("pickup_date"))
            .agg(row_count().alias("trips"),
                 F.sum(nan_to_null("congestion_surcharge")).alias("congestion_total"),
                 F.sum(nan_to_null("Airport_fee")).alias("airport_fee_total"),
                 F.sum(cbd).alias("cbd_fee_total"),
                 F.count_if(cbd > 0).alias("cbd_trips")))


def copies_together(rows: DataFrame) -> DataFrame:
    """The rows dealt out by all their columns, before any are grouped.

    Copies are few, so grouping each input file first would hold nearly all of its rows in
    the memory of one task and save little of the shuffle."""
    return rows.repartition(*rows.columns)


def duplicate_groups(rows: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; text compares
    exactly."""
    cols = rows.columns
    return (copies_together(rows).groupBy(*cols).agg(row_count().alias("copies"))
            .where(F.col("copies") >= 2))


def deduplicate(rows: DataFrame) -> DataFrame:
    """One copy of each distinct row."""
    return copies_together(rows).dropDuplicates()



def zone_daily_net_flow(staged: DataFrame) -> DataFrame:
    """Pickups, dropoffs and their difference per location and day: where cabs
    accumulate or drain.  Each trip counts once as a pickup (on its pickup date) and
    once as a dropoff (on its dropoff date); both sides are aggregated in one pass."""
    sides = staged.select(F.inline(F.array(
        F.struct(F.col("pickup_location_id").alias("location_id"),
                 pickup_date("pickup_datetime").alias("day"),
                 F.lit(1).alias("pickup"), F.lit(0).alias("dropoff")),
        F.struct(F.col("dropoff_location_id").alias("location_id"),
                 pickup_date("dropoff_datetime").alias("day"),
                 F.lit(0).alias("pickup"), F.lit(1).alias("dropoff")))))
    return (sides.where(F.col("location_id").isNotNull() & F.col("day").isNotNull())
            .groupBy("location_id", "day")
            .agg(F.sum("pickup").cast("bigint").alias("pickups"),
                 F.sum("dropoff").cast("bigint").alias("dropoffs"))
            .withColumn("net_flow", F.col("pickups") - F.col("dropoffs")))


SPEED_MAX_DISTANCE = 100.0
SPEED_MAX_MINUTES = 180.0


def speed_by_pickup_hour(enriched: DataFrame) -> DataFrame:
    """Trips and mean speed (total miles over total hours) per pickup hour, over trips
    with 0 < distance <= 100 miles and 0 < duration <= 180 minutes."""
    d, t = F.col("trip_distance"), F.col("trip_duration_minutes")
    plausible = enriched.where(F.col("pickup_hour").isNotNull() & (d > 0)
                               & (d <= SPEED_MAX_DISTANCE) & (t > 0) & (t <= SPEED_MAX_MINUTES))
    return plausible.groupBy("pickup_hour").agg(
        row_count().alias("trips"),
        (F.sum(d) / (F.sum(duration_micros("pickup_datetime", "dropoff_datetime"))
                     / F.lit(3_600_000_000.0))).alias("avg_mph"))


def month_gaps(periods: DataFrame, year_col: str, month_col: str) -> DataFrame:
    """Months between the first and last present period that hold no rows.

    The range is generated per row of a one-row bounds aggregate, so no data is
    gathered anywhere; only months are enumerated."""
    idx = F.col(year_col) * 12 + F.col(month_col) - 1
    present = periods.select(idx.alias("_i")).distinct()
    bounds = present.agg(F.min("_i").alias("lo"), F.max("_i").alias("hi"))
    every = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("_i"))
    return (every.join(present, "_i", "left_anti")
            .select(F.floor(F.col("_i") / 12).cast("int").alias("year"),
                    (F.col("_i") % 12 + 1).cast("int").alias("month")))


MIN_EXPECTED_PICKUPS = 3.0


def service_gap_hours(staged: DataFrame, first_day: dt.date, last_day: dt.date,
                      min_expected: float = MIN_EXPECTED_PICKUPS) -> DataFrame:
    """Hours in ``[first_day, last_day]`` with no pickup at a location whose mean for
    that weekday and hour is at least ``min_expected`` pickups.

    Pickups are counted per (location, day, hour); the weekday-hour means come from
    those counts.  Only busy slots generate candidate hours, one per matching date,
    so the work grows with locations times hours, never with trips."""
    checkpoint_root(staged.sparkSession)
    ts = F.col("pickup_datetime")
    day = pickup_date(ts)
    trips = staged.where(F.col("pickup_location_id").isNotNull() & ts.isNotNull()
                         & (day >= F.lit(first_day)) & (day <= F.lit(last_day)))
    # One small row per (location, day, hour), used twice below: stored once so the
    # trips are read once.
    per_hour = trips.groupBy("pickup_location_id", day.alias("day"),
                             F.hour(ts).alias("hour")).agg(row_count().alias("n")).checkpoint()
    slots = per_hour.groupBy("pickup_location_id", F.dayofweek("day").alias("dow"), "hour") \
        .agg(F.sum("n").alias("total"))
    slot_days = F.filter(F.sequence(F.lit(first_day), F.lit(last_day)),
                         lambda d: F.dayofweek(d) == F.col("dow"))
    busy = (slots.withColumn("expected_pickups", F.col("total") / F.size(slot_days))
            .where(F.col("expected_pickups") >= min_expected))
    candidates = busy.select("pickup_location_id", "hour", "expected_pickups",
                             F.explode(slot_days).alias("day"))
    gaps = candidates.join(per_hour, ["pickup_location_id", "day", "hour"], "left_anti")
    return gaps.select(
        "pickup_location_id",
        F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp_ntz"))
        .alias("gap_hour"),
        "expected_pickups")
