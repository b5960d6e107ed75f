"""Load validation and data-quality reports.

The load checks run in a fixed order and the first failure rejects the whole batch:
rows present, required columns present, at most half the pickups NULL, at most half
the fares NULL or NaN (exactly half passes), at least one pickup in the batch's own
month.  All counting checks of all batches are fused into one aggregation pass: only
one small row per batch reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions import duration_micros, in_period, nan_to_null, share
from fareline.schemas import LANDED_PERIOD, NOT_NULL_TESTED, PUBLISHER_COLUMNS, REQUIRED_COLUMNS

FAILURE_EMPTY = "empty"
FAILURE_COLUMNS = "missing_columns"
FAILURE_NULL_PICKUP = "null_ratio:tpep_pickup_datetime"
FAILURE_NULL_FARE = "null_ratio:fare_amount"
FAILURE_PERIOD = "period"
MAX_NULL_SHARE = 0.5


def missing_required(columns: list[str]) -> list[str]:
    """Required names absent from ``columns`` (exact, case-sensitive), sorted."""
    present = set(columns)
    return sorted(c for c in REQUIRED_COLUMNS if c not in present)


def _check_measures(df: DataFrame, year: Column, month: Column) -> list[Column]:
    has = set(df.columns)
    pickup = F.col("tpep_pickup_datetime") if "tpep_pickup_datetime" in has else F.lit(None)
    fare = F.col("fare_amount") if "fare_amount" in has else F.lit(None).cast("double")
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(pickup.isNull()).alias("_pickup_nulls"),
        F.count_if(fare.isNull() | F.isnan(fare)).alias("_fare_missing"),
        (F.count_if(in_period(pickup, year, month)) if "tpep_pickup_datetime" in has
         else F.lit(0).cast("bigint")).alias("in_period_rows"),
    ]


def _finish(agg: DataFrame, missing: list[str]) -> DataFrame:
    n = F.col("row_count")
    pickup_share = share(F.col("_pickup_nulls"), n)
    fare_share = share(F.col("_fare_missing"), n)
    failure = (F.when(n == 0, FAILURE_EMPTY)
                .when(F.lit(bool(missing)), FAILURE_COLUMNS)
                .when(pickup_share > MAX_NULL_SHARE, FAILURE_NULL_PICKUP)
                .when(fare_share > MAX_NULL_SHARE, FAILURE_NULL_FARE)
                .when(F.col("in_period_rows") == 0, FAILURE_PERIOD))
    return agg.select(
        "year", "month", "row_count",
        F.lit(",".join(missing)).alias("missing_columns"),
        pickup_share.alias("pickup_null_share"),
        fare_share.alias("fare_missing_share"),
        "in_period_rows",
        failure.isNull().alias("passed"),
        failure.alias("failure"),
    )


def validation_report(batch: DataFrame, year: int, month: int) -> DataFrame:
    """One row for one batch: counts, shares, in-period rows, ``passed`` and the first
    failing check (``failure``, NULL when passed).  Shares are NULL for an empty batch."""
    agg = batch.agg(*_check_measures(batch, F.lit(year), F.lit(month)))
    agg = agg.select(F.lit(year).cast("int").alias("year"),
                     F.lit(month).cast("int").alias("month"), "*")
    return _finish(agg, missing_required(batch.columns))


def batch_checks(landed: DataFrame) -> DataFrame:
    """:func:`validation_report` for every landed batch, in one grouped pass."""
    by, bm = LANDED_PERIOD
    agg = landed.groupBy(F.col(by).alias("year"), F.col(bm).alias("month")).agg(
        *_check_measures(landed, F.col(by), F.col(bm)))
    return _finish(agg, missing_required([c for c in landed.columns if c not in LANDED_PERIOD]))


def not_null_tests(staged: DataFrame) -> DataFrame:
    """The six not-null tests on staging: ``column_name, failures, status``."""
    counts = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL_TESTED])
    long = counts.unpivot([], NOT_NULL_TESTED, "column_name", "failures")
    return long.select("column_name", F.col("failures").cast("bigint").alias("failures"),
                       F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def quality_profile(landed: DataFrame) -> DataFrame:
    """Per batch and publisher column: rows, NULLs, NaNs, negatives and zeros.

    NaN counts as neither NULL, negative nor zero; text and timestamps have no NaN,
    negatives or zeros.  One grouped pass computes every count of every column."""
    by, bm = LANDED_PERIOD
    measures, specs = [], []
    for i, name in enumerate(c for c in PUBLISHER_COLUMNS if c in landed.columns):
        dtype = landed.schema[name].dataType
        c = F.col(name)
        numeric = isinstance(dtype, T.NumericType)
        floating = isinstance(dtype, (T.DoubleType, T.FloatType))
        measures += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            (F.count_if(F.isnan(c)) if floating else F.lit(0).cast("bigint")).alias(f"a{i}"),
            (F.count_if(c < 0) if numeric else F.lit(0).cast("bigint")).alias(f"g{i}"),
            (F.count_if(c == 0) if numeric else F.lit(0).cast("bigint")).alias(f"z{i}"),
        ]
        specs.append(F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                              F.col(f"a{i}").alias("nans"), F.col(f"g{i}").alias("negatives"),
                              F.col(f"z{i}").alias("zeros")))
    agg = landed.groupBy(F.col(by).alias("year"), F.col(bm).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), *measures)
    return agg.select("year", "month", "rows", F.inline(F.array(*specs))).select(
        "year", "month", "column_name", "rows", "nulls", "nans", "negatives", "zeros")


def anomaly_report(landed: DataFrame) -> DataFrame:
    """Implausible trips per batch: reversed or over-24-hour durations, zero or negative
    distance, over 100 mph, non-positive or missing fare, missing pickup."""
    by, bm = LANDED_PERIOD
    us = duration_micros("tpep_pickup_datetime", "tpep_dropoff_datetime")
    dist = nan_to_null("trip_distance")
    fare = nan_to_null("fare_amount")
    hours = us / F.lit(3_600_000_000.0)
    day_us = 24 * 3_600_000_000
    return landed.groupBy(by, bm).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(us < 0).alias("negative_duration"),
        F.count_if(us > day_us).alias("over_24h"),
        F.count_if(dist == 0).alias("zero_distance"),
        F.count_if(dist < 0).alias("negative_distance"),
        F.count_if((dist > 0) & (us > 0) & (dist / hours > 100)).alias("over_100mph"),
        F.count_if(fare <= 0).alias("non_positive_fare"),
        F.count_if(fare.isNull()).alias("missing_fare"),
        F.count_if(F.col("tpep_pickup_datetime").isNull()).alias("missing_pickup"),
    )


AMOUNT_COMPONENTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                     "improvement_surcharge", "congestion_surcharge", "Airport_fee",
                     "cbd_congestion_fee"]
AMOUNT_TOLERANCE = 0.005


def amount_reconciliation(landed: DataFrame) -> DataFrame:
    """Per batch: rows whose total differs from the sum of its nine components by more
    than half a cent, over rows where the total and every component are present, and
    the largest such difference."""
    by, bm = LANDED_PERIOD
    parts = [F.col(c) for c in AMOUNT_COMPONENTS]
    checked = F.lit(True)
    for c in parts + [F.col("total_amount")]:
        checked = checked & c.isNotNull() & ~F.isnan(c)
    total = parts[0]
    for c in parts[1:]:
        total = total + c
    diff = F.when(checked, F.abs(F.col("total_amount") - total))
    mismatch = diff > AMOUNT_TOLERANCE
    agg = landed.groupBy(by, bm).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(checked).alias("rows_checked"),
        F.count_if(mismatch).alias("mismatched"),
        F.max(F.when(mismatch, diff)).alias("_worst"),
    )
    # The largest mismatch; exactly 0 when every checked row matches, NULL when no row
    # could be checked.
    worst = F.when(F.col("rows_checked") > 0, F.coalesce("_worst", F.lit(0.0)))
    return agg.withColumn("max_abs_diff", worst).drop("_worst")


def out_of_period(landed: DataFrame) -> DataFrame:
    """Trips whose pickup lies outside their batch's month, by batch and pickup month."""
    by, bm = LANDED_PERIOD
    ts = F.col("tpep_pickup_datetime")
    py, pm = F.year(ts), F.month(ts)
    return (landed.where(ts.isNotNull() & ~in_period(ts, F.col(by), F.col(bm)))
            .groupBy(by, bm, py.alias("pickup_year"), pm.alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .withColumn("months_off", ((F.col("pickup_year") * 12 + F.col("pickup_month"))
                                       - (F.col(by) * 12 + F.col(bm))).cast("int")))


def late_trip_lag(landed: DataFrame) -> DataFrame:
    """Per batch: trips picked up before the batch's month, by how many days before the
    month's first day they were picked up (1 = the last day of the previous month)."""
    by, bm = LANDED_PERIOD
    ts = F.col("tpep_pickup_datetime")
    month_start = F.make_date(F.col(by), F.col(bm), F.lit(1))
    lag = F.datediff(month_start, ts.cast("date"))
    return (landed.where(ts.isNotNull() & (ts.cast("date") < month_start))
            .groupBy(by, bm, lag.alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("trips")))


def vendor_quality(landed: DataFrame) -> DataFrame:
    """Per batch and vendor: rows and the shares of records with a missing pickup, a
    missing (NULL or NaN) fare, a dropoff before the pickup, and a speed over 100 mph."""
    by, bm = LANDED_PERIOD
    us = duration_micros("tpep_pickup_datetime", "tpep_dropoff_datetime")
    dist = nan_to_null("trip_distance")
    n = F.count(F.lit(1))
    return landed.groupBy(by, bm, "VendorID").agg(
        n.alias("rows"),
        (F.count_if(F.col("tpep_pickup_datetime").isNull()) / n).alias("missing_pickup_share"),
        (F.count_if(nan_to_null("fare_amount").isNull()) / n).alias("missing_fare_share"),
        (F.count_if(us < 0) / n).alias("reversed_share"),
        (F.count_if((dist > 0) & (us > 0) & (dist / (us / F.lit(3_600_000_000.0)) > 100)) / n)
        .alias("over_100mph_share"))
