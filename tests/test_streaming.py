"""Streaming jobs: restart safety and equality with the batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareline.operators.marts import daily_revenue
from fareline.operators.staging import enrich_trips, stage_trips
from fareline.plans.warehouse import Warehouse, ingest_periods, landed_period_list
from fareline.sources.fact_table import read_fact_table
from fareline.sources.tables import landed_as_fact
from fareline.streaming.hourly import hourly_pickups_stream
from fareline.streaming.ingest import ingest_stream
from fareline.streaming.revenue import daily_revenue_stream
from tests.trips import frame, trip


def batches(spark):
    rows = ([trip(month=1, pickup="2025-01-05 10:00:00")] * 3
            + [trip(month=2, pickup="2025-02-07 11:30:00", fare=None)] * 3
            + [trip(month=3, pickup="2025-03-09 09:15:00"), trip(month=3, pickup=None)])
    return frame(spark, rows)


def land(landed, folder):
    for y, m in landed_period_list(landed):
        (landed.where((F.col("batch_year") == y) & (F.col("batch_month") == m)).coalesce(1)
         .write.mode("append").parquet(folder))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_stream_survives_a_restart(spark, scratch):
    landed = batches(spark)
    land(landed, f"{scratch}/landing")
    wh = Warehouse(f"{scratch}/wh")
    first = ingest_stream(spark, f"{scratch}/landing", wh, f"{scratch}/ckpt", available_now=False)
    first.processAllAvailable()
    first.stop()
    ingest_stream(spark, f"{scratch}/landing", wh, f"{scratch}/ckpt")
    ingest_stream(spark, f"{scratch}/landing", wh, f"{scratch}/ckpt")
    batch_wh = Warehouse(f"{scratch}/batch")
    ingest_periods(spark, landed, landed_period_list(landed), batch_wh)
    assert rows_of(read_fact_table(spark, wh.fact_path)) == \
        rows_of(read_fact_table(spark, batch_wh.fact_path))
    assert read_fact_table(spark, wh.fact_path).count() == 5


def test_stream_of_files_in_month_folders(spark, scratch):
    batches(spark).write.partitionBy("batch_year", "batch_month").parquet(f"{scratch}/landing")
    wh = Warehouse(f"{scratch}/wh")
    ingest_stream(spark, f"{scratch}/landing", wh, f"{scratch}/ckpt")
    assert read_fact_table(spark, wh.fact_path).count() == 5


def test_stream_daily_mart_equals_batch_mart(spark, small, scratch):
    landed = spark.read.parquet(f"{small}/trip_records.parquet")
    landed.write.option("maxRecordsPerFile", 500).parquet(f"{scratch}/landing")
    daily_revenue_stream(spark, f"{scratch}/landing", f"{scratch}/mart", f"{scratch}/ckpt",
                         files_per_trigger=3)
    batch = daily_revenue(enrich_trips(stage_trips(landed_as_fact(landed))))
    got = {r.pickup_date: r for r in spark.read.parquet(f"{scratch}/mart").collect()}
    want = {r.pickup_date: r for r in batch.collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g.total_trips, g.avg_trip_duration_minutes) == (w.total_trips, w.avg_trip_duration_minutes)
        assert abs((g.total_revenue or 0) - (w.total_revenue or 0)) < 1e-6


def test_hourly_counts_in_one_delivery_are_complete(spark, small, scratch):
    landed = spark.read.parquet(f"{small}/trip_records.parquet").where("batch_month = 5")
    landed.coalesce(1).write.parquet(f"{scratch}/landing")
    hourly_pickups_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/out")
    month_end = F.lit("2025-06-02 00:00:00").cast("timestamp_ntz")
    expected = (landed.where(F.col("tpep_pickup_datetime").isNotNull()
                             & (F.col("tpep_pickup_datetime") < month_end))
                .groupBy(F.col("PULocationID").alias("pickup_location_id"),
                         F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz")
                         .alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("expected")))
    # Hours still open when the input ends are not emitted; all emitted hours are exact.
    joined = got.join(expected, ["pickup_location_id", "hour_start"], "left")
    assert joined.where(F.col("expected").isNull()).count() == 0
    assert joined.where(F.col("expected") != F.col("pickups")).count() == 0
    assert got.count() > 0.9 * expected.count()
