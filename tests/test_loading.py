"""Monthly load behaviour: skip on rerun, failures, neighbouring partitions, drift,
forced reload and the audit log."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareline.operators.conform import conform_batch
from fareline.plans import warehouse
from fareline.plans.warehouse import Warehouse, ingest_batch, ingest_periods
from fareline.schemas import FACT_COLUMNS, PUBLISHER_COLUMNS
from fareline.sources.fact_table import read_fact_table, write_partitions
from fareline.sources.tables import monthly_file
from tests.trips import NAN, frame, trip


def partition_count(spark, wh, year, month):
    return read_fact_table(spark, wh.fact_path).where(
        (F.col("data_year") == year) & (F.col("data_month") == month)).count()


def test_december_then_january(spark, scratch):
    wh = Warehouse(scratch)
    dec = frame(spark, [trip(year=2024, month=12, pickup="2024-12-31 23:00:00")] * 2)
    jan = frame(spark, [trip(year=2025, month=1, pickup="2025-01-01 00:10:00")] * 3)
    ingest_periods(spark, dec, [(2024, 12)], wh)
    ingest_periods(spark, jan, [(2025, 1)], wh)
    assert partition_count(spark, wh, 2024, 12) == 2
    assert partition_count(spark, wh, 2025, 1) == 3


def test_month_out_of_range_is_rejected(spark, scratch):
    with pytest.raises(ValueError):
        ingest_periods(spark, frame(spark, [trip()]), [(2025, 13)], Warehouse(scratch))


def test_published_monthly_file(spark, scratch):
    rows = frame(spark, [trip()] * 2).select(*PUBLISHER_COLUMNS)
    rows.write.parquet(f"{scratch}/yellow_tripdata_2025-03.parquet")
    assert ingest_batch(spark, monthly_file(spark, scratch, 2025, 3), 2025, 3, Warehouse(f"{scratch}/wh")).rows_loaded == 2


def test_forced_reload_replaces_only_its_month(spark, scratch):
    wh = Warehouse(scratch)
    both = frame(spark, [trip()] * 2 + [trip(month=4, pickup="2025-04-02 00:00:00")] * 3)
    ingest_periods(spark, both, [(2025, 3), (2025, 4)], wh)
    for _ in range(2):
        ingest_periods(spark, frame(spark, [trip()] * 5), [(2025, 3)], wh, force=True)
    assert partition_count(spark, wh, 2025, 3) == 5
    assert partition_count(spark, wh, 2025, 4) == 3


def test_writing_no_rows_replaces_nothing(spark, scratch):
    wh = Warehouse(scratch)
    ingest_periods(spark, frame(spark, [trip()] * 2), [(2025, 3)], wh)
    write_partitions(read_fact_table(spark, wh.fact_path).limit(0), wh.fact_path)
    assert partition_count(spark, wh, 2025, 3) == 2


def test_a_large_month_is_written_by_several_tasks(spark, scratch):
    wh = Warehouse(scratch)
    rows = frame(spark, [trip(fare=float(k)) for k in range(1, 500)]).coalesce(1)
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # small tasks stay apart, as large ones do
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")
    try:
        ingest_periods(spark, rows, [(2025, 3)], wh)
    finally:
        spark.conf.set(joined, before)
    stored = read_fact_table(spark, wh.fact_path)
    assert len(stored.inputFiles()) > 1
    assert sorted(r.fare_amount for r in stored.collect()) == list(range(1, 500))


def test_drifted_batch_loads_by_name(spark, scratch):
    wh = Warehouse(scratch)
    rows = [trip(passengers=2.0, Airport_fee=1.75), trip(passengers=None)]
    batch = frame(spark, rows).select(*PUBLISHER_COLUMNS)
    drifted = (batch.select(*reversed(batch.columns)).drop("Airport_fee", "cbd_congestion_fee")
               .withColumn("passenger_count", F.col("passenger_count").cast("bigint"))
               .withColumn("note", F.lit("x")))
    attempt = ingest_batch(spark, drifted, 2025, 3, wh)
    assert attempt.status == "success"
    stored = read_fact_table(spark, wh.fact_path).orderBy("passenger_count").collect()
    assert [r.passenger_count for r in stored] == [None, 2.0]
    assert all(r.Airport_fee is None for r in stored)


def test_fact_scan_tolerates_integer_files(spark, scratch):
    wh = Warehouse(scratch)
    ingest_periods(spark, frame(spark, [trip()]), [(2025, 3)], wh)
    other = (conform_batch(frame(spark, [trip(month=4, pickup="2025-04-01 01:00:00")]))
             .withColumn("passenger_count", F.col("passenger_count").cast("bigint"))
             .withColumn("data_year", F.lit(2025)).withColumn("data_month", F.lit(4)))
    other.drop("data_year", "data_month").write.mode("overwrite").parquet(f"{wh.fact_path}/data_year=2025/data_month=4")
    other.drop("data_year", "data_month").write.mode("append").parquet(f"{wh.fact_path}/data_year=2025/data_month=3")
    rows = read_fact_table(spark, wh.fact_path).collect()
    assert len(rows) == 3 and {r.passenger_count for r in rows} == {1.0}
    assert read_fact_table(spark, wh.fact_path, (2025, 3)).count() == 2


def test_catalog_table_follows_loads(spark, scratch):
    name = "fact_" + scratch.rsplit("-", 1)[-1]
    wh = Warehouse(scratch, catalog_table=name)
    ingest_periods(spark, frame(spark, [trip()] * 2), [(2025, 3)], wh)
    ingest_periods(spark, frame(spark, [trip(month=4, pickup="2025-04-03 08:00:00")]),
                   [(2025, 4)], wh)
    assert spark.table(name).count() == 3
    assert spark.table(name).columns == FACT_COLUMNS


def test_parquet_table_replaced_with_empty(spark, scratch):
    from fareline.sources.tables import replace_with_empty
    rows = frame(spark, [trip()] * 3)
    rows.write.parquet(f"{scratch}/t")
    replace_with_empty(rows, f"{scratch}/t")
    back = spark.read.parquet(f"{scratch}/t")
    assert back.count() == 0 and back.schema.simpleString() == rows.schema.simpleString()


def test_conform_by_name(spark):
    rows = [trip(flag="", fare=NAN, tip=None), trip(flag=" n", passengers=2.0)]
    batch = frame(spark, rows).select(*PUBLISHER_COLUMNS)
    shuffled = batch.select(*reversed(batch.columns)).drop("cbd_congestion_fee") \
        .withColumn("PULocationID", F.col("PULocationID").cast("string"))
    for df in (batch, shuffled):
        out = conform_batch(df)
        assert out.columns == PUBLISHER_COLUMNS
        got = out.orderBy("passenger_count").collect()
        assert [r.store_and_fwd_flag for r in got] == [None, " n"]
        assert got[0].fare_amount is None and got[1].PULocationID == 10
    assert conform_batch(shuffled).schema["PULocationID"].dataType.simpleString() == "bigint"
    assert conform_batch(shuffled).where(F.col("cbd_congestion_fee").isNull()).count() == 2


def test_code_with_a_fraction_fails(spark):
    batch = frame(spark, [trip()]).withColumn("payment_type", F.lit(1.5))
    with pytest.raises(Exception, match="payment_type is not a whole number"):
        conform_batch(batch).collect()
    whole = batch.withColumn("payment_type", F.lit(2.0)).withColumn("VendorID", F.lit(None).cast("double"))
    assert [(r.payment_type, r.VendorID) for r in conform_batch(whole).collect()] == [(2, None)]
