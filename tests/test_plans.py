"""Physical plans: filters reach the scan, projections are pruned, partition probes
are pruned, and no Python UDF runs in the hot path."""

from __future__ import annotations

import pytest

from fareline.operators import analytics
from fareline.plans import models, reports
from fareline.plans.warehouse import Warehouse, ingest_periods
from fareline.sources.fact_table import read_fact_table
from tests.trips import frame, trip


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_filters_reach_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    text = plan(models.staged_trips_job(spark, small))
    assert "GreaterThan(fare_amount,0.0)" in text and "GreaterThan(trip_distance,0.0)" in text


def test_single_column_projection_reads_one_column(spark, small):
    text = plan(models.select_vendor_column_job(spark, small))
    assert "ReadSchema: struct<VendorID:bigint>" in text


def test_month_probe_prunes_partitions(spark, scratch):
    wh = Warehouse(scratch)
    ingest_periods(spark, frame(spark, [trip(), trip(month=4, pickup="2025-04-01 10:00:00")]),
                   [(2025, 3), (2025, 4)], wh)
    probe = read_fact_table(spark, wh.fact_path).where("data_year = 2025 AND data_month = 4")
    text = plan(probe)
    assert "PartitionFilters: [" in text and "PartitionFilters: []" not in text
    assert "(data_month" in text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert probe.count() == 1


@pytest.mark.parametrize("job", [models.daily_revenue_job, models.pickup_location_summary_job,
                                 reports.borough_revenue_summary_job,
                                 reports.zone_pair_flows_job,
                                 reports.top_pickup_locations_per_day_job])
def test_no_python_udf(spark, small, job):
    text = plan(job(spark, small))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    assert "BatchEvalPython" not in text


def test_zone_lookup_is_broadcast(spark, small):
    assert "BroadcastHashJoin" in plan(reports.borough_revenue_summary_job(spark, small))


@pytest.mark.parametrize("find", [analytics.deduplicate, analytics.duplicate_groups])
def test_copies_are_dealt_out_before_they_are_grouped(spark, small, find):
    text = plan(find(spark.read.parquet(f"{small}/trip_records.parquet")))
    assert text.count("Exchange") == 1
    assert text.rindex("HashAggregate") < text.index("Exchange")
