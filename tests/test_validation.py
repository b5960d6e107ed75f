"""Boundaries of the load validation."""

from __future__ import annotations

from fareline.operators.quality import batch_checks, missing_required, validation_report
from fareline.schemas import PUBLISHER_COLUMNS
from tests.trips import NAN, frame, trip


def report(spark, rows, year=2025, month=3, drop=(), rename=None):
    df = frame(spark, rows).select(*PUBLISHER_COLUMNS)
    for c in drop:
        df = df.drop(c)
    if rename:
        df = df.withColumnsRenamed(rename)
    return validation_report(df, year, month).first()


def test_empty_batch_is_rejected_first(spark):
    r = report(spark, [trip()][:0], drop=["PULocationID"])
    assert (r.row_count, r.passed, r.failure) == (0, False, "empty")
    assert r.pickup_null_share is None


def test_missing_or_misspelled_column(spark):
    assert report(spark, [trip()], drop=["PULocationID"]).failure == "missing_columns"
    r = report(spark, [trip()], rename={"PULocationID": "pulocationid"})
    assert (r.missing_columns, r.passed) == ("PULocationID", False)
    assert missing_required(PUBLISHER_COLUMNS + ["extra_note"]) == []


def test_exactly_half_missing_passes(spark):
    rows = [trip(fare=None), trip(fare=NAN), trip(), trip()]
    r = report(spark, rows)
    assert (r.fare_missing_share, r.passed) == (0.5, True)


def test_more_than_half_missing_fails(spark):
    rows = [trip(fare=None), trip(fare=NAN), trip(fare=None), trip()]
    assert report(spark, rows).failure == "null_ratio:fare_amount"
    rows = [trip(pickup=None), trip(pickup=None), trip(pickup=None), trip(fare=None)]
    assert report(spark, rows).failure == "null_ratio:tpep_pickup_datetime"


def test_one_pickup_in_period_is_enough(spark):
    rows = [trip(pickup="2025-02-27 10:00:00")] * 5 + [trip(pickup="2025-03-31 23:59:59")]
    assert report(spark, rows).passed


def test_right_month_wrong_year_fails(spark):
    rows = [trip(pickup="2024-03-10 10:00:00")] * 3
    assert report(spark, rows).failure == "period"


def test_batch_checks_group_every_batch(spark):
    rows = [trip(), trip(month=4, pickup="2024-04-01 00:00:00"), trip(month=5, fare=None)]
    got = {(r.year, r.month): r.failure for r in batch_checks(frame(spark, rows)).collect()}
    assert got == {(2025, 3): None, (2025, 4): "period", (2025, 5): "null_ratio:fare_amount"}


def test_month_gaps_between_first_and_last_period(spark):
    from fareline.operators.analytics import month_gaps
    # Made-up periods: Nov 2024, Jan 2025 and Apr 2025 present.
    periods = spark.createDataFrame([(2024, 11), (2025, 1), (2025, 1), (2025, 4)], "y int, m int")
    got = sorted(tuple(r) for r in month_gaps(periods, "y", "m").collect())
    assert got == [(2024, 12), (2025, 2), (2025, 3)]
    assert month_gaps(periods.limit(0), "y", "m").count() == 0
