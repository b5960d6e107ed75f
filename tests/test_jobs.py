"""Jobs without reference SQL, checked directly against their input tables."""

from __future__ import annotations

from collections import Counter

from fareline.plans import loading, models
from fareline.sources.parts import read_rows
from fareline.sources.tables import read_table


def _rows(df):
    return Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r)
                   for r in df.collect())


def test_trip_preview_is_five_input_rows(spark, odd):
    preview = models.trip_preview_job(spark, odd)
    landed = read_table(spark, odd, "trip_records")
    assert preview.columns == landed.columns
    got, have = _rows(preview), _rows(landed)
    assert sum(got.values()) == 5
    assert all(have[row] >= n for row, n in got.items())


def test_append_audit_row_adds_one_lowered_row(spark, odd):
    log = loading.append_audit_row_job(spark, odd)
    before = read_table(spark, odd, "ingestion_log")
    new = log.join(before.select("id"), "id", "left_anti").collect()
    assert log.count() == before.count() + 1 and len(new) == 1
    row = new[0]
    assert row.id == before.agg({"id": "max"}).first()[0] + 1
    assert (row.table_name, row.year, row.month, row.rows_loaded, row.status) == \
        ("yellow_taxi", 2025, 8, 123456, "success")
    assert row.loaded_at is not None
    kept = log.join(before.select("id"), "id", "left_semi")
    assert _rows(kept.select(*before.columns)) == _rows(before)


def test_service_gap_hours_finds_a_missing_busy_hour(spark):
    import datetime as dt

    from fareline.operators.analytics import service_gap_hours
    from fareline.operators.staging import stage_trips
    from fareline.sources.tables import landed_as_fact
    from tests.trips import frame, trip

    # Made-up March 2025: location 7 has four pickups every Monday 10:00 except
    # 17 March; location 8 has one pickup each Monday (never busy enough to flag).
    rows = []
    for day in (3, 10, 17, 24, 31):
        if day != 17:
            rows += [trip(pu=7, pickup=f"2025-03-{day:02d} 10:{m:02d}:00",
                          dropoff=f"2025-03-{day:02d} 10:{m + 5:02d}:00") for m in range(4)]
        rows.append(trip(pu=8, pickup=f"2025-03-{day:02d} 10:00:00",
                         dropoff=f"2025-03-{day:02d} 10:05:00"))
    staged = stage_trips(landed_as_fact(frame(spark, rows)))
    got = service_gap_hours(staged, dt.date(2025, 3, 1), dt.date(2025, 3, 31)).collect()
    assert [(r.pickup_location_id, r.gap_hour, r.expected_pickups) for r in got] == \
        [(7, dt.datetime(2025, 3, 17, 10), 16 / 5)]


def test_command_line_ingest_then_skip(spark, small, scratch, capsys):
    from fareline.cli import main
    from fareline.sources.fact_table import read_fact_table

    args = ["ingest", "--tables", small, "--warehouse", scratch, "--year", "2025", "--month", "3"]
    main(args)
    main(args)
    out = capsys.readouterr().out
    assert "status='success'" in out and "already loaded" in out
    landed = read_table(spark, small, "trip_records").where("batch_year = 2025 AND batch_month = 3")
    assert read_fact_table(spark, f"{scratch}/yellow_taxi").count() == landed.count()


def test_marts_are_known_by_name_in_another_session(spark, small, scratch, capsys):
    from fareline.cli import main

    main(["ingest", "--tables", small, "--warehouse", scratch, "--year", "2025", "--month", "3"])
    for _ in range(2):
        main(["build-models", "--warehouse", scratch, "--register"])
    try:
        other = spark.newSession()
        stored = read_rows(spark, f"{scratch}/marts/mart_daily_revenue")
        assert 0 < stored.count() == other.table("mart_daily_revenue").count()
        assert other.table("mart_borough_summary").count() > 0
    finally:
        for name in ("mart_daily_revenue", "mart_borough_summary"):
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_month_without_rows(spark, small):
    from fareline.plans.quality import validate_month
    from fareline.sources.tables import landed_batch

    report = validate_month(spark, small, 2026, 1).collect()
    assert len(report) == 1
    r = report[0]
    assert (r.row_count, r.pickup_null_share, r.fare_missing_share, r.in_period_rows, r.passed) \
        == (0, None, None, 0, False)
    assert r.missing_columns == ""
    assert landed_batch(read_table(spark, small, "trip_records"), 2026, 1).count() == 0


def test_stored_coefficients_score_trips(spark, small):
    from fareline.operators.learning import fare_regression, score_fares
    from fareline.plans.models import enriched_rows

    enriched = enriched_rows(spark, small)
    coefficients = fare_regression(enriched)
    c = coefficients.first()
    row = score_fares(enriched, coefficients).where("trip_duration_minutes IS NOT NULL").first()
    expected = c.intercept + c.per_mile * row.trip_distance + c.per_minute * row.trip_duration_minutes
    assert abs(row.predicted_fare - expected) < 1e-9
