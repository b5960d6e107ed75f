"""Loads from folders of files found by name, the CSV history, and names that outlast a session."""

from __future__ import annotations

import gzip
import os
import subprocess
import sys

from pyspark.sql import functions as F
from fareline.schemas import CSV_FIELDS, PUBLISHER_COLUMNS
from fareline.session import local_path
from tests.trips import frame, trip


def outcomes(attempts):
    return [(a.month, a.status, a.rows_loaded) for a in attempts]


def month(spark, number, rows=1, **more):
    return frame(spark, [trip(month=number, pickup=f"2025-{number:02d}-03 08:00:00", **more)] * rows).select(*PUBLISHER_COLUMNS)


def csv_rows(spark, *rows):
    """Made-up text rows: file, pickup time, fare."""
    text = {"VendorID": "1.0", "PULocationID": "10", "DOLocationID": "20", "trip_distance": "1.5", "total_amount": "9"}
    columns = [F.col(n) if n in ("tpep_pickup_datetime", "fare_amount") else F.lit(text.get(n, "")).alias(n) for n, _ in CSV_FIELDS]
    made = spark.createDataFrame(rows, "source_file string, tpep_pickup_datetime string, fare_amount string")
    return made.select(*columns, "source_file")


def test_a_later_process_finds_the_warehouse_by_name(small, scratch):
    root = local_path(scratch)
    read = ("from fareline.session import build_session\nfrom fareline.plans.publishing import named_relations\n"
            f"spark = build_session('local[2]', catalog_dir='{root}/catalog')\n"
            "print([(r.object_name, r.kind, r.column_count) for r in named_relations(spark, 'taxi').collect()])")
    publish = ["-m", "fareline", "--master", "local[2]", "publish", "--tables", small, "--warehouse", f"{root}/wh",
               "--catalog", f"{root}/catalog", "--database", "taxi"]
    os.makedirs(root, exist_ok=True)
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_GATEWAY_PORT"}
    env |= {"PYTHONPATH": os.getcwd(), "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"}
    for command in (publish, ["-c", read]):
        done = subprocess.run([sys.executable, *command], env=env, cwd=root, capture_output=True, text=True, timeout=300)
        assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith(str([
        ("yellow_taxi", "table", 22), ("mart_daily_revenue", "table", 7), ("mart_borough_summary", "table", 6),
        ("stg_yellow_taxi", "view", 12), ("int_trips_enriched", "view", 17)]))
