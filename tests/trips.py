"""Small hand-made trip batches for the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fareline.schemas import LANDED_SCHEMA, PUBLISHER_COLUMNS


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def trip(vendor=1, pickup="2025-03-02 08:00:00", dropoff="2025-03-02 08:10:00", distance=1.0,
         pu=10, do=1, fare=10.0, tip=1.0, total=12.0, year=2025, month=3, passengers=1.0,
         payment=1, flag="N", **extra) -> dict:
    row = {c: None for c in PUBLISHER_COLUMNS}
    row.update({
        "VendorID": vendor, "tpep_pickup_datetime": ts(pickup),
        "tpep_dropoff_datetime": ts(dropoff), "passenger_count": passengers,
        "trip_distance": distance, "RatecodeID": 1.0, "store_and_fwd_flag": flag,
        "PULocationID": pu, "DOLocationID": do, "payment_type": payment, "fare_amount": fare,
        "extra": 0.0, "mta_tax": 0.5, "tip_amount": tip, "tolls_amount": 0.0,
        "improvement_surcharge": 1.0, "total_amount": total, "congestion_surcharge": 0.0,
        "Airport_fee": 0.0, "cbd_congestion_fee": 0.0,
    })
    row.update(extra)
    row["batch_year"], row["batch_month"] = year, month
    return row


def _typed(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.DoubleType):
        return float(value)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(value)
    return value


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    fields = LANDED_SCHEMA.fields
    return spark.createDataFrame([tuple(_typed(r[f.name], f.dataType) for f in fields)
                                  for r in rows], LANDED_SCHEMA)


NAN = math.nan

# One March 2025 batch with hand-computed model outputs: dropoff location 1 and one
# passenger throughout.  The last three rows are dropped by staging.
GOLDEN = [
    trip(1, "2025-03-02 08:00:00", "2025-03-02 08:10:30", 2, 10, fare=10, tip=2, total=14),
    trip(2, "2025-03-02 23:50:00", "2025-03-03 00:20:00", 5, 10, fare=20, tip=0, total=25),
    trip(1, "2025-03-09 01:30:00", "2025-03-09 03:30:00", 4, 20, fare=16, tip=None, total=18),
    trip(None, "2025-02-28 12:00:00", "2025-02-28 11:55:00", 1, 10, fare=6, tip=1, total=8),
    trip(2, None, "2025-03-04 09:00:00", 2, 30, fare=8, tip=1, total=10),
    trip(1, "2025-03-05 10:00:00", "2025-03-05 10:05:00", 1, 10, fare=-5, tip=0, total=-6),
    trip(1, "2025-03-05 11:00:00", "2025-03-05 11:05:00", 0, 20, fare=5, tip=0, total=6),
    trip(2, "2025-03-05 12:00:00", "2025-03-05 12:05:00", 1, 30, fare=NAN, tip=0, total=6),
]
