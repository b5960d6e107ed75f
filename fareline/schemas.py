"""Fixed schemas of the trip data model.

The landed monthly batches keep the publisher's column names.  The fact table stores
the same twenty columns with fixed types plus the load period (``data_year``,
``data_month``) that partitions it.  The legacy CSV release declares eighteen typed
columns, and the audit log has seven.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The publisher's twenty trip columns, in delivery order, with the fact table's types.
PUBLISHER_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]
PUBLISHER_COLUMNS: list[str] = [name for name, _ in PUBLISHER_FIELDS]
DOUBLE_COLUMNS: list[str] = [n for n, t in PUBLISHER_FIELDS if isinstance(t, T.DoubleType)]

# Landed batches carry the period of the file they arrived in; the fact table the period loaded.
LANDED_PERIOD = ("batch_year", "batch_month")
FACT_PERIOD = ("data_year", "data_month")

LANDED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in PUBLISHER_FIELDS]
    + [T.StructField(LANDED_PERIOD[0], T.IntegerType(), True),
       T.StructField(LANDED_PERIOD[1], T.IntegerType(), True)]
)
FACT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in PUBLISHER_FIELDS]
    + [T.StructField(FACT_PERIOD[0], T.IntegerType(), True),
       T.StructField(FACT_PERIOD[1], T.IntegerType(), True)]
)
FACT_COLUMNS: list[str] = FACT_SCHEMA.fieldNames()

# Column names a monthly batch must carry before it may be loaded (exact, case-sensitive).
REQUIRED_COLUMNS: list[str] = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "PULocationID",
    "DOLocationID",
]

# Declared types of the eighteen columns of the legacy CSV release.
CSV_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]
CSV_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CSV_FIELDS])
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

AUDIT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("table_name", T.StringType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("month", T.IntegerType(), True),
    T.StructField("rows_loaded", T.LongType(), True),
    T.StructField("loaded_at", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), True),
])

# The feed of single trips: each delivery is one version of a trip.
FEED_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType(), True), T.StructField("trip_id", T.LongType(), True),
     T.StructField("sent_at", T.TimestampNTZType(), True), T.StructField("voided", T.BooleanType(), True)]
    + [LANDED_SCHEMA[n] for n in ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                                  "DOLocationID", "payment_type", "trip_distance", "fare_amount", "tip_amount",
                                  "total_amount")]
)

FACT_TABLE_NAME = "yellow_taxi"

# Staging keeps twelve fact columns; five are renamed.
STAGING_COLUMNS: list[tuple[str, str]] = [
    ("VendorID", "vendor_id"),
    ("tpep_pickup_datetime", "pickup_datetime"),
    ("tpep_dropoff_datetime", "dropoff_datetime"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("PULocationID", "pickup_location_id"),
    ("DOLocationID", "dropoff_location_id"),
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("tip_amount", "tip_amount"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
]

# Staging columns that carry the six not-null data tests.
NOT_NULL_TESTED: list[str] = [
    "vendor_id",
    "pickup_datetime",
    "fare_amount",
    "trip_distance",
    "pickup_location_id",
    "dropoff_location_id",
]
