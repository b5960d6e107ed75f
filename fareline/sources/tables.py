"""Access to the input tables kept as one Parquet dataset per table in a folder.

``trip_records`` holds the landed monthly batches (publisher columns plus the
``batch_year``/``batch_month`` of the file each row arrived in); ``trip_csv_rows``
the legacy CSV release as text; ``zones`` the location lookup and ``ingestion_log``
the existing load audit log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from fareline.schemas import FACT_PERIOD, LANDED_PERIOD, PUBLISHER_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The Parquet files at ``path``; None when the folder is missing or holds no file.
    Any other fault, such as missing access rights, is raised."""
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def monthly_file_path(landing_dir: str, year: int, month: int) -> str:
    return f"{landing_dir.rstrip('/')}/yellow_tripdata_{year}-{month:02d}.parquet"


def monthly_file(spark: SparkSession, landing_dir: str, year: int, month: int) -> DataFrame:
    """One month's trip file as published, with the columns and types it has."""
    return spark.read.parquet(monthly_file_path(landing_dir, year, month))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def landed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed trip rows, as delivered (NaN kept, text untouched)."""
    return read_table(spark, tables_dir, "trip_records")


def landed_batch(landed: DataFrame, year: int, month: int) -> DataFrame:
    """The rows of one landed monthly batch, with the publisher's columns only.

    The period predicate is a plain equality on the batch columns, so a scan over
    files partitioned (or sorted) by batch reads only that month."""
    by, bm = LANDED_PERIOD
    return landed.where((F.col(by) == year) & (F.col(bm) == month)).select(
        *[c for c in landed.columns if c in PUBLISHER_COLUMNS])


def landed_as_fact(landed: DataFrame) -> DataFrame:
    """View landed rows as fact rows: the batch period becomes the load period.

    Values are not touched here; model operators turn NaN into NULL on the columns
    they read, which keeps their filters on bare columns and so pushable to the scan."""
    return landed.withColumnsRenamed({LANDED_PERIOD[0]: FACT_PERIOD[0],
                                      LANDED_PERIOD[1]: FACT_PERIOD[1]})


def landed_periods(landed: DataFrame) -> DataFrame:
    """Distinct (batch_year, batch_month) with their row counts."""
    by, bm = LANDED_PERIOD
    return landed.groupBy(by, bm).agg(F.count(F.lit(1)).alias("landed_rows"))


def replace_with_empty(schema_source: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with an empty table of ``schema_source``'s
    columns (the schema is kept in a file without rows)."""
    schema_source.limit(0).write.mode("overwrite").parquet(path)
