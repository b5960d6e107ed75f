"""Publishing the models: named views, stored marts and incremental mart upkeep.

Views hold no data: they are re-evaluated against the fact table whenever queried.
Marts are stored tables rebuilt in full (never appended), so a rebuild cannot double their
rows.  A new build is written beside the old one and takes its place once it is complete.
A catalog that outlasts the session can know all of them by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import pickup_date
from fareline.operators.lookup import bounded_broadcast
from fareline.operators.marts import daily_revenue, location_summary
from fareline.operators.staging import enrich_trips, stage_trips
from fareline.schemas import FACT_TABLE_NAME, STAGING_COLUMNS
from fareline.session import checkpoint_root
from fareline.sources.fact_table import quoted
from fareline.sources.parts import part_paths, read_rows, replace_rows

STAGING_VIEW = "stg_yellow_taxi"
ENRICHED_VIEW = "int_trips_enriched"
DAILY_MART = "mart_daily_revenue"
LOCATION_MART = "mart_borough_summary"


def publish_views(spark: SparkSession, fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register the staging and enriched views by name, replacing earlier definitions;
    enrichment is defined on the staging view, so it always follows staging."""
    stage_trips(fact).createOrReplaceTempView(STAGING_VIEW)
    enrich_trips(spark.table(STAGING_VIEW)).createOrReplaceTempView(ENRICHED_VIEW)
    return spark.table(STAGING_VIEW), spark.table(ENRICHED_VIEW)


def store_marts(enriched: DataFrame, daily_path: str, location_path: str) -> None:
    """Rebuild both marts from the enriched view and replace their stored contents
    (unsorted: readers order them)."""
    replace_rows(daily_revenue(enriched, ordered=False), daily_path)
    replace_rows(location_summary(enriched, ordered=False), location_path)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the newest build of the stored table at ``path`` known by name.  With a persistent
    catalog, later sessions find it too."""
    location = part_paths(spark, path)[0]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(name)} USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(quoted(name))


# The staging and enriched models over the named fact table, which holds no NaN.  Permanent
# views are stored as text; tests compare them with stage_trips and enrich_trips.
STAGING_VIEW_SQL = f"""
SELECT {", ".join(f"{column} AS {name}" for column, name in STAGING_COLUMNS)}
FROM {{fact}} WHERE fare_amount > 0 AND trip_distance > 0"""
ENRICHED_VIEW_SQL = """
SELECT *, CAST(CAST(dropoff_datetime - pickup_datetime AS DECIMAL(38, 6)) * 1000000 AS BIGINT) / 60000000D AS trip_duration_minutes,
       CASE WHEN trip_distance > 0 THEN total_amount / trip_distance ELSE 0D END AS revenue_per_mile,
       tip_amount > 0 AS tipped_amount, hour(pickup_datetime) AS pickup_hour, dayofweek(pickup_datetime) - 1 AS pickup_day_of_week
FROM {staging}"""


def name_views(spark: SparkSession, database: str) -> None:
    """Define the staging and enriched views over the database's fact table, permanently."""
    fact, staging, enriched = (quoted(f"{database}.{n}") for n in (FACT_TABLE_NAME, STAGING_VIEW, ENRICHED_VIEW))
    spark.sql(f"CREATE OR REPLACE VIEW {staging} AS {STAGING_VIEW_SQL.format(fact=fact)}")
    spark.sql(f"CREATE OR REPLACE VIEW {enriched} AS {ENRICHED_VIEW_SQL.format(staging=staging)}")


def touched_dates(new_batch_staged: DataFrame) -> DataFrame:
    """Distinct pickup dates (NULL included) of a new batch's staged rows."""
    return new_batch_staged.select(pickup_date("pickup_datetime").alias("pickup_date")).distinct()


def upsert_daily_mart(spark: SparkSession, stored_path: str, fact_enriched: DataFrame,
                      touched: DataFrame) -> None:
    """Recompute the daily mart for the ``touched`` dates only and replace those rows.

    Only fact rows of the touched dates are aggregated: a semi-join against the set of
    touched dates (at most one row per calendar day), stored once and broadcast after a
    size check so a date holding many trips is never concentrated in one task.  Rows of other
    dates are copied unchanged into the new build."""
    stored = read_rows(spark, stored_path)
    checkpoint_root(spark)
    dates = bounded_broadcast(touched.checkpoint())
    affected = fact_enriched.withColumn("_d", pickup_date("pickup_datetime")).join(
        dates, F.col("_d").eqNullSafe(dates["pickup_date"]), "left_semi").drop("_d")
    recomputed = daily_revenue(affected, ordered=False)
    kept = stored.join(dates, stored["pickup_date"].eqNullSafe(dates["pickup_date"]),
                       "left_anti")
    replace_rows(kept.unionByName(recomputed), stored_path)
