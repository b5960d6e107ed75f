"""Continuous ingestion of monthly batch files as they land.

The stream carries the names of new files; their rows go through the same idempotent
monthly load as batch ingestion, each file read with the schema it has.  All files of a
month that have landed when the stream looks form one batch.  A file that arrives for a
month loaded earlier is not added to it: it gets a ``failed`` audit row, and a forced
reload takes it in.  Progress is kept in the checkpoint folder.  When a trigger is
repeated after a crash, the months that it had stored are skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.quality import missing_required
from fareline.plans.warehouse import FAILED, Warehouse, ingest_periods, settle_interrupted_load
from fareline.schemas import FACT_TABLE_NAME, LANDED_PERIOD, LANDED_SCHEMA
from fareline.sources.audit_log import append_audit_rows, create_audit_log, read_load_notes
from fareline.sources.fact_table import is_loaded


def landed_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1
                       ) -> DataFrame:
    """Landed trip files read as a stream (fixed schema, oldest files first)."""
    return (spark.readStream.schema(LANDED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def read_batch_files(spark: SparkSession, files: list[str], year: int, month: int) -> DataFrame:
    """The rows of a month in its files, columns matched by name.  A required column that
    any file lacks is left out, so that validation reports it.  A file in a folder named for
    its month need not hold the month's columns itself."""
    period = dict(zip(LANDED_PERIOD, (year, month)))
    found = [spark.read.parquet(f) for f in sorted(files)]
    frames = [f.withColumns({c: F.lit(v) for c, v in period.items() if c not in f.columns})
              for f in found]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return rows.drop(*{c for f in frames for c in missing_required(f.columns)})


def load_landed_files(spark: SparkSession, names: DataFrame, warehouse: Warehouse,
                      origin: str) -> None:
    """Load the months of new files (``batch_year``, ``batch_month``, ``file``), oldest first.

    ``origin`` names the trigger: months that it stored before a crash are skipped."""
    months: dict[tuple[int, int], list[str]] = {}
    for year, month, file in names.distinct().collect():
        months.setdefault((year, month), []).append(file)
    create_audit_log(spark, warehouse.audit_path)
    settle_interrupted_load(spark, warehouse)
    notes = read_load_notes(spark, warehouse.notes_path).where(F.col("origin") == origin)
    begun = {(r["year"], r["month"]) for r in notes.collect()}
    for period in sorted(months):
        if not is_loaded(spark, warehouse.fact_path, *period):
            ingest_periods(spark, read_batch_files(spark, months[period], *period), [period],
                           warehouse, origin=origin, keep_going=True)
        elif period not in begun:
            append_audit_rows(spark, warehouse.audit_path, [(FACT_TABLE_NAME, *period, 0, FAILED)])


def ingest_stream(spark: SparkSession, landing_dir: str, warehouse: Warehouse,
                  checkpoint_dir: str, available_now: bool = True):
    """Start the ingestion stream; with ``available_now`` it stops once every landed
    file is processed and the call waits for it."""
    period = [f for f in LANDED_SCHEMA if f.name in LANDED_PERIOD]
    names = (spark.readStream.schema(type(LANDED_SCHEMA)(period)).parquet(landing_dir)
             .select(*LANDED_PERIOD, F.col("_metadata.file_path").alias("file")))

    def load(batch: DataFrame, batch_id: int) -> None:
        load_landed_files(batch.sparkSession, batch, warehouse, f"{checkpoint_dir}#{batch_id}")

    writer = names.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
