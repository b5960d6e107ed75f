"""A daily revenue mart kept current while trip records stream in.

The stream aggregates per pickup date in Spark's state store, with no watermark:
a trip counts into its own date however late it arrives.  State holds one row per
date, not per trip.  After every micro-batch the complete mart replaces the stored
table.  Exact partial sums (duration microseconds as decimals) make the result equal
the batch mart however the rows are grouped into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.marts import daily_revenue
from fareline.operators.staging import enrich_trips, stage_trips
from fareline.sources.tables import landed_as_fact
from fareline.streaming.ingest import landed_file_stream


def daily_revenue_stream(spark: SparkSession, source_dir: str, mart_path: str,
                         checkpoint_dir: str, files_per_trigger: int = 1,
                         available_now: bool = True):
    """Start the stream that keeps the stored daily mart at ``mart_path`` current."""
    trips = landed_as_fact(landed_file_stream(spark, source_dir, files_per_trigger))
    mart = daily_revenue(enrich_trips(stage_trips(trips)), ordered=False)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(mart_path)

    writer = (mart.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
