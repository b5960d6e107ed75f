"""A table of current trips, kept right while vendors resend and void trips.

Each delivery holds one version of a trip.  The version sent last counts, whole: a version
that arrives after a newer one, or after a void, changes nothing, however late it is.  The
stored table therefore keeps the newest version of every trip, voided ones included;
:func:`current_trips` leaves the voided ones out.  Since only the newest version counts, the
result doesn't depend on how the stream is cut into batches, and a batch that is repeated
after a stop does no harm.  Deliveries without a trip are set aside in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions import nan_to_null
from fareline.schemas import FEED_SCHEMA
from fareline.sources.parts import merge_versions, read_newest

TRIP, DELIVERY = "trip_id", "delivery_id"
VERSION_ORDER = ["sent_at", DELIVERY]


def merge_deliveries(deliveries: DataFrame, root: str) -> None:
    """Bring the tables below ``root`` up to date with more deliveries."""
    rows = deliveries.select(*[(nan_to_null(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)).alias(f.name)
                               for f in FEED_SCHEMA])
    merge_versions(rows.where(F.col(TRIP).isNotNull()), f"{root}/trips", TRIP, VERSION_ORDER)
    merge_versions(rows.where(F.col(TRIP).isNull()), f"{root}/quarantine", DELIVERY, ["sent_at"])


def current_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip that isn't voided: its newest version."""
    newest = read_newest(spark, f"{root}/trips", TRIP, VERSION_ORDER)
    return newest.where(~F.coalesce("voided", F.lit(False))).select(
        TRIP, DELIVERY, "sent_at", *[c for c in FEED_SCHEMA.names if c not in (TRIP, DELIVERY, "sent_at", "voided")])


def quarantined_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The deliveries that name no trip, each once."""
    return read_newest(spark, f"{root}/quarantine", DELIVERY, ["sent_at"])


def corrections_stream(spark: SparkSession, feed_dir: str, root: str, checkpoint_dir: str,
                       files_per_trigger: int = 4, available_now: bool = True):
    """Start the stream that merges delivered files into the tables below ``root``; with
    ``available_now`` it stops once every file is merged and the call waits for it."""
    feed = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(feed_dir))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_deliveries(batch, root)

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
