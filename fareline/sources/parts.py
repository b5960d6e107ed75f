"""Stored tables that change by naming new files, never by overwriting old ones.

A table is a folder with ``data/<name>`` folders of rows and a small ``log`` whose newest
row lists the data folders that count.  New rows are written first and listed last, so a
stop at any moment leaves the old contents whole, and readers never meet a half-written
table.  Folders that are no longer listed stay until they are removed by hand.  One writer
at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.sources.tables import read_if_present

LOG_SCHEMA = "number bigint, parts array<struct<folder: string, rows: bigint>>"
# A merge takes in earlier parts of at most this many times its rows.  Each part is so much
# smaller than the one before it, and a row is rewritten only as often as its part doubles.
MERGE_FACTOR = 2

Part = tuple[str, int]


def listed_parts(spark: SparkSession, root: str) -> tuple[int, list[Part]]:
    """The number of the newest change and the data folders that count since then."""
    log = read_if_present(spark.read.schema(LOG_SCHEMA), f"{root}/log")
    newest = None if log is None else log.orderBy(F.desc("number")).first()
    return (0, []) if newest is None else (newest["number"], [tuple(p) for p in newest["parts"]])


def list_parts(spark: SparkSession, root: str, number: int, parts: list[Part]) -> None:
    spark.createDataFrame([(number, parts)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")


def _written(rows: DataFrame, root: str) -> Part:
    folder = f"data/{uuid.uuid4().hex}"
    rows.write.parquet(f"{root}/{folder}")
    return folder, rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/{folder}").count()


def replace_rows(rows: DataFrame, root: str) -> None:
    """Make ``rows`` the table's contents.  They may be computed from its current contents."""
    spark = rows.sparkSession
    part = _written(rows, root)
    list_parts(spark, root, listed_parts(spark, root)[0] + 1, [part])


def read_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the listed folders; the table must exist."""
    return spark.read.parquet(*part_paths(spark, root))


def part_paths(spark: SparkSession, root: str) -> list[str]:
    return [f"{root}/{folder}" for folder, _ in listed_parts(spark, root)[1]]


def newest_versions(versions: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One whole row per key: the one that is greatest by ``order`` (null counts as least).

    A plain aggregation: each task ships one row per key, however often a key occurs."""
    rest = [c for c in versions.columns if c not in (key, *order)]
    newest = versions.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_newest"))
    return newest.select(key, "_newest.*").select(*versions.columns)


def merge_versions(versions: DataFrame, root: str, key: str, order: list[str]) -> None:
    """Add versions of rows to a table that knows the newest one of each key.

    Only the newest version of a key counts, whichever comes first and however often, so a
    merge that is repeated after a stop changes nothing.  Parts are merged as they fill up:
    their number grows with the logarithm of the rows."""
    spark = versions.sparkSession
    number, parts = listed_parts(spark, root)
    rows, taken = versions.count(), []
    if not rows and parts:
        return
    while parts and parts[-1][1] <= MERGE_FACTOR * rows:
        rows += parts[-1][1]
        taken.append(parts.pop()[0])
    for folder in taken:
        versions = versions.unionByName(spark.read.schema(versions.schema).parquet(f"{root}/{folder}"))
    part = _written(newest_versions(versions, key, order), root)
    list_parts(spark, root, number + 1, [*parts, part])


def read_newest(spark: SparkSession, root: str, key: str, order: list[str]) -> DataFrame:
    """The newest version of each key of a table kept by :func:`merge_versions`."""
    paths = part_paths(spark, root)
    rows = spark.read.parquet(*paths)
    return rows if len(paths) == 1 else newest_versions(rows, key, order)
