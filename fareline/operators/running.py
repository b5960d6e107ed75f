"""Running sums over long sequences, computed piece by piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, keys: list[str], bucket: str, order: str, values: list[str]) -> DataFrame:
    """Replace each of ``values`` by its running sum over ``order`` within ``keys``.

    ``bucket`` cuts each sequence into pieces that ascend with ``order``.  The sums of whole
    pieces are added up first; then each piece continues from its own start, in a task of its
    own.  So no task sees a whole sequence, only its pieces' sums.  Values of ``order`` must be
    distinct within a sequence, keys and buckets not null."""
    totals = rows.groupBy(*keys, bucket).agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, bucket, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    so_far = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(starts, [*keys, bucket]).select(
        *[c for c in rows.columns if c not in values],
        *[(F.col(f"_{v}") + F.sum(v).over(so_far)).alias(v) for v in values])
