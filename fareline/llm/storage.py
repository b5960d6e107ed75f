"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fareline.session import new_run_dir


def cut_lineage(frame: DataFrame, label: str = "corpus") -> DataFrame:
    """Store a frame as Parquet in the shared checkpoint folder and read it back.

    What follows doesn't compute it again, and survives the loss of executors.  The table
    stays in the folder, because results that read it are computed later.
    """
    path = new_run_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
