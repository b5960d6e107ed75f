"""Session settings and shared working folders.

Jobs that store tables (fact table, audit log, marts, stream checkpoints) write below a
run folder inside the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so
every executor sees the same files and lineage can be cut with ``checkpoint()``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution coalesces the small shuffles of
# aggregated outputs, splits skewed join partitions and turns joins against small
# (measured) sides into broadcasts at run time.  (Partition overwrite mode is set on
# each fact-table write, not for the whole session.)
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "fareline",
                  extra_conf: dict[str, str] | None = None, catalog_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied.

    With ``catalog_dir`` the names of tables and views are kept in that folder, in an embedded
    database that one process can open at a time, and later processes find them there.  On a
    cluster that has a Hive metastore, configure that one instead."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    kept = {} if catalog_dir is None else {
        "spark.sql.catalogImplementation": "hive", "spark.sql.warehouse.dir": f"{catalog_dir}/tables",
        "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:;databaseName={catalog_dir}/names;create=true",
        "spark.hadoop.datanucleus.schema.autoCreateAll": "true", "spark.hadoop.hive.metastore.schema.verification": "false"}
    for key, value in {**RECOMMENDED_CONF, **kept, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the checkpoint folder
    already registered on the SparkContext).

    On a single-machine (``local``) master with neither, a fresh folder is made and
    registered; on a cluster the setting is required, because a machine-local folder
    would not be visible to the other executors."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="fareline-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fareline-runs/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for tools (embedded JDBC databases) that need a plain path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
