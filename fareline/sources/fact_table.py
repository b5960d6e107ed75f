"""The month-partitioned trip fact table (``yellow_taxi``) stored as Parquet.

Layout: ``<root>/data_year=YYYY/data_month=M/part-*.parquet``.  A write replaces only
the partitions present in the written rows (dynamic partition overwrite): the new
files are staged and moved into place when the job commits, so a failed write leaves
the old partition whole and writing no rows replaces nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.schemas import FACT_COLUMNS, FACT_PERIOD, FACT_SCHEMA
from fareline.sources.tables import read_if_present

Period = tuple[int, int]

# Small tables are written by fewer tasks.  Up to 200, Spark deals rows out without sorting them.
WRITE_TASKS = 200
MONTH_PIECES = 32


def _month_path(root: str, period: Period) -> str:
    return f"{root}/{FACT_PERIOD[0]}={period[0]}/{FACT_PERIOD[1]}={period[1]}"


def _matches_fixed(physical: T.StructType) -> bool:
    return all(f.dataType == FACT_SCHEMA[f.name].dataType
               for f in physical.fields if f.name in FACT_SCHEMA.names)


def read_fact_table(spark: SparkSession, root: str, period: Period | None = None) -> DataFrame:
    """The stored months, or one of them, as one relation with the fixed 22-column schema.

    A missing table or month reads as empty; for one month only its folder is listed.
    When every file stores the fixed types (the usual case) this is a single pruned scan.
    Files written with other numeric types for a column (say a ``bigint`` passenger count)
    cannot be read through one ``double`` schema, so files are grouped by the types they
    store, each group is scanned with its own schema and cast, and the groups are unioned."""
    path = root if period is None else _month_path(root, period)
    found = read_if_present(spark.read, path)
    if found is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    groups = _by_stored_types(spark, root, [path], found)
    if len(groups) == 1 and _matches_fixed(groups[0].schema):
        return spark.read.schema(FACT_SCHEMA).option("basePath", root).parquet(path)
    parts = [g.select(*[(F.col(c) if c in g.columns else F.lit(None)).cast(FACT_SCHEMA[c].dataType).alias(c)
                        for c in FACT_COLUMNS]) for g in groups]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _by_stored_types(spark: SparkSession, root: str, paths: list[str],
                     listed: DataFrame) -> list[DataFrame]:
    """One frame for each set of column types found in the files.

    Spark merges the footers of files in a distributed pass and fails if types differ; the
    list is then halved.  A few odd files among many cost few passes."""
    reader = spark.read.option("mergeSchema", "true").option("basePath", root)

    def split(files: list[str]) -> dict[str, list[str]]:
        try:
            schema = reader.parquet(*files).schema
            return {",".join(sorted(f"{f.name} {f.dataType.simpleString()}" for f in schema)): files}
        except Exception:
            if len(files) == 1:
                raise
        half = len(files) // 2
        groups = split(files[:half])
        for types, more in split(files[half:]).items():
            groups[types] = groups.get(types, []) + more
        return groups

    try:
        return [reader.parquet(*paths)]
    except Exception:
        return [reader.parquet(*files) for files in split(sorted(listed.inputFiles())).values()]


def stored_month(spark: SparkSession, root: str, period: Period) -> tuple[int, str | None]:
    """Rows stored for a month, and the name of its first file, which every write changes.

    Only the month's own folder is listed, and only footers are read."""
    rows = read_if_present(spark.read, _month_path(root, period))
    if rows is None:
        return 0, None
    return rows.count(), min(rows.inputFiles()).rsplit("/", 1)[-1]


def stored_months(spark: SparkSession, root: str, periods: list[Period]) -> dict[Period, tuple[int, str]]:
    """:func:`stored_month` for many months in one pass over their footers; absent months are
    left out."""
    found = read_if_present(spark.read, root)
    if found is None:
        return {}
    year, month = FACT_PERIOD
    wanted = (F.col(year) * 12 + F.col(month)).isin([y * 12 + m for y, m in periods])
    # The least of many texts takes a sort, so rows are counted by file first.
    files = found.where(wanted).groupBy(year, month, F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"))
    months = files.groupBy(year, month).agg(F.sum("rows").alias("rows"), F.min("file").alias("file"))
    return {(r[year], r[month]): (r["rows"], r["file"]) for r in months.collect()}


def is_loaded(spark: SparkSession, root: str, year: int, month: int) -> bool:
    """Whether the fact table holds any row of (year, month)."""
    return stored_month(spark, root, (year, month))[0] > 0


def dealt_by_month(rows: DataFrame, year: str, month: str) -> DataFrame:
    """The rows in tasks of similar size that hold few months each.

    A task sorts its rows by month before it writes them.  A month is dealt out in pieces, so
    that neither a large file nor a large month ends up in one task's memory."""
    piece = F.pmod(F.xxhash64(*rows.columns), F.lit(MONTH_PIECES))
    return rows.withColumn("_piece", piece).hint("rebalance", WRITE_TASKS, year, month, "_piece").drop("_piece")


def write_partitions(rows: DataFrame, root: str) -> None:
    """Replace the month partitions present in ``rows`` (22 fact columns), all or nothing."""
    (dealt_by_month(rows.select(*FACT_COLUMNS), *FACT_PERIOD).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FACT_PERIOD)
        .parquet(root))


def quoted(name: str) -> str:
    """A table name, with its database if it has one, for use in SQL."""
    return ".".join(f"`{part}`" for part in name.split("."))


def register_fact_table(spark: SparkSession, root: str, name: str) -> None:
    """Create the catalog table ``name`` over the files at ``root`` if it is absent
    (partitioned by load period), so the fact table can also be queried by name."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({cols}) USING parquet "
              f"PARTITIONED BY ({', '.join(FACT_PERIOD)}) LOCATION '{root}'")


def sync_fact_partitions(spark: SparkSession, name: str) -> None:
    """Add to the catalog table the month partitions that were written by path."""
    spark.sql(f"REPAIR TABLE {quoted(name)}")
