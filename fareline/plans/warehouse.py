"""Where a warehouse keeps its tables, and the idempotent monthly load.

A warehouse is a folder holding the month-partitioned fact table, the audit log and
the stored marts.  :func:`ingest_periods` loads any set of landed months: validate all in
one pass, replace the partitions of those that pass in one write, append one audit row per
month, oldest first.  Months already in the fact table are skipped (the fact table, not the
audit log, is authoritative); a month that fails validation writes nothing.  If the common
pass or write meets an error, the months are loaded one by one, so that only the month at
fault fails.  A rerun after a stop repeats only the months that had not committed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.conform import conform_batch
from fareline.operators.quality import FAILURE_EMPTY, batch_checks, validation_report
from fareline.schemas import FACT_PERIOD, FACT_TABLE_NAME, LANDED_PERIOD
from fareline.sources.audit_log import (
    append_audit_rows,
    create_audit_log,
    last_audit_id,
    note_loads,
    read_load_notes,
)
from fareline.sources.fact_table import (
    Period,
    register_fact_table,
    stored_month,
    stored_months,
    sync_fact_partitions,
    write_partitions,
)

SUCCESS = "success"
FAILED = "failed"


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse.  With ``catalog_table`` the fact table is also
    registered in the session catalog under that name and kept in sync after loads."""

    root: str
    catalog_table: str | None = None

    @property
    def fact_path(self) -> str:
        return f"{self.root}/{FACT_TABLE_NAME}"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/ingestion_log"

    @property
    def notes_path(self) -> str:
        return f"{self.root}/load_notes"

    def mart_path(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


@dataclass(frozen=True)
class Attempt:
    """Outcome of one monthly load attempt."""

    year: int
    month: int
    status: str
    rows_read: int
    rows_loaded: int
    failure: str | None = None


def check_month(month: int) -> None:
    if not 1 <= month <= 12:
        raise ValueError(f"month must be between 1 and 12, got {month}")


def landed_to_fact(landed: DataFrame) -> DataFrame:
    """Landed rows conformed to the fact table and stamped with their batch period."""
    by, bm = LANDED_PERIOD
    return conform_batch(landed, F.col(by).cast("int").alias(FACT_PERIOD[0]),
                         F.col(bm).cast("int").alias(FACT_PERIOD[1]))


def ingest_periods(spark: SparkSession, landed: DataFrame, periods: list[Period] | None,
                   warehouse: Warehouse, force: bool = False,
                   table_name: str = FACT_TABLE_NAME, origin: str | None = None,
                   keep_going: bool | None = None) -> list[Attempt]:
    """Load each landed month in ``periods`` into its own fact partition, oldest first;
    ``periods=None`` loads every month present in ``landed``.

    Without ``force`` a month already in the fact table is skipped and gets no audit
    row.  With ``force`` a passing month replaces whatever its partition held.  Every
    attempted month gets one audit row: ``success`` with the rows stored, or ``failed``
    with 0.  An error fails its own month only; it is raised again when one month was
    asked for, unless ``keep_going`` says otherwise.  ``origin`` is noted with each load."""
    wanted = landed_period_list(landed) if periods is None else sorted(set(periods))
    for _, month in wanted:
        check_month(month)
    create_audit_log(spark, warehouse.audit_path)
    settle_interrupted_load(spark, warehouse)
    if warehouse.catalog_table:
        register_fact_table(spark, warehouse.fact_path, warehouse.catalog_table)
    stored = _stored(spark, warehouse, wanted)
    due = {p: stored[p][1] for p in wanted if force or not stored[p][0]}
    if len(due) > 1:
        try:
            return _load_months(spark, _rows_of(landed, due), due, warehouse, table_name, origin)
        except Exception:  # some month can't be read or written: find out which
            pass
    attempts = []
    for period, file_before in due.items():
        attempt, error = _load_month(spark, _rows_of(landed, [period]), period, warehouse, table_name,
                                     file_before, origin)
        attempts.append(attempt)
        if error and not (len(wanted) > 1 if keep_going is None else keep_going):
            raise error
    return attempts


def _rows_of(landed: DataFrame, periods: Iterable[Period]) -> DataFrame:
    by, bm = map(F.col, LANDED_PERIOD)
    periods = list(periods)
    if len(periods) == 1:
        return landed.where((by == periods[0][0]) & (bm == periods[0][1]))
    return landed.where((by * 12 + bm).isin([y * 12 + m for y, m in periods]))


def _stored(spark: SparkSession, warehouse: Warehouse, periods: list[Period]) -> dict[Period, tuple[int, str | None]]:
    """Rows and first file of each month; one month is looked up in its own folder."""
    if len(periods) == 1:
        return {periods[0]: stored_month(spark, warehouse.fact_path, periods[0])}
    found = stored_months(spark, warehouse.fact_path, periods)
    return {p: found.get(p, (0, None)) for p in periods}


def _load_months(spark: SparkSession, rows: DataFrame, files_before: dict[Period, str | None],
                 warehouse: Warehouse, table_name: str, origin: str | None) -> list[Attempt]:
    """Validate, write and audit many months, reading the rows once to check and once to write."""
    reports = {(r["year"], r["month"]): r for r in batch_checks(rows).collect()}
    passing = {p: f for p, f in files_before.items() if p in reports and reports[p]["passed"]}
    if passing:
        note_loads(spark, warehouse.notes_path, table_name, passing, last_audit_id(spark, warehouse.audit_path), origin)
        write_partitions(landed_to_fact(_rows_of(rows, passing)), warehouse.fact_path)
        if warehouse.catalog_table:
            sync_fact_partitions(spark, warehouse.catalog_table)
    now = _stored(spark, warehouse, list(passing)) if passing else {}
    attempts = []
    for period, before in files_before.items():
        report = reports.get(period)
        read, failure = (report["row_count"], report["failure"]) if report else (0, FAILURE_EMPTY)
        loaded, file_now = now.get(period, (0, before))
        attempts.append(Attempt(*period, SUCCESS, read, loaded) if file_now != before
                        else Attempt(*period, FAILED, read, 0, failure))
    append_audit_rows(spark, warehouse.audit_path,
                      [(table_name, a.year, a.month, a.rows_loaded, a.status) for a in attempts])
    return attempts


def _load_month(spark: SparkSession, rows: DataFrame, period: Period, warehouse: Warehouse,
                table_name: str, file_before: str | None, origin: str | None
                ) -> tuple[Attempt, Exception | None]:
    """Validate, write and audit one month.  Whether it succeeded is read from the stored
    files, so an error after the write has committed does not count as a failed load."""
    read, failure, error = 0, None, None
    try:
        report = validation_report(rows, *period).first()
        read, failure = report["row_count"], report["failure"]
        if report["passed"]:
            note_loads(spark, warehouse.notes_path, table_name, {period: file_before},
                       last_audit_id(spark, warehouse.audit_path), origin)
            write_partitions(landed_to_fact(rows), warehouse.fact_path)
            if warehouse.catalog_table:
                sync_fact_partitions(spark, warehouse.catalog_table)
    except Exception as e:
        failure, error = f"{type(e).__name__}: {e}", e
    status, loaded = _outcome(spark, warehouse, period, file_before)
    append_audit_rows(spark, warehouse.audit_path, [(table_name, *period, loaded, status)])
    return Attempt(*period, status, read, loaded, failure), error


def _outcome(spark: SparkSession, warehouse: Warehouse, period: Period,
             file_before: str | None) -> tuple[str, int]:
    stored, file_now = stored_month(spark, warehouse.fact_path, period)
    return (FAILED, 0) if file_now == file_before else (SUCCESS, stored)


def settle_interrupted_load(spark: SparkSession, warehouse: Warehouse) -> None:
    """Append the audit rows of months whose load was stopped after it had noted its start."""
    last_id = last_audit_id(spark, warehouse.audit_path)
    notes = read_load_notes(spark, warehouse.notes_path).where(F.col("id") > last_id).orderBy("id").collect()
    # The first note of a month knows the file from before the stopped load.
    open_months = {(n["table_name"], n["year"], n["month"]): n["file_before"] for n in reversed(notes)}
    if open_months:
        rows = []
        for table_name, *period in sorted(open_months):
            status, loaded = _outcome(spark, warehouse, tuple(period), open_months[table_name, *period])
            rows.append((table_name, *period, loaded, status))
        append_audit_rows(spark, warehouse.audit_path, rows)


def landed_period_list(landed: DataFrame) -> list[Period]:
    """Distinct landed (year, month) periods, oldest first (one small row per month)."""
    by, bm = LANDED_PERIOD
    return sorted((r[0], r[1]) for r in landed.select(by, bm).distinct().collect())


def ingest_batch(spark: SparkSession, batch: DataFrame, year: int, month: int,
                 warehouse: Warehouse, force: bool = False,
                 table_name: str = FACT_TABLE_NAME) -> Attempt | None:
    """Load one monthly file for (year, month), its columns matched by name whatever
    their order or numeric types; ``None`` when the month was already loaded."""
    check_month(month)
    by, bm = LANDED_PERIOD
    stamped = batch.withColumns({by: F.lit(year).cast("int"), bm: F.lit(month).cast("int")})
    attempts = ingest_periods(spark, stamped, [(year, month)], warehouse, force, table_name)
    return attempts[0] if attempts else None
