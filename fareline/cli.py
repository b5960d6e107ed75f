"""Command line for the scheduled operations, for ``spark-submit`` or ``python -m fareline``.

    python -m fareline validate     --tables DIR --year 2025 --month 3
    python -m fareline ingest       --tables DIR --warehouse ROOT --year 2025 --month 3 [--force]
    python -m fareline ingest-file  --landing DIR --warehouse ROOT --year 2025 --month 3 [--force]
    python -m fareline load-pending --tables DIR --warehouse ROOT
    python -m fareline build-models --warehouse ROOT [--register]
    python -m fareline refresh      --tables DIR --warehouse ROOT [--register]
    python -m fareline publish      --tables DIR --warehouse ROOT --catalog DIR --database NAME
    python -m fareline load-landing --landing DIR --warehouse ROOT [--year 2025 --month 3]
    python -m fareline backfill-csv --files PATH --warehouse ROOT
    python -m fareline load-csv     --files PATH --url JDBC_URL --table NAME
    python -m fareline load-csv-files --folder DIR --url JDBC_URL [--chunk-rows 100000]

``--landing`` is the folder with the monthly files as published; ``--tables`` the folder
holding the landed ``trip_records`` table; ``--warehouse`` the folder holding the fact table,
audit log and marts (shared storage on a cluster).  ``--register`` makes the stored marts
known by name in the session's catalog.  ``publish`` loads what is pending and keeps all
tables and views by name in the catalog folder, for later sessions.  ``load-landing`` loads
every monthly file, or one; ``backfill-csv`` the months of the legacy gzip CSV release.
``load-csv`` replaces a database table with the rows of gzip CSV files; ``load-csv-files``
loads each file of a folder into its own monthly table.  Each command prints its result rows.
"""

from __future__ import annotations

import argparse

from fareline.operators.publishing import DAILY_MART, LOCATION_MART, register_table
from fareline.plans.landing import (
    backfill_csv_history,
    load_csv_files,
    load_landing_folder,
    table_summaries,
)
from fareline.plans.legacy import load_csv_batch
from fareline.plans.loading import load_pending_months
from fareline.plans.publishing import (
    build_models,
    monthly_refresh,
    named_relations,
    publish_warehouse,
)
from fareline.plans.quality import validate_month
from fareline.plans.warehouse import Warehouse, ingest_batch, ingest_periods
from fareline.session import build_session
from fareline.sources.csv_release import read_csv_release
from fareline.sources.fact_table import read_fact_table
from fareline.sources.jdbc import DEFAULT_CHUNK_ROWS
from fareline.sources.tables import landed_trips, monthly_file


# Options of each command; those in brackets may be left out.
COMMANDS = {
    "validate": "tables year month",
    "ingest": "tables warehouse year month [force]",
    "ingest-file": "landing warehouse year month [force]",
    "load-pending": "tables warehouse",
    "build-models": "warehouse [register]",
    "refresh": "tables warehouse [register]",
    "publish": "tables warehouse catalog database",
    "load-landing": "landing warehouse [year] [month]",
    "backfill-csv": "files warehouse",
    "load-csv": "files url table",
    "load-csv-files": "folder url [chunk-rows]",
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fareline", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name, options in COMMANDS.items():
        cmd = sub.add_parser(name)
        for option in options.split():
            flag = f"--{option.strip('[]')}"
            if flag in ("--force", "--register"):
                cmd.add_argument(flag, action="store_true")
            elif flag == "--chunk-rows":
                cmd.add_argument(flag, type=int, default=DEFAULT_CHUNK_ROWS)
            else:
                cmd.add_argument(flag, required="[" not in option, type=int if flag in ("--year", "--month") else str)
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    if args.command == "load-landing" and (args.year is None) != (args.month is None):
        raise SystemExit("--year and --month go together")
    spark = build_session(args.master, catalog_dir=getattr(args, "catalog", None))
    if args.command == "validate":
        validate_month(spark, args.tables, args.year, args.month).show(truncate=False)
        return
    if args.command == "load-csv":
        table = load_csv_batch(spark, read_csv_release(spark, args.files), args.url, args.table)
        print(f"{table.count()} rows in {args.table}")
        return
    if args.command == "load-csv-files":
        tables = load_csv_files(spark, args.folder, args.url, args.chunk_rows)
        table_summaries(spark, args.url, tables).show(truncate=False)
        return
    if args.command == "publish":
        publish_warehouse(spark, landed_trips(spark, args.tables), args.warehouse, args.database)
        named_relations(spark, args.database).show(truncate=False)
        return
    wh = Warehouse(args.warehouse)
    if args.command == "ingest":
        attempts = ingest_periods(spark, landed_trips(spark, args.tables),
                                  [(args.year, args.month)], wh, force=args.force)
        for a in attempts or ["already loaded: nothing to do"]:
            print(a)
    elif args.command == "ingest-file":
        batch = monthly_file(spark, args.landing, args.year, args.month)
        print(ingest_batch(spark, batch, args.year, args.month, wh, force=args.force)
              or "already loaded: nothing to do")
    elif args.command in ("load-landing", "backfill-csv"):
        attempts = (backfill_csv_history(spark, read_csv_release(spark, args.files), wh) if args.command == "backfill-csv"
                    else load_landing_folder(spark, args.landing, wh, args.year and (args.year, args.month)))
        for a in attempts or ["already loaded: nothing to do"]:
            print(a)
    elif args.command == "load-pending":
        load_pending_months(spark, args.tables, wh).show(truncate=False)
    elif args.command == "build-models":
        build_models(spark, read_fact_table(spark, wh.fact_path), wh).show(truncate=False)
    elif args.command == "refresh":
        monthly_refresh(spark, args.tables, wh).show(truncate=False)
    if getattr(args, "register", False):
        for name in (DAILY_MART, LOCATION_MART):
            register_table(spark, name, wh.mart_path(name))
