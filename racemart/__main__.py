"""Command line: run a job and exit with status 1 on any error.

    python -m racemart show <job> <raw_folder> [-n ROWS]
    python -m racemart full-refresh <raw_folder> <staging_folder> <database> [--location PATH]
    python -m racemart stage <raw_folder> <staging_folder>
    python -m racemart load <staging_folder> <database>
    python -m racemart refresh-seasons <raw_folder> <table> <season> [<season> ...]
    python -m racemart refresh-changed <raw_folder> <table> <state_table>
    python -m racemart jdbc-scan <url> <table> [--user U] [--password-env VAR] [--split COL --partitions N]
    python -m racemart export <raw_folder> <url> [--user U] [--password-env VAR] [--driver CLASS] [--connections N]
    python -m racemart database-refresh <source_url> <url> <staging_folder> [--source-user U]
        [--source-password-env VAR] [--source-driver CLASS] [--user U] [--password-env VAR] [--driver CLASS] [--connections N]

``export`` replaces the tables ``gp_results`` and ``circuits_laps`` of a database;
``database-refresh`` does so from the raw tables of another one.
Passwords are read from the environment variables named by ``--password-env`` and
``--source-password-env``, never from the command line.  The Spark web UI stays off unless ``--ui`` is given.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def _session(ui: bool) -> SparkSession:
    from racemart.session import tune

    builder = SparkSession.builder.appName("racemart").config("spark.ui.enabled", "true" if ui else "false")
    return tune(builder.getOrCreate())


def _login(parser: argparse.ArgumentParser, prefix: str = "") -> None:
    for option in ("user", "password-env", "driver"):
        parser.add_argument(f"--{prefix}{option}")


def _database(args: argparse.Namespace, prefix: str = "") -> dict[str, str]:
    """What the arguments say about a database, without what they leave out."""
    given = {key: getattr(args, prefix + key) for key in ("url", "user", "driver")}
    variable = getattr(args, f"{prefix}password_env")
    given["password"] = os.environ[variable] if variable else None
    return {key: value for key, value in given.items() if value is not None}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="racemart")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    sub = parser.add_subparsers(dest="command", required=True)
    show = sub.add_parser("show")
    show.add_argument("job")
    show.add_argument("raw_folder")
    show.add_argument("-n", type=int, default=20)
    full = sub.add_parser("full-refresh")
    full.add_argument("raw_folder")
    full.add_argument("staging")
    full.add_argument("database")
    full.add_argument("--location")
    stage = sub.add_parser("stage")
    stage.add_argument("raw_folder")
    stage.add_argument("staging")
    load = sub.add_parser("load")
    load.add_argument("staging")
    load.add_argument("database")
    seasons = sub.add_parser("refresh-seasons")
    seasons.add_argument("raw_folder")
    seasons.add_argument("table")
    seasons.add_argument("seasons", nargs="+", type=int)
    changed = sub.add_parser("refresh-changed")
    changed.add_argument("raw_folder")
    changed.add_argument("table")
    changed.add_argument("state_table")
    scan = sub.add_parser("jdbc-scan")
    scan.add_argument("url")
    scan.add_argument("table")
    scan.add_argument("--user")
    scan.add_argument("--password-env")
    scan.add_argument("--split")
    scan.add_argument("--partitions", type=int)
    export = sub.add_parser("export")
    export.add_argument("raw_folder")
    deliver = sub.add_parser("database-refresh")
    deliver.add_argument("source_url")
    _login(deliver, "source-")
    for command in (export, deliver):
        command.add_argument("url")
        _login(command)
        command.add_argument("--connections", type=int, default=8)
    deliver.add_argument("staging")
    args = parser.parse_args(argv)

    try:
        spark = _session(args.ui)
        if args.command == "show":
            from racemart import jobs

            getattr(jobs, args.job)(spark, args.raw_folder).show(args.n, truncate=False)
        elif args.command == "full-refresh":
            from racemart.plans import refresh, storage
            from racemart.sources.raw import read_raw_tables

            storage.ensure_database(spark, args.database, args.location)
            raw = read_raw_tables(spark, args.raw_folder)
            refresh.full_refresh(spark, raw, args.staging, args.database).show(truncate=False)
        elif args.command == "stage":
            from racemart.plans import refresh
            from racemart.sources.raw import read_raw_tables

            refresh.stage_marts(spark, read_raw_tables(spark, args.raw_folder), args.staging).show()
        elif args.command == "load":
            from racemart.plans import refresh, storage

            storage.ensure_database(spark, args.database)
            refresh.load_warehouse(spark, args.staging, args.database).show()
        elif args.command == "refresh-seasons":
            from racemart.plans import refresh
            from racemart.plans.seasons import create_season_table
            from racemart.sources.raw import read_raw_tables

            if not spark.catalog.tableExists(args.table):
                create_season_table(spark, args.table)
            raw = read_raw_tables(spark, args.raw_folder)
            refresh.season_overwrite_refresh(spark, raw, args.table, args.seasons).groupBy("season").count().show()
        elif args.command == "refresh-changed":
            from racemart.plans.seasons import refresh_changed_seasons
            from racemart.sources.raw import read_raw_tables

            raw = read_raw_tables(spark, args.raw_folder)
            refresh_changed_seasons(spark, raw, args.table, args.state_table).orderBy("season").show(1000)
        elif args.command == "export":
            from racemart.plans import refresh
            from racemart.sources.raw import read_raw_tables

            raw = read_raw_tables(spark, args.raw_folder)
            refresh.export_marts_jdbc(spark, raw, connections=args.connections, **_database(args))
        elif args.command == "database-refresh":
            from racemart.plans import refresh

            refresh.database_refresh(
                spark, _database(args, "source_"), _database(args), args.staging, args.connections
            ).show(truncate=False)
        elif args.command == "jdbc-scan":
            from racemart.schemas import RAW_REQUIRED
            from racemart.sources.jdbc import read_jdbc

            password = os.environ.get(args.password_env) if args.password_env else None
            df = read_jdbc(
                spark, args.url, args.table, args.user, password,
                required=RAW_REQUIRED.get(args.table), split_column=args.split, num_partitions=args.partitions,
            )
            df.show()
    except Exception as error:  # any failure ends the job with status 1
        print(f"racemart: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
