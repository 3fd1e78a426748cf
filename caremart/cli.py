"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caremart import schemas
from caremart.jobs import bootstrap, edits, inserts, merges, transfers, views, warehouse
from caremart.jobs.intake import BOOKINGS, REGISTRATIONS
from caremart.jobs.runs import Mode, run
from caremart.jobs.steps import StepFailedError, logger
from caremart.queries.catalog import QUERIES
from caremart.session import build_session
from caremart.sources.database import Database, Snapshot
from caremart.sources.export import Export
from caremart.sources.jdbc import JdbcDatabase
from caremart.streaming import facts, monitors
from caremart.streaming.feeds import read_inbox
from caremart.streaming.intake import start_intake

_ARGUMENT_HELP = {
    "export": "folder with one <table>.parquet per exported table",
    "operational": "folder of the operational database",
    "warehouse": "folder of the warehouse",
    "database": "folder of the operational database, the warehouse or a stream's tables",
    "log": "Parquet file or folder of changes",
    "inbox": "folder that deliveries of Parquet files are moved into",
    "url": "JDBC address",
    "statement": "Spark SQL",
}

# Input table spec for each streaming job.
_STREAM_INPUTS = {
    "patients": schemas.PATIENT_FORMS,
    "appointments": schemas.APPOINTMENT_FORMS,
    "facts": schemas.CHANGES,
    "invoice-totals": schemas.CHANGES,
    "hourly-changes": schemas.CHANGES,
    "quick-cancellations": schemas.CHANGES,
    "registration-bursts": schemas.PATIENT_FORMS,
}
_MONITORS = {
    "hourly-changes": monitors.start_hourly_changes,
    "quick-cancellations": monitors.start_quick_cancellations,
    "registration-bursts": monitors.start_registration_bursts,
}


def _run_bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Recreate the operational database from an export."""
    export = Export(spark, args.export)
    operational = Database(spark, args.operational)
    if args.in_place:
        bootstrap.register_export(export, operational)
    else:
        bootstrap.bootstrap(export, operational)
        bootstrap.load_summary(operational.snapshot()).show(truncate=False)


def _run_initial_load(spark: SparkSession, args: Namespace) -> None:
    """Run the initial full load of the warehouse."""
    source = Database(spark, args.operational).snapshot()
    warehouse.initial_load(source, Database(spark, args.warehouse), args.namespace)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest any supplied forms, then refresh the warehouse."""
    operational = Database(spark, args.operational)
    mode = Mode.REFRESH_ONLY
    forms_df = None
    if path := args.patients or args.appointments:
        mode = Mode.NEW_PATIENTS if args.patients else Mode.NEW_APPOINTMENTS
        if args.csv:
            forms_df, _ = transfers.import_form_files(
                operational, path, mode.value.forms
            )
        else:
            forms_df = spark.read.schema(mode.value.forms.schema).parquet(path)
    run(mode, operational, Database(spark, args.warehouse), forms_df)


def _run_apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply a log of inserts, updates and deletes to the operational database."""
    changes_df = spark.read.schema(schemas.CHANGES.schema).parquet(args.log)
    edits.apply_changes(Database(spark, args.operational), changes_df)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill patient IDs on consultation records where the legacy link is unambiguous."""
    edits.backfill_record_patients(Database(spark, args.operational))


def _run_insert(spark: SparkSession, args: Namespace) -> None:
    """Apply inserts from a change log, rejecting rows with a duplicate key or missing parent."""
    changes_df = spark.read.schema(schemas.CHANGES.schema).parquet(args.log)
    decisions_df = inserts.insert_checked(Database(spark, args.operational), changes_df)
    decisions_df.groupBy("table_name", "reasons").count().orderBy(
        "table_name", "reasons"
    ).show(100, False)


def _run_merge_patients(spark: SparkSession, args: Namespace) -> None:
    """Merge duplicate patient registrations in both databases."""
    merges.merge_patients(
        Database(spark, args.operational), Database(spark, args.warehouse)
    )


def _run_compaction(spark: SparkSession, args: Namespace) -> None:
    """Compact a database's edited tables to speed up reads."""
    edits.compact_tables(Database(spark, args.database))


def _run_extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the operational tables from a relational database."""
    landing = Database(spark, args.operational)
    transfers.extract_tables(
        _create_jdbc_database(spark, args),
        schemas.OPERATIONAL_TABLES,
        landing,
        args.connections,
    )


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    """Upsert the warehouse's tables into a relational database."""
    tables = Database(spark, args.warehouse).snapshot()
    transfers.publish_tables(
        tables,
        schemas.WAREHOUSE_TABLES,
        _create_jdbc_database(spark, args),
        args.connections,
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    stream_df = read_inbox(spark, args.inbox, _STREAM_INPUTS[args.job])
    _start_stream(stream_df, Database(spark, args.database), args).awaitTermination()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on a database's tables and, in a warehouse, its report views."""
    session = spark.newSession()
    tables = Database(session, args.database).snapshot()
    views.register_tables(tables)
    if tables.namespace:
        views.update_catalog(tables)
        session.catalog.setCurrentDatabase(tables.namespace)
    _write_or_show(session.sql(args.statement), args)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on an export."""
    _write_or_show(QUERIES[args.name](spark, args.export), args)


def _start_stream(
    stream_df: DataFrame, database: Database, args: Namespace
) -> StreamingQuery:
    if args.job in _MONITORS:
        return _MONITORS[args.job](stream_df, database, args.every)
    if args.job == "facts":
        operational = Database(database.spark, args.operational)
        version = database.snapshot().counters.get(warehouse.SOURCE_VERSION)
        source = Snapshot(operational, version) if version else operational.snapshot()
        facts.seed_facts(source, database)
        return facts.start_fact_upserts(stream_df, source, database, args.every)
    if args.job == "invoice-totals":
        if facts.INVOICE_TOTALS not in database.snapshot():
            facts.seed_invoice_totals(database)
        return facts.start_invoice_totals(stream_df, database, args.every)
    form_type = REGISTRATIONS if args.job == "patients" else BOOKINGS
    return start_intake(stream_df, database, form_type, args.every)


def _create_jdbc_database(spark: SparkSession, args: Namespace) -> JdbcDatabase:
    properties = {"user": args.user} if args.user else {}
    if args.password_file:
        properties["password"] = args.password_file.read_text().rstrip("\n")
    return JdbcDatabase(spark, args.url, properties)


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="caremart", description="Clinic intake, warehouse and reports."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help="List the named queries.")

    def add_command(
        command: str, action: Callable, *arguments: str, **choices: dict
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            command, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument, allowed in choices.items():
            subparser.add_argument(
                argument, choices=allowed, metavar=argument, help="%(choices)s"
            )
        for argument in arguments:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return subparser

    bootstrap_parser = add_command("bootstrap", _run_bootstrap, "export", "operational")
    bootstrap_parser.add_argument(
        "--in-place", action="store_true", help="use the files as they are"
    )
    load_parser = add_command("load", _run_initial_load, "operational", "warehouse")
    load_parser.add_argument(
        "--namespace", help="catalog namespace for the tables and report views"
    )
    refresh_parser = add_command("refresh", _run_refresh, "operational", "warehouse")
    forms_group = refresh_parser.add_mutually_exclusive_group()
    forms_group.add_argument(
        "--patients", metavar="PATH", help="registration forms to take in"
    )
    forms_group.add_argument(
        "--appointments", metavar="PATH", help="booking forms to take in"
    )
    refresh_parser.add_argument(
        "--csv", action="store_true", help="the forms are CSV, not Parquet"
    )
    add_command("apply-changes", _run_apply_changes, "log", "operational")
    add_command("backfill", _run_backfill, "operational")
    add_command("insert", _run_insert, "log", "operational")
    add_command("merge-patients", _run_merge_patients, "operational", "warehouse")
    add_command("fold", _run_compaction, "database")

    for transfer_parser in (
        add_command("extract", _run_extract, "url", "operational"),
        add_command("publish", _run_publish, "warehouse", "url"),
    ):
        transfer_parser.add_argument("--user")
        transfer_parser.add_argument("--password-file", type=Path)
        transfer_parser.add_argument("--connections", type=int, default=8)

    stream_parser = add_command(
        "stream", _run_stream, "inbox", "database", job=_STREAM_INPUTS
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    stream_parser.add_argument("--operational", help="the source of the 'facts' job")

    for query_parser in (
        add_command("sql", _sql, "database", "statement"),
        add_command("query", _run_query, "export", name=QUERIES),
    ):
        query_parser.add_argument(
            "--output", help="new folder to write the whole result to"
        )
        query_parser.add_argument(
            "--rows", type=int, default=20, help="rows to show otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return 0
    if args.command == "stream" and args.job == "facts" and not args.operational:
        parser.error("the 'facts' job needs --operational")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    try:
        args.action(build_session(args.master, spark_conf), args)
    except StepFailedError as error:
        logger.error("%s", error)
        return 1
    return 0
