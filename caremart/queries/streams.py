"""Streaming queries that replay exported queues and the CDC log, restarting after each batch."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from caremart.jobs.edits import apply_changes
from caremart.jobs.intake import BOOKINGS, REGISTRATIONS, FormKind
from caremart.jobs.warehouse import refresh
from caremart.operators.joins import lookup, optional
from caremart.queries.sandbox import Sandbox
from caremart.schemas import CHANGES, FACTS, PATIENT_FORMS, TableSpec
from caremart.sources.database import Database
from caremart.streaming import facts, monitors
from caremart.streaming.feeds import replay
from caremart.streaming.intake import start_intake

REFRESH_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def _replay_in_arrival_order(
    sandbox: Sandbox, spec: TableSpec, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay rows in file order, which matches arrival order and so reproduces late data."""
    replay(sandbox.export[spec.name], spec, start, order=monotonically_increasing_id())


def _run_intake_stream(sandbox: Sandbox, kind: FormKind) -> DataFrame:
    operational = sandbox.operational()
    start = partial(start_intake, operational=operational, kind=kind)
    replay(sandbox.export[kind.forms.name], kind.forms, start, order=col("seq"))
    return operational.snapshot()[kind.decisions]


def _run_monitor_stream(
    sandbox: Sandbox,
    spec: TableSpec,
    start: Callable[[DataFrame, Database], StreamingQuery],
    table: str,
) -> DataFrame:
    database = sandbox.empty("monitors")
    _replay_in_arrival_order(sandbox, spec, lambda stream: start(stream, database))
    return database.snapshot()[table]


def stream_intake_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Register patients from a stream of forms and return the decision for each form."""
    return _run_intake_stream(Sandbox(spark, folder), REGISTRATIONS)


def stream_intake_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Book appointments from a stream of forms and return the decision for each form."""
    return _run_intake_stream(Sandbox(spark, folder), BOOKINGS)


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed appointment changes into the fact table and return the result."""
    sandbox = Sandbox(spark, folder)
    live = sandbox.empty("live")
    facts.seed_facts(sandbox.export, live)
    start = partial(facts.start_fact_upserts, source=sandbox.export, live=live)
    _replay_in_arrival_order(sandbox, CHANGES, start)
    return live.snapshot()[FACTS.name].select(FACTS.columns)


def stream_warehouse_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse facts after a load, streaming, a March refresh and more streaming."""
    sandbox = Sandbox(spark, folder)
    operational = sandbox.operational()
    warehouse = sandbox.warehouse()
    cdc_log = sandbox.export["cambios"]
    (cutoff_id,) = (
        cdc_log.filter(col("ocurrido_en") < REFRESH_TIME)
        .agg(F.max("cambio_id"))
        .first()
    )
    is_before_refresh = coalesce(col("cambio_id") <= cutoff_id, lit(False))

    def replay_changes(changes: DataFrame) -> None:
        start = partial(
            facts.start_fact_upserts, source=operational.snapshot(), live=warehouse
        )
        inbox = sandbox.scratch.path("inbox")
        replay(
            changes,
            CHANGES,
            start,
            monotonically_increasing_id(),
            deliveries=2,
            inbox=inbox,
        )

    replay_changes(cdc_log.filter(is_before_refresh))
    apply_changes(operational, cdc_log.filter(is_before_refresh))
    refresh(operational.snapshot(), warehouse)
    replay_changes(cdc_log.filter(~is_before_refresh))
    tables = warehouse.snapshot()
    facts_with_dates = lookup(
        tables[FACTS.name], optional(tables["dim_tiempo"], "fecha_id")
    )
    return facts_with_dates.select(*FACTS.columns, "fecha")


def stream_doctor_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoice totals per doctor, updated incrementally from streamed invoice changes."""
    sandbox = Sandbox(spark, folder)
    operational = sandbox.operational()
    facts.seed_invoice_totals(operational)
    start = partial(facts.start_invoice_totals, operational=operational)
    _replay_in_arrival_order(sandbox, CHANGES, start)
    return operational.snapshot()[facts.INVOICE_TOTALS]


def stream_hourly_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count appointment changes by hour and resulting status."""
    start = monitors.start_hourly_changes
    table = monitors.HOURLY_CHANGES
    return _run_monitor_stream(Sandbox(spark, folder), CHANGES, start, table)


def stream_quick_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Join bookings to the cancellations that followed within 48 hours."""
    start = monitors.start_quick_cancellations
    table = monitors.QUICK_CANCELLATIONS
    return _run_monitor_stream(Sandbox(spark, folder), CHANGES, start, table)


def stream_registration_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Return bursts of repeated registration attempts for the same national ID."""
    start = monitors.start_registration_bursts
    table = monitors.REGISTRATION_BURSTS
    return monitors.filter_retry_bursts(
        _run_monitor_stream(Sandbox(spark, folder), PATIENT_FORMS, start, table)
    )
