"""Streaming monitors for the change log and the registration queue.

Late data is never dropped. Each monitor keeps its state in tables that are committed together
with its results, so the queries have no streaming state that could grow without bound.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from caremart.functions.dates import HOUR_MICROS, MINUTE_MICROS, period_number
from caremart.functions.fields import rut_key
from caremart.functions.status import CANCELLED, status_is, warehouse_status
from caremart.operators.joins import tiled_join
from caremart.operators.merge import unseen
from caremart.plans.changes import DELETE, INSERT, UPDATE, filter_by_table, operation_is
from caremart.schemas import APPOINTMENTS
from caremart.sources.database import Database, Transaction
from caremart.sources.scratch import Scratch
from caremart.streaming.feeds import maintain

HOURLY_CHANGES = "hourly_status_changes"
QUICK_CANCELLATIONS = "quick_cancellations"
REGISTRATION_BURSTS = "registration_bursts"

# State tables holding the changes that the first two monitors have already processed.
COUNTED_CHANGES = "counted_changes"
WATCHED_CHANGES = "watched_changes"

CANCELLATION_HOURS = 48
BURST_GAP_MICROS = 30 * MINUTE_MICROS


def _append_new_changes(txn: Transaction, table: str, changes: DataFrame) -> DataFrame:
    """Deduplicate `changes` against `table`, then append and return the new rows.

    Changes are stored roughly in ID order, so filtering on the batch's ID range skips most files.
    """
    txn.ensure(table, changes.schema)
    min_id, max_id = changes.agg(F.min("cambio_id"), F.max("cambio_id")).first()
    existing_df = txn[table].filter(col("cambio_id").between(min_id, max_id))
    return txn.append(table, unseen(existing_df, changes.distinct(), ["cambio_id"]))


def start_hourly_changes(
    changes: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Count appointment inserts and updates per UTC hour and resulting warehouse status."""
    group_keys = ["hour_start", "estado"]
    hour_start = timestamp_micros(
        period_number("ocurrido_en", HOUR_MICROS) * HOUR_MICROS
    )
    upserts_df = (
        filter_by_table(changes, APPOINTMENTS)
        .filter(~operation_is(DELETE))
        .select(
            "cambio_id",
            hour_start.alias("hour_start"),
            warehouse_status("estado").alias("estado"),
            operation_is(INSERT).cast("bigint").alias("inserts"),
        )
    )

    def upsert_counts(txn: Transaction, batch_df: DataFrame) -> None:
        new_df = _append_new_changes(txn, COUNTED_CHANGES, batch_df)
        new_df = new_df.select(
            *group_keys, lit(1).cast("bigint").alias("changes"), "inserts"
        )
        sums = [F.sum(name).alias(name) for name in ("changes", "inserts")]
        txn.ensure(HOURLY_CHANGES, new_df.schema)
        txn.edit(
            HOURLY_CHANGES,
            new_df.select(group_keys).distinct(),
            lambda existing_df: existing_df.unionByName(new_df)
            .groupBy(group_keys)
            .agg(*sums),
        )

    return maintain(upserts_df, database, HOURLY_CHANGES, upsert_counts, every)


def start_quick_cancellations(
    changes: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Join each booking to the cancellations that follow it within 48 hours.

    Events may arrive out of order: a pair is written by the micro-batch that completes it.
    """
    is_monitored = operation_is(INSERT) | (operation_is(UPDATE) & status_is(CANCELLED))
    appointment_changes_df = filter_by_table(changes, APPOINTMENTS).dropna(
        subset="id_cita"
    )
    monitored_df = appointment_changes_df.filter(is_monitored).select(
        "cambio_id",
        "id_cita",
        "id_doctor",
        "ocurrido_en",
        operation_is(INSERT).alias("is_booking"),
    )

    def append_cancellations(txn: Transaction, batch_df: DataFrame) -> None:
        txn.ensure(WATCHED_CHANGES, batch_df.schema)
        existing_df = txn[WATCHED_CHANGES]
        new_df = _append_new_changes(txn, WATCHED_CHANGES, batch_df)
        existing_df = existing_df.join(
            new_df.select("id_cita").distinct(), "id_cita", "left_semi"
        )
        candidates_df = new_df.withColumn("is_fresh", lit(True)).unionByName(
            existing_df.withColumn("is_fresh", lit(False))
        )
        with Scratch(txn.spark, "cancellations") as scratch:
            txn.append(
                QUICK_CANCELLATIONS,
                _find_new_quick_cancellations(scratch.keep(candidates_df), scratch),
            )

    return maintain(
        monitored_df, database, QUICK_CANCELLATIONS, append_cancellations, every
    )


def _find_new_quick_cancellations(changes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the quick cancellations where at least one side has `is_fresh` set.

    Joining on the appointment and a 48-hour time bucket limits comparisons to nearby changes,
    and skewed buckets are split into tiles. Previously processed bookings are joined only to
    new cancellations.
    """
    window_micros = CANCELLATION_HOURS * HOUR_MICROS
    time_bucket = period_number("ocurrido_en", window_micros)
    flags_to_match = when(col("is_fresh"), lit([True, False])).otherwise(lit([True]))
    bookings_df = (
        changes.filter("is_booking")
        .withColumn("slot", explode(array(time_bucket, time_bucket + 1)))
        .withColumn("is_fresh", explode(flags_to_match))
        .withColumnsRenamed({"cambio_id": "booking_id", "ocurrido_en": "booked_at"})
    )
    cancellations_df = changes.filter(~col("is_booking")).select(
        col("cambio_id").alias("cancellation_id"),
        col("ocurrido_en").alias("cancelled_at"),
        "id_cita",
        time_bucket.alias("slot"),
        "is_fresh",
    )
    return (
        tiled_join(
            bookings_df,
            cancellations_df,
            "id_cita",
            "slot",
            "is_fresh",
            scratch=scratch,
        )
        .filter(
            (unix_micros("cancelled_at") - unix_micros("booked_at")).between(
                0, window_micros
            )
        )
        .select(
            "booking_id",
            "cancellation_id",
            "id_cita",
            "id_doctor",
            "booked_at",
            "cancelled_at",
        )
    )


def start_registration_bursts(
    forms: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Sessionize each RUT's forms into bursts with gaps of at most 30 minutes.

    Spark's session windows either drop late forms or emit every session with each batch.
    Instead, the output table holds the state, including single-form bursts, so an arbitrarily
    late form can extend a burst or merge two. Read the table through `filter_retry_bursts`.
    """
    attempts_df = forms.select(rut_key("rut").alias("rut_key"), "ingresado_en").filter(
        (col("rut_key") != "") & col("ingresado_en").isNotNull()
    )

    def upsert_bursts(txn: Transaction, batch_df: DataFrame) -> None:
        # Forms in the same gap-sized time bucket belong to the same burst. Pre-aggregating them
        # caps each RUT at 48 rows per day, however often it was submitted.
        time_bucket = period_number("ingresado_en", BURST_GAP_MICROS).alias("slot")
        new_df = (
            batch_df.groupBy("rut_key", time_bucket)
            .agg(
                F.min("ingresado_en").alias("first_at"),
                F.max("ingresado_en").alias("last_at"),
                count("*").alias("attempts"),
            )
            .drop("slot")
        )
        txn.ensure(REGISTRATION_BURSTS, new_df.schema)
        txn.edit(
            REGISTRATION_BURSTS,
            batch_df.select("rut_key").distinct(),
            lambda existing_df: _merge_bursts(existing_df.unionByName(new_df)),
        )

    return maintain(attempts_df, database, REGISTRATION_BURSTS, upsert_bursts, every)


def filter_retry_bursts(bursts_df: DataFrame) -> DataFrame:
    """Return the bursts with two or more attempts."""
    return bursts_df.filter(col("attempts") > 1)


def _merge_bursts(bursts_df: DataFrame) -> DataFrame:
    """Merge each RUT's bursts that overlap or are at most `BURST_GAP_MICROS` apart."""
    rut_window = Window.partitionBy("rut_key").orderBy("first_at")
    max_prior_end = F.max("last_at").over(
        rut_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        unix_micros("first_at") - unix_micros(max_prior_end) > BURST_GAP_MICROS
    )
    return (
        bursts_df.withColumn("is_apart", exceeds_gap)
        .withColumn("burst", count_if("is_apart").over(rut_window))
        .groupBy("rut_key", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("attempts").alias("attempts"),
        )
        .drop("burst")
    )
