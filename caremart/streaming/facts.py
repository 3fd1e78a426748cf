"""Incremental updates to the fact table and per-doctor invoice totals from the CDC log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from caremart.jobs.edits import (
    APPLIED_CHANGES,
    edit_table,
    get_last_applied_ids,
    record_new_changes,
)
from caremart.jobs.steps import step
from caremart.jobs.warehouse import CONSTRAINTS, STREAM_TABLES
from caremart.operators import constraints
from caremart.operators.frames import total, union_all
from caremart.operators.joins import (
    existence_flag,
    lookup,
    prefilter_by_keys,
    optional,
    required,
    split_by_bloom_filter,
)
from caremart.operators.merge import unseen
from caremart.plans.changes import (
    ROW_KEY,
    get_upsert_changes,
    get_upserted_rows,
    filter_by_table,
)
from caremart.plans.star import (
    REFRESHED_FACT_COLUMNS,
    build_facts,
    flag_dangling,
    refresh_charges,
    refresh_facts,
    with_calendar,
)
from caremart.schemas import APPOINTMENTS, DIM_DATE, DIMENSIONS, FACTS, INVOICES, Tables
from caremart.session import run_concurrently
from caremart.sources.database import Database, Transaction
from caremart.sources.scratch import Scratch
from caremart.streaming.feeds import maintain

DOCTOR_CHARGES, STREAMED_CHANGES, QUARANTINED_CHANGES = STREAM_TABLES
INVOICE_TOTALS = "doctor_invoice_totals"

_INSERT_ONLY_COLUMNS = [
    name for name in FACTS.columns[1:] if name not in REFRESHED_FACT_COLUMNS
]


def seed_facts(source: Tables, live: Database) -> None:
    """Initialize the fact table in `live` using the refresh logic, unless it already exists."""
    if FACTS.name not in live.snapshot():
        with live.transaction() as txn, Scratch(live.spark, "charges") as scratch:
            txn.append(FACTS.name, refresh_facts(source, scratch))


def start_fact_upserts(
    changes: DataFrame, source: Tables, live: Database, every: str | None = None
) -> StreamingQuery:
    """Start upserting appointment changes into a warehouse or a database set up by `seed_facts`.

    `source` must be the tables that `live` was last loaded or refreshed from. The refresh rules
    apply: existing facts are updated only in the refreshed columns, and deletes are ignored. In
    a warehouse, missing dates are added to the date dimension, new facts with a missing patient
    or doctor go to `quarantined_fact_changes`, and foreign keys are validated before each commit.

    Late and duplicate events give the same result as exactly-once, in-order delivery. Stop the
    stream before a refresh, then restart it with the refreshed source.
    """

    def merge_batch(txn: Transaction, appointments: DataFrame) -> None:
        with Scratch(txn.spark, "facts") as scratch, step("merge streamed facts"):
            batch = _append_fact_versions(
                txn, _drop_stale_changes(source, appointments), source, scratch
            )
            batch_keys = batch.select(FACTS.key).distinct()
            history = txn[STREAMED_CHANGES].join(batch_keys, FACTS.key, "left_semi")
            resolved_versions = scratch.keep(_resolve_versions(history))
            upserted_facts = txn.put(
                FACTS.name,
                _merge_facts(txn[FACTS.name], resolved_versions),
                [FACTS.key],
            )
            if _is_warehouse(txn):
                _update_quarantine(txn, history, resolved_versions)
                _add_dates_and_validate(txn, upserted_facts)

    return maintain(
        get_upsert_changes(changes, APPOINTMENTS),
        live,
        "fact_upserts",
        merge_batch,
        every,
    )


def _is_warehouse(tables: Tables) -> bool:
    return all(spec.name in tables for spec in DIMENSIONS)


def _drop_stale_changes(source: Tables, appointments: DataFrame) -> DataFrame:
    """Drop changes already applied or superseded in `source`, and hence in the last refresh."""
    if APPLIED_CHANGES not in source:
        return appointments
    last_applied = get_last_applied_ids(
        filter_by_table(source[APPLIED_CHANGES], APPOINTMENTS)
    )
    last_applied = last_applied.select(
        col(ROW_KEY).alias(APPOINTMENTS.key), "last_cambio_id"
    )
    is_newer = coalesce(col("cambio_id") > col("last_cambio_id"), lit(True))
    return lookup(appointments, optional(last_applied, APPOINTMENTS.key)).filter(
        is_newer
    )


def _append_fact_versions(
    txn: Transaction, appointments: DataFrame, source: Tables, scratch: Scratch
) -> DataFrame:
    """Append each change as a fact version, flagged with `dangling` and `was_stored`."""
    if DOCTOR_CHARGES not in txn:
        txn.append(DOCTOR_CHARGES, refresh_charges(source))
    records = split_by_bloom_filter(
        source["ficha_consulta"], appointments, "id_ficha_consulta"
    ).near
    facts = build_facts(appointments, records, txn[DOCTOR_CHARGES])
    facts = scratch.keep(facts.select(*FACTS.columns, "cambio_id"))
    existing_keys = _filter_affected_facts(txn[FACTS.name].select(FACTS.key), facts)
    if _is_warehouse(txn):
        facts = flag_dangling(facts, txn)
    else:
        facts = facts.withColumn("dangling", lit(False))
    return txn.append(
        STREAMED_CHANGES,
        lookup(facts, existence_flag(existing_keys, FACTS.key, "was_stored")),
    )


def _filter_affected_facts(existing_facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Prefilter to facts that may match a batch of any size, to avoid shuffling the rest."""
    return prefilter_by_keys(
        split_by_bloom_filter(existing_facts, batch, FACTS.key).near, batch, FACTS.key
    )


def _resolve_versions(history: DataFrame) -> DataFrame:
    """Return each key's `latest` values and, if the stream added it, its `inserted` version."""
    is_from_stream = bool_or(col("was_stored").isNull())
    first_valid = F.min(
        when(~col("dangling"), struct("cambio_id", *_INSERT_ONLY_COLUMNS))
    )
    return history.groupBy(FACTS.key).agg(
        is_from_stream.alias("is_own"),
        when(is_from_stream, first_valid).alias("inserted"),
        max_by(struct(*REFRESHED_FACT_COLUMNS), "cambio_id").alias("latest"),
    )


def _merge_facts(facts: DataFrame, resolved_versions: DataFrame) -> DataFrame:
    existing_facts = facts.select(
        FACTS.key, struct(*_INSERT_ONLY_COLUMNS).alias("stored")
    )
    insert_only_values = coalesce(col("inserted").dropFields("cambio_id"), "stored")
    merged = resolved_versions.join(
        _filter_affected_facts(existing_facts, resolved_versions), FACTS.key, "left"
    )
    return (
        merged.withColumn("frozen", insert_only_values)
        .dropna(subset="frozen")
        .select(FACTS.key, "frozen.*", "latest.*")
    )


def _update_quarantine(
    txn: Transaction, history: DataFrame, resolved_versions: DataFrame
) -> None:
    """Quarantine changes preceding a new key's first valid version; late data may release them."""
    stream_keys = resolved_versions.filter("is_own")
    is_before_insert = coalesce(col("cambio_id") < col("inserted.cambio_id"), lit(True))
    quarantined = lookup(
        history.filter("dangling"), required(stream_keys, FACTS.key)
    ).filter(is_before_insert)
    quarantined = quarantined.select(*FACTS.columns, "cambio_id").distinct()
    txn.ensure(QUARANTINED_CHANGES, quarantined.schema)
    txn.put(QUARANTINED_CHANGES, quarantined, [FACTS.key], removed=stream_keys)


def _add_dates_and_validate(txn: Transaction, upserted_facts: DataFrame) -> None:
    """Add missing dates to the date dimension and enforce constraints on the upserted facts.

    All other facts were validated when committed, and no dimension rows have been deleted since.
    """
    new_dates = unseen(
        txn[DIM_DATE.name],
        upserted_facts.select(DIM_DATE.key).distinct(),
        [DIM_DATE.key],
    )
    txn.append(DIM_DATE.name, with_calendar(new_dates))
    referenced_dims = {
        spec.name: prefilter_by_keys(txn[spec.name], upserted_facts, spec.key)
        for spec in DIMENSIONS
    }
    constraints.enforce({**referenced_dims, FACTS.name: upserted_facts}, CONSTRAINTS)


def seed_invoice_totals(operational: Database) -> None:
    """Write each doctor's invoice count and total amount as the stream's initial state."""
    with operational.transaction() as txn:
        txn.replace(
            INVOICE_TOTALS, _sum_by_doctor(_invoice_deltas(txn[INVOICES.name], 1))
        )


def start_invoice_totals(
    changes: DataFrame, operational: Database, every: str | None = None
) -> StreamingQuery:
    """Start applying invoice changes and updating the totals from `seed_invoice_totals`.

    Each change retracts the invoice's previous contribution and adds the new one, so totals
    are never fully recomputed and a reassigned invoice is subtracted from its previous doctor.
    """

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        new_changes = record_new_changes(txn, batch)
        old_invoices = txn[INVOICES.name].join(new_changes, INVOICES.key, "left_semi")
        deltas = _sum_by_doctor(
            _invoice_deltas(old_invoices, -1),
            _invoice_deltas(get_upserted_rows(new_changes, INVOICES), 1),
        )

        def apply_deltas(totals: DataFrame) -> DataFrame:
            return _sum_by_doctor(totals, deltas).filter(col("invoices") > 0)

        run_concurrently(
            txn.spark,
            [
                partial(edit_table, txn, INVOICES, new_changes),
                partial(
                    txn.edit, INVOICE_TOTALS, deltas.select("doctor_id"), apply_deltas
                ),
            ],
        )

    return maintain(
        filter_by_table(changes, INVOICES),
        operational,
        "invoice_totals",
        merge_batch,
        every,
    )


def _invoice_deltas(invoices: DataFrame, sign: int) -> DataFrame:
    doctor_id = col("doctores_id_doctor")
    return invoices.filter(doctor_id.isNotNull()).select(
        doctor_id.alias("doctor_id"),
        lit(sign).alias("invoices"),
        (col("monto") * sign).alias("total"),
    )


def _sum_by_doctor(*contributions: DataFrame) -> DataFrame:
    per_doctor = union_all(contributions).groupBy("doctor_id")
    return per_doctor.agg(
        total("invoices").alias("invoices"), total("total").alias("total")
    )
