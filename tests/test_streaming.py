"""Streaming tests for crash recovery, late data and boundary conditions. All data is synthetic."""

from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from caremart.jobs import warehouse
from caremart.jobs.edits import apply_changes
from caremart.operators import constraints
from caremart.schemas import CHANGES, PATIENT_FORMS
from caremart.sources.database import Transaction
from caremart.streaming import facts, monitors
from caremart.streaming.feeds import maintain, read_inbox, replay
from tests.compare import sorted_rows
from tests.exports import small_clinic, write_rows

NOON = datetime(2025, 1, 10, 12, tzinfo=UTC)


def change(number, operation, table="cita", hours=0.0, **row):
    ts = NOON + timedelta(hours=hours)
    return {
        "cambio_id": number,
        "ocurrido_en": ts,
        "tabla": table,
        "operacion": operation,
        **row,
    }


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the inbox and runs a stream until it catches up."""
    inbox, batch_ids = tmp_path / "inbox", count()

    def write_and_process(start_query, rows, spec=CHANGES):
        if rows:
            write_rows(inbox / str(next(batch_ids)) / "rows.parquet", spec, rows)
        query = start_query(read_inbox(spark, str(inbox), spec))
        query.awaitTermination()
        return query

    return write_and_process


@pytest.mark.parametrize(
    "published", [False, True], ids=["before commit", "after commit"]
)
def test_crashed_batch_is_applied_exactly_once(
    deliver, database, monkeypatch, published
):
    start_query = partial(monitors.start_quick_cancellations, database=database)
    original_commit = Transaction.commit

    def failing_commit(txn):
        if published:
            original_commit(txn)
        raise OSError("crash made for the test")

    rows = [
        change(1, "I", id_cita=5),
        change(2, "U", hours=1, id_cita=5, estado="cancelada"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", failing_commit)
        deliver(start_query, rows)
    deliver(
        start_query, [rows[1], change(3, "U", hours=48, id_cita=5, estado="CANCELADA")]
    )
    pairs = sorted_rows(database.snapshot()[monitors.QUICK_CANCELLATIONS])
    assert [pair[:2] for pair in pairs] == [(1, 2), (1, 3)]


def test_stale_change_does_not_restore_or_reassign_invoice(deliver, operational):
    database = operational(**small_clinic())
    facts.seed_invoice_totals(database)
    start_query = partial(facts.start_invoice_totals, operational=database)
    invoice_change = partial(change, table="facturas")
    reassignment = invoice_change(8, "U", id_factura=1, monto=5, doctores_id_doctor=9)
    deliver(start_query, [invoice_change(9, "D", id_factura=7), reassignment])
    stale = [
        invoice_change(n, "U", id_factura=n, monto=1, doctores_id_doctor=4)
        for n in (1, 7)
    ]
    deliver(start_query, [*stale, reassignment])
    assert sorted_rows(database.snapshot()[facts.INVOICE_TOTALS]) == [
        (1, 1, 30000),
        (2, 2, 40000),
        (3, 2, 86000),
        (9, 1, 5),
    ]


@pytest.mark.parametrize("deliveries", [1, 3])
def test_replay_delivers_each_row_once_in_order(export, database, deliveries):
    # The first and last values cannot be represented exactly as doubles.
    seqs = [-(2**60) - 1, *range(10), 2**60 + 1]
    forms_df = export(raw_patients=[(seq,) for seq in seqs[::-1]])["raw_patients"]
    batches = []

    def record_batch(txn, batch_df):
        batches.append([row[0] for row in sorted_rows(batch_df)])

    start_query = partial(
        maintain, database=database, name="noting", apply_batch=record_batch
    )
    replay(forms_df, PATIENT_FORMS, start_query, forms_df.seq, deliveries)
    assert len(batches) == deliveries and sum(batches, []) == seqs


def test_late_form_merges_two_registration_bursts(deliver, database):
    def make_form(rut, minutes):
        return {
            "seq": minutes,
            "rut": rut,
            "ingresado_en": NOON + timedelta(minutes=minutes),
        }

    def get_retry_bursts():
        return sorted_rows(
            monitors.filter_retry_bursts(
                database.snapshot()[monitors.REGISTRATION_BURSTS]
            )
        )

    start_query = partial(monitors.start_registration_bursts, database=database)
    deliver(
        start_query,
        [make_form("1-k", 0), make_form("1.K", 60), make_form("1K", 91)],
        PATIENT_FORMS,
    )
    assert get_retry_bursts() == []
    deliver(start_query, [make_form(" 1-K", 30)], PATIENT_FORMS)
    assert get_retry_bursts() == [("1K", NOON, NOON + timedelta(hours=1), 3)]


@pytest.mark.parametrize(
    ("start", "table", "rows"),
    [
        (monitors.start_hourly_changes, monitors.HOURLY_CHANGES, 3),
        (monitors.start_quick_cancellations, monitors.QUICK_CANCELLATIONS, 1),
    ],
)
def test_very_late_change_is_counted_without_streaming_state(
    deliver, database, start, table, rows
):
    start = partial(start, database=database)
    deliver(start, [change(1, "I", id_cita=5), change(9, "I", hours=5000, id_cita=6)])
    query = deliver(start, [change(2, "U", hours=1, id_cita=5, estado="cancelada")])
    assert database.snapshot()[table].count() == rows
    assert not query.lastProgress.stateOperators


def test_streaming_upserts_preserve_warehouse_integrity_across_refresh(
    spark, deliver, operational, database
):
    source = operational(**small_clinic())
    warehouse.initial_load(source.snapshot(), database)

    def make_update(number, appointment_id, doctor):
        columns = {
            "id_cita": appointment_id,
            "id_doctor": doctor,
            "id_ficha_consulta": 2,
        }
        return change(
            number, "U", fecha=20250100 + number, motivo=f"change {number}", **columns
        )

    def run_upserts(*changes):
        facts.seed_facts(source.snapshot(), database)
        deliver(
            partial(facts.start_fact_upserts, source=source.snapshot(), live=database),
            changes,
        )
        tables = database.snapshot()
        facts_df = spark.table(f"{tables.namespace}.hechos_citas").filter(
            "cita_id IN (1, 8)"
        )
        quarantined_ids = [
            row.cambio_id for row in tables[facts.QUARANTINED_CHANGES].collect()
        ]
        return (
            sorted_rows(
                facts_df.select(
                    "cita_id", "doctor_id", "ficha_id", "fecha_id", "motivo"
                )
            ),
            quarantined_ids,
        )

    updated = (1, 1, 1, 20240501, "change 3")
    assert run_upserts(make_update(3, 1, doctor=99), make_update(5, 8, doctor=99)) == (
        [updated],
        [5],
    )
    # The late change inserts the fact, so the quarantined change is then applied as an update.
    inserted = (8, 2, None, 20250104, "change 5")
    assert run_upserts(make_update(4, 8, doctor=2)) == ([updated, inserted], [])

    change_log = [make_update(3, 1, doctor=99), change(6, "D", id_cita=8)]
    apply_changes(source, spark.createDataFrame(change_log, CHANGES.schema))
    warehouse.refresh(source.snapshot(), database)
    assert run_upserts(make_update(2, 1, doctor=3), make_update(4, 8, doctor=2)) == (
        [updated, inserted],
        [],
    )
    constraints.enforce(database.snapshot(), warehouse.CONSTRAINTS)
