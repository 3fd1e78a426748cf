import pytest

from caremart.jobs import bootstrap, edits
from caremart.jobs.steps import StepFailedError
from caremart.queries.sql_terms import edited
from caremart.schemas import DOCTORS, CDC_TABLES, TREATMENTS
from caremart.sources.export import Export
from tests.compare import assert_matches_sql, rows_of, sorted_rows
from tests.exports import small_clinic


def test_apply_changes_handles_out_of_order_and_overlapping_batches(
    spark, awkward, database
):
    source = Export(spark, awkward)
    bootstrap.register_export(source, database)
    changes_df = source["cambios"]
    for batch_df in (
        changes_df.filter("cambio_id > 12000"),
        changes_df.filter("cambio_id < 16000"),
    ):
        edits.apply_changes(database, batch_df)

    tables = database.snapshot()
    for spec in CDC_TABLES:
        assert_matches_sql(tables[spec.name], edited(spec), awkward)
    has_key = " OR ".join(
        f"tabla = '{spec.name}' AND {spec.key} IS NOT NULL" for spec in CDC_TABLES
    )
    quarantine_sql = f"SELECT DISTINCT * FROM cambios WHERE NOT ({has_key})"
    assert_matches_sql(tables[edits.QUARANTINED_CHANGES], quarantine_sql, awkward)


def test_invalid_key_rejects_entire_batch_for_that_table_only(export, operational):
    database = operational(**small_clinic())
    source = export(
        doctores=[(4,), (4,), (5,), (None,), (1,)], tratamientos=[(9,), (10,)]
    )
    results = edits.insert_with_key_checks(
        database, {DOCTORS: source["doctores"], TREATMENTS: source["tratamientos"]}
    )
    assert results == [("doctores", 5, 1, 1, 2), ("tratamientos", 2, 0, 0, 0)]
    tables = database.snapshot()
    assert (tables["doctores"].count(), tables["tratamientos"].count()) == (4, 10)
    assert sorted_rows(tables[edits.REJECTED_KEYS]) == [
        ("doctores", None, 1, False),
        ("doctores", 1, 1, True),
        ("doctores", 4, 2, True),
    ]


def test_backfill_updates_only_unambiguous_records_and_is_idempotent(operational):
    clinic = small_clinic(linked=False)
    clinic["ficha_consulta"][0] = (1, "Abel", None, None, None, None, 99)
    clinic["paciente"][2] = (3, None, None, 2, 6)
    database = operational(**clinic)
    edits.backfill_record_patients(database)

    records = sorted_rows(database.snapshot()["ficha_consulta"])
    assert [record[-1] for record in records] == [99, None, None, 4, 5, 6, 7]
    assert [record[:-1] for record in records] == [
        row[:-1] for row in clinic["ficha_consulta"]
    ]
    assert sorted_rows(edits.backfill_record_patients(database)) == [
        (2, 2, None),
        (3, 0, None),
    ]


def test_bootstrap_keeps_invalid_row_and_reports_violations(export, database):
    bootstrap.bootstrap(
        export(cita=[(1, 20230229, "x" * 251, "pendiente", 8)]), database
    )
    tables = database.snapshot()
    assert rows_of(tables["cita"]) == [(1, None, None, "pendiente", 8, None, None)]
    assert [row[2] for row in sorted_rows(tables[bootstrap.NULLED_VALUES])] == [
        "fecha",
        "motivo",
    ]
    dangling_df = tables[bootstrap.DANGLING_REFERENCES]
    assert rows_of(dangling_df) == [("cita", "id_doctor", 1, "doctores", 8)]
    assert dict(tables["hechos_citas"].dtypes)["costo"] == "decimal(10,2)"


def test_bootstrap_fails_on_duplicate_key(export, database):
    with pytest.raises(StepFailedError):
        bootstrap.bootstrap(export(persona=[(1,), (1,)]), database)
    assert list(database.snapshot()) == []
