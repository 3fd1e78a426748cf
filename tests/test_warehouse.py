import json
import unicodedata

import pytest
from pyspark.sql.functions import lit

from caremart.jobs import warehouse
from caremart.jobs.merges import MERGED_PATIENTS, merge_patients
from caremart.jobs.steps import StepFailedError
from caremart.jobs.views import REPORT_VIEWS
from caremart.operators.constraints import IntegrityError
from caremart.plans import reports
from caremart.plans.star import StarSchema
from caremart.schemas import OPERATIONAL_TABLES, WAREHOUSE_TABLES
from tests.compare import rows_of, sorted_rows
from tests.exports import small_clinic


def test_refresh_updates_four_fact_columns_and_deletes_no_rows(spark, export, database):
    clinic = small_clinic()
    warehouse.initial_load(export(**clinic), database)
    clinic["cita"] = [
        (1, 20250101, None, "cancelada", 3, 2),
        (0, 20250230, "Nueva", None, None, 1),
    ]
    clinic["paciente"] = [(1, None, None, None, 1)]
    merge_stats = warehouse.refresh(export(**clinic), database)

    tables = database.snapshot()
    assert sorted_rows(tables["hechos_citas"])[:3] == [
        (0, 1, None, None, 20250230, None, 0, "agendada", "Nueva"),
        # The fact keeps doctor 1 and its May date, but cost and treatment now come from doctor 3.
        (1, 1, 1, 1, 20240501, 8, 86000, "cancelada", None),
        (2, 2, 1, 2, 20240502, 1, 110000, "agendada", "Mareo"),
    ]
    assert sorted_rows(tables["dim_paciente"].select("paciente_id", "direccion"))[
        :2
    ] == [
        (1, None),
        (2, "Sendero 2"),
    ]
    assert merge_stats == [
        ("dim_paciente", 1, 0, 1, 0, 0, 7),
        ("dim_doctor", 4, 0, 0, 4, 0, 4),
        ("dim_tratamiento", 8, 0, 0, 8, 0, 8),
        ("dim_tiempo", 2, 2, 0, 0, 0, 9),
        ("hechos_citas", 2, 1, 1, 0, 0, 8),
    ]
    view_df = spark.newSession().table(f"{tables.namespace}.resumen_eficiencia_medica")
    assert rows_of(
        view_df.filter("estado = 'cancelada'").selectExpr("sum(total_citas)")
    ) == [(2,)]


def test_views_match_reports_and_use_stored_date_dimension(spark, export, database):
    clinic = small_clinic()
    spellings = [
        "한의학",
        unicodedata.normalize("NFD", "한의학"),
        "Urología",
        "UROLOGIA",
    ]
    clinic["doctores"] = [
        (key, spellings[key - 1], person_id) for key, _, person_id in clinic["doctores"]
    ]
    warehouse.initial_load(export(**clinic), database, namespace="spellings")
    txn = database.begin()
    session = spark.newSession()
    summary_view, efficiency_view = (f"spellings.{view}" for view in REPORT_VIEWS)
    assert sorted_rows(session.table(summary_view)) == sorted_rows(
        reports.appointment_summary(txn)
    )
    assert rows_of(session.table(efficiency_view)) == rows_of(
        reports.medical_efficiency(txn)
    )

    txn.replace("dim_tiempo", txn["dim_tiempo"].withColumn("nombre_mes", lit("Mayo")))
    warehouse.publish(txn)
    assert {row.nombre_mes for row in session.table(summary_view).collect()} == {"Mayo"}


def test_merge_patients_is_idempotent(operational, database):
    clinic = small_clinic()
    clinic["paciente"][4] = (5, clinic["paciente"][1][1], None, None, 10)
    source = operational(**clinic)
    warehouse.initial_load(source.snapshot(), database)
    for _ in range(2):
        merge_patients(source, database)
        assert rows_of(source.snapshot()[MERGED_PATIENTS]) == [(5, 2)]
        facts_df = database.snapshot()["hechos_citas"].select("paciente_id")
        assert [key for (key,) in sorted_rows(facts_df)] == [1, 2, 2, 3, 4, 6, 7]


def test_fact_is_quarantined_until_its_doctor_exists(export, database):
    clinic = small_clinic()
    warehouse.refresh(
        export(**{**clinic, "doctores": clinic["doctores"][:3]}), database
    )
    assert [row[0] for row in rows_of(database.snapshot()[warehouse.QUARANTINE])] == [4]
    assert database.snapshot()["hechos_citas"].count() == 6

    warehouse.refresh(export(**clinic), database)
    assert database.snapshot()[warehouse.QUARANTINE].isEmpty()
    assert database.snapshot()["hechos_citas"].count() == 7


def test_refresh_writes_each_fact_once(spark, export, database):
    clinic = small_clinic()
    warehouse.refresh(
        export(**{**clinic, "doctores": clinic["doctores"][:3]}), database
    )
    written_df = spark.read.parquet(
        f"{database.root}/data/hechos_citas", recursiveFileLookup=True
    )
    assert written_df.count() == len(clinic["cita"])


def test_existing_fact_is_kept_when_appointment_is_reassigned_to_unknown_doctor(
    export, database
):
    clinic = small_clinic()
    warehouse.refresh(export(**clinic), database)
    clinic["cita"] = [
        (1, 20240501, None, "atendida", 999, 1),
        (50, 20240501, None, None, 999, 1),
    ]
    assert warehouse.refresh(export(**clinic), database)[-1] == (
        "hechos_citas",
        2,
        0,
        1,
        0,
        1,
        7,
    )
    assert [row[0] for row in rows_of(database.snapshot()[warehouse.QUARANTINE])] == [
        50
    ]


def test_refresh_from_unwritten_tables_reports_zero_counts(database):
    source = database.begin()
    for spec in OPERATIONAL_TABLES:
        source.create(spec.name, spec.schema)
    assert warehouse.refresh(source, database) == [
        (spec.name, *[0] * 6) for spec in WAREHOUSE_TABLES
    ]


def test_duplicate_key_fails_load_and_preserves_published_tables(
    spark, export, database
):
    with database.transaction() as txn:
        txn.append("earlier", spark.range(1))
    clinic = small_clinic()
    with pytest.raises(StepFailedError, match="check constraints") as excinfo:
        warehouse.initial_load(
            export(**{**clinic, "doctores": clinic["doctores"] * 2}), database
        )
    assert isinstance(excinfo.value.__cause__, IntegrityError)
    assert list(database.snapshot()) == ["earlier"]

    warehouse.initial_load(export(**clinic), database)
    assert "earlier" not in database.snapshot()


def test_publish_if_valid_writes_either_violations_or_tables(export, database):
    clinic = small_clinic()
    invalid_star = StarSchema(export(**{**clinic, "doctores": clinic["doctores"][:3]}))
    assert not warehouse.publish_if_valid(invalid_star, database).first().published
    assert list(database.snapshot()) == [warehouse.VIOLATIONS]
    ((_, column, kind, row_json),) = rows_of(database.snapshot()[warehouse.VIOLATIONS])
    assert (column, kind, json.loads(row_json)["cita_id"]) == (
        "doctor_id",
        "foreign_key",
        4,
    )

    assert (
        warehouse.publish_if_valid(StarSchema(export(**clinic)), database)
        .first()
        .published
    )
    assert list(database.snapshot()) == [spec.name for spec in WAREHOUSE_TABLES]
