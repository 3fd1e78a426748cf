"""Check facts and reports for the small clinic dataset against hand-calculated results."""

from collections import Counter
from datetime import date

import pytest

from caremart.plans import listings, reports, star
from caremart.plans.star import StarSchema
from caremart.queries import star as star_queries
from tests.compare import assert_matches_sql, rows_of, sorted_rows
from tests.exports import small_clinic


@pytest.fixture
def source(export):
    return export(**small_clinic())


def collect_charges(facts_df):
    return sorted_rows(
        facts_df.select("cita_id", "estado", "costo", "tratamiento_id", "ficha_id")
    )


def test_refresh_sums_doctor_invoices_once_and_uses_max_treatment_id(source):
    assert collect_charges(star.refresh_facts(source)) == [
        (1, "completada", 55000, 6, None),
        (2, "agendada", 55000, 6, None),
        (3, "completada", 86000, 8, None),
        (4, "cancelada", 0, 5, None),
        (5, "agendada", 55000, 6, None),
        (6, "completada", 40000, 7, None),
        (7, "agendada", 86000, 8, None),
    ]


def test_initial_load_sums_invoices_once_per_treatment_and_uses_min_treatment_id(
    source,
):
    assert collect_charges(star.initial_facts(source)) == [
        (1, "completada", 110000, 1, 1),
        (2, "agendada", 110000, 1, 2),
        (3, "completada", 172000, 4, 3),
        (4, "cancelada", 0, 5, 4),
        (5, "agendada", 110000, 1, 5),
        (6, "completada", 120000, 2, 6),
        (7, "agendada", 172000, 4, 7),
    ]


def test_facts_match_aggregated_cross_product_of_invoices_and_treatments(
    spark, awkward
):
    from_clause = """
        FROM cita JOIN ficha_consulta USING (id_ficha_consulta)
        LEFT JOIN facturas ON facturas.doctores_id_doctor = id_doctor
        LEFT JOIN tratamientos ON tratamientos.doctores_id_doctor = id_doctor"""
    select_clause = (
        "SELECT id_cita AS cita_id, coalesce(sum(monto), 0)::BIGINT AS costo"
    )
    sql_by_query = {
        star_queries.fact_initial: f"""{select_clause}, min(id_tratamientos) AS tratamiento_id {from_clause}
            SEMI JOIN paciente USING (id_paciente) WHERE id_cita <> 0 GROUP BY id_cita""",
        star_queries.fact_refresh: f"""{select_clause}, id_tratamientos AS tratamiento_id {from_clause}
            GROUP BY id_cita, id_tratamientos
            QUALIFY rank() OVER (PARTITION BY id_cita ORDER BY id_tratamientos DESC) = 1""",
    }
    for query, sql in sql_by_query.items():
        facts_df = query(spark, awkward).select("cita_id", "costo", "tratamiento_id")
        assert_matches_sql(facts_df, sql, awkward)


def test_records_without_patient_are_included_in_refresh_but_not_initial_load(export):
    source = export(**small_clinic(linked=False))
    assert star.initial_facts(source).isEmpty()
    assert rows_of(star.refresh_facts(source).select("paciente_id")) == [(None,)] * 7
    assert reports.appointment_details(StarSchema(source)).isEmpty()


@pytest.mark.parametrize(
    ("facts", "amounts"),
    [
        (star.refresh_facts, [55000, 196000, 40000, 86000]),
        (star.initial_facts, [110000, 392000, 120000, 172000]),
    ],
)
def test_monthly_revenue(source, facts, amounts):
    revenue = reports.monthly_revenue(StarSchema(source, hechos_citas=facts))
    assert rows_of(revenue) == [
        (2024, month, amount) for month, amount in enumerate(amounts, 4)
    ]


def test_counts_by_status_doctor_and_month(source):
    warehouse = StarSchema(source)
    by_status = dict(rows_of(reports.appointments_by_status(warehouse)))
    assert by_status == {"agendada": 3, "completada": 3, "cancelada": 1}
    by_doctor = dict(
        rows_of(reports.appointments_by_doctor(warehouse).drop("apellido"))
    )
    assert by_doctor == {"Irma": 3, "Otto": 1, "Nilda": 2, "Ulises": 1}
    summary = rows_of(reports.appointment_summary(warehouse))
    assert len(summary) == 6 and ("May", "Irma", "Geriatría", 2) in summary


def test_efficiency_is_sorted_by_month_specialty_and_declared_status_order(source):
    assert rows_of(reports.medical_efficiency(StarSchema(source))) == [
        (2024, "April", "Geriatría", "agendada", 1, 55000, 0.0, None),
        (2024, "May", "Geriatría", "agendada", 1, 55000, 0.0, None),
        (2024, "May", "Geriatría", "completada", 1, 55000, 100.0, None),
        (2024, "May", "Hematología", "cancelada", 1, 0, None, None),
        (2024, "May", "Urología", "completada", 1, 86000, 100.0, None),
        (2024, "June", "Nutrición", "completada", 1, 40000, 100.0, None),
        (2024, "July", "Urología", "agendada", 1, 86000, 0.0, None),
    ]


def test_summary_merges_years_and_spellings_but_counts_keep_same_name_doctors_separate(
    export,
):
    source = export(
        persona=[(1, "Inés", "Paz"), (2, "Inés", "Paz"), (3, "INES", "Paz")],
        doctores=[(1, "Geriatría", 1), (2, "geriatria", 2), (3, "Geriatría ", 3)],
        ficha_consulta=[(1,)],
        cita=[(n, 20200301 + n * 10_000, None, None, n, 1) for n in (1, 2, 3)],
    )
    assert sorted_rows(reports.appointment_summary(StarSchema(source))) == [
        ("March", "INES", "Geriatría ", 1),
        ("March", "Inés", "Geriatría", 2),
    ]
    assert (
        rows_of(reports.appointments_by_doctor(StarSchema(source))).count(
            ("Inés", "Paz", 1)
        )
        == 2
    )


def test_appointment_details_are_paginated_latest_first(source):
    page = rows_of(reports.appointment_details(StarSchema(source)))
    assert [row[0] for row in page] == [7, 6, 4, 3, 2, 1, 5]
    second, third = reports.appointment_details(
        StarSchema(source), offset=1, limit=2
    ).collect()
    assert (second["Paciente"], second["Doctor"]) == (
        "Flor Quilodrán",
        "Otto Quilodrán",
    )
    assert (third["Fecha Cita"], third["Tratamiento"]) == (date(2024, 5, 4), "Pauta 5")


@pytest.mark.parametrize(
    "nameless", [0, 20], ids=["newest suffice", "newest lack a doctor"]
)
def test_pagination_is_exact_without_broadcast(export, no_broadcast, nameless):
    clinic = small_clinic()
    clinic["cita"] += [(100 + n, 20250101, None, None, 99, 1) for n in range(nameless)]
    page = reports.appointment_details(StarSchema(export(**clinic)), offset=1, limit=2)
    assert [row[0] for row in rows_of(page)] == [6, 4]


def test_listings_join_related_tables(source):
    assert sorted_rows(listings.patient_appointments(source))[0] == (
        ("Abel", "Quilodrán", 20240501, "Tos", "Geriatría", "Irma")
    )
    assert sorted_rows(listings.patient_treatments(source))[2] == (
        "Ciro",
        "Pauta 4",
        "Remedio 3",
    )
    pair_counts = Counter(
        row[0] for row in rows_of(listings.doctor_invoices_treatments(source))
    )
    assert pair_counts == {"Irma": 4, "Otto": 6, "Nilda": 4, "Ulises": 1}
