"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from caremart.queries.catalog import QUERIES

READ_ONLY = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(("star", "listings"))
    or name.startswith(("validate_", "check_", "invoice_", "appointment_", "care_"))
    or name.endswith(("_audit", "_summary"))
]


@pytest.fixture
def plan_of(spark, samples, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, str(samples / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan_of, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


def test_monthly_revenue_reads_only_keys_dates_and_amounts(plan_of):
    assert parse_scanned_columns(plan_of("monthly_revenue")) == [
        {"fecha", "id_doctor", "id_ficha_consulta"},
        {"id_ficha_consulta"},
        {"monto", "doctores_id_doctor"},
    ]


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("monthly_revenue", 3, 8),
        ("medical_efficiency", 5, 11),
        ("revenue_reconciliation", 6, 8),
        ("fact_load_differences", 5, 6),
        ("check_foreign_keys", 9, 2),
    ],
)
def test_scan_and_shuffle_counts_stay_within_limits_without_broadcast(
    plan_of, no_broadcast, name, scans, shuffles
):
    plan = plan_of(name)
    assert (
        len(parse_scanned_columns(plan)) <= scans and plan.count("/cita.parquet") == 1
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= shuffles


@pytest.mark.parametrize("name", ["monthly_revenue", "medical_efficiency"])
def test_appointments_are_aggregated_before_invoice_join(plan_of, no_broadcast, name):
    plan = plan_of(name)
    assert plan.index("partial_count(1)") < plan.index("Join type: LeftOuter")


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("monthly_revenue", "cita ficha_consulta facturas"),
        ("medical_efficiency", "cita ficha_consulta facturas doctores persona"),
        ("appointment_summary", "cita ficha_consulta doctores persona"),
        ("appointments_by_doctor", "cita ficha_consulta doctores persona"),
        (
            "revenue_reconciliation",
            "cita ficha_consulta facturas tratamientos paciente",
        ),
    ],
)
def test_report_runs_with_only_required_tables(spark, samples, tmp_path, name, tables):
    for table in tables.split():
        (tmp_path / f"{table}.parquet").symlink_to(
            samples / "sf0.001" / f"{table}.parquet"
        )
    assert QUERIES[name](spark, str(tmp_path)).collect()


def test_fact_count_does_not_scan_invoices_or_treatments(plan_of, no_broadcast):
    assert not re.search("facturas|tratamientos", plan_of("appointments_by_status"))


def test_predicates_are_pushed_down_to_scan(plan_of):
    assert "EqualTo(id_cita,0)" in plan_of("sentinel_appointments")
    assert "EqualTo(tabla,cita)" in plan_of("missing_date_keys")


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("appointment_details")
    assert re.search(r"row_number\(\), 3, Partial", plan_of("top_doctors_by_specialty"))


def test_plans_respect_session_broadcast_threshold(plan_of, no_broadcast):
    for name in ("fact_initial", "patient_treatments", "medical_efficiency"):
        assert "Broadcast" not in plan_of(name)
