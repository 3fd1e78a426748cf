"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from caremart.plans import estimates
from caremart.queries import analyses
from caremart.queries.sql_terms import normalize, parse_day_key
from tests.compare import rows_of, run_sql
from tests.exports import write_export


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, samples, awkward, tmp_path):
    if request.param == "empty":
        return write_export(tmp_path)
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def collect_by_group(table):
    return {row[:2]: row[2:] for row in rows_of(table)}


def test_approx_distinct_patients_within_five_percent(spark, folder):
    sql = f"""
        SELECT specialty, anio, count(*), count(DISTINCT id_paciente)
        FROM (
            SELECT {normalize("especialidad")} AS specialty, year({parse_day_key("fecha")}) AS anio, *
            FROM cita JOIN doctores USING (id_doctor) JOIN ficha_consulta USING (id_ficha_consulta)
        )
        WHERE anio IS NOT NULL AND id_paciente IS NOT NULL GROUP BY specialty, ROLLUP (anio)"""
    exact = collect_by_group(run_sql(sql, folder))
    estimated = collect_by_group(analyses.approx_distinct_patients(spark, folder))
    assert estimated == {
        group: (appointment_count, pytest.approx(patient_count, rel=0.05, abs=2))
        for group, (appointment_count, patient_count) in exact.items()
    }


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    sql = f"""
        SELECT {normalize("especialidad")}, year({parse_day_key("fecha_emision")}) AS anio,
               list(monto ORDER BY monto)
        FROM facturas JOIN doctores ON id_doctor = doctores_id_doctor
        WHERE anio IS NOT NULL AND monto IS NOT NULL GROUP BY ALL"""
    exact = collect_by_group(run_sql(sql, folder))
    estimated = collect_by_group(analyses.approx_invoice_quantiles(spark, folder))
    assert estimated.keys() == exact.keys()
    for group, (invoice_count, *values) in estimated.items():
        (amounts,) = exact[group]
        assert invoice_count == len(amounts) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in amounts
            assert bisect_left(amounts, value) <= (quantile + 0.002) * invoice_count + 1
            assert (
                bisect_right(amounts, value) >= (quantile - 0.002) * invoice_count - 1
            )


def test_quantiles_preserve_precision_of_large_amounts(export):
    source = export(doctores=[(1, "x")], facturas=[(1, 2**53 + 1, 20240101, None, 1)])
    assert rows_of(estimates.invoice_quantiles(source)) == [
        ("x", 2024, 1, *[2**53 + 1] * 3)
    ]


def assert_frequent_items_within_tolerance(
    estimated: list[tuple], exact: dict[str, int]
):
    total = sum(exact.values())
    counts = dict(estimated)
    assert len(counts) == len(estimated)
    assert {
        reason for reason, count in exact.items() if count >= 0.002 * total
    } <= counts.keys()
    for reason, count in counts.items():
        assert (
            exact[reason] >= 0.001 * total
            and abs(count - exact[reason]) <= 0.001 * total
        )


def test_finds_all_frequent_reasons(spark, folder):
    sql = f"SELECT {normalize('motivo')} AS r, count(*) FROM cita WHERE r <> '' GROUP BY r"
    estimated = rows_of(analyses.approx_frequent_reasons(spark, folder))
    assert_frequent_items_within_tolerance(
        estimated, dict(rows_of(run_sql(sql, folder)))
    )


def test_finds_frequent_reasons_when_cardinality_exceeds_sketch_capacity(spark):
    reason_id = when(col("id") % 5 == 0, col("id") % 475).otherwise(col("id"))
    df = spark.range(300_000, numPartitions=300).select(
        reason_id.cast("string").alias("motivo")
    )
    estimated = rows_of(estimates.frequent_reasons({"cita": df}))
    assert len(estimated) == 95
    assert_frequent_items_within_tolerance(
        estimated, dict(rows_of(df.groupBy("motivo").count()))
    )
