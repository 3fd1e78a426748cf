"""Management reports on the star schema, whether materialized or derived on the fly.

Facts are pre-aggregated by their integer keys before any dimension join, so even a heavily
skewed doctor or date key contributes only a few rows to the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    col,
    count,
    desc,
    lit,
    try_divide,
    when,
)

from caremart.functions.dates import month_key
from caremart.functions.status import COMPLETED
from caremart.functions.text import fold, full_name
from caremart.operators.joins import is_broadcastable, lookup, optional, required
from caremart.plans.star import with_calendar
from caremart.schemas import WAREHOUSE_STATUSES, Tables
from caremart.sources.scratch import Scratch

DETAIL_PAGE_ROWS = 1000

# Over-fetch factor: candidate facts selected per page row, since the joins may drop some.
_PAGE_MARGIN = 4

# Display headings for the patient dimension, in display order.
PATIENT_HEADINGS = {
    "paciente_id": "ID Paciente",
    "rut": "RUT",
    "nombre": "Nombre",
    "apellido": "Apellido",
    "fecha_nacimiento": "Fecha de Nacimiento",
    "direccion": "Dirección",
    "telefono": "Teléfono",
}

# Display headings for the appointment listing, in display order.
DETAIL_HEADINGS = {
    "cita_id": "ID Cita",
    "patient": "Paciente",
    "rut": "RUT Paciente",
    "doctor": "Doctor",
    "especialidad": "Especialidad",
    "fecha": "Fecha Cita",
    "costo": "Costo",
    "estado": "Estado",
    "motivo": "Motivo",
    "descripcion": "Tratamiento",
}


def _exact_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide as decimals, returning null for a zero divisor. Doubles misround exact halves."""
    return try_divide(dividend.cast("decimal(20, 0)"), divisor)


def _aggregate_monthly(facts: DataFrame, /, *by: str, **measures: Column) -> DataFrame:
    per_month = facts.groupBy("doctor_id", month_key("fecha_id").alias("fecha_id"), *by)
    return per_month.agg(*(measure.alias(name) for name, measure in measures.items()))


def _aggregate_by_doctor_columns(
    monthly: DataFrame, warehouse: Tables, columns: list[str], measures: Sequence[str]
) -> DataFrame:
    """Join the doctor dimension, sum `measures` by month and `columns`, and add date parts.

    Text columns are grouped by their raw values. Picking a canonical spelling makes Spark sort
    its input, so callers do that on this small result.
    """
    return with_calendar(
        monthly.join(warehouse["dim_doctor"], "doctor_id")
        .groupBy("fecha_id", *columns)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def appointments_by_status(warehouse: Tables) -> DataFrame:
    return warehouse["hechos_citas"].groupBy("estado").agg(count("*").alias("cantidad"))


def appointments_by_doctor(warehouse: Tables) -> DataFrame:
    """Count facts for each doctor who has any. Doctors with the same name stay separate rows."""
    counts = (
        warehouse["hechos_citas"]
        .groupBy("doctor_id")
        .agg(count("*").alias("total_citas"))
    )
    joined = counts.join(warehouse["dim_doctor"], "doctor_id")
    return joined.select("nombre", "apellido", "total_citas")


def monthly_revenue(warehouse: Tables) -> DataFrame:
    """Sum `costo` per month, in date order. Invalid dates are grouped under a null month."""
    daily = (
        warehouse["hechos_citas"].groupBy("fecha_id").agg(F.sum("costo").alias("costo"))
    )
    return (
        with_calendar(daily)
        .groupBy("anio", "mes")
        .agg(F.sum("costo").alias("ingresos"))
        .orderBy("anio", "mes")
    )


def appointment_summary(warehouse: Tables) -> DataFrame:
    """Count facts by month name, doctor's first name and specialty, across all years.

    Text grouping is case- and accent-insensitive; each row shows the spelling that sorts
    first in its group.
    """
    monthly = _aggregate_monthly(warehouse["hechos_citas"], facts=count("*"))
    return (
        _aggregate_by_doctor_columns(
            monthly, warehouse, ["nombre", "especialidad"], ["facts"]
        )
        .withColumns(
            {"name_key": fold("nombre"), "specialty_key": fold("especialidad")}
        )
        .groupBy("nombre_mes", "name_key", "specialty_key")
        .agg(
            F.min("nombre").alias("doctor"),
            F.min("especialidad").alias("especialidad"),
            F.sum("facts").alias("total_citas"),
        )
        .drop("name_key", "specialty_key")
    )


def medical_efficiency(warehouse: Tables) -> DataFrame:
    """Report count, revenue, completed share and mean duration by month, specialty and status.

    Status is a grouping key, so the completed share of revenue is 100, 0, or null if there is
    no revenue. The mean requires the durations from `star.summed_facts`; it is null for
    unaggregated facts, which have no duration.
    """
    measures = ("facts", "costo", "minutes", "timed")
    facts = warehouse["hechos_citas"]
    if "facts" not in facts.columns:
        totals = _aggregate_monthly(
            facts, "estado", facts=count("*"), costo=F.sum("costo")
        )
        facts = totals.withColumns({"minutes": lit(0), "timed": lit(0)})
    totals = _aggregate_by_doctor_columns(
        facts, warehouse, ["estado", "especialidad"], measures
    )
    completed_revenue = F.sum(
        when(col("estado") == COMPLETED, col("costo")).otherwise(0)
    )
    completed_pct = F.round(_exact_ratio(completed_revenue, F.sum("costo")) * 100, 2)
    mean_duration = F.round(_exact_ratio(F.sum("minutes"), F.sum("timed")), 4)
    status_order = array_position(lit(list(WAREHOUSE_STATUSES)), col("estado"))
    return (
        totals.withColumn("specialty_key", fold("especialidad"))
        .groupBy("anio", "mes", "nombre_mes", "specialty_key", "estado")
        .agg(
            F.min("especialidad").alias("especialidad"),
            F.sum("facts").alias("total_citas"),
            F.sum("costo").alias("ingresos_generados"),
            completed_pct.cast("double").alias("porcentaje_efectividad"),
            mean_duration.cast("double").alias("duracion_promedio_min"),
        )
        .orderBy("anio", "mes", "specialty_key", status_order)
        .select(
            "anio",
            "nombre_mes",
            "especialidad",
            "estado",
            "total_citas",
            "ingresos_generados",
            "porcentaje_efectividad",
            "duracion_promedio_min",
        )
    )


def appointment_details(
    warehouse: Tables, offset: int = 0, limit: int = DETAIL_PAGE_ROWS
) -> DataFrame:
    """Return one page of appointments with display headings, newest first and then by key.

    On a large warehouse, the most recent facts are selected in one scan and only those are
    joined. Falls back to joining all facts if too few match both a patient and a doctor.
    """
    sort_order = [desc("fecha"), asc("cita_id")]
    facts = with_calendar(warehouse["hechos_citas"]).dropna(
        subset=["paciente_id", "doctor_id"]
    )
    enriched = None
    if not is_broadcastable(facts):
        scratch = Scratch(facts.sparkSession, "details")
        candidates = scratch.keep(
            facts.orderBy(*sort_order).limit(_PAGE_MARGIN * (offset + limit))
        )
        enriched = scratch.keep(_join_dimensions(candidates, warehouse))
    if enriched is None or enriched.count() < offset + limit:
        enriched = _join_dimensions(facts, warehouse)
    page = enriched.orderBy(*sort_order).offset(offset).limit(limit)
    return page.select(*DETAIL_HEADINGS).toDF(*DETAIL_HEADINGS.values())


def _join_dimensions(facts: DataFrame, warehouse: Tables) -> DataFrame:
    name = full_name("nombre", "apellido")
    patients = warehouse["dim_paciente"].select(
        "paciente_id", name.alias("patient"), "rut"
    )
    doctors = warehouse["dim_doctor"].select(
        "doctor_id", name.alias("doctor"), "especialidad"
    )
    return lookup(
        facts,
        required(patients, "paciente_id"),
        required(doctors, "doctor_id"),
        optional(warehouse["dim_tratamiento"], "tratamiento_id"),
    )


def patient_listing(warehouse: Tables) -> DataFrame:
    """Return the patient dimension with display headings."""
    return (
        warehouse["dim_paciente"]
        .select(*PATIENT_HEADINGS)
        .toDF(*PATIENT_HEADINGS.values())
    )
