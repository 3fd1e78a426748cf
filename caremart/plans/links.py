"""Reconcile the two patient-appointment links, which are not kept in sync.

The legacy link is `paciente.id_cita`. The current link, populated by intake and used by the
warehouse, goes through the appointment's consultation record and its `id_paciente`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from caremart.operators.joins import lookup, optional, materialize_if_large
from caremart.plans.visits import record_patients
from caremart.schemas import Tables


def audit_patient_links(source: Tables) -> DataFrame:
    """Return each patient's legacy link state and appointment count via the current link."""
    appointments = source["cita"].select("id_cita", "id_ficha_consulta")
    records = record_patients(source)
    legacy_links = lookup(
        source["paciente"].select("id_paciente", "id_cita"),
        optional(appointments.withColumn("has_appointment", lit(True)), "id_cita"),
    )
    renamed_records = records.toDF("id_ficha_consulta", "record_patient")
    legacy_links = lookup(
        materialize_if_large(legacy_links),
        optional(
            renamed_records.withColumn("has_record", lit(True)), "id_ficha_consulta"
        ),
    )
    appointment_counts = (
        appointments.groupBy("id_ficha_consulta")
        .count()
        .join(records, "id_ficha_consulta")
        .groupBy("id_paciente")
        .agg(F.sum("count").alias("appointments"))
    )
    link_state = (
        when(col("id_cita").isNull(), "no_appointment")
        .when(col("has_appointment").isNull(), "dangling")
        .when(col("has_record").isNull(), "no_record")
        .when(col("record_patient").isNull(), "unlinked")
        .when(col("record_patient") == col("id_paciente"), "agrees")
        .otherwise("conflicts")
    )
    return legacy_links.join(appointment_counts, "id_paciente", "left").select(
        "id_paciente",
        link_state.alias("link_state"),
        "record_patient",
        coalesce("appointments", lit(0)).alias("appointments"),
    )


def backfill_proposals(source: Tables) -> DataFrame:
    """Count legacy link candidates per record with no patient, and propose the ID if unique."""
    per_appointment = (
        source["paciente"]
        .groupBy("id_cita")
        .agg(count("*").alias("candidates"), F.min("id_paciente").alias("candidate"))
    )
    per_record = (
        per_appointment.join(source["cita"], "id_cita")
        .groupBy("id_ficha_consulta")
        .agg(
            F.sum("candidates").alias("candidates"),
            F.min("candidate").alias("candidate"),
        )
    )
    unlinked = source["ficha_consulta"].filter(col("id_paciente").isNull())
    return unlinked.join(per_record, "id_ficha_consulta", "left").select(
        "id_ficha_consulta",
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("candidate")).alias("id_paciente"),
    )
