"""Listings that join the operational tables on their foreign keys.

Results are not cleaned or deduplicated. Rows with a null or dangling foreign key are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caremart.operators.joins import lookup, tiled_join, required, materialize_if_large
from caremart.plans.star import SENTINEL_APPOINTMENT_ID, with_person
from caremart.schemas import Tables


def _booked_patients(source: Tables) -> DataFrame:
    """Join each patient to their person row and the appointment in `paciente.id_cita`."""
    patients = lookup(
        source["paciente"],
        required(source["persona"], "id_persona"),
        required(source["cita"], "id_cita"),
    )
    column_mapping = {"nombre": "nombre_paciente", "apellido": "apellido_paciente"}
    return patients.withColumnsRenamed(column_mapping)


def _doctors_with_names(source: Tables) -> DataFrame:
    doctors = with_person(source["doctores"], source)
    return doctors.select(
        "id_doctor", "especialidad", col("nombre").alias("nombre_doctor")
    )


def _join_medicine_details(source: Tables, dosages: DataFrame) -> DataFrame:
    """Join each medicine to its consultation record and matching row in `dosages`."""
    medicines = source["medicamentos"].withColumnsRenamed(
        {
            "ficha_consulta_id_ficha_consulta": "id_ficha_consulta",
            "tratamiento_medicamento_id": "id",
        }
    )
    return lookup(
        medicines,
        required(source["ficha_consulta"], "id_ficha_consulta"),
        required(dosages, "id"),
    )


def patient_directory(source: Tables) -> DataFrame:
    """List patients with their national ID and contact details."""
    patients = with_person(source["paciente"], source)
    return patients.select(
        "id_paciente", "nombre", "apellido", "rut", "direccion", "telefono"
    )


def patient_profiles(source: Tables) -> DataFrame:
    """Return the patient directory with dates of birth, as a preview of the warehouse load."""
    return with_person(source["paciente"], source).select(
        "id_paciente",
        "nombre",
        "apellido",
        "fecha_nacimiento",
        "direccion",
        "telefono",
        "rut",
    )


def patient_appointments(source: Tables) -> DataFrame:
    """List patients with the appointment on their registration and its doctor.

    Intake never populates `paciente.id_cita`, so patients registered by form are excluded.
    """
    columns = ("nombre_paciente", "apellido_paciente", "fecha", "motivo", "id_doctor")
    booked = materialize_if_large(_booked_patients(source).select(*columns))
    return lookup(booked, required(_doctors_with_names(source), "id_doctor")).select(
        "nombre_paciente",
        "apellido_paciente",
        col("fecha").alias("fecha_cita"),
        "motivo",
        col("especialidad").alias("especialidad_doctor"),
        "nombre_doctor",
    )


def consultation_medications(source: Tables) -> DataFrame:
    """List dispensed medicines with their consultation notes, dose and frequency."""
    return _join_medicine_details(source, source["tratamiento_medicamento"]).select(
        col("nombre").alias("nombre_paciente"),
        "medicamento",
        "nombre_medicamento",
        "dosis_indica",
        "frecuencia",
    )


def doctor_invoices_treatments(source: Tables) -> DataFrame:
    """Join invoices to treatments by doctor; m invoices and n treatments produce m * n rows."""
    doctor_id = col("doctores_id_doctor").alias("id_doctor")
    invoices = source["facturas"].select(doctor_id, "id_factura", "monto")
    treatments = lookup(
        source["tratamientos"].select(doctor_id, "id_tratamientos", "descripcion"),
        required(_doctors_with_names(source), "id_doctor"),
    )
    return tiled_join(invoices, treatments, "id_doctor").select(
        "nombre_doctor",
        "especialidad",
        col("monto").alias("monto_factura"),
        col("descripcion").alias("tratamiento"),
    )


def patient_treatments(source: Tables) -> DataFrame:
    """List patients with the medicines and treatments of the appointment on their registration.

    Both sides are resolved to the consultation record first, so the only join that can
    fan out runs last.
    """
    patients = _booked_patients(source).select(
        "id_ficha_consulta", "id_paciente", "nombre_paciente"
    )
    treatments = source["tratamientos"].select(
        col("id_tratamientos").alias("tratamientos_id_tratamientos"),
        col("descripcion").alias("tratamiento"),
    )
    dosages = lookup(
        source["tratamiento_medicamento"],
        required(treatments, "tratamientos_id_tratamientos"),
    )
    medicines = _join_medicine_details(source, dosages).select(
        "id_ficha_consulta", "id_medicamento", "tratamiento", "nombre_medicamento"
    )
    pairs = tiled_join(
        materialize_if_large(patients),
        materialize_if_large(medicines),
        "id_ficha_consulta",
    )
    return pairs.select("nombre_paciente", "tratamiento", "nombre_medicamento")


def sentinel_appointments(source: Tables) -> DataFrame:
    """Return the sentinel appointment row, if present."""
    return source["cita"].filter(col("id_cita") == SENTINEL_APPOINTMENT_ID)
