"""Shared inputs for the analyses: appointments with their date, patient and specialty."""

from pyspark.sql import DataFrame

from caremart.functions.dates import from_day_key
from caremart.functions.status import ATTENDED, status_is
from caremart.functions.text import normalize
from caremart.operators.joins import JoinSpec, lookup, required
from caremart.schemas import Tables


def filter_valid_dates(appointments: DataFrame) -> DataFrame:
    """Parse the day key into a `day` column and drop appointments without a valid date."""
    return appointments.withColumn("day", from_day_key("fecha")).dropna(subset="day")


def record_patients(source: Tables) -> DataFrame:
    """Return each consultation record's patient ID, which may be null or match no patient."""
    return source["ficha_consulta"].select("id_ficha_consulta", "id_paciente")


def normalized_specialties(source: Tables) -> DataFrame:
    """Return each doctor's specialty, trimmed, lowercased and with accents removed."""
    return source["doctores"].select(
        "id_doctor", normalize("especialidad").alias("especialidad")
    )


def record_patient_link(source: Tables) -> JoinSpec:
    """Return an inner join spec adding the record's non-null, possibly dangling `id_paciente`."""
    return required(
        record_patients(source).filter("id_paciente IS NOT NULL"), "id_ficha_consulta"
    )


def known_doctor_link(source: Tables) -> JoinSpec:
    """Return an inner join spec on `id_doctor` adding the doctor's normalized `especialidad`."""
    return required(normalized_specialties(source), "id_doctor")


def attended_visits(source: Tables) -> DataFrame:
    """Return attended appointments that have a valid date and a patient ID."""
    return lookup(
        filter_valid_dates(source["cita"].filter(status_is(ATTENDED))),
        record_patient_link(source),
    )
