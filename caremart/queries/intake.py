"""Validation and ingestion of the export's registration and booking form queues."""

from pyspark.sql import DataFrame, SparkSession

from caremart.jobs.intake import BOOKINGS, REGISTRATIONS, take_in
from caremart.plans import intake
from caremart.queries.sandbox import Sandbox
from caremart.sources.export import Export


def validate_rut(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation error, if any, for each submitted national ID (RUT)."""
    return intake.validate_ruts(Export(spark, folder)["raw_patients"])


def validate_patient_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registration form's names, date of birth and phone, null where invalid."""
    forms = intake.clean_patient_forms(Export(spark, folder)["raw_patients"])
    return forms.select("seq", *intake.PERSON_FIELDS)


def validate_appointment_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each booking form's keys, date and status, null where invalid."""
    forms = intake.clean_appointment_forms(Export(spark, folder)["raw_appointments"])
    return forms.select("seq", *intake.ID_FIELDS, "fecha", "fecha_mostrada", "estado")


def intake_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the registration forms and return the outcome for each."""
    sandbox = Sandbox(spark, folder)
    return take_in(sandbox.operational(), REGISTRATIONS, sandbox.export["raw_patients"])


def intake_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the booking forms and return the outcome for each."""
    sandbox = Sandbox(spark, folder)
    return take_in(sandbox.operational(), BOOKINGS, sandbox.export["raw_appointments"])


def intake_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize accepted counts and rejection reasons per day and form type."""
    export = Export(spark, folder)
    return intake.daily_outcomes(
        export["raw_patients"], export["raw_appointments"], export
    )


def unresolved_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the registration forms and list the rejected RUTs that were never registered."""
    sandbox = Sandbox(spark, folder)
    operational = sandbox.operational()
    take_in(operational, REGISTRATIONS, sandbox.export["raw_patients"])
    tables = operational.snapshot()
    return intake.unresolved_registrations(tables[REGISTRATIONS.rejects], tables)


def stored_patient_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the intake validation checks that existing patients would fail."""
    return intake.audit_stored_patients(Export(spark, folder))
