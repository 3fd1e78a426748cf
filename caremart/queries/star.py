"""Warehouse tables and reports computed directly from an export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caremart.plans import reports, star
from caremart.plans.star import StarSchema
from caremart.sources.export import Export


def _star_without_charges(spark: SparkSession, folder: str) -> StarSchema:
    return StarSchema(Export(spark, folder), hechos_citas=star.uncharged_facts)


def dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Build the patient dimension."""
    return star.patient_dimension(Export(spark, folder))


def dim_doctor(spark: SparkSession, folder: str) -> DataFrame:
    """Build the doctor dimension."""
    return star.doctor_dimension(Export(spark, folder))


def dim_treatment(spark: SparkSession, folder: str) -> DataFrame:
    """Build the treatment dimension."""
    return star.treatment_dimension(Export(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension."""
    return star.date_dimension(Export(spark, folder))


def fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the appointment facts using the refresh logic."""
    return star.refresh_facts(Export(spark, folder))


def fact_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Build the appointment facts using the initial load logic."""
    return star.initial_facts(Export(spark, folder))


def appointments_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count appointment facts by status."""
    return reports.appointments_by_status(_star_without_charges(spark, folder))


def appointments_by_doctor(spark: SparkSession, folder: str) -> DataFrame:
    """Count appointment facts by doctor."""
    return reports.appointments_by_doctor(_star_without_charges(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum appointment costs by calendar month."""
    return reports.monthly_revenue(
        StarSchema(Export(spark, folder), hechos_citas=star.summed_facts)
    )


def appointment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count appointment facts by month name, doctor's first name and specialty."""
    return reports.appointment_summary(_star_without_charges(spark, folder))


def medical_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return appointment count, revenue and mean duration by month, specialty and status."""
    build_facts = partial(star.summed_facts, by=["estado"])
    return reports.medical_efficiency(
        StarSchema(Export(spark, folder), hechos_citas=build_facts)
    )


def appointment_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 1,000 appointments with patient, doctor and treatment, for display."""
    return reports.appointment_details(StarSchema(Export(spark, folder)))


def patient_dimension_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient dimension with display column names."""
    return reports.patient_listing(StarSchema(Export(spark, folder)))
