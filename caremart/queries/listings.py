"""Listing queries over the operational tables."""

from pyspark.sql import DataFrame, SparkSession

from caremart.plans import listings
from caremart.sources.export import Export


def patient_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients with their national ID and contact details."""
    return listings.patient_directory(Export(spark, folder))


def patient_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient attributes to be loaded into the warehouse."""
    return listings.patient_profiles(Export(spark, folder))


def patient_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients with the appointment linked to their registration and its doctor."""
    return listings.patient_appointments(Export(spark, folder))


def consultation_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Return dispensed medications with their consultation record, dose and frequency."""
    return listings.consultation_medications(Export(spark, folder))


def doctor_invoices_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Return every invoice and treatment pair for each doctor."""
    return listings.doctor_invoices_treatments(Export(spark, folder))


def patient_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients with the medications and treatments they received."""
    return listings.patient_treatments(Export(spark, folder))


def sentinel_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placeholder appointment with key 0."""
    return listings.sentinel_appointments(Export(spark, folder))
