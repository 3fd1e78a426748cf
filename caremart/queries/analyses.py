"""Analyses of activity, billing, medications and patient identity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caremart.plans import activity, billing, estimates, identity, medicines, referrals
from caremart.queries.sandbox import Sandbox
from caremart.sources.export import Export

REPORTING_DATE = date(2024, 12, 31)


def appointment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up status counts and distinct patients by month, quarter, year and grand total."""
    return activity.appointment_rollup(Export(spark, folder))


def top_doctors_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three doctors by completed appointments per specialty and year."""
    return activity.top_doctors(Export(spark, folder))


def doctor_workload_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each doctor's daily booking counts with rolling and year-to-date totals."""
    return activity.doctor_workload(Export(spark, folder))


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find patients booked more than once with the same doctor on the same day."""
    return activity.double_bookings(Export(spark, folder))


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each patient's visits into care episodes, splitting on gaps over 30 days."""
    return activity.care_episodes(Export(spark, folder))


def patient_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly patient retention, with cohorts defined by month of first visit."""
    return activity.cohort_retention(Export(spark, folder))


def doctor_referral_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank doctors by PageRank over patient transitions between doctors."""
    return referrals.referral_rank(Export(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each month's invoiced amount with the revenue in the fact table."""
    return billing.revenue_reconciliation(Export(spark, folder))


def invoice_appointment_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each invoice to its doctor's latest attended visit within a 30-day lookback."""
    return billing.match_invoices(Export(spark, folder))


def invoice_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Group each doctor's unpaid invoices into aging buckets as of the end of 2024."""
    return billing.invoice_aging(Export(spark, folder), REPORTING_DATE)


def expired_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Find medications that expired before the first visit on their consultation record."""
    return medicines.expired_medicines(Export(spark, folder))


def frequent_medication_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four medications dispensed together."""
    return medicines.frequent_combinations(Export(spark, folder))


def duplicate_patient_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find patient pairs with the same date of birth and a fuzzy name match."""
    return identity.find_duplicate_candidates(Export(spark, folder))


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Build the master patient index by clustering registrations of the same person."""
    return identity.build_master_patient_index(Export(spark, folder))


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly and overall distinct patients per specialty from stored monthly sketches."""
    sandbox = Sandbox(spark, folder)
    with sandbox.empty("summaries").transaction() as tables:
        tables.replace(
            "patient_sketches", estimates.monthly_patient_sketches(sandbox.export)
        )
    return estimates.patient_reach(tables["patient_sketches"])


def approx_invoice_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice amounts per specialty and year."""
    return estimates.invoice_quantiles(Export(spark, folder))


def approx_frequent_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent appointment reasons, with approximate counts."""
    return estimates.frequent_reasons(Export(spark, folder))
