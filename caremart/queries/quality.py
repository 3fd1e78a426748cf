"""Data quality reports for an export."""

from pyspark.sql import DataFrame, SparkSession

from caremart.jobs.bootstrap import (
    NULLED_VALUES,
    bootstrap,
    load_conformed,
    load_summary,
)
from caremart.jobs.warehouse import QUARANTINE
from caremart.plans import changes, links, quality, star
from caremart.queries.sandbox import Sandbox
from caremart.schemas import APPOINTMENTS, Tables
from caremart.sources.export import Export


def _edited_appointments(export: Export) -> Tables:
    appointments = changes.edited(export, export["cambios"], APPOINTMENTS)
    return {"cita": appointments, "ficha_consulta": export["ficha_consulta"]}


def operational_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Load the operational database and return row counts and quality metrics per table."""
    sandbox = Sandbox(spark, folder)
    operational_db = sandbox.empty("operational")
    bootstrap(sandbox.export, operational_db)
    return load_summary(operational_db.snapshot())


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tables with their declared types and return the invalid values set to null."""
    sandbox = Sandbox(spark, folder)
    with sandbox.empty("operational").transaction() as txn:
        load_conformed(txn, sandbox.export)
    return txn[NULLED_VALUES]


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null and duplicate keys that appending the change log's inserts would produce."""
    export = Export(spark, folder)
    return quality.find_primary_key_violations(export, export["cambios"])


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign keys with no matching parent row."""
    return quality.dangling_references(Export(spark, folder))


def change_reference_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign keys that the change log would break, each with the change responsible."""
    export = Export(spark, folder)
    return quality.find_broken_references(export, export["cambios"])


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return facts with a null patient, doctor or date key."""
    return quality.find_missing_required_values(
        star.uncharged_facts(Export(spark, folder))
    )


def check_status_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return appointments whose status is not an allowed value."""
    return quality.find_unknown_statuses(Export(spark, folder))


def map_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapping from each raw source status to its warehouse status."""
    return quality.status_mapping(Export(spark, folder))


def source_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct source statuses, ignoring case and accents."""
    return quality.distinct_statuses(Export(spark, folder))


def missing_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return date keys introduced by the change log that are missing from the date dimension."""
    export = Export(spark, folder)
    return quality.find_missing_dates(
        _edited_appointments(export), star.StarSchema(export)
    )


def fact_source_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return initial-load facts that the change log leaves stale even after a refresh."""
    export = Export(spark, folder)
    initial_warehouse = star.StarSchema(export, hechos_citas=star.initial_facts)
    return quality.detect_fact_drift(_edited_appointments(export), initial_warehouse)


def fact_load_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return doctors whose facts differ between initial load and refresh of the same source."""
    return quality.compare_initial_and_refresh(Export(spark, folder))


def quarantine_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse and return missing patients and doctors for quarantined facts."""
    sandbox = Sandbox(spark, folder)
    warehouse = sandbox.warehouse().snapshot()
    return quality.summarize_quarantine_causes(
        warehouse[QUARANTINE], sandbox.export, warehouse
    )


def patient_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each patient's appointment links back to them via its consultation record."""
    return links.audit_patient_links(Export(spark, folder))
