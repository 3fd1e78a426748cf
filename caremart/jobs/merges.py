"""Merge duplicate patient registrations, which a warehouse refresh does not do."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caremart.jobs.steps import step
from caremart.jobs.warehouse import CONSTRAINTS, publish
from caremart.operators import constraints
from caremart.operators.joins import lookup, required
from caremart.plans.identity import merged_patients
from caremart.schemas import DIM_PATIENT, FACTS, PATIENTS, RECORDS, TableSpec
from caremart.sources.database import Database, Transaction

# Mapping table from every patient removed by a merge to the current surviving patient.
MERGED_PATIENTS = "merged_patients"


def merge_patients(operational: Database, warehouse: Database) -> None:
    """Deduplicate patients and reassign their records and facts to the surviving patient.

    Survivors keep their own values; persons and quarantined facts are unchanged. The operational
    tables are committed first, along with `merged_patients`. The warehouse is updated from that
    stored mapping, so rerunning the job recovers from a failure between the two commits.
    """
    with operational.transaction() as source, step("merge registrations"):
        duplicates_df = merged_patients(source)
        source.ensure(MERGED_PATIENTS, duplicates_df.schema)
        mapping_df = source.append(MERGED_PATIENTS, duplicates_df)
        _remap_patient_references(
            source, MERGED_PATIENTS, PATIENTS.key, "survivor_id", mapping_df
        )
        _remap_patient_references(
            source, RECORDS.name, RECORDS.key, PATIENTS.key, mapping_df
        )
        _delete_merged_patients(source, PATIENTS, mapping_df)

    tables = warehouse.begin()
    with step("merge the warehouse's patients"):
        _remap_patient_references(
            tables, FACTS.name, FACTS.key, DIM_PATIENT.key, source[MERGED_PATIENTS]
        )
        _delete_merged_patients(tables, DIM_PATIENT, source[MERGED_PATIENTS])
    with step("check constraints"):
        constraints.enforce(tables, CONSTRAINTS)
    publish(tables)


def _remap_patient_references(
    tables: Transaction,
    table: str,
    key_col: str,
    patient_col: str,
    mapping_df: DataFrame,
) -> None:
    """Replace merged patient IDs in `patient_col` with the surviving patient's ID."""
    matched_df = lookup(
        tables[table], required(mapping_df.toDF(patient_col, "target"), patient_col)
    )
    tables.put(
        table,
        matched_df.withColumn(patient_col, col("target")).drop("target"),
        [key_col],
    )


def _delete_merged_patients(
    tables: Transaction, spec: TableSpec, mapping_df: DataFrame
) -> None:
    deletes_df = mapping_df.select(col(PATIENTS.key).alias(spec.key))
    tables.put(spec.name, deletes_df.limit(0), [spec.key], deletes_df)
