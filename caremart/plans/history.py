"""Build the SCD Type 2 history of the patient dimension from the change log.

A validity interval is bounded by the changes in `began` and `ended`, each a struct of `cambio_id`
and `ocurrido_en`. `began` is null for initial snapshot rows and `ended` is null for open intervals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
)

from caremart.operators.joins import tiled_join
from caremart.operators.sequences import block_of, running_count, with_previous
from caremart.plans.changes import DELETE, filter_by_table, operation_is
from caremart.schemas import DIM_PATIENT, PATIENTS, PERSONS, Tables, TableSpec
from caremart.sources.scratch import Scratch


def build_patient_history(
    source: Tables, change_log: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one row per patient and `version`, a maximal interval with unchanged attributes.

    A person change applies to every patient referencing it at that time, and deleting either row
    leaves a gap. Changes apply in commit order, regardless of out-of-order or duplicate delivery.
    """
    patients = scratch.keep(_build_validity_intervals(source, change_log, PATIENTS))
    persons = scratch.keep(_build_validity_intervals(source, change_log, PERSONS))
    renamed = persons.withColumnsRenamed(
        {"began": "person_began", "ended": "person_ended"}
    )
    overlaps = tiled_join(patients, renamed, PERSONS.key, scratch=scratch).select(
        col(PATIENTS.key).alias(DIM_PATIENT.key),
        struct(*DIM_PATIENT.columns[1:]).alias("state"),
        greatest("began", "person_began").alias("began"),
        least("ended", "person_ended").alias("ended"),
    )
    intervals = overlaps.filter(coalesce(col("began") < col("ended"), lit(True)))

    intervals = intervals.withColumn("ending", struct("state", "ended"))
    intervals = _with_adjacent_value(
        intervals, DIM_PATIENT.key, "ending", "before", asc("began")
    )
    extends_previous = col("before").eqNullSafe(
        struct("state", col("began").alias("ended"))
    )
    intervals = scratch.keep(
        intervals.withColumn("is_new", ~extends_previous).drop("ending", "before")
    )
    scratch.release(patients, persons)

    # Wrap `began` in a struct so that nulls sort first instead of being skipped.
    interval = struct("state", "began", "ended")
    sort_key = struct("began")
    return (
        running_count(
            intervals, "is_new", "version", DIM_PATIENT.key, "began.cambio_id"
        )
        .groupBy(DIM_PATIENT.key, col("version").cast("int").alias("version"))
        .agg(
            min_by(interval, sort_key).alias("first"),
            max_by("ended", sort_key).alias("ended"),
        )
        .select(
            DIM_PATIENT.key,
            "version",
            "first.state.*",
            col("first.began.cambio_id").alias("from_cambio"),
            col("ended.cambio_id").alias("to_cambio"),
            col("first.began.ocurrido_en").alias("valid_from"),
            col("ended.ocurrido_en").alias("valid_to"),
        )
    )


def _build_validity_intervals(
    source: Tables, change_log: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return every row version of a table with its validity interval."""
    changes = (
        filter_by_table(change_log, spec)
        .dropna(subset=spec.key)
        .dropDuplicates(["cambio_id"])
    )
    changes = changes.select(
        *spec.columns,
        struct("cambio_id", "ocurrido_en").alias("began"),
        operation_is(DELETE).alias("is_delete"),
    )
    snapshot = source[spec.name].withColumn("is_delete", lit(False))
    versions = snapshot.unionByName(changes, allowMissingColumns=True)
    intervals = _with_adjacent_value(
        versions, spec.key, "began", "ended", desc("began")
    )
    return intervals.filter(~col("is_delete")).drop("is_delete")


def _with_adjacent_value(
    df: DataFrame, key: str, value_col: str, name: str, order_by: Column
) -> DataFrame:
    levels = [[key, block_of("began.cambio_id")], [key]]
    return with_previous(df, value_col, name, [order_by], levels)
