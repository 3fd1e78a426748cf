"""Data quality and warehouse reconciliation reports for the operational tables."""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    nvl2,
    stack,
    when,
)

from caremart.functions.status import status_is, warehouse_status
from caremart.functions.text import fold
from caremart.operators import constraints
from caremart.operators.conform import find_invalid_values
from caremart.operators.frames import union_all
from caremart.operators.joins import lookup, optional, required, materialize_if_large
from caremart.operators.merge import unseen
from caremart.plans.changes import (
    DELETE,
    INSERT,
    ROW_KEY,
    get_latest_changes,
    operation_is,
    apply_latest_changes,
)
from caremart.plans.star import aggregate_initial_and_refresh
from caremart.schemas import (
    BOOKING_STATUSES,
    DIM_DOCTOR,
    DIM_PATIENT,
    DOCTORS,
    CDC_TABLES,
    OPERATIONAL_TABLES,
    OPERATIONAL_FACTS,
    PATIENTS,
    WAREHOUSE_STATUSES,
    Tables,
    TableSpec,
)
from caremart.sources.scratch import Scratch


def find_primary_key_violations(source: Tables, change_log: DataFrame) -> DataFrame:
    """Find the null and duplicate primary keys the tables would have after appending CDC inserts."""
    existing_keys = [
        source[spec.name].select(
            lit(spec.name).alias("table_name"), col(spec.key).alias("key_value")
        )
        for spec in OPERATIONAL_TABLES
    ]
    table = col("tabla")
    keyed_specs = [
        spec for spec in OPERATIONAL_TABLES if spec.key in change_log.columns
    ]
    key = coalesce(*(when(table == spec.name, col(spec.key)) for spec in keyed_specs))
    inserted_keys = (
        change_log.filter(
            operation_is(INSERT)
            & table.isin([spec.name for spec in OPERATIONAL_TABLES])
        )
        .select("cambio_id", table.alias("table_name"), key.alias("key_value"))
        .distinct()
        .drop("cambio_id")
    )
    return constraints.find_invalid_keys(
        union_all([*existing_keys, inserted_keys]), "key_value", within=["table_name"]
    )


def dangling_references(source: Tables) -> DataFrame:
    """Return one row per non-null foreign key in the operational tables that has no parent row.

    A single aggregation over primary and foreign keys finds the missing keys. These are then
    joined to the referencing rows, which needs no shuffle if they are few enough to broadcast.
    """
    table_names = [spec.name for spec in OPERATIONAL_TABLES]

    def unpivot_foreign_keys(spec: TableSpec) -> DataFrame:
        stack_args = (
            f"'{field.name}', {table_names.index(field.parent)}, {field.name}"
            for field in spec.references
        )
        return source[spec.name].selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key} AS row_id",
            f"stack({len(spec.references)}, {', '.join(stack_args)}) AS (column_name, parent, key)",
        )

    foreign_keys = union_all(
        unpivot_foreign_keys(spec) for spec in OPERATIONAL_TABLES if spec.references
    ).dropna(subset="key")
    parent_tables = {
        field.parent for spec in OPERATIONAL_TABLES for field in spec.references
    }
    parent_keys = (
        source[spec.name].selectExpr(
            f"{index} AS parent", f"{spec.key} AS key", "true AS stored"
        )
        for index, spec in enumerate(OPERATIONAL_TABLES)
        if spec.name in parent_tables
    )
    missing_keys = Scratch(foreign_keys.sparkSession, "references").keep(
        union_all(
            [*parent_keys, foreign_keys.selectExpr("parent", "key", "false AS stored")]
        )
        .groupBy("parent", "key")
        .agg(F.max("stored").alias("stored"))
        .filter(~col("stored"))
    )
    return lookup(foreign_keys, required(missing_keys, "parent", "key")).select(
        "table_name",
        "column_name",
        "row_id",
        get(lit(table_names), "parent").alias("parent_table"),
        col("key").alias("missing_key"),
    )


def find_broken_references(source: Tables, change_log: DataFrame) -> DataFrame:
    """Find the `dangling_references` a change log would introduce, and the change causing each.

    If the missing key's latest change is a delete, `cause` is 'parent_deleted' and `cambio_id` is
    that delete. Otherwise `cause` is 'parent_unknown' and `cambio_id` is the child's latest change.
    """
    latest = Scratch(change_log.sparkSession, "impact").keep(
        get_latest_changes(change_log)
    )
    updated = {
        spec.name: apply_latest_changes(source[spec.name], latest, spec)
        for spec in CDC_TABLES
    }
    after = dangling_references(ChainMap(updated, source))
    broken = materialize_if_large(
        after.join(dangling_references(source), after.columns, "left_anti")
    )

    deletes = latest.filter(operation_is(DELETE)).select("tabla", ROW_KEY, "cambio_id")
    changes = latest.select("tabla", ROW_KEY, "cambio_id")
    return lookup(
        broken,
        optional(
            deletes.toDF("parent_table", "missing_key", "delete"),
            "parent_table",
            "missing_key",
        ),
        optional(
            changes.toDF("table_name", "row_id", "change"), "table_name", "row_id"
        ),
    ).select(
        *after.columns,
        nvl2("delete", lit("parent_deleted"), lit("parent_unknown")).alias("cause"),
        coalesce("delete", "change").alias("cambio_id"),
    )


def misfit_values(source: Tables) -> DataFrame:
    """Return one row per over-length string or invalid day key in the operational tables."""
    return union_all(
        find_invalid_values(source[spec.name], spec) for spec in OPERATIONAL_TABLES
    )


def find_missing_required_values(facts: DataFrame) -> DataFrame:
    """Return one row per fact and null column that the operational fact schema requires."""
    required_columns = [
        field.name for field in OPERATIONAL_FACTS.fields if field.required
    ]
    null_columns = array(*(when(col(name).isNull(), name) for name in required_columns))
    return facts.select("cita_id", explode(null_columns).alias("column_name")).dropna()


def find_unknown_statuses(source: Tables) -> DataFrame:
    """Find appointments without a valid booking status. Loads treat these as scheduled."""
    return (
        source["cita"]
        .filter(~status_is(*BOOKING_STATUSES))
        .select(
            "id_cita",
            "estado",
            status_is(*WAREHOUSE_STATUSES).alias("is_warehouse_status"),
        )
    )


def status_mapping(source: Tables) -> DataFrame:
    """Return each raw status value with its warehouse status and appointment count."""
    status_counts = source["cita"].groupBy(col("estado").alias("source_estado")).count()
    return status_counts.select(
        "source_estado",
        warehouse_status("source_estado").alias("estado"),
        col("count").alias("appointments"),
    )


def distinct_statuses(source: Tables) -> DataFrame:
    """Deduplicate statuses ignoring case and accents, keeping the variant that sorts first."""
    raw_statuses = source["cita"].select("estado").distinct()
    grouped = raw_statuses.groupBy(fold("estado").alias("folded"))
    return grouped.agg(F.min("estado").alias("estado")).drop("folded")


def find_missing_dates(source: Tables, warehouse: Tables) -> DataFrame:
    """Find appointment day keys, including null, that are missing from the date dimension."""
    day_keys = source["cita"].select(col("fecha").alias("fecha_id")).distinct()
    return unseen(warehouse["dim_tiempo"], day_keys, ["fecha_id"])


def compare_initial_and_refresh(source: Tables) -> DataFrame:
    """Return per-doctor differences between the initial load and the first refresh.

    The two loads differ even on an unchanged source: the refresh adds appointments without
    a known patient, counts each invoice once, and uses the last treatment instead of the first.
    """
    measures = ("facts", "revenue", "treatment")
    return (
        aggregate_initial_and_refresh(source)
        .filter(" OR ".join(f"initial_{name} <> refresh_{name}" for name in measures))
        .select(
            "doctor_id",
            *(f"{load}_{name}" for load in ("initial", "refresh") for name in measures),
        )
    )


def summarize_quarantine_causes(
    quarantined: DataFrame, source: Tables, warehouse: Tables
) -> DataFrame:
    """Count quarantined facts per missing patient or doctor key and report the cause.

    The `cause` is 'no_person' if the source has the row but not its person, else 'unknown'.
    """

    def summarize_dimension(dimension: TableSpec, source_spec: TableSpec) -> DataFrame:
        fact_counts = (
            quarantined.groupBy(dimension.key).agg(count("*").alias("facts")).dropna()
        )
        missing_keys = unseen(warehouse[dimension.name], fact_counts, [dimension.key])
        in_source = col(dimension.key) == col(source_spec.key)
        return missing_keys.join(source[source_spec.name], in_source, "left").select(
            lit(dimension.key).alias("column_name"),
            col(dimension.key).alias("missing_key"),
            when(in_source, "no_person").otherwise("unknown").alias("cause"),
            "facts",
        )

    return summarize_dimension(DIM_PATIENT, PATIENTS).union(
        summarize_dimension(DIM_DOCTOR, DOCTORS)
    )


def detect_fact_drift(source: Tables, warehouse: Tables) -> DataFrame:
    """Find differences between stored facts and the source that a refresh will not correct.

    Each fact yields one row if its appointment was 'deleted', otherwise one per changed column.
    """
    immutable_columns = {
        "paciente_id": "id_paciente",
        "doctor_id": "id_doctor",
        "fecha_id": "fecha",
        "ficha_id": "id_ficha_consulta",
    }
    records = source["ficha_consulta"].select("id_ficha_consulta", "id_paciente")
    appointments = lookup(source["cita"], optional(records, "id_ficha_consulta"))
    joined = (
        warehouse["hechos_citas"]
        .select("cita_id", *immutable_columns)
        .join(appointments, col("cita_id") == col("id_cita"), "left")
    )
    is_deleted = col("id_cita").isNull()
    null_value = lit(None).cast("bigint")
    checks = [(lit("deleted"), null_value, null_value, is_deleted)]
    for column, source_column in immutable_columns.items():
        stored = col(column).cast("bigint")
        current = col(source_column).cast("bigint")
        checks.append(
            (lit(column), stored, current, ~is_deleted & ~stored.eqNullSafe(current))
        )
    stacked = stack(lit(len(checks)), *(expr for check in checks for expr in check))
    return (
        joined.select(
            "cita_id", stacked.alias("drift", "stored_value", "source_value", "found")
        )
        .filter("found")
        .drop("found")
    )
