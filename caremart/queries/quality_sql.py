"""DuckDB SQL queries for the data quality reports."""

from caremart.queries.sql_terms import (
    edited,
    fold,
    latest_changes,
    parse_day_key,
    union_all,
    warehouse_status,
    with_table_overrides,
)
from caremart.queries.star_sql import (
    DIM_DATE,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_INITIAL,
    FACT_REFRESH,
)
from caremart.schemas import APPOINTMENTS, CHANGES, CDC_TABLES, OPERATIONAL_TABLES

_KEYS = {spec.name: spec.key for spec in OPERATIONAL_TABLES}
_FIELDS = [(spec, field) for spec in OPERATIONAL_TABLES for field in spec.fields]

CONFORM_TYPES = union_all(
    f"""SELECT '{spec.name}' AS table_name, {spec.key} AS row_id, '{field.name}' AS column_name,
               '{violation_type}' AS problem, {field.name}::VARCHAR AS bad_value
        FROM {spec.name} WHERE {field.name} IS NOT NULL AND {violation_predicate}"""
    for spec, field in _FIELDS
    for is_applicable, violation_type, violation_predicate in (
        (field.max_length, "too_long", f"length({field.name}) > {field.max_length}"),
        (field.is_day_key, "impossible_date", f"{parse_day_key(field.name)} IS NULL"),
    )
    if is_applicable
)

CHECK_FOREIGN_KEYS = union_all(
    f"""SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, {spec.key} AS row_id,
               '{field.parent}' AS parent_table, {field.name} AS missing_key
        FROM {spec.name}
        WHERE {field.name} IS NOT NULL
          AND {field.name} NOT IN (SELECT {_KEYS[field.parent]} FROM {field.parent})"""
    for spec, field in _FIELDS
    if field.parent
)

_TABLE_COUNTS = union_all(f"""SELECT '{spec.name}' AS table_name, count(*) AS row_count,
               {" + ".join(f"count(*) - count({column})" for column in spec.columns)} AS given_nulls
        FROM {spec.name}""" for spec in OPERATIONAL_TABLES)

OPERATIONAL_BOOTSTRAP = f"""
WITH nulled AS ({CONFORM_TYPES}), dangling AS ({CHECK_FOREIGN_KEYS}),
sizes AS ({_TABLE_COUNTS} UNION ALL SELECT 'hechos_citas', 0, 0),
counted AS (
    SELECT *,
        (SELECT count(*) FROM nulled WHERE table_name = sizes.table_name) AS values_nulled,
        (SELECT count(*) FROM dangling WHERE table_name = sizes.table_name) AS dangling_references
    FROM sizes
)
SELECT table_name, row_count, given_nulls + values_nulled AS null_values, values_nulled,
       dangling_references
FROM counted
"""

CHECK_PRIMARY_KEYS = union_all(
    f"""SELECT '{spec.name}' AS table_name, key_value, count(*) AS occurrences
        FROM (
            SELECT {spec.key} AS key_value FROM {spec.name}
            UNION ALL
            SELECT DISTINCT ON (cambio_id) {spec.key if spec.key in CHANGES.columns else "NULL"}
            FROM cambios WHERE tabla = '{spec.name}' AND operacion = 'I'
        )
        GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1"""
    for spec in OPERATIONAL_TABLES
)

CHECK_REQUIRED_VALUES = union_all(
    f"SELECT cita_id, '{column}' AS column_name FROM ({FACT_REFRESH}) WHERE {column} IS NULL"
    for column in ("paciente_id", "doctor_id", "fecha_id")
)

CHECK_STATUS_DOMAIN = """
SELECT id_cita, estado, lower(estado) IN ('agendada', 'completada') AS is_warehouse_status
FROM cita WHERE lower(estado) NOT IN ('atendida', 'pendiente', 'cancelada', 'no_asistio')
"""

MAP_STATUS = f"""
SELECT cita.estado AS source_estado, {warehouse_status("cita.estado")} AS estado,
       count(*) AS appointments
FROM cita GROUP BY cita.estado
"""

SOURCE_STATUSES = (
    f"SELECT min(estado) AS estado FROM cita GROUP BY {fold('cita.estado')}"
)

MISSING_DATE_KEYS = f"""
SELECT fecha AS fecha_id FROM ({edited(APPOINTMENTS)}) EXCEPT SELECT fecha_id FROM ({DIM_DATE})
"""

_DRIFTED_COLUMNS = union_all(
    f"""SELECT cita_id, '{fact_column}' AS drift, {fact_column}::BIGINT AS stored_value,
               {source_column}::BIGINT AS source_value
        FROM compared WHERE id_cita IS NOT NULL AND {fact_column} IS DISTINCT FROM {source_column}"""
    for fact_column, source_column in (
        ("paciente_id", "id_paciente"),
        ("doctor_id", "id_doctor"),
        ("fecha_id", "fecha"),
        ("ficha_id", "id_ficha_consulta"),
    )
)

FACT_SOURCE_DRIFT = f"""
WITH compared AS (
    FROM (SELECT * EXCLUDE (estado, motivo) FROM ({FACT_INITIAL}))
    LEFT JOIN ({edited(APPOINTMENTS)}) ON id_cita = cita_id
    LEFT JOIN ficha_consulta USING (id_ficha_consulta)
)
{_DRIFTED_COLUMNS}
UNION ALL
SELECT cita_id, 'deleted', NULL, NULL FROM compared WHERE id_cita IS NULL
"""

FACT_LOAD_DIFFERENCES = f"""
SELECT later.doctor_id, count(earlier.cita_id) AS initial_facts,
       coalesce(sum(earlier.costo), 0)::BIGINT AS initial_revenue,
       any_value(earlier.tratamiento_id) AS initial_treatment, count(*) AS refresh_facts,
       sum(later.costo)::BIGINT AS refresh_revenue,
       any_value(later.tratamiento_id) AS refresh_treatment
FROM ({FACT_REFRESH}) later LEFT JOIN ({FACT_INITIAL}) earlier USING (cita_id)
GROUP BY later.doctor_id
HAVING bool_or(earlier.costo IS DISTINCT FROM later.costo
               OR earlier.tratamiento_id IS DISTINCT FROM later.tratamiento_id)
"""

QUARANTINE_CAUSES = union_all(
    f"""SELECT '{column}' AS column_name, {column} AS missing_key,
               if({column} IN (SELECT {_KEYS[source_table]} FROM {source_table}), 'no_person', 'unknown')
                   AS cause,
               count(*) AS facts
        FROM ({FACT_INITIAL}) ANTI JOIN ({dimension_sql}) USING ({column})
        WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column, source_table, dimension_sql in (
        ("paciente_id", "paciente", DIM_PATIENT),
        ("doctor_id", "doctores", DIM_DOCTOR),
    )
)

PATIENT_LINK_AUDIT = """
SELECT patient.id_paciente,
       CASE WHEN patient.id_cita IS NULL THEN 'no_appointment'
            WHEN cita.id_cita IS NULL THEN 'dangling'
            WHEN record.id_ficha_consulta IS NULL THEN 'no_record'
            WHEN record.id_paciente IS NULL THEN 'unlinked'
            WHEN record.id_paciente = patient.id_paciente THEN 'agrees'
            ELSE 'conflicts' END AS link_state,
       record.id_paciente AS record_patient,
       (SELECT count(*) FROM cita JOIN ficha_consulta USING (id_ficha_consulta)
        WHERE ficha_consulta.id_paciente = patient.id_paciente) AS appointments
FROM paciente patient
LEFT JOIN cita ON cita.id_cita = patient.id_cita
LEFT JOIN ficha_consulta record ON record.id_ficha_consulta = cita.id_ficha_consulta
"""

_LATEST_CHANGES = union_all(
    f"SELECT tabla, {spec.key} AS key, operacion, cambio_id FROM ({latest_changes(spec)})"
    for spec in CDC_TABLES
)

CHANGE_REFERENCE_IMPACT = f"""
WITH winning AS ({_LATEST_CHANGES})
SELECT broken.*, if(parent.cambio_id IS NULL, 'parent_unknown', 'parent_deleted') AS cause,
       coalesce(parent.cambio_id, child.cambio_id) AS cambio_id
FROM (
    FROM ({with_table_overrides(CHECK_FOREIGN_KEYS, **{spec.name: edited(spec) for spec in CDC_TABLES})})
    EXCEPT FROM ({CHECK_FOREIGN_KEYS})
) broken
LEFT JOIN winning parent
    ON (parent.tabla, parent.key, parent.operacion) = (parent_table, missing_key, 'D')
LEFT JOIN winning child ON (child.tabla, child.key) = (table_name, row_id)
"""
