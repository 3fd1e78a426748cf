"""DuckDB reference queries for edits to the operational tables."""

from caremart.queries.analyses_sql import PATIENT_IDENTITY_CLUSTERS
from caremart.queries.loads_sql import with_refresh_stages
from caremart.queries.sql_terms import edited, latest_changes, union_all
from caremart.schemas import (
    APPOINTMENTS,
    DOCTORS,
    INVOICES,
    CDC_TABLES,
    OPERATIONAL_TABLES,
    PATIENTS,
    PERSONS,
    TREATMENTS,
    Field,
    TableSpec,
)

SOURCE_CHANGES_APPLY = f"""
FROM ({edited(APPOINTMENTS)})
LEFT JOIN (SELECT id_cita, cambio_id AS last_cambio_id FROM ({latest_changes(APPOINTMENTS)}))
    USING (id_cita)
"""

STRICT_INSERT = union_all(f"""
    WITH batch AS (
        SELECT {spec.key} AS key, count(DISTINCT cambio_id) AS copies
        FROM cambios WHERE tabla = '{spec.name}' AND operacion = 'I' GROUP BY ALL
    )
    SELECT *, null_keys + repeated_keys + taken_keys = 0 AS committed,
           (SELECT count(*) FROM {spec.name}) + if(committed, batch_rows, 0) AS rows_after
    FROM (
        SELECT '{spec.name}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS batch_rows,
               coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
               count(key) FILTER (copies > 1) AS repeated_keys, count({spec.key}) AS taken_keys
        FROM batch LEFT JOIN {spec.name} ON key = {spec.key}
    )""" for spec in CDC_TABLES)

UPSERT_REPEATED_KEYS = """
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY id_cita ORDER BY cambio_id NULLS FIRST) AS version,
           count(*) OVER (PARTITION BY id_cita) AS last_version,
           count(cambio_id) OVER (PARTITION BY id_cita) AS batch_rows
    FROM (
        FROM cita
        UNION ALL BY NAME
        SELECT DISTINCT * FROM cambios
        WHERE tabla = 'cita' AND operacion <> 'D' AND id_cita IS NOT NULL
    )
)
SELECT id_cita, oldest.fecha, newest.motivo, newest.estado, oldest.id_doctor,
       oldest.id_ficha_consulta, oldest.duracion_min, oldest.batch_rows
FROM versions oldest JOIN versions newest USING (id_cita)
WHERE oldest.version = 1 AND newest.version = newest.last_version
"""

RECORD_PATIENT_BACKFILL = """
SELECT id_ficha_consulta, count(paciente.id_paciente) AS candidates,
       if(candidates = 1, min(paciente.id_paciente), NULL) AS id_paciente
FROM ficha_consulta LEFT JOIN cita USING (id_ficha_consulta) LEFT JOIN paciente USING (id_cita)
WHERE ficha_consulta.id_paciente IS NULL
GROUP BY id_ficha_consulta
"""


def _validated_inserts(spec: TableSpec) -> str:
    """Build a CTE of one table's inserts with their rejection reasons.

    It must come after the `judged_*` CTEs of the table's parents.
    """
    specs_by_name = {table.name: table for table in OPERATIONAL_TABLES}

    def build_fk_check(field: Field) -> str:
        parent = specs_by_name[field.parent]
        parent_exists = f"new.{field.name} IN (SELECT {parent.key} FROM {parent.name})"
        if parent in CDC_TABLES:
            parent_exists += f""" OR EXISTS (
                FROM judged_{parent.name} parent WHERE parent.reasons IS NULL
                AND parent.key_value = new.{field.name} AND parent.cambio_id < new.cambio_id)"""
        return f"if(new.{field.name} IS NULL OR {parent_exists}, NULL, '{field.name}')"

    fk_checks = ", ".join(["NULL", *map(build_fk_check, spec.references)])
    return f"""judged_{spec.name} AS MATERIALIZED (
        WITH checked AS (
            SELECT DISTINCT cambio_id, {spec.key} AS key_value,
                   nullif(concat_ws(',', {fk_checks}), '') AS lacking
            FROM cambios new WHERE tabla = '{spec.name}' AND operacion = 'I'
        )
        SELECT cambio_id, '{spec.name}' AS table_name, key_value, nullif(concat_ws(',',
            if(key_value IS NULL, 'null_key', NULL),
            if(key_value IN (SELECT {spec.key} FROM {spec.name}) OR EXISTS (
                FROM checked other WHERE other.lacking IS NULL
                AND other.key_value = own.key_value AND other.cambio_id < own.cambio_id
            ), 'duplicate', NULL),
            lacking), '') AS reasons
        FROM checked own
    )"""


_TABLES_IN_DEPENDENCY_ORDER = (
    PERSONS,
    DOCTORS,
    APPOINTMENTS,
    PATIENTS,
    INVOICES,
    TREATMENTS,
)

REFERENCE_CHECKED_INSERT = f"""
WITH {", ".join(map(_validated_inserts, _TABLES_IN_DEPENDENCY_ORDER))}
{union_all(f"FROM judged_{spec.name}" for spec in CDC_TABLES)}
"""

PATIENT_MERGE = with_refresh_stages(f"""
FROM (
    WITH merged AS (
        SELECT id_paciente, first(id_paciente) OVER (
            PARTITION BY master_id ORDER BY persona.id_persona IS NULL, id_paciente) AS survivor_id
        FROM ({PATIENT_IDENTITY_CLUSTERS}) JOIN paciente USING (id_paciente)
        LEFT JOIN persona ON persona.id_persona = paciente.id_persona
    )
    SELECT id_paciente, survivor_id, id_paciente = survivor_id AS in_source,
           in_source AND id_paciente IN (SELECT paciente_id FROM loaded_dim_paciente)
               AS in_warehouse,
           (SELECT count(*) FROM ficha_consulta JOIN merged moved USING (id_paciente)
            WHERE moved.survivor_id = own.id_paciente) AS records,
           (SELECT count(*) FROM loaded_hechos_citas JOIN merged moved
            ON paciente_id = moved.id_paciente WHERE moved.survivor_id = own.id_paciente) AS facts
    FROM merged own
)
""")
