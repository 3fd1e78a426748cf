"""DuckDB SQL queries for warehouse loads and refreshes."""

from caremart.queries import star_sql
from caremart.queries.intake_sql import INTAKE_APPOINTMENTS, INTAKE_PATIENTS
from caremart.queries.sql_terms import (
    edited,
    fold,
    union_all,
    upsert_sql,
    with_table_overrides,
)
from caremart.schemas import (
    DIM_PATIENT,
    DIMENSIONS,
    CDC_TABLES,
    PATIENTS,
    PERSONS,
    WAREHOUSE_TABLES,
    WAREHOUSE_STATUSES,
    TableSpec,
)

_EDITED_TABLES = {spec.name: edited(spec) for spec in CDC_TABLES}

_DIMENSION_ROWS = {
    "dim_paciente": star_sql.DIM_PATIENT,
    "dim_doctor": star_sql.DIM_DOCTOR,
    "dim_tratamiento": star_sql.DIM_TREATMENT,
    "dim_tiempo": star_sql.DIM_DATE,
}


def valid_references_predicate(stage: str) -> str:
    return f"""
        (paciente_id IS NULL OR paciente_id IN (SELECT paciente_id FROM {stage}_dim_paciente))
        AND (doctor_id IS NULL OR doctor_id IN (SELECT doctor_id FROM {stage}_dim_doctor))"""


def with_refresh_stages(query: str, source: dict[str, str] = _EDITED_TABLES) -> str:
    """Prepend `loaded_*`, `incoming_*` and `refreshed_*` CTEs for each warehouse table to `query`.

    The incoming rows are derived from the export, using the table overrides in `source`.
    """
    ctes = {}
    for spec in DIMENSIONS:
        dimension_sql = _DIMENSION_ROWS[spec.name]
        ctes[f"loaded_{spec.name}"] = dimension_sql
        ctes[f"incoming_{spec.name}"] = with_table_overrides(dimension_sql, **source)
        ctes[f"refreshed_{spec.name}"] = upsert_sql(
            f"FROM loaded_{spec.name}", f"FROM incoming_{spec.name}", spec.key
        )
    ctes["loaded_hechos_citas"] = (
        f"FROM ({star_sql.FACT_INITIAL}) WHERE {valid_references_predicate('loaded')}"
    )
    ctes["incoming_hechos_citas"] = with_table_overrides(
        star_sql.FACT_REFRESH, **source
    )
    ctes["refreshed_hechos_citas"] = f"""
        FROM loaded_hechos_citas ANTI JOIN incoming_hechos_citas USING (cita_id)
        UNION ALL BY NAME
        FROM (SELECT cita_id, paciente_id, doctor_id, ficha_id, fecha_id FROM loaded_hechos_citas)
        JOIN (SELECT cita_id, tratamiento_id, costo, estado, motivo FROM incoming_hechos_citas)
            USING (cita_id)
        UNION ALL BY NAME
        FROM incoming_hechos_citas ANTI JOIN loaded_hechos_citas USING (cita_id)
        WHERE {valid_references_predicate("refreshed")}"""
    return (
        f"WITH {', '.join(f'{name} AS ({sql})' for name, sql in ctes.items())} {query}"
    )


def _facts_with_dimensions(stage: str) -> str:
    return f"""
        SELECT fact.*, rut, especialidad, fecha, descripcion
        FROM {stage}_hechos_citas fact
        LEFT JOIN {stage}_dim_paciente USING (paciente_id)
        LEFT JOIN {stage}_dim_doctor USING (doctor_id)
        LEFT JOIN {stage}_dim_tiempo USING (fecha_id)
        LEFT JOIN {stage}_dim_tratamiento USING (tratamiento_id)"""


WAREHOUSE_INITIAL_LOAD = with_refresh_stages(_facts_with_dimensions("loaded"))

WAREHOUSE_REFRESH = with_refresh_stages(_facts_with_dimensions("refreshed"))

WAREHOUSE_REFRESH_LOG = with_refresh_stages(
    union_all(
        f"""
        SELECT {run} AS run, '{spec.name}' AS table_name, count(*) AS incoming,
               count(later.{spec.key}) - count(earlier.{spec.key}) AS inserted,
               count(earlier.{spec.key}) FILTER (earlier IS DISTINCT FROM later) AS updated,
               count(earlier.{spec.key}) FILTER (earlier IS NOT DISTINCT FROM later) AS unchanged,
               count(*) - count(later.{spec.key}) AS quarantined,
               (SELECT count(*) FROM refreshed_{spec.name}) AS rows_after
        FROM incoming_{spec.name}
        LEFT JOIN {previous_stage}_{spec.name} earlier USING ({spec.key})
        LEFT JOIN refreshed_{spec.name} later USING ({spec.key})"""
        for run, previous_stage in ((1, "loaded"), (2, "refreshed"))
        for spec in WAREHOUSE_TABLES
    )
)

WAREHOUSE_VIEWS = with_refresh_stages(
    union_all(
        f"""
        SELECT '{stage}' AS moment, '{view}' AS view_name,
               count(DISTINCT (nombre_mes, {fold("especialidad")}, {group_keys})) AS row_count,
               count(*) AS total_citas, {revenue_expr}::BIGINT AS ingresos
        FROM {stage}_hechos_citas
        JOIN {stage}_dim_doctor USING (doctor_id) JOIN {stage}_dim_tiempo USING (fecha_id)"""
        for stage in ("loaded", "refreshed")
        for view, group_keys, revenue_expr in (
            ("resumen_citas", fold("nombre"), "NULL"),
            ("resumen_eficiencia_medica", "anio, estado", "coalesce(sum(costo), 0)"),
        )
    )
)


def _union_accepted_rows(table: str, columns: str, decisions_sql: str) -> str:
    accepted_sql = f"SELECT {columns} FROM ({decisions_sql}) WHERE reasons IS NULL"
    return f"FROM {table} UNION ALL BY NAME {accepted_sql}"


REGISTER_PATIENTS_AND_REFRESH = with_refresh_stages(
    """SELECT *, paciente_id NOT IN (SELECT paciente_id FROM loaded_dim_paciente) AS is_new
       FROM refreshed_dim_paciente""",
    {
        "persona": _union_accepted_rows(
            "persona",
            "id_persona, nombre, apellido, fecha_nacimiento, telefono",
            INTAKE_PATIENTS,
        ),
        "paciente": _union_accepted_rows(
            "paciente", "id_paciente, rut, direccion, id_persona", INTAKE_PATIENTS
        ),
    },
)

BOOK_APPOINTMENTS_AND_REFRESH = with_refresh_stages(
    """SELECT fact.*, fecha, cita_id NOT IN (SELECT id_cita FROM cita) AS is_booked
       FROM refreshed_hechos_citas fact LEFT JOIN refreshed_dim_tiempo USING (fecha_id)""",
    {
        "ficha_consulta": _union_accepted_rows(
            "ficha_consulta", "id_ficha_consulta, id_paciente", INTAKE_APPOINTMENTS
        ),
        "cita": _union_accepted_rows(
            "cita", "* EXCLUDE (seq, reasons, id_paciente)", INTAKE_APPOINTMENTS
        ),
    },
)

_INTEGRITY_CHECKS = [
    *(
        (table, key, "primary_key", f"count({key}) OVER (PARTITION BY {key}) <> 1")
        for table, key in ((spec.name, spec.key) for spec in WAREHOUSE_TABLES)
    ),
    *(
        (
            "hechos_citas",
            spec.key,
            "foreign_key",
            f"{spec.key} IS NOT NULL AND {spec.key} NOT IN (SELECT {spec.key} FROM {spec.name})",
        )
        for spec in DIMENSIONS
    ),
    ("hechos_citas", "estado", "domain", f"estado NOT IN {WAREHOUSE_STATUSES}"),
]

_INTEGRITY_CHECK_RESULTS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{check_type}' AS kind,
               count(*) AS rows_checked, count(*) FILTER (is_fault) AS violations
        FROM (SELECT {violation_predicate} AS is_fault FROM {table})"""
    for table, column, check_type, violation_predicate in _INTEGRITY_CHECKS
)

WAREHOUSE_INTEGRITY_GATE = with_table_overrides(
    f"SELECT *, sum(violations) OVER () = 0 AS published FROM ({_INTEGRITY_CHECK_RESULTS})",
    hechos_citas=star_sql.FACT_REFRESH,
    **_DIMENSION_ROWS,
)

DIM_PATIENT_UPSERT = with_refresh_stages("""
SELECT merged.*,
       CASE WHEN earlier.paciente_id IS NULL THEN 'inserted'
            WHEN incoming.paciente_id IS NULL THEN 'retained'
            WHEN earlier IS DISTINCT FROM incoming THEN 'updated'
            ELSE 'unchanged' END AS action
FROM refreshed_dim_paciente merged
LEFT JOIN loaded_dim_paciente earlier USING (paciente_id)
LEFT JOIN incoming_dim_paciente incoming USING (paciente_id)
""")

DIM_DATE_INSERT_IGNORE = with_refresh_stages("""
SELECT *, if(fecha_id IN (SELECT fecha_id FROM loaded_dim_tiempo), 1, 2) AS load_no
FROM refreshed_dim_tiempo
""")

DATABASE_PUBLISH = with_refresh_stages("FROM refreshed_dim_paciente")


def _view_rows(warehouse: str, stage: str) -> str:
    joined_facts = f"""{stage}_hechos_citas fact JOIN {stage}_dim_doctor dim USING (doctor_id)
        JOIN {stage}_dim_tiempo USING (fecha_id)"""
    return f"""
        SELECT '{warehouse}' AS warehouse, 'resumen_citas' AS view_name, NULL::INT AS anio,
               nombre_mes, min(nombre) AS doctor, min(especialidad) AS especialidad,
               NULL::VARCHAR AS estado, count(*) AS total_citas, NULL::BIGINT AS ingresos_generados,
               NULL::DOUBLE AS porcentaje_efectividad, NULL::DOUBLE AS duracion_promedio_min
        FROM {joined_facts} GROUP BY nombre_mes, {fold("nombre")}, {fold("dim.especialidad")}
        UNION ALL
        SELECT '{warehouse}', 'resumen_eficiencia_medica', anio, nombre_mes, NULL,
               min(especialidad), estado, count(*), sum(costo)::BIGINT,
               CASE WHEN sum(costo) <> 0 THEN if(estado = 'completada', 100, 0) END, NULL
        FROM {joined_facts} GROUP BY anio, nombre_mes, {fold("dim.especialidad")}, estado"""


WAREHOUSE_CATALOG_PUBLISH = with_refresh_stages(
    union_all([_view_rows("live", "refreshed"), _view_rows("archive", "loaded")])
)


def _row_as_of_change(spec: TableSpec, key: str) -> str:
    """Build a lateral subquery for a row's latest version as of change `moment.cambio_id`.

    Versions come from both the base table and the change log.
    """
    columns = ", ".join(spec.columns)
    return f"""LATERAL (
        FROM (
            SELECT {columns}, NULL::BIGINT AS cambio_id, 'I' AS operacion FROM {spec.name}
            UNION SELECT {columns}, cambio_id, operacion FROM cambios WHERE tabla = '{spec.name}'
        ) version
        WHERE version.{spec.key} = {key}
          AND (version.cambio_id IS NULL OR version.cambio_id <= moment.cambio_id)
        ORDER BY version.cambio_id DESC NULLS LAST LIMIT 1
    )"""


DIM_PATIENT_HISTORY = f"""
WITH links AS (
    SELECT id_paciente, id_persona FROM paciente
    UNION SELECT id_paciente, id_persona FROM cambios WHERE tabla = 'paciente'
),
moments AS (
    SELECT id_paciente, NULL::BIGINT AS cambio_id, NULL AS ocurrido_en FROM paciente
    UNION SELECT id_paciente, cambio_id, ocurrido_en FROM cambios WHERE tabla = 'paciente'
    UNION SELECT links.id_paciente, cambio_id, ocurrido_en
    FROM cambios JOIN links USING (id_persona) WHERE tabla = 'persona'
),
states AS (
    SELECT moment.*, if(patient.operacion <> 'D' AND person.operacion <> 'D',
        struct_pack({", ".join(DIM_PATIENT.columns[1:])}), NULL) AS state
    FROM moments moment
    LEFT JOIN {_row_as_of_change(PATIENTS, "moment.id_paciente")} patient ON true
    LEFT JOIN {_row_as_of_change(PERSONS, "patient.id_persona")} person ON true
),
turns AS (
    FROM states QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY id_paciente ORDER BY cambio_id NULLS FIRST)
)
SELECT id_paciente AS paciente_id, (count(state) OVER in_order)::INT AS version, state.*,
       cambio_id AS from_cambio, lead(cambio_id) OVER in_order AS to_cambio,
       ocurrido_en AS valid_from, lead(ocurrido_en) OVER in_order AS valid_to
FROM turns WINDOW in_order AS (PARTITION BY id_paciente ORDER BY cambio_id NULLS FIRST)
QUALIFY state IS NOT NULL
"""
