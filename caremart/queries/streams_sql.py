"""DuckDB reference SQL for the expected final results of the streaming queries."""

from caremart.queries import intake_sql
from caremart.queries.loads_sql import with_refresh_stages, valid_references_predicate
from caremart.queries.sql_terms import (
    edited,
    parse_day_key,
    warehouse_status,
    with_table_overrides,
)
from caremart.queries.star_sql import FACT_REFRESH
from caremart.schemas import APPOINTMENTS, INVOICES, CDC_TABLES

STREAM_INTAKE_PATIENTS = intake_sql.INTAKE_PATIENTS

STREAM_INTAKE_APPOINTMENTS = intake_sql.INTAKE_APPOINTMENTS


def _facts_of_version(sort_order: str) -> str:
    """Return SQL that builds facts from each appointment's first valid version in `sort_order`."""
    versions_sql = f"""
        FROM (
            FROM cita
            UNION ALL BY NAME
            SELECT cambio_id, {", ".join(APPOINTMENTS.columns)} FROM cambios
            WHERE tabla = 'cita' AND operacion <> 'D' AND id_cita IS NOT NULL
        ) SEMI JOIN ficha_consulta USING (id_ficha_consulta)
        QUALIFY row_number() OVER (PARTITION BY id_cita ORDER BY cambio_id {sort_order}) = 1"""
    return with_table_overrides(FACT_REFRESH, cita=versions_sql)


STREAM_FACT_UPSERT = f"""
SELECT cita_id, oldest.paciente_id, oldest.doctor_id, oldest.ficha_id, oldest.fecha_id,
       newest.tratamiento_id, newest.costo, newest.estado, newest.motivo
FROM ({_facts_of_version("NULLS FIRST")}) oldest
JOIN ({_facts_of_version("DESC NULLS LAST")}) newest USING (cita_id)
"""

STREAM_DOCTOR_INVOICE_TOTALS = f"""
SELECT doctores_id_doctor AS doctor_id, count(*) AS invoices,
       coalesce(sum(monto), 0)::BIGINT AS total
FROM ({edited(INVOICES)}) WHERE doctores_id_doctor IS NOT NULL GROUP BY ALL
"""

STREAM_HOURLY_STATUS_CHANGES = f"""
SELECT to_timestamp(floor(epoch_us(ocurrido_en) / 3600e6) * 3600) AS hour_start,
       {warehouse_status("estado")} AS estado, count(DISTINCT cambio_id) AS changes,
       count(DISTINCT cambio_id) FILTER (operacion = 'I') AS inserts
FROM cambios WHERE tabla = 'cita' AND operacion <> 'D' GROUP BY 1, 2
"""

STREAM_QUICK_CANCELLATIONS = """
SELECT DISTINCT booking.cambio_id AS booking_id, cancellation.cambio_id AS cancellation_id,
       id_cita, booking.id_doctor, booking.ocurrido_en AS booked_at,
       cancellation.ocurrido_en AS cancelled_at
FROM cambios booking JOIN cambios cancellation USING (tabla, id_cita)
WHERE tabla = 'cita' AND booking.operacion = 'I'
  AND cancellation.operacion = 'U' AND lower(cancellation.estado) = 'cancelada'
  AND epoch_us(cancellation.ocurrido_en) - epoch_us(booking.ocurrido_en) BETWEEN 0 AND 48 * 3600e6
"""

STREAM_REGISTRATION_RETRIES = """
WITH moments AS (
    SELECT upper(regexp_replace(rut, '[^0-9Kk]', '', 'g')) AS rut_key, ingresado_en,
           count(*) AS forms
    FROM raw_patients WHERE rut_key <> '' AND ingresado_en IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, epoch_us(ingresado_en)
        - epoch_us(lag(ingresado_en) OVER (PARTITION BY rut_key ORDER BY ingresado_en)) AS gap
    FROM moments
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30 * 60e6) OVER (PARTITION BY rut_key ORDER BY ingresado_en)
        AS burst
    FROM gaps
)
SELECT rut_key, min(ingresado_en) AS first_at, max(ingresado_en) AS last_at,
       sum(forms)::BIGINT AS attempts
FROM numbered GROUP BY rut_key, burst HAVING attempts > 1
"""

_IS_EARLY = """coalesce(cambio_id <= (
    SELECT max(cambio_id) FROM cambios WHERE epoch(ocurrido_en) < epoch(DATE '2025-03-01')
), false)"""

_TABLES_AFTER_EARLY_CHANGES = {
    spec.name: with_table_overrides(
        edited(spec), cambios=f"FROM cambios WHERE {_IS_EARLY}"
    )
    for spec in CDC_TABLES
}


def _changed_facts(predicate: str) -> str:
    """Return SQL mapping appointment changes that match `predicate` to facts with `cambio_id`."""
    changes_sql = f"""
        SELECT DISTINCT cambio_id AS id_cita, {", ".join(APPOINTMENTS.columns[1:])} FROM cambios
        WHERE tabla = 'cita' AND operacion <> 'D' AND cambios.id_cita IS NOT NULL AND {predicate}"""
    return f"""
        SELECT DISTINCT fact.* REPLACE (id_cita AS cita_id), cambio_id
        FROM ({with_table_overrides(FACT_REFRESH, cita=changes_sql)}) fact
        JOIN cambios ON cambio_id = fact.cita_id"""


def _apply_fact_versions(
    existing_sql: str, versions_sql: str, dimension_stage: str
) -> str:
    """Return SQL for the facts in `existing_sql` after upserting `versions_sql` in order."""
    return f"""
        WITH versions AS MATERIALIZED (
            SELECT *, true AS holds FROM ({existing_sql})
            UNION ALL BY NAME SELECT *, {valid_references_predicate(dimension_stage)} AS holds FROM ({versions_sql})
        )
        SELECT cita_id, oldest.paciente_id, oldest.doctor_id, oldest.ficha_id, oldest.fecha_id,
               newest.tratamiento_id, newest.costo, newest.estado, newest.motivo
        FROM (
            SELECT DISTINCT ON (cita_id) * FROM versions WHERE holds ORDER BY cambio_id NULLS FIRST
        ) oldest
        JOIN (
            SELECT DISTINCT ON (cita_id) * FROM versions ORDER BY cambio_id DESC NULLS LAST
        ) newest USING (cita_id)"""


_FACTS_AFTER_EARLY_STREAM = _apply_fact_versions(
    "FROM loaded_hechos_citas", _changed_facts(_IS_EARLY), "loaded"
)
_FACTS_AFTER_REFRESH = _apply_fact_versions(
    _FACTS_AFTER_EARLY_STREAM,
    "SELECT *, 0 AS cambio_id FROM incoming_hechos_citas",
    "refreshed",
)
_FACTS_AFTER_LATE_STREAM = _apply_fact_versions(
    _FACTS_AFTER_REFRESH,
    with_table_overrides(
        _changed_facts(f"NOT {_IS_EARLY}"), **_TABLES_AFTER_EARLY_CHANGES
    ),
    "refreshed",
)

STREAM_WAREHOUSE_UPKEEP = with_refresh_stages(
    f"SELECT *, {parse_day_key('fecha_id')} AS fecha FROM ({_FACTS_AFTER_LATE_STREAM})",
    _TABLES_AFTER_EARLY_CHANGES,
)
