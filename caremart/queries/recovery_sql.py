"""DuckDB SQL queries for the state readers should see in the failure recovery scenarios."""

from caremart.queries.intake_sql import INTAKE_APPOINTMENTS, INTAKE_PATIENTS
from caremart.queries.loads_sql import with_refresh_stages
from caremart.queries.sql_terms import union_all
from caremart.schemas import (
    APPOINTMENTS,
    FACTS,
    PATIENTS,
    PERSONS,
    RECORDS,
    WAREHOUSE_TABLES,
)

_STAGE_BY_PHASE = {"before": "loaded", "stopped": "loaded", "restarted": "refreshed"}
_TABLES_BY_INTAKE = {
    "registered": (PERSONS, PATIENTS),
    "booked": (RECORDS, APPOINTMENTS),
}

WAREHOUSE_REFRESH_RESTART = with_refresh_stages(
    union_all(
        f"""
        SELECT '{phase}' AS moment, '{spec.name}' AS table_name, count(*) AS row_count,
               (SELECT count(*) FROM (FROM {stage}_{spec.name} EXCEPT FROM loaded_{spec.name}))
                   AS changed_rows,
               {"coalesce(sum(costo), 0)" if spec == FACTS else "NULL"}::BIGINT AS total_costo
        FROM {stage}_{spec.name}"""
        for phase, stage in _STAGE_BY_PHASE.items()
        for spec in WAREHOUSE_TABLES
    )
)

_INTAKE_COUNTS_BY_PHASE = union_all(
    f"""
    SELECT '{phase}' AS moment, '{spec.name}' AS table_name, count({spec.key}) AS row_count,
           max({spec.key}) AS max_key
    FROM (SELECT {spec.key} FROM {spec.name}
          UNION ALL
          SELECT {spec.key} FROM {decisions_cte} WHERE {phase in ("restarted", "resubmitted")})"""
    for phase in ("before", "stopped", "restarted", "resubmitted")
    for decisions_cte, specs in _TABLES_BY_INTAKE.items()
    for spec in specs
)

INTAKE_RESTART = f"""
WITH registered AS ({INTAKE_PATIENTS}), booked AS ({INTAKE_APPOINTMENTS})
{_INTAKE_COUNTS_BY_PHASE}
"""

WAREHOUSE_DATABASE_PUBLISH = with_refresh_stages(
    " UNION ALL BY NAME ".join(
        f"""
        SELECT '{spec.name}' AS table_name, {spec.key}::BIGINT AS row_id,
               CASE WHEN earlier.{spec.key} IS NULL THEN 'inserted'
                    WHEN earlier IS DISTINCT FROM later THEN 'updated'
                    ELSE 'unchanged' END AS action,
               later.* EXCLUDE ({spec.key})
        FROM refreshed_{spec.name} later LEFT JOIN loaded_{spec.name} earlier USING ({spec.key})"""
        for spec in WAREHOUSE_TABLES
    )
)
