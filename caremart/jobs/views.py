"""Expose a warehouse to SQL users through a dedicated catalog namespace.

The five tables and two reports are permanent, non-materialized views. Any session that shares
the catalog can query them by name and sees a new version as soon as it is published.
"""

import re
from functools import partial
from posixpath import basename
from zlib import crc32

from caremart.functions.status import COMPLETED
from caremart.functions.text import fold_text_sql
from caremart.schemas import DIMENSIONS, FACTS, WAREHOUSE_STATUSES, Tables
from caremart.session import run_concurrently
from caremart.sources.database import Database, Snapshot

# Pre-aggregate facts before the doctor join, and group by raw text before normalizing it. Join the
# date dimension first: it is small, and aggregating by doctor and day barely reduces the row count.
_MONTHLY_FACTS = """
    WITH monthly AS (
        SELECT doctor_id, {grain}, count(*) AS facts, sum(costo) AS costo
        FROM {namespace}.hechos_citas JOIN {namespace}.dim_tiempo USING (fecha_id) GROUP BY ALL
    ),
    described AS (SELECT * FROM monthly JOIN {namespace}.dim_doctor USING (doctor_id))"""

# Grouping columns for each report's pre-aggregation, in addition to the doctor.
_GRAINS = {
    "resumen_citas": "nombre_mes",
    "resumen_eficiencia_medica": "anio, mes, nombre_mes, estado",
}

REPORT_VIEWS = {
    "resumen_citas": f"""
        SELECT nombre_mes, min(nombre) AS doctor, min(especialidad) AS especialidad,
               sum(facts) AS total_citas
        FROM (
            SELECT nombre_mes, nombre, especialidad, sum(facts) AS facts,
                   {fold_text_sql("nombre")} AS name_key,
                   {fold_text_sql("especialidad")} AS specialty_key
            FROM described GROUP BY nombre_mes, nombre, especialidad
        )
        GROUP BY nombre_mes, name_key, specialty_key""",
    "resumen_eficiencia_medica": f"""
        SELECT anio, nombre_mes, min(especialidad) AS especialidad, estado,
               sum(facts) AS total_citas, sum(costo) AS ingresos_generados,
               CASE WHEN sum(costo) <> 0 THEN if(estado = '{COMPLETED}', 100D, 0D) END
                   AS porcentaje_efectividad,
               double(NULL) AS duracion_promedio_min
        FROM (
            SELECT anio, mes, nombre_mes, especialidad, estado, sum(facts) AS facts,
                   sum(costo) AS costo, {fold_text_sql("especialidad")} AS specialty_key
            FROM described GROUP BY anio, mes, nombre_mes, especialidad, estado
        )
        GROUP BY anio, mes, nombre_mes, specialty_key, estado
        ORDER BY anio, mes, specialty_key, array_position(array{WAREHOUSE_STATUSES}, estado)""",
}


def resolve_namespace(warehouse: Database, namespace: str | None = None) -> str:
    """Validate and return `namespace`, or derive one from the warehouse path if it is None."""
    if namespace is None:
        name = re.sub("[^a-z0-9]+", "_", basename(warehouse.root).lower())
        return f"{name}_{crc32(warehouse.root.encode()):08x}"
    if not re.fullmatch(r"\w*[A-Za-z_]\w*", namespace, re.ASCII):
        raise ValueError("a namespace is made of letters, digits and underscores")
    return namespace


def update_catalog(warehouse: Snapshot) -> None:
    """Point the views in the warehouse's namespace at this snapshot. This is idempotent.

    Dimension views are replaced first, so concurrent queries never see orphaned facts.
    """
    spark = warehouse.spark
    namespace = f"`{warehouse.namespace}`"

    def replace_table_view(table: str) -> None:
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{table} AS {warehouse.select_statement(table)}"
        )

    def ensure_report_view(view: str) -> None:
        if not spark.catalog.tableExists(f"{namespace}.{view}"):
            monthly_cte = _MONTHLY_FACTS.format(
                namespace=namespace, grain=_GRAINS[view]
            )
            report_sql = monthly_cte + REPORT_VIEWS[view]
            spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view} AS {report_sql}")

    location = re.sub(r"['\\]", r"\\\g<0>", f"{warehouse.database.root}/catalog")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    run_concurrently(
        spark, [partial(replace_table_view, spec.name) for spec in DIMENSIONS]
    )
    replace_table_view(FACTS.name)
    run_concurrently(
        spark, [partial(ensure_report_view, view) for view in REPORT_VIEWS]
    )


def register_tables(tables: Tables) -> None:
    """Register each table in a database snapshot as a temp view under its unqualified name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
