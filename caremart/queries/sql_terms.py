"""Shared DuckDB SQL expressions and subqueries."""

from caremart.schemas import TableSpec

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\pZ]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def fold(expr: str) -> str:
    return f"strip_accents(lower({expr}))"


def normalize(expr: str) -> str:
    return fold(strip(expr))


def parse_day_key(key: str) -> str:
    parsed = f"try_strptime({key}::VARCHAR, '%Y%m%d')::DATE"
    return f"(CASE WHEN {key} BETWEEN 10000000 AND 99999999 THEN {parsed} END)"


def warehouse_status(status: str) -> str:
    return f"""(CASE lower({status}) WHEN 'atendida' THEN 'completada'
        WHEN 'cancelada' THEN 'cancelada' WHEN 'no_asistio' THEN 'no_asistio'
        ELSE 'agendada' END)"""


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def with_table_overrides(query: str, **tables: str) -> str:
    """Wrap `query` in CTEs that replace each table named in `tables` with the given SELECT."""
    staging_ctes = [f"new_{name} AS ({sql})" for name, sql in tables.items()]
    alias_ctes = [f"{name} AS (FROM new_{name})" for name in tables]
    return f"WITH {', '.join(staging_ctes + alias_ctes)} FROM ({query})"


def latest_changes(spec: TableSpec) -> str:
    return f"""
        SELECT * FROM cambios WHERE tabla = '{spec.name}' AND {spec.key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {spec.key} ORDER BY cambio_id DESC) = 1"""


def edited(spec: TableSpec) -> str:
    """Build a query that returns the table with the change log applied."""
    columns = ", ".join(spec.columns)
    return f"""
        SELECT {columns} FROM {spec.name} ANTI JOIN ({latest_changes(spec)}) USING ({spec.key})
        UNION ALL
        SELECT {columns} FROM ({latest_changes(spec)}) WHERE operacion <> 'D'"""


def upsert_sql(target_sql: str, source_sql: str, key: str) -> str:
    return f"""
        SELECT * FROM ({target_sql}) ANTI JOIN ({source_sql}) USING ({key})
        UNION ALL BY NAME
        SELECT * FROM ({source_sql})"""
