"""DuckDB SQL queries for form validation and intake."""

from caremart.queries.sql_terms import strip


def _extract_full_match(expr: str, pattern: str) -> str:
    return f"nullif(regexp_extract({expr}, '^(?:{pattern})$'), '')"


def _rut_check_digit(rut: str) -> str:
    digits = f"string_split(reverse(split_part({rut}, '-', 1)), '')"
    products = (
        f"list_transform({digits}, lambda d, i: try_cast(d AS INT) * (2 + (i - 1) % 6))"
    )
    return f"""(CASE WHEN regexp_full_match({rut}, '[0-9]{{7,8}}-[0-9Kk]')
        THEN '123456789K0'[(11 - list_sum({products}) % 11)::INT] END)"""


def _valid_rut(expr: str) -> str:
    rut = strip(expr)
    return f"(CASE WHEN upper({rut}[-1]) = {_rut_check_digit(rut)} THEN {rut} END)"


def _valid_name(expr: str) -> str:
    return _extract_full_match(strip(expr), r"\pL+")


def _valid_phone(expr: str) -> str:
    return _extract_full_match(
        f"translate({strip(expr)}, ' -', '')", r"(\+56)?9[0-9]{8,}"
    )


def _valid_date(expr: str, min_year: int, max_year: int) -> str:
    date_string = _extract_full_match(
        f"replace({expr}, '/', '-')", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    )
    in_range = f"try_cast({expr}[:4] AS INT) BETWEEN {min_year} AND {max_year}"
    return f"(CASE WHEN {in_range} THEN try_cast({date_string} AS DATE) END)"


def _id(expr: str) -> str:
    return f"try_cast({_extract_full_match(strip(expr), '[0-9]+')} AS BIGINT)"


def _build_decisions_sql(
    validation_sql: str, claim: str, taken: str, accepted_columns: str
) -> str:
    """Build a query that accepts or rejects each form returned by `validation_sql`.

    `claim` is the deduplication key expression, and `taken` selects the existing keys.
    `accepted_columns` may reference `place`, the form's row number among the accepted forms.
    """
    return f"""
    WITH judged AS (
        SELECT *, CASE
            WHEN failures <> '' THEN failures
            WHEN {claim} IN ({taken}) THEN 'duplicate'
            WHEN row_number() OVER (PARTITION BY failures, {claim} ORDER BY seq) > 1
                THEN 'duplicate'
        END AS reasons
        FROM ({validation_sql})
    ),
    accepted AS (
        SELECT *, row_number() OVER (ORDER BY seq) AS place FROM judged WHERE reasons IS NULL
    )
    FROM (SELECT seq, reasons FROM judged)
    LEFT JOIN (SELECT seq, {accepted_columns} FROM accepted) USING (seq)
    """


VALIDATE_RUT = f"""
SELECT seq, rut, {_rut_check_digit("rut")} AS expected_check,
       CASE WHEN coalesce(rut, '') = '' THEN 'missing'
            WHEN expected_check IS NULL THEN 'format'
            WHEN upper(rut[-1]) <> expected_check THEN 'check'
            ELSE 'ok' END AS verdict
FROM (SELECT seq, {strip("rut")} AS rut FROM raw_patients)
"""

VALIDATE_PATIENT_FIELDS = f"""
SELECT seq, {_valid_name("nombre")} AS nombre, {_valid_name("apellido")} AS apellido,
       {_valid_date("fecha_nacimiento", 1, 9999)} AS fecha_nacimiento, {_valid_phone("telefono")} AS telefono
FROM raw_patients
"""

VALIDATE_APPOINTMENT_FIELDS = f"""
SELECT seq, {_id("id_cita")} AS id_cita, {_id("id_paciente")} AS id_paciente,
       {_id("id_doctor")} AS id_doctor, strftime(day, '%Y%m%d')::INT AS fecha,
       strftime(day, '%d/%m/%Y') AS fecha_mostrada,
       {_extract_full_match(strip("lower(estado)"), "atendida|pendiente|cancelada|no_asistio")} AS estado
FROM (SELECT *, {_valid_date(strip("fecha"), 1900, 2100)} AS day FROM raw_appointments)
"""

_CHECKED_PATIENTS = f"""
SELECT *, concat_ws(',',
    if(rut IS NULL, 'rut', NULL),
    if(length(nombre) <= 50, NULL, 'nombre'),
    if(length(apellido) <= 50, NULL, 'apellido'),
    if(fecha_nacimiento IS NULL, 'fecha_nacimiento', NULL),
    if(length(telefono) <= 20, NULL, 'telefono'),
    if(length(direccion) > 100, 'direccion', NULL)) AS failures
FROM ({VALIDATE_PATIENT_FIELDS})
JOIN (SELECT seq, {_valid_rut("rut")} AS rut, {strip("direccion")} AS direccion FROM raw_patients)
    USING (seq)
"""

INTAKE_PATIENTS = _build_decisions_sql(
    _CHECKED_PATIENTS,
    claim="upper(rut)",
    taken="SELECT upper(rut) FROM paciente",
    accepted_columns="""
        place + (SELECT coalesce(max(id_persona), 0) FROM persona) AS id_persona,
        place + (SELECT coalesce(max(id_paciente), 0) FROM paciente) AS id_paciente,
        rut, nombre, apellido, fecha_nacimiento, telefono, direccion""",
)

_CHECKED_APPOINTMENTS = f"""
SELECT *, concat_ws(',',
    if(id_cita IS NULL, 'id_cita', NULL),
    CASE WHEN id_paciente IS NULL THEN 'id_paciente'
         WHEN id_paciente NOT IN (SELECT id_paciente FROM paciente) THEN 'unknown_patient' END,
    CASE WHEN id_doctor IS NULL THEN 'id_doctor'
         WHEN id_doctor NOT IN (SELECT id_doctor FROM doctores) THEN 'unknown_doctor' END,
    if(fecha IS NULL, 'fecha', NULL),
    if(estado IS NULL, 'estado', NULL),
    if(length(motivo) > 250, 'motivo', NULL)) AS failures
FROM ({VALIDATE_APPOINTMENT_FIELDS})
JOIN (SELECT seq, {strip("motivo")} AS motivo FROM raw_appointments) USING (seq)
"""

INTAKE_APPOINTMENTS = _build_decisions_sql(
    _CHECKED_APPOINTMENTS,
    claim="id_cita",
    taken="SELECT id_cita FROM cita",
    accepted_columns="""
        id_cita,
        place + (SELECT coalesce(max(id_ficha_consulta), 0) FROM ficha_consulta)
            AS id_ficha_consulta,
        id_paciente, id_doctor, fecha, estado, motivo""",
)

INTAKE_REJECT_SUMMARY = f"""
WITH judged AS (
    SELECT 'patient' AS form, ingresado_en, reasons
    FROM ({INTAKE_PATIENTS}) JOIN raw_patients USING (seq)
    UNION ALL
    SELECT 'appointment', ingresado_en, reasons
    FROM ({INTAKE_APPOINTMENTS}) JOIN raw_appointments USING (seq)
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY form, typed_on) AS all_forms
    FROM (SELECT *, make_timestamp(epoch_us(ingresado_en))::DATE AS typed_on FROM judged)
)
SELECT form, typed_on, outcome, count(*) AS forms, count(*) / max(all_forms) AS share
FROM (SELECT *, unnest(string_split(coalesce(reasons, 'accepted'), ',')) AS outcome FROM sized)
GROUP BY form, typed_on, outcome
"""

_RUT_KEY = "upper(regexp_replace(rut, '[^0-9Kk]', '', 'g')) AS rut_key"

UNRESOLVED_REGISTRATIONS = f"""
SELECT rut_key, count(*) AS forms, max(seq) AS seq, arg_max(reasons, form.seq) AS reasons
FROM (SELECT seq, {_RUT_KEY} FROM raw_patients) form
JOIN ({INTAKE_PATIENTS}) decision USING (seq)
ANTI JOIN (SELECT {_RUT_KEY} FROM paciente) USING (rut_key)
WHERE rut_key <> '' GROUP BY rut_key HAVING count(decision.reasons) = count(*)
"""

STORED_PATIENT_AUDIT = f"""
WITH patients AS (
    SELECT * REPLACE ({_valid_rut("rut")} AS rut), persona.id_persona IS NOT NULL AS has_person
    FROM paciente LEFT JOIN persona USING (id_persona)
),
judged AS (
    SELECT id_paciente, [
        if(rut IS NULL, 'rut', NULL),
        if(length({strip("direccion")}) > 100, 'direccion', NULL),
        if(has_person, NULL, 'no_person'),
        if(NOT has_person OR length({_valid_name("nombre")}) <= 50, NULL, 'nombre'),
        if(NOT has_person OR length({_valid_name("apellido")}) <= 50, NULL, 'apellido'),
        if(NOT has_person OR fecha_nacimiento IS NOT NULL, NULL, 'fecha_nacimiento'),
        if(NOT has_person OR length({_valid_phone("telefono")}) <= 20, NULL, 'telefono'),
        if(rut IS NOT NULL AND id_paciente > min(id_paciente) OVER (PARTITION BY upper(rut)),
           'duplicate', NULL)
    ] AS problems
    FROM patients
)
FROM (SELECT id_paciente, unnest(problems) AS problem FROM judged) WHERE problem IS NOT NULL
"""
