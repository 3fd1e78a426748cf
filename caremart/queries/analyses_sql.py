"""Brute-force DuckDB reference queries for the exact analyses."""

from caremart.queries.sql_terms import normalize, parse_day_key, strip, union_all
from caremart.queries.star_sql import FACT_INITIAL, FACT_REFRESH

_DATED_APPOINTMENTS = (
    f"(SELECT *, {parse_day_key('fecha')} AS day FROM cita WHERE day IS NOT NULL)"
)

_APPOINTMENTS_WITH_PATIENT = f"""(
    SELECT id_cita, day, estado, id_doctor, id_paciente
    FROM {_DATED_APPOINTMENTS} JOIN ficha_consulta USING (id_ficha_consulta) WHERE id_paciente IS NOT NULL
)"""

APPOINTMENT_ROLLUP = f"""
SELECT CASE grouping(anio, trimestre, mes)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       anio, trimestre, mes,
       count(*) FILTER (estado = 'agendada') AS agendada,
       count(*) FILTER (estado = 'completada') AS completada,
       count(*) FILTER (estado = 'cancelada') AS cancelada,
       count(*) FILTER (estado = 'no_asistio') AS no_asistio,
       count(DISTINCT paciente_id) AS patients
FROM (
    SELECT *, {parse_day_key("fecha_id")} AS day, year(day)::INT AS anio,
           quarter(day)::INT AS trimestre, month(day)::INT AS mes
    FROM ({FACT_REFRESH}) WHERE day IS NOT NULL
)
GROUP BY ROLLUP (anio, trimestre, mes)
"""

TOP_DOCTORS_BY_SPECIALTY = f"""
SELECT anio, especialidad,
       row_number() OVER (league ORDER BY completed DESC, doctor_id)::INT AS place,
       doctor_id, completed, completed / sum(completed) OVER league AS share
FROM (
    SELECT year(day)::INT AS anio, {normalize("especialidad")} AS especialidad,
           id_doctor AS doctor_id, count(*) AS completed
    FROM {_DATED_APPOINTMENTS} JOIN ficha_consulta USING (id_ficha_consulta) JOIN doctores USING (id_doctor)
    WHERE lower(estado) = 'atendida' GROUP BY ALL
)
WINDOW league AS (PARTITION BY anio, especialidad) QUALIFY place <= 3
"""

DOCTOR_WORKLOAD_TREND = f"""
WITH daily AS (SELECT id_doctor, day, count(*) AS booked FROM {_DATED_APPOINTMENTS} GROUP BY ALL)
SELECT id_doctor, today.day AS fecha, today.booked AS appointments,
       (sum(past.booked) FILTER (today.day - past.day < 7))::BIGINT AS last_7_days,
       (sum(past.booked) FILTER (today.day - past.day < 28))::BIGINT AS last_28_days,
       (sum(past.booked) FILTER (year(today.day) = year(past.day)))::BIGINT AS year_to_date,
       min(nullif(today.day - past.day, 0))::INT AS days_since_previous
FROM daily today JOIN daily past USING (id_doctor) WHERE past.day <= today.day
GROUP BY id_doctor, today.day, today.booked
"""

DOUBLE_BOOKINGS = f"""
SELECT id_paciente, id_doctor, day AS fecha, count(*) AS appointments,
       min(id_cita) AS first_cita, max(id_cita) AS last_cita
FROM {_APPOINTMENTS_WITH_PATIENT} WHERE id_doctor IS NOT NULL AND lower(estado) IS DISTINCT FROM 'cancelada'
GROUP BY ALL HAVING count(*) > 1
"""

CARE_EPISODES = f"""
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY id_paciente ORDER BY day) AS gap
    FROM {_APPOINTMENTS_WITH_PATIENT} WHERE lower(estado) = 'atendida'
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 30) OVER (PARTITION BY id_paciente ORDER BY day) AS episode
    FROM gaps
)
SELECT id_paciente, episode::INT AS episode, min(day) AS first_day, max(day) AS last_day,
       count(*) AS visits, count(DISTINCT id_doctor) AS doctors
FROM numbered GROUP BY ALL
"""

PATIENT_COHORT_RETENTION = f"""
WITH visits AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY id_paciente))::DATE AS cohort
    FROM {_APPOINTMENTS_WITH_PATIENT} WHERE lower(estado) = 'atendida'
),
sizes AS (SELECT cohort, count(DISTINCT id_paciente) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort, date_diff('month', cohort, day)::INT AS months_since,
       count(DISTINCT id_paciente) AS patients, cohort_size, patients / cohort_size AS retention
FROM visits JOIN sizes USING (cohort) GROUP BY cohort, months_since, cohort_size
"""

_RANK_ITERATIONS = ", ".join(f"""rank_{n + 1} AS MATERIALIZED (
        SELECT id_doctor, moves_in, moves_out, 0.15 / doctors + 0.85 * (coalesce(received, 0)
            + (SELECT coalesce(sum(score), 0) FROM rank_{n} WHERE moves_out = 0) / doctors) AS score
        FROM degrees LEFT JOIN (
            SELECT target, sum(score / moves_out) AS received
            FROM moves JOIN rank_{n} ON source = id_doctor GROUP BY target
        ) ON target = id_doctor
    )""" for n in range(20))

DOCTOR_REFERRAL_RANK = f"""
WITH moves AS MATERIALIZED (
    SELECT lag(id_doctor) OVER (PARTITION BY id_paciente ORDER BY day, id_cita) AS source,
           id_doctor AS target
    FROM {_APPOINTMENTS_WITH_PATIENT} SEMI JOIN doctores USING (id_doctor) QUALIFY source <> target
),
degrees AS MATERIALIZED (
    SELECT id_doctor, count(*) OVER () AS doctors,
           (SELECT count(*) FROM moves WHERE target = id_doctor) AS moves_in,
           (SELECT count(*) FROM moves WHERE source = id_doctor) AS moves_out
    FROM doctores
),
rank_0 AS (SELECT *, 1 / doctors AS score FROM degrees), {_RANK_ITERATIONS}
FROM rank_20
"""

REVENUE_RECONCILIATION = f"""
SELECT year({parse_day_key("day_key")})::INT AS anio, month({parse_day_key("day_key")})::INT AS mes,
       coalesce(sum(monto), 0)::BIGINT AS invoiced, sum(refreshed)::BIGINT AS refresh_revenue,
       sum(loaded)::BIGINT AS initial_revenue,
       refresh_revenue / nullif(invoiced, 0) AS overstatement
FROM (
    SELECT fecha_emision AS day_key, monto, 0 AS refreshed, 0 AS loaded FROM facturas
    UNION ALL SELECT fecha_id, 0, costo, 0 FROM ({FACT_REFRESH})
    UNION ALL SELECT fecha_id, 0, 0, costo FROM ({FACT_INITIAL})
)
GROUP BY anio, mes
"""

INVOICE_APPOINTMENT_MATCH = f"""
SELECT id_factura, monto, id_cita, (issued - day)::INT AS lag_days
FROM (SELECT *, {parse_day_key("fecha_emision")} AS issued FROM facturas)
LEFT JOIN (FROM {_DATED_APPOINTMENTS} WHERE lower(estado) = 'atendida')
    ON id_doctor = doctores_id_doctor AND day <= issued AND day >= issued - 30
QUALIFY row_number() OVER (PARTITION BY id_factura ORDER BY day DESC, id_cita DESC) = 1
"""

INVOICE_AGING = f"""
SELECT doctores_id_doctor AS doctor_id, count(*) AS invoices,
       coalesce(sum(monto) FILTER (age BETWEEN 0 AND 30), 0)::BIGINT AS days_0_30,
       coalesce(sum(monto) FILTER (age BETWEEN 31 AND 60), 0)::BIGINT AS days_31_60,
       coalesce(sum(monto) FILTER (age BETWEEN 61 AND 90), 0)::BIGINT AS days_61_90,
       coalesce(sum(monto) FILTER (age > 90), 0)::BIGINT AS days_over_90,
       coalesce(sum(monto) FILTER (age IS NULL OR age < 0), 0)::BIGINT AS unaged
FROM (SELECT *, DATE '2024-12-31' - {parse_day_key("fecha_emision")} AS age FROM facturas)
WHERE lower({strip("estado")}) = 'pendiente' GROUP BY ALL
"""

EXPIRED_MEDICATIONS = f"""
SELECT id_medicamento, nombre_medicamento, id_paciente, id_cita, id_doctor,
       (day - {parse_day_key("fecha_caducidad")})::INT AS days_expired
FROM (
    FROM {_DATED_APPOINTMENTS}
    QUALIFY row_number() OVER (PARTITION BY id_ficha_consulta ORDER BY day, id_cita) = 1
)
JOIN ficha_consulta USING (id_ficha_consulta)
JOIN medicamentos ON ficha_consulta_id_ficha_consulta = id_ficha_consulta
WHERE days_expired > 0
"""

_ITEMSET_CTES = ", ".join(f"""sets_{size} AS (
        SELECT basket, medicines || '|' || items.name AS medicines, items.name
        FROM sets_{size - 1} smaller JOIN items USING (basket) WHERE items.name > smaller.name
    )""" for size in (2, 3, 4))

_ITEMSET_COUNTS = union_all(
    f"SELECT medicines, {size} AS set_size, count(*) AS records FROM sets_{size} GROUP BY medicines"
    for size in (2, 3, 4)
)

FREQUENT_MEDICATION_SETS = f"""
WITH items AS (
    SELECT DISTINCT ficha_consulta_id_ficha_consulta AS basket,
           {normalize("nombre_medicamento")} AS name
    FROM medicamentos WHERE basket IS NOT NULL AND name <> ''
),
sets_1 AS (SELECT basket, name AS medicines, name FROM items), {_ITEMSET_CTES}
SELECT *, records / (SELECT count(DISTINCT basket) FROM items) AS support
FROM ({_ITEMSET_COUNTS})
WHERE records >= 3 AND records * 1000 >= (SELECT count(DISTINCT basket) FROM items)
"""

# DuckDB computes edit distance in bytes, so each pair's characters are first mapped to single bytes.
DUPLICATE_PATIENT_CANDIDATES = f"""
WITH named AS (
    SELECT id_paciente, fecha_nacimiento,
           nullif({normalize("nombre")}, '') || ' ' || nullif({normalize("apellido")}, '') AS name
    FROM paciente JOIN persona USING (id_persona) WHERE fecha_nacimiento <> DATE '1900-01-01'
),
pairs AS (
    SELECT a.id_paciente AS paciente_a, b.id_paciente AS paciente_b, a.name AS name_a,
           b.name AS name_b,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS alphabet
    FROM named a JOIN named b USING (fecha_nacimiento) WHERE a.id_paciente < b.id_paciente
)
SELECT paciente_a, paciente_b,
       levenshtein(translate(name_a, alphabet, codes), translate(name_b, alphabet, codes))::INT
           AS distance
FROM (SELECT *, (SELECT string_agg(chr(n::INT), '') FROM range(1, 128) t(n)) AS codes FROM pairs)
WHERE distance <= 2
"""

PATIENT_IDENTITY_CLUSTERS = """
WITH RECURSIVE traits AS (
    SELECT id_paciente, id_persona, fecha_nacimiento,
           upper(regexp_replace(rut, '[^0-9Kk]', '', 'g')) AS rut,
           right(regexp_replace(telefono, '[^0-9]', '', 'g'), 9) AS phone
    FROM paciente LEFT JOIN persona USING (id_persona)
),
links(here, there) AS (
    SELECT a.id_paciente, b.id_paciente FROM traits a JOIN traits b USING (id_persona)
    UNION
    SELECT a.id_paciente, b.id_paciente FROM traits a JOIN traits b USING (rut)
    WHERE length(rut) >= 8
    UNION
    SELECT a.id_paciente, b.id_paciente FROM traits a JOIN traits b USING (phone, fecha_nacimiento)
    WHERE length(phone) = 9 AND phone <> '900000000'
),
reach(id_paciente, here) AS (
    SELECT id_paciente, id_paciente FROM paciente
    UNION
    SELECT id_paciente, there FROM reach JOIN links USING (here)
)
SELECT id_paciente, min(here) AS master_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""
