"""DuckDB SQL queries for the star schema and its reports."""

from caremart.queries.sql_terms import fold, parse_day_key, warehouse_status

DIM_PATIENT = """
SELECT id_paciente AS paciente_id, rut, nombre, apellido, direccion, fecha_nacimiento, telefono
FROM paciente JOIN persona USING (id_persona)
"""

DIM_DOCTOR = """
SELECT id_doctor AS doctor_id, nombre, apellido, especialidad
FROM doctores JOIN persona USING (id_persona)
"""

DIM_TREATMENT = """
SELECT id_tratamientos AS tratamiento_id, descripcion, medicamentos_recetados FROM tratamientos
"""

DIM_DATE = f"""
SELECT fecha_id, {parse_day_key("fecha_id")} AS fecha, year(fecha)::INT AS anio,
       month(fecha)::INT AS mes, day(fecha)::INT AS dia, quarter(fecha)::INT AS trimestre,
       monthname(fecha) AS nombre_mes
FROM (SELECT DISTINCT fecha AS fecha_id FROM cita WHERE fecha IS NOT NULL)
"""

_DOCTOR_FILTER = "WHERE doctores_id_doctor = cita.id_doctor"
_DOCTOR_INVOICE_TOTAL = (
    f"(SELECT coalesce(sum(monto), 0) FROM facturas {_DOCTOR_FILTER})"
)

FACT_REFRESH = f"""
SELECT id_cita AS cita_id, id_paciente AS paciente_id, id_doctor AS doctor_id,
       NULL::BIGINT AS ficha_id, fecha AS fecha_id,
       (SELECT max(id_tratamientos) FROM tratamientos {_DOCTOR_FILTER}) AS tratamiento_id,
       {_DOCTOR_INVOICE_TOTAL}::BIGINT AS costo, {warehouse_status("cita.estado")} AS estado, motivo
FROM cita JOIN ficha_consulta USING (id_ficha_consulta)
"""

FACT_INITIAL = f"""
SELECT id_cita AS cita_id, id_paciente AS paciente_id, id_doctor AS doctor_id,
       id_ficha_consulta AS ficha_id, fecha AS fecha_id,
       (SELECT min(id_tratamientos) FROM tratamientos {_DOCTOR_FILTER}) AS tratamiento_id,
       ({_DOCTOR_INVOICE_TOTAL} * greatest(1, (SELECT count(*) FROM tratamientos {_DOCTOR_FILTER})))::BIGINT
           AS costo,
       {warehouse_status("cita.estado")} AS estado, motivo
FROM cita JOIN ficha_consulta USING (id_ficha_consulta) SEMI JOIN paciente USING (id_paciente)
WHERE id_cita <> 0
"""

APPOINTMENTS_BY_STATUS = (
    f"SELECT estado, count(*) AS cantidad FROM ({FACT_REFRESH}) GROUP BY ALL"
)

APPOINTMENTS_BY_DOCTOR = f"""
SELECT nombre, apellido, count(*) AS total_citas
FROM ({FACT_REFRESH}) JOIN ({DIM_DOCTOR}) USING (doctor_id)
GROUP BY doctor_id, nombre, apellido
"""

MONTHLY_REVENUE = f"""
SELECT anio, mes, sum(costo)::BIGINT AS ingresos
FROM ({FACT_REFRESH}) JOIN ({DIM_DATE}) USING (fecha_id)
GROUP BY ALL ORDER BY ALL NULLS FIRST
"""

_FACTS_WITH_DIMENSIONS = f"""
({FACT_REFRESH}) JOIN ({DIM_DATE}) USING (fecha_id) JOIN ({DIM_DOCTOR}) doctor USING (doctor_id)
"""

APPOINTMENT_SUMMARY = f"""
SELECT nombre_mes, min(nombre) AS doctor, min(especialidad) AS especialidad,
       count(*) AS total_citas
FROM {_FACTS_WITH_DIMENSIONS}
GROUP BY nombre_mes, {fold("nombre")}, {fold("doctor.especialidad")}
"""

MEDICAL_EFFICIENCY = f"""
SELECT anio, nombre_mes, min(especialidad) AS especialidad, estado, count(*) AS total_citas,
       sum(costo)::BIGINT AS ingresos_generados,
       CASE WHEN sum(costo) <> 0 THEN if(estado = 'completada', 100, 0) END::DOUBLE
           AS porcentaje_efectividad,
       sign(sum(minutes)) * ((abs(sum(minutes)) * 20000 + count(minutes))
           // nullif(2 * count(minutes), 0)) / 10000 AS duracion_promedio_min
FROM {_FACTS_WITH_DIMENSIONS}
JOIN (SELECT id_cita AS cita_id, duracion_min AS minutes FROM cita) USING (cita_id)
GROUP BY anio, mes, nombre_mes, {fold("doctor.especialidad")}, estado
ORDER BY anio NULLS FIRST, mes, {fold("doctor.especialidad")} NULLS FIRST,
         list_position(['agendada', 'completada', 'cancelada', 'no_asistio'], estado)
"""

APPOINTMENT_DETAILS = f"""
FROM (
    SELECT cita_id, patient.nombre || ' ' || patient.apellido, rut,
           doctor.nombre || ' ' || doctor.apellido, especialidad, fecha, costo, estado, motivo,
           descripcion
    FROM {_FACTS_WITH_DIMENSIONS}
    JOIN ({DIM_PATIENT}) patient USING (paciente_id)
    LEFT JOIN ({DIM_TREATMENT}) USING (tratamiento_id)
) page("ID Cita", "Paciente", "RUT Paciente", "Doctor", "Especialidad", "Fecha Cita", "Costo",
       "Estado", "Motivo", "Tratamiento")
ORDER BY "Fecha Cita" DESC NULLS LAST, "ID Cita" LIMIT 1000
"""

PATIENT_DIMENSION_LISTING = f"""
FROM (
    SELECT paciente_id, rut, nombre, apellido, fecha_nacimiento, direccion, telefono
    FROM ({DIM_PATIENT})
) listing("ID Paciente", "RUT", "Nombre", "Apellido", "Fecha de Nacimiento", "Dirección",
          "Teléfono")
"""
