"""DuckDB SQL queries for the operational listings."""

PATIENT_DIRECTORY = """
SELECT id_paciente, nombre, apellido, rut, direccion, telefono
FROM paciente JOIN persona USING (id_persona)
"""

PATIENT_PROFILES = """
SELECT id_paciente, nombre, apellido, fecha_nacimiento, direccion, telefono, rut
FROM paciente JOIN persona USING (id_persona)
"""

_PATIENTS = """
SELECT id_cita, nombre AS nombre_paciente, apellido AS apellido_paciente
FROM paciente JOIN persona USING (id_persona)
"""

_DOCTORS = """
SELECT id_doctor, especialidad, nombre AS nombre_doctor
FROM doctores JOIN persona USING (id_persona)
"""

_DISPENSED = """
SELECT * FROM medicamentos, ficha_consulta, tratamiento_medicamento
WHERE ficha_consulta_id_ficha_consulta = id_ficha_consulta AND tratamiento_medicamento_id = id
"""

PATIENT_APPOINTMENTS = f"""
SELECT nombre_paciente, apellido_paciente, fecha AS fecha_cita, motivo,
       especialidad AS especialidad_doctor, nombre_doctor
FROM cita JOIN ({_PATIENTS}) USING (id_cita) JOIN ({_DOCTORS}) USING (id_doctor)
"""

CONSULTATION_MEDICATIONS = f"""
SELECT nombre AS nombre_paciente, medicamento, nombre_medicamento, dosis_indica, frecuencia
FROM ({_DISPENSED})
"""

DOCTOR_INVOICES_TREATMENTS = f"""
SELECT nombre_doctor, especialidad, monto AS monto_factura, descripcion AS tratamiento
FROM facturas JOIN tratamientos USING (doctores_id_doctor)
JOIN ({_DOCTORS}) ON id_doctor = doctores_id_doctor
"""

PATIENT_TREATMENTS = f"""
SELECT nombre_paciente, descripcion AS tratamiento, nombre_medicamento
FROM cita JOIN ({_PATIENTS}) USING (id_cita) JOIN ({_DISPENSED}) USING (id_ficha_consulta)
JOIN tratamientos ON id_tratamientos = tratamientos_id_tratamientos
"""

SENTINEL_APPOINTMENTS = "FROM cita WHERE id_cita = 0"
