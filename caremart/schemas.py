"""Table schemas: column types, primary keys, foreign keys and constraints.

Parquet does not enforce these, so the readers, merges and data quality checks apply them
instead. Table and column names follow the clinic's source system and are in Spanish.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Tables = Mapping[str, DataFrame]

# Allowed statuses for booking forms and for the warehouse, the latter in report order.
BOOKING_STATUSES = ("atendida", "pendiente", "cancelada", "no_asistio")
WAREHOUSE_STATUSES = ("agendada", "completada", "cancelada", "no_asistio")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    type: DataType
    max_length: int | None = None
    is_day_key: bool = False
    parent: str | None = None
    required: bool = False
    domain: tuple[str, ...] | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _table(name: str, *fields: Field) -> TableSpec:
    return TableSpec(name, fields)


def _id(name: str, parent: str | None = None, required: bool = False) -> Field:
    return Field(name, LongType(), parent=parent, required=required)


def _int(name: str) -> Field:
    return Field(name, IntegerType())


def _text(name: str, max_length: int | None = None) -> Field:
    return Field(name, StringType(), max_length=max_length)


def _day_key(name: str) -> Field:
    return Field(name, IntegerType(), is_day_key=True)


# Operational tables

PERSONS = _table(
    "persona",
    _id("id_persona"),
    _text("nombre", 50),
    _text("apellido", 50),
    Field("fecha_nacimiento", DateType()),
    _text("telefono", 20),
)
DOCTORS = _table(
    "doctores",
    _id("id_doctor"),
    _text("especialidad", 90),
    _id("id_persona", "persona"),
)
PATIENTS = _table(
    "paciente",
    _id("id_paciente"),
    _text("rut", 12),
    _text("direccion", 100),
    _id("id_cita", "cita"),
    _id("id_persona", "persona"),
)
RECORDS = _table(
    "ficha_consulta",
    _id("id_ficha_consulta"),
    _text("nombre", 20),
    _text("apellido", 30),
    _text("medicamento", 100),
    _day_key("fecha_nacimiento"),
    _int("telefono"),
    _id("id_paciente", "paciente"),
)
APPOINTMENTS = _table(
    "cita",
    _id("id_cita"),
    _day_key("fecha"),
    _text("motivo", 250),
    _text("estado", 100),
    _id("id_doctor", "doctores"),
    _id("id_ficha_consulta", "ficha_consulta"),
    _int("duracion_min"),
)
INVOICES = _table(
    "facturas",
    _id("id_factura"),
    Field("monto", LongType()),
    _day_key("fecha_emision"),
    _text("estado", 200),
    _id("doctores_id_doctor", "doctores"),
)
TREATMENTS = _table(
    "tratamientos",
    _id("id_tratamientos"),
    _text("descripcion", 250),
    _text("medicamentos_recetados", 80),
    _id("doctores_id_doctor", "doctores"),
)
DOSAGES = _table(
    "tratamiento_medicamento",
    _id("id"),
    _text("dosis_indica", 70),
    _text("frecuencia", 80),
    _id("tratamientos_id_tratamientos", "tratamientos"),
)
MEDICINES = _table(
    "medicamentos",
    _id("id_medicamento"),
    _text("nombre_medicamento", 70),
    _day_key("fecha_caducidad"),
    _day_key("fecha_elaboracion"),
    _id("ficha_consulta_id_ficha_consulta", "ficha_consulta"),
    _id("tratamiento_medicamento_id", "tratamiento_medicamento"),
)
OPERATIONAL_TABLES = (
    PERSONS,
    DOCTORS,
    PATIENTS,
    RECORDS,
    APPOINTMENTS,
    INVOICES,
    TREATMENTS,
    DOSAGES,
    MEDICINES,
)

# Part of the operational database, though no job loads it.
OPERATIONAL_FACTS = _table(
    "hechos_citas",
    _id("cita_id"),
    _id("paciente_id", "paciente", required=True),
    _id("doctor_id", "doctores", required=True),
    Field("fecha_id", IntegerType(), parent="cita", required=True),
    _id("ficha_id", "ficha_consulta"),
    _id("tratamiento_id", "tratamientos"),
    _int("duracion_min"),
    Field("costo", DecimalType(10, 2)),
    Field("estado", StringType(), domain=WAREHOUSE_STATUSES),
    _text("motivo", 255),
)

# Warehouse tables

DIM_PATIENT = _table(
    "dim_paciente",
    _id("paciente_id"),
    _text("rut", 20),
    _text("nombre", 50),
    _text("apellido", 50),
    _text("direccion", 100),
    Field("fecha_nacimiento", DateType()),
    _text("telefono", 20),
)
DIM_DOCTOR = _table(
    "dim_doctor",
    _id("doctor_id"),
    _text("nombre", 50),
    _text("apellido", 50),
    _text("especialidad", 100),
)
DIM_TREATMENT = _table(
    "dim_tratamiento",
    _id("tratamiento_id"),
    _text("descripcion", 250),
    _text("medicamentos_recetados", 100),
)
DIM_DATE = _table(
    "dim_tiempo",
    _int("fecha_id"),
    Field("fecha", DateType()),
    _int("anio"),
    _int("mes"),
    _int("dia"),
    _int("trimestre"),
    _text("nombre_mes", 20),
)
FACTS = _table(
    "hechos_citas",
    _id("cita_id"),
    _id("paciente_id", "dim_paciente"),
    _id("doctor_id", "dim_doctor"),
    _id("ficha_id"),
    Field("fecha_id", IntegerType(), parent="dim_tiempo"),
    _id("tratamiento_id", "dim_tratamiento"),
    Field("costo", LongType()),
    Field("estado", StringType(), domain=WAREHOUSE_STATUSES),
    _text("motivo", 255),
)
DIMENSIONS = (DIM_PATIENT, DIM_DOCTOR, DIM_TREATMENT, DIM_DATE)
WAREHOUSE_TABLES = (*DIMENSIONS, FACTS)

# Incoming data: raw forms, numbered in arrival order, and the CDC log

PATIENT_FORMS = _table(
    "raw_patients",
    _id("seq"),
    *map(
        _text,
        ("rut", "nombre", "apellido", "fecha_nacimiento", "telefono", "direccion"),
    ),
    Field("ingresado_en", TimestampType()),
)
APPOINTMENT_FORMS = _table(
    "raw_appointments",
    _id("seq"),
    *map(_text, ("id_cita", "id_paciente", "id_doctor", "fecha", "estado", "motivo")),
    Field("ingresado_en", TimestampType()),
)

# Each change contains the full new row, so the log has every column of the tracked tables.
CDC_TABLES = (APPOINTMENTS, PERSONS, PATIENTS, DOCTORS, INVOICES, TREATMENTS)
CHANGES = _table(
    "cambios",
    _id("cambio_id"),
    Field("ocurrido_en", TimestampType()),
    _text("tabla"),
    _text("operacion"),
    *dict.fromkeys(
        Field(field.name, field.type) for spec in CDC_TABLES for field in spec.fields
    ),
)

EXPORTED_TABLES = (*OPERATIONAL_TABLES, PATIENT_FORMS, APPOINTMENT_FORMS, CHANGES)
