"""Star schema dimensions and facts, derived from the operational tables.

Invoices and treatments belong to a doctor, not to an appointment. A fact's `costo` is
therefore its doctor's entire invoice total, and summing it does not give true revenue; see
`plans.billing.revenue_reconciliation` for the size of the overstatement.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    dayofmonth,
    get,
    greatest,
    lit,
    month,
    quarter,
    when,
    year,
    zeroifnull,
)

from caremart.functions.dates import from_day_key, month_key, month_name
from caremart.functions.status import warehouse_status
from caremart.operators.constraints import find_invalid_keys
from caremart.operators.joins import (
    JoinSpec,
    existence_flag,
    is_broadcastable,
    lookup,
    lookup_by_key,
    optional,
    required,
    materialize_if_large,
)
from caremart.schemas import DIM_DOCTOR, DIM_PATIENT, FACTS, WAREHOUSE_STATUSES, Tables
from caremart.sources.scratch import Scratch

# Placeholder appointment, excluded from the initial load but included in a refresh.
SENTINEL_APPOINTMENT_ID = 0

# The only fact columns a refresh updates. Patient, doctor, record and date are left unchanged.
REFRESHED_FACT_COLUMNS = ("costo", "estado", "tratamiento_id", "motivo")


def with_person(df: DataFrame, source: Tables) -> DataFrame:
    """Join person columns to patients or doctors, dropping rows with no matching person."""
    return lookup(df, required(source["persona"], "id_persona"))


def patient_dimension(source: Tables) -> DataFrame:
    patients = with_person(source["paciente"], source)
    return patients.withColumnRenamed("id_paciente", "paciente_id").select(
        DIM_PATIENT.columns
    )


def doctor_dimension(source: Tables) -> DataFrame:
    doctors = with_person(source["doctores"], source)
    return doctors.withColumnRenamed("id_doctor", "doctor_id").select(
        DIM_DOCTOR.columns
    )


def treatment_dimension(source: Tables) -> DataFrame:
    return source["tratamientos"].select(
        col("id_tratamientos").alias("tratamiento_id"),
        "descripcion",
        "medicamentos_recetados",
    )


def date_dimension(source: Tables) -> DataFrame:
    """Build the date dimension, with one row per distinct appointment day key."""
    return with_calendar(
        source["cita"].select(col("fecha").alias("fecha_id")).distinct()
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Drop rows with a null `fecha_id` and add the date and its parts (null for invalid keys).

    The date dimension holds the same values for every fact's key, so this can replace a join.
    """
    filtered = df.filter(col("fecha_id").isNotNull())
    return filtered.withColumn("fecha", from_day_key("fecha_id")).withColumns(
        {
            "anio": year("fecha"),
            "mes": month("fecha"),
            "dia": dayofmonth("fecha"),
            "trimestre": quarter("fecha"),
            "nombre_mes": month_name("fecha"),
        }
    )


def _doctor_totals(source: Tables) -> DataFrame:
    """Aggregate invoices and treatments to one row per doctor.

    Joining both tables to the appointments before grouping would fan out to a Cartesian product
    of all three per doctor. Pre-aggregating keeps the fact build linear in its input size.
    """
    doctor_id = col("doctores_id_doctor").alias("id_doctor")
    invoices = source["facturas"].select(doctor_id, "monto")
    treatments = source["tratamientos"].select(doctor_id, "id_tratamientos")
    return (
        invoices.unionByName(treatments, allowMissingColumns=True)
        .groupBy("id_doctor")
        .agg(
            F.sum("monto").alias("invoiced"),
            count("id_tratamientos").alias("treatments"),
            F.min("id_tratamientos").alias("first_treatment"),
            F.max("id_tratamientos").alias("last_treatment"),
        )
    )


def refresh_charges(source: Tables) -> DataFrame:
    """Return each doctor's last treatment and invoice total, applied to their facts on refresh."""
    return _doctor_totals(source).select(
        "id_doctor",
        col("last_treatment").alias("tratamiento_id"),
        col("invoiced").alias("costo"),
    )


def initial_charges(source: Tables) -> DataFrame:
    """Return each doctor's first treatment and cost for the initial load.

    The cost is the invoice total multiplied by the treatment count (minimum 1).
    """
    return _doctor_totals(source).select(
        "id_doctor",
        col("first_treatment").alias("tratamiento_id"),
        (col("invoiced") * greatest("treatments", lit(1))).alias("costo"),
    )


def _map_to_warehouse_columns(appointments: DataFrame) -> DataFrame:
    renames = {
        "id_cita": "cita_id",
        "id_paciente": "paciente_id",
        "id_doctor": "doctor_id",
        "fecha": "fecha_id",
    }
    return appointments.withColumnsRenamed(renames).withColumn(
        "estado", warehouse_status("estado")
    )


def build_facts(
    appointments: DataFrame,
    records: DataFrame,
    charges: DataFrame,
    for_merge: bool = False,
) -> DataFrame:
    """Build a fact for each appointment with a match in `records`, keeping all other columns.

    `for_merge` returns the same rows but reduces shuffling if they are then joined on their key.
    """
    # Encode the status as an integer to reduce shuffle size.
    statuses = lit(list(WAREHOUSE_STATUSES))
    status_index = array_position(statuses, warehouse_status("estado")).cast("int") - 1
    appointments = appointments.withColumn("_status", status_index)
    join_specs = required(records, "id_ficha_consulta"), optional(charges, "id_doctor")
    if (
        for_merge
        and not is_broadcastable(appointments)
        and find_invalid_keys(appointments, "id_cita").isEmpty()
    ):
        joined = lookup_by_key(appointments, "id_cita", *join_specs)
    else:
        joined = lookup(appointments, *join_specs)
    facts = _map_to_warehouse_columns(joined).withColumn(
        "estado", get(statuses, "_status")
    )
    return facts.drop("_status").withColumns(
        {"ficha_id": lit(None).cast("bigint"), "costo": zeroifnull("costo")}
    )


def uncharged_facts(source: Tables) -> DataFrame:
    """Build `refresh_facts` without cost or treatment, saving a shuffle in count-only queries."""
    joined = lookup(
        source["cita"], required(source["ficha_consulta"], "id_ficha_consulta")
    )
    return _map_to_warehouse_columns(joined).select(
        "cita_id", "paciente_id", "doctor_id", "fecha_id", "estado", "motivo"
    )


def refresh_facts(source: Tables, scratch: Scratch | None = None) -> DataFrame:
    """Build refresh facts for all appointments with a consultation record; `ficha_id` is null.

    If `scratch` is given, large charges are materialized first so that Spark knows their size.
    """
    charges = (
        materialize_if_large(refresh_charges(source), scratch)
        if scratch
        else refresh_charges(source)
    )
    return build_facts(source["cita"], source["ficha_consulta"], charges).select(
        FACTS.columns
    )


def summed_facts(source: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `refresh_facts` by doctor, month and `by` without building row-level facts.

    Each row has the fact count (`facts`), total cost (`costo`), total duration (`minutes`) and
    number of visits with a duration (`timed`). Appointments are counted first and the counts
    multiplied by the doctor's invoice total, so even a heavily skewed doctor key contributes
    only a few rows per month to that join.
    """
    joined = lookup(
        source["cita"], required(source["ficha_consulta"], "id_ficha_consulta")
    )
    counts = (
        _map_to_warehouse_columns(joined)
        .groupBy("doctor_id", month_key("fecha_id").alias("fecha_id"), *by)
        .agg(
            count("*").alias("facts"),
            F.sum("duracion_min").alias("minutes"),
            count("duracion_min").alias("timed"),
        )
    )
    invoices = source["facturas"].groupBy(col("doctores_id_doctor").alias("doctor_id"))
    with_cost = counts.join(
        invoices.agg(F.sum("monto").alias("costo")), "doctor_id", "left"
    )
    return with_cost.withColumn("costo", col("facts") * zeroifnull("costo"))


def aggregate_initial_and_refresh(source: Tables, *by: Column) -> DataFrame:
    """Compute per-doctor aggregates for both the initial load and a refresh in a single pass.

    Returns one row per `doctor_id` and `by` group, with `_facts` (count), `_revenue` and
    `_treatment` columns for each of the prefixes `initial` and `refresh`.
    """
    patient_flag = existence_flag(source["paciente"], "id_paciente", "has_patient")
    records = lookup(source["ficha_consulta"], patient_flag)
    is_initial = col("has_patient") & (col("id_cita") != SENTINEL_APPOINTMENT_ID)
    initial_count = col("initial_facts")
    refresh_count = col("refresh_facts")
    invoiced = zeroifnull("invoiced")
    return (
        lookup(source["cita"], required(records, "id_ficha_consulta"))
        .groupBy("id_doctor", *by)
        .agg(
            count_if(is_initial).alias("initial_facts"),
            count("*").alias("refresh_facts"),
        )
        .join(_doctor_totals(source), "id_doctor", "left")
        .withColumnRenamed("id_doctor", "doctor_id")
        .withColumns(
            {
                "initial_revenue": initial_count
                * invoiced
                * greatest("treatments", lit(1)),
                "initial_treatment": when(initial_count > 0, col("first_treatment")),
                "refresh_revenue": refresh_count * invoiced,
                "refresh_treatment": col("last_treatment"),
            }
        )
        .drop("invoiced", "treatments", "first_treatment", "last_treatment")
    )


def initial_facts(source: Tables) -> DataFrame:
    """Build initial-load facts, only for appointments whose record references a known patient."""
    patients = source["paciente"].select("id_paciente")
    return _initial_facts(source, patients, initial_charges(source)).select(
        FACTS.columns
    )


def _initial_facts(
    source: Tables, patients: DataFrame, charges: DataFrame
) -> DataFrame:
    records = lookup(source["ficha_consulta"], required(patients, "id_paciente"))
    appointments = source["cita"].filter(col("id_cita") != SENTINEL_APPOINTMENT_ID)
    facts = build_facts(appointments, records, charges)
    return facts.withColumn("ficha_id", col("id_ficha_consulta"))


def flag_dangling(facts: DataFrame, warehouse: Tables) -> DataFrame:
    """Add a `dangling` flag for facts whose patient or doctor key is missing from its dimension.

    Date and treatment keys always resolve, since their dimensions come from the same rows.
    """
    return _with_dangling_flag(
        lookup(facts, *_dimension_flag_links(warehouse)), facts.columns
    )


def flagged_initial_facts(
    source: Tables, warehouse: Tables, scratch: Scratch | None = None
) -> DataFrame:
    """Compute `flag_dangling` of `initial_facts` with half as many fact shuffles.

    Existence flags are added to patients and doctors and reach the facts through existing joins.
    Large charges are materialized first so that Spark plans with their size, not the invoices'.
    """
    patient_flags, doctor_flags = _dimension_flags_by_source_key(warehouse)
    patients = (
        source["paciente"]
        .select("id_paciente")
        .join(patient_flags, "id_paciente", "left")
    )
    charges = materialize_if_large(
        initial_charges(source).join(doctor_flags, "id_doctor", "full"), scratch
    )
    return _with_dangling_flag(_initial_facts(source, patients, charges), FACTS.columns)


def flagged_refresh_facts(
    source: Tables, warehouse: Tables, scratch: Scratch | None = None
) -> DataFrame:
    """Compute `flag_dangling` of `refresh_facts`, joining the flags via records and charges."""
    patient_flags, doctor_flags = _dimension_flags_by_source_key(warehouse)
    records = lookup(source["ficha_consulta"], optional(patient_flags, "id_paciente"))
    charges = materialize_if_large(
        refresh_charges(source).join(doctor_flags, "id_doctor", "full"), scratch
    )
    return _with_dangling_flag(
        build_facts(source["cita"], records, charges, for_merge=True), FACTS.columns
    )


def _dimension_flags_by_source_key(warehouse: Tables) -> list[DataFrame]:
    renames = {"paciente_id": "id_paciente", "doctor_id": "id_doctor"}
    return [
        spec.table.withColumnsRenamed(renames)
        for spec in _dimension_flag_links(warehouse)
    ]


def _dimension_flag_links(warehouse: Tables) -> tuple[JoinSpec, JoinSpec]:
    return (
        existence_flag(warehouse["dim_paciente"], "paciente_id", "has_patient"),
        existence_flag(warehouse["dim_doctor"], "doctor_id", "has_doctor"),
    )


def _with_dangling_flag(facts: DataFrame, columns: list[str]) -> DataFrame:
    patient_missing = col("paciente_id").isNotNull() & col("has_patient").isNull()
    doctor_missing = col("doctor_id").isNotNull() & col("has_doctor").isNull()
    return facts.select(*columns, (patient_missing | doctor_missing).alias("dangling"))


class StarSchema(Mapping[str, DataFrame]):
    """Lazy mapping of the five warehouse tables, built with refresh logic and not persisted."""

    _PLANS: Mapping[str, Callable[[Tables], DataFrame]] = {
        "dim_paciente": patient_dimension,
        "dim_doctor": doctor_dimension,
        "dim_tratamiento": treatment_dimension,
        "dim_tiempo": date_dimension,
        "hechos_citas": refresh_facts,
    }

    def __init__(self, source: Tables, **overrides: Callable[[Tables], DataFrame]):
        """Initialize the schema. `overrides` replace the default plans, keyed by table name."""
        self._source = source
        self._plans = {**self._PLANS, **overrides}
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._built:
            self._built[table] = self._plans[table](self._source)
        return self._built[table]

    def __iter__(self) -> Iterator[str]:
        return iter(self._plans)

    def __len__(self) -> int:
        return len(self._plans)
