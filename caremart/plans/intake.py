"""Validate registration and booking forms.

A batch is validated as if its forms were processed sequentially in `seq` order: rejected
forms reserve no keys, the first valid form for each new key is accepted, and accepted forms
receive consecutive surrogate keys.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    lower,
    max_by,
    split,
    struct,
    upper,
    when,
)

from caremart.functions import fields
from caremart.functions.dates import display_date, to_day_key, utc_date
from caremart.functions.text import empty_to_null, strip
from caremart.operators.frames import union_all
from caremart.operators.joins import (
    existence_flag,
    lookup,
    prefilter_by_keys,
    optional,
    materialize_if_large,
)
from caremart.operators.sequences import highest_key, number_rows
from caremart.schemas import APPOINTMENTS, BOOKING_STATUSES, PATIENTS, PERSONS, Tables
from caremart.sources.scratch import Scratch

DUPLICATE = "duplicate"
ACCEPTED = "accepted"

# The fields of each form, in the order their validation failures are reported.
PERSON_FIELDS = ("nombre", "apellido", "fecha_nacimiento", "telefono")
PATIENT_FIELDS = ("rut", *PERSON_FIELDS, "direccion")
ID_FIELDS = ("id_cita", "id_paciente", "id_doctor")
APPOINTMENT_FIELDS = (*ID_FIELDS, "fecha", "estado", "motivo")

_MAX_LENGTH = {
    field.name: field.max_length
    for spec in (PERSONS, PATIENTS, APPOINTMENTS)
    for field in spec.fields
    if field.max_length
}
_NULLABLE_FIELDS = ("direccion", "motivo")


def _strip_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: strip(name) for name in columns})


def validate_ruts(forms: DataFrame) -> DataFrame:
    """Classify each RUT as 'missing', 'format' (malformed), 'check' (bad check digit) or 'ok'."""
    rut = col("rut")
    expected = col("expected_check")
    status = (
        when(empty_to_null(rut).isNull(), "missing")
        .when(expected.isNull(), "format")
        .when(upper(rut).endswith(expected), "ok")
        .otherwise("check")
    )
    return (
        _strip_columns(forms, "rut")
        .select("seq", "rut", fields.rut_check_character(rut).alias("expected_check"))
        .withColumn("verdict", status)
    )


def _clean_patient_text(df: DataFrame) -> DataFrame:
    return _strip_columns(
        df, "rut", "nombre", "apellido", "telefono", "direccion"
    ).withColumns(
        {
            "rut": fields.valid_rut(col("rut")),
            "nombre": fields.valid_name(col("nombre")),
            "apellido": fields.valid_name(col("apellido")),
            "telefono": fields.valid_phone(col("telefono")),
        }
    )


def clean_patient_forms(forms: DataFrame) -> DataFrame:
    """Clean each field and set invalid values to null. Only the date of birth is not stripped."""
    birth_date = fields.valid_date(col("fecha_nacimiento"))
    return _clean_patient_text(forms).withColumn("fecha_nacimiento", birth_date)


def clean_appointment_forms(forms: DataFrame) -> DataFrame:
    """Clean each field (null if invalid) and convert the date to a day key and `fecha_mostrada`."""
    status = lower("estado")
    cleaned = _strip_columns(forms, *APPOINTMENT_FIELDS).withColumns(
        {
            **{name: fields.valid_id(col(name)) for name in ID_FIELDS},
            "fecha": fields.valid_booking_date(col("fecha")),
            "estado": when(status.isin(*BOOKING_STATUSES), status),
        }
    )
    return cleaned.withColumns(
        {"fecha": to_day_key("fecha"), "fecha_mostrada": display_date("fecha")}
    )


def _field_error(name: str) -> Column:
    """Return the field name if its cleaned value is too long or required but null, else null."""
    is_invalid = lit(False) if name in _NULLABLE_FIELDS else col(name).isNull()
    if name in _MAX_LENGTH:
        is_invalid |= length(name) > _MAX_LENGTH[name]
    return when(is_invalid, name)


def _validate_patient_forms(
    forms: DataFrame, source: Tables, scratch: Scratch | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned forms with comma-separated `failures`, and the accepted `seq` values."""
    failures = concat_ws(",", *map(_field_error, PATIENT_FIELDS))
    validated = materialize_if_large(
        clean_patient_forms(forms).withColumn("failures", failures), scratch
    )
    existing_keys = source["paciente"].select(upper("rut").alias("claim"))
    return validated, _first_valid_per_new_key(validated, upper("rut"), existing_keys)


def _validate_appointment_forms(
    forms: DataFrame, source: Tables, scratch: Scratch | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate booking forms, returning the same structure as `_validate_patient_forms`.

    An unknown patient or doctor is reported at that field's position in `failures`.
    """
    failures = {name: _field_error(name) for name in APPOINTMENT_FIELDS}
    for name, entity in (("id_paciente", "patient"), ("id_doctor", "doctor")):
        failures[name] = failures[name].when(
            col(f"has_{entity}").isNull(), f"unknown_{entity}"
        )
    validated = lookup(
        clean_appointment_forms(forms),
        existence_flag(source["paciente"], "id_paciente", "has_patient"),
        existence_flag(source["doctores"], "id_doctor", "has_doctor"),
    ).withColumn("failures", concat_ws(",", *failures.values()))
    validated = materialize_if_large(validated, scratch)
    existing_keys = source["cita"].select(col("id_cita").alias("claim"))
    return validated, _first_valid_per_new_key(validated, col("id_cita"), existing_keys)


def _first_valid_per_new_key(
    validated: DataFrame, key: Column, existing_keys: DataFrame
) -> DataFrame:
    """Return the `seq` of the first valid form for each key not in `existing_keys`.

    To avoid skew, partial aggregation reduces a hot key to one row per task before the
    shuffle, and the result is joined back on `seq`, which is unique.
    """
    first_valid_seq = F.min(when(col("failures") == "", col("seq")))
    first_per_key = validated.groupBy(key.alias("claim")).agg(
        first_valid_seq.alias("seq")
    )
    existing_keys = prefilter_by_keys(existing_keys, first_per_key, "claim").distinct()
    return (
        first_per_key.dropna(subset="seq")
        .join(existing_keys, "claim", "left_anti")
        .select("seq")
    )


def _with_reject_reasons(validated: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add `reasons`, null for accepted forms. Valid forms that were not accepted are duplicates."""
    joined = validated.join(
        accepted.withColumn("is_accepted", lit(True)), "seq", "left"
    )
    reasons = coalesce(empty_to_null(col("failures")), lit(DUPLICATE))
    return joined.withColumn("reasons", when(col("is_accepted").isNull(), reasons))


def _with_raw_form(forms: DataFrame) -> DataFrame:
    return forms.withColumn("typed", struct(*forms.columns))


def _build_decisions(
    validated: DataFrame,
    accepted: DataFrame,
    values: Mapping[str, Column],
    scratch: Scratch,
) -> DataFrame:
    decisions = _with_reject_reasons(
        validated, number_rows(materialize_if_large(accepted, scratch), "seq", "place")
    )
    is_accepted = col("reasons").isNull()
    return decisions.select(
        "seq",
        "reasons",
        *(when(is_accepted, value).alias(name) for name, value in values.items()),
        when(~is_accepted, col("typed")).alias("typed"),
    )


def build_patient_decisions(
    forms: DataFrame, source: Tables, scratch: Scratch
) -> DataFrame:
    """Return one accept/reject decision per registration form.

    Accepted rows contain the new keys and cleaned values; rejected rows contain `reasons`
    and the raw form in `typed`. RUT deduplication ignores the case of the K check character.
    """
    values = {
        "id_persona": highest_key(source["persona"], "id_persona") + col("place"),
        "id_paciente": highest_key(source["paciente"], "id_paciente") + col("place"),
        **{name: col(name) for name in PATIENT_FIELDS},
    }
    return _build_decisions(
        *_validate_patient_forms(_with_raw_form(forms), source, scratch),
        values,
        scratch,
    )


def build_appointment_decisions(
    forms: DataFrame, source: Tables, scratch: Scratch
) -> DataFrame:
    """Return one decision per booking form, structured as in `build_patient_decisions`.

    The appointment key comes from the form; the consultation record key is generated.
    """
    new_record_id = highest_key(source["ficha_consulta"], "id_ficha_consulta") + col(
        "place"
    )
    values = {
        "id_cita": col("id_cita"),
        "id_ficha_consulta": new_record_id,
        **{name: col(name) for name in APPOINTMENT_FIELDS},
    }
    return _build_decisions(
        *_validate_appointment_forms(_with_raw_form(forms), source, scratch),
        values,
        scratch,
    )


def daily_outcomes(
    patient_forms: DataFrame, appointment_forms: DataFrame, source: Tables
) -> DataFrame:
    """Compute the count and share of each outcome by form type and UTC day.

    A form with several reasons counts under each, so a day's shares can sum to more than 1.
    """
    results_by_type = {
        "patient": _with_reject_reasons(
            *_validate_patient_forms(patient_forms, source)
        ),
        "appointment": _with_reject_reasons(
            *_validate_appointment_forms(appointment_forms, source)
        ),
    }
    entry_date = utc_date("ingresado_en").alias("typed_on")
    reason_counts = (
        union_all(
            forms.select(lit(form_type).alias("form"), entry_date, "reasons")
            for form_type, forms in results_by_type.items()
        )
        .groupBy("form", "typed_on", "reasons")
        .count()
        .withColumn(
            "all_forms", F.sum("count").over(Window.partitionBy("form", "typed_on"))
        )
    )
    outcomes = split(coalesce("reasons", lit(ACCEPTED)), ",")
    return (
        reason_counts.withColumn("outcome", explode(outcomes))
        .groupBy("form", "typed_on", "outcome")
        .agg(
            F.sum("count").alias("forms"),
            (F.sum("count") / F.max("all_forms")).alias("share"),
        )
    )


def unresolved_registrations(rejects: DataFrame, source: Tables) -> DataFrame:
    """Return RUTs that have rejected forms and no registered patient.

    RUTs are matched on their digits only, so a corrected resubmission resolves earlier rejects.
    Each row has the number of rejected `forms`, and the `seq` and `reasons` of the latest one.
    """
    key = empty_to_null(fields.rut_key("rut")).alias("rut_key")
    attempts = rejects.groupBy(key).agg(
        count("*").alias("forms"),
        F.max("seq").alias("seq"),
        max_by("reasons", "seq").alias("reasons"),
    )
    registered = source["paciente"].select(key).distinct()
    return attempts.dropna().join(registered, "rut_key", "left_anti")


def audit_stored_patients(source: Tables) -> DataFrame:
    """Return one row per stored patient and failed intake check. Loads do not validate data."""
    persons = source["persona"].withColumn("has_person", lit(True))
    patients = _clean_patient_text(
        lookup(source["paciente"], optional(persons, "id_persona"))
    )
    failures = array(
        _field_error("rut"),
        _field_error("direccion"),
        *(when(col("has_person"), _field_error(name)) for name in PERSON_FIELDS),
        when(col("has_person").isNull(), "no_person"),
    )
    first_per_rut = (
        source["paciente"]
        .groupBy(upper(strip("rut")))
        .agg(F.min("id_paciente").alias("id_paciente"), lit(True).alias("is_first"))
    )
    duplicate_error = when(col("rut").isNotNull() & col("is_first").isNull(), DUPLICATE)
    return (
        patients.select("id_paciente", "rut", failures.alias("failures"))
        .join(first_per_rut, "id_paciente", "left")
        .select(
            "id_paciente",
            explode(array_append("failures", duplicate_error)).alias("problem"),
        )
        .dropna()
    )
