"""Clinic, doctor and patient activity metrics over time.

Time-based windows run over rows pre-aggregated by day or month, so partition size is bounded
by the date range, regardless of how many appointments a patient or doctor has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    grouping,
    lag,
    month,
    months_between,
    quarter,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from caremart.functions.status import ATTENDED, CANCELLED, status_is, warehouse_status
from caremart.operators.frames import total
from caremart.operators.joins import lookup, required, materialize_if_large
from caremart.plans.visits import (
    attended_visits,
    filter_valid_dates,
    record_patient_link,
    record_patients,
    normalized_specialties,
)
from caremart.schemas import WAREHOUSE_STATUSES, Tables


def appointment_rollup(source: Tables) -> DataFrame:
    """Count facts by status and exact distinct patients per month, quarter, year and overall."""
    facts = lookup(
        filter_valid_dates(source["cita"]),
        required(record_patients(source), "id_ficha_consulta"),
    )
    per_patient = (
        facts.withColumn("estado", warehouse_status("estado"))
        .groupBy(
            year("day").alias("anio"),
            quarter("day").alias("trimestre"),
            month("day").alias("mes"),
            "id_paciente",
        )
        .agg(
            *(
                count_if(col("estado") == status).alias(status)
                for status in WAREHOUSE_STATUSES
            )
        )
    )
    # A rollup of empty input has no grand total, so add an all-null row to guarantee one.
    placeholder_row = source["cita"].sparkSession.range(1, numPartitions=1).select()
    grain = (
        when(grouping("anio") == 1, "all")
        .when(grouping("trimestre") == 1, "year")
        .when(grouping("mes") == 1, "quarter")
        .otherwise("month")
    )
    return (
        per_patient.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("anio", "trimestre", "mes")
        .agg(
            grain.alias("grain"),
            *(total(status).alias(status) for status in WAREHOUSE_STATUSES),
            count_distinct("id_paciente").alias("patients"),
        )
        .filter((col("grain") == "all") | col("anio").isNotNull())
        .select("grain", "anio", "trimestre", "mes", *WAREHOUSE_STATUSES, "patients")
    )


def top_doctors(source: Tables, top_n: int = 3) -> DataFrame:
    """Return the top doctors by completed facts per year and specialty, with their share."""
    records = source["ficha_consulta"].select("id_ficha_consulta")
    attended = filter_valid_dates(source["cita"].filter(status_is(ATTENDED)))
    per_doctor = (
        lookup(attended, required(records, "id_ficha_consulta"))
        .groupBy("id_doctor", year("day").alias("anio"))
        .agg(count("*").alias("completed"))
        .join(normalized_specialties(source), "id_doctor")
        # Wrap the join key in a struct so null specialties also match.
        .withColumn("league", struct("anio", "especialidad"))
    )
    # Compute totals outside this window so Spark can apply the top-N limit before the shuffle.
    rank_window = Window.partitionBy("league").orderBy(desc("completed"), "id_doctor")
    ranked = per_doctor.withColumn("place", row_number().over(rank_window))
    totals = per_doctor.groupBy("league").agg(F.sum("completed").alias("all_completed"))
    return (
        ranked.filter(col("place") <= top_n)
        .join(totals, "league")
        .select(
            "anio",
            "especialidad",
            "place",
            col("id_doctor").alias("doctor_id"),
            "completed",
            (col("completed") / col("all_completed")).alias("share"),
        )
    )


def doctor_workload(source: Tables) -> DataFrame:
    """Count daily appointments per doctor, with rolling and year-to-date totals."""
    daily_counts = filter_valid_dates(
        source["cita"]
        .filter(col("id_doctor").isNotNull())
        .groupBy("id_doctor", "fecha")
        .agg(count("*").alias("appointments"))
    ).withColumn("day_number", unix_date("day"))
    doctor_window = Window.partitionBy("id_doctor").orderBy("day_number")
    ytd_window = Window.partitionBy("id_doctor", year("day")).orderBy("day_number")
    total_appointments = F.sum("appointments")
    return daily_counts.select(
        "id_doctor",
        col("day").alias("fecha"),
        "appointments",
        total_appointments.over(doctor_window.rangeBetween(-6, 0)).alias("last_7_days"),
        total_appointments.over(doctor_window.rangeBetween(-27, 0)).alias(
            "last_28_days"
        ),
        total_appointments.over(ytd_window).alias("year_to_date"),
        datediff("day", lag("day").over(doctor_window)).alias("days_since_previous"),
    )


def double_bookings(source: Tables) -> DataFrame:
    """Find patients with multiple uncancelled appointments with the same doctor on the same day."""
    uncancelled = source["cita"].filter(
        col("id_doctor").isNotNull() & (col("estado").isNull() | ~status_is(CANCELLED))
    )
    return (
        lookup(filter_valid_dates(uncancelled), record_patient_link(source))
        .groupBy("id_paciente", "id_doctor", col("day").alias("fecha"))
        .agg(
            count("*").alias("appointments"),
            F.min("id_cita").alias("first_cita"),
            F.max("id_cita").alias("last_cita"),
        )
        .filter(col("appointments") > 1)
    )


def care_episodes(source: Tables, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each patient's attended visits into episodes split at gaps over `max_gap_days`."""
    visit_counts = materialize_if_large(
        attended_visits(source).groupBy("id_paciente", "day", "id_doctor").count()
    )
    patient_window = Window.partitionBy("id_paciente").orderBy("day")
    is_same_episode = datediff("day", lag("day").over(patient_window)) <= max_gap_days
    episode_days = (
        visit_counts.select("id_paciente", "day")
        .distinct()
        .withColumn("starts", when(is_same_episode, 0).otherwise(1))
        .select(
            "id_paciente",
            "day",
            F.sum("starts").over(patient_window).cast("int").alias("episode"),
        )
    )
    return (
        lookup(visit_counts, required(episode_days, "id_paciente", "day"))
        .groupBy("id_paciente", "episode")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("count").alias("visits"),
            count_distinct("id_doctor").alias("doctors"),
        )
    )


def cohort_retention(source: Tables) -> DataFrame:
    """Compute monthly patient retention, with cohorts based on the month of first attendance."""
    patient_months = attended_visits(source).select(
        "id_paciente", trunc("day", "month").alias("month")
    )
    counts = (
        patient_months.distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("id_paciente")))
        .groupBy(
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("patients"))
    )
    # The whole cohort attends in its first month, so the maximum count is the cohort size.
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("patients").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.withColumn(
        "retention", col("patients") / col("cohort_size")
    )
