"""Revenue reconciliation, invoice-to-visit matching and invoice aging."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    last,
    lit,
    lower,
    month,
    struct,
    try_divide,
    when,
    year,
)

from caremart.functions.dates import from_day_key, month_key
from caremart.functions.status import ATTENDED, status_is
from caremart.functions.text import strip
from caremart.operators.frames import total
from caremart.operators.joins import lookup, optional
from caremart.plans.star import aggregate_initial_and_refresh
from caremart.plans.visits import filter_valid_dates
from caremart.schemas import Tables

UNPAID_STATUS = "pendiente"


def revenue_reconciliation(source: Tables) -> DataFrame:
    """Reconcile monthly invoiced amounts with revenue from the initial and refresh fact loads.

    Null and invalid dates are grouped into one null month, so column totals are preserved.
    """
    invoices = source["facturas"].select(
        col("fecha_emision").alias("day_key"), col("monto").alias("invoiced")
    )
    revenues = aggregate_initial_and_refresh(
        source, month_key("fecha").alias("day_key")
    )
    sums = (
        total(name).alias(name)
        for name in ("invoiced", "refresh_revenue", "initial_revenue")
    )
    monthly_totals = (
        revenues.unionByName(invoices, allowMissingColumns=True)
        .withColumn("day", from_day_key("day_key"))
        .groupBy(year("day").alias("anio"), month("day").alias("mes"))
        .agg(*sums)
    )
    return monthly_totals.withColumn(
        "overstatement", try_divide("refresh_revenue", "invoiced")
    )


def match_invoices(source: Tables, max_lag_days: int = 30) -> DataFrame:
    """Match each invoice to its doctor's latest attended visit up to `max_lag_days` before issue.

    This as-of join forward-fills the latest visit over a timeline with one row per doctor and
    day. Invoices are then joined to the timeline, avoiding a many-to-many join with visits.
    """
    invoices = source["facturas"].select(
        "id_factura",
        "monto",
        col("doctores_id_doctor").alias("id_doctor"),
        col("fecha_emision").alias("fecha"),
    )
    visits = (
        source["cita"]
        .filter(status_is(ATTENDED))
        .select("id_doctor", "fecha", "id_cita")
    )
    timeline = filter_valid_dates(
        visits.unionByName(
            invoices.select("id_doctor", "fecha"), allowMissingColumns=True
        )
        .groupBy("id_doctor", "fecha")
        .agg(F.max("id_cita").alias("id_cita"))
    )
    doctor_window = Window.partitionBy("id_doctor").orderBy("day")
    visit = when(col("id_cita").isNotNull(), struct("day", "id_cita"))
    latest_visits = (
        timeline.withColumn("visit", last(visit, ignorenulls=True).over(doctor_window))
        .withColumn("lag_days", datediff("day", "visit.day"))
        .filter(col("lag_days") <= max_lag_days)
        .select("id_doctor", "fecha", "visit.id_cita", "lag_days")
    )
    joined = lookup(invoices, optional(latest_visits, "id_doctor", "fecha"))
    return joined.select("id_factura", "monto", "id_cita", "lag_days")


def invoice_aging(source: Tables, as_of: date) -> DataFrame:
    """Sum unpaid amounts by doctor and age bucket; `unaged` if undated or issued after `as_of`."""
    age = col("age")
    buckets = {
        "days_0_30": age.between(0, 30),
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
        "unaged": age.isNull() | (age < 0),
    }
    return (
        source["facturas"]
        .filter(lower(strip("estado")) == UNPAID_STATUS)
        .withColumn("age", datediff(lit(as_of), from_day_key("fecha_emision")))
        .groupBy(col("doctores_id_doctor").alias("doctor_id"))
        .agg(
            count("*").alias("invoices"),
            *(
                total(when(condition, col("monto"))).alias(name)
                for name, condition in buckets.items()
            ),
        )
    )
