"""Reports on medicines dispensed at consultations."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, datediff, size, struct

from caremart.functions.dates import from_day_key
from caremart.functions.text import empty_to_null, normalize
from caremart.operators.itemsets import find_frequent_itemsets
from caremart.operators.joins import lookup, required
from caremart.plans.visits import filter_valid_dates, record_patients
from caremart.schemas import Tables
from caremart.sources.scratch import Scratch


def _medicines(source: Tables) -> DataFrame:
    medicines = source["medicamentos"]
    return medicines.withColumnRenamed(
        "ficha_consulta_id_ficha_consulta", "id_ficha_consulta"
    )


def expired_medicines(source: Tables) -> DataFrame:
    """Return medicines that expired before their record's first visit, with patient and doctor."""
    first_visits = (
        filter_valid_dates(source["cita"])
        .groupBy("id_ficha_consulta")
        .agg(F.min(struct("day", "id_cita", "id_doctor")).alias("visit"))
        .join(record_patients(source), "id_ficha_consulta")
    )
    return (
        lookup(_medicines(source), required(first_visits, "id_ficha_consulta"))
        .select(
            "id_medicamento",
            "nombre_medicamento",
            "id_paciente",
            "visit.id_cita",
            "visit.id_doctor",
            datediff("visit.day", from_day_key("fecha_caducidad")).alias(
                "days_expired"
            ),
        )
        .filter(col("days_expired") > 0)
    )


def frequent_combinations(
    source: Tables,
    support_denominator: int = 1000,
    min_records: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of medicines across consultation records.

    An itemset needs at least `min_records` records and a minimum support of
    `1 / support_denominator`.
    """
    basket_items = _medicines(source).select(
        col("id_ficha_consulta").alias("basket"),
        empty_to_null(normalize("nombre_medicamento")).alias("item"),
    )
    itemsets = find_frequent_itemsets(
        basket_items,
        lambda record_count: max(min_records, ceil(record_count / support_denominator)),
        max_size,
        Scratch(basket_items.sparkSession, "combinations"),
    )
    return itemsets.select(
        array_join("items", "|").alias("medicines"),
        size("items").alias("set_size"),
        col("baskets").alias("records"),
        "support",
    )
