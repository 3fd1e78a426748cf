"""Approximate statistics computed from bounded-size sketches."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    spark_partition_id,
    year,
)

from caremart.functions.dates import from_day_key
from caremart.functions.text import empty_to_null, normalize
from caremart.operators.joins import lookup
from caremart.plans.visits import (
    filter_valid_dates,
    known_doctor_link,
    record_patient_link,
)
from caremart.schemas import Tables

# 2**14 HyperLogLog registers: 16 kB at most, with a standard error of 0.8%.
PATIENT_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence. Unlike
# `percentile_approx`, it stores integers, so amounts above 2**53 do not lose precision.
QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, each reason's count error is at most 0.025% of the total row count.
MAX_TRACKED_REASONS = 10_000
_TASKS_PER_REASON_SKETCH = 256


def monthly_patient_sketches(source: Tables) -> DataFrame:
    """Build a mergeable patient HLL `sketch` and count appointments per specialty and month."""
    visits = lookup(
        filter_valid_dates(source["cita"]),
        record_patient_link(source),
        known_doctor_link(source),
    )
    return visits.groupBy(
        "especialidad", year("day").alias("anio"), month("day").alias("mes")
    ).agg(
        count("*").alias("appointments"),
        hll_sketch_agg("id_paciente", PATIENT_SKETCH_BITS).alias("sketch"),
    )


def patient_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per specialty, by year and across all years (null `anio`)."""
    grouping_sets = [["especialidad", "anio"], ["especialidad"]]
    return sketches.groupingSets(grouping_sets, "especialidad", "anio").agg(
        F.sum("appointments").alias("appointments"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
    )


def invoice_quantiles(source: Tables) -> DataFrame:
    """Estimate the median and upper percentiles of invoice amounts per specialty and issue year."""
    invoices = source["facturas"].select(
        "monto",
        col("doctores_id_doctor").alias("id_doctor"),
        year(from_day_key("fecha_emision")).alias("anio"),
    )
    sketch = kll_sketch_agg_bigint("monto", QUANTILE_SKETCH_SIZE)
    return (
        lookup(invoices.dropna(), known_doctor_link(source))
        .groupBy("especialidad", "anio")
        .agg(
            count("*").alias("invoices"),
            *(
                kll_sketch_get_quantile_bigint(sketch, lit(quantile)).alias(name)
                for name, quantile in QUANTILES.items()
            ),
        )
    )


def frequent_reasons(source: Tables, min_share: float = 0.0015) -> DataFrame:
    """Find appointment reasons with an estimated relative frequency of at least `min_share`.

    Each task aggregates its rows into a frequent-items sketch, so the long tail of free text is
    never shuffled. The sketches are merged in two stages, a few hundred at a time.
    """
    reasons = source["cita"].select(
        empty_to_null(normalize("motivo")).alias("reason"),
        (spark_partition_id() / _TASKS_PER_REASON_SKETCH).cast("int").alias("part"),
    )
    max_tracked = lit(MAX_TRACKED_REASONS)
    partial_sketches = reasons.groupBy("part").agg(
        call_function("approx_top_k_accumulate", col("reason"), max_tracked).alias(
            "sketch"
        ),
        count("reason").alias("given"),
    )
    # Unlike a global aggregate, grouping by a constant returns no row when there are no sketches.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("given").alias("given"),
    )
    # At most 1 / min_share reasons can qualify; reserve one extra slot for null.
    top_k = lit(ceil(1 / min_share) + 1)
    top_reasons = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    return (
        merged_sketch.select(top_reasons.alias("motivo", "appointments"), "given")
        .filter(
            col("motivo").isNotNull()
            & (col("appointments") >= col("given") * min_share)
        )
        .drop("given")
    )
