"""Segment patients by clinic usage and attendance."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    log1p,
    stddev_pop,
)

from caremart.functions.status import CANCELLED, MISSED, status_is
from caremart.operators.joins import lookup
from caremart.plans.visits import record_patient_link
from caremart.schemas import Tables
from caremart.session import run_concurrently
from caremart.sources.scratch import Scratch

_USAGE_FEATURES = ("appointments", "doctors", "missed_share", "cancelled_share")

# K-means converges to a local optimum, so run it with several seeds and keep the best model.
_KMEANS_RUNS = 4


def patient_usage(source: Tables) -> DataFrame:
    """Compute appointment and doctor counts, and no-show and cancellation rates, per patient.

    Patients without appointments are excluded.
    """
    appointment_count = count("*")
    usage_df = (
        lookup(source["cita"], record_patient_link(source))
        .groupBy("id_paciente")
        .agg(
            appointment_count.alias("appointments"),
            count_distinct("id_doctor").alias("doctors"),
            (count_if(status_is(MISSED)) / appointment_count).alias("missed_share"),
            (count_if(status_is(CANCELLED)) / appointment_count).alias(
                "cancelled_share"
            ),
        )
    )
    return usage_df.join(source["paciente"], "id_paciente", "left_semi")


def segment_patients(source: Tables, num_segments: int = 5) -> DataFrame:
    """Return `patient_usage` with a `segment` assigned by k-means on the standardised features.

    Many patients have identical features, so the model is fitted on the distinct points,
    weighted by patient count.
    """
    spark = source["cita"].sparkSession
    scratch = Scratch(spark, "segments")
    usage_df = scratch.keep(patient_usage(source))
    points_df = scratch.keep(
        usage_df.groupBy(*_USAGE_FEATURES).count().orderBy(*_USAGE_FEATURES)
    )
    # MLlib fails with fewer than k centroids. Initializing from k distinct points prevents this.
    k = len(points_df.take(num_segments))
    if k < 2:
        return usage_df.withColumn("segment", lit(0))
    features = _standardised_features(usage_df)
    options = {
        "initMode": "random",
        "weightCol": "count",
        "predictionCol": "segment",
        "tol": 0.01,
    }
    estimators = [KMeans(k=k, seed=seed, **options) for seed in range(_KMEANS_RUNS)]
    fit_tasks = [
        partial(estimator.fit, points_df.withColumn("features", features))
        for estimator in estimators
    ]
    best_model = min(
        run_concurrently(spark, fit_tasks),
        key=lambda model: round(model.summary.trainingCost, 3),
    )
    return best_model.transform(usage_df.withColumn("features", features)).drop(
        "features"
    )


def _standardised_features(usage_df: DataFrame) -> Column:
    """Scale features to mean 0 and variance 1, log-transforming the long-tailed counts first."""
    features = [
        log("appointments"),
        log1p("doctors"),
        col("missed_share"),
        col("cancelled_share"),
    ]
    means, stddevs = usage_df.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
    ]
    return array_to_vector(array(*scaled))
