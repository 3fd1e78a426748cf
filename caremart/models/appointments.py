"""Predict appointment no-shows and durations.

Both models are linear in the same features: weekday, patient age, a follow-up indicator, and
a target encoding of specialty, doctor and patient. They are trained on appointments before a
cutoff date and score all appointments on or after it.
"""

from datetime import date

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    datediff,
    exp,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    rint,
    weekday,
    when,
    zeroifnull,
)

from caremart.functions.status import ATTENDED, MISSED, status_is
from caremart.operators.joins import lookup, optional
from caremart.plans.star import with_person
from caremart.plans.visits import (
    filter_valid_dates,
    record_patients,
    normalized_specialties,
)
from caremart.schemas import Tables
from caremart.sources.scratch import Scratch

# Durations outside this range are treated as data entry errors.
PLAUSIBLE_MINUTES = (1, 240)

# Target encoding smoothing per key: the prior's weight, as a number of average appointments.
_HISTORY_BINS = {"especialidad": 10, "id_doctor": 50, "id_paciente": 10}
_HISTORY_STEPS = 400
_FOLDS = 5
_AGE_DECADES = 10
_L2_PENALTY = 1e-4

# Limit residual and coefficient precision so that results don't depend on summation order.
_DECIMAL_PLACES = 6


def predict_no_shows(source: Tables, cutoff: date) -> DataFrame:
    """Predict the no-show `probability` of each attended or missed appointment from `cutoff` on."""
    labeled_df = source["cita"].filter(status_is(ATTENDED, MISSED))
    examples_df = _build_features(
        labeled_df.withColumn("label", status_is(MISSED).cast("int")), source
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-4
    )
    scored_df = _fit_and_score(examples_df.filter("has_record"), cutoff, estimator)
    probability = coalesce(1 / (1 + exp(-F.col("margin"))), "mean_label", lit(0.5))
    return scored_df.select(
        "id_cita",
        (F.col("label") == 1).alias("missed"),
        probability.alias("probability"),
    )


def predict_durations(source: Tables, cutoff: date) -> DataFrame:
    """Return actual and predicted minutes for visits with plausible durations from `cutoff` on."""
    min_duration, max_duration = map(lit, PLAUSIBLE_MINUTES)
    valid_df = source["cita"].filter(
        F.col("duracion_min").between(min_duration, max_duration)
    )
    examples_df = _build_features(
        valid_df.withColumnRenamed("duracion_min", "label"), source
    )
    scored_df = _fit_and_score(
        examples_df, cutoff, LinearRegression(solver="normal", regParam=_L2_PENALTY)
    )
    minutes = least(
        greatest(coalesce("margin", "mean_label"), min_duration), max_duration
    )
    return scored_df.select(
        "id_cita", F.col("label").alias("duracion_min"), minutes.alias("predicted_min")
    )


def _build_features(appointments_df: DataFrame, source: Tables) -> DataFrame:
    """Return the `label` and the features known in advance for appointments with valid dates."""
    birth_dates_df = with_person(source["paciente"], source).select(
        "id_paciente", "fecha_nacimiento"
    )
    first_visits_df = (
        filter_valid_dates(source["cita"])
        .groupBy("id_ficha_consulta")
        .agg(F.min("day").alias("opened"))
    )
    records_df = lookup(
        record_patients(source), optional(birth_dates_df, "id_paciente")
    )
    enriched_df = lookup(
        filter_valid_dates(appointments_df),
        optional(
            records_df.join(first_visits_df, "id_ficha_consulta"), "id_ficha_consulta"
        ),
        optional(normalized_specialties(source), "id_doctor"),
    )
    return enriched_df.select(
        "id_cita",
        "label",
        "day",
        *_HISTORY_BINS,
        F.col("opened").isNotNull().alias("has_record"),
        (F.col("day") > F.col("opened")).alias("is_follow_up"),
        weekday("day").alias("weekday"),
        floor(datediff("day", "fecha_nacimiento") / 3652.5).alias("decade"),
    )


def _fit_and_score(
    examples_df: DataFrame, cutoff: date, estimator: Predictor
) -> DataFrame:
    """Train on the examples before `cutoff` and return the rest with the model's `margin`.

    `margin` is null if the training labels don't vary. `mean_label` is also null if the
    training set is empty.
    """
    scratch = Scratch(examples_df.sparkSession, "model")
    is_train = F.col("day") < lit(cutoff)
    fold = when(is_train, pmod(F.hash("id_cita"), lit(_FOLDS))).otherwise(_FOLDS)
    examples_df = scratch.keep(
        examples_df.withColumns({"fold": fold, "history": lit(0.0)})
    )
    train_df, test_df = examples_df.filter(is_train), examples_df.filter(~is_train)
    mean, label_range = train_df.agg(
        avg("label"), F.max("label") - F.min("label")
    ).first()

    margin = lit(None).cast("double")
    if label_range:
        for key, smoothing in _HISTORY_BINS.items():
            effects_df = scratch.keep(
                _fit_target_encoding(train_df, key, smoothing, mean)
            )
            train_df, test_df = (
                _apply_target_encoding(df, effects_df, key)
                for df in (train_df, test_df)
            )
        margin = _fit_margin_expression(
            scratch.keep(
                _aggregate_training_examples(train_df, label_range / _HISTORY_STEPS)
            ),
            estimator,
        )
    return test_df.withColumns(
        {"margin": margin, "mean_label": lit(mean).cast("double")}
    )


def _fit_target_encoding(
    train_df: DataFrame, key: str, smoothing: int, mean: float
) -> DataFrame:
    """Compute each key's smoothed mean residual after subtracting `mean` and the current `history`.

    Effects are computed out of fold, so a training example's label never leaks into its own
    features. The last effect uses all folds and applies to the examples being scored.
    """
    scale = 10**_DECIMAL_PLACES
    residual = ((F.col("label") - mean - F.col("history")) * scale).cast("bigint")
    out_of_fold_residuals = [
        when(F.col("fold") != fold, residual) for fold in range(_FOLDS + 1)
    ]
    effects = [
        F.sum(col) / scale / (count(col) + smoothing) for col in out_of_fold_residuals
    ]
    return train_df.groupBy(key).agg(array(*effects).alias("effects"))


def _apply_target_encoding(df: DataFrame, effects_df: DataFrame, key: str) -> DataFrame:
    history = F.col("history") + zeroifnull(get("effects", "fold"))
    return (
        lookup(df, optional(effects_df, key))
        .withColumn("history", history)
        .drop("effects")
    )


def _aggregate_training_examples(train_df: DataFrame, bin_width: float) -> DataFrame:
    """Bin `history` and compute the mean label and `weight` of each feature combination.

    The number of combinations is bounded, so solver cost does not grow with the training set.
    """
    binned_history = (rint(F.col("history") / bin_width) * bin_width).alias("history")
    return train_df.groupBy(binned_history, "is_follow_up", "weekday", "decade").agg(
        avg("label").alias("label"), count("*").alias("weight")
    )


def _fit_margin_expression(train_df: DataFrame, estimator: Predictor) -> Column:
    """Fit the model and return its margin as a column expression, so scoring needs no vectors."""
    conditions = [
        "is_follow_up",
        *(f"weekday = {day}" for day in range(1, 7)),
        *(f"decade = {decade}" for decade in range(_AGE_DECADES)),
    ]
    features = [
        F.col("history"),
        *(expr(f"if({condition}, 1d, 0d)") for condition in conditions),
    ]
    vector = array_to_vector(array(*features))
    model = estimator.fit(
        train_df.withColumn("features", vector), {estimator.weightCol: "weight"}
    )
    margin = lit(round(model.intercept, _DECIMAL_PLACES))
    for feature, coefficient in zip(
        features, model.coefficients.toArray(), strict=True
    ):
        margin += feature * round(float(coefficient), _DECIMAL_PLACES)
    return margin
