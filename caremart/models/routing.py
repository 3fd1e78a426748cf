"""Route bookings to specialties by classifying their free-text reason."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    log,
    log1p,
    posexplode,
    regexp_extract_all,
    struct,
    zip_with,
)

from caremart.functions.text import normalize
from caremart.operators.joins import lookup, required
from caremart.plans.visits import filter_valid_dates, known_doctor_link
from caremart.schemas import Tables
from caremart.sources.scratch import Scratch

_SMOOTHING = 0.01


def route_reasons(source: Tables, cutoff: date) -> DataFrame:
    """Return the actual and `predicted` specialty of appointments with a reason from `cutoff` on.

    Trains Naive Bayes on unigrams and bigrams from the appointments before `cutoff`. Reasons
    repeat often, so each distinct one is processed only once in training and in scoring. The
    model is a table of counts per term and specialty, so there is no limit on the number of
    terms or classes and there are no feature hashing collisions.
    """
    appointments_df = lookup(
        filter_valid_dates(source["cita"]), known_doctor_link(source)
    ).select("id_cita", "day", "especialidad", normalize("motivo").alias("reason"))
    scratch = Scratch(appointments_df.sparkSession, "routing")
    materialized_df = scratch.keep(appointments_df)
    examples_df = materialized_df.filter("reason <> '' AND especialidad <> ''")
    is_train = col("day") < lit(cutoff)
    train_df = scratch.keep(
        examples_df.filter(is_train).groupBy("reason", "especialidad").count()
    )
    test_df = examples_df.filter(~is_train)
    predictions_df = scratch.keep(
        _predict_specialties(train_df, test_df.select("reason").distinct(), scratch)
    )
    scratch.release_all_but(materialized_df, predictions_df)
    return lookup(test_df, required(predictions_df, "reason")).select(
        "id_cita", "especialidad", "predicted"
    )


def _terms() -> Column:
    """Explode `reason` into its distinct unigrams and bigrams."""
    words = regexp_extract_all("reason", lit(r"\p{L}+"), 0)
    bigrams = zip_with(
        words,
        array_prepend(words, None),
        lambda word, prev: concat(prev, lit(" "), word),
    )
    return explode(array_union(words, array_compact(bigrams))).alias("term")


def _predict_specialties(
    train_df: DataFrame, reasons_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the `predicted` specialty of each reason, or null if there is no training data.

    Candidates are the specialties whose training data shares a term with the reason, and ties
    are broken alphabetically. A reason with no known terms gets the most frequent specialty.
    """
    terms_df = train_df.select("especialidad", "count", _terms())
    term_counts_df = scratch.keep(
        terms_df.groupBy("term", "especialidad").agg(F.sum("count").alias("count"))
    )
    vocab_size = term_counts_df.agg(count_distinct("term")).scalar()
    visit_counts_df = train_df.groupBy("especialidad").agg(
        F.sum("count").alias("visits")
    )
    specialties_df = scratch.keep(
        term_counts_df.groupBy("especialidad")
        .agg(F.sum("count").alias("terms"))
        .join(visit_counts_df, "especialidad")
        .select(
            "especialidad",
            log("visits").alias("prior"),
            log(_SMOOTHING / (col("terms") + _SMOOTHING * vocab_size)).alias("unseen"),
        )
    )
    # Every in-vocabulary term contributes the baseline log-likelihood `unseen`. Terms observed
    # with the specialty also contribute `gain`.
    gain = log1p(col("count") / _SMOOTHING).alias("gain")
    model_df = (
        lookup(term_counts_df, required(specialties_df, "especialidad"))
        .groupBy("term")
        .agg(collect_list(struct(*specialties_df.columns, gain)).alias("weights"))
    )
    num_known_terms = F.sum("firsts").over(Window.partitionBy("reason"))
    score = col("prior") + col("unseen") * num_known_terms + col("gain")
    best_match_df = (
        lookup(
            scratch.keep(reasons_df.select("reason", _terms())),
            required(model_df, "term"),
        )
        .select("reason", posexplode("weights").alias("place", "weight"))
        .groupBy("reason", "weight.especialidad", "weight.prior", "weight.unseen")
        .agg(
            F.sum("weight.gain").alias("gain"),
            count_if(col("place") == 0).alias("firsts"),
        )
        .withColumn("cost", -F.round(score, 6))
        .groupBy("reason")
        .agg(F.min(struct("cost", "especialidad"))["especialidad"].alias("predicted"))
    )
    fallback_df = (
        visit_counts_df.orderBy(desc("visits"), "especialidad")
        .limit(1)
        .select("especialidad")
    )
    predictions_df = reasons_df.join(best_match_df, "reason", "left")
    return predictions_df.withColumn(
        "predicted", coalesce("predicted", fallback_df.scalar())
    )
