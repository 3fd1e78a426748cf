"""Entity resolution for patient registrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from caremart.functions.fields import UNKNOWN_BIRTH_DATE, phone_key, rut_key
from caremart.functions.text import empty_to_null, full_name, normalize
from caremart.operators.graph import connected_components
from caremart.operators.joins import (
    existence_flag,
    lookup,
    optional,
    tiled_join,
    required,
    materialize_if_large,
)
from caremart.operators.similarity import find_similar_text_pairs
from caremart.plans.star import with_person
from caremart.schemas import Tables
from caremart.sources.scratch import Scratch

# Seven digits and a check character. Shorter values are incomplete and unsafe to match on.
MIN_RUT_KEY_LENGTH = 8


def find_duplicate_candidates(source: Tables) -> DataFrame:
    """Find patient pairs with the same known birth date and full names within edit distance 2.

    Distinct names are matched first, and only matches are expanded to patients.
    """
    name_parts = (empty_to_null(normalize(name)) for name in ("nombre", "apellido"))
    scratch = Scratch(source["paciente"].sparkSession, "duplicates")
    patients = scratch.keep(
        with_person(source["paciente"], source)
        .filter(col("fecha_nacimiento") != UNKNOWN_BIRTH_DATE)
        .select("fecha_nacimiento", full_name(*name_parts), "id_paciente")
        .toDF("block", "text", "patient")
        .dropna()
    )
    name_counts = scratch.keep(patients.groupBy("block", "text").count())
    exact_matches = name_counts.filter(col("count") > 1).select(
        "block", "text", "text", lit(0)
    )
    matches = scratch.keep(
        find_similar_text_pairs(name_counts, scratch).union(exact_matches)
    )
    scratch.release_all_but(patients, matches)

    with_first = tiled_join(
        matches, patients.toDF("block", "text_a", "first"), "block", "text_a"
    )
    pairs = tiled_join(
        with_first, patients.toDF("block", "text_b", "second"), "block", "text_b"
    )
    return pairs.filter((col("distance") > 0) | (col("first") < col("second"))).select(
        least("first", "second").alias("paciente_a"),
        greatest("first", "second").alias("paciente_b"),
        "distance",
    )


def build_master_patient_index(source: Tables) -> DataFrame:
    """Return each patient with the lowest ID and the size of their registration cluster.

    Registrations are linked transitively by a shared person, RUT, or phone and date of birth.
    Patients sharing a match key are each linked to the lowest ID in the group, so n
    patients produce n - 1 edges.
    """
    patients = source["paciente"]
    scratch = Scratch(patients.sparkSession, "identity")
    rut = rut_key("rut")
    match_keys = array(
        col("id_persona").cast("string"),
        when(length(rut) >= MIN_RUT_KEY_LENGTH, rut),
        concat(phone_key("telefono"), col("fecha_nacimiento").cast("string")),
    )
    patient_keys = scratch.keep(
        lookup(patients, optional(source["persona"], "id_persona"))
        .select(
            col("id_paciente").alias("a"), posexplode(match_keys).alias("kind", "trait")
        )
        .dropna()
    )
    shared_keys = (
        patient_keys.groupBy("kind", "trait")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup(patient_keys, required(shared_keys, "kind", "trait")).filter(
        col("a") != col("b")
    )

    labels = connected_components(edges, scratch)
    scratch.release(patient_keys)
    clusters = labels.groupBy("component").agg(
        F.min("node").alias("master_id"), count("*").alias("cluster_size")
    )
    members = lookup(
        labels.toDF("id_paciente", "component"), required(clusters, "component")
    )
    return patients.join(members, "id_paciente", "left").select(
        "id_paciente",
        coalesce("master_id", "id_paciente").alias("master_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def merged_patients(source: Tables) -> DataFrame:
    """Map each duplicate registration (`id_paciente`) to the `survivor_id` of its cluster.

    The survivor is the cluster's lowest ID with a person row, falling back to its lowest ID.
    """
    duplicates = build_master_patient_index(source).filter(col("cluster_size") > 1)
    members = materialize_if_large(duplicates.join(source["paciente"], "id_paciente"))
    sort_key = struct(col("has_person").isNull(), "id_paciente")
    survivors = (
        lookup(members, existence_flag(source["persona"], "id_persona", "has_person"))
        .groupBy("master_id")
        .agg(min_by("id_paciente", sort_key).alias("survivor_id"))
    )
    merged = lookup(members, required(survivors, "master_id")).select(
        "id_paciente", "survivor_id"
    )
    return merged.filter(col("id_paciente") != col("survivor_id"))
