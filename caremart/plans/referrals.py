"""Graph analysis of patient transitions between doctors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from caremart.operators.graph import page_rank
from caremart.operators.joins import lookup
from caremart.operators.sequences import block_of, with_previous
from caremart.plans.visits import (
    filter_valid_dates,
    known_doctor_link,
    record_patient_link,
)
from caremart.schemas import Tables
from caremart.sources.scratch import Scratch


def count_doctor_transitions(source: Tables) -> DataFrame:
    """Count (as `weight`) how often a patient sees doctor `target` directly after `source`.

    Only appointments with valid dates and known doctors count. To avoid sorting a patient's whole
    history in one task, the lag is computed per key block within a day, per day, then across days.
    """
    visits = lookup(
        filter_valid_dates(source["cita"]),
        record_patient_link(source),
        known_doctor_link(source),
    )
    patient_day = ["id_paciente", "fecha"]
    transitions = with_previous(
        visits.select(*patient_day, "id_cita", col("id_doctor").alias("target")),
        value="target",
        name="source",
        order_by=["fecha", "id_cita"],
        levels=[[*patient_day, block_of("id_cita")], patient_day, ["id_paciente"]],
    )
    return (
        transitions.filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def referral_rank(source: Tables, iterations: int = 20) -> DataFrame:
    """Return each doctor's inbound and outbound transition counts and PageRank `score`."""
    doctors = source["doctores"].select(col("id_doctor").alias("node"))
    scratch = Scratch(doctors.sparkSession, "referrals")
    edges = scratch.keep(count_doctor_transitions(source))

    def sum_edge_weights(node_col: str, output_col: str) -> DataFrame:
        return edges.groupBy(col(node_col).alias("node")).agg(
            F.sum("weight").alias(output_col)
        )

    return (
        page_rank(doctors, edges, scratch, iterations)
        .join(sum_edge_weights("target", "moves_in"), "node", "left")
        .join(sum_edge_weights("source", "moves_out"), "node", "left")
        .select(col("node").alias("id_doctor"), "moves_in", "moves_out", "score")
        .fillna(0, ["moves_in", "moves_out"])
    )
