"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is checkpointed to the shared scratch directory. This truncates the lineage, so
losing an executor costs at most the current iteration. Checkpoints are deleted as soon as
they are no longer needed.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
    zeroifnull,
)

from caremart.operators.frames import total
from caremart.operators.joins import lookup, optional, required
from caremart.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (`node`, `component`) for every endpoint of the undirected edges (`a`, `b`).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
    component analysis", ICDE 2020). Each node is mapped to the node with the lowest hash among
    itself and its neighbours. The graph shrinks by a constant factor per iteration, even if it
    is one long chain, and neighbourhoods are only aggregated, never collected. Each component
    is labelled with an arbitrary member node.
    """
    mappings = []
    edges = scratch.keep(edges.select("a", "b"))
    for iteration in count():
        endpoint = explode(array("a", "b"))
        candidates = edges.withColumn("node", endpoint).withColumn("choice", endpoint)
        # Use each seed twice so a hub just chosen as a representative absorbs all its neighbours.
        representative = min_by("choice", xxhash64(lit(iteration // 2), "choice"))
        mapping = scratch.keep(
            candidates.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        relabelled_edges = lookup(
            edges,
            required(mapping.toDF("a", "new_a"), "a"),
            required(mapping.toDF("b", "new_b"), "b"),
        )
        contracted_edges = scratch.keep(
            relabelled_edges.filter(col("new_a") != col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
        scratch.release(edges)
        edges = contracted_edges
        if edges.isEmpty():
            break

    # Compose the mappings from last (smallest) to first so the largest is joined only once.
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = lookup(
            mapping, optional(labels.toDF("component", "final"), "component")
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    labels = scratch.keep(labels)
    scratch.release(edges, *mappings)
    return labels


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    scratch: Scratch,
    iterations: int,
    damping: float = 0.85,
) -> DataFrame:
    """Compute weighted PageRank (`node`, `score`) over (`source`, `target`, `weight`) edges.

    Dangling nodes distribute their score evenly across all nodes. Each score is therefore the
    inflow from incoming edges plus a uniform base score that makes the scores sum to 1.
    Only the inflows are stored; their sum is observed during the write to derive the base score.
    """
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    transition_weight = damping * col("weight") / col("out_weight")
    transitions = scratch.keep(
        lookup(edges, required(out_weights, "source")).select(
            col("source").alias("node"), "target", transition_weight.alias("share")
        )
    )
    inflows = nodes.limit(0).withColumn("inflow", lit(0.0))
    base_score = 1 / node_count
    for _ in range(iterations):
        # Keep the base score outside the sums so the edge scan code is compiled only once.
        inflow = total(col("inflow") * col("share")) + base_score * F.sum("share")
        observation = Observation()
        previous_inflows = inflows
        inflows = scratch.keep(
            lookup(transitions, optional(inflows, "node"))
            .groupBy(col("target").alias("node"))
            .agg(inflow.alias("inflow"))
            .observe(observation, total("inflow").alias("total"))
        )
        scratch.release(previous_inflows)
        base_score = (1 - observation.get["total"]) / node_count
    node_inflows = nodes.join(inflows, "node", "left")
    return node_inflows.select(
        "node", (zeroifnull("inflow") + base_score).alias("score")
    )
