"""Community detection on a weighted graph using modularity-maximising label propagation.

Each node moves to the neighbouring community with the largest modularity gain (Barber and Clark,
"Detecting Network Communities by Propagating Labels under Constraints", 2009). Each iteration
(sweep) runs a few joins and aggregations over the edges, without collecting a node's neighbours or
a community's members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from playmart.operators.joins import lookup_join
from playmart.storage.scratch import IterationCheckpoint, materialize, release

# Fraction of nodes eligible to move per sweep; updating all at once could oscillate forever. It
# decays by this same factor whenever simultaneous moves reduce modularity.
MOVE_FRACTION = 0.75
# Gains below this fraction of a node's strength are treated as floating-point error.
MIN_MODULARITY_GAIN = 1e-12


def detect_communities(edges: DataFrame, max_sweeps: int = 1_000) -> DataFrame:
    """Detect communities from (node, neighbour, integer weight) edges listed in both directions.

    Returns one row per `node` with its `strength`, its `community` (labelled by the smallest member)
    and the graph's `modularity`. Iterates until no move improves modularity, and raises
    `RuntimeError` if it does not converge within `max_sweeps`. The result is deterministic.
    """
    input_edges = materialize(edges.toDF("node", "neighbour", "weight"))
    strengths = input_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    initial_labels = materialize(strengths.withColumn("community", col("node")))
    total_strength = initial_labels.agg(F.sum("strength")).first()[0]
    if not total_strength:
        return initial_labels.withColumn("modularity", lit(0.0))

    edges = materialize(
        lookup_join(input_edges, initial_labels.drop("community"), "node")
    )
    release(input_edges)
    state = IterationCheckpoint(_score_moves(edges, initial_labels, total_strength))
    move_fraction = MOVE_FRACTION
    prev_modularity = -1.0
    for sweep in range(max_sweeps):
        modularity, num_improvable = _evaluate_communities(state.rows, total_strength)
        if not num_improvable:
            release(edges, initial_labels)
            return _relabel_by_min_node(state.rows, modularity)
        if modularity < prev_modularity:
            move_fraction *= MOVE_FRACTION
        prev_modularity = modularity
        is_sampled = (
            pmod(xxhash64("node", lit(sweep)), lit(2**20)) < move_fraction * 2**20
        )
        new_community = when(
            is_sampled & _move_improves_modularity(), col("move.community")
        )
        labels = state.rows.withColumn(
            "community", coalesce(new_community, "community")
        )
        state.advance(
            _score_moves(edges, labels.select(*initial_labels.columns), total_strength)
        )
    raise RuntimeError(f"the communities did not settle within {max_sweeps} sweeps")


def _relabel_by_min_node(labels: DataFrame, modularity: float) -> DataFrame:
    min_nodes = labels.groupBy("community").agg(F.min("node").alias("name"))
    return lookup_join(labels, min_nodes, "community").select(
        "node",
        "strength",
        col("name").alias("community"),
        lit(modularity).alias("modularity"),
    )


def _move_improves_modularity() -> Column:
    return col("move.fit") - col("fit") > MIN_MODULARITY_GAIN * col("strength")


def _score_moves(edges: DataFrame, labels: DataFrame, total_strength: int) -> DataFrame:
    """Compute each node's `fit` to its current community and its best `move`.

    Fit is the node's edge weight to a community's other members minus the null-model expectation.
    """
    # Hint shuffle hash joins; otherwise Spark would broadcast these tables, sending every node
    # through the driver on every sweep.
    volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
    nodes = lookup_join(labels, volumes.hint("shuffle_hash"), "community")
    neighbours = nodes.selectExpr("node AS neighbour", "community", "volume").hint(
        "shuffle_hash"
    )
    community_weights = (
        lookup_join(edges, neighbours, "neighbour")
        .selectExpr(*nodes.columns, "weight", "false AS at_home")
        .unionByName(nodes.selectExpr("*", "0 AS weight", "true AS at_home"))
        .groupBy(*nodes.columns)
        .agg(F.sum("weight").alias("weight"), bool_or("at_home").alias("at_home"))
    )
    is_current = col("at_home")
    other_volume = col("volume") - when(is_current, col("strength")).otherwise(0)
    fit = col("weight") - col("strength") * (other_volume / total_strength)
    return community_weights.groupBy("node", "strength").agg(
        F.max(when(is_current, col("community"))).alias("community"),
        F.max(when(is_current, fit)).alias("fit"),
        F.max(struct(fit.alias("fit"), is_current.alias("stays"), "community")).alias(
            "move"
        ),
    )


def _evaluate_communities(moves: DataFrame, total_strength: int) -> tuple[float, int]:
    """Return the current modularity and the number of nodes that could improve it by moving."""
    contribution = col("fit") - F.pow("strength", 2) / total_strength
    # Sum as decimals so that the result does not depend on row order.
    sums = moves.agg(
        F.sum(contribution.cast("decimal(38,15)")),
        count_if(_move_improves_modularity()),
    ).first()
    return float(sums[0]) / total_strength, sums[1]
