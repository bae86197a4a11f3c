"""Weighted PageRank for a fixed number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from playmart.operators.joins import lookup_join
from playmart.operators.sizing import task_count_by_size
from playmart.storage.scratch import IterationCheckpoint, materialize

# Each node's outgoing links are split into shards of approximately this size.
LINKS_PER_SHARD = 50_000


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute `score`, `weight_in` and `weight_out` per `node` from (source, target, weight) edges.

    Dangling nodes distribute their score evenly across all nodes, so the scores sum to 1.
    Links are partitioned once and cached; each iteration shuffles only scores.
    """
    edges = materialize(edges.toDF("source", "target", "weight"))
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, true, target, false) AS (node, leaves)", "weight"
        )
        .groupBy("node")
        .agg(
            expr("sum(IF(leaves, 0, weight))").alias("weight_in"),
            expr("sum(IF(leaves, weight, 0))").alias("weight_out"),
            (floor(count_if("leaves") / links_per_shard) + 1).alias("shards"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    node_count = max(nodes.count(), 1)
    links = _build_sharded_links(edges, nodes, damping).persist()
    state = IterationCheckpoint(
        nodes.select("id", "shards", lit(0.0).alias("received"))
    )
    score = lit(1 / node_count)
    try:
        for _ in range(iterations):
            shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
            state.advance(
                links.join(
                    state.rows.select("id", shard, score.alias("score")),
                    ["id", "shard"],
                )
                .groupBy(col("target_id").alias("id"))
                .agg(
                    F.max("shards").alias("shards"),
                    expr("sum(score * part)").alias("received"),
                )
            )
            # Redistribute the score not propagated along links evenly across all nodes.
            propagated_score = state.rows.agg(F.sum("received")).first()[0] or 0.0
            score = col("received") + (1 - propagated_score) / node_count
    finally:
        links.unpersist()
    scored = state.rows.withColumn("score", score).join(nodes, "id")
    return scored.select("node", "score", "weight_in", "weight_out")


def _build_sharded_links(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Build links partitioned by id and shard, with the damped transition probability as `part`."""
    sources = lookup_join(edges, nodes.withColumnRenamed("node", "source"), "source")
    links = lookup_join(
        sources, nodes.selectExpr("node AS target", "id AS target_id"), "target"
    )
    links = links.select(
        "id",
        pmod(xxhash64("target_id"), "shards").alias("shard"),
        "target_id",
        (damping * col("weight") / col("weight_out")).alias("part"),
    )
    # Zero-weight self-loops preserve every node and its shard count for the next iteration.
    self_loops = nodes.selectExpr(
        "id", "0L AS shard", "id AS target_id", "0d AS part", "shards"
    )
    links = materialize(links.unionByName(self_loops, allowMissingColumns=True))
    join_keys = ("id", "shard")
    return links.repartition(
        task_count_by_size(links), *join_keys
    ).sortWithinPartitions(*join_keys)
