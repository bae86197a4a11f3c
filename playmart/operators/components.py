"""Connected components by alternating large-star and small-star steps.

The number of steps is logarithmic in the longest path length, and no step collects a node's
neighbours in one task (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from playmart.operators.joins import lookup_join
from playmart.storage.scratch import IterationCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the smallest id in its `component`.

    The smallest node of each component is omitted from the result.
    """
    id_cols = edges.columns
    oriented = edges.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    state = IterationCheckpoint(oriented.filter("high != low").distinct())
    while not _is_star_forest(state.rows):
        state.advance(_large_star(state.rows))
        state.advance(_small_star(state.rows))
    return state.rows.selectExpr("high AS node", "low AS component")


def _min_neighbour(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbour(edges, "low"), "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbour(edges, "high"), "high")
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a star's root or a leaf with a single edge to its root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1").alias("open")
    )
    return nodes.filter("open").isEmpty()
