"""Shared helpers for near-duplicate detection: bounded comparison tasks and component IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    xxhash64,
)

from playmart.llm.tasks import checkpoint_and_free_shuffles
from playmart.operators.components import connected_components
from playmart.operators.joins import lookup_join

TILE_KEYS = ("bucket", "tile")


def assign_tiles(entries: DataFrame, stripe_size: int) -> DataFrame:
    """Replicate `entries` (`bucket`, `node`, ...) so each pair in a bucket is compared in one tile.

    Each bucket is split into stripes of about `stripe_size` nodes, and a tile is one stripe or a
    pair of stripes. This spreads a skewed bucket over many bounded tasks without losing any pairs.
    Each partition is sorted by `TILE_KEYS` and `side`, which is 0 in a single-stripe tile and -1 or
    1 in a two-stripe tile.
    """
    stripe_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / stripe_size).alias("stripes")
    )
    stripe = pmod(xxhash64("node"), "stripes")
    other_stripe = col("other")
    return (
        lookup_join(
            entries,
            checkpoint_and_free_shuffles(stripe_counts.filter("stripes > 1")),
            "bucket",
            "left",
        )
        .fillna({"stripes": 1})
        .withColumn("other", explode(sequence(lit(0), col("stripes") - 1)))
        .select(
            *entries.columns,
            (
                least(stripe, other_stripe) * col("stripes")
                + greatest(stripe, other_stripe)
            ).alias("tile"),
            sign(stripe - other_stripe).cast("tinyint").alias("side"),
        )
        .repartition(_num_comparison_partitions(entries), *TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "side")
    )


def _num_comparison_partitions(entries: DataFrame) -> int:
    """Return a fixed partition count, as AQE coalesces by byte size, which understates the work."""
    return int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected component's `root` and `component_id` to `nodes` (`node`, `first_id`, ...).

    `edges` has two node columns. `component_id` is the minimum `first_id` in the component.
    """
    nodes_with_root = checkpoint_and_free_shuffles(
        nodes.join(connected_components(edges), "node", "left").select(
            *nodes.columns, coalesce("component", "node").alias("root")
        )
    )
    component_ids = checkpoint_and_free_shuffles(
        nodes_with_root.groupBy("root")
        .agg(F.min("first_id").alias("component_id"), count("*").alias("nodes"))
        .filter("nodes > 1")
        .drop("nodes")
    )
    return lookup_join(nodes_with_root, component_ids, "root", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
