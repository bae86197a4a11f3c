"""Candidate pair generation in chunks of bounded size.

Callers first narrow their groups by prefix filtering or hashing. Large groups are never collected
in full: they are split into chunks, and the chunk pairs are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, collect_list, count, pmod, sort_array, xxhash64

from playmart.operators.joins import lookup_join
from playmart.operators.sizing import task_count_by_size
from playmart.storage.scratch import materialize

CHUNK_SIZE = 256


def chunk_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Split each group into sorted `items` arrays of about `chunk_size` elements.

    `chunk` is the chunk index and `chunks` is the group's chunk count.
    """
    large_groups = (
        df.groupBy(*group_cols)
        .agg(ceil(count("*") / chunk_size).alias("chunks"))
        .filter("chunks > 1")
        .transform(materialize)
    )
    return (
        lookup_join(df, large_groups, group_cols, "left")
        .fillna({"chunks": 1})
        .groupBy(
            *group_cols, "chunks", pmod(xxhash64(item_col), "chunks").alias("chunk")
        )
        .agg(sort_array(collect_list(item_col)).alias("items"))
    )


def candidate_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return item pairs `a < b`, once per shared group. Input rows must be distinct."""
    chunks = materialize(
        chunk_groups(df, group_cols, item_col, chunk_size).filter(
            "size(items) * chunks > 1"
        )
    )
    num_tasks = task_count_by_size(chunks)
    within_chunk_pairs = (
        chunks.repartition(num_tasks)
        .selectExpr("items", "posexplode(items) AS (place, a)")
        .selectExpr("a", "explode(slice(items, place + 2, size(items))) AS b")
    )
    large_group_chunks = chunks.filter("chunks > 1")
    paired_chunks = (
        large_group_chunks.filter("chunk > 0")
        .selectExpr(
            *group_cols, "items AS others", "explode(sequence(0, chunk - 1)) AS chunk"
        )
        .join(large_group_chunks, [*group_cols, "chunk"])
    )
    cross_chunk_pairs = (
        paired_chunks.repartition(num_tasks)
        .selectExpr("others", "explode(items) AS one")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
    )
    return within_chunk_pairs.unionByName(cross_chunk_pairs)
