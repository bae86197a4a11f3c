"""Exact co-occurrence counts for item pairs that share a minimum number of groups.

Small groups are counted directly, at a bounded cost per row. Large groups use prefix filtering
(Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins", ICDE 2006): a pair that
shares n groups is still generated when each item excludes its n - 1 largest, so those memberships
are deferred and looked up only for the candidate pairs. A skewed group, even one with a third of
all rows, therefore generates no pairs itself but is still counted exactly. Only items that occur
in n or more large groups are paired within a large group, in chunks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from playmart.operators.joins import lookup_join
from playmart.operators.pairs import CHUNK_SIZE, candidate_pairs
from playmart.operators.ranking import top_k
from playmart.storage.scratch import materialize


def count_cooccurrences(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    min_shared: int,
    size_threshold: int = CHUNK_SIZE,
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_shared` groups, in both directions.

    Returns `item`, `other`, their group counts `item_groups` and `other_groups`, and `shared`.
    Duplicate rows and rows with nulls are ignored. Groups above `size_threshold` are treated as
    large, which affects only performance.
    """
    deduplicated = materialize(df.select(*group_cols, item_col).dropna().distinct())
    # Pairs dominate the shuffle, so use numeric ids, which are a quarter the size of string ids.
    items = materialize(
        deduplicated.groupBy(item_col)
        .count()
        .filter(col("count") >= min_shared)
        .withColumn("id", monotonically_increasing_id())
    )
    members = lookup_join(deduplicated, items, item_col).select(*group_cols, "id")
    group_sizes = members.groupBy(*group_cols).agg(count("*").alias("size"))
    large_groups = materialize(group_sizes.filter(col("size") > size_threshold))

    if min_shared == 1 or large_groups.isEmpty():
        pairs = _count_pairs(members, group_cols, size_threshold)
    else:
        large_group_members = materialize(
            lookup_join(members, large_groups, group_cols)
        )
        deferred = top_k(
            large_group_members, ["id"], [desc("size"), *group_cols], min_shared - 1
        )
        prefixes = materialize(members.join(deferred, [*group_cols, "id"], "left_anti"))
        pairs = _count_pairs(prefixes, group_cols, size_threshold)
        pairs = _add_deferred_group_counts(
            pairs, deferred, large_group_members, group_cols, min_shared
        )

    symmetric_pairs = pairs.filter(col("shared") >= min_shared).selectExpr(
        "stack(2, a, b, b, a) AS (a, b)", "shared"
    )
    with_item = lookup_join(
        symmetric_pairs, items.toDF("item", "item_groups", "a"), "a"
    )
    return lookup_join(with_item, items.toDF("other", "other_groups", "b"), "b").drop(
        "a", "b"
    )


def _count_pairs(
    members: DataFrame, group_cols: Sequence[str], chunk_size: int
) -> DataFrame:
    pairs = candidate_pairs(members, group_cols, "id", chunk_size)
    return pairs.groupBy("a", "b").agg(count("*").alias("shared"))


def _add_deferred_group_counts(
    pairs: DataFrame,
    deferred: DataFrame,
    large_group_members: DataFrame,
    group_cols: Sequence[str],
    min_shared: int,
) -> DataFrame:
    """Add to each pair's count the groups that contain both items but were deferred for either."""
    # The collected lists are bounded: each item has fewer than `min_shared` deferred groups.
    deferred_by_item = materialize(
        deferred.groupBy("id").agg(collect_list(struct(*group_cols)).alias("aside"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, deferred_by_item.toDF(side, f"aside_{side}"), side, "left"
        )
    unchecked = coalesce(
        array_union("aside_a", "aside_b"), "aside_a", "aside_b", array()
    )
    candidates = materialize(
        pairs.select("a", "b", "shared", unchecked.alias("unchecked")).filter(
            col("shared") + size("unchecked") >= min_shared
        )
    )
    verified = candidates.select("a", "b", inline("unchecked"))
    for side in "ab":
        side_members = large_group_members.select(*group_cols, col("id").alias(side))
        verified = lookup_join(verified, side_members, [*group_cols, side], "left_semi")
    return (
        candidates.drop("unchecked")
        .unionByName(verified.select("a", "b", lit(1).alias("shared")))
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
