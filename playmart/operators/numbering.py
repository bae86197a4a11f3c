"""Gapless row numbers and running totals without a single-partition window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from playmart.storage.scratch import materialize

# Number of low bits in which `monotonically_increasing_id` stores the row index within a partition.
_ROW_INDEX_BITS = 33


def with_surrogate_key(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str] = (),
    start: int = 0,
    step: int = 1,
) -> DataFrame:
    """Prepend a bigint column `key_col` that counts from `start` in increments of `step`.

    With `order_by`, keys follow that order and are deterministic if there are no ties. Omitting it
    saves a shuffle, but keys are then assigned in arbitrary order.

    Rows are numbered within each partition, then offset by the row counts of preceding partitions.
    Local indexes are materialized first so that task retries stay consistent with those counts.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        df.select(
            spark_partition_id().alias("_part"),
            monotonically_increasing_id()
            .bitwiseAND(2**_ROW_INDEX_BITS - 1)
            .alias("_place"),
            "*",
        )
    )
    row_index = _partition_offset(indexed, count("*")) + col("_place")
    return indexed.select((start + row_index * step).alias(key_col), *df.columns)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive running total for each named amount, which must be a non-null integer.

    Sums are computed within each range partition, then offset by the totals of preceding ones.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).select(
            spark_partition_id().alias("_part"), "*"
        )
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: _partition_offset(partitioned, F.sum(amount))
        + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return partitioned.withColumns(totals).drop("_part")


def _partition_offset(materialized: DataFrame, agg_expr: Column) -> Column:
    """Return a column with the sum of `agg_expr` over all partitions preceding each row's own."""
    totals = dict(materialized.groupBy("_part").agg(agg_expr).collect())
    partition_ids = range(max(totals, default=0))
    offsets = list(accumulate((totals.get(i, 0) for i in partition_ids), initial=0))
    return from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_part")]
