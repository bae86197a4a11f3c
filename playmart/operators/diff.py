"""Multiset comparison of two DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def diff_tables(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between two DataFrames, treating nulls as equal.

    `side` is 'missing' if `expected` has more occurrences and 'extra' if `actual` does; `copies` is
    the absolute difference. A single signed count covers both directions.
    """
    columns = expected.columns
    count_diff = col("_surplus")
    return (
        actual.withColumn("_surplus", lit(1))
        .unionByName(expected.withColumn("_surplus", lit(-1)))
        .groupBy(*columns)
        .agg(F.sum(count_diff).alias("_surplus"))
        .filter(count_diff != 0)
        .select(
            *columns,
            when(count_diff > 0, "extra").otherwise("missing").alias("side"),
            F.abs(count_diff).alias("copies"),
        )
    )
