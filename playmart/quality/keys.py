"""Audits of primary and foreign key constraints, which are declared but not enforced on load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull

from playmart.operators.frames import union_with_label
from playmart.schemas import TableSpec

Tables = Mapping[TableSpec, DataFrame]


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate values of `key` as strings, with their row counts."""
    return (
        df.groupBy(key)
        .agg(count("*").alias("row_count"))
        .filter(isnull(key) | (col("row_count") > 1))
        .select(col(key).cast("string").alias("key_value"), "row_count")
    )


def find_orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null values of `column` missing from `parent` as strings, with their row counts.

    Both sides are reduced to one row per key before the join to avoid skew.
    """
    key_counts = (
        child.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("child_rows"))
    )
    valid_keys = parent.select(col(parent_key).alias(column)).distinct()
    return key_counts.join(valid_keys, column, "left_anti").select(
        col(column).cast("string").alias("orphan_value"), "child_rows"
    )


def audit_primary_keys(tables: Tables) -> DataFrame:
    """Run `find_key_violations` on the declared primary key of each table."""
    return union_with_label(
        "table_name",
        {
            table.name: find_key_violations(df, table.primary_key)
            for table, df in tables.items()
        },
    )


def audit_foreign_keys(children: Tables, parents: Tables) -> DataFrame:
    """Run `find_orphan_keys` on every foreign key declared by the child tables."""
    return union_with_label(
        "foreign_key",
        {
            f"{table.name}.{column}": find_orphan_keys(
                df, column, parents[parent], parent.primary_key
            )
            for table, df in children.items()
            for column, parent in table.foreign_keys.items()
        },
    )
