"""Queries that take advantage of the stored star schema's bucketing and sort order."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from playmart.schemas import HOT_LANE, LANE, SONGPLAYS, USERS, TableSpec
from playmart.storage.catalog import register_table
from playmart.storage.layout import unsorted_files
from playmart.storage.warehouse import Warehouse


def read_colocated(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    """Read a bucketed table, excluding its hot-key partitions, for shuffle-free joins on the key.

    A bucketed scan reads each bucket in a single task, which is why hot keys are stored separately.
    """
    spark = warehouse.spark
    commit = warehouse.last_commit(table)
    folder = warehouse.folder(table)
    version_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{folder}/{commit.folders}")
    name = f"playmart_{version_id.hex}_{table.name}"
    if not spark.catalog.tableExists(name):
        leaf_paths = warehouse.leaf_folders(table, commit.folders)
        non_hot_paths = [
            path for path in leaf_paths if f"{LANE}={HOT_LANE}" not in path.split("/")
        ]
        register_table(
            spark,
            name,
            list(table.columns),
            table,
            folder,
            non_hot_paths,
            commit.buckets,
        )
    return spark.table(name)


def join_by_user(
    warehouse: Warehouse, join_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Join the hot and non-hot fact partitions to `users` with `join_fn` and union the results.

    Non-hot keys use a bucketed join with no exchange. Rows with hot or null user ids are read in
    even splits, like any large table. After appends, a user may appear in both sets of partitions.
    """
    users = read_colocated(warehouse, USERS)
    hot_facts = warehouse.read(SONGPLAYS, col(LANE) == HOT_LANE)
    return join_fn(read_colocated(warehouse, SONGPLAYS), users).unionByName(
        join_fn(hot_facts, users)
    )


def stored_join_inflation(warehouse: Warehouse) -> DataFrame:
    """Compute `user_join_inflation` for the stored tables."""
    return (
        join_by_user(warehouse, user_join_inflation)
        .groupBy("user_id")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.max("user_rows").alias("user_rows"),
            F.sum("joined_rows").alias("joined_rows"),
            F.sum("same_level_rows").alias("same_level_rows"),
        )
    )


def user_join_inflation(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Measure per-user fan-out of the join to `users`, with and without `level` in the join key.

    Both sides are pre-aggregated by user and tier, so the fanned-out rows are never produced.
    """

    def count_by_tier(df: DataFrame, prefix: str) -> DataFrame:
        grouped = df.groupBy("user_id", col("level").alias(f"{prefix}_level"))
        return grouped.agg(count("*").alias(f"{prefix}_rows"))

    fact_counts = count_by_tier(songplays, "fact")
    user_counts = count_by_tier(users, "user")
    per_fact_tier = (
        fact_counts.join(user_counts.hint("merge"), "user_id")
        .groupBy("user_id", "fact_level", "fact_rows")
        .agg(
            F.sum("user_rows").alias("user_rows"),
            expr("sum(IF(fact_level = user_level, user_rows, 0))").alias(
                "same_level_users"
            ),
        )
    )
    return per_fact_tier.groupBy("user_id").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.max("user_rows").alias("user_rows"),
        expr("sum(fact_rows * user_rows)").alias("joined_rows"),
        expr("sum(fact_rows * same_level_users)").alias("same_level_rows"),
    )


def verify_sorted(warehouse: Warehouse, table: TableSpec) -> None:
    """Raise `ValueError` unless every file is sorted by primary key and no key ranges overlap."""
    violation = unsorted_files(warehouse.read(table), table.primary_key).first()
    if violation:
        raise ValueError(
            f"{table.name} is not in {table.primary_key} order: {violation.file_path}"
        )


def active_seconds_by_hour(
    time_dim: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count the seconds in which a play started, per hour in the UTC range [`start`, `end`)."""
    start_ts, end_ts = (
        lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
    )
    # Parquet statistics are not used to skip data for timestamp_ntz filters, so also filter on the
    # calendar fields, which are equally well clustered in a table sorted by time.
    year, month = col("year"), col("month")
    start_month_filter = (year > start.year) | (
        (year == start.year) & (month >= start.month)
    )
    end_month_filter = (year < end.year) | ((year == end.year) & (month <= end.month))
    return (
        time_dim.filter(start_month_filter & end_month_filter)
        .filter((col("start_time") >= start_ts) & (col("start_time") < end_ts))
        .groupBy("year", "month", "day", "hour", "week")
        .agg(
            count("*").alias("active_seconds"),
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
        )
    )
