"""Compaction of the small, overlapping files that repeated appends leave in star schema tables."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, regexp_extract, zeroifnull

from playmart.operators.frames import union_with_label
from playmart.operators.sizing import task_count_by_rows
from playmart.schemas import STAR_TABLES, TableSpec
from playmart.sources.folders import list_files
from playmart.storage.catalog import SEGMENT
from playmart.storage.layout import RangePartitioning, file_key_ranges
from playmart.storage.warehouse import Warehouse


def compact_tables(
    warehouse: Warehouse,
    file_bytes: int = 128 * 2**20,
    tables: Iterable[TableSpec] = STAR_TABLES,
) -> DataFrame:
    """Compact each table into files of about `file_bytes` if that reduces its file count.

    Rows, ids, bucketing and sort order are preserved, and the new files are validated before each
    table is committed. Returns the row and file counts before and after compaction, and the
    validation results, per `table_name`.
    """
    return union_with_label(
        "table_name", {t.name: _compact_table(warehouse, t, file_bytes) for t in tables}
    )


def _compact_table(
    warehouse: Warehouse, table: TableSpec, file_bytes: int
) -> DataFrame:
    commit = warehouse.last_commit(table)
    original_df = warehouse.read(table)
    rows_before, changed_rows = original_df.count(), 0
    files_before, num_groups, total_bytes, max_group_bytes = _measure(warehouse, table)
    num_ranges = max(math.ceil(total_bytes / file_bytes), 1)
    already_compacted = commit.note.get("compacted") == [commit.folders, file_bytes]
    if not already_compacted and files_before > num_groups + num_ranges - 1:
        # If every group fits in one file, use one task per group so each task sorts only one file.
        partitioning = (
            RangePartitioning(num_groups, whole_groups=True)
            if max_group_bytes <= file_bytes
            else RangePartitioning(num_ranges)
        )
        write = warehouse.prepare(table, original_df, "append", partitioning)
        compacted_df = warehouse.read(table, folders=[write.segment])
        changed_rows = _count_changed_rows(original_df, compacted_df)
        if changed_rows or not _find_unsorted_files(compacted_df, table).isEmpty():
            warehouse.discard_unused(table)
            raise RuntimeError(
                f"the rewritten {table.name} has other rows or is out of order"
            )
        warehouse.commit(
            write, {"compacted": [[write.segment], file_bytes]}, commit.folders
        )

    current_df = warehouse.read(table)
    return current_df.agg(
        lit(rows_before).cast("bigint").alias("rows_before"),
        count("*").alias("rows_after"),
        count_distinct(table.primary_key).alias("distinct_keys"),
        lit(changed_rows).cast("bigint").alias("changed_rows"),
        lit(files_before).cast("bigint").alias("files_before"),
        lit(_measure(warehouse, table)[0]).cast("bigint").alias("files_after"),
    ).withColumn(
        "unsorted_files",
        _find_unsorted_files(current_df, table).select(count("*")).scalar(),
    )


def _measure(warehouse: Warehouse, table: TableSpec) -> tuple[int, int, int, int]:
    """Return the file count, (partition, bucket) group count, total bytes and max group bytes."""
    partition = regexp_extract("path", f".*/{SEGMENT}=[^/]*(.*)/", 1)
    bucket = regexp_extract("path", r"_(\d+)\.[^/]*\z", 1)
    listing = list_files(warehouse.spark, warehouse.paths(table))
    groups = listing.groupBy(partition, bucket).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )
    aggregates = F.sum("files"), count("*"), F.sum("bytes"), F.max("bytes")
    return tuple(groups.agg(*map(zeroifnull, aggregates)).first())


def _count_changed_rows(before: DataFrame, after: DataFrame) -> int:
    """Count the rows in the symmetric difference of two DataFrames, including duplicates."""
    signed = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    # Repartition first so scan tasks do not build an aggregation hash table of all their rows.
    repartitioned = signed.repartition(task_count_by_rows(before), *before.columns)
    diffs = repartitioned.groupBy(*before.columns).agg(
        F.abs(F.sum("_sign")).alias("_balance")
    )
    return diffs.agg(zeroifnull(F.sum("_balance"))).first()[0]


def _find_unsorted_files(df: DataFrame, table: TableSpec) -> DataFrame:
    return file_key_ranges(df, table.primary_key).filter("descends")
