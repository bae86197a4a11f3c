"""Write DataFrames as Parquet in the physical layout declared by their table spec."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    explode,
    expr,
    isnull,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from playmart.operators.numbering import with_surrogate_key
from playmart.operators.sizing import task_count_by_rows
from playmart.schemas import EVEN_LANE, HOT_LANE, LANE, TableSpec
from playmart.storage.scratch import materialize, scratch_scope

# Keeps files small enough for one task to check or rewrite.
MAX_ROWS_PER_FILE = 20_000_000
# A file's sort order is checked in slices of this many rows.
ROWS_PER_SLICE = 10_000


class RangePartitioning(NamedTuple):
    """The number of write tasks, and whether each (partition, bucket) group stays in one task."""

    tasks: int
    whole_groups: bool = False


def write_parquet(
    rows: DataFrame,
    table: TableSpec,
    folder: str,
    buckets: int,
    first_id: int = 0,
    ranges: RangePartitioning | None = None,
) -> None:
    """Write `rows` to the new `folder`, bucketed, partitioned or sorted as `table` specifies.

    Missing surrogate keys are assigned starting at `first_id`, reusing the layout shuffle. A table
    with a primary key is range-partitioned by `ranges`; if omitted, Spark picks the task count.
    """
    needs_key = table.numbered and table.primary_key not in rows.columns
    input_cols = [
        name for name in table.columns if not (needs_key and name == table.primary_key)
    ]
    df = rows.selectExpr(
        *(f"CAST(`{c}` AS {table.columns[c]}) AS `{c}`" for c in input_cols)
    )
    df = df.withColumns({c: expr(sql) for c, (_, sql) in table.layout_columns.items()})
    isolate_hot_keys = LANE in table.partition_by
    if not needs_key:
        df = (
            _with_hot_key_lane(df, table.bucket_by, buckets) if isolate_hot_keys else df
        )
        sort_cols = [table.primary_key] if table.primary_key else input_cols
        # Rows that already have surrogate keys are unique, so they need no deduplication.
        dedup = table.merges_copies and not table.numbered
        _save(
            _repartition_for_write(df, table, buckets, sort_cols, ranges, dedup),
            table,
            folder,
            buckets,
        )
        return
    with scratch_scope(rows.sparkSession):
        if isolate_hot_keys:
            # Materialize so that hot key detection does not recompute upstream joins and shuffles.
            df = _with_hot_key_lane(materialize(df), table.bucket_by, buckets)
        sorted_df = _repartition_for_write(
            df, table, buckets, input_cols, ranges, table.merges_copies
        )
        keyed_df = with_surrogate_key(sorted_df, table.primary_key, start=first_id)
        _save(keyed_df, table, folder, buckets)


def _with_hot_key_lane(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Assign null keys, and keys that exceed half an average bucket, to the hot-key partition.

    There are fewer than `2 * buckets` such keys. They are found with a top-k sketch, whose error
    can only misclassify keys near the threshold. That affects balance but never correctness.
    """
    k = 2 * buckets
    top_k = expr(f"approx_top_k(`{key}`, {k}, {min(50 * k, 1_000_000)})")
    hot_keys_df = rows.agg(top_k.alias("top"), count("*").alias("total")).select(
        F.filter("top", lambda entry: entry["count"] * k > col("total"))["item"]
    )
    is_hot = isnull(key) | array_contains(hot_keys_df.scalar(), col(key))
    return rows.withColumn(LANE, when(is_hot, HOT_LANE).otherwise(EVEN_LANE))


def _repartition_for_write(
    rows: DataFrame,
    table: TableSpec,
    buckets: int,
    sort_cols: list[str],
    ranges: RangePartitioning | None,
    dedup: bool,
) -> DataFrame:
    """Repartition `rows` so that write tasks are balanced and each produces few files."""
    if table.arranged:
        return rows
    if not table.primary_key and not dedup:
        return (
            rows.hint("rebalance", *table.partition_by) if table.partition_by else rows
        )
    # Range partitioning on (partition, bucket, sort columns) spreads a large bucket over many
    # tasks while adding at most one file per task.
    bucket = (
        {"_bucket": pmod(F.hash(table.bucket_by), lit(buckets))}
        if table.bucket_by
        else {}
    )
    group_cols = [*table.partition_by, *bucket]
    all_sort_cols = list(dict.fromkeys([*group_cols, *sort_cols]))
    range_cols = (
        group_cols if ranges and ranges.whole_groups and group_cols else all_sort_cols
    )
    num_partitions_arg = [ranges.tasks] if ranges else []
    partitioned_df = rows.withColumns(bucket).repartitionByRange(
        *num_partitions_arg, *range_cols
    )
    # Duplicates land in the same range partition, so deduplication needs no extra shuffle.
    output_df = partitioned_df.distinct() if dedup else partitioned_df
    return output_df.sortWithinPartitions(*all_sort_cols).drop(*bucket)


def _save(rows: DataFrame, table: TableSpec, folder: str, buckets: int) -> None:
    writer = rows.write.format("parquet").options(
        path=folder, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    if table.partition_by:
        writer = writer.partitionBy(*table.partition_by)
    if not table.bucket_by:
        writer.save()
        return
    # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
    temp_table = f"playmart_{uuid.uuid4().hex}"
    writer.bucketBy(buckets, table.bucket_by).sortBy(table.primary_key).saveAsTable(
        temp_table
    )
    rows.sparkSession.sql(f"DROP TABLE {temp_table}")


def file_key_ranges(scan_df: DataFrame, key: str) -> DataFrame:
    """Return each file's `low` and `high` key from a full scan; `descends` flags unsorted files."""
    # Inside a struct a null key compares as the lowest value, matching nulls-first sort order.
    df = scan_df.select(
        "_metadata.file_path", "_metadata.row_index", struct(key).alias("key")
    )
    # Slices overlap by one row, so every row is compared with its predecessor.
    slice_ids = sequence(
        *(expr(f"(row_index + {n}) div {ROWS_PER_SLICE}") for n in (0, 1))
    )
    slice_window = Window.partitionBy("file_path", "slice").orderBy("row_index")
    return (
        df.withColumn("slice", explode(slice_ids))
        .repartition(task_count_by_rows(scan_df), "file_path", "slice")
        .withColumn("descends", col("key") < lag("key").over(slice_window))
        .groupBy("file_path")
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            bool_or("descends").alias("descends"),
        )
    )


def unsorted_files(scan_df: DataFrame, key: str) -> DataFrame:
    """Return Parquet files that are not sorted by `key` or overlap an earlier file's key range."""
    preceding_files = Window.orderBy("low", "high").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        file_key_ranges(scan_df, key)
        .withColumn("overlaps", col("low") <= F.max("high").over(preceding_files))
        .filter("descends OR overlaps")
        .select("file_path")
    )
