"""Size-based heuristics for broadcasting and partitioning DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull

# Maximum uncompressed size of a broadcast.
MAX_BROADCAST_BYTES = 128 * 2**20
# Upper bound on a value's size within a row, excluding string contents.
_BYTES_PER_VALUE = 24
# Below this on-disk size, processing data in place is faster than shuffling it.
_MIN_REPARTITION_BYTES = 256 * 2**10
# Typical maximum size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20
_STORED_BYTES_PER_TASK = 16 * 2**20
# A task can sort or group this many rows of a few hundred bytes in memory.
ROWS_PER_TASK = 500_000
# Minimum target row count per output file, to avoid small files.
_MIN_ROWS_PER_FILE = 20_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate for `rows`, based only on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether `rows`, which must have a flat schema, fits within `MAX_BROADCAST_BYTES`.

    Compressed data can expand arbitrarily, so a small estimate is verified with a scan. Always
    returns False when Spark's automatic broadcast joins are disabled.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    if estimate_size_bytes(rows) > MAX_BROADCAST_BYTES:
        return False
    string_bytes = (
        zeroifnull(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_bytes, lit(_BYTES_PER_VALUE * len(rows.columns)))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def task_count_by_size(df: DataFrame) -> int:
    """Return the task count for a file-backed DataFrame: one per core, or more if it is large."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, estimate_size_bytes(df) // _STORED_BYTES_PER_TASK)


def task_count_by_rows(df: DataFrame, fanout: int = 1) -> int:
    """Return a task count that limits each task to about `ROWS_PER_TASK` rows.

    Each row of the file-backed `df` is assumed to expand into `fanout` rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, df.count() * fanout // ROWS_PER_TASK + 1)


def write_task_count(*dfs: DataFrame) -> int:
    """Size a write of all `dfs` like `task_count_by_rows`, but idle cores to avoid small files."""
    row_count = sum(df.count() for df in dfs)
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(
        min(cores, row_count // _MIN_ROWS_PER_FILE), row_count // ROWS_PER_TASK + 1
    )


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition `rows` by a unique `key` if there may be too few row groups to use all cores.

    Useful before expensive work such as parsing. Large tables are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if _MIN_REPARTITION_BYTES < estimate_size_bytes(rows) < cores * _ROW_GROUP_BYTES:
        return rows.repartition(cores, *key)
    return rows
