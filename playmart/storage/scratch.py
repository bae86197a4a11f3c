"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing here lives on an executor, so losing one costs a task retry and never a result.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playmart.session import session_settings
from playmart.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_root(spark: SparkSession) -> str:
    configured_root = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_root:
        return configured_root
    if re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        return f"file:{tempfile.gettempdir()}"
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def application_folder(spark: SparkSession) -> str:
    """Return this application's shared scratch folder, which is deleted on exit."""
    root = _get_checkpoint_root(spark)
    if root not in _application_folders:
        _application_folders[root] = files.create_temp_folder(spark, root, "playmart-")
    return _application_folders[root]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new shared folder path, deleted when the `scratch_scope` or application ends."""
    return files.new_unique_folder(
        _scope.get() or application_folder(spark), f"{purpose}-"
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new shared folder path and delete it when the `with` block exits."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        files.delete_if_owned(spark, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data that this thread wrote inside the block.

    Long-running applications should wrap each unit of work in a scope to limit scratch usage.
    """
    with temporary_folder(spark, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint folder, if unset, so iterative MLlib algorithms can truncate lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{application_folder(spark)}/checkpoints")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to scratch storage as Parquet and reading them back.

    Besides truncating the lineage, Parquet enables column pruning and gives the optimiser accurate
    size statistics, so that it broadcasts the result only when that is safe.
    """
    folder = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize_in_passes(
    spark: SparkSession, num_passes: int, build_pass: Callable[[int], DataFrame]
) -> DataFrame:
    """Materialize the union of `build_pass(i)` over all passes; `num_passes` must be at least 1.

    Each pass's scratch and shuffle files are deleted before the next, leaving only its output.
    """
    folder = scratch_folder(spark, "rows")
    for pass_index in range(num_passes):
        with scratch_scope(spark), session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            pass_df = build_pass(pass_index)
            pass_df.write.mode("append").parquet(folder)
    materialized_df = spark.read.schema(pass_df.schema).parquet(folder)
    _table_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results; call only after all reads have finished."""
    for df in dfs:
        files.delete_if_owned(df.sparkSession, _table_folders.pop(df))


class IterationCheckpoint:
    """Materialized state of an iterative job; only the latest iteration is kept on disk."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)

    def advance(self, rows: DataFrame) -> None:
        """Replace the state with `rows`, which may be derived from the current state."""
        previous_df, self.rows = self.rows, materialize(rows)
        release(previous_df)
