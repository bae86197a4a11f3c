"""Running this package's array code inside Spark tasks, on input of bounded size."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import playmart
from playmart.llm.arrays import run_start_mask
from playmart.session import session_settings
from playmart.storage import files
from playmart.storage.scratch import application_folder, materialize

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_shipped_to: set[str] = set()


def _ship_library(spark: SparkSession) -> None:
    """Let executors import the library, unless it came as an archive, which they then have too."""
    package = Path(playmart.__file__).parent
    application = spark.sparkContext.applicationId
    if application in _shipped_to or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    path = f"{application_folder(spark)}/playmart-{application}.zip"
    files.write_bytes(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _shipped_to.add(application)


def release_unused_memory() -> None:
    """Hand what Arrow and NumPy have freed back to the system.

    Their two allocators each keep their own peak for reuse, and a worker lives through all stages
    of a job, so it would otherwise come to hold the sum of those peaks.
    """
    pa.default_memory_pool().release_unused()
    if trim := sys.platform == "linux" and getattr(
        ctypes.CDLL(None), "malloc_trim", None
    ):
        trim(0)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """`mapInArrow` for a function that calls into this library."""
    _ship_library(rows.sparkSession)

    def tidy_between(batches: Batches) -> Batches:
        for batch in batches:
            yield batch
            release_unused_memory()

    def apply(batches: Batches) -> Batches:
        yield from function(tidy_between(batches))
        release_unused_memory()

    apply.__name__ = function.__name__
    return rows.mapInArrow(apply, schema)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that calls into this library with one Arrow array for each argument."""
    _ship_library(spark)

    def apply(*columns):
        result = function(*columns)
        release_unused_memory()
        return result

    apply.__name__ = function.__name__
    return arrow_udf(apply, returns)


def checkpoint_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and free the shuffle files that led to them.

    A corpus job then needs the disk of its largest step instead of that of all its steps.
    """
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def split_ranges_by_size(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive index ranges whose sizes add up to `limit` plus one item."""
    sizes = np.asarray(sizes, np.int64)
    cuts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // limit))
    return pairwise([*cuts.tolist(), len(sizes)])


def whole_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by numeric `keys` so that no group is split; groups must be bounded.

    Each batch comes with the row numbers at which its groups begin, followed by its length.
    """
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        bounds = np.flatnonzero(run_start_mask(*(rows[key].to_numpy() for key in keys)))
        if len(bounds) > 1:
            yield rows.slice(0, bounds[-1]), bounds
        unfinished = [rows.slice(bounds[-1])]
    for rows in unfinished:
        yield rows, np.array([0, len(rows)])
