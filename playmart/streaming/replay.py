"""Replay stored rows to a streaming job through a file source, one delivery at a time.

Use this to backfill a new streaming table, or to verify that a job recovers from a restart before
deploying it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sha1,
)
from pyspark.sql.streaming import DataStreamWriter

from playmart.session import session_settings
from playmart.sources.archive import to_single_line
from playmart.sources.folders import LINE_SEPARATOR, stream_lines
from playmart.storage import files

DELIVERIES = 3
MIN_ROWS_PER_FILE = 20_000
# One open writer per delivery saves each task from buffering its rows to sort them by delivery.
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(DELIVERIES + 1)
}


class Replay:
    """Deliveries staged in `<folder>/held`, with a `stream` of those moved to `<folder>/inbox`."""

    def __init__(
        self, spark: SparkSession, folder: str, read_stream: Callable[[str], DataFrame]
    ):
        self._spark, self._folder = spark, folder
        files.make_folder(spark, f"{folder}/inbox")
        self.deliveries = files.list_subfolders(spark, f"{folder}/held")
        self.stream = read_stream(f"{folder}/inbox")

    @classmethod
    def of_rows(
        cls, df: DataFrame, folder: str, delivery: Column | None = None
    ) -> Replay:
        """Replay `df` in lexicographic `delivery` order, or by default as chunks in stored order."""
        labeled_df = df.withColumn(
            "delivery", _delivery_index(df) if delivery is None else delivery
        )
        # Write enough files for every batch to use all cores.
        target_file_count = DELIVERIES * df.sparkSession.sparkContext.defaultParallelism
        rows_per_file = max(MIN_ROWS_PER_FILE, df.count() // target_file_count)
        writer = labeled_df.write.option("maxRecordsPerFile", rows_per_file)
        with session_settings(df.sparkSession, _CONCURRENT_WRITERS_CONF):
            writer.partitionBy("delivery").parquet(f"{folder}/held")
        reader = df.sparkSession.readStream.schema(df.schema)
        return cls(
            df.sparkSession, folder, reader.option("recursiveFileLookup", True).parquet
        )

    @classmethod
    def of_log_files(cls, lines: DataFrame, folder: str) -> Replay:
        """Replay archived log lines as text files, partitioned by their source file's `file_key`."""
        labeled_df = lines.select(
            pmod(F.hash("file_path"), lit(DELIVERIES)).alias("delivery"),
            file_key("file_path").alias("file_key"),
            to_single_line("line_text"),
        )
        writer = labeled_df.hint("rebalance", "file_key").write.partitionBy(
            "delivery", "file_key"
        )
        writer.text(f"{folder}/held", lineSep=LINE_SEPARATOR)
        return cls(
            lines.sparkSession, folder, partial(stream_lines, lines.sparkSession)
        )

    def release(self, delivery: str) -> None:
        """Move a delivery to the inbox, making all its files visible to the stream at once."""
        source_path, target_path = (
            f"{self._folder}/{subfolder}/{delivery}" for subfolder in ("held", "inbox")
        )
        files.move(self._spark, source_path, target_path)


def play(writer: DataStreamWriter, *feeds: Replay) -> None:
    """Run the streaming query until all `feeds` are processed, restarting it halfway through."""
    steps = list(zip_longest(*(feed.deliveries for feed in feeds)))
    midpoint = (len(steps) + 1) // 2
    for run_steps in (steps[:midpoint], steps[midpoint:]):
        query = writer.start()
        try:
            for step in run_steps:
                for feed, delivery in zip(feeds, step):
                    if delivery:
                        feed.release(delivery)
                # Call twice: the first call may return early if a poll started before the release.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()


def file_key(archived_path: str) -> Column:
    """Hash an archived file's path into a key that is safe to use as a folder name."""
    return sha1(archived_path)


def replayed_file_key(replayed_path: str) -> Column:
    """Extract the source file's `file_key` from a path written by `Replay.of_log_files`."""
    return regexp_extract(replayed_path, r"/file_key=(\w+)/[^/]*\z", 1)


def _delivery_index(df: DataFrame) -> Column:
    """Assign each row of `df` to one of `DELIVERIES` consecutive chunks of roughly equal size."""
    row_id = monotonically_increasing_id()
    probabilities = [i / DELIVERIES for i in range(1, DELIVERIES)]
    bounds = df.select(row_id.alias("place")).approxQuantile(
        "place", probabilities, 0.01
    )
    return sum(((row_id > bound).cast("int") for bound in bounds), lit(0))
