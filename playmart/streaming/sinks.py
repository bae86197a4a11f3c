"""Idempotent sinks that write each micro-batch to warehouse tables exactly once.

Spark retries a batch after a failure. Each table records a query's latest batch ID in the same
commit as the batch's rows, and skips batches it has already committed.

The jobs must not drop late events, so they cannot use watermarks, and without watermarks a state
store would grow without bound. State about past events is kept in week-partitioned tables instead.
A batch reads only the hours it touches and shuffles only the stored rows it could duplicate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import DataStreamWriter

from playmart.functions.time import HOUR_MS, utc_date, week_start
from playmart.operators.days import touched_hours
from playmart.operators.joins import find_new_rows, prefilter_by_batch_keys
from playmart.schemas import TableSpec
from playmart.storage.scratch import scratch_scope
from playmart.storage.warehouse import Warehouse, WriteMode

# Compact the small segments of this many batches into one, so each row is rewritten only once.
MERGE_EVERY = 64


@dataclass(frozen=True)
class MicroBatch:
    """The `rows` of one streaming micro-batch, with methods to commit its results idempotently."""

    warehouse: Warehouse
    query_id: str
    number: int
    rows: DataFrame

    def is_committed(self, table: TableSpec) -> bool:
        """Return whether this batch is already committed to `table`, as can happen on a retry."""
        return (
            self.warehouse.last_commit(table).note.get(self.query_id, -1) >= self.number
        )

    def commit(
        self,
        outputs: Mapping[TableSpec, DataFrame],
        mode: WriteMode = "append",
        **note: int | None,
    ) -> None:
        """Commit `outputs` in order with `note` as metadata, skipping tables that have this batch."""
        builders = {
            table: lambda rows=rows: rows
            for table, rows in outputs.items()
            if not self.is_committed(table)
        }
        self.warehouse.write_all(builders, mode, {self.query_id: self.number, **note})

    def append_unseen(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        """Append the new, deduplicated `rows` to a `weekly_partitioned_table` and read them back."""
        if not self.is_committed(table):
            with cached(rows):
                existing_df = read_batch_hours(self.warehouse, table, rows)
                self.commit(
                    {
                        replace(table, arranged=True): find_new_rows(
                            rows, existing_df, "hour"
                        )
                    }
                )
        return self.warehouse.read_last_append(table)


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[MicroBatch], None],
    append_tables: Sequence[TableSpec] = (),
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` on each batch and checkpoints to the warehouse.

    The `append_tables` are created if missing and compacted periodically.
    """
    warehouse.create(*append_tables)

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        # The query ID survives restarts but changes with a new checkpoint, where batch IDs reset to 0.
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = MicroBatch(warehouse, query_id or name, batch_id, rows)
        for table in append_tables:
            last_commit = warehouse.last_commit(table)
            num_compacted = last_commit.note.get("merged_segments", 0)
            if len(
                last_commit.folders
            ) - num_compacted >= MERGE_EVERY and not batch.is_committed(table):
                warehouse.compact(
                    table, num_compacted, {"merged_segments": num_compacted + 1}
                )
        with scratch_scope(warehouse.spark):
            process_batch(batch)

    checkpoint_path = f"{warehouse.root}/_checkpoints/{name}"
    return stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", checkpoint_path
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within a `with` block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def weekly_partitioned_table(name: str, columns: Mapping[str, str]) -> TableSpec:
    """Define a table with `columns` and an epoch `hour` column, partitioned by `week`."""
    return TableSpec(
        name, {**columns, "hour": "bigint", "week": "date"}, partition_by=("week",)
    )


def with_time_partition_columns(rows: DataFrame, hour: Column) -> DataFrame:
    """Add the `hour` and `week` columns required by a `weekly_partitioned_table`."""
    day = utc_date(col("hour") * HOUR_MS)
    return rows.withColumn("hour", hour).withColumn("week", week_start(day))


def read_batch_hours(
    warehouse: Warehouse, table: TableSpec, batch_df: DataFrame
) -> DataFrame:
    """Read a batch's hours from a `weekly_partitioned_table` via partition pruning and data skipping."""
    return warehouse.read(table, touched_hours(batch_df, "hour", "week"))


class UpsertTable:
    """A merge-on-read table with one current row per `key`, supporting upserts and deletes.

    A batch appends only its changes, so its cost does not grow with the table. Reads resolve each
    key to its latest version, and older versions are compacted away every `compact_every` batches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: TableSpec,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self._warehouse = warehouse
        self._columns = list(table.columns)
        self._key = key
        self._compact_every = compact_every
        versioned_columns = {**table.columns, "version": "bigint", "deleted": "boolean"}
        self._versions = replace(table, columns=versioned_columns)
        warehouse.create(self._versions)

    def read(
        self, where: Column | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, applying filters before resolving versions.

        `where` is a predicate on key columns. `keys` holds a subset of the key columns; all rows
        that match it are returned, but the result may include others too.
        """
        versions = self._warehouse.read(self._versions, where)
        if keys is not None:
            versions = prefilter_by_batch_keys(versions, keys, *keys.columns)
        return self._current(versions).select(*self._columns)

    def upsert(
        self, batch: MicroBatch, rows: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Delete the keys in `deleted`, then upsert `rows`, in a single commit."""
        changes = rows.select(*self._columns, lit(False).alias("deleted"))
        if deleted is not None:
            tombstones = deleted.select(*self._key, lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        last_commit = self._warehouse.last_commit(self._versions)
        changes = changes.withColumn("version", lit(last_commit.version))
        if len(last_commit.folders) < self._compact_every:
            batch.commit({self._versions: changes})
        else:
            compacted_df = self._current(
                changes.unionByName(self._warehouse.read(self._versions))
            )
            batch.commit({self._versions: compacted_df}, "overwrite")

    def _current(self, versions: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*self._key).orderBy(desc("version"), "deleted")
        ranked_df = versions.withColumn("age", row_number().over(window_spec))
        return ranked_df.filter("age = 1 AND NOT deleted")
