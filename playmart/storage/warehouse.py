"""A directory of Parquet tables with atomic writes.

Spark writes every change into a new *segment* folder. A small commit record then lists the
folders that make up the table::

    <root>/songplays/_commit-0.json
    <root>/songplays/segment_id=s3f9c.../part-00000.parquet

Data files are never moved or overwritten, so the last committed version stays readable if a job
fails at any point, even on an object store. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, Literal, get_args

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import TableSpec
from playmart.storage import catalog, files
from playmart.storage.catalog import SEGMENT
from playmart.storage.layout import RangePartitioning, write_parquet
from playmart.storage.scratch import scratch_folder, scratch_scope

WriteMode = Literal["overwrite", "append", "replace_partitions"]
CommitMetadata = Mapping[str, Any]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A table's state at one version; `note` holds metadata that writers need after a restart.

    `origin` is the segment that last created or overwrote the table, `next_id` is the next unused
    surrogate key of a numbered table, and `published` maps each catalog name to its columns.
    """

    version: int = 0
    folders: list[str] = field(default_factory=list)
    columns: Mapping[str, str] = field(default_factory=dict)
    buckets: int = 0
    note: CommitMetadata = field(default_factory=dict)
    origin: str = ""
    next_id: int = 0
    published: Mapping[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class PreparedWrite:
    """A segment that has been written but not yet committed."""

    table: TableSpec
    segment: str
    mode: WriteMode
    buckets: int
    base_version: int
    next_id: int


class Warehouse:
    """Reads and writes the tables stored under `root`.

    If `buckets` is unset, existing tables keep their bucket count and new ones get one per core.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.buckets = buckets

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, deleted when the application ends."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def folder(self, table: TableSpec) -> str:
        """Return the path of the folder that holds the table's segments."""
        return f"{self.root}/{table.name}"

    def last_commit(self, table: TableSpec) -> Commit:
        """Return the latest valid commit, which has no folders if the table does not exist."""
        commits = [Commit()]
        for slot in (0, 1):
            commit_json = files.read_control_file(
                self.spark, self._commit_path(table, slot)
            )
            with suppress(json.JSONDecodeError):
                commits.append(Commit(**json.loads(commit_json or "")))
        return max(commits, key=lambda commit: commit.version)

    def exists(self, table: TableSpec) -> bool:
        """Return whether the table exists, even if it is empty."""
        return bool(self.last_commit(table).folders)

    def as_stored(self, table: TableSpec) -> TableSpec:
        """Return `table` merged with its stored schema, so that a rewrite loses no columns."""
        return replace(
            table, columns={**table.columns, **self.last_commit(table).columns}
        )

    def paths(self, table: TableSpec) -> list[str]:
        """Return the paths of the table's committed data folders, oldest first."""
        folders = self.last_commit(table).folders
        if not folders:
            raise LookupError(f"there is no table {table.name} in {self.root}")
        return [f"{self.folder(table)}/{name}" for name in folders]

    def read(
        self,
        table: TableSpec,
        where: Column | None = None,
        folders: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the committed table or the given `folders`; `where` may use layout columns."""
        base_path = self.folder(table)
        paths = (
            self.paths(table)
            if folders is None
            else [f"{base_path}/{name}" for name in folders]
        )
        df = (
            self.spark.read.schema(table.stored_ddl)
            .option("basePath", base_path)
            .parquet(*paths)
        )
        df = df if where is None else df.filter(where)
        return df.selectExpr(*(f"`{name}`" for name in table.columns))

    def read_last_append(self, table: TableSpec) -> DataFrame:
        """Read the rows added by the most recent append."""
        return self.read(table, folders=self.last_commit(table).folders[-1:])

    def publish(self, table: TableSpec, name: str) -> DataFrame:
        """Register the table in the catalog as `name`; later commits by any process update it.

        Raises an error if `name` is taken by a catalog entry that does not belong to this table.
        """
        catalog.require_name_available(self.spark, name, self.folder(table))
        previous = self.last_commit(table)
        published = {**previous.published, name: list(table.columns)}
        new_commit = replace(
            previous, version=previous.version + 1, published=published
        )
        self._record(table, previous, new_commit)
        return self.spark.table(name)

    def create(self, *tables: TableSpec) -> None:
        """Create each missing table as an empty table with its declared schema."""
        empty_df = self.spark.range(0).limit(0)
        self.write_all(
            {
                table: partial(
                    empty_df.selectExpr,
                    *(f"NULL AS `{name}`" for name in table.columns),
                )
                for table in tables
                if not self.exists(table)
            }
        )

    def drop(self, table: TableSpec) -> None:
        """Drop the table and its rows if it exists."""
        previous = self.last_commit(table)
        if previous.folders:
            self._record(
                table,
                previous,
                Commit(previous.version + 1, published=previous.published),
            )

    def write(
        self,
        table: TableSpec,
        df: DataFrame,
        mode: WriteMode = "overwrite",
        note: CommitMetadata | None = None,
    ) -> None:
        """Write and commit `df`, which may be derived from the table itself.

        `replace_partitions` is a dynamic partition overwrite: only partitions in `df` are replaced.
        """
        self.commit(self.prepare(table, df, mode), note)

    def write_all(
        self,
        builders: Mapping[TableSpec, Callable[[], DataFrame | None]],
        mode: WriteMode = "overwrite",
        note: CommitMetadata | None = None,
    ) -> None:
        """Build and write independent tables concurrently, and commit them in the given order.

        Each table is committed as soon as it and those before it are written, so a failure does not
        roll back earlier tables. A table is skipped if its builder returns None.
        """

        def build_and_prepare(table: TableSpec) -> PreparedWrite | None:
            with scratch_scope(self.spark):
                df = builders[table]()
                return None if df is None else self.prepare(table, df, mode)

        with_job_context = inheritable_thread_target(self.spark)
        try:
            with ThreadPoolExecutor() as pool:
                for future in [
                    pool.submit(with_job_context(build_and_prepare), table)
                    for table in builders
                ]:
                    if prepared := future.result():
                        self.commit(prepared, note)
        except Exception:
            for table in builders:
                self.discard_unused(table)
            raise

    def compact(
        self, table: TableSpec, keep: int = 0, note: CommitMetadata | None = None
    ) -> None:
        """Compact all but the `keep` oldest folders into one segment, using the table's layout."""
        stored_spec = self.as_stored(table)
        to_compact = self.last_commit(table).folders[keep:]
        self.commit(
            self.prepare(
                stored_spec, self.read(stored_spec, folders=to_compact), "append"
            ),
            note,
            to_compact,
        )

    def prepare(
        self,
        table: TableSpec,
        df: DataFrame,
        mode: WriteMode,
        ranges: RangePartitioning | None = None,
    ) -> PreparedWrite:
        """Write `df` to a new segment that is not visible to readers until it is committed."""
        if mode not in get_args(WriteMode):
            raise ValueError(f"mode must be one of {get_args(WriteMode)}, not {mode!r}")
        if mode == "replace_partitions" and not table.partition_by:
            raise ValueError(f"{table.name} has no partitions to replace")
        base, next_id = self.last_commit(table), 0
        buckets = (
            self.buckets or base.buckets or self.spark.sparkContext.defaultParallelism
        )
        if base.folders and mode != "overwrite":
            buckets, next_id = base.buckets, base.next_id
        folder = files.new_unique_folder(self.folder(table), f"{SEGMENT}=s")
        write_parquet(df, table, folder, buckets, next_id, ranges)
        segment = folder.rpartition("/")[2]
        if table.numbered:
            max_id = (
                self.read(table, folders=[segment])
                .agg(F.max(table.primary_key))
                .first()[0]
            )
            next_id = next_id if max_id is None else max(next_id, max_id + 1)
        return PreparedWrite(table, segment, mode, buckets, base.version, next_id)

    def commit(
        self,
        write: PreparedWrite,
        note: CommitMetadata | None = None,
        replacing: Collection[str] = (),
    ) -> None:
        """Commit a prepared segment and merge `note` into the table's commit metadata.

        For an append that rewrites existing data, `replacing` lists the segments or leaf partition
        folders it supersedes.
        """
        table = write.table
        previous = self.last_commit(write.table)
        base = Commit() if write.mode == "overwrite" else previous
        if write.mode == "replace_partitions":
            written_partitions = {
                _partition_path(leaf)
                for leaf in self.leaf_folders(table, [write.segment])
            }
            leaves = self.leaf_folders(table, previous.folders)
            replacing = [
                leaf for leaf in leaves if _partition_path(leaf) in written_partitions
            ]
        retained_folders = self._without(table, base.folders, set(replacing))
        if previous.version != write.base_version and (
            retained_folders != previous.folders or table.numbered
        ):
            raise RuntimeError(
                f"another writer changed {table.name} while it was being written"
            )
        new_commit = Commit(
            version=previous.version + 1,
            folders=[*retained_folders, write.segment],
            columns={**base.columns, **table.columns},
            buckets=write.buckets,
            note={**previous.note, **(note or {})},
            origin=base.origin or write.segment,
            next_id=write.next_id,
            published=previous.published,
        )
        self._record(table, previous, new_commit)
        for name in replacing:
            files.delete_if_owned(self.spark, f"{self.folder(table)}/{name}")

    def leaf_folders(self, table: TableSpec, folders: list[str]) -> list[str]:
        """Recursively expand a commit's folders into their leaf partition folders."""
        leaves = []
        for name in folders:
            if name.count("/") == len(table.partition_by):
                leaves.append(name)
            else:
                subfolders = files.list_subfolders(
                    self.spark, f"{self.folder(table)}/{name}"
                )
                leaves += self.leaf_folders(
                    table, [f"{name}/{child}" for child in subfolders]
                )
        return leaves

    def unused_folders(self, table: TableSpec) -> list[str]:
        """List replaced or uncommitted folders that are still on disk and safe to delete."""
        referenced = set(self.last_commit(table).folders)
        partial_segments = {_segment(name) for name in referenced} - referenced
        segments = set(files.list_subfolders(self.spark, self.folder(table)))
        on_disk = (segments - partial_segments) | set(
            self.leaf_folders(table, sorted(partial_segments))
        )
        unused = (
            name
            for name in sorted(on_disk - referenced)
            if name.startswith(f"{SEGMENT}=")
        )
        return [f"{self.folder(table)}/{name}" for name in unused]

    def discard_unused(self, table: TableSpec) -> None:
        """Delete unused folders written by this run; those from other runs stay on disk."""
        for folder in self.unused_folders(table):
            files.delete_if_owned(self.spark, folder)

    def report_leftovers(self, job_name: str, tables: Iterable[TableSpec]) -> list[str]:
        """Return the unused folders of `tables`, warning that the job is incomplete if any exist."""
        unused = [folder for table in tables for folder in self.unused_folders(table)]
        if unused:
            log.warning(
                "%s is incomplete until these folders are deleted: %s", job_name, unused
            )
        return unused

    def _without(
        self, table: TableSpec, folders: list[str], excluded: set[str]
    ) -> list[str]:
        """Return `folders` minus `excluded`, expanding partly excluded segments into leaf folders."""
        affected_segments = set(map(_segment, excluded))
        retained = []
        for name in (name for name in folders if name not in excluded):
            candidates = (
                self.leaf_folders(table, [name])
                if name in affected_segments
                else [name]
            )
            retained += [
                candidate for candidate in candidates if candidate not in excluded
            ]
        return retained

    def _commit_path(self, table: TableSpec, version: int) -> str:
        # Alternate between two files so that a torn write leaves the previous commit intact.
        return f"{self.folder(table)}/_commit-{version % 2}.json"

    def _record(self, table: TableSpec, previous: Commit, new_commit: Commit) -> None:
        path = self._commit_path(table, new_commit.version)
        files.write_control_file(self.spark, path, json.dumps(asdict(new_commit)))
        self._update_names(table, new_commit)
        for segment in set(map(_segment, previous.folders)) - set(
            map(_segment, new_commit.folders)
        ):
            files.delete_if_owned(self.spark, f"{self.folder(table)}/{segment}")

    def _update_names(self, table: TableSpec, commit: Commit) -> None:
        stored_spec = replace(table, columns=commit.columns)
        base_path = self.folder(table)
        for name, columns in commit.published.items():
            if commit.folders:
                leaves = self.leaf_folders(table, commit.folders)
                catalog.register_table(
                    self.spark,
                    name,
                    columns,
                    stored_spec,
                    base_path,
                    leaves,
                    commit.buckets,
                )
            else:
                catalog.unregister_table(self.spark, name, base_path)


def _segment(folder: str) -> str:
    return folder.partition("/")[0]


def _partition_path(folder: str) -> str:
    return folder.partition("/")[2]
