"""Batch load steps: reset, stage, transform, and resume an interrupted run."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from playmart.plans import star
from playmart.schemas import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    SOURCED_EVENTS,
    SOURCED_SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
    TableSpec,
)
from playmart.sources.feeds import LOG_MAPPING
from playmart.sources.folders import read_json_auto, read_json_paths
from playmart.sources.json_records import JsonMapping
from playmart.storage import files
from playmart.storage.warehouse import CommitMetadata, Warehouse, WriteMode

Builders = dict[TableSpec, Callable[[], DataFrame | None]]


@dataclass(frozen=True)
class LoadRun:
    """Parameters of a full load, persisted so that it can be resumed without arguments."""

    run_id: str
    log_folder: str
    song_folder: str
    log_paths: list[str]
    mode: WriteMode
    buckets: int | None
    whole_numbers: bool = False
    bundled_songs: bool = False


def reset(warehouse: Warehouse) -> list[str]:
    """Recreate all seven tables empty, with their schemas; other tables are not affected.

    A run deletes only the data it wrote itself. Returns the folders that still hold dropped data
    from earlier runs; that storage is not reclaimed until they are deleted.
    """
    _save_request(warehouse, None)
    for table in ALL_TABLES:
        warehouse.drop(table)
    warehouse.create(*ALL_TABLES)
    return warehouse.report_leftovers("the reset", ALL_TABLES)


def publish(warehouse: Warehouse, database: str) -> None:
    """Expose the seven tables to SQL as `<database>.<table>`, reflecting all later commits."""
    warehouse.create(*ALL_TABLES)
    for table in ALL_TABLES:
        warehouse.publish(table, f"{database}.{table.name}")


def stage_events(
    warehouse: Warehouse,
    log_folder: str,
    mapping: JsonMapping = LOG_MAPPING,
    mode: WriteMode = "overwrite",
) -> None:
    """Load every log file below `log_folder`; one invalid record stores nothing."""
    warehouse.write(
        SOURCED_EVENTS, read_json_paths(warehouse.spark, log_folder, mapping), mode
    )


def stage_songs(
    warehouse: Warehouse,
    song_folder: str,
    mode: WriteMode = "overwrite",
    bundled: bool = False,
) -> None:
    """Load every song file below `song_folder`; one invalid record stores nothing."""
    songs = read_json_auto(warehouse.spark, song_folder, STAGING_SONGS, bundled)
    warehouse.write(SOURCED_SONGS, songs, mode)


def stage(
    warehouse: Warehouse,
    log_folder: str,
    song_folder: str,
    mapping: JsonMapping = LOG_MAPPING,
    mode: WriteMode = "overwrite",
    bundled_songs: bool = False,
) -> None:
    """Load both feeds, unfiltered, committing the events and then the songs."""
    builders = _staging_builders(
        warehouse, log_folder, song_folder, mapping, bundled_songs
    )
    warehouse.write_all(builders, mode)


def transform(
    warehouse: Warehouse, mode: WriteMode = "overwrite", whole_numbers: bool = False
) -> None:
    """Populate the fact table and its four dimensions from the stored staging tables.

    Append mode adds all rows derived from staging without deduplicating against existing rows, and
    continues the fact table's id sequence. Use `playmart.maintenance.facts` to add only new rows.
    `whole_numbers` truncates durations and coordinates to whole numbers.
    """
    builders = _stored_star_builders(warehouse, whole_numbers)
    warehouse.write_all(
        builders, mode, build_coverage_metadata(warehouse, whole_numbers)
    )


def run(
    warehouse: Warehouse,
    log_folder: str,
    song_folder: str,
    mapping: JsonMapping = LOG_MAPPING,
    mode: WriteMode = "overwrite",
    tables: Collection[TableSpec] = ALL_TABLES,
    whole_numbers: bool = False,
    bundled_songs: bool = False,
) -> None:
    """Stage both feeds and populate the star schema, committing one table at a time.

    Use `resume` to finish a run that was interrupted or limited to a subset of `tables`. Set
    `bundled_songs` if each song file is a JSON text sequence containing multiple songs.
    """
    spark = warehouse.spark
    request = LoadRun(
        run_id=uuid.uuid4().hex,
        log_folder=files.qualify_path(spark, log_folder),
        song_folder=files.qualify_path(spark, song_folder),
        log_paths=list(mapping.paths),
        mode=mode,
        buckets=warehouse.buckets,
        whole_numbers=whole_numbers,
        bundled_songs=bundled_songs,
    )
    _save_request(warehouse, request)
    _write_tables(warehouse, request, tables)


def resume(warehouse: Warehouse) -> list[TableSpec]:
    """Write the tables that the last run has not committed, and return them.

    Uncommitted output is never read. If another process wrote it, it is left on disk and reported.
    """
    request_json = files.read_control_file(warehouse.spark, _request_path(warehouse))
    if not request_json:
        raise LookupError(f"there is no load to resume in {warehouse.root}")
    request = LoadRun(**json.loads(request_json))
    remaining = [
        table
        for table in ALL_TABLES
        if warehouse.last_commit(table).note.get("run_id") != request.run_id
    ]
    for table in remaining:
        warehouse.discard_unused(table)
    _write_tables(
        Warehouse(warehouse.spark, warehouse.root, request.buckets), request, remaining
    )
    warehouse.report_leftovers("cleaning up after the stopped run", ALL_TABLES)
    return remaining


def build_coverage_metadata(
    warehouse: Warehouse, whole_numbers: bool
) -> CommitMetadata:
    """Build star table commit metadata recording all staging folders and `whole_numbers`."""
    folders = [
        name
        for table in STAGING_TABLES
        for name in warehouse.last_commit(table).folders
    ]
    return {"covers": folders, "whole_numbers": whole_numbers}


def star_builders(
    events: DataFrame, catalog: DataFrame, whole_numbers: bool = False
) -> Builders:
    """Return a builder for each star schema table, in commit order.

    The fact table's surrogate keys are assigned on write.
    """
    return {
        SONGPLAYS: lambda: star.fact_rows(events, catalog),
        USERS: lambda: star.build_users(events),
        SONGS: lambda: star.build_songs(catalog, whole_numbers),
        ARTISTS: lambda: star.build_artists(catalog, whole_numbers),
        TIME: lambda: star.build_time(events),
    }


def store_tables(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame, *tables: TableSpec
) -> None:
    """Populate the given subset of the seven tables from already typed events and songs."""
    staging = {STAGING_EVENTS: lambda: events, STAGING_SONGS: lambda: catalog}
    warehouse.write_all(
        _filter_builders(tables, staging | _builders_for_writing(events, catalog))
    )


def _builders_for_writing(
    events: DataFrame, catalog: DataFrame, whole_numbers: bool = False
) -> Builders:
    fact_override = {
        SONGPLAYS: lambda: star.fact_rows(events, catalog, merged_on_write=True)
    }
    return star_builders(events, catalog, whole_numbers) | fact_override


def _write_tables(
    warehouse: Warehouse, request: LoadRun, tables: Collection[TableSpec]
) -> None:
    # Store the run id in each table's commit to keep the data and run progress consistent.
    metadata = {"run_id": request.run_id}
    mapping = JsonMapping(STAGING_EVENTS, request.log_paths)
    folders = request.log_folder, request.song_folder
    staging = _staging_builders(warehouse, *folders, mapping, request.bundled_songs)
    warehouse.write_all(_filter_builders(tables, staging), request.mode, metadata)
    star_schema = _stored_star_builders(warehouse, request.whole_numbers)
    coverage = build_coverage_metadata(warehouse, request.whole_numbers)
    warehouse.write_all(
        _filter_builders(tables, star_schema), request.mode, {**metadata, **coverage}
    )


def _staging_builders(
    warehouse: Warehouse,
    log_folder: str,
    song_folder: str,
    mapping: JsonMapping,
    bundled: bool,
) -> Builders:
    return {
        SOURCED_EVENTS: lambda: read_json_paths(warehouse.spark, log_folder, mapping),
        SOURCED_SONGS: lambda: read_json_auto(
            warehouse.spark, song_folder, STAGING_SONGS, bundled
        ),
    }


def _stored_star_builders(warehouse: Warehouse, whole_numbers: bool) -> Builders:
    events = warehouse.read(STAGING_EVENTS)
    catalog = warehouse.read(STAGING_SONGS)
    return _builders_for_writing(events, catalog, whole_numbers)


def _filter_builders(tables: Collection[TableSpec], builders: Builders) -> Builders:
    names = {table.name for table in tables}
    return {table: build for table, build in builders.items() if table.name in names}


def _request_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_last_load.json"


def _save_request(warehouse: Warehouse, request: LoadRun | None) -> None:
    request_json = json.dumps(asdict(request)) if request else ""
    files.write_control_file(warehouse.spark, _request_path(warehouse), request_json)
