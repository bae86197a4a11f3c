"""Rollback of log files loaded in error, without a full reload or access to the raw files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from playmart.functions.time import epoch_ms_to_timestamp
from playmart.maintenance.facts import read_days_of
from playmart.maintenance.loaded_files import remember_staged_files
from playmart.maintenance.removal import matching, remove_rows
from playmart.operators.frames import union_with_label
from playmart.operators.joins import find_new_rows, prefilter_by_batch_keys
from playmart.plans.load import star_builders
from playmart.schemas import SONGPLAYS, SOURCED_EVENTS, STAGING_SONGS, TIME, USERS
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse


def retract_files(warehouse: Warehouse, file_filter: Column) -> DataFrame:
    """Retract the staged log files that match `file_filter`, a predicate on `file_path`.

    A row of `songplays`, `users` or `time` is deleted if and only if no remaining event produces
    it. Other fact rows keep their ids, and the nightly load does not re-ingest the files. Staging
    is committed last, so a failed retraction is safe to retry. Returns the deleted star schema
    rows.
    """
    staged = warehouse.read(SOURCED_EVENTS)
    catalog = warehouse.read(STAGING_SONGS)
    retracted = materialize(staged.filter(file_filter))
    remaining = staged.filter(~file_filter.eqNullSafe(True))
    start_time = epoch_ms_to_timestamp("ts")
    # Only events that share these keys with a retracted event can produce the same row.
    keys_by_table = {
        SONGPLAYS: [start_time, "user_id"],
        USERS: ["user_id"],
        TIME: [start_time],
    }

    removed = {}
    for table, keys in keys_by_table.items():
        candidates = materialize(star_builders(retracted, catalog)[table]())
        retained = star_builders(
            prefilter_by_batch_keys(remaining, retracted, *keys), catalog
        )[table]()
        to_delete = materialize(find_new_rows(candidates, retained))
        target = (
            read_days_of(warehouse, to_delete)
            if table is SONGPLAYS
            else warehouse.read(table)
        )
        removed[table.name] = materialize(matching(target, to_delete))
        key_columns = [table.primary_key] if table.numbered else table.columns
        remove_rows(warehouse, table, removed[table.name].select(*key_columns))
    if not retracted.isEmpty():
        remember_staged_files(warehouse)
        remove_rows(
            warehouse,
            SOURCED_EVENTS,
            materialize(retracted.select("file_path").distinct()),
        )
    return union_with_label("table_name", removed).select(
        "table_name", "songplay_id", "start_time", "user_id", "level", "song_id"
    )
