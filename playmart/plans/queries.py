"""Predefined queries that load a snapshot and build its star schema.

Queries that write tables use a temporary warehouse and read their results back from it.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    lit,
    when,
    zeroifnull,
)

from playmart.operators.frames import union_with_label
from playmart.operators.profile import profile_columns
from playmart.plans import export, load, star, stored_reads
from playmart.schemas import (
    ALL_TABLES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
    TableSpec,
)
from playmart.snapshot import Snapshot
from playmart.sources.archive import restore_log_files, restore_song_files
from playmart.storage.scratch import scratch_folder, temporary_folder
from playmart.storage.warehouse import Warehouse


def run_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log and song folders into all seven tables and return the fact table."""
    warehouse = Warehouse.temporary(spark)
    with Snapshot(spark, data_dir).raw_folders() as folders:
        load.run(warehouse, *folders, bundled_songs=True)
    return warehouse.read(SONGPLAYS)


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a staged warehouse twice; return each table's columns and before/after row counts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load.store_tables(warehouse, snapshot.events, snapshot.catalog, *STAGING_TABLES)
    counts_before = {
        t: warehouse.read(t).count() for t in ALL_TABLES if warehouse.exists(t)
    }
    load.reset(warehouse)
    load.reset(warehouse)

    def summarize_table(table: TableSpec) -> DataFrame:
        return warehouse.read(table).agg(
            lit(",".join(warehouse.last_commit(table).columns)).alias("column_names"),
            lit(counts_before.get(table)).cast("bigint").alias("rows_before"),
            F.count("*").alias("rows_after"),
        )

    return union_with_label(
        "table_name", {table.name: summarize_table(table) for table in ALL_TABLES}
    )


def stage_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both raw feeds and return row, null and distinct counts for each column."""
    warehouse = Warehouse.temporary(spark)
    with Snapshot(spark, data_dir).raw_folders() as folders:
        load.stage(warehouse, *folders, bundled_songs=True)
    return _column_counts(warehouse, STAGING_TABLES)


def transform_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema from the history; return row, null and distinct counts per column."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load.store_tables(warehouse, snapshot.events, snapshot.catalog, *STAR_TABLES)
    return _column_counts(warehouse, STAR_TABLES)


def rerun_append_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same feeds twice in append mode; return row counts and fact id statistics."""
    warehouse = Warehouse.temporary(spark)
    with Snapshot(spark, data_dir).raw_folders() as folders:
        load.run(warehouse, *folders, mode="append", bundled_songs=True)
        first_run_counts = dict(_row_counts(warehouse).collect())
        load.run(warehouse, *folders, mode="append", bundled_songs=True)

    def summarize_growth(table: TableSpec) -> DataFrame:
        df = warehouse.read(table)
        occurrences = df.groupBy(*df.drop("songplay_id").columns).count()
        counts = occurrences.agg(
            lit(first_run_counts[table.name]).cast("bigint").alias("rows_first"),
            zeroifnull(F.sum("count")).alias("rows_second"),
            F.count("*").alias("distinct_rows"),
        )
        if table is not SONGPLAYS:
            return counts
        id_aggs = {
            "distinct_ids": count_distinct("songplay_id"),
            "max_id": F.max("songplay_id"),
        }
        return counts.withColumns(
            {name: df.select(id_aggs[name]).scalar() for name in id_aggs}
        )

    return union_with_label(
        "table_name", {table.name: summarize_growth(table) for table in ALL_TABLES}
    )


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted with `songs` written but not committed, then resume it."""
    interrupted = Warehouse.temporary(spark)
    with Snapshot(spark, data_dir).raw_folders() as folders:
        tables_before_songs = ALL_TABLES[: ALL_TABLES.index(SONGS)]
        load.run(interrupted, *folders, tables=tables_before_songs, bundled_songs=True)
    interrupted.prepare(
        SONGS, star.build_songs(interrupted.read(STAGING_SONGS)), "overwrite"
    )

    restarted = Warehouse(spark, interrupted.root)
    resumed_tables = [table.name for table in load.resume(restarted)]
    table_name = col("table_name")
    load_order = lit([table.name for table in ALL_TABLES])
    return _row_counts(restarted).select(
        table_name,
        array_position(load_order, table_name).cast("int").alias("step_no"),
        when(table_name.isin(resumed_tables), "restart")
        .otherwise("first")
        .alias("written_by"),
        "row_count",
    )


def load_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load line-delimited JSON events from dated folders and return the staged rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with temporary_folder(spark, "log") as folder:
        load.stage_events(warehouse, restore_log_files(snapshot.log_lines, folder))
    return warehouse.read(STAGING_EVENTS)


def load_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song files, mapping JSON keys to columns by name, and return the staged rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with temporary_folder(spark, "songs") as folder:
        load.stage_songs(
            warehouse, restore_song_files(snapshot.song_files, folder), bundled=True
        )
    return warehouse.read(STAGING_SONGS)


def load_by_path_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load nested events, extracting each column using the snapshot's JSON path mapping."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    mapping = snapshot.nested_mapping()
    with temporary_folder(spark, "log") as folder:
        load.stage_events(
            warehouse, restore_log_files(snapshot.nested_lines, folder), mapping
        )
    return warehouse.read(STAGING_EVENTS)


def match_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play joined to every matching catalog song, before deduplication."""
    return star.with_start_time(Snapshot(spark, data_dir).matched_plays).select(
        "ts",
        "start_time",
        "user_id",
        "session_id",
        "artist",
        "song",
        "song_id",
        "artist_id",
    )


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with gapless ids assigned in arbitrary order."""
    return star.assign_songplay_ids(Snapshot(spark, data_dir).facts, reproducible=False)


def stable_songplay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with deterministic ids that are stable across rebuilds."""
    return star.assign_songplay_ids(Snapshot(spark, data_dir).facts)


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension, with one row per distinct user, name, gender and tier."""
    return star.build_users(Snapshot(spark, data_dir).events)


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song dimension, with one row per song variant in the catalog."""
    return Snapshot(spark, data_dir).songs


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist dimension, with one row per artist variant and numeric coordinates."""
    return Snapshot(spark, data_dir).artists


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, with calendar fields for each second that has a play."""
    return star.build_time(Snapshot(spark, data_dir).events)


def whole_number_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song and artist dimensions with whole-number durations and coordinates."""
    catalog = Snapshot(spark, data_dir).catalog
    songs = star.build_songs(catalog, whole_numbers=True)
    artists = star.build_artists(catalog, whole_numbers=True)
    return union_with_label(
        "table_name",
        {
            "songs": songs.selectExpr("song_id AS id", "title AS name", "duration"),
            "artists": artists.selectExpr(
                "artist_id AS id", "name", "latitude", "longitude"
            ),
        },
    )


def colocated_user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `songplays` and `users` bucketed by user; measure join fan-out from duplicate keys."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load.store_tables(warehouse, snapshot.events, snapshot.catalog, SONGPLAYS, USERS)
    return stored_reads.stored_join_inflation(warehouse)


def sorted_time_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2019, 12, 28),
    end: datetime = datetime(2020, 1, 4),
) -> DataFrame:
    """Write the time dimension, verify its sort order, and count active seconds in a range."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.write(TIME, star.build_time(snapshot.events))
    stored_reads.verify_sorted(warehouse, TIME)
    return stored_reads.active_seconds_by_hour(warehouse.read(TIME), start, end)


def export_wide_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalized fact table partitioned by month and return the exported rows."""
    snapshot = Snapshot(spark, data_dir)
    folder = f"{scratch_folder(spark, 'export')}/wide_songplays"
    users = star.build_users(snapshot.events)
    export.export_wide_songplays(
        folder, snapshot.facts, users, snapshot.songs, snapshot.artists
    )
    return export.read_export(spark, folder).drop(*export.WIDE_SONGPLAYS.partition_by)


def _row_counts(warehouse: Warehouse) -> DataFrame:
    count = F.count("*").alias("row_count")
    return union_with_label(
        "table_name", {t.name: warehouse.read(t).agg(count) for t in ALL_TABLES}
    )


def _column_counts(warehouse: Warehouse, tables: Iterable[TableSpec]) -> DataFrame:
    profiles = union_with_label(
        "table_name", {t.name: profile_columns(warehouse.read(t)) for t in tables}
    )
    return profiles.select(
        "table_name", "column_name", "row_count", "null_count", "distinct_count"
    )
