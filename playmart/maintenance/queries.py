"""Predefined queries that load a snapshot's history and then apply a maintenance operation."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, pmod, xxhash64

from playmart.functions.events import is_play
from playmart.maintenance import compaction, dimensions, privacy, retraction
from playmart.operators.frames import union_all
from playmart.plans import load, star
from playmart.schemas import (
    SONGPLAYS,
    SOURCED_EVENTS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
)
from playmart.snapshot import Snapshot
from playmart.sources.archive import restore_each_file
from playmart.sources.feeds import parse_events, parse_songs
from playmart.storage.scratch import materialize, temporary_folder
from playmart.storage.warehouse import Warehouse


def retract_log_delivery(
    spark: SparkSession, data_dir: str, prefix: str = "log_data/2020/02/2020-02-29"
) -> DataFrame:
    """Load the log batch, retract one day's files, and return the deleted star schema rows."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.write(SOURCED_EVENTS, parse_events(data.log_lines, "file_path"))
    events = warehouse.read(STAGING_EVENTS)
    warehouse.write_all(
        {
            STAGING_SONGS: lambda: data.catalog,
            SONGPLAYS: lambda: star.build_songplays(events, data.catalog),
            USERS: lambda: star.build_users(events),
            TIME: lambda: star.build_time(events),
        }
    )
    return retraction.retract_files(warehouse, col("file_path").startswith(prefix))


def compact_star_tables(
    spark: SparkSession, data_dir: str, num_batches: int = 8
) -> DataFrame:
    """Append the star schema in batches, compact it, and return row and file counts per table."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    builders = load.star_builders(data.events, data.catalog)
    builders[SONGPLAYS] = lambda: star.assign_songplay_ids(
        data.facts, reproducible=False
    )
    tables = {table: materialize(build()) for table, build in builders.items()}
    for batch_id in range(num_batches):
        in_batch = pmod(xxhash64("*"), lit(num_batches)) == batch_id
        batch_builders = {
            table: partial(df.where, in_batch) for table, df in tables.items()
        }
        warehouse.write_all(batch_builders, "append")
    return compaction.compact_tables(warehouse)


def upsert_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one current row per user, upsert the new log batch, and return the table."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    dimensions.upsert_users(warehouse, data.events)
    dimensions.upsert_users(warehouse, parse_events(data.log_lines))
    return warehouse.read(dimensions.CURRENT_USERS)


def merge_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per song id, upsert the new song files, and return the table."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    dimensions.upsert_staged_songs(warehouse, data.catalog)
    dimensions.upsert_song_files(
        warehouse, parse_songs(data.song_files, "modified_at", "file_path")
    )
    return warehouse.read(dimensions.CURRENT_SONGS)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's subscription tiers with their validity periods."""
    return dimensions.build_level_history(Snapshot(spark, data_dir).events)


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, erase users who closed their account, and return the audit records."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load.store_tables(
        warehouse, data.events, data.catalog, STAGING_EVENTS, SONGPLAYS, USERS
    )
    return privacy.erase_closed_accounts(warehouse)


def sample_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a 10% sample of users and return its event and matched play counts per user."""
    data = Snapshot(spark, data_dir)
    sample_warehouse = Warehouse.temporary(spark)
    privacy.copy_sample(sample_warehouse, data.events, data.catalog)
    songs = star.select_with_match_key(sample_warehouse.read(STAGING_SONGS))
    return (
        star.join_catalog(sample_warehouse.read(STAGING_EVENTS), songs, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            count_if(is_play() & isnotnull("catalog_rows")).alias("matched_plays"),
        )
    )
