"""Predefined queries that replay a snapshot through the streaming jobs.

Each runs its job over several micro-batches, restarts it midway, and queries the output tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import DataStreamWriter

from playmart.functions.events import delivery_date, is_play
from playmart.ingest.admission import QUARANTINE
from playmart.operators.frames import union_all
from playmart.schemas import FACT_COLUMNS, TRACED_EVENTS
from playmart.snapshot import Snapshot
from playmart.storage.scratch import temporary_folder
from playmart.storage.warehouse import Warehouse
from playmart.streaming import activity, songplays, staging, visits
from playmart.streaming.replay import Replay, file_key, play, replayed_file_key


def stream_stage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage log files as they arrive and return staged and rejected row statistics per file."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with temporary_folder(spark, "replay") as folder:
        log_replay = Replay.of_log_files(snapshot.log_lines, folder)
        play(staging.stage_lines(log_replay.stream, warehouse), log_replay)
    ingested_df = union_all([warehouse.read(TRACED_EVENTS), warehouse.read(QUARANTINE)])
    file_stats = ingested_df.groupBy(replayed_file_key("file_path").alias("key")).agg(
        count_if(isnull("outcome")).alias("staged_rows"),
        count("outcome").alias("rejected_rows"),
        count_if(is_play()).alias("play_rows"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    file_paths = (
        snapshot.log_lines.select("file_path")
        .distinct()
        .withColumn("key", file_key("file_path"))
    )
    return file_paths.join(file_stats, "key").drop("key")


def stream_late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events with one day of allowed lateness and summarize each daily delivery by route."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with temporary_folder(spark, "replay") as folder:
        log_replay = Replay.of_rows(snapshot.log_lines, folder, delivery_date())
        play(staging.route_late_events(log_replay.stream, warehouse), log_replay)
    routed_events = union_all(
        map(warehouse.read, (staging.ON_TIME_EVENTS, staging.DIVERTED_EVENTS))
    )
    return routed_events.groupBy("delivery_date", "route", "cutoff_ts").agg(
        count("*").alias("records"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events and return the resulting songplays fact table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _replay_events(
        snapshot, partial(songplays.append_songplays, catalog=snapshot.catalog)
    )
    return warehouse.read(songplays.LIVE_SONGPLAYS).select(*FACT_COLUMNS)


def stream_match_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return plays joined to songs that arrive at most a week after them."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with temporary_folder(spark, "replay") as folder:
        log_replay = Replay.of_rows(snapshot.log_lines, f"{folder}/log")
        song_replay = Replay.of_rows(snapshot.song_files, f"{folder}/songs")
        play(
            songplays.match_feeds(log_replay.stream, song_replay.stream, warehouse),
            log_replay,
            song_replay,
        )
    return songplays.read_feed_matches(warehouse)


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events and return each user's latest profile and running totals."""
    warehouse = _replay_events(Snapshot(spark, data_dir), activity.track_users)
    return activity.user_totals(warehouse).read()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events and return requests, plays, errors and track time per hour and tier."""
    warehouse = _replay_events(Snapshot(spark, data_dir), activity.count_hours)
    return activity.hourly_activity(warehouse).read()


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events and return the top 10 songs by distinct listeners per 24-hour sliding window."""
    warehouse = _replay_events(Snapshot(spark, data_dir), activity.chart_trends)
    return activity.trending_songs(warehouse).read()


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events and return each user's visits, sessionized with a 30-minute inactivity gap."""
    warehouse = _replay_events(Snapshot(spark, data_dir), visits.track_visits)
    return visits.get_visits_table(warehouse).read()


def _replay_events(
    snapshot: Snapshot, build_writer: Callable[[DataFrame, Warehouse], DataStreamWriter]
) -> Warehouse:
    warehouse = Warehouse.temporary(snapshot.spark)
    with temporary_folder(snapshot.spark, "replay") as folder:
        event_replay = Replay.of_rows(snapshot.events, folder)
        play(build_writer(event_replay.stream, warehouse), event_replay)
    return warehouse
