"""Streaming jobs that incrementally load the songplays fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, date_sub, lit
from pyspark.sql.streaming import DataStreamWriter

from playmart.functions.time import HOUR_MS, SECOND_MS, week_start, epoch_period_index
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join, prefilter_by_batch_keys
from playmart.plans import star
from playmart.schemas import FACT_COLUMNS, TableSpec
from playmart.sources.feeds import check_log_lines, check_song_files
from playmart.sources.json_records import filter_valid_records
from playmart.storage.warehouse import Warehouse
from playmart.streaming.sinks import (
    MicroBatch,
    cached,
    weekly_partitioned_table,
    for_each_batch,
    with_time_partition_columns,
)

_SONG_ID_COLUMNS = {"song_id": "string", "artist_id": "string"}
_MATCH_KEY_COLUMNS = dict.fromkeys(star.MATCH_KEY, "string")
_PLAY_COLUMNS = {
    name: sql_type
    for name, sql_type in FACT_COLUMNS.items()
    if name not in _SONG_ID_COLUMNS
}

LIVE_SONGPLAYS = weekly_partitioned_table("live_songplays", FACT_COLUMNS)
ARRIVED_SONGS = TableSpec(
    "arrived_songs",
    {**_MATCH_KEY_COLUMNS, **_SONG_ID_COLUMNS, "modified_at": "timestamp_ntz"},
)
ARRIVED_PLAYS = weekly_partitioned_table(
    "arrived_plays", {**_MATCH_KEY_COLUMNS, **_PLAY_COLUMNS}
)
FEED_MATCHES = TableSpec(
    "feed_matches", {**FACT_COLUMNS, "modified_at": "timestamp_ntz"}
)


def append_songplays(
    events: DataFrame, warehouse: Warehouse, catalog: DataFrame
) -> DataStreamWriter:
    """Join an event stream to a static catalog and append new fact rows to `live_songplays`."""

    def process_batch(batch: MicroBatch) -> None:
        facts = _with_time_columns(star.match_catalog(batch.rows, catalog)).select(
            *LIVE_SONGPLAYS.columns
        )
        batch.append_unseen(LIVE_SONGPLAYS, facts)

    plays = star.plays(events).select(*star.FACT_INPUTS)
    return for_each_batch(
        plays, warehouse, "append_songplays", process_batch, [LIVE_SONGPLAYS]
    )


def match_feeds(
    log_lines: DataFrame,
    song_files: DataFrame,
    warehouse: Warehouse,
    max_delay_days: int = 7,
) -> DataStreamWriter:
    """Join plays to songs as both raw feeds stream in; read the result with `read_feed_matches`.

    A play matches a song file that arrived no later than `max_delay_days` after it. Each batch joins
    its plays to all songs so far, and its songs to stored plays recent enough to still match. Only
    stored rows that share a join key with the batch are shuffled. Unlike in a stream-stream join, a
    hot key such as a hit song is spread across tasks, and late plays are never dropped.
    """

    def join_plays_to_songs(plays_df: DataFrame, songs_df: DataFrame) -> DataFrame:
        first_arrivals = songs_df.groupBy(*_MATCH_KEY_COLUMNS, *_SONG_ID_COLUMNS).agg(
            F.min("modified_at").alias("modified_at")
        )
        return (
            lookup_join(plays_df, first_arrivals, star.MATCH_KEY)
            .filter(f"modified_at <= start_time + INTERVAL {max_delay_days:d} DAYS")
            .select(*FEED_MATCHES.columns)
        )

    def find_new_matches(new_plays: DataFrame, new_songs: DataFrame) -> DataFrame:
        min_play_date = new_songs.select(
            date_sub(F.min("modified_at"), max_delay_days)
        ).first()[0]
        recent_plays = warehouse.read(
            ARRIVED_PLAYS, col("week") >= week_start(lit(min_play_date))
        )
        candidate_plays = prefilter_by_batch_keys(
            recent_plays, new_songs, *star.MATCH_KEY
        )
        candidate_songs = prefilter_by_batch_keys(
            warehouse.read(ARRIVED_SONGS), new_plays, *star.MATCH_KEY
        )
        match_dfs = [
            join_plays_to_songs(new_plays, new_songs.unionByName(candidate_songs)),
            join_plays_to_songs(candidate_plays, new_songs),
        ]
        return union_all(match_dfs).distinct()

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            new_songs = batch_df.dropna(subset="modified_at").select(
                *ARRIVED_SONGS.columns
            )
            new_plays = batch_df.dropna(subset="start_time").select(
                *ARRIVED_PLAYS.columns
            )
            matches = find_new_matches(new_plays, new_songs)
            batch.commit(
                {
                    FEED_MATCHES: matches,
                    ARRIVED_SONGS: new_songs,
                    ARRIVED_PLAYS: new_plays,
                }
            )

    events = filter_valid_records(check_log_lines(log_lines))
    plays = _with_time_columns(star.plays(events)).select(*ARRIVED_PLAYS.columns)
    songs = filter_valid_records(check_song_files(song_files))
    combined_stream = union_all(
        [plays, star.select_with_match_key(songs, *_SONG_ID_COLUMNS, "modified_at")]
    )
    append_tables = [FEED_MATCHES, ARRIVED_SONGS, ARRIVED_PLAYS]
    return for_each_batch(
        combined_stream, warehouse, "match_feeds", process_batch, append_tables
    )


def read_feed_matches(warehouse: Warehouse) -> DataFrame:
    """Return the fact rows produced by `match_feeds`, each with its song's earliest arrival time."""
    matches = warehouse.read(FEED_MATCHES)
    return matches.groupBy(*FACT_COLUMNS).agg(
        F.min("modified_at").alias("song_arrived_at")
    )


def _with_time_columns(plays: DataFrame) -> DataFrame:
    start_ms = call_function("div", "ts", lit(SECOND_MS)) * SECOND_MS
    return with_time_partition_columns(
        star.with_start_time(plays), epoch_period_index(start_ms, HOUR_MS)
    )
