"""Transformations that build the star schema from the two staging tables.

Every table is deduplicated on all columns, not by key. A user who changed tier or an artist who is
credited in two ways therefore has several rows, and reports reduce a dimension to one row per key
before joining it (see `playmart.plans.lookups`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, isnull

from playmart.functions.events import is_play
from playmart.functions.numbers import parse_number_strict
from playmart.functions.time import calendar_fields, epoch_ms_to_timestamp
from playmart.operators.dedup import deduplicate_by_fingerprint
from playmart.operators.joins import broadcast_or_split_join
from playmart.operators.numbering import with_surrogate_key
from playmart.schemas import FACT_COLUMNS, SONGS, USERS

# Catalog join key: the log identifies a song only by artist name and title.
MATCH_KEY = ("artist", "song")
# The event columns required to build the fact table.
FACT_INPUTS = (
    *MATCH_KEY,
    "ts",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
)


def plays(events: DataFrame) -> DataFrame:
    """Filter events to song plays."""
    return events.filter(is_play())


def select_with_match_key(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select catalog `columns` plus artist name and title, aliased to the log's column names."""
    return catalog.selectExpr("artist_name AS artist", "title AS song", *columns)


def join_catalog(
    events: DataFrame,
    songs: DataFrame,
    how: str = "inner",
    on: Sequence[str] = MATCH_KEY,
) -> DataFrame:
    """Join events to the distinct rows of `songs`, a catalog scan, with counts in `catalog_rows`.

    A small catalog is broadcast to avoid shuffling the log. For a larger catalog, the most played
    songs are broadcast and only the remaining plays are shuffled.
    """
    lookup = songs.groupBy(*songs.columns).agg(count("*").alias("catalog_rows"))
    return broadcast_or_split_join(events, lookup, on, how, size_bound=songs)


def match_catalog(play_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `song_id` and `artist_id` to plays by exact match on artist name and title.

    Unmatched plays are dropped, and plays with several matches produce one row per match. The
    catalog is deduplicated first, so duplicate catalog rows never cause fan-out.
    """
    songs = select_with_match_key(catalog, "song_id", "artist_id")
    return join_catalog(play_events, songs).drop("catalog_rows")


def find_unmatched_plays(play_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the plays with no catalog match, which `match_catalog` drops."""
    # Spark would push an anti join below the projections on the plays and shuffle the wide rows.
    joined = join_catalog(play_events, select_with_match_key(catalog), "left")
    return joined.filter(isnull("catalog_rows")).drop("catalog_rows")


def with_start_time(events: DataFrame) -> DataFrame:
    """Add `start_time`, the event timestamp truncated to the second."""
    return events.withColumn("start_time", epoch_ms_to_timestamp("ts"))


def select_fact_columns(matched_plays: DataFrame) -> DataFrame:
    """Project matched plays to the fact columns without deduplicating."""
    return with_start_time(matched_plays).select(*FACT_COLUMNS)


def deduplicate_facts(matched_plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct fact rows, collapsing requests retried within the same second.

    If `columns` are given, only those are returned and the rest are shuffled as a fingerprint.
    """
    facts = select_fact_columns(matched_plays)
    return deduplicate_by_fingerprint(facts, *columns) if columns else facts.distinct()


def fact_rows(
    events: DataFrame, catalog: DataFrame, merged_on_write: bool = False
) -> DataFrame:
    """Build the fact rows without their surrogate key.

    `merged_on_write` defers deduplication to a table with `merges_copies` set, saving a shuffle.
    """
    matched = match_catalog(plays(events), catalog)
    return (
        select_fact_columns(matched) if merged_on_write else deduplicate_facts(matched)
    )


def assign_songplay_ids(
    facts: DataFrame, first_id: int = 0, reproducible: bool = True
) -> DataFrame:
    """Add a gapless `songplay_id`.

    Reproducible ids are ordered by the fact columns, time first, so they are stable across
    rebuilds. This costs one more shuffle than assigning ids in arbitrary order.
    """
    order_by = list(FACT_COLUMNS) if reproducible else []
    return with_surrogate_key(facts, "songplay_id", order_by, start=first_id)


def build_songplays(
    events: DataFrame, catalog: DataFrame, first_id: int = 0, reproducible: bool = True
) -> DataFrame:
    """Build the fact table: one row per play and matching catalog song, with a surrogate key."""
    return assign_songplay_ids(fact_rows(events, catalog), first_id, reproducible)


def build_dimension(staged: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """Return the distinct combinations of `columns` among rows with a non-null `key`."""
    return staged.filter(isnotnull(key)).select(*columns).distinct()


def build_users(events: DataFrame) -> DataFrame:
    """Build the user dimension from all events, not just plays."""
    return build_dimension(events, "user_id", USERS.columns)


def build_songs(catalog: DataFrame, whole_numbers: bool = False) -> DataFrame:
    """Build the song dimension; `whole_numbers` truncates durations before deduplication."""
    if whole_numbers:
        catalog = catalog.withColumn(
            "duration", expr("CAST(duration div 1 AS decimal(18,0))")
        )
    return build_dimension(catalog, "song_id", SONGS.columns)


def build_artists(catalog: DataFrame, whole_numbers: bool = False) -> DataFrame:
    """Build the artist dimension; `whole_numbers` rounds coordinates to the nearest degree.

    Coordinates are parsed after deduplication, so '41.1' and '41.10' remain separate rows.
    """
    coordinate_type = "decimal(18,0)" if whole_numbers else "decimal(18,5)"
    variants = build_dimension(
        catalog,
        "artist_id",
        [
            "artist_id",
            "artist_name",
            "artist_location",
            "artist_latitude",
            "artist_longitude",
        ],
    )
    return variants.select(
        "artist_id",
        col("artist_name").alias("name"),
        col("artist_location").alias("location"),
        parse_number_strict("artist_latitude", coordinate_type).alias("latitude"),
        parse_number_strict("artist_longitude", coordinate_type).alias("longitude"),
    )


def build_time(events: DataFrame) -> DataFrame:
    """Build the time dimension: one row per second with a play, including unmatched plays."""
    start_times = with_start_time(plays(events)).select("start_time").distinct()
    return start_times.withColumns(calendar_fields("start_time"))
