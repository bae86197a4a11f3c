"""Dimension lookups deduplicated to one row per join key, to prevent join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def build_song_lookup(songs: DataFrame) -> DataFrame:
    """Return the minimum title and artist id, latest known year and longest duration per song."""
    return songs.groupBy("song_id").agg(
        F.min("title").alias("title"),
        F.min("artist_id").alias("artist_id"),
        F.max(when(col("year") > 0, col("year"))).alias("release_year"),
        F.max("duration").alias("duration"),
    )


def build_artist_lookup(artists: DataFrame) -> DataFrame:
    """Return the lexicographically first name for each artist id."""
    return artists.groupBy("artist_id").agg(F.min("name").alias("artist_name"))


def build_user_lookup(users: DataFrame) -> DataFrame:
    """Return one gender per user id, preferring non-empty values."""
    return users.groupBy("user_id").agg(F.max("gender").alias("gender"))
