"""Predefined co-listening queries over a snapshot's play history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.affinity import together
from playmart.snapshot import Snapshot


def song_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's ten most similar songs by session co-occurrence."""
    return together.find_similar_songs(Snapshot(spark, data_dir).matched_plays)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into communities as a proxy for genres, which the catalog lacks."""
    return together.detect_artist_communities(Snapshot(spark, data_dir).matched_plays)


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listeners who play largely the same artists."""
    return together.find_similar_listeners(Snapshot(spark, data_dir).matched_plays)


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of artists that frequently co-occur in sessions, for seeding playlists."""
    return together.find_frequent_artist_sets(Snapshot(spark, data_dir).matched_plays)
