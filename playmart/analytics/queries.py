"""Predefined reports over a snapshot's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    breakdowns,
    charts,
    listeners,
    royalties,
    sessions,
    sketches,
)
from playmart.functions.time import month_start
from playmart.snapshot import Snapshot
from playmart.storage.warehouse import Warehouse


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played songs with their listener counts."""
    snapshot = Snapshot(spark, data_dir)
    return charts.top_songs(snapshot.facts, snapshot.songs)


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists by listener count in each listener location."""
    snapshot = Snapshot(spark, data_dir)
    return charts.rank_artists_by_location(snapshot.facts, snapshot.artists)


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 20 songs with previous rank and weeks on the chart."""
    return charts.build_weekly_chart(Snapshot(spark, data_dir).facts)


def artist_play_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all played artists by play share, with cumulative share for long-tail analysis."""
    snapshot = Snapshot(spark, data_dir)
    return charts.compute_artist_shares(snapshot.facts, snapshot.songs)


def artist_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly pro rata and user-centric share of paid listening."""
    return royalties.compute_royalty_shares(Snapshot(spark, data_dir).facts)


def unplayed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs with no plays, along with their artist's listener count."""
    snapshot = Snapshot(spark, data_dir)
    return charts.find_unplayed_songs(snapshot.matched_plays, snapshot.songs)


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate free and paid plays by weekday and hour."""
    return breakdowns.aggregate_by_weekday_and_hour(Snapshot(spark, data_dir).facts)


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and songs by month, tier and location, with all subtotals."""
    return breakdowns.build_listening_cube(Snapshot(spark, data_dir).facts)


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by month and song release decade."""
    snapshot = Snapshot(spark, data_dir)
    return breakdowns.aggregate_by_release_decade(snapshot.facts, snapshot.songs)


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a five-degree grid."""
    snapshot = Snapshot(spark, data_dir)
    return breakdowns.aggregate_by_artist_origin(snapshot.facts, snapshot.catalog)


def active_listeners_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active listeners and new listeners per day."""
    return listeners.count_rolling_active_listeners(Snapshot(spark, data_dir).events)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's activity counts, paid share, longest daily streak and top artist."""
    return listeners.build_listening_profiles(Snapshot(spark, data_dir).facts)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention for each sign-up week cohort."""
    return listeners.compute_cohort_retention(Snapshot(spark, data_dir).events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free listener's funnel progress through offer, upgrade and first paid play."""
    return listeners.build_upgrade_funnel(Snapshot(spark, data_dir).events)


def activity_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and error rates by user agent client and platform."""
    return listeners.aggregate_by_platform(Snapshot(spark, data_dir).events)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's time range, plays, artists, errors, and entry and exit pages."""
    return sessions.summarise_sessions(Snapshot(spark, data_dir).events)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's skip rate and mean completion."""
    return sessions.compute_skip_rates(Snapshot(spark, data_dir).events)


def peak_concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly peak concurrent streams for capacity planning."""
    return sessions.compute_peak_concurrency(Snapshot(spark, data_dir).events)


def shared_account_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent sessions in different locations."""
    return sessions.find_concurrent_location_conflicts(Snapshot(spark, data_dir).events)


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly listeners from stored daily sketches."""
    warehouse = Warehouse.temporary(spark)
    sketches.write_daily_audience_sketches(
        warehouse, Snapshot(spark, data_dir).matched_plays
    )
    return sketches.estimate_audience_sizes(
        warehouse, month_start("play_date").alias("month")
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 session length by week and tier."""
    return sketches.estimate_session_length_quantiles(Snapshot(spark, data_dir).events)


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter (artist, title) pairs in the log that skew the catalog join."""
    return sketches.find_heavy_hitter_songs(Snapshot(spark, data_dir).events)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap among the top 50 artists by listener count."""
    return sketches.estimate_audience_overlaps(Snapshot(spark, data_dir).matched_plays)
