"""Song and artist rankings built from the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from playmart.functions.events import play_counts
from playmart.functions.time import week_start
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import with_running_totals
from playmart.operators.ranking import top_k
from playmart.plans.lookups import build_artist_lookup, build_song_lookup
from playmart.storage.scratch import materialize


def top_songs(facts: DataFrame, songs: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` most played songs with their titles and listener counts."""
    counts = facts.filter(isnotnull("song_id")).groupBy("song_id").agg(*play_counts())
    chart = top_k(counts, [], [desc("plays"), "song_id"], k)
    return chart.join(build_song_lookup(songs), "song_id", "left").select(
        "song_id", "rank", "title", "plays", "listeners"
    )


def rank_artists_by_location(
    facts: DataFrame, artists: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` artists by listener count in each listener location."""
    counts = (
        facts.filter("artist_id IS NOT NULL AND location != ''")
        .groupBy("location", "artist_id")
        .agg(*play_counts())
    )
    charts = top_k(
        counts, ["location"], [desc("listeners"), desc("plays"), "artist_id"], k
    )
    return lookup_join(
        charts, build_artist_lookup(artists), "artist_id", "left"
    ).select("location", "rank", "artist_id", "artist_name", "listeners", "plays")


def build_weekly_chart(facts: DataFrame, k: int = 20) -> DataFrame:
    """Return the weekly top `k` songs by listener count, with previous rank and weeks on the chart.

    The previous week's rank may be far outside the top `k`. It is computed by counting the songs
    that outranked each chart entry, which avoids a full sort of each week.
    """
    weekly_counts = materialize(
        facts.dropna(subset=["song_id", "start_time"])
        .groupBy(week_start("start_time").alias("week_start"), "song_id")
        .agg(*play_counts())
    )
    chart = materialize(
        top_k(
            weekly_counts,
            ["week_start"],
            [desc("listeners"), desc("plays"), "song_id"],
            k,
        )
    )
    join_keys = ["week_start", "song_id"]
    previous_week = weekly_counts.select(
        date_add("week_start", 7).alias("week_start"),
        "song_id",
        struct(-col("listeners"), -col("plays"), "song_id").alias("standing"),
    )
    previous_sort_keys = previous_week.selectExpr("week_start", "standing AS rival")
    previous_ranks = (
        lookup_join(
            previous_sort_keys,
            previous_week.join(chart, join_keys, "left_semi"),
            "week_start",
        )
        .filter("rival <= standing")
        .groupBy(*join_keys)
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    weeks_on_chart = row_number().over(
        Window.partitionBy("song_id").orderBy("week_start")
    )
    return chart.join(previous_ranks, join_keys, "left").select(
        "week_start",
        "rank",
        "song_id",
        "listeners",
        "plays",
        "previous_rank",
        weeks_on_chart.alias("weeks_on_chart"),
    )


def compute_artist_shares(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Rank all played artists by plays, with total track time, play share and cumulative share."""
    by_song = (
        facts.filter(isnotnull("artist_id")).groupBy("artist_id", "song_id").count()
    )
    track_seconds = zeroifnull(F.sum(col("count") * col("duration"))).cast(
        "decimal(28,5)"
    )
    by_artist = (
        lookup_join(
            by_song,
            build_song_lookup(songs).select("song_id", "duration"),
            "song_id",
            "left",
        )
        .groupBy("artist_id")
        .agg(F.sum("count").alias("plays"), track_seconds.alias("track_seconds"))
    )
    plays = col("plays")
    order_by = [desc("plays"), "artist_id"]
    ranked = with_running_totals(by_artist, order_by, rank=lit(1), so_far=plays)
    total_plays = ranked.select(F.sum("plays")).scalar()
    return ranked.select(
        "artist_id",
        "rank",
        "plays",
        "track_seconds",
        (plays / total_plays).alias("share"),
        (col("so_far") / total_plays).alias("cumulative_share"),
    )


def find_unplayed_songs(matched_plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return songs with no plays, along with their artist's listener count."""
    song_listeners = materialize(
        matched_plays.select("song_id", "artist_id", "user_id").distinct()
    )
    audience_sizes = song_listeners.groupBy("artist_id").agg(
        count_distinct("user_id").alias("listeners")
    )
    unplayed = build_song_lookup(songs).join(
        song_listeners.select("song_id").distinct(), "song_id", "left_anti"
    )
    return lookup_join(unplayed, audience_sizes, "artist_id", "left").select(
        "song_id",
        "title",
        "artist_id",
        zeroifnull("listeners").alias("artist_listeners"),
    )
