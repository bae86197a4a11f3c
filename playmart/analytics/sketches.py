"""Approximate metrics from bounded-size sketches, for queries that are costly to answer exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    size,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from playmart.analytics.sessions import session_events
from playmart.functions.events import PAID_LEVEL, SESSION_KEY
from playmart.functions.time import utc_date, week_start
from playmart.plans.star import MATCH_KEY, plays
from playmart.schemas import TableSpec
from playmart.storage.warehouse import Warehouse, WriteMode

DAILY_AUDIENCE_SKETCHES = TableSpec(
    "daily_audiences",
    {"artist_id": "string", "play_date": "date", "audience": "binary"},
)

# Sketches keep at most 2**14 entries, for a standard error below one percent.
SKETCH_LG_K = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def write_daily_audience_sketches(
    warehouse: Warehouse, matched_plays: DataFrame, mode: WriteMode = "overwrite"
) -> None:
    """Write a HyperLogLog sketch of each artist's listeners per day.

    Appending sketches for days that are already stored does not double-count listeners.
    """
    daily_sketches = (
        matched_plays.select("artist_id", utc_date("ts").alias("play_date"), "user_id")
        .dropna()
        .groupBy("artist_id", "play_date")
        .agg(hll_sketch_agg("user_id", SKETCH_LG_K).alias("audience"))
    )
    warehouse.write(DAILY_AUDIENCE_SKETCHES, daily_sketches, mode)


def estimate_audience_sizes(warehouse: Warehouse, period: Column) -> DataFrame:
    """Estimate listeners per artist and `period` (a `play_date` expression) from stored sketches."""
    sketches = warehouse.read(DAILY_AUDIENCE_SKETCHES)
    return sketches.groupBy("artist_id", period).agg(
        size(collect_set("play_date")).alias("active_days"),
        hll_sketch_estimate(hll_union_agg("audience")).alias("listeners"),
    )


def estimate_session_length_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session length by week and paid status."""
    sessions = (
        session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            week_start(utc_date(F.min("ts"))).alias("week_start"),
            bool_or(col("level").eqNullSafe(PAID_LEVEL)).alias("paid"),
            (F.max("ts") - F.min("ts")).alias("duration"),
        )
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "duration", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return sessions.groupBy("week_start", "paid").agg(
        count("*").alias("sessions"),
        *(
            quantiles[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitter_songs(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the (artist, title) pairs that account for at least `min_share` of all plays.

    Map-side partial aggregation before the single shuffle makes exact counts as cheap as a
    sketch.
    """
    counts = plays(events).dropna(subset=MATCH_KEY).groupBy(*MATCH_KEY).count()
    return (
        counts.withColumn("total", counts.select(F.sum("count")).scalar())
        .filter(col("count") / col("total") >= min_share)
        .toDF(*MATCH_KEY, "estimated_plays", "total_plays")
    )


def estimate_audience_overlaps(matched_plays: DataFrame, k: int = 50) -> DataFrame:
    """Estimate pairwise audience overlap among the top `k` artists by listener count.

    Audience sizes are exact. The overlap comes from intersecting theta sketches, so pairs are
    generated from `k` small sketches rather than per listener.
    """
    artist_listeners = matched_plays.select("artist_id", "user_id").dropna().distinct()
    top_artists = (
        artist_listeners.groupBy("artist_id")
        .count()
        .orderBy(desc("count"), "artist_id")
        .limit(k)
    )
    sketches = (
        artist_listeners.join(broadcast(top_artists), "artist_id")
        .groupBy("artist_id", "count")
        .agg(theta_sketch_agg("user_id", SKETCH_LG_K).alias("sketch"))
    )
    overlap = theta_sketch_estimate(theta_intersection("a.sketch", "b.sketch"))
    return (
        sketches.agg(
            array_sort(collect_list(struct(*sketches.columns))).alias("artists")
        )
        .selectExpr("artists", "posexplode(artists) AS (place, a)")
        .selectExpr("a", "explode(slice(artists, place + 2, size(artists))) AS b")
        .select(
            col("a.artist_id").alias("artist_a"),
            col("b.artist_id").alias("artist_b"),
            col("a.count").alias("listeners_a"),
            col("b.count").alias("listeners_b"),
            least(overlap, "a.count", "b.count").alias("shared_listeners"),
        )
    )
