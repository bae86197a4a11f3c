"""Plays broken down by the dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    grouping_id,
    isnotnull,
    lit,
    pmod,
)

from playmart.functions.events import play_counts
from playmart.functions.numbers import parse_coordinates
from playmart.functions.time import calendar_fields, month_start
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.plans.lookups import build_song_lookup


def aggregate_by_weekday_and_hour(facts: DataFrame) -> DataFrame:
    """Count plays and listeners by weekday, hour and tier, with each row's share of tier plays."""
    return (
        facts.filter(isnotnull("start_time"))
        .withColumns(calendar_fields("start_time"))
        .groupBy("weekday", "hour", "level")
        .agg(*play_counts())
        .withColumn("share", _play_share_within("level"))
    )


def build_listening_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of plays and exact distinct listeners and songs by month, tier and location.

    `rolled_up` is the grouping ID bitmask (month = 4, level = 2, location = 1), which distinguishes
    subtotals from real nulls. Listeners and songs are pre-aggregated at the finest grain before
    expanding into the eight grouping sets, and are cubed separately to avoid a row explosion from
    their combinations.
    """
    dimensions = ("month", "level", "location")
    facts_with_month = facts.withColumn("month", month_start("start_time"))

    def build_cube(distinct_col: str, metric: str) -> DataFrame:
        return (
            facts_with_month.groupBy(*dimensions, distinct_col)
            .count()
            .cube(*dimensions)
            .agg(
                grouping_id().cast("int").alias("rolled_up"),
                F.sum("count").alias("plays"),
                count_distinct(distinct_col).alias(metric),
            )
        )

    return (
        union_all([build_cube("user_id", "listeners"), build_cube("song_id", "songs")])
        .groupBy("rolled_up", *dimensions)
        .agg(
            *(F.max(metric).alias(metric) for metric in ("plays", "listeners", "songs"))
        )
    )


def aggregate_by_release_decade(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate plays by month and song release decade, with each decade's monthly share."""
    decades = build_song_lookup(songs).select(
        "song_id", _floor_to_multiple("release_year", 10).alias("decade")
    )
    timestamped_facts = facts.filter(isnotnull("start_time"))
    return (
        lookup_join(timestamped_facts, decades, "song_id", "left")
        .groupBy(month_start("start_time").alias("month"), "decade")
        .agg(*play_counts(), count_distinct("song_id").alias("songs"))
        .select(
            "month",
            "decade",
            "plays",
            "songs",
            "listeners",
            _play_share_within("month").alias("share"),
        )
    )


def aggregate_by_artist_origin(
    facts: DataFrame, catalog: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Aggregate plays by the artist's grid cell. Artists without coordinates share a null cell."""
    # Parse the staged strings, since rounding could move a point across a cell boundary.
    coordinates = parse_coordinates(
        "artist_latitude", "artist_longitude", "decimal(30,25)"
    )
    artist_cells = (
        catalog.groupBy("artist_id")
        .agg(F.min(coordinates).alias("place"))
        .select(
            "artist_id",
            _floor_to_multiple("place.latitude", cell_degrees).alias("cell_latitude"),
            _floor_to_multiple("place.longitude", cell_degrees).alias("cell_longitude"),
        )
    )
    return (
        lookup_join(
            facts.groupBy("artist_id", "user_id").count(),
            artist_cells,
            "artist_id",
            "left",
        )
        .groupBy("cell_latitude", "cell_longitude")
        .agg(
            F.sum("count").alias("plays"),
            count_distinct("artist_id").alias("artists"),
            count_distinct("user_id").alias("listeners"),
        )
    )


def _play_share_within(group_col: str) -> Column:
    """Return a row's share of its group's plays. Use on groups aggregated to a few hundred rows."""
    return col("plays") / F.sum("plays").over(Window.partitionBy(group_col))


def _floor_to_multiple(col_name: str, multiple: int) -> Column:
    floored = floor(col_name).cast("int")
    return floored - pmod(floored, lit(multiple))
