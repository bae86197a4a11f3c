"""Diagnostics for unmatched plays and fan-out in the exact-match catalog join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from playmart.functions.events import play_counts
from playmart.functions.text import null_if_empty
from playmart.matching.rules import NORMAL_KEY, with_normal_key
from playmart.operators.dedup import fingerprint, deduplicate_by_fingerprint
from playmart.operators.joins import lookup_join
from playmart.plans.star import (
    MATCH_KEY,
    select_with_match_key,
    join_catalog,
    find_unmatched_plays,
)
from playmart.storage.scratch import materialize


def aggregate_unmatched_plays(play_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays and listeners per unmatched artist and title, and add the normalised key."""
    projected = play_events.select(*MATCH_KEY, "user_id", *fingerprint(play_events))
    unmatched = deduplicate_by_fingerprint(
        find_unmatched_plays(projected, catalog), *MATCH_KEY, "user_id"
    )
    return with_normal_key(unmatched.groupBy(*MATCH_KEY).agg(*play_counts()))


def explain_unmatched(play_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each unmatched artist and title with its likely `cause`.

    The cause is 'missing_text', 'spelling' (matches after normalisation), 'unknown_title' (only the
    artist is in the catalog) or 'unknown_artist'.
    """
    catalog_keys = materialize(
        with_normal_key(select_with_match_key(catalog).distinct()).select(*NORMAL_KEY)
    )
    titles = catalog_keys.distinct().withColumn("title_known", lit(True))
    artists = catalog_keys.select(
        "normal_artist", lit(True).alias("artist_known")
    ).distinct()
    # Plays are aggregated to one row per spelling, so the title join needs no broadcast or salting.
    unmatched = aggregate_unmatched_plays(play_events, catalog).join(
        titles, list(NORMAL_KEY), "left"
    )
    missing_text = (
        null_if_empty("normal_artist").isNull() | null_if_empty("normal_song").isNull()
    )
    cause = (
        when(missing_text, "missing_text")
        .when(col("title_known"), "spelling")
        .when(col("artist_known"), "unknown_title")
        .otherwise("unknown_artist")
    )
    return lookup_join(unmatched, artists, "normal_artist", "left").select(
        *MATCH_KEY, cause.alias("cause"), "plays", "listeners"
    )


def find_ambiguous_pairs(play_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find artist and title pairs that match multiple songs, and count the extra fact rows."""
    pairs = (
        select_with_match_key(catalog, "song_id", "artist_id", "duration")
        .dropna(subset=MATCH_KEY)
        .groupBy(*MATCH_KEY)
        .agg(
            count_distinct(struct("song_id", "artist_id")).alias("candidates"),
            count("*").alias("catalog_rows"),
            (F.max("duration") - F.min("duration"))
            .cast("decimal(18,5)")
            .alias("duration_spread"),
        )
        .filter("candidates > 1")
        .transform(materialize)
    )
    affected = join_catalog(play_events, pairs.select(*MATCH_KEY), "left_semi")
    plays_per_pair = (
        deduplicate_by_fingerprint(affected, *MATCH_KEY).groupBy(*MATCH_KEY).count()
    )
    return pairs.join(plays_per_pair, list(MATCH_KEY), "left").selectExpr(
        "artist AS artist_name",
        "song AS title",
        "candidates",
        "catalog_rows",
        "duration_spread",
        "zeroifnull(count) AS plays",
        "zeroifnull(count) * (candidates - 1) AS surplus_matches",
    )
