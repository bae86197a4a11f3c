"""Fuzzy matching of misspelled song titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from playmart.matching.diagnostics import aggregate_unmatched_plays
from playmart.matching.rules import NORMAL_KEY, with_normal_key
from playmart.operators.edit_join import edit_distance_join
from playmart.operators.joins import lookup_join
from playmart.plans.star import MATCH_KEY, select_with_match_key
from playmart.storage.scratch import materialize


def suggest_titles(
    play_events: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest song by the same artist for each title unmatched after normalisation.

    Titles with no song within `max_edits` are omitted. Ties are broken by the smallest song id,
    then title.
    """
    songs = materialize(
        with_normal_key(select_with_match_key(catalog, "song_id", "title").distinct())
    )
    spellings = aggregate_unmatched_plays(play_events, catalog).filter(
        "normal_artist != '' AND normal_song != ''"
    )
    unmatched = lookup_join(
        spellings, songs.select(*NORMAL_KEY).distinct(), NORMAL_KEY, "left_anti"
    )
    titles = songs.selectExpr(
        "normal_artist", "normal_song AS normal_title", "song_id", "title"
    )
    candidates = edit_distance_join(
        unmatched.drop("listeners"),
        titles.dropna().distinct(),
        on=["normal_artist"],
        left_text="normal_song",
        right_text="normal_title",
        max_edits=max_edits,
    )
    return (
        candidates.groupBy(*MATCH_KEY, "plays")
        .agg(F.min(struct("edits", "song_id", "title")).alias("best"))
        .select(*MATCH_KEY, "best.song_id", "best.title", "best.edits", "plays")
    )
