"""User and song dimensions with exactly one current row per id, maintained by upserts.

The `change` column records how the last merge affected each row. Merges are committed atomically,
so the previous version of the table stays readable if one fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from playmart.functions.events import latest_user_state
from playmart.operators.scans import with_next_position, with_preceding, with_previous
from playmart.schemas import SONGS, USERS, TableSpec
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

CURRENT_USERS = TableSpec(
    "current_users", {**USERS.columns, "last_ts": "bigint", "change": "string"}
)
CURRENT_SONGS = TableSpec("current_songs", {**SONGS.columns, "change": "string"})

# The column order also sets the precedence between song versions that have no arrival time.
_SONG_VALUES = ("year", "duration", "title", "artist_id")


def upsert_users(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert each user's profile from their latest event. Late events never replace newer data."""
    warehouse.create(CURRENT_USERS)
    source = (
        events.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(latest_user_state().alias("new"))
    )
    state = struct(*source.schema["new"].dataType.names)
    target = warehouse.read(CURRENT_USERS).select("user_id", state.alias("old"))
    old, current = col("old"), col("current")
    change = (
        when(old.isNull(), "inserted")
        .when(old.dropFields("last_ts") == current.dropFields("last_ts"), "unchanged")
        .otherwise("updated")
    )
    merged = target.join(source, "user_id", "full").withColumn(
        "current", greatest(old, "new")
    )
    warehouse.write(
        CURRENT_USERS, merged.select("user_id", "current.*", change.alias("change"))
    )


def upsert_staged_songs(warehouse: Warehouse, catalog: DataFrame) -> None:
    """Upsert a staged catalog, using the version with the latest year for each song id."""
    _upsert_songs(warehouse, catalog, _SONG_VALUES)


def upsert_song_files(warehouse: Warehouse, songs: DataFrame) -> None:
    """Upsert each song from its latest file, ordered by `modified_at` and then `file_path`."""
    _upsert_songs(warehouse, songs, ("modified_at", "file_path", *_SONG_VALUES))


def _upsert_songs(
    warehouse: Warehouse, songs: DataFrame, precedence: tuple[str, ...]
) -> None:
    warehouse.create(CURRENT_SONGS)
    values = struct(*_SONG_VALUES)
    source = (
        songs.filter(isnotnull("song_id"))
        .groupBy("song_id")
        .agg(max_by(values, struct(*precedence)).alias("new"))
    )
    target = warehouse.read(CURRENT_SONGS).select("song_id", values.alias("old"))
    old, new = col("old"), col("new")
    change = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = target.join(source, "song_id", "full").withColumn(
        "current", coalesce(new, old)
    )
    warehouse.write(
        CURRENT_SONGS, merged.select("song_id", "current.*", change.alias("change"))
    )


def build_level_history(events: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each user's subscription tier for point-in-time joins.

    `valid_from` is inclusive and `valid_to` exclusive, both in epoch milliseconds.
    """
    user_levels = (
        events.dropna(subset=["user_id", "ts", "level"])
        .groupBy("user_id", "ts")
        .agg(F.max("level").alias("level"))
    )
    changes = materialize(
        with_previous(user_levels, ["user_id"], "ts", "level", "previous_level")
        .filter("level IS DISTINCT FROM previous_level")
        .drop("previous_level")
    )
    periods = with_next_position(changes, ["user_id"], "ts", "valid_to")
    versioned = with_preceding(
        periods, ["user_id"], col("ts"), {"earlier": (F.sum, lit(1))}
    )
    return versioned.select(
        "user_id",
        (zeroifnull("earlier") + 1).cast("int").alias("version"),
        "level",
        col("ts").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )
