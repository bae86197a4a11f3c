"""Export of a denormalized songplays table that analysts can query without joins."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.time import calendar_fields
from playmart.operators.joins import broadcast_or_split_join
from playmart.plans.lookups import (
    build_artist_lookup,
    build_song_lookup,
    build_user_lookup,
)
from playmart.schemas import FACT_COLUMNS, TableSpec
from playmart.storage import files
from playmart.storage.layout import write_parquet
from playmart.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Marks a folder as an export that later exports may replace.
_MARKER_FILE = "_PLAYMART_EXPORT"

WIDE_SONGPLAYS = TableSpec(
    "wide_songplays",
    {
        **FACT_COLUMNS,
        "title": "string",
        "release_year": "int",
        "artist_name": "string",
        "gender": "string",
        "hour": "int",
        "weekday": "int",
        "year": "int",
        "month": "int",
    },
    partition_by=("year", "month"),
)


def export_wide_songplays(
    folder: str,
    facts: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
) -> str | None:
    """Write one denormalized row per fact row to `folder`, as plain Parquet that any tool can read.

    Output is partitioned by year and month; undated plays go to Spark's default null partition. The
    export is staged next to `folder` and moved into place once complete. Any previous export is
    renamed and its new path returned. Raises FileExistsError if `folder` exists but is not an
    export.
    """
    spark = facts.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder) and not files.exists(
        spark, f"{folder}/{_MARKER_FILE}"
    ):
        raise FileExistsError(f"{folder} exists and is not an export")
    parent, _, name = folder.rpartition("/")
    staging_path = files.new_unique_folder(parent, f"_{name}-next-")
    with scratch_scope(spark):
        wide = materialize(facts)
        for join_key, lookup in (
            (
                "song_id",
                build_song_lookup(songs).select("song_id", "title", "release_year"),
            ),
            ("artist_id", build_artist_lookup(artists)),
            ("user_id", build_user_lookup(users)),
        ):
            wide = broadcast_or_split_join(
                wide, materialize(lookup), [join_key], "left"
            )
        write_parquet(
            wide.withColumns(calendar_fields("start_time")),
            WIDE_SONGPLAYS,
            staging_path,
            1,
        )
    files.write_control_file(spark, f"{staging_path}/{_MARKER_FILE}", "")

    backup_path = None
    if files.exists(spark, folder):
        backup_path = f"{parent}/_{name}-replaced-{uuid.uuid4().hex[:16]}"
        files.move(spark, folder, backup_path)
        log.warning("the earlier export still takes up space in %s", backup_path)
    files.move(spark, staging_path, folder)
    return backup_path


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export with an explicit schema, so that empty exports keep their column types."""
    return spark.read.schema(WIDE_SONGPLAYS.ddl).parquet(folder)
