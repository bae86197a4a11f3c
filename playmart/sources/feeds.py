"""Parsers for the music app's two feeds: the activity log and the song catalog."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.sources.json_records import JsonMapping, parse_records, require_valid
from playmart.storage import files

# The JSON keys of a log event, in `staging_events` column order.
LOG_KEYS = (
    "artist",
    "auth",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "method",
    "page",
    "registration",
    "sessionId",
    "song",
    "status",
    "ts",
    "userAgent",
    "userId",
)
SONG_KEYS = tuple(STAGING_SONGS.columns)

LOG_MAPPING = JsonMapping(STAGING_EVENTS, [f"$['{key}']" for key in LOG_KEYS])
SONG_MAPPING = JsonMapping.by_name(STAGING_SONGS)


def read_log_mapping(spark: SparkSession, path: str) -> JsonMapping:
    """Read the log's column mapping from a JSONPaths file: `{"jsonpaths": ["$.artist", ...]}`."""
    text = files.read_control_file(spark, path)
    if text is None:
        raise FileNotFoundError(f"there is no path list at {path}")
    return JsonMapping(STAGING_EVENTS, json.loads(text)["jsonpaths"])


def check_log_lines(
    lines_df: DataFrame, mapping: JsonMapping = LOG_MAPPING
) -> DataFrame:
    """Parse and validate each `line_text`; see `parse_records` for the added columns."""
    return parse_records(lines_df, "line_text", mapping)


def check_song_files(documents_df: DataFrame) -> DataFrame:
    """Parse and validate each `body`; see `parse_records` for the added columns."""
    return parse_records(documents_df, "body", SONG_MAPPING)


def parse_events(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse log lines into `staging_events` rows plus `extra_cols`; fail on any invalid line."""
    return require_valid(
        check_log_lines(lines_df), [*STAGING_EVENTS.columns, *extra_cols]
    )


def parse_songs(documents_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse song files into `staging_songs` rows plus `extra_cols`; fail on any invalid file."""
    return require_valid(
        check_song_files(documents_df), [*STAGING_SONGS.columns, *extra_cols]
    )
