"""Constants and column expressions for staged events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    regexp_extract,
    struct,
    substring_index,
)

from playmart.functions.time import epoch_ms

# Values of `page` and `level` as the app logs them; comparisons require an exact match.
PLAY_PAGE = "NextSong"
OFFER_PAGE = "Upgrade"
UPGRADE_PAGE = "Submit Upgrade"
CLOSE_ACCOUNT_PAGE = "Close Account"
FREE_LEVEL = "free"
PAID_LEVEL = "paid"

# Session IDs are not unique across users, so sessions need a composite key.
SESSION_KEY = ("user_id", "session_id")


def is_play() -> Column:
    """Return whether the event is a song play."""
    return col("page") == PLAY_PAGE


def is_error() -> Column:
    """Return whether the request failed."""
    return col("status") >= 400


def has_plausible_time() -> Column:
    """Return whether `ts` is in 2000 or later, to exclude device clocks reset to 1970."""
    return col("ts") >= epoch_ms(date(2000, 1, 1))


def play_counts() -> tuple[Column, Column]:
    """Return the aggregates `plays` (row count) and `listeners` (distinct non-null user IDs)."""
    return count("*").alias("plays"), count_distinct("user_id").alias("listeners")


def latest_user_state() -> Column:
    """Aggregate a user's events into a struct of `last_ts` and the latest profile fields.

    Ties are broken by field order, so the result is deterministic regardless of input order.
    """
    return F.max(
        struct(col("ts").alias("last_ts"), "level", "last_name", "first_name", "gender")
    )


def delivery_date(file_path: Column | str = "file_path") -> Column:
    """Parse the yyyy-mm-dd prefix of a log file name, returning null if there is none."""
    file_name = substring_index(file_path, "/", -1)
    return regexp_extract(file_name, r"\A\d{4}-\d{2}-\d{2}", 0).try_cast("date")
