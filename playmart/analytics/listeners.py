"""Reports on listener activity, retention, conversion and client platforms.

Window functions here run over one row per user and day, so partition size is bounded by the
number of days regardless of how active an account is.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    floor,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    regexp_extract,
    replace,
    row_number,
    size,
    substring_index,
    to_date,
    trim,
    when,
)

from playmart.functions.events import (
    FREE_LEVEL,
    OFFER_PAGE,
    PAID_LEVEL,
    UPGRADE_PAGE,
    has_plausible_time,
    is_error,
    is_play,
)
from playmart.functions.text import null_if_empty
from playmart.functions.time import utc_date, week_start
from playmart.operators.dedup import deduplicate_by_fingerprint
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import most_frequent
from playmart.plans.star import plays
from playmart.storage.scratch import materialize

# Registration timestamps outside this range (epoch milliseconds, 1970 to 2096) are corrupt.
VALID_REGISTRATION_RANGE_MS = (0, 4e12)


def count_rolling_active_listeners(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct listeners over each trailing window, for every day with plays.

    Each active day is carried forward until the user's next one, so a user counts once per window.
    Active days are aggregated by carry-forward length first, and only those counts are exploded.
    """
    max_window_days = max(window_days)
    user_window = Window.partitionBy("user_id").orderBy("day")
    carry_days = least(
        datediff(lead("day").over(user_window), "day"), lit(max_window_days)
    )
    active_days = (
        plays(events)
        .select("user_id", utc_date("ts").alias("day"))
        .dropna()
        .distinct()
        .select(
            "day",
            carry_days.alias("stands"),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
    )
    return (
        active_days.groupBy(*active_days.columns)
        .count()
        .selectExpr("*", "explode(sequence(0, stands - 1)) AS age")
        .groupBy(date_add("day", "age").alias("play_date"))
        .agg(
            *(
                expr(f"sum(IF(age < {n}, count, 0))").alias(f"listeners_{n}d")
                for n in window_days
            ),
            expr("sum(IF(age = 0 AND is_first, count, 0))").alias("new_listeners"),
            F.min("age").alias("youngest"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def build_listening_profiles(facts: DataFrame) -> DataFrame:
    """Build user profiles: activity counts, paid share, active days, longest streak and top artist."""
    user_plays = materialize(
        facts.filter(isnotnull("user_id")).select(
            "user_id",
            "song_id",
            "artist_id",
            "session_id",
            (col("level") == PAID_LEVEL).alias("paid"),
            to_date("start_time").alias("day"),
        )
    )
    totals = user_plays.groupBy("user_id").agg(
        count("*").alias("plays"),
        count_distinct("song_id").alias("songs"),
        count_distinct("artist_id").alias("artists"),
        count_distinct("session_id").alias("sessions"),
        (count_if("paid") / count("*")).alias("paid_share"),
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_key = date_sub(
        "day", row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    streaks = (
        user_plays.select("user_id", "day")
        .dropna()
        .distinct()
        .withColumn("streak", streak_key)
        .groupBy("user_id", "streak")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").cast("int").alias("active_days"),
            F.max("count").cast("int").alias("longest_streak"),
        )
    )
    top_artists = most_frequent(
        user_plays, "user_id", col("artist_id"), "top_artist_id"
    )
    return (
        totals.join(streaks, "user_id", "left")
        .fillna(0, ["active_days", "longest_streak"])
        .join(top_artists, "user_id", "left")
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that plays music, by weeks since sign-up."""
    cohorts = materialize(
        events.dropna(subset="user_id")
        .filter(col("registration").between(*VALID_REGISTRATION_RANGE_MS))
        .groupBy("user_id")
        .agg(week_start(utc_date(floor(F.min("registration")))).alias("cohort_week"))
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    active_counts = (
        plays(events)
        .select("user_id", week_start(utc_date("ts")).alias("week"))
        .distinct()
        .join(cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .agg(count("*").alias("active_users"))
    )
    return active_counts.join(cohort_sizes, "cohort_week").selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention",
    )


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Return when each free listener reached each ordered funnel step: offer, upgrade, paid play."""
    page, level = col("page"), col("level")
    steps = {
        "free_ts": is_play() & (level == FREE_LEVEL),
        "offer_ts": page == OFFER_PAGE,
        "upgrade_ts": page == UPGRADE_PAGE,
        "paid_ts": is_play() & (level == PAID_LEVEL),
    }
    step = coalesce(
        *(when(condition, step_name) for step_name, condition in steps.items())
    )
    valid_events = events.filter(
        isnotnull("user_id") & has_plausible_time() & step.isNotNull()
    )
    step_events = materialize(
        deduplicate_by_fingerprint(valid_events, "user_id", step.alias("step"), "ts")
    )

    def get_step_events(step_name: str) -> DataFrame:
        return step_events.filter(col("step") == step_name).select("user_id", "ts")

    funnel = step_users = (
        get_step_events("free_ts").groupBy("user_id").agg(F.min("ts").alias("free_ts"))
    )
    for previous_step, step_name in pairwise(steps):
        step_users = (
            lookup_join(get_step_events(step_name), step_users, "user_id")
            .filter(col("ts") > col(previous_step))
            .groupBy("user_id")
            .agg(F.min("ts").alias(step_name))
        )
        funnel = funnel.join(step_users, "user_id", "left")
    return (
        lookup_join(get_step_events("free_ts"), funnel, "user_id")
        .groupBy(*funnel.columns)
        .agg(
            size(array_compact(array(*steps))).alias("steps_reached"),
            expr("count_if(upgrade_ts IS NULL OR ts < upgrade_ts)").alias("free_plays"),
        )
    )


def aggregate_by_platform(events: DataFrame) -> DataFrame:
    """Aggregate requests, plays, users and error rate by user agent client and platform."""
    flags = (is_play().alias("play"), is_error().alias("error"))
    # Pre-aggregate so each user agent is parsed once per user instead of once per request.
    by_agent = (
        deduplicate_by_fingerprint(events, "user_agent", "user_id", *flags)
        .groupBy("user_agent", "user_id")
        .agg(
            count("*").alias("events"),
            count_if("play").alias("plays"),
            count_if("error").alias("errors"),
        )
    )
    user_agent = replace("user_agent", lit('"'), lit(""))
    client = substring_index(user_agent, "/", 1)
    platform = regexp_extract(user_agent, r"\(([^;)]*)", 1)
    return by_agent.groupBy(
        null_if_empty(trim(client)).alias("client"),
        null_if_empty(trim(platform)).alias("platform"),
    ).agg(
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
        count_distinct("user_id").alias("users"),
        (F.sum("errors") / F.sum("events")).alias("error_rate"),
    )
