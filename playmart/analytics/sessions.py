"""Reports that treat sessions and plays as time intervals.

Overlaps are computed with a sweep line (running totals over interval starts and ends), which
avoids a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from playmart.functions.events import SESSION_KEY, has_plausible_time, is_error, is_play
from playmart.functions.text import null_if_empty
from playmart.functions.time import SECOND_MS, hour_start
from playmart.operators.dedup import deduplicate_by_fingerprint
from playmart.operators.joins import lookup_join
from playmart.operators.scans import with_next_position, with_preceding
from playmart.plans.star import MATCH_KEY, plays
from playmart.storage.scratch import materialize


def session_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null session key and a plausible timestamp."""
    return events.dropna(subset=SESSION_KEY).filter(has_plausible_time())


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Summarise each session: time range, requests, plays, errors, artists, entry and exit pages."""
    order_by = ("ts", "item_in_session", "page")
    return (
        deduplicate_by_fingerprint(
            session_events(events), *SESSION_KEY, *order_by, "status", "artist"
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_if(is_error()).alias("errors"),
            count_distinct(when(is_play(), col("artist"))).alias("artists"),
            F.min(struct(*order_by))["page"].alias("entry_page"),
            F.max(struct(*order_by))["page"].alias("exit_page"),
        )
    )


def compute_skip_rates(events: DataFrame, skip_threshold: float = 0.5) -> DataFrame:
    """Compute the skip rate and mean completion per artist and title.

    Completion is the fraction of the track elapsed before the session's next request. A play is a
    skip if its completion is below `skip_threshold`. A session's last request is excluded because
    its completion is unknown.
    """
    join_keys = [*SESSION_KEY, "ts"]
    valid_events = events.dropna(subset=join_keys)
    next_timestamps = with_next_position(
        valid_events.select(*join_keys).distinct(), SESSION_KEY, "ts", "next_ts"
    )
    valid_plays = plays(valid_events).dropna(subset=MATCH_KEY).filter("length > 0")
    elapsed_seconds = (col("next_ts") - col("ts")) / SECOND_MS
    completion = least(elapsed_seconds / col("length").cast("double"), lit(1.0))
    skip_count = count_if(completion < skip_threshold)
    return (
        lookup_join(
            deduplicate_by_fingerprint(valid_plays, *join_keys, *MATCH_KEY, "length"),
            next_timestamps,
            join_keys,
        )
        .filter(isnotnull("next_ts"))
        .groupBy(*MATCH_KEY)
        .agg(
            count("*").alias("plays"),
            skip_count.alias("skips"),
            (skip_count / count("*")).alias("skip_rate"),
            avg(completion).alias("mean_completion"),
        )
    )


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute plays started and peak concurrent streams per hour, measured at each play start."""
    valid_plays = plays(events).filter("ts IS NOT NULL AND length > 0")
    # Start times are whole milliseconds, so rounding an end time up never changes which it covers.
    end_ts_sql = f"ts + CAST(ceil(length * {SECOND_MS}) AS bigint)"
    deltas = (
        deduplicate_by_fingerprint(valid_plays, "ts", "length")
        .selectExpr(f"stack(2, ts, 1, {end_ts_sql}, -1) AS (ts, change)")
        .groupBy("ts")
        .agg(
            F.sum("change").alias("change"),
            expr("count_if(change > 0)").alias("starts"),
        )
        .transform(materialize)
    )
    concurrency = zeroifnull("running_before") + col("change")
    return (
        with_preceding(
            deltas, [], col("ts"), {"running_before": (F.sum, col("change"))}
        )
        .filter("starts > 0")
        .groupBy(hour_start("ts").alias("hour_start"))
        .agg(
            F.sum("starts").alias("plays_started"),
            F.max(concurrency).alias("peak_streams"),
            F.min(struct(-concurrency, "ts"))["ts"].alias("peak_ts"),
        )
    )


def find_concurrent_location_conflicts(events: DataFrame) -> DataFrame:
    """Find accounts with concurrent sessions in different locations.

    A session's overlap count is the number of sessions opened by its end minus the number closed
    before its start. Subtracting the same-location count from the account-wide count gives the
    overlaps from other locations.
    """
    boundaries = materialize(
        session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(null_if_empty("location")).alias("location"),
        )
        .dropna(subset="location")
        .selectExpr(
            *SESSION_KEY,
            "location",
            "stack(2, first_ts, 0, last_ts, 1) AS (ts, closes)",
        )
    )
    close_flag = col("closes")
    for scope, keys in (("anywhere", ["user_id"]), ("here", ["user_id", "location"])):
        totals = {
            f"opened_{scope}": (F.sum, 1 - close_flag),
            f"closed_{scope}": (F.sum, close_flag),
        }
        boundaries = with_preceding(
            boundaries, keys, col("ts"), totals, then_by=["closes", "session_id"]
        )

    opened_elsewhere = zeroifnull("opened_anywhere") - zeroifnull("opened_here")
    closed_elsewhere = zeroifnull("closed_anywhere") - zeroifnull("closed_here")
    sessions = boundaries.groupBy(*SESSION_KEY, "location").agg(
        (F.max(opened_elsewhere) > F.min(closed_elsewhere)).alias("clashes"),
        F.min(
            when((close_flag == 0) & (opened_elsewhere > closed_elsewhere), col("ts"))
        ).alias("clash_ts"),
    )
    return (
        sessions.groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            count_if("clashes").alias("clashing_sessions"),
            count_distinct(when(col("clashes"), col("location"))).alias("locations"),
            F.min("clash_ts").alias("first_clash_ts"),
        )
        .filter("clashing_sessions > 0")
    )
