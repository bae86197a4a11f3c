"""Unsupervised anomaly scoring of accounts for artificial listening.

No labels are required: each account is measured on signals typical of streaming farms and looping
scripts, and scored by how far it exceeds the median account. See `playmart.models.screening` for a
supervised model trained on staff reviews.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile,
    sqrt,
    struct,
    when,
    xxhash64,
)

from playmart.functions.events import SESSION_KEY
from playmart.functions.time import HOUR_MS, SECOND_MS, epoch_period_index
from playmart.operators.scans import with_next_position
from playmart.plans.star import MATCH_KEY, plays
from playmart.storage.scratch import materialize

# Minimum standard deviation (log scale) per signal. The floor prevents a low-variance signal from
# turning small differences into false positives.
SIGNALS = {
    "plays_per_day": 0.5,
    "hours_per_day": 0.3,
    "peak_load": 0.2,
    "top_song_share": 0.08,
    "top_artist_share": 0.1,
    "short_play_share": 0.08,
}
# A play shorter than this may have been stopped as soon as it qualified for royalties.
SHORT_PLAY_MS = 45 * SECOND_MS
# Additive smoothing: pseudo-counts of normal plays and idle days, so that a few plays or a single
# long session cannot produce an extreme rate.
PRIOR_PLAYS = 20
PRIOR_DAYS = 2
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def build_play_timeline(events: DataFrame) -> DataFrame:
    """Return one play per session and `ts`, with hashed artist and song, `length` and `next_ts`."""
    play_key = [*SESSION_KEY, "ts"]
    valid_plays = plays(events).dropna(subset=["user_id", "ts"])
    play_starts = valid_plays.groupBy(*play_key).agg(
        F.min(when(isnotnull("artist"), xxhash64("artist"))).alias("artist"),
        F.min(when(isnotnull("song"), xxhash64(*MATCH_KEY))).alias("song"),
        greatest(F.max("length"), lit(0)).alias("length"),
    )
    return materialize(with_next_position(play_starts, SESSION_KEY, "ts", "next_ts"))


def compute_account_signals(timeline: DataFrame) -> DataFrame:
    """Compute `plays` and the raw `SIGNALS` per account from the output of `build_play_timeline`.

    `peak_load` is the maximum total duration, in hours, of songs started within one clock hour.
    """
    hourly = timeline.groupBy(
        "user_id", epoch_period_index("ts", HOUR_MS).alias("hour")
    ).agg(
        count("*").alias("plays"),
        count_if(F.col("next_ts") - F.col("ts") < SHORT_PLAY_MS).alias("short_plays"),
        F.sum("length").cast("double").alias("seconds"),
    )
    smoothed_days = count_distinct(floor(F.col("hour") / 24)) + PRIOR_DAYS
    accounts = hourly.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        (F.sum("plays") / smoothed_days).alias("plays_per_day"),
        (count("*") / smoothed_days).alias("hours_per_day"),
        (F.max("seconds") * SECOND_MS / HOUR_MS).alias("peak_load"),
        (F.sum("short_plays") / (F.sum("plays") + PRIOR_PLAYS)).alias(
            "short_play_share"
        ),
    )
    for name in MATCH_KEY:
        counts = timeline.groupBy("user_id", name).agg(count(name).alias("count"))
        max_counts = counts.groupBy("user_id").agg(F.max("count").alias(f"top_{name}"))
        share = F.col(f"top_{name}") / (F.col("plays") + PRIOR_PLAYS)
        accounts = accounts.join(max_counts, "user_id").withColumn(
            f"top_{name}_share", share
        )
    return accounts.select("user_id", "plays", *SIGNALS)


def score_accounts(events: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each account's signals, anomaly `score`, `main_signal` and `flagged` status.

    The score is the Euclidean norm of the account's robust z-scores across all signals. Signals
    below the median contribute zero.
    """
    accounts = materialize(compute_account_signals(build_play_timeline(events)))
    # Rounding limits cardinality, which bounds the aggregation state of the exact percentile.
    log_signals = {name: F.round(log1p(name), 3) for name in SIGNALS}
    quartiles = accounts.agg(
        *(
            percentile(col, [0.25, 0.5, 0.75]).alias(name)
            for name, col in log_signals.items()
        )
    ).first()

    def clipped_z(name: str) -> Column:
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        robust_std = max((q3 - q1) / NORMAL_IQR, SIGNALS[name])
        return greatest((log_signals[name] - median) / robust_std, lit(0.0))

    score = F.round(sqrt(reduce(add, (clipped_z(name) ** 2 for name in SIGNALS))), 3)
    main_signal = greatest(
        *(
            struct(clipped_z(name).alias("excess"), lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    return accounts.withColumns(
        {
            "score": score,
            "main_signal": when(score > 0, main_signal["name"]),
            "flagged": score >= threshold,
        }
    )
