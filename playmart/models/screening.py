"""Supervised bot detection trained on reviewed accounts.

Sophisticated bots mimic human listening, so volume alone does not identify them. They still run on
a schedule, rarely skip or browse, and promote the same artists as other bots. A logistic regression
model combines an account's behavioural features with features of its artists' other listeners.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    cos,
    count_if,
    greatest,
    hypot,
    lit,
    log,
    log1p,
    nullifzero,
    sin,
    zeroifnull,
)

from playmart.functions.events import SESSION_KEY, has_plausible_time, is_play
from playmart.functions.text import fold_text
from playmart.functions.time import DAY_MS, HOUR_MS, SECOND_MS
from playmart.models.classifier import area_under_roc, fit_and_score
from playmart.models.fraud import PRIOR_PLAYS, SHORT_PLAY_MS, build_play_timeline
from playmart.models.reviews import account_labels
from playmart.models.tracking import report
from playmart.operators.joins import lookup_join
from playmart.plans.star import MATCH_KEY
from playmart.storage.scratch import materialize, release
from playmart.storage.warehouse import Warehouse

MODEL_NAME = "account_screening"
FEATURES = (
    "log_plays",
    "clipped_share",
    "skipped_share",
    "paused_share",
    "repeat_share",
    "browsing_share",
    "punctual_share",
    "daily_rhythm",
    "audience_intensity",
    "scripted_company",
)

# Minimum play duration that earns royalties.
PAID_PLAY_MS = 30 * SECOND_MS
# A song counts as played in full if the next one starts within this tolerance of its end.
TOLERANCE_MS = 10 * SECOND_MS
# A session that starts within this interval after the top of the hour looks scheduled.
PUNCTUAL_MS = 120 * SECOND_MS
PRIOR_SESSIONS = 1
# Weight of the neutral prior used to smooth the labels of an artist's audience.
PRIOR_ATTENTION = 0.1


def screen_accounts(
    warehouse: Warehouse,
    events: DataFrame,
    reviews: DataFrame,
    min_probability: float = 0.5,
    holdout_fraction: float = 0.2,
) -> DataFrame:
    """Return each account's bot `probability`, `flagged` status and `FEATURES`.

    Returns one row per non-null user in `events`. A fraction of reviewed accounts is `held_out`:
    their labels are excluded from the features and training, and used to compute the reported AUC.
    Staff review suspicious accounts more often, so probabilities for the rest are biased upwards.
    """
    labels = materialize(account_labels(reviews, holdout_fraction))
    valid_events = events.filter(has_plausible_time())
    timeline = build_play_timeline(
        valid_events.withColumns({name: fold_text(name) for name in MATCH_KEY})
    )
    accounts = (
        events.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(avg((~is_play()).cast("double")).alias("browsing_share"))
    )
    audience_features = _build_audience_features(
        timeline, labels.filter("NOT held_out")
    )
    for df in (
        _build_playback_features(timeline),
        _build_session_time_features(timeline),
        audience_features,
        labels,
    ):
        accounts = accounts.join(df, "user_id", "left")
    accounts = materialize(
        accounts.fillna(0, ["plays", *FEATURES]).fillna({"held_out": False})
    )
    release(timeline, labels)

    train_df = accounts.filter("label IS NOT NULL AND NOT held_out")
    scored = fit_and_score(warehouse, MODEL_NAME, train_df, accounts, FEATURES)
    auc = area_under_roc(scored.filter("held_out"), "probability", "label")
    report(warehouse, MODEL_NAME, auc=auc)
    flagged = (F.col("probability") > min_probability).alias("flagged")
    return scored.select(
        "user_id", "plays", "probability", flagged, "held_out", *FEATURES
    )


def _build_playback_features(timeline: DataFrame) -> DataFrame:
    """Compute each account's play count and its clipped, skipped, paused and repeat shares."""
    elapsed_ms = F.col("next_ts") - F.col("ts")
    length_ms = nullifzero("length") * SECOND_MS
    is_clipped = elapsed_ms.between(PAID_PLAY_MS, SHORT_PLAY_MS)
    conditions = {
        "clipped": is_clipped,
        "skipped": ~is_clipped & (elapsed_ms < length_ms - TOLERANCE_MS),
        "paused": elapsed_ms > length_ms + TOLERANCE_MS,
    }
    song_counts = timeline.groupBy("user_id", "song").agg(
        F.count("*").alias("plays"),
        greatest(F.count("song") - 1, lit(0)).alias("repeat"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    total_plays = F.sum("plays")
    return song_counts.groupBy("user_id").agg(
        total_plays.alias("plays"),
        log1p(total_plays).alias("log_plays"),
        *(
            (F.sum(name) / total_plays).alias(f"{name}_share")
            for name in (*conditions, "repeat")
        ),
    )


def _build_session_time_features(timeline: DataFrame) -> DataFrame:
    """Compute session start features; `daily_rhythm` nears 1 if the time of day is consistent."""
    sessions = timeline.groupBy(*SESSION_KEY).agg(F.min("ts").alias("start"))
    angle = F.col("start") % DAY_MS * (2 * math.pi / DAY_MS)
    count = F.count("*") + PRIOR_SESSIONS
    resultant_length = hypot(F.sum(sin(angle)), F.sum(cos(angle))) + PRIOR_SESSIONS
    return sessions.groupBy("user_id").agg(
        (count_if(F.col("start") % HOUR_MS < PUNCTUAL_MS) / count).alias(
            "punctual_share"
        ),
        (resultant_length / count).alias("daily_rhythm"),
    )


def _build_audience_features(timeline: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate the other listeners of each account's artists, weighted by its share of plays.

    `audience_intensity` measures how often they play the artist. `scripted_company` ranges from -1
    (all reviewed listeners are human) to 1 (all are bots). Both are leave-one-out: subtracting the
    account's contribution from the per-artist totals avoids a self-join and label leakage.
    """
    counts = materialize(
        timeline.dropna(subset="artist").groupBy("user_id", "artist").count()
    )
    totals = counts.groupBy("user_id").agg(F.sum("count").alias("total"))
    play_share = F.col("count") / (F.col("total") + PRIOR_PLAYS)
    signed_label = zeroifnull(2 * F.col("label").cast("int") - 1)
    metrics = {
        "listeners": lit(1),
        "plays": F.col("count"),
        "reviewed": play_share * F.abs(signed_label),
        "votes": play_share * signed_label,
    }
    user_artists = lookup_join(
        counts, totals.join(labels, "user_id", "left"), "user_id"
    )
    audiences = user_artists.groupBy("artist").agg(
        *(F.sum(col).alias(n) for n, col in metrics.items())
    )

    def leave_one_out(name: str) -> Column:
        return F.col(name) - metrics[name]

    # The log term corrects for larger audiences also having heavier listeners.
    intensity = (
        leave_one_out("plays")
        / (leave_one_out("listeners") + 1)
        / log(leave_one_out("listeners") + 4)
    )
    mean_label = leave_one_out("votes") / (leave_one_out("reviewed") + PRIOR_ATTENTION)
    return (
        lookup_join(user_artists, audiences, "artist")
        .groupBy("user_id")
        .agg(
            F.sum(play_share * intensity).alias("audience_intensity"),
            F.sum(play_share * mean_label).alias("scripted_company"),
        )
    )
