"""Pro rata and user-centric allocation of monthly subscription revenue to artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from playmart.functions.events import PAID_LEVEL
from playmart.functions.time import month_start
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize


def compute_royalty_shares(facts: DataFrame) -> DataFrame:
    """Compute each artist's monthly pro rata and user-centric share of paid listening.

    The pro rata model weights every paid play equally. The user-centric model weights every paying
    listener equally and splits that weight across their plays. A pro rata share far above the
    user-centric share means the artist depends on a few high-volume or shared accounts.
    """
    counts = materialize(
        facts.filter(col("level") == PAID_LEVEL)
        .select(month_start("start_time").alias("month"), "user_id", "artist_id")
        .dropna()
        .groupBy("month", "user_id", "artist_id")
        .agg(count("*").alias("plays"))
    )
    listener_totals = counts.groupBy("month", "user_id").agg(
        F.sum("plays").alias("own_plays")
    )
    monthly_totals = listener_totals.groupBy("month").agg(
        F.sum("own_plays").alias("all_plays"), count("*").alias("all_listeners")
    )
    artist_totals = (
        lookup_join(counts, listener_totals, ["month", "user_id"])
        .groupBy("month", "artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("listeners"),
            expr("sum(plays / own_plays)").alias("subscriptions"),
        )
    )
    return lookup_join(artist_totals, monthly_totals, "month").selectExpr(
        "month",
        "artist_id",
        "plays",
        "listeners",
        "plays / all_plays AS pro_rata_share",
        "subscriptions / all_listeners AS user_centric_share",
    )
