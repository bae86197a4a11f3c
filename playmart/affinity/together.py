"""Song and artist co-occurrence within sessions, and listener similarity by shared artists."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, size, sort_array

from playmart.functions.events import SESSION_KEY
from playmart.operators.communities import detect_communities
from playmart.operators.cooccurrence import count_cooccurrences
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_k
from playmart.operators.set_similarity import find_similar_sets
from playmart.operators.sizing import task_count_by_size
from playmart.storage.scratch import materialize


def find_similar_songs(
    matched_plays: DataFrame, k: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each song's top `k` neighbours by Jaccard similarity of their session sets."""
    pairs = count_cooccurrences(
        matched_plays, SESSION_KEY, "song_id", min_shared
    ).selectExpr(
        "item AS song_id",
        "other AS other_song_id",
        "shared AS shared_sessions",
        "shared / (item_groups + other_groups - shared) AS similarity",
    )
    return top_k(pairs, ["song_id"], [desc("similarity"), "other_song_id"], k).select(
        "song_id", "rank", "other_song_id", "shared_sessions", "similarity"
    )


def detect_artist_communities(
    matched_plays: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Detect communities in the artist graph, with edges weighted by shared session count."""
    edges = count_cooccurrences(matched_plays, SESSION_KEY, "artist_id", min_shared)
    communities = detect_communities(edges.select("item", "other", "shared"))
    return communities.withColumnRenamed("node", "artist_id")


def find_similar_listeners(
    matched_plays: DataFrame, threshold: float = 0.5, min_artists: int = 8
) -> DataFrame:
    """Find listener pairs whose artist sets have a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_sets(
        matched_plays.select("user_id", "artist_id"), threshold, min_artists
    )
    return pairs.toDF("user_a", "user_b", "shared_artists", "similarity")


def find_frequent_artist_sets(
    matched_plays: DataFrame, min_sessions: int = 15, min_support: float = 0.002
) -> DataFrame:
    """Mine all itemsets of two or more artists that meet both `min_sessions` and `min_support`."""
    session_artists = materialize(
        matched_plays.select(*SESSION_KEY, "artist_id").dropna().distinct()
    )
    session_count = session_artists.select(*SESSION_KEY).distinct().count()
    min_count = max(min_sessions, math.ceil(Fraction(str(min_support)) * session_count))
    # At most (mean session size / min_support) artists can be frequent, which bounds basket size.
    frequent_artists = materialize(
        session_artists.groupBy("artist_id").count().filter(col("count") >= min_count)
    )
    baskets = materialize(
        lookup_join(session_artists, frequent_artists, "artist_id", "left_semi")
        .groupBy(*SESSION_KEY)
        .agg(collect_list("artist_id").alias("items"))
        .filter("size(items) > 1")
        .select("items")
    )
    basket_count = baskets.count()
    # FP-growth uses ceil(minSupport * count); subtracting 0.5 makes that exactly `min_count`.
    adjusted_support = (min_count - 0.5) / max(basket_count, min_count)
    fp_growth = FPGrowth(
        minSupport=adjusted_support, numPartitions=task_count_by_size(baskets)
    )
    training_baskets = baskets if basket_count >= min_count else baskets.limit(0)
    return (
        fp_growth.fit(training_baskets)
        .freqItemsets.filter("size(items) > 1")
        .select(
            sort_array("items").alias("artist_ids"),
            size("items").alias("set_size"),
            col("freq").alias("sessions"),
            (col("freq") / session_count).alias("support"),
        )
    )
